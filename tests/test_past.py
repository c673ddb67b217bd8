"""League tables and team records as known earlier, against plain loops over invented observations."""

import datetime as dt
import random

from strata.plans.football_past import features_before_kickoff, tables_by_load_day

OBSERVED = ("run_id string, load_ts timestamp, match_id long, status string, utc_ts timestamp, competition_id long, home_team_id long, "
            "away_team_id long, full_time_home long, full_time_away long, winner string, season string")
START = dt.datetime(2025, 1, 1, 6)


def random_rows(count, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        match = rng.choice([None, *range(12)])
        home, away = rng.choice([(1, 2), (2, 1), (3, 1), (2, 3), (None, 2)])
        rows.append((rng.choice("ab"), START + dt.timedelta(hours=12 * rng.choice([0, 1, 2, 7, 8, 12])), match,
                     rng.choice(["FINISHED", "FINISHED", "TIMED", None]), START + dt.timedelta(days=rng.randrange(9)), rng.choice([7, 7, None]),
                     home, away, rng.choice([None, 0, 1, 2]), rng.choice([0, 1, 3]), None, "2024"))
    return rows + rows[:5]


def order(row):
    """Nulls sort before values."""
    return [(value is not None, value) for value in (row[1], row[0], *row[3:])]


def counted(row):
    return row[3] == "FINISHED" and None not in row[6:10]


def replayed_tables(rows):
    want = set()
    for day in {r[1].date() for r in rows}:
        last = {}
        for row in sorted((r for r in rows if r[1].date() <= day and r[2] is not None), key=order):
            last[row[2]] = row
        tables = {}
        for row in filter(counted, last.values()):
            for team, own, other in ((row[6], row[8], row[9]), (row[7], row[9], row[8])):
                record = tables.setdefault((row[5], row[11]), {}).setdefault(team, [0, 0, 0, 0])
                for i, value in enumerate((1, 3 if own > other else int(own == other), own - other, own)):
                    record[i] += value
        for league, teams in tables.items():
            for team, record in teams.items():
                want.add((day, *league, team, *record, 1 + sum(other[1:] > record[1:] for other in teams.values())))
    return want


def test_tables_equal_a_replay_of_every_day(spark):
    for seed in (1, 2):
        rows = random_rows(70, seed)
        got = tables_by_load_day(spark.createDataFrame(rows, OBSERVED)).collect()
        assert len(got) == len(set(got))
        assert set(map(tuple, got)) == replayed_tables(rows)


def test_no_observations_give_no_tables(spark):
    assert tables_by_load_day(spark.createDataFrame([], OBSERVED)).isEmpty()


def record_before(team, kickoff, matches):
    past = sorted((m[4], m[2], *((m[8], m[9]) if m[6] == team else (m[9], m[8])))
                  for m in matches if counted(m) and team in m[6:8] and m[4] < kickoff)
    if not past:
        return 0, 0, None, None, None
    form = sum(3 if own > other else own == other for *_, own, other in past[-5:])
    return (len(past), form, sum(p[2] for p in past) / len(past), sum(p[3] for p in past) / len(past), (kickoff.date() - past[-1][0].date()).days)


def test_features_know_only_earlier_matches(spark):
    matches = [(*row[:2], n, *row[3:]) for n, row in enumerate(random_rows(60, 3))]
    matches.append((*matches[0][:2], 99, "FINISHED", None, *matches[0][5:]))
    want = set()
    for m in matches:
        if None not in (m[4], m[6], m[7]):
            outcome = ("HOME_TEAM" if m[8] > m[9] else "DRAW" if m[8] == m[9] else "AWAY_TEAM") if counted(m) else None
            want.add((m[2], m[4], m[5], *record_before(m[6], m[4], matches), *record_before(m[7], m[4], matches), outcome))
    assert set(map(tuple, features_before_kickoff(spark.createDataFrame(matches, OBSERVED)).collect())) == want
