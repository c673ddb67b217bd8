"""Strengths per competition and the title race, on invented results."""

import datetime as dt
import itertools
import math

import pytest

from strata.operators.poisson import poisson_strengths
from strata.plans.football_forecast import competition_strengths, forecast_title_race

FACT = ("match_id long, season string, competition_id long, competition_type string, match_ts timestamp, "
        "home_team_id long, away_team_id long, full_time_home long, full_time_away long")
BEFORE, AFTER = dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)


def facts(spark, rows):
    return spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], FACT)


def league(competition, results, day=BEFORE, season="2024", kind="LEAGUE"):
    return [(season, competition, kind, day, *r) for r in results]


FIRST = [(1, 2, 3, 0), (2, 1, 1, 1), (1, 3, 2, 1), (3, 1, 0, 2), (2, 3, 1, 0), (3, 2, 2, 2)]


def test_each_competition_has_its_own_fit(spark):
    second = [(1, 2, 0, 4), (2, 5, 3, 1), (5, 1, 1, 0), (1, 2, 1, 2)]
    rows = league(7, FIRST) + league(8, second, kind="CUP") + league(9, [(1, 2, 0, 3), (4, 1, 0, 0)]) \
        + league(None, FIRST) + league(7, [(1, 2, None, 3), (None, 2, 1, 1)])
    got = {(r.competition_id, r.team_id): tuple(r)[2:] for r in competition_strengths(facts(spark, rows)).collect()}
    for competition, results in ((7, FIRST), (8, second)):
        alone = poisson_strengths(spark.createDataFrame(results, "home long, away long, home_goals long, away_goals long"))
        want = {(competition, r.team): (r.attack, r.defence, r.mu, r.home) for r in alone.collect()}
        assert {k for k in got if k[0] == competition} == set(want)
        for key, values in want.items():
            assert got[key] == pytest.approx(values, abs=1e-7)
    assert {k: v for k, v in got.items() if k[0] == 9} == {(9, t): (None,) * 4 for t in (1, 2, 4)}


def brute_force(strengths, table, fixtures, most=11):
    """Exact expected points and first-place chances over all scores below `most`."""
    def chance(rate, goals):
        return math.exp(-rate) * rate ** goals / math.factorial(goals)

    def strength(team):
        return strengths.get(team, (0.0, 0.0))

    mu, advantage = strengths["overall"]
    expected, first = {t: 0.0 for t in table}, {t: 0.0 for t in table}
    for scores in itertools.product(itertools.product(range(most), repeat=2), repeat=len(fixtures)):
        p, final = 1.0, {t: list(v) for t, v in table.items()}
        for (home, away), (h, a) in zip(fixtures, scores):
            p *= chance(math.exp(mu + advantage + strength(home)[0] - strength(away)[1]), h)
            p *= chance(math.exp(mu + strength(away)[0] - strength(home)[1]), a)
            for team, own, other in ((home, h, a), (away, a, h)):
                final[team] = [final[team][0] + (3 if own > other else own == other), final[team][1] + own - other, final[team][2] + own]
        best = max(final.values())
        for team, record in final.items():
            expected[team] += p * record[0]
            first[team] += p * (record == best)
    return expected, first


def test_forecast_meets_exact_chances(spark):
    fixtures = [(2, 1), (3, 4)]
    rows = league(7, FIRST) + league(7, [(*f, 9, 0) for f in fixtures], AFTER)
    rows += league(7, [(1, 2, 1, 1)], season=None) + league(8, [(1, 2, 0, 2)]) + league(8, [(1, 2, 4, 2)], AFTER)
    rows += league(9, FIRST, kind="CUP") + league(10, FIRST, AFTER)
    fact = facts(spark, rows)
    got = {(r.competition_id, r.season, r.team_id): (r.points, r.expected_points, r.p_first) for r in forecast_title_race(fact).collect()}
    fit = competition_strengths(fact.where("competition_id = 7 and match_ts < '2025-03-01'")).collect()
    strengths = {r.team_id: (r.attack, r.defence) for r in fit} | {"overall": (fit[0].mu, fit[0].home)}
    table = {1: (10, 6, 8), 2: (5, -2, 4), 3: (1, -4, 3), 4: (0, 0, 0)}
    expected, first = brute_force(strengths, table, fixtures)
    assert set(got) == {(7, "2024", t) for t in table} | {(7, None, 1), (7, None, 2)}
    for team, record in table.items():
        points, mean, chance = got[7, "2024", team]
        assert points == record[0]
        assert mean == pytest.approx(expected[team], rel=0.001)
        assert chance == pytest.approx(first[team], abs=0.02)
    assert got[7, None, 1] == got[7, None, 2] == (1, 1.0, 1.0)
    assert forecast_title_race(fact).exceptAll(forecast_title_race(fact)).isEmpty()


def test_a_close_race_is_forecast_exactly(spark):
    fixtures = [(1, 3), (2, 1)]
    results = [(1, 2, 1, 2), (2, 3, 0, 1), (3, 1, 1, 1), (3, 2, 1, 3)]
    fact = facts(spark, league(7, results) + league(7, [(*f, 0, 0) for f in fixtures], AFTER))
    fit = competition_strengths(fact.where("match_ts < '2025-03-01'")).collect()
    strengths = {r.team_id: (r.attack, r.defence) for r in fit} | {"overall": (fit[0].mu, fit[0].home)}
    expected, first = brute_force(strengths, {1: (1, -1, 2), 2: (6, 2, 5), 3: (4, -1, 3)}, fixtures)
    got = {r.team_id: r for r in forecast_title_race(fact).collect()}
    assert {t: r.p_first for t, r in got.items()} == pytest.approx(first, abs=0.02)
    assert {t: r.expected_points for t, r in got.items()} == pytest.approx(expected, rel=0.001)
