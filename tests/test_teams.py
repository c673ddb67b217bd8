"""Squad history and team profiles over invented feeds."""

import datetime as dt
import json

from strata.plans.football_teams import squad_membership_history, team_profiles

RAW = "run_id string, execution_date string, data string"


def write(spark, folder, name, rows):
    spark.createDataFrame([(r, d, x if x is None or isinstance(x, str) else json.dumps(x)) for r, d, x in rows], RAW) \
        .write.parquet(f"{folder}/{name}.parquet")


def day(number):
    return f"2025-01-{number:02d} 06:00:00"


def instant(number):
    return dt.datetime(2025, 1, number, 6)


def squad(team, *players, **more):
    return {"raw_json": {"id": team, "squad": [{"id": p} for p in players], **more}}


def test_stays_end_and_start_again(spark, tmp_path):
    write(spark, tmp_path, "football_teams", [
        ("late", day(3), squad(1, 10)), ("a", day(1), squad(1, 10, 11, 11, None)), ("a", day(1), squad(1, 10, 11, 11, None)),
        ("b", "2025-01-01T08:00:00+02:00", squad(1, 12)), ("a", day(5), squad(1, 10, 11)), ("a", day(4), {"raw_json": {"id": 1, "squad": None}}),
        ("a", day(4), {"raw_json": {"id": 1}}), ("a", day(7), squad(2, 10)), ("a", day(8), squad(2)),
        ("a", None, squad(1, 99)), ("a", day(9), "{cut"), ("a", day(9), None), ("a", day(9), squad(None, 98))])
    got = squad_membership_history(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, 10, instant(1), None, True), (1, 11, instant(1), instant(3), False), (1, 11, instant(5), None, True),
        (1, 12, instant(1), instant(3), False), (2, 10, instant(7), instant(8), False)], key=str)


def match(number, status, kickoff, home, away, goals=(None, None)):
    return {"match_id": number, "season": 2024, "raw_json": {
        "status": status, "utcDate": kickoff, "competition": {"id": 7, "type": "LEAGUE"}, "homeTeam": {"id": home}, "awayTeam": {"id": away},
        "score": {"fullTime": {"home": goals[0], "away": goals[1]}}}}


def test_profiles_hold_everything_of_a_team(spark, tmp_path):
    players = [{"id": 11, "name": "Bo", "position": "Wing"}, {"id": 10, "name": "Al"}, {"id": 11, "name": "Twice"}, {"name": "no id"}]
    write(spark, tmp_path, "football_teams", [
        ("a", day(2), {"raw_json": {"id": 1, "name": "Ayr ", "venue": "Park", "coach": {"name": "Cy"}, "squad": players}}),
        ("b", day(1), squad(1, 50, name="Old")), ("a", day(1), {"raw_json": {"id": 3, "name": "Cob", "squad": None}}), ("a", None, squad(4))])
    write(spark, tmp_path, "football_top_scorers", [
        ("a", day(2), {"raw_json": {"player": {"id": 11}, "team": {"id": 2}, "goals": 4}}),
        ("b", day(1), {"raw_json": {"player": {"id": 11}, "team": {"id": 1}, "goals": 9}})])
    write(spark, tmp_path, "football_matches", [("a", day(9), m) for m in (
        match(1, "FINISHED", "2025-01-03T12:00:00Z", 1, 2, (2, 0)), match(3, "FINISHED", "2025-01-04T12:00:00Z", 2, 1, (1, 1)),
        match(2, "FINISHED", "2025-01-04T12:00:00Z", 1, 2), match(4, "FINISHED", None, 1, 2, (0, 1)),
        match(6, "TIMED", "2025-01-12T12:00:00Z", 2, 1), match(5, "SCHEDULED", "2025-01-12T12:00:00Z", 1, 2),
        match(7, "TIMED", "2025-01-09T05:00:00Z", 1, 2), match(8, "POSTPONED", "2025-01-20T05:00:00Z", 1, 2))])
    got = {r.team_id: r for r in team_profiles(spark, str(tmp_path)).collect()}
    assert set(got) == {1, 3}
    assert tuple(got[3]) == (3, "Cob", None, None, [], [], [], [])
    ayr, noon = got[1], dt.time(12)
    third, fourth, twelfth = (dt.datetime.combine(dt.date(2025, 1, d), noon) for d in (3, 4, 12))
    assert tuple(ayr)[1:4] == ("Ayr ", "Park", "Cy")
    assert list(map(tuple, ayr.squad)) == [(10, "Al", None, None), (11, "Bo", "Wing", 4)]
    assert list(map(tuple, ayr.tables)) == [(7, "2024", 1, 4)]
    assert list(map(tuple, ayr.results)) == [(2, fourth, 2, True, None, None), (3, fourth, 2, False, 1, 1), (1, third, 2, True, 2, 0),
                                             (4, None, 2, True, 0, 1)]
    assert list(map(tuple, ayr.fixtures)) == [(5, twelfth, 2, True), (6, twelfth, 2, False)]
