"""Field changes, players and the star schema over invented feeds."""

import datetime as dt
import json

import pytest

from strata.operators.history import field_changes
from strata.operators.modelling import broken_keys
from strata.plans import football_star

RAW = "run_id string, execution_date string, data string"


def write(spark, folder, name, rows):
    spark.createDataFrame([(r, d, x if x is None or isinstance(x, str) else json.dumps(x)) for r, d, x in rows], RAW) \
        .write.parquet(f"{folder}/{name}.parquet")


def test_field_changes_shuffle_each_observation_once(spark, capsys):
    seen = spark.createDataFrame([(1, "2025-01-01", "a", ["x"]), (1, "2025-01-02", "b", ["y"]), (1, "2025-01-02", "b", ["y"])],
                                 "match_id long, day string, run_id string, known array<string>")
    changes = field_changes(seen, ["match_id"], "day", "run_id", ["status"], "known")
    assert [tuple(r) for r in changes.collect()] == [(1, "2025-01-02", "b", "status", "x", "y")]
    changes.explain()
    assert capsys.readouterr().out.partition("== Initial Plan ==")[0].count("Exchange hashpartitioning") == 1


@pytest.fixture
def feeds(spark, tmp_path):
    def person(number, **known):
        return {"id": number, **known}

    first, second = "2025-05-01 06:00:00", "2025-05-31 06:00:00"
    write(spark, tmp_path, "football_top_scorers", [
        ("a", first, {"raw_json": {"player": person(1, name="Old", position="Wing", dateOfBirth="2000-01-02"), "team": {"id": 10}, "goals": 1}}),
        ("b", second, {"raw_json": {"player": person(1, name="New "), "team": {"id": 11}, "goals": 4, "playedMatches": 5}}),
        ("c", second, {"raw_json": {"player": person(2, name="Two"), "team": {"id": 99}, "goals": 3, "penalties": 1}}),
        ("b", second, {"raw_json": {"player": person(2, name="Zwo"), "team": None, "goals": 2}}), ("b", second, {"raw_json": None})])
    write(spark, tmp_path, "football_teams", [
        ("z", second, {"raw_json": {"id": 10, "name": "Ayr", "squad": [person(1, name="Squad", nationality="X"), person(3, dateOfBirth="?")]}}),
        ("a", first, {"raw_json": {"id": 10, "name": "Air", "squad": [person(3, name="Sue"), {"name": "no id"}]}}),
        ("a", first, {"raw_json": {"id": 12, "name": "Cob", "squad": None}}), ("a", None, {"raw_json": {"id": 13, "name": "Dun"}})])
    write(spark, tmp_path, "football_competitions", [("a", first, {"raw_json": {"id": 7, "name": "Cup"}})])
    write(spark, tmp_path, "football_matches", [("a", second, {"match_id": n, "season": 2024, "raw_json": {
        "status": "FINISHED", "utcDate": "2025-05-30T12:00:00Z", "competition": {"id": c}, "homeTeam": {"id": 10}, "awayTeam": {"id": away},
        "score": {"fullTime": {"home": 1, "away": 0}}}}) for n, c, away in ((1, 7, 12), (2, 8, 98), (3, None, None))])
    return str(tmp_path)


def test_newest_known_value_of_each_attribute(spark, feeds):
    got = {r.player_id: tuple(r)[1:] for r in football_star.player_dimension(spark, feeds).collect()}
    assert got == {1: ("New ", dt.date(2000, 1, 2), "X", "Wing", 11), 2: ("Two", None, None, None, 99), 3: ("Sue", None, None, None, 10)}


def test_every_fact_key_finds_one_row(spark, feeds):
    report = {r.table_name: (r.row_count, r.inferred_rows) for r in football_star.build_star_schema(spark, feeds).collect()}
    assert report == {"fact_match": (3, 0), "fact_scorer": (2, 0), "dim_player": (3, 0), "dim_team": (5, 3), "dim_competition": (2, 1)}
    assert sorted(map(tuple, spark.table("slv_football.dim_team").collect())) == [
        (10, "Ayr"), (11, None), (12, "Cob"), (98, None), (99, None)]
    assert sorted(map(tuple, spark.table("slv_football.fact_scorer").collect())) == [(1, 11, 4, None, None, 5), (2, 99, 3, None, 1, None)]


def test_missing_and_repeated_keys_are_found(spark):
    dimension = spark.createDataFrame([(1,), (2,), (2,)], "id long")
    facts = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "fk long")
    assert sorted(map(tuple, broken_keys(dimension, "id", facts).collect())) == [(2, 2), (3, 0)]
