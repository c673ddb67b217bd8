"""Cleaning, testing and publishing of silver tables over invented feeds."""

import json

import pytest

from strata.plans.football_publish import publish_clean_silver

RAW = "run_id string, execution_date string, data string"


def feeds(spark, folder, winners, points=4):
    """Matches 1 and on with these winners, each loaded twice; one without an id; standings; one scorer without a season."""
    def match(number, winner, **more):
        return {"match_id": number, "season": 2024, "raw_json": {"status": "FINISHED", "score": {"winner": winner, "duration": "REGULAR"}, **more}}

    standing = {"team_id": 5, "season": 2024, "standing_type": "TOTAL", "raw_json": {"points": points, "won": 1, "draw": 1}}
    tables = {
        "matches": [row for n, winner in enumerate(winners, 1) for row in (
            ("b", "2025-05-31T08:00:00+02:00", match(n, winner, matchday=2)), ("a", "2025-05-31 06:00:00", match(n, winner, matchday=9)),
            ("z", "2025-05-31 05:00:00", match(n, winner, matchday=8)))] + [("b", "2025-05-31 06:00:00", match(None, "?"))],
        "standings": [("a", "2025-05-31 06:00:00", standing), ("a", "2025-05-30 06:00:00", standing)],
        "top_scorers": [("a", "2025-05-31 06:00:00", {"player_id": 1, "season": s, "raw_json": {"goals": 1}}) for s in (2024, 2024, None)]}
    for name, rows in tables.items():
        spark.createDataFrame([(r, d, json.dumps(x)) for r, d, x in rows], RAW).write.parquet(f"{folder}/football_{name}.parquet")
    return str(folder)


@pytest.fixture
def published(spark, tmp_path):
    return {tuple(r) for r in publish_clean_silver(spark, feeds(spark, tmp_path / "good", ["DRAW", "HOME_TEAM"])).collect()}


def test_only_tested_tables_are_published(spark, tmp_path, published):
    assert published == {("matches", 7, 1, 4, 2, 0, True), ("standings", 1, 0, 0, 1, 0, True), ("top_scorers", 3, 1, 1, 1, 0, True)}
    matches, standings = spark.table("pub_football.matches"), spark.table("pub_football.standings")
    assert sorted((r.match_id, r.matchday) for r in matches.collect()) == [("1", 2), ("2", 2)]
    assert spark.table("pub_football.incomplete_matches").count() == 1

    report = publish_clean_silver(spark, feeds(spark, tmp_path / "bad", ["DRAW"], points=5)).collect()
    assert {tuple(r) for r in report} == {("matches", 4, 1, 2, 1, 0, True), ("standings", 1, 0, 0, 1, 1, False), ("top_scorers", 3, 1, 1, 1, 0, True)}
    assert matches.count() == 2
    assert spark.table("pub_football.matches").count() == 1
    assert [r.points for r in spark.table("pub_football.standings").collect()] == [r.points for r in standings.collect()] == [4]
