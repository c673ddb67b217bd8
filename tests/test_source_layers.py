"""Bronze and silver tables of invented feeds, row by row."""

import datetime as dt
import json

import pytest

from strata.plans import football, football_checks
from strata.sources.declared import Declaration, read_declarations, refresh_bronze
from strata.sources.tables import stored_table, table_builds

RAW = "run_id string, execution_date string, data string"
OLD = "2025-05-30 06:00:00"
DAY = "2025-05-31T08:00:00+02:00"


def match(number, status="FINISHED", home=2, away=1, **payload):
    winner = None if home is None else "HOME_TEAM" if home > away else "AWAY_TEAM" if away > home else "DRAW"
    return json.dumps({"match_id": number, "season": 2024, "raw_json": {
        "id": number, "utcDate": "2025-05-30T23:30:00Z", "status": status, "matchday": 3, "stage": "REGULAR_SEASON",
        "competition": {"id": 9, "name": "Cup", "code": "C"}, "homeTeam": {"id": 1, "name": "Ayr ", "shortName": "Ay", "tla": "AYR"},
        "awayTeam": {"id": 2, "name": "Bex", "shortName": "Be", "tla": "BEX"}, "odds": {"msg": "x"}, "referees": [{"id": 1}],
        "score": {"winner": winner, "duration": "REGULAR", "fullTime": {"home": home, "away": away}, "halfTime": {"home": 0, "away": 1}},
        **payload}})


def standing(team, won, draw, lost, **payload):
    return json.dumps({"team_id": team, "season": "2024", "standing_type": "HOME", "raw_json": {
        "position": 1, "team": {"name": "Ayr", "shortName": "Ay", "tla": "AYR"}, "playedGames": won + draw + lost, "won": won,
        "draw": draw, "lost": lost, "points": 3 * won + draw, "goalsFor": 5, "goalsAgainst": 7, "goalDifference": -2, **payload}})


def scorer(player, goals, penalties, played):
    return json.dumps({"player_id": player, "season": 2024, "raw_json": {
        "player": {"name": "Ann B", "firstName": "Ann", "lastName": "B", "dateOfBirth": "2001-02-03", "nationality": "X", "position": "Wing"},
        "team": {"id": 1, "name": "Ayr", "shortName": "Ay", "tla": "AYR"}, "goals": goals, "penalties": penalties, "assists": None,
        "playedMatches": played}})


@pytest.fixture
def feeds(spark, tmp_path):
    def write(name, rows, mode="error"):
        spark.createDataFrame(rows, RAW).write.mode(mode).parquet(f"{tmp_path}/{name}.parquet")

    write("football_matches", [("a", OLD, match(1, attendance=5)), ("b", DAY, match(1)), ("b", DAY, match(1)),
                               ("b", DAY, match(2, home=0, away=0)), ("b", DAY, match(3, "TIMED", None, None)), ("b", DAY, "{cut"),
                               ("c", None, match(4))])
    write("football_standings", [("b", DAY, standing(1, 1, 1, 2, form="W,L")), ("b", DAY, standing(2, 0, 0, 0)), ("a", OLD, standing(3, 1, 0, 0))])
    write("football_top_scorers", [("b", DAY, scorer(7, 5, 2, 4)), ("b", DAY, scorer(8, 1, None, 0))])
    write("football_teams", [("b", DAY, json.dumps({"team_id": 1, "season": 2024, "raw_json": {
        "id": 1, "squad": [], "coach": {"contract": {"until": "2026"}}, "area": {"name": "X"}}}))])
    write("football_competitions", [("b", DAY, json.dumps({"competition_code": "C", "raw_json": {"id": 9, "area": {"id": 3}}}))])
    return str(tmp_path), write


def test_bronze_tables(spark, feeds):
    raw_dir, _ = feeds
    matches = football.bronze_matches_table(spark, raw_dir)
    assert matches.columns == [
        "run_id", "execution_date", "match_id", "season", "attendance", "awayteam__id", "awayteam__name", "awayteam__shortname",
        "awayteam__tla", "competition__code", "competition__id", "competition__name", "hometeam__id", "hometeam__name",
        "hometeam__shortname", "hometeam__tla", "id", "matchday", "score__duration", "score__fulltime__away", "score__fulltime__home",
        "score__halftime__away", "score__halftime__home", "score__winner", "stage", "status", "utcdate"]
    assert sorted((r.match_id, r.attendance, r.hometeam__name, r.execution_date) for r in matches.collect()) == [
        ("1", None, "Ayr ", DAY), ("1", None, "Ayr ", DAY), ("2", None, "Ayr ", DAY)]
    assert sorted((r.team_id, r.won, r.form) for r in football.bronze_standings_table(spark, raw_dir).collect()) == [
        ("1", "1", "W,L"), ("2", "0", None)]
    assert sorted((r.player_id, r.penalties, r.player__dateofbirth) for r in football.bronze_top_scorers_table(spark, raw_dir).collect()) == [
        ("7", "2", "2001-02-03"), ("8", None, "2001-02-03")]
    assert football.bronze_teams_table(spark, raw_dir).first().asDict() == {
        "run_id": "b", "execution_date": DAY, "season": "2024", "team_id": "1", "area__name": "X", "coach__contract__until": "2026",
        "id": "1", "squad": None}
    assert football.bronze_competitions_table(spark, raw_dir).first().asDict() == {
        "run_id": "b", "execution_date": DAY, "competition_code": "C", "area__id": "3", "id": "9"}


def test_silver_tables(spark, feeds):
    raw_dir, _ = feeds
    rows = {r.match_id: r for r in football.silver_matches_table(spark, raw_dir).collect()}
    assert set(rows) == {"1", "2"}
    assert tuple(rows["1"]) == (
        "1", "2024", 3, "REGULAR_SEASON", dt.datetime(2025, 5, 30, 23, 30), dt.date(2025, 5, 30), 9, "Cup", "C", 1, "Ayr ", "Ay", "AYR",
        2, "Bex", "Be", "BEX", "HOME_TEAM", "REGULAR", 2, 1, 0, 1, 1, "Home Win", dt.date(2025, 5, 31))
    assert (rows["2"].result_label, rows["2"].goal_difference) == ("Draw", 0)
    standings = {r.team_id: r for r in football.silver_standings_table(spark, raw_dir).collect()}
    assert tuple(standings["1"]) == ("1", "2024", "HOME", "Ayr", "Ay", "AYR", 1, 4, 4, 1, 1, 2, 5, 7, -2, "W,L", 0.25, 0.25, 0.5,
                                     dt.date(2025, 5, 31))
    assert standings["2"].win_rate is None
    scorers = {r.player_id: tuple(r) for r in football.silver_top_scorers_table(spark, raw_dir).collect()}
    assert scorers["7"] == ("7", "2024", "Ann B", "Ann", "B", dt.date(2001, 2, 3), "X", "Wing", 1, "Ayr", "Ay", "AYR", 5, None, 2, 4, 3,
                            1.25, dt.date(2025, 5, 31))
    assert scorers["8"][14:18] == (None, 0, None, None)


def test_refresh_counts_and_source_tests(spark, feeds):
    raw_dir, write = feeds
    counts = {r.table_name: r.row_count for r in football.refresh_football_source(spark, raw_dir).collect()}
    assert counts == {f"{layer}__{m}": n for layer in ("brz_football", "slv_football")
                      for m, n in (("matches", 3), ("standings", 2), ("top_scorers", 2))}
    write("football_standings", [("b", DAY, standing(5, 1, 0, 0, points=4))], "append")
    results = {r.test_name: (r.failures, r.passed) for r in football_checks.source_tests(spark, raw_dir).collect()}
    assert results.pop("unique_match_id") == (1, False) and results.pop("points_rule") == (1, False)
    assert set(results.values()) == {(0, True)}


def test_silver_waits_for_the_next_bronze_build(spark, feeds):
    raw_dir, write = feeds

    def rows():
        return {r.table_name: r.row_count for r in football.refresh_silver_layer(spark, raw_dir).collect()}

    before = rows()
    builds = table_builds(spark, "brz_football", "brz_football__matches")
    write("football_matches", [("d", DAY, match(9))], "append")
    assert rows() == before and before["slv_football__matches"] == 3
    assert table_builds(spark, "brz_football", "brz_football__matches") == builds
    football.bronze_matches_table(spark, raw_dir)
    assert rows()["slv_football__matches"] == 4


def test_dictionary_equals_stored_comments(spark, feeds):
    raw_dir, _ = feeds
    found = football.silver_data_dictionary(spark, raw_dir).collect()
    for table in {r.table_name for r in found}:
        listed = [(r.column_name, r.data_type, r.description) for r in sorted(found, key=lambda r: r.ordinal) if r.table_name == table]
        assert listed == [(c.name, c.dataType, c.description) for c in spark.catalog.listColumns(f"slv_football.{table}")]
        assert all(text for _, _, text in listed)
    assert [(r.row_count, r.null_count) for r in found if r.column_name == "penalty_goals"] == [(2, 1)]


def test_a_new_source_needs_only_a_declaration(spark, tmp_path):
    rows = [(1, dt.datetime(2025, 1, 1, 5), '{"k": 1, "in": {"v": 2.0}}', "x"), (2, dt.datetime(2025, 1, 2, 5), '{"k": 3, "ok": "y"}', "x"),
            (3, dt.datetime(2025, 1, 2, 6), '{"k": 4, "ok": "n"}', "x")]
    spark.createDataFrame(rows, "id long, at timestamp, props string, other string").write.parquet(f"{tmp_path}/clicks.parquet")
    path = tmp_path / "sources.json"
    path.write_text(json.dumps([
        {"source": "tst_web", "feed": "clicks", "table": "clicks", "column": "props", "pass_through": ["id"], "loaded_at": "at"},
        {"source": "tst_web", "feed": "good", "table": "clicks", "column": "props", "loaded_at": "at", "where": {"ok": "y"}, "ignore": ["k"]}]))
    feeds = read_declarations(path)
    assert feeds[1] == Declaration("tst_web", "good", "clicks", "props", "at", where={"ok": "y"}, ignore=("k",))
    report = refresh_bronze(spark, str(tmp_path), feeds)
    assert [tuple(r) for r in report.collect()] == [("brz_tst_web", "brz_tst_web__clicks", 2, 4), ("brz_tst_web", "brz_tst_web__good", 1, 1)]
    clicks = stored_table(spark, "brz_tst_web", "brz_tst_web__clicks")
    assert sorted(map(tuple, clicks.collect())) == [(2, None, "3", "y"), (3, None, "4", "n")]
