"""Gold reports on a small invented match feed, against hand-counted results."""

import json
import tempfile

from strata.plans import football_gold

SCHEMA = "run_id string, execution_date string, data string"


def _match(match_id, home, away, gh, ga, referees, competition=1, status="FINISHED"):
    # An invented match document in the feed's envelope layout.
    return json.dumps({"match_id": match_id, "season": 2024, "raw_json": {
        "id": match_id, "utcDate": f"2025-05-{match_id:02d}T18:00:00Z", "status": status,
        "matchday": match_id, "competition": {"id": competition, "type": "LEAGUE"},
        "homeTeam": {"id": home, "name": f"T{home}"}, "awayTeam": {"id": away, "name": f"T{away}"},
        "score": {"winner": None, "fullTime": {"home": gh, "away": ga}},
        "referees": referees}})


REF_A = {"id": 7, "name": "A", "type": "REFEREE", "nationality": "X"}
REF_B = {"id": 8, "name": "B", "type": "ASSISTANT_REFEREE_N1", "nationality": "Y"}


def _feed(spark):
    rows = [
        ("scheduled__2025-05-31", "2025-05-31T06:00:00+00:00", _match(1, 10, 20, 2, 0, [REF_A, REF_B])),
        ("manual__2025-05-31", "2025-05-31T08:30:00+02:00", _match(1, 10, 20, 2, 1, [REF_A, REF_B])),
        ("scheduled__2025-05-31", "2025-05-31T06:00:00+00:00", _match(2, 20, 30, 1, 1, [REF_B], 2)),
        ("scheduled__2025-05-31", "2025-05-31T06:00:00+00:00", _match(3, 30, 10, None, None, [REF_A],
                                                                      status="TIMED")),
        ("scheduled__2025-05-30", "2025-05-30 06:00:00", _match(4, 10, 30, 5, 0, [REF_A])),
    ]
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/football_matches.parquet")
    return folder


def test_fact_keeps_the_latest_load_of_the_newest_day(spark):
    folder = _feed(spark)
    fact = {r.match_id: (r.full_time_home, r.full_time_away)
            for r in football_gold.match_fact(spark, folder).collect()}
    # The manual reload at 06:30 UTC wins; the TIMED match and the older day are out.
    assert fact == {1: (2, 1), 2: (1, 1)}


def test_league_table_and_referees(spark):
    folder = _feed(spark)
    table = {(r.competition_id, r.team_id): (r.played, r.points, r.rank)
             for r in football_gold.league_table(spark, folder).collect()}
    assert table == {(1, 10): (1, 3, 1), (1, 20): (1, 0, 2), (2, 20): (1, 1, 1),
                     (2, 30): (1, 1, 1)}
    refs = {r.referee_id: (r.matches, r.as_referee, r.competitions)
            for r in football_gold.referee_workload(spark, folder).collect()}
    assert refs == {7: (1, 1, 1), 8: (2, 0, 2)}


def _feed_scans(spark, folder, monkeypatch, query, module):
    reads = []
    read = module.read_feed
    monkeypatch.setattr(module, "read_feed", lambda s, d, name: reads.append(name) or read(s, d, name))
    return query(spark, folder), reads


def test_gold_tables_share_one_reading_of_the_matches(spark, monkeypatch):
    folder = _feed(spark)
    for name in ("football_standings", "football_top_scorers"):
        spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/{name}.parquet")
    report, reads = _feed_scans(spark, folder, monkeypatch, football_gold.gold_metrics_for_bi, football_gold)
    assert reads.count("football_matches") == 1
    assert {r.table_name.removeprefix("gld_football__"): r.row_count for r in report.collect()} == {
        "league_table": 4, "home_away_splits": 4, "result_distribution": 2, "goals_by_matchday": 2,
        "top_scorers": 0, "team_dimension": 3, "match_fact": 2}
