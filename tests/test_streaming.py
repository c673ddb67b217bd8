"""Streaming jobs over a feed folder that receives loads one file at a time,
with a late backfill file, compared with the batch queries."""

import json
import os
import tempfile

from pyspark.sql import functions as F
from strata.sources.keyed import KeyedState
from strata.streaming import football_stream

SCHEMA = "run_id string, execution_date string, data string"


def _doc(match_id, status, home, away, utc="2025-01-10T18:00:00Z"):
    # Invented match documents in the feed's envelope layout.
    score = {"winner": None, "duration": "REGULAR",
             "fullTime": {"home": home, "away": away}, "halfTime": {"home": None, "away": None}}
    return json.dumps({"match_id": match_id, "season": 2024, "raw_json": {
        "id": match_id, "utcDate": utc, "status": status, "competition": {"id": 1},
        "homeTeam": {"id": 10}, "awayTeam": {"id": 20}, "score": score}})


LOADS = [
    [("scheduled__1", "2025-01-09 06:00:00", _doc(1, "TIMED", None, None)),
     ("scheduled__1", "2025-01-09 06:00:00", _doc(2, "TIMED", None, None)),
     ("scheduled__1", "2025-01-09 06:00:00", "{broken")],
    [("scheduled__3", "2025-01-11T06:00:00+00:00", _doc(1, "FINISHED", 2, 1)),
     ("scheduled__3", "2025-01-11T06:00:00+00:00", _doc(2, "FINISHED", 0, 0)),
     ("scheduled__3", "2025-01-11T06:00:00+00:00", None)],
    # A backfill of the missed day arrives last.
    [("backfill__2", "2025-01-10 06:00:00", _doc(1, "IN_PLAY", 1, 1)),
     ("backfill__2", "2025-01-10 06:00:00", _doc(1, "IN_PLAY", 1, 1))],
]


def _write_load(spark, folder, i):
    spark.createDataFrame(LOADS[i], SCHEMA).coalesce(1).write.mode("append") \
        .parquet(f"{folder}/football_matches.parquet")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_league_table_follows_corrected_scores(spark):
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")

    def table():
        return {r.team_id: (r.played, r.won, r.goals_for, r.points) for r in football_stream.stream_league_table(spark, folder).collect()}

    for i in range(2):
        _write_load(spark, folder, i)
    assert table() == {10: (2, 1, 2, 4), 20: (2, 0, 1, 1)}
    # Match 1 is corrected, match 2 is no longer finished.
    later = [("scheduled__4", "2025-01-12 06:00:00", _doc(1, "FINISHED", 2, 3)), ("scheduled__4", "2025-01-12 06:00:00", _doc(2, "POSTPONED", None, None))]
    spark.createDataFrame(later, SCHEMA).write.mode("append").parquet(f"{folder}/football_matches.parquet")
    assert table() == {10: (1, 0, 2, 0), 20: (1, 1, 3, 3)}


def _keep_newest(changes, stored):
    return changes.unionByName(stored).groupBy("id").agg(F.max("value").alias("value"))


def test_a_load_rewrites_only_the_parts_it_touches(spark, tmp_path):
    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "id long, value long")

    state = KeyedState(spark, f"{tmp_path}/state", "id long, value long", "id", parts=16)
    state.merge(rows(*[(i, 0) for i in range(200)]), 1, _keep_newest)
    before = state.folders()
    assert len(before) == 16
    state.merge(rows((3, 5), (3, 4), (999, 1)), 2, _keep_newest)
    changed = {part for part, path in state.folders().items() if path != before[part]}
    assert changed == set(state.touched(2)) and 1 <= len(changed) <= 2
    expected = {**{i: 0 for i in range(200)}, 3: 5, 999: 1}
    assert dict(map(tuple, state.read().collect())) == expected
    # The same version once more, and a version without changes, leave the same table.
    KeyedState(spark, f"{tmp_path}/state", "id long, value long", "id", parts=16).merge(rows((3, 5), (999, 1)), 2, _keep_newest)
    state.merge(rows(), 3, _keep_newest)
    assert dict(map(tuple, state.read().collect())) == expected
