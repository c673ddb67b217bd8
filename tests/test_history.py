import datetime as dt
import random

from strata.operators.history import (
    latest_per_key,
    scd2_apply_snapshot,
    scd2_history,
    transitions,
)
from strata.operators.modelling import deduplicate_latest, handle_nulls

SCHEMA = "k long, ts timestamp, run string, v string"


def _ts(day, hour=6):
    return dt.datetime(2025, 1, day, hour)


def _brute_scd2(rows):
    """Type 2 versions computed row by row in Python."""
    obs = {}
    for k, ts, run, v in rows:
        if k is None or ts is None:
            continue
        obs.setdefault(k, {})[(ts, run)] = max(obs.get(k, {}).get((ts, run), v) or "", v or "") or None
    out = []
    for k, seen in obs.items():
        versions = []
        for (ts, _), v in sorted(seen.items()):
            if not versions or versions[-1][1] != v:
                versions.append((ts, v))
        for i, (ts, v) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            out.append((k, v, ts, end, end is None))
    return sorted(out, key=lambda r: (r[0], r[2]))


def _rows(seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(60):
        k = rnd.choice([1, 2, 3, None])
        day = rnd.randint(1, 9)
        rows.append((k, _ts(day), f"run{day}", rnd.choice(["a", "b", None])))
    rows += rows[:5]  # exact repeats
    return rows


def test_scd2_matches_brute_force(spark):
    for seed in range(3):
        rows = _rows(seed)
        df = spark.createDataFrame(rows, SCHEMA).repartition(4)
        got = sorted(((r.k, r.v, r.valid_from, r.valid_to, r.is_current)
                      for r in scd2_history(df, ["k"], ["v"], "ts", "run").collect()),
                     key=lambda r: (r[0], r[2]))
        assert got == _brute_scd2(rows)


def test_snapshot_folding_equals_rebuild_and_is_idempotent(spark):
    history_rows = [(1, _ts(1), "r1", "a"), (1, _ts(2), "r2", "b"), (2, _ts(1), "r1", "x"),
                    (3, _ts(2), "r2", "z")]
    snapshot_rows = [(1, _ts(5), "r5", "b"), (2, _ts(5), "r5", "y"), (4, _ts(5), "r5", "n")]
    hist = scd2_history(spark.createDataFrame(history_rows, SCHEMA), ["k"], ["v"], "ts", "run")
    snap = spark.createDataFrame(snapshot_rows, SCHEMA)
    once = scd2_apply_snapshot(hist, snap, ["k"], ["v"], "ts")
    twice = scd2_apply_snapshot(once, snap, ["k"], ["v"], "ts")
    rebuilt = scd2_history(spark.createDataFrame(history_rows + snapshot_rows, SCHEMA),
                           ["k"], ["v"], "ts", "run")

    def rows_of(df):
        return sorted(tuple(r) for r in df.select("k", "v", "valid_from", "valid_to",
                                                  "is_current").collect())

    assert rows_of(once) == rows_of(rebuilt)
    assert rows_of(twice) == rows_of(once)
    # Key 3 is absent from the snapshot and stays open.
    assert [r.is_current for r in once.where("k = 3").collect()] == [True]


def test_latest_per_key_never_lets_an_older_load_win(spark):
    rows = [(1, _ts(3), "r3", "new"), (1, _ts(2), "r9", "backfill"), (1, _ts(3), "r1", "tie")]
    got = latest_per_key(spark.createDataFrame(rows, SCHEMA), ["k"], "ts", "run", ["v"]).first()
    assert (got.run, got.v) == ("r3", "new")


def test_transitions_count_null_as_a_value(spark):
    rows = [(1, _ts(1), "r1", "a"), (1, _ts(2), "r2", None), (1, _ts(2), "r2", None),
            (1, _ts(3), "r3", None), (1, _ts(4), "r4", "a")]
    got = transitions(spark.createDataFrame(rows, SCHEMA), ["k"], "ts", "run", "v").collect()
    assert [(r.from_v, r.to_v) for r in got] == [("a", None), (None, "a")]


def test_deduplicate_latest_and_nulls(spark):
    df = spark.createDataFrame([(1, "b", 2), (1, "a", 3), (2, None, 1), (None, "z", 9)],
                               "k long, s string, n long")
    got = sorted(tuple(r) for r in deduplicate_latest(df, ["k"], ["n"]).collect()
                 if r.k is not None)
    assert got == [(1, "a", 3), (2, None, 1)]
    filled = handle_nulls(df, defaults={"s": "?"}, required=["k"]).collect()
    assert sorted((r.k, r.s) for r in filled) == [(1, "a"), (1, "b"), (2, "?")]
