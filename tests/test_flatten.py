import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.discovery import discover_paths, explode_nodes
from strata.operators.flatten import flatten_json
from strata.operators.snapshots import filter_latest_load


def _raw(spark, rows):
    return spark.createDataFrame(rows, "run_id string, execution_date string, data string")


# Envelopes with a payload under raw_json, made up for the tests.
DOCS = [
    ("r1", "2025-05-30 06:00:00", json.dumps({"season": 2024, "raw_json": {
        "id": 1, "status": "FINISHED", "team": {"id": 7, "name": "A"},
        "score": {"fullTime": {"home": 1, "away": 0}}, "odds": {"msg": "x"}}})),
    ("r2", "2025-05-31T06:00:00+00:00", json.dumps({"season": "2024", "raw_json": {
        "id": 2, "status": "TIMED", "team": {"id": 8, "name": "B"},
        "score": {"fullTime": {"home": None, "away": None}}, "extra": [1, 2]}})),
    ("r3", "2025-05-31T08:00:00+02:00", json.dumps({"season": 2024, "raw_json": {
        "id": 3, "status": "FINISHED", "team": {}, "score": None}})),
    ("r4", None, "{truncated"),
    ("r5", "2025-05-31 07:00:00", None),
]


def test_levels_one_keeps_top_level_keys(spark):
    out = flatten_json(_raw(spark, DOCS), "data", payload_key="raw_json",
                       keep=["run_id"], levels=1)
    assert out.columns == ["run_id", "season", "extra", "id", "odds", "score", "status", "team"]
    assert out.count() == len(DOCS)
    row = out.where("run_id = 'r1'").first()
    assert row["team"] is None and row["status"] == "FINISHED"


def test_levels_three_replaces_objects(spark):
    out = flatten_json(_raw(spark, DOCS), "data", payload_key="raw_json", ignore=["odds"],
                       levels=3, max_depth=3)
    assert out.columns == ["season", "extra", "id", "score__fulltime__away",
                           "score__fulltime__home", "status", "team__id", "team__name"]
    got = {r["id"]: r["score__fulltime__home"] for r in out.where("id is not null").collect()}
    assert got == {"1": "1", "2": None, "3": None}


def test_latest_day_keeps_every_load_of_that_day(spark):
    raw = _raw(spark, DOCS)
    newest = filter_latest_load(raw, "execution_date")
    # r3 is 06:00 UTC on 2025-05-31; r5 has no document but is still a row of the day.
    assert sorted(r.run_id for r in newest.collect()) == ["r2", "r3", "r5"]


def test_day_filter_taken_before_the_predicate(spark):
    raw = _raw(spark, DOCS)
    finished = F.expr("try_variant_get(try_parse_json(data), '$.raw_json.status', 'string')") \
        == "TIMED"
    out = flatten_json(raw, "data", payload_key="raw_json", where=finished, levels=1,
                       latest_by="execution_date")
    assert [r["id"] for r in out.collect()] == ["2"]


def test_explicit_paths_skip_discovery(spark):
    out = flatten_json(_raw(spark, DOCS), "data", payload_key="raw_json",
                       paths=["team.name", "status"], keep=["run_id"])
    assert out.columns == ["run_id", "team__name", "status"]
    assert out.count() == len(DOCS)


def test_name_collision_raises(spark):
    rows = [("r", "2025-01-01", json.dumps({"raw_json": {"a b": 1, "a-b": 2}}))]
    try:
        flatten_json(_raw(spark, rows), "data", payload_key="raw_json")
    except ValueError as e:
        assert "a_b" in str(e)
    else:
        raise AssertionError("collision not detected")


def _walk(obj, prefix=()):
    for k, v in obj.items():
        path = prefix + (k,)
        if isinstance(v, dict) and v:
            yield from _walk(v, path)
        else:
            yield path


leaf = st.one_of(st.none(), st.integers(-5, 5), st.text("ab", max_size=2), st.booleans())
keys = st.sampled_from(["a", "b", "c", "d"])
objects = st.recursive(leaf, lambda inner: st.dictionaries(keys, inner, max_size=3), max_leaves=8)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.dictionaries(keys, objects, max_size=3), min_size=1, max_size=6))
def test_discovery_matches_python_walk(spark, docs):
    df = spark.createDataFrame([(json.dumps(d),) for d in docs], "j string").repartition(3)
    found = {tuple(r["path"]) for r in discover_paths(df, "j", levels=16).collect()}
    expected = set()
    for d in docs:
        expected |= set(_walk(d))
    # A path that is a non-empty object in some row is replaced by its children.
    branches = {p[:i] for p in expected for i in range(1, len(p))}
    assert found == expected - branches


def nested(levels):
    doc = {"leaf": 1}
    for _ in range(levels - 1):
        doc = {"k": doc}
    return json.dumps({"raw_json": doc})


def test_documents_of_one_shape_are_walked_once(spark):
    docs = [{"id": i, "raw_json": {"a`b: <x>": {"c": 2.5}, "OBJECT": [{"in": {"array": i}}, i], "e": {}, "": None, "é": True}}
            for i in range(50)]
    nodes = explode_nodes(_raw(spark, [("r", None, json.dumps(d)) for d in docs]), "data", payload_key="raw_json",
                          ignore=["id"]).where("kind <> 'number'").collect()
    assert {(tuple(n.path), n.kind, n.branch, n.documents) for n in nodes} == {
        (("a`b: <x>",), "object", True, 50), (("OBJECT",), "array", False, 50), (("e",), "object", False, 50),
        (("",), "null", False, 50), (("é",), "boolean", False, 50)} and len(nodes) < 50


def test_keys_with_dots_quotes_and_objects_in_the_envelope(spark):
    doc = {"meta": {"a": 1}, "v": 2, "raw_json": {"a.b": "dot", 'say "hi"': {"it's?": "q"}, "back\\slash": 3, "deep": {"x": {"y": 1}}}}
    out = flatten_json(_raw(spark, [("r", None, json.dumps(doc))]), "data", payload_key="raw_json", levels=3, max_depth=2)
    row = out.first().asDict()
    assert list(row) == ["meta", "v", "a__b", "back\\slash", "deep__x", 'say_"hi"__it\'s?']
    assert list(row.values()) == [None, "2", "dot", "3", None, "q"]


def test_newest_day_in_one_file_is_dealt_to_many_tasks(spark, tmp_path):
    text = F.concat(*[F.sha2(F.concat("id", F.lit(f"-{part}")), 512) for part in range(8)])
    spark.range(20000).select(F.lit("2025-05-31 06:00:00").alias("execution_date"), text.alias("data")
                              ).coalesce(1).write.parquet(f"{tmp_path}/feed")
    newest = filter_latest_load(spark.read.parquet(f"{tmp_path}/feed"), "execution_date")
    dealt = newest.groupBy(F.spark_partition_id().alias("task")).agg(
        F.count("*").alias("documents"), F.sum(F.length("data")).alias("characters")).collect()
    assert len(dealt) > 1
    assert sum(r.documents for r in dealt) == 20000


def test_fields_that_hold_objects_in_some_rows_give_text_only_elsewhere(spark):
    docs = [{"a": 1, "b": "x", "c": {"d": {"e": 1}}}, {"a": [1], "b": 2.50, "c": {"d": "{y}"}}, {"a": "[z]", "b": None, "c": 3}]
    rows = [(str(i), "2025-01-01", json.dumps({"k": i, "raw_json": doc})) for i, doc in enumerate(docs)]
    out = flatten_json(_raw(spark, rows), "data", payload_key="raw_json", levels=2, max_depth=2)
    assert sorted(tuple(r) for r in out.select("k", "a", "b", "c__d").collect()) == [
        ("0", "1", "x", None), ("1", None, "2.5", "{y}"), ("2", "[z]", None, None)]
    types_looked_at = out._jdf.queryExecution().analyzed().toString().count("schema_of_variant")
    assert types_looked_at == 2
