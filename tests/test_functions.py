import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import cast_int64, json_scalar, load_day, result_label, safe_divide
from strata.functions.json import document
from strata.operators.flatten import column_name, project_paths


def _scalars(spark, text, path):
    df = spark.createDataFrame([(text,)], "j string")
    return df.select(json_scalar(document("j"), path).alias("v")).first()["v"]


@pytest.mark.parametrize("text,path,expected", [
    ('{"a": "x"}', ["a"], "x"),
    ('{"a": 3}', ["a"], "3"),
    ('{"a": true}', ["a"], "true"),
    ('{"a": null}', ["a"], None),
    ('{"a": {"b": 1}}', ["a"], None),
    ('{"a": [1, 2]}', ["a"], None),
    ('{"a": {"b": 1}}', ["a", "b"], "1"),
    ('{"a": 1}', ["missing"], None),
    ('{"a.b": 5}', ["a.b"], "5"),
    ('{"a": 1', ["a"], None),
])
def test_json_scalar(spark, text, path, expected):
    assert _scalars(spark, text, path) == expected


def test_keys_that_no_path_can_name_are_read(spark):
    text = '{"x": {"a\\"b": {"c": 5}, "d?": "q", "": 1}}'
    assert _scalars(spark, text, ["x", 'a"b', "c"]) == "5"
    assert _scalars(spark, text, ["x", "d?"]) == "q"
    assert _scalars(spark, text, ["x", ""]) == "1"
    assert _scalars(spark, text, ["x", 'no"key', "c"]) is None


def test_column_name_rules():
    assert column_name(("homeTeam", "shortName")) == "hometeam__shortname"
    assert column_name(("a b", "c-d")) == "a_b__c_d"


def test_cast_int64_is_strict(spark):
    df = spark.createDataFrame([("3",), (None,)], "s string")
    assert [r[0] for r in df.select(cast_int64("s")).collect()] == [3, None]
    bad = spark.createDataFrame([("3.5",)], "s string")
    with pytest.raises(Exception):
        bad.select(cast_int64("s")).collect()


def test_load_day_converts_offsets(spark):
    # A local time after midnight at +02:00 falls on the previous UTC day.
    rows = [("2025-05-31T01:30:00+02:00",), ("2024-09-01 06:00:00",), ("garbage",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(load_day("t")).collect()]
    assert got == [dt.date(2025, 5, 30), dt.date(2024, 9, 1), None, None]


def test_safe_divide_and_labels(spark):
    df = spark.createDataFrame([(1, 0, "HOME_TEAM"), (1, 4, "DRAW"), (None, 2, "OTHER")],
                               "a long, b long, w string")
    got = df.select(safe_divide("a", "b").alias("r"), result_label("w").alias("l")).collect()
    assert [(r.r, r.l) for r in got] == [(None, "Home Win"), (0.25, "Draw"), (None, None)]


def test_numbers_come_back_as_written(spark):
    numbers = ["2.0", "1.50", "1e3", "-0", "-0.0", "1E+2", "12345678901234567890123456789012345678901234", "7", "0.5"]
    doc = '{"a": "2.0, \\" 1.50", "n": {' + ", ".join(f'"k{i}" :{n}' for i, n in enumerate(numbers)) + '}, "z": [1.0, {"y": 2.0}]}'
    broken = ['{"a": 01.0}', '{"a": 1.0, 5: 2}', '{"a": 1.}', '{"a": 1.0', '{"a": 1.0 2.0}', '{"a": tru1.0}']
    rows = spark.createDataFrame([(t,) for t in [doc, *broken, None]], "j string")
    paths = [("a",), *(("n", f"k{i}") for i in range(len(numbers)))]
    first, *others = project_paths(rows, "j", paths).collect()
    assert list(first) == ['2.0, " 1.50', *numbers]
    assert all(value is None for row in others for value in row)
