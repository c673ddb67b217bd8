from pyspark.sql import functions as F

from strata.operators.audit import split_invalid
from strata.operators.quality import (
    check_accepted_values,
    check_business_rule,
    check_not_null,
    check_relationships,
    check_single_value_per_group,
    check_suite_report,
    check_unique,
)


def test_checks_find_known_violations(spark):
    df = spark.createDataFrame(
        [(1, "A", "TOTAL", 3, 1, 0), (1, "A ", "TOTAL", 4, 1, 0), (2, None, "BOTH", None, 0, 0),
         (None, "C", "HOME", 0, 0, 0)],
        "id long, name string, kind string, points long, won long, drawn long")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    report = check_suite_report({
        "not_null": check_not_null(df, "name"),
        "unique": check_unique(df, "id"),
        "accepted": check_accepted_values(df, "kind", ["TOTAL", "HOME", "AWAY"]),
        "relationships": check_relationships(df, "id", parent, "id"),
        "single": check_single_value_per_group(df, "id", "name"),
        "rule": check_business_rule(df, F.col("points") == 3 * F.col("won") + F.col("drawn")),
        "clean": check_not_null(df, "kind"),
    })
    got = {r.check_name: (r.failures, r.passed) for r in report.collect()}
    assert got == {"not_null": (1, False), "unique": (1, False), "accepted": (1, False),
                   "relationships": (1, False), "single": (1, False), "rule": (1, False),
                   "clean": (0, True)}


def test_invalid_documents_are_told_apart_in_one_parse(spark):
    rows = [(1, None), (2, "{cut"), (3, "[1]"), (4, '{"p": null}'), (5, '{"p": [1]}'), (6, '{"p": {}}'), (7, "{}")]
    valid, invalid = split_invalid(spark.createDataFrame(rows, "id int, doc string"), "doc", "p")
    assert [tuple(r) for r in valid.collect()] == [(6, '{"p": {}}')]
    assert {r.id: r.reason for r in invalid.collect()} == {
        1: "null_data", 2: "unparseable", 3: "unparseable", 4: "no_payload", 5: "no_payload", 7: "no_payload"}
    assert valid._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") == 1
