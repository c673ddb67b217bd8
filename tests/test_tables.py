"""Stored tables stay readable while they are rebuilt; all rows are invented."""

import pytest

from strata.sources.tables import replace_table, stored_table, table_builds, table_source


def test_reader_of_an_old_build_finishes_after_a_rebuild(spark):
    replace_table(spark.range(5), "tst_tables", "numbers")
    by_name, by_build = spark.table("tst_tables.numbers"), stored_table(spark, "tst_tables", "numbers")
    replace_table(spark.sql("SELECT 'x' AS name"), "tst_tables", "numbers")
    assert by_name.count() == by_build.count() == 5
    assert [tuple(r) for r in spark.table("tst_tables.numbers").collect()] == [("x",)]
    assert stored_table(spark, "tst_tables", "numbers").columns == ["name"]
    assert len(table_builds(spark, "tst_tables", "numbers")) == 2


def test_a_stopped_build_changes_nothing(spark):
    replace_table(spark.range(3), "tst_tables", "kept")
    with pytest.raises(Exception, match="stop"):
        replace_table(spark.range(9).selectExpr("IF(id = 8, raise_error('stop'), id) AS id"), "tst_tables", "kept")
    assert spark.table("tst_tables.kept").count() == stored_table(spark, "tst_tables", "kept").count() == 3


def test_source_and_comments_are_stored(spark):
    replace_table(spark.range(1), "tst_tables", "described", source="feed a", comments={"id": "running number"})
    assert table_source(spark, "tst_tables", "described") == "feed a"
    for df in (spark.table("tst_tables.described"), stored_table(spark, "tst_tables", "described")):
        assert df.schema["id"].metadata["comment"] == "running number"
    assert spark.catalog.listColumns("tst_tables.described")[0].description == "running number"
    assert table_source(spark, "tst_tables", "absent") is None
    with pytest.raises(ValueError, match="not been stored"):
        stored_table(spark, "tst_tables", "absent")
