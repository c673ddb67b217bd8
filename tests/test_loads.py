"""Stored state and bronze tables over feeds that keep receiving loads; all rows are invented."""

import json

import pytest
from pyspark.sql import functions as F

from strata.plans import football_audit
from strata.sources.raw import read_feed
from strata.sources.tables import stored_table

RAW = "run_id string, execution_date string, data string"


def match(number, status, home=None):
    return json.dumps({"match_id": number, "raw_json": {
        "status": status, "utcDate": "2025-01-05T12:00:00Z", "competition": {"id": 1},
        "homeTeam": {"id": 10}, "awayTeam": {"id": 11}, "score": {"fullTime": {"home": home, "away": 0}}}})


def test_invalid_rows_go_aside_and_valid_rows_on(spark, tmp_path):
    team = json.dumps({"team_id": 7, "raw_json": {"id": 7, "coach": {"name": "Ann"}}})
    rows = [("a", "2025-01-01 06:00:00", team), ("b", "2025-01-02 06:00:00", team), ("b", "2025-01-02 06:00:00", team),
            ("b", "2025-01-02 07:00:00", None), ("b", "2025-01-02 07:00:00", "{cut"),
            ("a", "2025-01-01 06:00:00", json.dumps({"only": 1, "raw_json": None}))]
    spark.createDataFrame(rows, RAW).write.parquet(f"{tmp_path}/football_teams.parquet")
    got = football_audit.bronze_teams_quarantined(spark, str(tmp_path))
    assert got.columns == ["run_id", "execution_date", "team_id", "coach__name", "id"]
    assert [tuple(r) for r in got.collect()] == [("b", "2025-01-02 06:00:00", "7", "Ann", "7")] * 2
    aside = stored_table(spark, "qrn_football", "qrn_football__teams").collect()
    assert sorted((r.run_id, r.reason) for r in aside) == [("a", "no_payload"), ("b", "null_data"), ("b", "unparseable")]


def test_odd_documents_of_every_feed_are_kept_aside(spark, tmp_path):
    good, day = '{"raw_json": {"payload_id": 7}}', "2025-01-02 06:00:00"
    # Deliberately broken documents, made up for this test.
    odd = {None: "null_data", "": "unparseable", "{cut": "unparseable", "[]": "unparseable", '"x"': "unparseable", "null": "unparseable",
           "{}": "no_payload", '{"raw_json": null}': "no_payload", '{"raw_json": [{}]}': "no_payload"}
    for feed in football_audit.FEEDS:
        bad = [] if feed == "football_teams" else [("b", None if text else day, text) for text in odd] * 2
        rows = [] if feed == "football_standings" else [("b", day, good), ("b", day, good), ("b", day, '{"raw_json": {}}'), ("a", None, good), *bad]
        spark.createDataFrame(rows, RAW).write.parquet(f"{tmp_path}/{feed}.parquet")
    aside = football_audit.quarantine_invalid_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, aside), key=str) == sorted(
        [(feed, "b", None if text else day, reason, text) for text, reason in odd.items()
         for feed in ("football_matches", "football_top_scorers", "football_competitions")] * 2, key=str)
    assert stored_table(spark, "brz_football", "brz_football__standings_valid").count() == 0
    for feed in ("teams", "matches"):
        valid = stored_table(spark, "brz_football", f"brz_football__{feed}_valid")
        assert sorted(map(tuple, valid.select("run_id", "execution_date", "payload_id").collect()), key=str) == [
            ("b", day, "7"), ("b", day, "7"), ("b", day, None)]


def test_each_document_is_parsed_once_to_separate_invalid_ones(spark, tmp_path, monkeypatch):
    rows = [("a", "2025-01-01 06:00:00", '{"raw_json": {"id": 1}}')] * 5 + [("b", "2025-01-02 06:00:00", '{"raw_json": {"id": 2}}')] * 2
    spark.createDataFrame(rows, RAW).write.parquet(f"{tmp_path}/football_teams.parquet")
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    monkeypatch.setattr(football_audit, "read_feed", lambda *a: read_feed(*a).withColumn("data", counted("data")))
    assert football_audit.bronze_teams_quarantined(spark, str(tmp_path)).count() == 2
    # All documents once, and once more those of the newest day, which are flattened.
    assert read.value == 7 + 2
