"""The raw match feed read as a stream.

Every job reads the feed folder with Structured Streaming, keeps its progress
in a checkpoint and writes through either the exactly-once file sink or a
``foreachBatch`` step that writes under its batch id; stored state is split by
key, and a batch rewrites the parts it touches. Spark replays an unfinished
batch with the same id and the same rows, which replaces what it wrote, so a stop at any point followed by a restart neither loses nor
repeats rows.

Locations live under the session's checkpoint directory, keyed by job and
source folder, so running a job again over the same feed resumes it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.audit import split_invalid
from strata.operators.flatten import project_paths
from strata.operators.history import collapse_repeats, scd2_history
from strata.operators.profile import is_json_object
from strata.plans.football import DOC, LOADED_AT, MATCHES, PASS_THROUGH, PAYLOAD
from strata.plans.football_feeds import MATCH_CORE_PATHS
from strata.plans.football_gold import team_results
from strata.plans.football_history import STATE_SCHEMA, match_observations, newest_states
from strata.session import checkpoint_dir, configure
from strata.sources.keyed import KeyedState
from strata.sources.tables import Files

SCD2_TRACKED = ["status", "utc_ts", "full_time_home", "full_time_away"]


def feed_stream(spark: SparkSession, raw_dir: str, feed: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw feed as a streaming DataFrame.

    A feed stored as a folder is watched for new files; a feed stored as a
    single Parquet file is matched with a one-name glob, since the file
    source watches folders.
    """
    path = f"{raw_dir.rstrip('/')}/{feed}.parquet"
    schema = spark.read.parquet(path).schema
    source = path if Files(spark).is_folder(path) else f"{raw_dir.rstrip('/')}/{{{feed}.parquet}}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def job_location(spark: SparkSession, job: str, raw_dir: str) -> str:
    """Folder of one job over one source: checkpoint and output tables."""
    key = hashlib.sha1(Files(spark).qualified(raw_dir).encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{job}_{key}"


def run_until_caught_up(writer, location: str) -> None:
    """Process everything available, then stop."""
    query = (writer.option("checkpointLocation", f"{location}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_flatten_matches(spark: SparkSession, raw_dir: str,
            max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every raw match row, flattened by the fixed path list, to a
    bronze history table through the file sink."""
    configure(spark)
    location = job_location(spark, "flatten_matches", raw_dir)
    flat = project_paths(feed_stream(spark, raw_dir, MATCHES, max_files_per_trigger), DOC,
                         [tuple(p.split(".")) for p in MATCH_CORE_PATHS],
                         payload_key=PAYLOAD, keep=PASS_THROUGH)
    run_until_caught_up(flat.writeStream.format("parquet").outputMode("append")
                        .option("path", f"{location}/table"), location)
    return spark.read.parquet(f"{location}/table")


def stream_load_counts(spark: SparkSession, raw_dir: str,
            max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows and bad documents per scraper run of the streaming match feed.

    Each batch writes its per-run partial counts under its batch id; the
    result sums the partials, so a hot run is reduced per batch before the
    final shuffle.
    """
    configure(spark)
    location = job_location(spark, "load_counts", raw_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        bad = ~F.coalesce(is_json_object(DOC), F.lit(False))
        (batch.groupBy("run_id")
         .agg(F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad_documents"))
         .write.mode("overwrite").parquet(f"{location}/partials/batch={batch_id}"))

    stream = feed_stream(spark, raw_dir, MATCHES, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(write), location)
    partials = spark.read.schema("run_id string, rows bigint, bad_documents bigint, batch int") \
        .parquet(f"{location}/partials")
    return partials.groupBy("run_id").agg(F.sum("rows").alias("rows"),
                                          F.sum("bad_documents").alias("bad_documents"))


def stream_quarantine_invalid(spark: SparkSession, raw_dir: str,
            max_files_per_trigger: int | None = None) -> DataFrame:
    """Route invalid match documents to a quarantine table as they arrive;
    valid rows go on, flattened, to a bronze history table."""
    configure(spark)
    location = job_location(spark, "quarantine_matches", raw_dir)
    paths = [tuple(p.split(".")) for p in MATCH_CORE_PATHS]

    def write(batch: DataFrame, batch_id: int) -> None:
        valid, invalid = split_invalid(batch, DOC, PAYLOAD)
        (invalid.select(F.lit(MATCHES).alias("table_name"), "run_id",
                        F.col(LOADED_AT).cast("string").alias(LOADED_AT), "reason", DOC)
         .write.mode("overwrite").parquet(f"{location}/quarantine/batch={batch_id}"))
        (project_paths(valid, DOC, paths, payload_key=PAYLOAD, keep=PASS_THROUGH)
         .write.mode("overwrite").parquet(f"{location}/bronze/batch={batch_id}"))

    stream = feed_stream(spark, raw_dir, MATCHES, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(write), location)
    return (spark.read.schema("table_name string, run_id string, execution_date string, "
                              "reason string, data string, batch int")
            .parquet(f"{location}/quarantine").drop("batch"))


def match_states(spark: SparkSession, location: str) -> KeyedState:
    return KeyedState(spark, f"{location}/state", STATE_SCHEMA, "match_id")


def stream_latest_match_state(spark: SparkSession, raw_dir: str,
            max_files_per_trigger: int | None = None) -> DataFrame:
    """Current state of every match, upserted batch by batch: a row replaces
    the stored one only if it is a later observation."""
    configure(spark)
    location = job_location(spark, "latest_match_state", raw_dir)
    states = match_states(spark, location)

    def write(batch: DataFrame, batch_id: int) -> None:
        states.merge(match_observations(batch).where("match_id IS NOT NULL"), batch_id, newest_states)

    stream = feed_stream(spark, raw_dir, MATCHES, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(write), location)
    return states.read()


RECORD = ("played", "won", "drawn", "lost", "goals_for", "goals_against")
LEAGUE_SCHEMA = "match_id bigint, competition_id bigint, team_id bigint, " + ", ".join(f"{c} bigint" for c in RECORD)


def league_records(state: DataFrame, part: Column) -> DataFrame:
    """Records per competition and team within each part of the match states,
    with one of the match ids they come from."""
    finished = state.where(
        (F.col("status") == "FINISHED") & F.col("home_team_id").isNotNull()
        & F.col("away_team_id").isNotNull() & F.col("full_time_home").isNotNull()
        & F.col("full_time_away").isNotNull())
    return (team_results(finished).withColumn("played", F.lit(1)).groupBy(part, "competition_id", "team_id")
            .agg(F.min("match_id").alias("match_id"), *[F.sum(c).alias(c) for c in RECORD]))


def stream_league_table(spark: SparkSession, raw_dir: str,
            max_files_per_trigger: int | None = None) -> DataFrame:
    """A league table kept live from the match feed.

    Every batch upserts the match states and sums up again only the parts of
    them that it touched, so a corrected score replaces its old contribution.
    The table adds up the parts.
    """
    configure(spark)
    location = job_location(spark, "league_table", raw_dir)
    states = match_states(spark, location)
    records = KeyedState(spark, f"{location}/records", LEAGUE_SCHEMA, "match_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = states.merge(match_observations(batch).where("match_id IS NOT NULL"), batch_id, newest_states)
        records.replace(league_records(changed, states.part()), states.touched(batch_id), batch_id)

    stream = feed_stream(spark, raw_dir, MATCHES, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(write), location)
    return (records.read().groupBy("competition_id", "team_id").agg(*[F.sum(c).alias(c) for c in RECORD])
            .withColumn("points", 3 * F.col("won") + F.col("drawn")))


_OBSERVATION_SCHEMA = ("match_id bigint, load_ts timestamp, run_id string, status string, utc_ts timestamp, "
                       "full_time_home bigint, full_time_away bigint")
_HISTORY_SCHEMA = ("match_id bigint, status string, utc_ts timestamp, full_time_home bigint, "
                   "full_time_away bigint, valid_from timestamp, valid_to timestamp, "
                   "is_current boolean")


def stream_scd2_match_history(spark: SparkSession, raw_dir: str,
            max_files_per_trigger: int | None = None) -> DataFrame:
    """Type 2 match history kept from the stream.

    Each batch adds its distinct observations to those stored and rebuilds the
    history of the parts it touched. A late row that falls between earlier ones
    therefore splits or merges versions exactly as a full rebuild would.
    """
    configure(spark)
    location = job_location(spark, "scd2_match_history", raw_dir)
    observed = KeyedState(spark, f"{location}/observations", _OBSERVATION_SCHEMA, "match_id")
    history = KeyedState(spark, f"{location}/history", _HISTORY_SCHEMA, "match_id")

    def add(new: DataFrame, stored: DataFrame) -> DataFrame:
        return collapse_repeats(new.select(*stored.columns).unionByName(stored), ["match_id"], "load_ts", "run_id", SCD2_TRACKED)

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = observed.merge(match_observations(batch).where("match_id IS NOT NULL"), batch_id, add)
        history.replace(scd2_history(changed, ["match_id"], SCD2_TRACKED, "load_ts", "run_id"), observed.touched(batch_id), batch_id)

    stream = feed_stream(spark, raw_dir, MATCHES, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(write), location)
    return history.read()
