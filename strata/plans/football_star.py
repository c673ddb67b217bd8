"""The football source as facts and dimensions over all loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.json import json_field, json_scalar
from strata.functions.scalars import cast_int64
from strata.operators.history import latest_per_key
from strata.operators.modelling import broken_keys, with_inferred_members
from strata.operators.snapshots import filter_latest_load
from strata.plans.football import COMPETITIONS, LOADED_AT, PAYLOAD, SILVER, TEAMS, TOP_SCORERS
from strata.plans.football_gold import match_fact
from strata.plans.football_history import observations
from strata.session import configure
from strata.sources.raw import read_feed
from strata.sources.tables import replace_table

PLAYER_ATTRIBUTES = {"name": "string", "date_of_birth": "date", "nationality": "string", "position": "string", "team_id": "bigint"}


def _payload(*path: str):
    return lambda doc: json_scalar(doc, [PAYLOAD, *path])


def _number(*path: str):
    return lambda doc: cast_int64(json_scalar(doc, [PAYLOAD, *path]))


def _person(value: Column) -> list[Column]:
    """Id and attributes of a player object."""
    return [cast_int64(json_scalar(value, ["id"])).alias("player_id"), json_scalar(value, ["name"]).alias("name"),
            json_scalar(value, ["dateOfBirth"]).try_cast("date").alias("date_of_birth"),
            json_scalar(value, ["nationality"]).alias("nationality"), json_scalar(value, ["position"]).alias("position")]


def player_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per player of any squad or scorer list, each attribute with its newest known value.

    Of equally new values that of the scorer feed counts, then the one of the
    greater run, then the greater. All five are picked in one aggregation that
    Spark begins before the shuffle.
    """
    configure(spark)
    scorers = observations(read_feed(spark, raw_dir, TOP_SCORERS), {
        "player": lambda doc: json_field(doc, [PAYLOAD, "player"]), "team_id": _number("team", "id")})
    squads = observations(read_feed(spark, raw_dir, TEAMS), {
        "players": lambda doc: json_field(doc, [PAYLOAD, "squad"]).try_cast("array<variant>"), "team_id": _number("id")})
    squads = squads.select("run_id", "load_ts", "team_id", F.explode("players").alias("player"))
    seen = reduce(DataFrame.unionByName, [
        rows.select("run_id", "load_ts", F.lit(rank).alias("feed"), *_person(F.col("player")), "team_id")
        for rank, rows in ((1, scorers), (0, squads))])

    def newest(name: str) -> Column:
        value = F.struct("load_ts", "feed", "run_id", F.col(name).alias("value"))
        return F.max(F.when(F.col(name).isNotNull(), value))["value"].alias(name)

    return seen.where("player_id IS NOT NULL").groupBy("player_id").agg(*[newest(a) for a in PLAYER_ATTRIBUTES])


def scorer_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The newest day's record of every scorer: keys and measures only."""
    newest = filter_latest_load(read_feed(configure(spark), raw_dir, TOP_SCORERS), LOADED_AT)
    measures = {"team_id": ("team", "id"), "goals": ("goals",), "assists": ("assists",), "penalties": ("penalties",),
                "played_matches": ("playedMatches",)}
    rows = observations(newest, {"player_id": _number("player", "id"), **{n: _number(*p) for n, p in measures.items()}})
    return latest_per_key(rows, ["player_id"], "load_ts", "run_id", list(measures)).select("player_id", *measures)


def named_dimension(spark: SparkSession, raw_dir: str, feed: str, key: str) -> DataFrame:
    """One row per payload id of a feed, with the name from its latest row."""
    rows = observations(read_feed(configure(spark), raw_dir, feed), {key: _number("id"), "name": _payload("name")})
    return latest_per_key(rows, [key], "load_ts", "run_id", ["name"]).select(key, "name")


def build_star_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store two fact and three dimension tables in which every fact key finds one dimension row.

    Returns rows per table, and how many of them only stand for keys that no
    feed describes. Fails if a key finds no row or several.
    """
    facts = {"fact_match": match_fact(spark, raw_dir), "fact_scorer": scorer_fact(spark, raw_dir)}
    facts = {name: replace_table(rows, SILVER, name) for name, rows in facts.items()}
    dimensions = {
        "dim_player": (player_dimension(spark, raw_dir), "player_id", [("fact_scorer", "player_id")]),
        "dim_team": (named_dimension(spark, raw_dir, TEAMS, "team_id"), "team_id",
                     [("fact_match", "home_team_id"), ("fact_match", "away_team_id"), ("fact_scorer", "team_id")]),
        "dim_competition": (named_dimension(spark, raw_dir, COMPETITIONS, "competition_id"), "competition_id",
                            [("fact_match", "competition_id")]),
    }
    report = [(name, rows.count(), 0) for name, rows in facts.items()]
    for name, (rows, key, uses) in dimensions.items():
        keys = reduce(DataFrame.union, [facts[fact].select(column) for fact, column in uses])
        written = Observation()
        rows = with_inferred_members(rows, key, keys).observe(
            written, F.count("*").alias("rows"), F.count_if("inferred").alias("inferred"))
        stored = replace_table(rows.drop("inferred"), SILVER, name)
        if not broken_keys(stored, key, keys).isEmpty():
            raise ValueError(f"{name}: some fact keys don't find exactly one row")
        report.append((name, written.get["rows"], written.get["inferred"]))
    return spark.createDataFrame(report, "table_name string, row_count bigint, inferred_rows bigint")
