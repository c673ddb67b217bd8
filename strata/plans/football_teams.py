"""Squads over time and one record per team for serving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.json import json_field, json_scalar, with_document
from strata.functions.scalars import cast_int64, load_timestamp
from strata.plans.football import DOC, LOADED_AT, MATCHES, PAYLOAD, TEAMS, TOP_SCORERS
from strata.plans.football_gold import league_table_of, match_fact
from strata.plans.football_history import latest_match_state, observations
from strata.session import configure
from strata.sources.raw import read_feed


def _number(value: Column, *path: str) -> Column:
    return cast_int64(json_scalar(value, path))


def _squad(doc: Column) -> Column:
    return json_field(doc, [PAYLOAD, "squad"]).try_cast("array<variant>")


def squad_membership_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per team, player and unbroken stay in its squad.

    All rows of a team with one load instant are one observation. A stay ends
    with the team's next observation that lacks the player; a missing squad is
    no observation, an empty one ends every stay.
    """
    configure(spark)
    ids = lambda doc: F.transform(_squad(doc), lambda player: _number(player, "id"))
    seen = observations(read_feed(spark, raw_dir, TEAMS), {"team_id": lambda doc: _number(doc, PAYLOAD, "id"), "players": ids})
    by_time = Window.partitionBy("team_id").orderBy("load_ts")
    squads = (seen.dropna(subset=["team_id", "players"]).groupBy("team_id", "load_ts")
              .agg(F.array_distinct(F.flatten(F.collect_set("players"))).alias("players"))
              .select("team_id", "load_ts", "players", F.row_number().over(by_time).alias("n"), F.lead("load_ts").over(by_time).alias("next_ts")))
    members = squads.select("team_id", "load_ts", "n", "next_ts", F.explode("players").alias("player_id")).where("player_id IS NOT NULL")
    stay = F.col("n") - F.row_number().over(Window.partitionBy("team_id", "player_id").orderBy("n"))
    return (members.withColumn("stay", stay).groupBy("team_id", "player_id", "stay")
            .agg(F.min("load_ts").alias("valid_from"), F.max_by("next_ts", "n").alias("valid_to"))
            .select("team_id", "player_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")))


def latest_documents(raw: DataFrame, *key: str) -> DataFrame:
    """(id, __doc) of the latest row per payload id at ``key``: by load instant, then run, then text."""
    rows = raw.select("run_id", load_timestamp(LOADED_AT).alias("load_ts"), DOC).where("load_ts IS NOT NULL")
    parsed = with_document(rows, DOC, keep=["run_id", "load_ts", DOC], objects_only=True)
    latest = (parsed.select(_number(F.col("__doc"), PAYLOAD, *key).alias("id"), F.struct("load_ts", "run_id", DOC).alias("row"))
              .where("id IS NOT NULL").groupBy("id").agg(F.max("row").alias("row")).select("id", f"row.{DOC}"))
    return with_document(latest, DOC, keep=["id"])


def _list(rows: DataFrame, name: str, order: list[Column], *fields: str) -> DataFrame:
    """(team_id, name): the rows of each team as an array of structs in the given order."""
    entry = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)], F.struct(*fields).alias("entry"))
    return rows.groupBy("team_id").agg(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["entry"]).alias(name))


def _sides(matches: DataFrame, *keep: str) -> DataFrame:
    """Each match once per team, with the opponent and the goals of both."""
    def side(own: str, other: str) -> Column:
        return F.struct(F.col(f"{own}_team_id").alias("team_id"), F.col(f"{other}_team_id").alias("opponent_id"),
                        F.lit(own == "home").alias("is_home"), F.col(f"full_time_{own}").alias("goals_for"),
                        F.col(f"full_time_{other}").alias("goals_against"))
    return matches.select(*keep, F.inline(F.array(side("home", "away"), side("away", "home"))))


def team_profiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One nested record per team: details, squad with goals, table places, results and coming fixtures."""
    configure(spark)
    doc = F.col("__doc")
    details = latest_documents(read_feed(spark, raw_dir, TEAMS), "id").select(
        F.col("id").alias("team_id"), *[json_scalar(doc, [PAYLOAD, *path]).alias(name) for name, path in
                                        (("name", ["name"]), ("venue", ["venue"]), ("coach_name", ["coach", "name"]))], _squad(doc).alias("players"))
    goals = latest_documents(read_feed(spark, raw_dir, TOP_SCORERS), "player", "id").select(
        F.col("id").alias("player_id"), _number(doc, PAYLOAD, "goals").alias("goals"))
    player = F.col("player")
    squad = (details.select("team_id", F.posexplode("players").alias("pos", "player"))
             .select("team_id", _number(player, "id").alias("player_id"),
                     F.struct("pos", *[json_scalar(player, [c]).alias(c) for c in ("name", "position")]).alias("first"))
             .where("player_id IS NOT NULL").groupBy("team_id", "player_id").agg(F.min("first").alias("first"))
             .select("team_id", "player_id", "first.name", "first.position").join(goals, "player_id", "left"))

    fact = match_fact(spark, raw_dir)
    newest_load = read_feed(spark, raw_dir, MATCHES).agg(F.max(load_timestamp(LOADED_AT))).first()[0]
    coming = latest_match_state(spark, raw_dir).where(F.col("status").isin("SCHEDULED", "TIMED") & (F.col("utc_ts") > F.lit(newest_load)))
    late = F.col("match_ts").isNull()
    lists = [
        _list(squad, "squad", [F.col("player_id")], "player_id", "name", "position", "goals"),
        _list(league_table_of(fact), "tables", [F.col("competition_id"), F.col("season")], "competition_id", "season", "rank", "points"),
        _list(_sides(fact, "match_id", "match_ts"), "results", [late, -F.unix_micros("match_ts"), F.col("match_id")],
              "match_id", "match_ts", "opponent_id", "is_home", "goals_for", "goals_against"),
        _list(_sides(coming, "match_id", "utc_ts"), "fixtures", [F.col("utc_ts"), F.col("match_id")], "match_id", "utc_ts", "opponent_id", "is_home"),
    ]
    profiles = details.drop("players")
    for rows in lists:
        name = rows.columns[1]
        profiles = profiles.join(rows, "team_id", "left").withColumn(name, F.coalesce(name, F.array().cast(rows.schema[name].dataType)))
    return profiles
