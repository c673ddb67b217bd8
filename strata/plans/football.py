"""The football source: raw scraper feeds -> bronze -> silver.

Every raw feed has ``run_id``, ``execution_date`` and ``data``, a JSON
envelope whose ``raw_json`` key holds the payload. Bronze keeps the newest
load day and flattens the documents with the generic flattener; silver
renames, types and derives business fields in one projection, with no
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.json import document, json_scalar
from strata.functions.scalars import (
    cast_int64,
    int_difference,
    load_day,
    result_label,
    safe_divide,
    utc_date,
    utc_timestamp,
)
from strata.operators.flatten import project_paths
from strata.operators.snapshots import filter_latest_load
from strata.plans.silver_columns import SILVER_COLUMNS
from strata.session import configure
from strata.sources.declared import read_declarations, refresh_bronze, store_bronze
from strata.sources.raw import feed_path, read_feed
from strata.sources.tables import replace_table, stored_table, table_source

BRONZE = "brz_football"
SILVER = "slv_football"
GOLD = "gld_football"

MATCHES = "football_matches"
STANDINGS = "football_standings"
TOP_SCORERS = "football_top_scorers"
TEAMS = "football_teams"
COMPETITIONS = "football_competitions"
FEEDS = (MATCHES, STANDINGS, TOP_SCORERS, TEAMS, COMPETITIONS)

DOC = "data"
PAYLOAD = "raw_json"
LOADED_AT = "execution_date"
PASS_THROUGH = ("run_id", LOADED_AT)
LEVELS = 3

# Match statuses the feed documents.
MATCH_STATUSES = ("SCHEDULED", "TIMED", "IN_PLAY", "PAUSED", "FINISHED", "POSTPONED",
                  "SUSPENDED", "CANCELLED")
# Documented value sets of silver columns.
RESULTS = ("HOME_TEAM", "AWAY_TEAM", "DRAW")
DURATIONS = ("REGULAR", "EXTRA_TIME", "PENALTY_SHOOTOUT")
STANDING_TYPES = ("TOTAL", "HOME", "AWAY")


def payload_value(*path: str) -> Column:
    """Scalar text at a payload path of the raw ``data`` column."""
    return json_scalar(document(DOC), [PAYLOAD, *path])


def finished(doc: Column) -> Column:
    """The parsed document's payload status is exactly FINISHED."""
    return json_scalar(doc, [PAYLOAD, "status"]) == "FINISHED"


def is_finished() -> Column:
    return payload_value("status") == "FINISHED"


def _text(df: DataFrame, name: str) -> Column:
    """A bronze column, or a NULL string when discovery found no such path."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def _int(df: DataFrame, name: str) -> Column:
    return cast_int64(_text(df, name))


def silver_matches(brz: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed finished matches with goal difference and a readable result."""
    t, i = (lambda n: _text(brz, n)), (lambda n: _int(brz, n))
    home, away = i("score__fulltime__home"), i("score__fulltime__away")
    return brz.select(
        *keep,
        t("match_id").alias("match_id"),
        t("season").alias("season"),
        i("matchday").alias("matchday"),
        t("stage").alias("stage"),
        utc_timestamp(t("utcdate")).alias("match_timestamp"),
        utc_date(t("utcdate")).alias("match_date"),
        i("competition__id").alias("competition_id"),
        t("competition__name").alias("competition_name"),
        t("competition__code").alias("competition_code"),
        i("hometeam__id").alias("home_team_id"),
        t("hometeam__name").alias("home_team_name"),
        t("hometeam__shortname").alias("home_team_short_name"),
        t("hometeam__tla").alias("home_team_tla"),
        i("awayteam__id").alias("away_team_id"),
        t("awayteam__name").alias("away_team_name"),
        t("awayteam__shortname").alias("away_team_short_name"),
        t("awayteam__tla").alias("away_team_tla"),
        t("score__winner").alias("result"),
        t("score__duration").alias("match_duration"),
        home.alias("full_time_home_goals"),
        away.alias("full_time_away_goals"),
        i("score__halftime__home").alias("half_time_home_goals"),
        i("score__halftime__away").alias("half_time_away_goals"),
        int_difference(home, away).alias("goal_difference"),
        result_label(t("score__winner")).alias("result_label"),
        load_day(t(LOADED_AT)).alias("last_updated"),
    )


def silver_standings(brz: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed standings with win, draw and loss rates; all standing types."""
    t, i = (lambda n: _text(brz, n)), (lambda n: _int(brz, n))
    played = i("playedgames")
    won, draw, lost = i("won"), i("draw"), i("lost")
    return brz.select(
        *keep,
        t("team_id").alias("team_id"),
        t("season").alias("season"),
        t("standing_type").alias("standing_type"),
        t("team__name").alias("team_name"),
        t("team__shortname").alias("team_short_name"),
        t("team__tla").alias("team_tla"),
        i("position").alias("position"),
        i("points").alias("points"),
        played.alias("played_games"),
        won.alias("won"),
        draw.alias("drawn"),
        lost.alias("lost"),
        i("goalsfor").alias("goals_for"),
        i("goalsagainst").alias("goals_against"),
        i("goaldifference").alias("goal_difference"),
        t("form").alias("form"),
        safe_divide(won, played).alias("win_rate"),
        safe_divide(draw, played).alias("draw_rate"),
        safe_divide(lost, played).alias("loss_rate"),
        load_day(t(LOADED_AT)).alias("last_updated"),
    )


def silver_top_scorers(brz: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed scorers with open-play goals and goals per match."""
    t, i = (lambda n: _text(brz, n)), (lambda n: _int(brz, n))
    goals, penalties, played = i("goals"), i("penalties"), i("playedmatches")
    return brz.select(
        *keep,
        t("player_id").alias("player_id"),
        t("season").alias("season"),
        t("player__name").alias("player_name"),
        t("player__firstname").alias("first_name"),
        t("player__lastname").alias("last_name"),
        t("player__dateofbirth").cast("date").alias("date_of_birth"),
        t("player__nationality").alias("nationality"),
        t("player__position").alias("position"),
        i("team__id").alias("team_id"),
        t("team__name").alias("team_name"),
        t("team__shortname").alias("team_short_name"),
        t("team__tla").alias("team_tla"),
        goals.alias("goals"),
        i("assists").alias("assists"),
        penalties.alias("penalty_goals"),
        played.alias("played_matches"),
        int_difference(goals, penalties).alias("open_play_goals"),
        safe_divide(goals, played).alias("goals_per_match"),
        load_day(t(LOADED_AT)).alias("last_updated"),
    )


# Declared feeds of all sources, and those of this one by name.
DECLARATIONS = read_declarations(Path(__file__).with_name("sources.json"))
BRONZE_FEEDS = {d.feed: d for d in DECLARATIONS if d.source == "football"}
# Silver models: feed and builder.
MODELS = {
    "matches": (MATCHES, silver_matches),
    "standings": (STANDINGS, silver_standings),
    "top_scorers": (TOP_SCORERS, silver_top_scorers),
}


def table_name(layer: str, model: str) -> str:
    return f"{layer}__{model}"


def build_bronze(spark: SparkSession, raw_dir: str, model: str) -> DataFrame:
    """Build and store one bronze table; returns the stored table."""
    return store_bronze(spark, raw_dir, BRONZE_FEEDS[model])


def build_silver(brz: DataFrame, model: str) -> DataFrame:
    """Build one silver table from a stored bronze build; returns it stored."""
    _, build = MODELS[model]
    return replace_table(build(brz), SILVER, table_name(SILVER, model), comments=SILVER_COLUMNS[model])


def build_model(spark: SparkSession, raw_dir: str, model: str) -> DataFrame:
    """Bronze then silver for one model; returns the stored silver table."""
    return build_silver(build_bronze(spark, raw_dir, model), model)


def _row_counts(tables: dict[str, dict[str, DataFrame]], spark: SparkSession) -> DataFrame:
    rows = [(layer, table_name(layer, model), stored.count())
            for layer, models in tables.items() for model, stored in models.items()]
    return spark.createDataFrame(rows, "namespace string, table_name string, row_count bigint")


def refresh_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the whole source: three bronze tables, then three silver
    tables read from the stored bronze. Returns rows stored per table."""
    bronze = {model: build_bronze(spark, raw_dir, model) for model in MODELS}
    silver = {model: build_silver(brz, model) for model, brz in bronze.items()}
    return _row_counts({BRONZE: bronze, SILVER: silver}, spark)


def stored_bronze(spark: SparkSession, raw_dir: str, model: str) -> DataFrame:
    """The bronze table as last stored; built first only if it isn't there or came from other raw tables."""
    feed = BRONZE_FEEDS[model]
    if table_source(spark, feed.namespace, feed.table_name) != feed_path(spark, raw_dir, feed.table):
        return build_bronze(spark, raw_dir, model)
    return stored_table(spark, feed.namespace, feed.table_name)


# Envelope keys and payload paths each silver model reads. Building silver
# from these alone skips the discovery job and parses only what is used;
# it gives the same rows and values as silver over a discovered bronze.
SILVER_INPUTS = {
    "matches": (("match_id", "season"),
                ("matchday", "stage", "utcDate", "competition.id", "competition.name",
                 "competition.code", "homeTeam.id", "homeTeam.name", "homeTeam.shortName",
                 "homeTeam.tla", "awayTeam.id", "awayTeam.name", "awayTeam.shortName",
                 "awayTeam.tla", "score.winner", "score.duration", "score.fullTime.home",
                 "score.fullTime.away", "score.halfTime.home", "score.halfTime.away")),
    "standings": (("team_id", "season", "standing_type"),
                  ("team.name", "team.shortName", "team.tla", "position", "points",
                   "playedGames", "won", "draw", "lost", "goalsFor", "goalsAgainst",
                   "goalDifference", "form")),
    "top_scorers": (("player_id", "season"),
                    ("player.name", "player.firstName", "player.lastName",
                     "player.dateOfBirth", "player.nationality", "player.position",
                     "team.id", "team.name", "team.shortName", "team.tla", "goals",
                     "assists", "penalties", "playedMatches")),
}
SILVER_FILTERS = {"matches": finished}


def bronze_columns(raw: DataFrame, model: str, keep: Sequence[str] = PASS_THROUGH) -> DataFrame:
    """Rows of a raw feed that silver takes, with only the columns it reads."""
    envelope, payload = SILVER_INPUTS[model]
    return project_paths(raw, DOC, [tuple(p.split(".")) for p in payload],
                         payload_key=PAYLOAD, envelope_paths=[(k,) for k in envelope],
                         keep=keep, doc_where=SILVER_FILTERS.get(model))


def bronze_for_silver(raw: DataFrame, model: str) -> DataFrame:
    """Newest load day of a raw feed with only the columns silver reads."""
    return bronze_columns(filter_latest_load(raw, LOADED_AT), model)


def silver_from_raw(spark: SparkSession, raw_dir: str, model: str) -> DataFrame:
    """A silver table computed lazily from its raw feed, without storing."""
    configure(spark)
    feed, build = MODELS[model]
    return build(bronze_for_silver(read_feed(spark, raw_dir, feed), model))


# ----- one entry point per stored table -----

def bronze_matches_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and store brz_football__matches; returns the stored table."""
    return build_bronze(configure(spark), raw_dir, "matches")


def bronze_standings_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_bronze(configure(spark), raw_dir, "standings")


def bronze_top_scorers_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_bronze(configure(spark), raw_dir, "top_scorers")


def bronze_teams_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_bronze(configure(spark), raw_dir, "teams")


def bronze_competitions_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_bronze(configure(spark), raw_dir, "competitions")


def silver_matches_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and store bronze then silver matches; returns the stored silver."""
    return build_model(configure(spark), raw_dir, "matches")


def silver_standings_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_model(configure(spark), raw_dir, "standings")


def silver_top_scorers_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_model(configure(spark), raw_dir, "top_scorers")


def refresh_football_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    return refresh_source(configure(spark), raw_dir)


def refresh_declared_sources(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the bronze tables of every source in sources.json; returns rows and columns per table."""
    return refresh_bronze(configure(spark), raw_dir, DECLARATIONS)


def refresh_silver_layer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the silver tables from bronze as last stored; raw loads since then wait for the next bronze build."""
    configure(spark)
    return _row_counts({SILVER: {m: build_silver(stored_bronze(spark, raw_dir, m), m) for m in MODELS}}, spark)


def silver_data_dictionary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Meaning, type, rows and missing values of every column of the silver tables, built and read back."""
    configure(spark)
    parts = []
    for model in MODELS:
        stored = build_model(spark, raw_dir, model)
        columns = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("ordinal"),
                            F.lit(f.dataType.simpleString()).alias("data_type"),
                            F.lit(f.metadata["comment"]).alias("description"),
                            F.count("*").alias("row_count"), F.count_if(F.col(f.name).isNull()).alias("null_count"))
                   for i, f in enumerate(stored.schema, 1)]
        parts.append(stored.agg(F.array(*columns).alias("columns"))
                     .select(F.lit(table_name(SILVER, model)).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, parts)
