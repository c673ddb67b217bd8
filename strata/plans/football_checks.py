"""Data tests of the football source, each returning its violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.json import json_scalar, with_document
from strata.functions.scalars import safe_divide
from strata.operators.modelling import handle_nulls
from strata.operators.quality import (
    check_accepted_values,
    check_business_rule,
    check_not_null,
    check_relationships,
    check_single_value_per_group,
    check_suite_report,
    check_unique,
)
from strata.plans import football
from strata.plans.football import (
    DOC, DURATIONS, MATCH_STATUSES, MATCHES, PAYLOAD, RESULTS, STANDING_TYPES,
)
from strata.sources.raw import read_feed
from strata.session import configure


def silver(spark: SparkSession, raw_dir: str, model: str) -> DataFrame:
    """A silver table computed lazily from the raw feed, without storing it."""
    return football.silver_from_raw(spark, raw_dir, model)


def penalty_goals_not_null(scorers: DataFrame) -> DataFrame:
    return check_not_null(scorers, "penalty_goals").select(
        "player_id", "season", "team_id", "goals", "last_updated")


def match_id_unique(matches: DataFrame) -> DataFrame:
    return check_unique(matches, "match_id")


def status_accepted(raw_matches: DataFrame) -> DataFrame:
    statuses = with_document(raw_matches, DOC, objects_only=True).select(
        json_scalar(F.col("__doc"), [PAYLOAD, "status"]).alias("status"))
    return check_accepted_values(statuses, "status", MATCH_STATUSES)


def match_team_names(raw_matches: DataFrame) -> DataFrame:
    """(team_id, name) of both roles of every parseable match row."""
    doc = F.col("__doc")
    parsed = with_document(raw_matches, DOC, objects_only=True)
    roles = F.array(*[F.struct(
        json_scalar(doc, [PAYLOAD, role, "id"]).try_cast("long").alias("team_id"),
        json_scalar(doc, [PAYLOAD, role, "name"]).alias("name"))
        for role in ("homeTeam", "awayTeam")])
    return parsed.select(F.inline(roles)).where("team_id is not null")


def scorer_team_known(scorers: DataFrame, raw_matches: DataFrame) -> DataFrame:
    return check_relationships(scorers, "team_id", match_team_names(raw_matches),
                               "team_id").select("player_id", "season", "team_id")


def team_single_name(raw_matches: DataFrame) -> DataFrame:
    return check_single_value_per_group(match_team_names(raw_matches), "team_id", "name",
                                        values_name="names", count_name="distinct_names")


def points_and_games_rule(standings: DataFrame) -> DataFrame:
    rule = (F.coalesce(F.col("points") == 3 * F.col("won") + F.col("drawn"), F.lit(True))
            & F.coalesce(F.col("played_games") == F.col("won") + F.col("drawn") + F.col("lost"),
                         F.lit(True)))
    return check_business_rule(standings, rule).select(
        "team_id", "season", "standing_type", "points", "played_games", "won", "drawn", "lost")


def expected_winner(home: Column, away: Column) -> Column:
    return (F.when(home > away, "HOME_TEAM").when(home < away, "AWAY_TEAM")
            .when(home == away, "DRAW"))


def result_consistent(matches: DataFrame) -> DataFrame:
    home, away = F.col("full_time_home_goals"), F.col("full_time_away_goals")
    regular = matches.where((F.col("match_duration") == "REGULAR") & home.isNotNull()
                            & away.isNotNull())
    rule = F.coalesce(F.col("result") == expected_winner(home, away), F.lit(False))
    return check_business_rule(regular, rule).select(
        "match_id", "full_time_home_goals", "full_time_away_goals", "result")


def standing_types_complete(standings: DataFrame) -> DataFrame:
    kinds = F.when(F.col("standing_type").isin(list(STANDING_TYPES)), F.col("standing_type"))
    return (standings.where(F.col("team_id").isNotNull())
            .select("team_id", "season", kinds.alias("kind")).distinct()
            .groupBy("team_id", "season")
            .agg(F.array_sort(F.collect_list("kind")).alias("present"))
            .where(F.size("present") < len(STANDING_TYPES)))


def match_rules(matches: DataFrame) -> DataFrame:
    """The source's one-off business test on silver matches.

    A finished match breaks the rules when a goal count is negative, a
    half-time count exceeds the full-time one, goal_difference is not home
    minus away, or result_label does not describe result. One row per broken
    rule and match row.
    """
    ft_h, ft_a = F.col("full_time_home_goals"), F.col("full_time_away_goals")
    ht_h, ht_a = F.col("half_time_home_goals"), F.col("half_time_away_goals")
    rules = {
        "non_negative_goals": (ft_h >= 0) & (ft_a >= 0) & (ht_h >= 0) & (ht_a >= 0),
        "half_time_within_full_time": (ht_h <= ft_h) & (ht_a <= ft_a),
        "goal_difference_matches_score": F.col("goal_difference") == ft_h - ft_a,
        "label_matches_result": F.col("result_label").eqNullSafe(
            football.result_label(F.col("result"))),
    }
    checks = F.array(*[F.when(~F.coalesce(rule, F.lit(True)), F.lit(name))
                       for name, rule in rules.items()])
    return (matches.select("*", F.explode(F.array_compact(checks)).alias("rule"))
            .select("match_id", "season", "rule", "full_time_home_goals",
                    "full_time_away_goals", "half_time_home_goals", "half_time_away_goals",
                    "goal_difference", "result", "result_label"))


def scorer_defaults(scorers: DataFrame) -> DataFrame:
    """Silver scorers with documented defaults: no player or goals drops the
    row, missing assists and penalties count as 0."""
    filled = handle_nulls(scorers, defaults={"assists": 0, "penalty_goals": 0},
                          required=["player_id", "goals"])
    return filled.select(
        "player_id", "season", "team_id", "goals", "assists", "penalty_goals",
        "played_matches", (F.col("goals") - F.col("penalty_goals")).alias("open_play_goals"),
        safe_divide("goals", "played_matches").alias("goals_per_match"), "last_updated")


# ----- queries over a raw folder -----

def not_null_penalties(spark: SparkSession, raw_dir: str) -> DataFrame:
    return penalty_goals_not_null(silver(spark, raw_dir, "top_scorers"))


def unique_matches(spark: SparkSession, raw_dir: str) -> DataFrame:
    return match_id_unique(silver(spark, raw_dir, "matches"))


def accepted_statuses(spark: SparkSession, raw_dir: str) -> DataFrame:
    configure(spark)
    return status_accepted(read_feed(spark, raw_dir, MATCHES))


def scorer_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    configure(spark)
    return scorer_team_known(silver(spark, raw_dir, "top_scorers"),
                             read_feed(spark, raw_dir, MATCHES))


def team_names_single(spark: SparkSession, raw_dir: str) -> DataFrame:
    configure(spark)
    return team_single_name(read_feed(spark, raw_dir, MATCHES))


def standings_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    return points_and_games_rule(silver(spark, raw_dir, "standings"))


def results_consistent(spark: SparkSession, raw_dir: str) -> DataFrame:
    return result_consistent(silver(spark, raw_dir, "matches"))


def standing_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    return standing_types_complete(silver(spark, raw_dir, "standings"))


def singular_match_test(spark: SparkSession, raw_dir: str) -> DataFrame:
    return match_rules(silver(spark, raw_dir, "matches"))


def scorers_with_defaults(spark: SparkSession, raw_dir: str) -> DataFrame:
    return scorer_defaults(silver(spark, raw_dir, "top_scorers"))


def suite_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The seven source checks summarised as one pass/fail row each."""
    configure(spark)
    matches = silver(spark, raw_dir, "matches")
    standings = silver(spark, raw_dir, "standings")
    scorers = silver(spark, raw_dir, "top_scorers")
    raw = read_feed(spark, raw_dir, MATCHES)
    return check_suite_report({
        "check_not_null": penalty_goals_not_null(scorers),
        "check_unique": match_id_unique(matches),
        "check_accepted_values": status_accepted(raw),
        "check_relationships": scorer_team_known(scorers, raw),
        "check_single_value_per_group": team_single_name(raw),
        "check_business_rule": points_and_games_rule(standings),
        "check_result_consistency": result_consistent(matches),
    })


def outside(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose non-NULL ``column`` is not one of ``values``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def silver_tests(model: str, rows: DataFrame) -> dict[str, DataFrame]:
    """The violations of each data test of one silver table."""
    if model == "matches":
        return {"not_null_match_id": check_not_null(rows, "match_id"), "unique_match_id": check_unique(rows, "match_id"),
                "accepted_result": outside(rows, "result", RESULTS), "accepted_duration": outside(rows, "match_duration", DURATIONS)}
    if model == "standings":
        return {"not_null_team_id": check_not_null(rows, "team_id"),
                "accepted_standing_type": outside(rows, "standing_type", STANDING_TYPES),
                "points_rule": check_business_rule(rows, F.col("points") == 3 * F.col("won") + F.col("drawn"))}
    return {"not_null_player_id": check_not_null(rows, "player_id")}


def source_tests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and store the silver tables, then run the source's eight data
    tests on the stored tables. Every failure count is of violating rows,
    except unique_match_id, which counts repeated match ids."""
    configure(spark)
    tests = {}
    for model in football.MODELS:
        tests |= silver_tests(model, football.build_model(spark, raw_dir, model))
    return check_suite_report(tests, name_column="test_name")


# Reference SQL (DuckDB): undocumented match statuses over the whole feed.
ACCEPTED_STATUS_SQL = f"""
SELECT status, count(*) AS rows
FROM (SELECT CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
                   THEN json_extract_string(data, '$.raw_json.status') END AS status
      FROM football_matches)
WHERE status IS NOT NULL AND status NOT IN ({", ".join(f"'{s}'" for s in MATCH_STATUSES)})
GROUP BY status
"""
