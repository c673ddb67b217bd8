"""Strengths per competition and forecasts of its remaining matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.iterative import Materializer
from strata.operators.poisson import poisson_strengths_by_group
from strata.operators.simulation import expected_points, first_place_chances
from strata.plans.football_gold import match_fact, team_results
from strata.plans.football_ratings import TRAIN_BEFORE

LEAGUE = ["competition_id", "season"]


def competition_strengths(fact: DataFrame) -> DataFrame:
    """Attack, defence, mu and home per competition and team of the fact table."""
    return poisson_strengths_by_group(fact, "competition_id", home="home_team_id", away="away_team_id",
                                      home_goals="full_time_home", away_goals="full_time_away") \
        .withColumnRenamed("team", "team_id")


def team_strength_poisson_by_competition(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fit attack and defence strengths separately for every competition."""
    return competition_strengths(match_fact(spark, raw_dir))


def fixture_rates(fixtures: DataFrame, strengths: DataFrame) -> DataFrame:
    """Expected goals of both sides of each fixture; a team without strengths is average."""
    for side in ("home", "away"):
        side_strengths = strengths.select("competition_id", F.col("team_id").alias(f"{side}_team_id"),
                                          F.col("attack").alias(f"{side}_attack"), F.col("defence").alias(f"{side}_defence"))
        fixtures = fixtures.join(side_strengths, ["competition_id", f"{side}_team_id"], "left")
    overall = strengths.groupBy("competition_id").agg(F.first("mu").alias("mu"), F.first("home").alias("advantage"))
    rated = fixtures.na.fill(0.0, [f"{side}_{s}" for side in ("home", "away") for s in ("attack", "defence")]) \
        .join(overall, "competition_id")
    return rated.select(
        *LEAGUE, "match_id", F.col("home_team_id").alias("home"), F.col("away_team_id").alias("away"),
        F.exp(F.col("mu") + F.col("advantage") + F.col("home_attack") - F.col("away_defence")).alias("home_rate"),
        F.exp(F.col("mu") + F.col("away_attack") - F.col("home_defence")).alias("away_rate"))


def forecast_title_race(fact: DataFrame) -> DataFrame:
    """Points so far, mean final points and chance of first place per league, season and team.

    Matches from TRAIN_BEFORE on count as fixtures whose result is unknown.
    Leagues in which one side has not scored yet can't be forecast and are left out.
    """
    keep = Materializer(fact.sparkSession, "title_race")
    known = ["competition_id", "match_ts", "home_team_id", "away_team_id", "full_time_home", "full_time_away"]
    fact = keep(fact.where("competition_type = 'LEAGUE'").dropna(subset=known).withColumn("played", F.col("match_ts") < F.lit(TRAIN_BEFORE)))
    strengths = keep(competition_strengths(fact.where("played")).where("mu IS NOT NULL"))

    so_far = {"points": 3 * F.col("won") + F.col("drawn"), "goal_difference": F.col("goals_for") - F.col("goals_against"),
              "goals_for": F.col("goals_for")}
    table = (team_results(fact).join(strengths.select("competition_id").distinct(), "competition_id")
             .groupBy(*LEAGUE, F.col("team_id").alias("team"))
             .agg(*[F.sum(F.when(F.col("played"), value).otherwise(0)).alias(name) for name, value in so_far.items()]))
    fixtures = keep(fixture_rates(fact.where("not played"), strengths))
    chances = first_place_chances(table, fixtures, LEAGUE)

    coming = fixtures.withColumn("mean", expected_points("home_rate", "away_rate")).select(
        *LEAGUE, F.inline(F.array(F.struct(F.col("home").alias("team"), F.col("mean.home").alias("coming")),
                                  F.struct(F.col("away").alias("team"), F.col("mean.away").alias("coming")))))
    # Seasons can be NULL, which only a union keeps together.
    parts = (table.select(*LEAGUE, "team", "points").unionByName(coming, allowMissingColumns=True)
             .unionByName(chances, allowMissingColumns=True))
    return keep.finish(parts.groupBy(*LEAGUE, F.col("team").alias("team_id")).agg(
        F.sum("points").alias("points"), (F.sum("points") + F.coalesce(F.sum("coming"), F.lit(0.0))).alias("expected_points"),
        F.max("p_first").alias("p_first")))


def title_race_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Forecast every league's final table from the results before TRAIN_BEFORE."""
    return forecast_title_race(match_fact(spark, raw_dir))
