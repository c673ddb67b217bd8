"""Team strength from deduplicated finished matches: components of the
who-played-whom graph, Elo ratings, a PageRank over results and outcome
probabilities learnt from earlier matches."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.iterative import Materializer, connected_components, pagerank, replay_ratings
from strata.operators.poisson import poisson_strengths
from strata.plans.football_gold import match_fact, scored, team_results


def _decided(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Matches with both teams and both full-time goals known."""
    return scored(match_fact(spark, raw_dir)).where(
        F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())


def home_score(home: str = "full_time_home", away: str = "full_time_away"):
    return (F.when(F.col(home) > F.col(away), 1.0).when(F.col(home) == F.col(away), 0.5)
            .otherwise(0.0))


def team_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Connected components of teams linked by having met."""
    fact = match_fact(spark, raw_dir).where(
        F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    teams = fact.select(F.col("home_team_id").alias("team")).unionByName(
        fact.select(F.col("away_team_id").alias("team")))
    labels = connected_components(
        fact.select(F.col("home_team_id").alias("src"), F.col("away_team_id").alias("dst")),
        nodes=teams)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("team_id"), F.col("component").alias("component_id"),
        "component_size")


def elo_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Elo rating of every team after replaying matches in kick-off order:
    start 1500, K 20, no home advantage."""
    matches = _decided(spark, raw_dir).select(
        "match_id", F.col("home_team_id").alias("home"), F.col("away_team_id").alias("away"),
        F.col("match_ts").alias("order"), home_score().alias("score"))
    return replay_ratings(matches).select(F.col("team").alias("team_id"), "rating", "matches")


def team_power_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """PageRank over results: the loser points to the winner with weight 1,
    a draw adds 0.5 each way."""
    fact = _decided(spark, raw_dir)
    home, away = F.col("home_team_id"), F.col("away_team_id")
    h, a = F.col("full_time_home"), F.col("full_time_away")
    edges = fact.select(F.inline(F.when(h > a, F.array(F.struct(
        away.alias("src"), home.alias("dst"), F.lit(1.0).alias("weight"))))
        .when(h < a, F.array(F.struct(home.alias("src"), away.alias("dst"),
                                      F.lit(1.0).alias("weight"))))
        .otherwise(F.array(F.struct(home.alias("src"), away.alias("dst"),
                                    F.lit(0.5).alias("weight")),
                           F.struct(away.alias("src"), home.alias("dst"),
                                    F.lit(0.5).alias("weight"))))))
    return pagerank(edges).select(F.col("node").alias("team_id"), "score")


def team_strength_poisson(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Attack and defence strength of every team from a Poisson goals model
    with a home advantage, fitted to the deduplicated finished matches with
    both teams and both scores known; attack and defence carry an L2 penalty
    of 0.01, the overall rate ``mu`` and ``home`` none."""
    fact = scored(match_fact(spark, raw_dir)).where(
        F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    fit = poisson_strengths(fact, home="home_team_id", away="away_team_id",
                            home_goals="full_time_home", away_goals="full_time_away",
                            penalty=0.01, job="team_strength_poisson")
    return fit.select(F.col("team").cast("bigint").alias("team_id"), "attack",
                      F.col("defence"), "mu", "home")


TRAIN_BEFORE = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
OUTCOMES = ("home", "draw", "away")


def team_form_features(train: DataFrame) -> DataFrame:
    """Per team, from training matches only: points and goal difference per
    game, overall and at its venue."""
    results = team_results(train).where(F.col("team_id").isNotNull())
    points = 3 * F.col("won") + F.col("drawn")
    gd = F.col("goals_for") - F.col("goals_against")
    overall = results.groupBy("team_id").agg(
        F.avg(points).alias("ppg"), F.avg(gd).alias("gdpg"), F.count(F.lit(1)).alias("games"))
    venue = results.groupBy("team_id").pivot("venue", ["home", "away"]).agg(
        F.avg(points).alias("ppg"))
    return overall.join(venue, "team_id", "left")


def predict_match_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Home-win, draw and away-win probabilities of matches from 1 March 2025
    on, from a multinomial logistic regression trained on earlier matches.

    Features are each side's points and goal difference per game before
    the cut-off; teams unseen in training get the training means. The
    matches are read from the feed once and kept for every step that follows.
    """
    keep = Materializer(spark, "match_outcomes")
    fact = keep(_decided(spark, raw_dir))
    train = fact.where(F.col("match_ts") < F.lit(TRAIN_BEFORE))
    test = fact.where(F.col("match_ts") >= F.lit(TRAIN_BEFORE))
    form = team_form_features(train)
    means = {c: F.avg(c).alias(c) for c in ("ppg", "gdpg", "home", "away")}
    defaults = form.agg(*means.values()).first().asDict()

    def with_features(df: DataFrame) -> DataFrame:
        out = df
        for side in ("home", "away"):
            f = form.select(F.col("team_id").alias(f"{side}_team_id"),
                            *[F.col(c).alias(f"{side}_{c}") for c in ("ppg", "gdpg", "home",
                                                                       "away")])
            out = out.join(f, f"{side}_team_id", "left")
        fills = {f"{side}_{c}": float(defaults[c] or 0.0) for side in ("home", "away")
                 for c in ("ppg", "gdpg", "home", "away")}
        return out.na.fill(fills)

    label = (F.when(F.col("full_time_home") > F.col("full_time_away"), 0)
             .when(F.col("full_time_home") == F.col("full_time_away"), 1).otherwise(2)
             .cast("double"))
    cols = ["home_ppg", "home_gdpg", "home_home", "away_ppg", "away_gdpg", "away_away"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.01, maxIter=200),
    ]).fit(with_features(train).withColumn("label", label))
    scored_test = model.transform(with_features(test))
    p = vector_to_array("probability")
    return keep.finish(scored_test.select("match_id", *[p[i].alias(f"p_{o}") for i, o in enumerate(OUTCOMES)]))
