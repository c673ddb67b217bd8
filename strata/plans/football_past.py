"""What was known of teams and leagues at an earlier time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.json import json_scalar
from strata.operators.iterative import Materializer
from strata.plans.football import MATCHES
from strata.plans.football_history import MATCH_STATE, latest_match_state, match_observations
from strata.session import configure
from strata.sources.raw import read_feed

LEAGUE = ["competition_id", "season"]
RECORD = ("played", "points", "goal_difference", "goals_for")


def points(own: Column, other: Column) -> Column:
    """3 for a win, 1 for a draw."""
    return F.when(own > other, 3).when(own == other, 1).otherwise(0).cast("long")


def is_counted() -> Column:
    """The match is finished and both teams and full-time goals are known."""
    known = [F.col(c).isNotNull() for c in ("home_team_id", "away_team_id", "full_time_home", "full_time_away")]
    return F.coalesce(F.col("status") == "FINISHED", F.lit(False)) & known[0] & known[1] & known[2] & known[3]


def _records(sign: int) -> Column:
    """What a counted match adds to both teams (sign 1), or takes back (sign -1)."""
    def side(team: str, own: str, other: str) -> Column:
        own, other = F.col(own), F.col(other)
        values = (F.lit(1).cast("long"), points(own, other), own - other, own)
        return F.struct(*LEAGUE, F.col(team).alias("team_id"), *[(value * sign).alias(name) for name, value in zip(RECORD, values)])
    return F.when(is_counted(), F.array(side("home_team_id", "full_time_home", "full_time_away"),
                                        side("away_team_id", "full_time_away", "full_time_home")))


def tables_by_load_day(observed: DataFrame) -> DataFrame:
    """Every league table as it was known at the end of each load day.

    A match only adds rows on days on which its part in the tables changed;
    running sums per team give the rest, so nothing is counted anew per day.
    """
    keep = Materializer(observed.sparkSession, "tables_by_load_day")
    last = F.max(F.struct("load_ts", "run_id", *MATCH_STATE, "season")).alias("last")
    states = keep(observed.groupBy("match_id", F.to_date("load_ts").alias("load_day")).agg(last)
                  .select("match_id", "load_day", "last.*"))
    days = keep(states.select("load_day").distinct())
    last_day = days.agg(F.max("load_day")).first()[0]

    before = Window.partitionBy("match_id").orderBy("load_day")
    seen = (states.where("match_id IS NOT NULL").select("match_id", "load_day", _records(1).alias("new"), _records(-1).alias("taken"))
            .select("load_day", "new", F.lag("new").over(before).alias("old"), F.lag("taken").over(before).alias("taken"))
            .where(~F.col("new").eqNullSafe(F.col("old"))))
    changes = seen.select("load_day", F.explode(F.array_compact(F.array("new", "taken"))).alias("sides")).select("load_day", F.inline("sides"))

    team = [*LEAGUE, "team_id"]
    in_order = Window.partitionBy(*team).orderBy("load_day")
    until = F.date_sub(F.coalesce(F.lead("load_day").over(in_order), F.date_add(F.lit(last_day).cast("date"), 1)), 1)
    records = (changes.groupBy(*team, "load_day").agg(*[F.sum(c).alias(c) for c in RECORD])
               .select(*team, "load_day", until.alias("until"), *[F.sum(c).over(in_order).alias(c) for c in RECORD]).where("played > 0"))
    daily = records.select(F.explode(F.sequence("load_day", "until")).alias("load_day"), *team, *RECORD).join(days, "load_day", "left_semi")
    place = Window.partitionBy("load_day", *LEAGUE).orderBy(*[F.col(c).desc() for c in RECORD[1:]])
    return keep.finish(daily.select("load_day", *team, *RECORD, F.rank().over(place).alias("rank")))


def league_table_as_known(spark: SparkSession, raw_dir: str) -> DataFrame:
    """League tables per load day, so that past reports can be reproduced after corrections."""
    configure(spark)
    return tables_by_load_day(match_observations(read_feed(spark, raw_dir, MATCHES), season=lambda doc: json_scalar(doc, ["season"])))


def features_before_kickoff(matches: DataFrame) -> DataFrame:
    """Per match, each team's record in its matches with an earlier kick-off, and the outcome.

    Frames end before the kick-off itself, so neither the match nor another one
    at the same time counts. One shuffle by team serves all windows.
    """
    home, away = F.col("full_time_home"), F.col("full_time_away")
    outcome = F.when(is_counted(), F.when(home > away, "HOME_TEAM").when(home == away, "DRAW").otherwise("AWAY_TEAM"))

    def side(name: str, own: Column, other: Column) -> Column:
        return F.struct(F.lit(name).alias("side"), F.col(f"{name}_team_id").alias("team_id"), own.alias("own"), other.alias("other"))

    sides = (matches.dropna(subset=["utc_ts", "home_team_id", "away_team_id"])
             .select("match_id", "utc_ts", "competition_id", outcome.alias("outcome"), is_counted().alias("past"),
                     F.inline(F.array(side("home", home, away), side("away", away, home)))))
    last_five = Window.partitionBy("team_id", "past").orderBy("utc_ts", "match_id").rowsBetween(-4, 0)
    earlier = Window.partitionBy("team_id").orderBy(F.unix_micros("utc_ts")).rangeBetween(Window.unboundedPreceding, -1)

    def over_past(aggregate, value) -> Column:
        return aggregate(F.when(F.col("past"), value)).over(earlier)

    form = sides.withColumn("form", F.sum(points(F.col("own"), F.col("other"))).over(last_five))
    latest = over_past(F.max, F.struct("utc_ts", "match_id", "form"))
    known = form.select("match_id", "utc_ts", "competition_id", "outcome", "side", F.struct(
        over_past(F.count, F.lit(1)).alias("played"), F.coalesce(latest["form"], F.lit(0).cast("long")).alias("points_last_five"),
        over_past(F.avg, F.col("own")).alias("goals_for_avg"), over_past(F.avg, F.col("other")).alias("goals_against_avg"),
        F.date_diff(F.to_date("utc_ts"), F.to_date(latest["utc_ts"])).alias("rest_days")).alias("known"))
    features = ("played", "points_last_five", "goals_for_avg", "goals_against_avg", "rest_days")
    return (known.groupBy("match_id", "utc_ts", "competition_id", "outcome")
            .agg(*[F.max(F.when(F.col("side") == s, F.col("known"))).alias(s) for s in ("home", "away")])
            .select("match_id", "utc_ts", "competition_id", *[F.col(f"{s}.{f}").alias(f"{s}_{f}") for s in ("home", "away") for f in features],
                    "outcome"))


def pre_match_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What was known of both teams before every match, for learning and for coming fixtures."""
    return features_before_kickoff(latest_match_state(spark, raw_dir))
