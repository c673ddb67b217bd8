"""Gold layer of the football source: a fact table, a team dimension and the
aggregates reporting reads, all from deduplicated finished matches of the
newest load day.

Deduplication is a max over a struct led by (load instant, run id), which
Spark aggregates partially on the map side, so a match scraped by many runs
costs one row per map partition in the shuffle. Rankings use windows
partitioned by competition and season or by team; their size is bounded by
a league's teams or a team's fixtures, not by the feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.json import document, json_field, json_scalar, with_document
from strata.functions.scalars import cast_int64, load_timestamp, safe_divide, utc_timestamp
from strata.operators.iterative import Materializer
from strata.operators.snapshots import filter_latest_load
from strata.plans import football
from strata.plans.football import (
    DOC, GOLD, LOADED_AT, MATCHES, PAYLOAD, STANDINGS, is_finished, table_name,
)
from strata.session import configure
from strata.sources.raw import read_feed
from strata.sources.tables import replace_table

FACT_COLUMNS = ("match_id", "season", "competition_id", "competition_type", "matchday",
                "match_ts", "home_team_id", "away_team_id", "full_time_home",
                "full_time_away", "half_time_home", "half_time_away", "result", "duration")
TEAM_ATTRIBUTES = ("name", "shortName", "tla")


def _p(doc: Column, *path: str) -> Column:
    return json_scalar(doc, [PAYLOAD, *path])


def finished_newest_day(raw: DataFrame, extra: dict | None = None) -> DataFrame:
    """Deduplicated finished matches of the newest load day, with the team
    attributes of both roles: the row of the latest load instant per
    match id, ties broken by the greater run id. ``extra`` adds columns,
    each a function of the parsed document returning an orderable value."""
    rows = filter_latest_load(raw, LOADED_AT)
    loaded = load_timestamp(F.col(LOADED_AT), raw.schema[LOADED_AT].dataType)
    doc = F.col("__doc")
    parsed = with_document(rows.select("run_id", loaded.alias("load_ts"), DOC), DOC,
                           keep=["run_id", "load_ts"]).where(_p(doc, "status") == "FINISHED")
    values = [
        json_scalar(doc, ["season"]).alias("season"),
        cast_int64(_p(doc, "competition", "id")).alias("competition_id"),
        _p(doc, "competition", "type").alias("competition_type"),
        cast_int64(_p(doc, "matchday")).alias("matchday"),
        utc_timestamp(_p(doc, "utcDate")).alias("match_ts"),
        cast_int64(_p(doc, "homeTeam", "id")).alias("home_team_id"),
        cast_int64(_p(doc, "awayTeam", "id")).alias("away_team_id"),
        cast_int64(_p(doc, "score", "fullTime", "home")).alias("full_time_home"),
        cast_int64(_p(doc, "score", "fullTime", "away")).alias("full_time_away"),
        cast_int64(_p(doc, "score", "halfTime", "home")).alias("half_time_home"),
        cast_int64(_p(doc, "score", "halfTime", "away")).alias("half_time_away"),
        _p(doc, "score", "winner").alias("result"),
        _p(doc, "score", "duration").alias("duration"),
    ]
    roles = [_p(doc, role, attr).alias(f"{prefix}_{attr}")
             for role, prefix in (("homeTeam", "home"), ("awayTeam", "away"))
             for attr in TEAM_ATTRIBUTES]
    more = [fn(doc).alias(name) for name, fn in (extra or {}).items()]
    typed = parsed.select(cast_int64(json_scalar(doc, ["match_id"])).alias("match_id"),
                          "load_ts", "run_id", *values, *roles, *more)
    rest = [c for c in typed.columns if c not in ("match_id", "load_ts", "run_id")]
    best = F.max(F.struct("load_ts", "run_id", *rest)).alias("__best")
    return (typed.where(F.col("match_id").isNotNull()).groupBy("match_id").agg(best)
            .select("match_id", *[F.col(f"__best.{c}").alias(c) for c in rest]))


def _deduplicated(spark: SparkSession, raw_dir: str) -> DataFrame:
    configure(spark)
    return finished_newest_day(read_feed(spark, raw_dir, MATCHES))


def match_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keys and measures of each deduplicated finished match; no names."""
    return _deduplicated(spark, raw_dir).select(*FACT_COLUMNS)


def referee_workload(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Matches officiated per referee in the deduplicated finished matches:
    total, as main referee, and distinct competitions, with the name and
    nationality from the official's latest match."""
    configure(spark)
    officials = {"referees": lambda doc: F.to_json(json_field(doc, [PAYLOAD, "referees"]))}
    matches = finished_newest_day(read_feed(spark, raw_dir, MATCHES), extra=officials)
    people = matches.select(
        "match_id", "match_ts", "competition_id",
        F.explode(F.try_parse_json("referees").try_cast("array<variant>")).alias("r"))
    rows = people.select(
        "match_id", "match_ts", "competition_id",
        cast_int64(json_scalar(F.col("r"), ["id"])).alias("referee_id"),
        json_scalar(F.col("r"), ["name"]).alias("name"),
        json_scalar(F.col("r"), ["nationality"]).alias("nationality"),
        json_scalar(F.col("r"), ["type"]).alias("role"))
    return (rows.where(F.col("referee_id").isNotNull()).groupBy("referee_id").agg(
        F.max(F.struct("match_ts", "match_id", "name", "nationality")).alias("__last"),
        F.count_distinct("match_id").alias("matches"),
        F.count_distinct(F.when(F.col("role") == "REFEREE", F.col("match_id")))
        .alias("as_referee"),
        F.count_distinct("competition_id").alias("competitions"))
        .select("referee_id", F.col("__last.name").alias("name"),
                F.col("__last.nationality").alias("nationality"), "matches", "as_referee",
                "competitions"))


def team_dimension_of(matches: DataFrame) -> DataFrame:
    """One row per team from both roles: attributes from its latest match
    (by kick-off, then match id, home before away) and its match count."""
    role_rows = [matches.select(
        F.col(f"{prefix}_team_id").alias("team_id"), "match_ts", "match_id",
        F.lit(rank).alias("__role"),
        *[F.col(f"{prefix}_{a}").alias(a) for a in TEAM_ATTRIBUTES])
        for prefix, rank in (("home", 1), ("away", 0))]
    roles = reduce(DataFrame.unionByName, role_rows).where(F.col("team_id").isNotNull())
    return (roles.groupBy("team_id").agg(
        F.max(F.struct("match_ts", "match_id", "__role", *TEAM_ATTRIBUTES)).alias("__v"),
        F.count(F.lit(1)).alias("matches"))
        .select("team_id", F.col("__v.name").alias("team_name"),
                F.col("__v.shortName").alias("team_short_name"),
                F.col("__v.tla").alias("team_tla"), "matches"))


def team_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    return team_dimension_of(_deduplicated(spark, raw_dir))


def scored(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("full_time_home").isNotNull() & F.col("full_time_away").isNotNull())


def team_results(fact: DataFrame) -> DataFrame:
    """Each match twice, once per team: venue, goals for and against, and
    won/drawn/lost flags from the full-time score."""
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.lit("home").alias("venue"),
                 F.col("full_time_home").alias("goals_for"),
                 F.col("full_time_away").alias("goals_against")),
        F.struct(F.col("away_team_id").alias("team_id"), F.lit("away").alias("venue"),
                 F.col("full_time_away").alias("goals_for"),
                 F.col("full_time_home").alias("goals_against")))
    keep = [c for c in fact.columns]
    out = scored(fact).select(*keep, F.inline(sides))
    return out.select(
        *[F.col(c) for c in keep if c not in ("home_team_id", "away_team_id")],
        "team_id", "venue", "goals_for", "goals_against",
        (F.col("goals_for") > F.col("goals_against")).cast("long").alias("won"),
        (F.col("goals_for") == F.col("goals_against")).cast("long").alias("drawn"),
        (F.col("goals_for") < F.col("goals_against")).cast("long").alias("lost"))


def _record(group: list[str]) -> list[Column]:
    return [F.count(F.lit(1)).alias("played"), F.sum("won").alias("won"),
            F.sum("drawn").alias("drawn"), F.sum("lost").alias("lost"),
            F.sum("goals_for").alias("goals_for"), F.sum("goals_against").alias("goals_against")]


def league_table_of(fact: DataFrame) -> DataFrame:
    """Standings per competition and season: 3 points a win, 1 a draw,
    ranked by points, goal difference and goals for; ties share a rank."""
    both = fact.where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    keys = ["competition_id", "season", "team_id"]
    table = (team_results(both).groupBy(*keys).agg(*_record(keys))
             .withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
             .withColumn("points", 3 * F.col("won") + F.col("drawn")))
    order = Window.partitionBy("competition_id", "season").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc())
    return table.withColumn("rank", F.rank().over(order)).select(
        *keys, "played", "won", "drawn", "lost", "goals_for", "goals_against",
        "goal_difference", "points", "rank")


def league_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return league_table_of(match_fact(spark, raw_dir))


def head_to_head(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Record of every pair of teams that met; team_a is the smaller id."""
    fact = scored(match_fact(spark, raw_dir)).where(
        F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    home_is_a = F.col("home_team_id") <= F.col("away_team_id")
    a_goals = F.when(home_is_a, F.col("full_time_home")).otherwise(F.col("full_time_away"))
    b_goals = F.when(home_is_a, F.col("full_time_away")).otherwise(F.col("full_time_home"))
    pairs = fact.select(F.least("home_team_id", "away_team_id").alias("team_a"),
                        F.greatest("home_team_id", "away_team_id").alias("team_b"),
                        a_goals.alias("a"), b_goals.alias("b"))
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("a") > F.col("b")).alias("team_a_wins"),
        F.count_if(F.col("a") < F.col("b")).alias("team_b_wins"),
        F.count_if(F.col("a") == F.col("b")).alias("draws"),
        F.sum("a").alias("team_a_goals"), F.sum("b").alias("team_b_goals"))


def team_form_last_five(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each team's last five results, newest first, as W/D/L letters."""
    results = team_results(match_fact(spark, raw_dir)).where(F.col("team_id").isNotNull())
    letter = F.when(F.col("won") == 1, "W").when(F.col("drawn") == 1, "D").otherwise("L")
    order = Window.partitionBy("team_id").orderBy(F.col("match_ts").desc_nulls_last(),
                                                  F.col("match_id").desc())
    recent = (results.select("team_id", "match_ts", letter.alias("letter"),
                             F.row_number().over(order).alias("n"))
              .where(F.col("n") <= 5))
    return recent.groupBy("team_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", "letter"))),
                                 lambda s: s["letter"]), "").alias("form"),
        F.max("match_ts").alias("last_match_ts"))


def home_away_splits_of(fact: DataFrame) -> DataFrame:
    """Home and away records and goals of each team."""
    results = team_results(fact).where(F.col("team_id").isNotNull())
    keys = ["team_id", "venue"]
    return (results.groupBy(*keys).agg(*_record(keys))
            .withColumn("points", 3 * F.col("won") + F.col("drawn"))
            .withColumn("points_per_game", safe_divide("points", "played")))


def home_away_splits(spark: SparkSession, raw_dir: str) -> DataFrame:
    return home_away_splits_of(match_fact(spark, raw_dir))


def result_distribution_of(fact: DataFrame) -> DataFrame:
    """Share of home wins, draws and away wins per competition and season."""
    counts = fact.groupBy("competition_id", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("result") == "HOME_TEAM").alias("home_wins"),
        F.count_if(F.col("result") == "DRAW").alias("draws"),
        F.count_if(F.col("result") == "AWAY_TEAM").alias("away_wins"))
    return counts.select("*", *[safe_divide(c, "matches").alias(f"{n}_rate") for c, n in
                                (("home_wins", "home_win"), ("draws", "draw"),
                                 ("away_wins", "away_win"))])


def result_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return result_distribution_of(match_fact(spark, raw_dir))


def goals_by_matchday_of(fact: DataFrame) -> DataFrame:
    """Goals per competition and matchday with the average per match."""
    total = F.col("full_time_home") + F.col("full_time_away")
    return fact.where(F.col("matchday").isNotNull()).groupBy("competition_id", "matchday").agg(
        F.count(F.lit(1)).alias("matches"), F.sum(total).alias("goals"),
        F.try_divide(F.sum(total).cast("double"), F.count(total).cast("double"))
        .alias("goals_per_match"))


def goals_by_matchday(spark: SparkSession, raw_dir: str) -> DataFrame:
    return goals_by_matchday_of(match_fact(spark, raw_dir))


def points_progression(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cumulative league points of each team after every matchday played."""
    fact = match_fact(spark, raw_dir).where(
        (F.col("competition_type") == "LEAGUE") & F.col("matchday").isNotNull())
    results = team_results(fact).where(F.col("team_id").isNotNull())
    per_day = results.groupBy("competition_id", "team_id", "matchday").agg(
        F.sum(3 * F.col("won") + F.col("drawn")).alias("points"))
    order = Window.partitionBy("competition_id", "team_id").orderBy("matchday") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cumulative_points", F.sum("points").over(order))


def approx_goal_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of goals per match by
    competition. The sketch's rank error is 1/10000 of the group size."""
    fact = scored(match_fact(spark, raw_dir)).where(
        F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    total = (F.col("full_time_home") + F.col("full_time_away")).alias("goals")
    q = F.percentile_approx("goals", [0.5, 0.9, 0.99], 10000)
    return (fact.select("competition_id", total).groupBy("competition_id")
            .agg(F.count(F.lit(1)).alias("matches"), q.alias("q"))
            .select("competition_id", "matches", *[F.col("q")[i].cast("long").alias(n)
                                                   for i, n in enumerate(("p50", "p90", "p99"))]))


def approx_distinct_teams(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct teams per competition over every load, from a
    HyperLogLog++ sketch with 0.5% relative standard deviation."""
    configure(spark)
    raw = read_feed(spark, raw_dir, MATCHES)
    doc = F.col("__doc")
    parsed = with_document(raw, DOC, objects_only=True)
    teams = F.array(*[cast_int64(_p(doc, role, "id")) for role in ("homeTeam", "awayTeam")])
    rows = parsed.select(cast_int64(_p(doc, "competition", "id")).alias("competition_id"),
                         F.explode(teams).alias("team_id"))
    return (rows.where(F.col("competition_id").isNotNull())
            .groupBy("competition_id")
            .agg(F.approx_count_distinct("team_id", 0.005).cast("double").alias("teams_estimate")))


def _newest_total_standings(raw: DataFrame) -> DataFrame:
    rows = filter_latest_load(raw, LOADED_AT)
    doc = F.col("__doc")
    parsed = rows.select("run_id", document(DOC).alias("__doc"))
    return parsed.where(json_scalar(doc, ["standing_type"]) == "TOTAL").select(
        "run_id", cast_int64(json_scalar(doc, ["team_id"])).alias("team_id"),
        cast_int64(_p(doc, "competition", "id")).alias("competition_id"),
        cast_int64(_p(doc, "points")).alias("points"),
        cast_int64(_p(doc, "playedGames")).alias("played"))


def top_scorers_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top ten scorers per competition, ties at tenth kept. A player's
    competition is that of the newest TOTAL standings row of the player's team."""
    scorers = football.silver_from_raw(spark, raw_dir, "top_scorers")
    best = (scorers.where(F.col("player_id").isNotNull()).groupBy("player_id")
            .agg(F.max(F.struct("goals", "team_id", "player_name")).alias("__v"))
            .select("player_id", "__v.*"))
    competitions = (_newest_total_standings(read_feed(spark, raw_dir, STANDINGS))
                    .where(F.col("team_id").isNotNull())
                    .groupBy("team_id").agg(F.max("competition_id").alias("competition_id")))
    ranked = best.join(competitions, "team_id").where(F.col("competition_id").isNotNull())
    order = Window.partitionBy("competition_id").orderBy(F.col("goals").desc_nulls_last())
    return (ranked.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= 10)
            .select("competition_id", "player_id", "player_name", "team_id", "goals", "rank"))


def standings_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Scraped TOTAL standings of the newest run against the record computed
    from league matches that run saw finished."""
    configure(spark)
    standings = _newest_total_standings(read_feed(spark, raw_dir, STANDINGS))
    run = (standings.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
           .agg(F.max_by("run_id", F.struct("n", "run_id"))).scalar())
    scraped = (standings.where(F.col("run_id") == run).where(F.col("team_id").isNotNull())
               .groupBy("team_id").agg(F.max_by(F.struct("points", "played"), "played")
                                       .alias("__s"))
               .select("team_id", F.col("__s.points").alias("scraped_points"),
                       F.col("__s.played").alias("scraped_played")))
    raw = read_feed(spark, raw_dir, MATCHES).where(F.col("run_id") == run)
    doc = F.col("__doc")
    league = (raw.select(document(DOC).alias("__doc"))
              .where((_p(doc, "status") == "FINISHED")
                     & (_p(doc, "competition", "type") == "LEAGUE"))
              .select(cast_int64(json_scalar(doc, ["match_id"])).alias("match_id"),
                      cast_int64(_p(doc, "homeTeam", "id")).alias("home_team_id"),
                      cast_int64(_p(doc, "awayTeam", "id")).alias("away_team_id"),
                      cast_int64(_p(doc, "score", "fullTime", "home")).alias("full_time_home"),
                      cast_int64(_p(doc, "score", "fullTime", "away")).alias("full_time_away"))
              .where(F.col("match_id").isNotNull())
              .groupBy("match_id").agg(F.max(F.struct("home_team_id", "away_team_id",
                                                      "full_time_home", "full_time_away"))
                                       .alias("__m"))
              .select("match_id", "__m.*"))
    computed = (team_results(league).groupBy("team_id")
                .agg((3 * F.sum("won") + F.sum("drawn")).alias("computed_points"),
                     F.count(F.lit(1)).alias("computed_played")))
    joined = scraped.join(computed, "team_id", "left").na.fill(
        0, ["computed_points", "computed_played"])
    agrees = (F.col("scraped_points").eqNullSafe(F.col("computed_points"))
              & F.col("scraped_played").eqNullSafe(F.col("computed_played")))
    return joined.select("team_id", "scraped_points", "computed_points", "scraped_played",
                         "computed_played", agrees.alias("agrees"))


def gold_metrics_for_bi(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and store the gold reporting tables; returns rows per table.

    The match feed is read and deduplicated once for all of them.
    """
    keep = Materializer(spark, "gold_metrics")
    matches = keep(_deduplicated(spark, raw_dir))
    fact = matches.select(*FACT_COLUMNS)
    tables = {
        "league_table": league_table_of(fact),
        "home_away_splits": home_away_splits_of(fact),
        "result_distribution": result_distribution_of(fact),
        "goals_by_matchday": goals_by_matchday_of(fact),
        "top_scorers": top_scorers_ranking(spark, raw_dir),
        "team_dimension": team_dimension_of(matches),
        "match_fact": fact,
    }
    rows = []
    for name, df in tables.items():
        stored = replace_table(df, GOLD, table_name(GOLD, name))
        rows.append((GOLD, table_name(GOLD, name), stored.count()))
    keep.close()
    return spark.createDataFrame(rows, "namespace string, table_name string, row_count bigint")


# Reference SQL (DuckDB) for the fact table and the reports built on it,
# over views named like the feeds. A field is the text of a JSON scalar;
# objects and arrays give NULL.
def _sql_field(path: str) -> str:
    return (f"CASE WHEN json_valid(data) THEN CASE WHEN json_type(data, '{path}') "
            f"NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(data, '{path}') END END")


_SQL_LOAD_TS = (r"CASE WHEN regexp_matches(execution_date, '^\s*\d{4}-\d{2}-\d{2}') THEN "
                r"CASE WHEN regexp_matches(execution_date, '(Z|[+-]\d{2}:?\d{2})$') "
                r"THEN timezone('UTC', TRY_CAST(execution_date AS TIMESTAMPTZ)) "
                r"ELSE TRY_CAST(execution_date AS TIMESTAMP) END END")

MATCH_FACT_SQL = f"""
WITH dated AS (
  SELECT run_id, data, {_SQL_LOAD_TS} AS load_ts FROM football_matches),
newest AS (SELECT max(CAST(load_ts AS DATE)) AS day FROM dated),
parsed AS (
  SELECT d.run_id, d.load_ts, d.data FROM dated d, newest n
  WHERE CAST(d.load_ts AS DATE) = n.day AND coalesce(json_valid(d.data), false)),
rows AS (
  SELECT CAST({_sql_field('$.match_id')} AS BIGINT) AS match_id, load_ts, run_id,
         {_sql_field('$.season')} AS season,
         CAST({_sql_field('$.raw_json.competition.id')} AS BIGINT) AS competition_id,
         {_sql_field('$.raw_json.competition.type')} AS competition_type,
         CAST({_sql_field('$.raw_json.matchday')} AS BIGINT) AS matchday,
         timezone('UTC', CAST({_sql_field('$.raw_json.utcDate')} AS TIMESTAMPTZ)) AS match_ts,
         CAST({_sql_field('$.raw_json.homeTeam.id')} AS BIGINT) AS home_team_id,
         CAST({_sql_field('$.raw_json.awayTeam.id')} AS BIGINT) AS away_team_id,
         CAST({_sql_field('$.raw_json.score.fullTime.home')} AS BIGINT) AS full_time_home,
         CAST({_sql_field('$.raw_json.score.fullTime.away')} AS BIGINT) AS full_time_away,
         CAST({_sql_field('$.raw_json.score.halfTime.home')} AS BIGINT) AS half_time_home,
         CAST({_sql_field('$.raw_json.score.halfTime.away')} AS BIGINT) AS half_time_away,
         {_sql_field('$.raw_json.score.winner')} AS result,
         {_sql_field('$.raw_json.score.duration')} AS duration
  FROM parsed WHERE {_sql_field('$.raw_json.status')} = 'FINISHED'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY load_ts DESC, run_id DESC,
                               full_time_home DESC, full_time_away DESC) AS rn
  FROM rows WHERE match_id IS NOT NULL)
SELECT match_id, season, competition_id, competition_type, matchday, match_ts, home_team_id,
       away_team_id, full_time_home, full_time_away, half_time_home, half_time_away, result,
       duration
FROM ranked WHERE rn = 1
"""

LEAGUE_TABLE_SQL = f"""
WITH fact AS ({MATCH_FACT_SQL}),
known AS (
  SELECT * FROM fact
  WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL
    AND full_time_home IS NOT NULL AND full_time_away IS NOT NULL),
sides AS (
  SELECT competition_id, season, home_team_id AS team_id, full_time_home AS gf,
         full_time_away AS ga FROM known
  UNION ALL
  SELECT competition_id, season, away_team_id, full_time_away, full_time_home FROM known),
records AS (
  SELECT competition_id, season, team_id, count(*) AS played,
         count(*) FILTER (WHERE gf > ga) AS won, count(*) FILTER (WHERE gf = ga) AS drawn,
         count(*) FILTER (WHERE gf < ga) AS lost,
         CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
  FROM sides GROUP BY competition_id, season, team_id)
SELECT competition_id, season, team_id, played, won, drawn, lost, goals_for, goals_against,
       goals_for - goals_against AS goal_difference, 3 * won + drawn AS points,
       CAST(rank() OVER (PARTITION BY competition_id, season
                         ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC,
                                  goals_for DESC) AS INTEGER) AS rank
FROM records
"""

RESULT_DISTRIBUTION_SQL = f"""
WITH fact AS ({MATCH_FACT_SQL}),
counts AS (
  SELECT competition_id, season, count(*) AS matches,
         count(*) FILTER (WHERE result = 'HOME_TEAM') AS home_wins,
         count(*) FILTER (WHERE result = 'DRAW') AS draws,
         count(*) FILTER (WHERE result = 'AWAY_TEAM') AS away_wins
  FROM fact GROUP BY competition_id, season)
SELECT competition_id, season, matches, home_wins, draws, away_wins,
       home_wins / matches AS home_win_rate, draws / matches AS draw_rate,
       away_wins / matches AS away_win_rate
FROM counts
"""

HEAD_TO_HEAD_SQL = f"""
WITH fact AS ({MATCH_FACT_SQL}),
pairs AS (
  SELECT least(home_team_id, away_team_id) AS team_a,
         greatest(home_team_id, away_team_id) AS team_b,
         CASE WHEN home_team_id <= away_team_id THEN full_time_home ELSE full_time_away END AS a,
         CASE WHEN home_team_id <= away_team_id THEN full_time_away ELSE full_time_home END AS b
  FROM fact
  WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL
    AND full_time_home IS NOT NULL AND full_time_away IS NOT NULL)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE a > b) AS team_a_wins,
       count(*) FILTER (WHERE a < b) AS team_b_wins, count(*) FILTER (WHERE a = b) AS draws,
       CAST(sum(a) AS BIGINT) AS team_a_goals, CAST(sum(b) AS BIGINT) AS team_b_goals
FROM pairs GROUP BY team_a, team_b
"""

# Both sides of every deduplicated match with a known score, as the team's
# own goals for and against; shared by the per-team reports below.
_SIDES_SQL = f"""
fact AS ({MATCH_FACT_SQL}),
known AS (
  SELECT * FROM fact WHERE full_time_home IS NOT NULL AND full_time_away IS NOT NULL),
sides AS (
  SELECT match_id, match_ts, competition_id, competition_type, matchday,
         home_team_id AS team_id, 'home' AS venue, full_time_home AS gf, full_time_away AS ga
  FROM known
  UNION ALL
  SELECT match_id, match_ts, competition_id, competition_type, matchday,
         away_team_id, 'away', full_time_away, full_time_home
  FROM known)
"""

HOME_AWAY_SPLITS_SQL = f"""
WITH {_SIDES_SQL},
records AS (
  SELECT team_id, venue, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won,
         count(*) FILTER (WHERE gf = ga) AS drawn, count(*) FILTER (WHERE gf < ga) AS lost,
         CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
  FROM sides WHERE team_id IS NOT NULL GROUP BY team_id, venue)
SELECT *, 3 * won + drawn AS points, CAST(3 * won + drawn AS DOUBLE) / played AS points_per_game
FROM records
"""

TEAM_FORM_LAST_FIVE_SQL = f"""
WITH {_SIDES_SQL},
ordered AS (
  SELECT team_id, match_ts,
         CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS letter,
         row_number() OVER (PARTITION BY team_id
                            ORDER BY match_ts DESC NULLS LAST, match_id DESC) AS n
  FROM sides WHERE team_id IS NOT NULL)
SELECT team_id, string_agg(letter, '' ORDER BY n) AS form, max(match_ts) AS last_match_ts
FROM ordered WHERE n <= 5 GROUP BY team_id
"""

GOALS_BY_MATCHDAY_SQL = f"""
WITH fact AS ({MATCH_FACT_SQL})
SELECT competition_id, matchday, count(*) AS matches,
       CAST(sum(full_time_home + full_time_away) AS BIGINT) AS goals,
       CASE WHEN count(full_time_home + full_time_away) > 0
            THEN CAST(sum(full_time_home + full_time_away) AS DOUBLE)
                 / count(full_time_home + full_time_away) END AS goals_per_match
FROM fact WHERE matchday IS NOT NULL GROUP BY competition_id, matchday
"""

POINTS_PROGRESSION_SQL = f"""
WITH {_SIDES_SQL},
per_day AS (
  SELECT competition_id, team_id, matchday,
         CAST(sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS BIGINT) AS points
  FROM sides
  WHERE competition_type = 'LEAGUE' AND matchday IS NOT NULL AND team_id IS NOT NULL
  GROUP BY competition_id, team_id, matchday)
SELECT *, CAST(sum(points) OVER (PARTITION BY competition_id, team_id ORDER BY matchday
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
          AS cumulative_points
FROM per_day
"""
