"""Iterative jobs over graphs of keys: connected components, PageRank and
sequential rating replays.

Each iteration is a join and an aggregation planned by Spark. The state that
carries from one iteration to the next (one row per node) is written to shared
storage and read back, so every state is computed once, plans stay small and a
lost executor costs no more than the current iteration.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir


class Materializer:
    """Scratch tables of one iterative job, in a folder of their own.

    Calling it writes a table and reads it back. ``step`` does the same for a
    state that replaces the one before it, which is then removed. ``finish``
    hands the result to Spark's own checkpoints and removes the folder.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{job}_{uuid.uuid4().hex}"
        self.count = 0
        self.states: dict[str, str] = {}

    def _write(self, df: DataFrame) -> str:
        self.count += 1
        path = f"{self.root}/step_{self.count:05d}"
        df.write.parquet(path)
        return path

    def __call__(self, df: DataFrame) -> DataFrame:
        return self.spark.read.schema(df.schema).parquet(self._write(df))

    def step(self, df: DataFrame, state: str = "state") -> DataFrame:
        path = self._write(df)
        if state in self.states:
            self._delete(self.states[state])
        self.states[state] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def finish(self, result: DataFrame) -> DataFrame:
        context = self.spark.sparkContext
        if not context.getCheckpointDir():
            context.setCheckpointDir(checkpoint_dir(self.spark))
        kept = result.checkpoint()
        self.close()
        return kept

    def close(self) -> None:
        """Remove the folder; call it only once no result reads from it."""
        self._delete(self.root)

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, self-loops and repeats removed."""
    both = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).unionByName(
        edges.select(F.col(dst).alias("src"), F.col(src).alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component): the smallest node id reachable from each node.

    Every round each node takes the smallest label among its own and its
    neighbours', and so does the node that its old label names; it then takes
    the label which that node carries. Whole groups merge at once this way, and
    about log(nodes) rounds settle a component. Ends when no label changes.
    """
    keep = Materializer(edges.sparkSession, "components")
    links = keep(undirected(edges))
    ids = links.select(F.col("src").alias("node"))
    if nodes is not None:
        ids = ids.unionByName(nodes.select(F.col(nodes.columns[0]).alias("node")))
    labels = keep.step(ids.distinct().select("node", F.col("node").alias("component"), F.lit(True).alias("changed")))
    while not labels.where("changed").isEmpty():
        source = labels.select(F.col("node").alias("src"), F.col("component").alias("offer"))
        target = labels.select(F.col("node").alias("dst"), F.col("component").alias("root"))
        offered = (links.join(source, "src").join(target, "dst").where("offer < root")
                   .select(F.explode(F.array("dst", "root")).alias("node"), "offer")
                   .groupBy("node").agg(F.min("offer").alias("offer")))
        nearer = labels.join(offered, "node", "left").select(
            "node", F.col("component").alias("before"), F.least("component", "offer").alias("near"))
        further = labels.select(F.col("node").alias("near"), "component")
        labels = keep.step(nearer.join(further, "near").select(
            "node", "component", (F.col("component") < F.col("before")).alias("changed")))
    return keep.finish(labels.select("node", "component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9,
             max_iterations: int = 2000) -> DataFrame:
    """(node, score) of the weighted PageRank of ``edges`` (src, dst, weight).

    Scores sum to 1. Mass of nodes without out-edges is spread evenly over
    all nodes. Iterates until no score moves by more than ``tol`` of its
    value in one round; the remaining error is then below about
    tol * damping / (1 - damping). Fails if ``max_iterations`` don't suffice.
    """
    spark = edges.sparkSession
    keep = Materializer(spark, "pagerank")
    weighted = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out = weighted.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = keep(weighted.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w"))
                                                  .alias("share")))
    nodes = keep(edges.select(F.col("src").alias("node"))
                 .unionByName(edges.select(F.col("dst").alias("node"))).distinct()
                 .join(out.select(F.col("src").alias("node"), F.lit(False).alias("dangling")),
                       "node", "left")
                 .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling")))
    n = nodes.count()
    if not n:
        return keep.finish(nodes.select("node", F.lit(0.0).alias("score")))
    rank = keep.step(nodes.select("node", "dangling", F.lit(1.0 / n).alias("score"),
                                  F.lit(None).cast("double").alias("before")))
    dangling = rank.where("dangling").agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    for _ in range(max_iterations):
        received = (links.join(rank, links["src"] == rank["node"])
                    .groupBy(F.col("dst").alias("node"))
                    .agg(F.sum(F.col("score") * F.col("share")).alias("inflow")))
        rank = keep.step(rank.join(received, "node", "left").select(
            "node", "dangling",
            (F.lit((1 - damping) / n)
             + damping * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n))).alias("score"),
            F.col("score").alias("before")))
        moved, dangling = rank.agg(
            F.max(F.abs(F.col("score") - F.col("before")) / F.col("score")),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("score"))), F.lit(0.0))).first()
        if moved < tol:
            return keep.finish(rank.select("node", "score"))
    raise RuntimeError(f"PageRank did not converge in {max_iterations} rounds")


FIXTURE_ROUNDS = 10


def replay_ratings(matches: DataFrame, *, initial: float = 1500.0, k: float = 20.0,
                   scale: float = 400.0) -> DataFrame:
    """Elo ratings after replaying matches in order, as (team, rating, matches).

    ``matches`` has match_id, home, away, order (a sortable column), and
    score (1, 0.5 or 0 for the home side). A match changes only its two
    teams, so it can be applied as soon as both teams' previous matches
    have been. Every round applies, as one join, each match whose two teams
    are both due it next; the number of rounds is the longest chain of
    dependent matches, not the number of matches, and the result equals a
    one-by-one replay in order. Applied matches leave the fixture table every
    FIXTURE_ROUNDS rounds. A team that meets itself makes the replay fail.
    """
    spark = matches.sparkSession
    keep = Materializer(spark, "ratings")
    sides = F.array(F.struct(F.col("home").alias("team"), F.lit(True).alias("is_home")),
                    F.struct(F.col("away").alias("team"), F.lit(False).alias("is_home")))
    played = matches.select("match_id", "order", F.inline(sides))
    # Position of each match in each team's own sequence.
    seq = Window.partitionBy("team").orderBy(F.col("order"), F.col("match_id"))
    numbered = played.select("match_id", "team", "is_home", F.row_number().over(seq).alias("nth"))
    home_n = numbered.where("is_home").select("match_id", F.col("nth").alias("home_nth"))
    away_n = numbered.where("NOT is_home").select("match_id", F.col("nth").alias("away_nth"))
    fixtures = keep.step(matches.join(home_n, "match_id").join(away_n, "match_id")
                    .select("match_id", "home", "away", "score", "home_nth", "away_nth"), "fixtures")
    state = keep.step(numbered.groupBy("team").agg(F.lit(initial).alias("rating"),
                                              F.lit(0).cast("long").alias("matches")))
    total = fixtures.count()
    done = rounds = 0
    while done < total:
        rounds += 1
        if rounds % FIXTURE_ROUNDS == 0:
            played_by = state.select(F.col("team").alias("home"), "matches")
            fixtures = keep.step(fixtures.join(played_by, "home").where("home_nth > matches").drop("matches"), "fixtures")
        h = state.select(F.col("team").alias("home"), F.col("rating").alias("rh"),
                         (F.col("matches") + 1).alias("home_nth"))
        a = state.select(F.col("team").alias("away"), F.col("rating").alias("ra"),
                         (F.col("matches") + 1).alias("away_nth"))
        ready = fixtures.join(h, ["home", "home_nth"]).join(a, ["away", "away_nth"])
        expected = 1.0 / (1.0 + F.pow(F.lit(10.0), (F.col("ra") - F.col("rh")) / scale))
        delta = F.lit(k) * (F.col("score") - expected)
        moves = ready.select(F.inline(F.array(
            F.struct(F.col("home").alias("team"), (F.col("rh") + delta).alias("new")),
            F.struct(F.col("away").alias("team"), (F.col("ra") - delta).alias("new")))))
        state = keep.step(state.join(moves, "team", "left").select(
            "team", F.coalesce("new", "rating").alias("rating"),
            (F.col("matches") + F.col("new").isNotNull().cast("long")).alias("matches")))
        applied = state.agg(F.sum("matches")).first()[0] // 2
        if applied == done:
            raise RuntimeError("rating replay made no progress")
        done = applied
    return keep.finish(state)
