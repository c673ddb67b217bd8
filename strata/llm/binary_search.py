"""Exact nearest neighbours of binary codes by growing searches of their segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import checkpointed

BITS = 16
NEIGHBOURS = 10


def sign_codes(vectors: DataFrame) -> DataFrame:
    """(vec_id, code): the signs of an embedding, BITS to a segment; null ids and embeddings go."""
    segment = lambda s: F.aggregate(F.slice("embedding", s * BITS + 1, BITS), F.lit(0),
                                    lambda bits, x: bits * 2 + F.when(x > 0, 1).otherwise(0))
    count = F.ceil(F.size("embedding") / BITS).cast("int")
    return (vectors.where("vec_id is not null and size(embedding) > 0")
            .select("vec_id", F.transform(F.sequence(F.lit(0), count - 1), segment).alias("code")))


def hamming(left: Column | str, right: Column | str) -> Column:
    return F.aggregate(F.zip_with(left, right, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, x: n + x)


def nearest_codes(queries: DataFrame, codes: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """(vec_id, neighbour, distance, rank): the `count` codes nearest to each query, itself left out.

    Codes are filed under each of their segments. Round r fetches for every
    open query the codes that differ from it in exactly r bits of a segment, and
    keeps the nearest found so far. By then every code within
    segments x (r + 1) - 1 bits has been met, so a query closes once its last
    neighbour is no farther. Ties go to the smaller id. Rows that share an id
    count once per distinct code; codes of another length never meet.
    """
    spark = codes.sparkSession
    filed = checkpointed(codes.distinct().select("vec_id", "code", F.posexplode("code").alias("place", "value")))
    open_queries = checkpointed(queries.distinct())
    flips = spark.range(1 << BITS).select(F.col("id").cast("int").alias("flip"))
    order = Window.partitionBy("vec_id", "code").orderBy("distance", "neighbour")
    best, closed = None, []
    for radius in range(BITS + 1):
        probes = (open_queries.select("vec_id", "code", F.posexplode("code").alias("place", "own"))
                  .crossJoin(F.broadcast(flips.where(F.bit_count("flip") == radius)))
                  .select("vec_id", "code", "place", F.col("own").bitwiseXOR(F.col("flip")).alias("value")))
        right = filed.select(F.col("vec_id").alias("neighbour"), F.col("code").alias("other"), "place", "value")
        met = (probes.join(right, ["place", "value"]).where((F.col("vec_id") != F.col("neighbour")) & (F.size("code") == F.size("other")))
               .select("vec_id", "code", "neighbour", hamming("code", "other").alias("distance")))
        if best is not None:
            met = met.unionByName(best.drop("rank"))
        best = checkpointed(met.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count))
        covered = F.size("code") * (radius + 1) - 1
        done = best.where((F.col("rank") == count) & (F.col("distance") <= covered)).select("vec_id", "code")
        if radius == BITS:
            closed.append(best)
            break
        closed.append(best.join(done, ["vec_id", "code"], "left_semi"))
        best = best.join(done, ["vec_id", "code"], "left_anti")
        open_queries = checkpointed(open_queries.join(done, ["vec_id", "code"], "left_anti"))
        if open_queries.isEmpty():
            break
    found = closed[0]
    for part in closed[1:]:
        found = found.unionByName(part)
    return found.select("vec_id", "neighbour", "distance", "rank")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest sign codes of every hundredth embedding, among all embeddings."""
    codes = sign_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return nearest_codes(codes.where("vec_id % 100 = 0"), codes)
