"""Hard negatives: rows of another label that are nearly as close to an anchor as its own label's closest."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import checkpointed

POSITIVES = 5
NEGATIVES = 10
# Share of the positive's score, in percent, that a negative must reach and may not exceed.
EASIEST, HARDEST = 30, 90
_BLOCK_BYTES = 4 << 20
_PARTITION_BYTES = 32 << 20
_BLOCK = "ids binary, labels binary, width int, vectors binary, scores binary"


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of numbers as rows of one matrix; shorter ones go on with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _pack(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Many vectors to a row, in order of their ids."""
    for batch in batches:
        batch = batch.sort_by("vec_id")
        vectors, scores = (_matrix(batch.column(n)) for n in ("vector", "scores"))
        rows = max(1, block_bytes // (8 * max(1, vectors.shape[1])))
        parts = [slice(at, at + rows) for at in range(0, len(vectors), rows)]
        ids, labels = (batch.column(n).to_numpy() for n in ("vec_id", "label"))
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids[p].tobytes() for p in parts], pa.binary()), pa.array([labels[p].tobytes() for p in parts], pa.binary()),
             pa.array([vectors.shape[1]] * len(parts), pa.int32()), pa.array([vectors[p].tobytes() for p in parts], pa.binary()),
             pa.array([scores[p].tobytes() for p in parts], pa.binary())],
            ["ids", "labels", "width", "vectors", "scores"])


def _blocks(vectors: DataFrame, least: int = 1) -> RDD:
    """Blocks of all vectors in as few partitions as their size allows, since every two partitions make a task."""
    rows, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    vectors = vectors.coalesce(max(least, rows * width * 8 // _PARTITION_BYTES + 1))
    pack = partial(_pack, block_bytes=_BLOCK_BYTES)
    return checkpointed(vectors.select("vec_id", "label", "vector", "scores").mapInArrow(pack, _BLOCK)).rdd


def _unpack(block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ids, labels, vectors, scores = (np.frombuffer(block[n], np.int64) for n in ("ids", "labels", "vectors", "scores"))
    return ids, labels, vectors.reshape(len(ids), block["width"]), scores.reshape(len(ids), -1)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows, in floating point wherever that is exact."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    if float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width < 2**53:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


def nearest_of_label(pair, count: int):
    """Per anchor of one block, the best (falling score, id) among the same label's rows of another block."""
    (ids, labels, vectors, _), (anchors, wanted, own, _) = map(_unpack, pair)
    for label in np.intersect1d(labels, wanted):
        rows, some = np.flatnonzero(labels == label), np.flatnonzero(wanted == label)
        falling = -inner_products(own[some], vectors[rows])
        order = np.argsort(falling, axis=1, kind="stable")[:, :count + 1]
        for anchor, best, scores in zip(anchors[some].tolist(), order, falling):
            found = [(int(scores[i]), int(ids[rows[i]])) for i in best]
            yield anchor, [f for f in found if f[1] != anchor][:count]


def candidates(pair, count: int, easiest: int, hardest: int):
    """Keys (anchor, falling score, 1, id) of the first rows of another label in each window of the anchor's positives."""
    (ids, labels, vectors, _), (anchors, wanted, own, positives) = map(_unpack, pair)
    for anchor, label, falling, windows in zip(anchors.tolist(), wanted, -inner_products(own, vectors), positives):
        others = np.flatnonzero(labels != label)
        others = others[np.argsort(falling[others], kind="stable")]
        ranked, scores = falling[others], windows.tolist()
        firsts = np.searchsorted(ranked, [-(hardest * s // 100) for s in scores])
        lasts = np.minimum(firsts + count, np.searchsorted(ranked, [-easiest * s // 100 for s in scores], "right"))
        for i in np.unique(np.concatenate([np.arange(a, b) for a, b in zip(firsts, lasts)])):
            yield (anchor, int(falling[others[i]]), 1, int(ids[others[i]])), None


def negatives_in_windows(keys, count: int, easiest: int, hardest: int):
    """Walk keys sorted by anchor and falling score: a positive opens a window, negatives fall into the open ones."""
    current, windows = None, []
    for (anchor, falling, negative, row), _ in keys:
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            windows.append([row, -falling, 0])
            continue
        for window in windows:
            positive, score, taken = window
            if taken < count and easiest * score <= -100 * falling <= hardest * score:
                window[2] += 1
                yield anchor, positive, taken + 1, row, score, -falling


def mine_hard_negatives(vectors: DataFrame, anchors: str, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        easiest: int = EASIEST, hardest: int = HARDEST) -> DataFrame:
    """Per anchor and each of its closest rows of the same label, the best-scoring rows of other labels in a score window.

    `vectors` has vec_id, label and vector (array of long); `anchors` is a
    condition that selects the anchors among them. Scores are inner products,
    which must fit a long; a shorter vector goes on with zeros. Ties go to the
    smaller vec_id. Rows with a NULL in these columns take no part; of rows
    that share a vec_id the greatest counts. Other columns are ignored.

    All rows meet all anchors in blocks. The first pass finds the positives,
    the second keeps of each block what can still be among an anchor's first
    negatives. Sorted by anchor and falling score within their partitions, these
    stream past the open windows, so no anchor's rows are ever held together.
    """
    spark = vectors.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    complete = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL)").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), "vector").alias("row"))
    rows = checkpointed(complete.groupBy("vec_id").agg(F.max("row").alias("row")).select(
        "vec_id", "row.*", F.array().cast("array<long>").alias("scores")))
    chosen = rows.where(anchors)
    blocks = _blocks(rows, spark.sparkContext.defaultParallelism)

    nearest = (blocks.cartesian(_blocks(chosen)).flatMap(lambda pair: nearest_of_label(pair, positives))
               .reduceByKey(lambda a, b: sorted(a + b)[:positives], partitions)
               .flatMap(lambda kept: [(kept[0], row, -falling) for falling, row in kept[1]]))
    nearest = checkpointed(spark.createDataFrame(nearest, "vec_id long, positive_id long, score long"))
    # Places without a positive hold -1, whose window is empty.
    scores = F.slice(F.concat(F.collect_list("score"), F.array_repeat(F.lit(-1).cast("long"), positives)), 1, positives)
    windows = nearest.groupBy("vec_id").agg(scores.alias("scores"))

    opened = nearest.rdd.map(lambda r: ((r.vec_id, -r.score, 0, r.positive_id), None))
    fallen = blocks.cartesian(_blocks(chosen.drop("scores").join(windows, "vec_id"))).flatMap(
        lambda pair: candidates(pair, negatives, easiest, hardest))
    mined = (opened.union(fallen).repartitionAndSortWithinPartitions(partitions, lambda key: hash(key[0]))
             .mapPartitions(lambda keys: negatives_in_windows(keys, negatives, easiest, hardest)))
    return spark.createDataFrame(mined, "anchor_id long, positive_id long, rank int, negative_id long, "
                                        "positive_score long, negative_score long")


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, on components in steps of 1/256.

    Every seventh row is moved to the next label, as a mislabelled share that
    mining has to live with. Rows with a NULL or non-finite component go.
    """
    finite = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(finite).select(
        "vec_id", F.expr("IF(vec_id % 7 = 0, (label + 1) % 10, label)").alias("label"),
        F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector"))
    return mine_hard_negatives(vectors, "vec_id % 100 = 0")


# Reference SQL (DuckDB) for embedding_hard_negatives, comparing every anchor with every row.
HARD_NEGATIVES_SQL = f"""
WITH vectors AS (
  SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
         [floor(256 * CAST(x AS DOUBLE)) for x in embedding] AS vector
  FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL
    AND len([x for x in embedding if x IS NOT NULL AND isfinite(x)]) = len(embedding)),
scored AS (
  SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS alike,
         CAST(list_dot_product(a.vector, b.vector) AS BIGINT) AS score
  FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id WHERE a.vec_id % 100 = 0),
positives AS (
  SELECT * FROM scored WHERE alike
  QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= {POSITIVES})
SELECT p.anchor_id, p.vec_id AS positive_id,
       CAST(row_number() OVER (PARTITION BY p.anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id) AS INTEGER) AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n ON n.anchor_id = p.anchor_id AND NOT n.alike
 AND 100 * n.score BETWEEN {EASIEST} * p.score AND {HARDEST} * p.score
QUALIFY rank <= {NEGATIVES}
"""
