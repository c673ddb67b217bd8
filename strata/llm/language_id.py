"""Identify the language of whole texts by their nearest centroid."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.components import checkpointed

DIMENSIONS = 1 << 13
LEARN_PER_LANGUAGE = 300
CENTROIDS = 4
LEAST_SCORE = 0.05
UNKNOWN = "und"

_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[:128] = 0x20
_PLAIN[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)


def gram_counts(column: pa.Array) -> np.ndarray:
    """Counts of hashed three-byte grams of each lower-cased text; all but letters reads as a blank."""
    out = np.zeros((len(column), DIMENSIONS), np.float32)
    lowered = pc.utf8_lower(column.cast(pa.large_string()).fill_null(""))
    for low, high in words.text_slices(lowered):
        data, offsets = words.text_bytes(lowered[low:high])
        plain = _PLAIN[data]
        gram = (plain[:-2] << 16) | (plain[1:-1] << 8) | plain[2:]
        code = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)
        code[gram == 0x202020] = 0
        for i in range(high - low):
            out[low + i] = np.bincount(code[offsets[i]:max(offsets[i], offsets[i + 1] - 2)], minlength=DIMENSIONS)
    out[:, 0] = 0
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the grams and several centroids of unit length per language."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        found = np.sqrt(counts) * self.weights
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def nearest(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and cosine similarity of the nearest centroid of each text."""
        if not len(self.languages):
            return np.full(len(column), UNKNOWN, object), np.zeros(len(column))
        names, scores = [np.zeros(0, object)], [np.zeros(0)]
        for low in range(0, len(column), 1000):
            near = self.vectors(gram_counts(column[low:low + 1000])) @ self.centroids.T
            best = near.argmax(axis=1)
            names.append(self.languages[best])
            scores.append(np.clip(near[np.arange(len(best)), best], 0, 1).astype(float))
        return np.concatenate(names), np.concatenate(scores)


def _stacked(counts) -> np.ndarray:
    return np.stack([np.frombuffer(c.as_buffer(), np.float32) for c in counts]) if len(counts) else np.zeros((0, DIMENSIONS), np.float32)


def _cluster(vectors: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means from evenly spaced members."""
    centers = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)]
    for _ in range(10):
        nearest = (vectors @ centers.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in np.unique(nearest)])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centers


def learn_languages(labelled: DataFrame, per_language: int = LEARN_PER_LANGUAGE) -> LanguageModel:
    """Fit centroids on at most `per_language` texts for each value of lang.

    The texts are those whose doc_id hashes lowest. They become vectors and
    centroids on the executors, a language at a time, so the driver only holds
    CENTROIDS vectors of fixed size per language whatever the corpus.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language))

    def count(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                rows = [r.astype(np.float32).tobytes() for r in gram_counts(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("lang").cast(pa.string()), pa.array(rows, pa.binary())], names=["lang", "counts"])

    def texts_with_gram(batches):
        texts, held = 0, np.zeros(DIMENSIONS, np.int64)
        for batch in batches:
            texts, held = texts + batch.num_rows, held + (_stacked(batch.column("counts")) > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([texts]), pa.array([held.tobytes()], pa.binary())], names=["texts", "held"])

    counted = checkpointed(sample.select("lang", "text").mapInArrow(count, "lang string, counts binary"))
    sums = counted.mapInArrow(texts_with_gram, "texts long, held binary").collect()
    texts, held = sum(r.texts for r in sums), sum((np.frombuffer(r.held, np.int64) for r in sums), np.zeros(DIMENSIONS, np.int64))
    weights = np.log((1 + texts) / (1 + held)).astype(np.float32) + np.float32(0.1)
    model = LanguageModel(weights, np.zeros((0, DIMENSIONS), np.float32), np.zeros(0, object))

    def centroids(group: pa.Table) -> pa.Table:
        vectors = model.vectors(_stacked(group.column("counts")))
        vectors = vectors[np.lexsort((vectors.sum(axis=1), np.round(vectors.max(axis=1), 6)))]
        rows = [c.astype(np.float32).tobytes() for c in _cluster(vectors, CENTROIDS)]
        return pa.table({"lang": [group.column("lang")[0].as_py()] * len(rows), "centroid": pa.array(rows, pa.binary())})

    found = counted.groupBy("lang").applyInArrow(centroids, "lang string, centroid binary").collect()
    found.sort(key=lambda r: r.lang)
    if not found:
        return model
    return LanguageModel(weights, np.stack([np.frombuffer(r.centroid, np.float32) for r in found]), np.array([r.lang for r in found], object))


def predict_language(docs: DataFrame, model: LanguageModel, least_score: float = LEAST_SCORE) -> DataFrame:
    """All rows and columns of `docs` with lang_pred, score and rejected.

    lang_pred is "und" with score 0 for a null text or one without any letter.
    A text farther than `least_score` from every centroid keeps its nearest
    language and is marked rejected, as are "und" texts. Only the text counts.
    """
    added = "lang_pred string, score double, rejected boolean"
    kept = docs.drop("lang_pred", "score", "rejected")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            column = batch.column("text").cast(pa.large_string())
            lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            names, scores = shared.value.nearest(column)
            names, scores = np.where(lettered, names, UNKNOWN), np.where(lettered, scores, 0.0)
            rejected = ~lettered | (scores < least_score)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names.tolist(), pa.string()), pa.array(scores, pa.float64()), pa.array(rejected)],
                names=[*batch.schema.names, "lang_pred", "score", "rejected"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), added])
    return kept.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
