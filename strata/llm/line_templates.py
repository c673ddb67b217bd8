"""Drop lines that follow a template recurring across documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.components import checkpointed

# Words that lead to a leaf of the tree, after the number of words.
LEADING = 3
LEAST_DOCUMENTS = 10
# A line of fewer words than this may recur by chance: it must do so in this share of all documents.
SHORT = 6
SHORT_SHARE = 1e-4
# Words behind the leading ones that a template with variable fields must fix, at least and as a share.
LEAST_FIXED = 3
LEAST_SHARE = 0.75

_FIELD = np.uint64(0x5851F42D4C957F2D)
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0"):ord("9") + 1] = True


def _lines_of(column: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Fingerprints of all words, and of each line that holds one: text, number, word range, leaf and whole line."""
    data, offsets = words.text_bytes(column)
    starts, ends, _ = words.word_spans(data, offsets)
    hashes = words.span_hashes(words.prefix_codes(data), starts, ends)
    digits = np.append(0, np.cumsum(_DIGIT[data]))
    breaks = np.flatnonzero(data == 0x0A)
    cuts = np.union1d(offsets[:-1], breaks + 1)
    first = np.searchsorted(starts, cuts)
    last = np.append(first[1:], len(starts))
    text = np.searchsorted(offsets, cuts, "right") - 1
    line = np.searchsorted(breaks, cuts) - np.searchsorted(breaks, offsets[text])
    full = last > first
    first, last, text, line = first[full], last[full], text[full], line[full]
    in_long = np.repeat(last - first >= LEADING, last - first)
    hashes[in_long & (digits[ends] > digits[starts])] = _FIELD
    sums = words.prefix_sums(hashes)
    size = (last - first).astype(np.uint64) * np.uint64(31)
    return hashes, {"text": text, "line": line, "first": first, "last": last,
                    "leaf": words.mix(words.span_hashes(sums, first, np.minimum(first + LEADING, last)) + size),
                    "whole": words.mix(words.span_hashes(sums, first, last) + size)}


def parse_lines(docs: DataFrame) -> DataFrame:
    """File each line that holds a word in a tree of fixed depth: (doc_id, line, size, leaf, whole).

    The path is the number of words and up to LEADING leading words, where words
    with a digit count as one field. In lines of fewer words they stand for
    themselves, since little else would tell such lines apart.
    """
    def parse(batches):
        for batch in batches:
            column, ids = batch.column("text"), batch.column("doc_id").cast(pa.int64())
            for low, high in words.text_slices(column):
                _, found = _lines_of(column[low:high])
                yield pa.RecordBatch.from_arrays(
                    [ids[low:high].take(pa.array(found["text"])), pa.array(found["line"].astype(np.int32)),
                     pa.array((found["last"] - found["first"]).astype(np.int32)),
                     pa.array(found["leaf"].view(np.int64)), pa.array(found["whole"].view(np.int64))],
                    names=["doc_id", "line", "size", "leaf", "whole"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        parse, "doc_id long, line int, size int, leaf long, whole long")


def parse_words(docs: DataFrame) -> DataFrame:
    """(doc_id, line, leaf, words): fingerprints of the words behind the leading ones, for the lines named in `wanted`."""
    def parse(batches):
        for batch in batches:
            column, ids = batch.column("text"), batch.column("doc_id").cast(pa.int64())
            for low, high in words.text_slices(column):
                hashes, found = _lines_of(column[low:high])
                wanted = batch.column("wanted")[low:high]
                of_text = np.repeat(np.arange(high - low), wanted.value_lengths().to_numpy(zero_copy_only=False))
                asked = of_text.astype(np.int64) << 32 | wanted.flatten().to_numpy()
                chosen = np.flatnonzero(np.isin(found["text"].astype(np.int64) << 32 | found["line"], asked))
                rest = [hashes[a + LEADING:b].view(np.int64) for a, b in zip(found["first"][chosen], found["last"][chosen])]
                yield pa.RecordBatch.from_arrays(
                    [ids[low:high].take(pa.array(found["text"][chosen])), pa.array(found["line"][chosen].astype(np.int32)),
                     pa.array(found["leaf"][chosen].view(np.int64)), pa.array(rest, pa.list_(pa.int64()))],
                    names=["doc_id", "line", "leaf", "words"])

    return docs.select("doc_id", "text", "wanted").mapInArrow(parse, "doc_id long, line int, leaf long, words array<long>")


def _documents(rows: DataFrame, *key: str) -> DataFrame:
    """Number of documents and smallest doc_id of each key."""
    return (rows.select(*key, "doc_id").distinct().groupBy(*key)
            .agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc")))


def recurring_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(doc_id, line) of each line that recurs across documents, an earlier one among them.

    First go lines that recur whole, numbers aside, in `least_documents`
    documents; lines of fewer than SHORT words need SHORT_SHARE of all documents
    too. Of the others, those in a leaf with as many documents are compared word
    by word: a word that most of the leaf's documents have in a place is fixed,
    every other one a variable field. A line follows the template if LEAST_SHARE
    of its words behind the leading ones are fixed, LEAST_FIXED at least. Being
    a majority in the same few places is no matter of the corpus's size, so
    ordinary sentences stay in a large one too. The document with the smallest
    id keeps its line, so no wording disappears entirely.
    """
    docs = docs.where("doc_id is not null")
    lines = checkpointed(parse_lines(docs))
    least_short = docs.select(F.greatest(F.count("*") * SHORT_SHARE, F.lit(least_documents))).scalar()
    whole = _documents(lines, "size", "whole").where(
        F.col("documents") >= F.when(F.col("size") < SHORT, least_short).otherwise(least_documents))
    repeated = lines.join(whole, ["size", "whole"]).where("doc_id > first_doc").select("doc_id", "line")

    others = lines.where(F.col("size") >= LEADING + LEAST_FIXED).join(whole, ["size", "whole"], "left_anti")
    busy = _documents(others, "leaf").where(F.col("documents") >= least_documents).select("leaf", F.col("documents").alias("of"))
    wanted = others.join(busy, "leaf").groupBy("doc_id").agg(F.collect_set("line").alias("wanted"))
    parsed = checkpointed(parse_words(docs.select("doc_id", "text").join(wanted, "doc_id")))
    placed = parsed.select("doc_id", "line", "leaf", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    fixed = (_documents(placed, "leaf", "place", "word").where(F.col("documents") >= least_documents)
             .join(busy, "leaf").where("2 * documents > of").select("leaf", "place", "word"))
    follows = (placed.join(fixed, ["leaf", "place", "word"]).groupBy("doc_id", "line", "leaf", "size").agg(F.count("*").alias("fixed"))
               .where((F.col("fixed") >= LEAST_FIXED) & (F.col("fixed") >= LEAST_SHARE * F.col("size"))))
    templates = _documents(follows, "leaf").where(F.col("documents") >= least_documents).select("leaf", "first_doc")
    return repeated.unionByName(follows.join(templates, "leaf").where("doc_id > first_doc").select("doc_id", "line"))


def drop_recurring_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """All rows of `docs`, their text without recurring lines, and n_dropped.

    Null texts stay null, rows with a null doc_id stay unchanged, and rows that
    share a doc_id count as one document. A text made of recurring lines alone
    becomes empty. Other columns are kept as they are.
    """
    dropped = (recurring_lines(docs.select("doc_id", "text"), least_documents)
               .groupBy("doc_id").agg(F.collect_set("line").alias("_dropped")).withColumnRenamed("doc_id", "_doc"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_dropped", i)), "\n")
    return (docs.drop("n_dropped").join(dropped, F.col("doc_id") == F.col("_doc"), "left")
            .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept))
            .withColumn("n_dropped", F.coalesce(F.array_size("_dropped"), F.lit(0)))
            .drop("_dropped", "_doc"))


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the boilerplate lines it shares with many others."""
    return drop_recurring_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
