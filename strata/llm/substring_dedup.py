"""Remove passages that an earlier document already holds."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm import repeats

_SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _report(parts: list[repeats.Slice], covered: list[np.ndarray]) -> pa.Table:
    rows: dict[str, list] = {"doc_id": [], "n_words": [], "n_removed": [], "kept_sha256": [], "kept_text": []}
    for part, removed in zip(parts, covered):
        kept = np.flatnonzero(~removed)
        edges = np.searchsorted(kept, part.firsts)
        length = part.ends[kept] - part.starts[kept]
        follows = np.ones(len(kept), bool)
        follows[edges[1:][np.diff(edges) > 0] - 1] = False
        data = part.data.copy()
        data[part.ends[kept[follows]]] = 0x20
        change = np.zeros(len(data) + 1, np.int8)
        change[part.starts[kept]] += 1
        np.subtract.at(change, part.ends[kept] + follows, 1)
        joined = data[np.cumsum(change[:-1], dtype=np.int8) > 0].tobytes()
        sizes = np.append(0, np.cumsum(length + follows))
        texts = [joined[a:b] for a, b in zip(sizes[edges[:-1]], sizes[edges[1:]])]
        counts = np.diff(part.firsts)
        rows["doc_id"] += [None if d == repeats.NO_ID else int(d) for d in part.doc_ids]
        rows["n_words"] += counts.tolist()
        rows["n_removed"] += (counts - np.diff(edges)).tolist()
        rows["kept_sha256"] += [hashlib.sha256(t).hexdigest() for t in texts]
        rows["kept_text"] += texts
    return pa.table({
        "doc_id": pa.array(rows["doc_id"], pa.int64()), "n_words": pa.array(rows["n_words"], pa.int64()),
        "n_removed": pa.array(rows["n_removed"], pa.int64()), "kept_sha256": pa.array(rows["kept_sha256"], pa.string()),
        "kept_text": pa.array(rows["kept_text"], pa.binary()).cast(pa.string())})


def remove_repeated_passages(docs: DataFrame, window: int = 13, seed: int = 5) -> DataFrame:
    """Drop every word covered by `window` words in a row that a document with a smaller id holds too.

    Seed and extend: winnowed seeds of `seed` words join the documents, the
    matches are extended in both directions, and repeats of at least `window`
    words are removed. All windows are judged on the input.

    Returns doc_id, n_words, n_removed, kept_sha256 and kept_text (kept words
    joined by one space) for each input row. A null or empty text has no words
    and gives an empty text; repeated rows of one id don't remove each other;
    an empty table gives an empty result; other columns are ignored.
    """
    windows = repeats.Windows(size=window, gram=seed, by_bytes=False)
    return repeats.report_repeats(docs, windows, _report, _SCHEMA)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document keeps once passages of earlier documents are gone."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs).drop("kept_text")
