"""Remove long byte strings that stand in more than one place of a corpus.

A distributed merge sort of suffixes finds them. Suffixes are sorted only from
anchors: the smallest gram of every string of the wanted length, which equal
strings have at the same place. What precedes an anchor is sorted too, read
backwards.

1. Blocks of documents count their anchors. A suffix whose first gram stands
   nowhere else is told apart already and is not sent.
2. Blocks sort the other suffixes and send them front-coded. Each bucket merges
   its runs; the prefixes that neighbours share show which strings repeat.
3. The blocks learn the first and last repeated string around each anchor and
   remove what those cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm import packing, repeats, string_merge

_RUNS = "bucket long, block long, entries binary, after binary, before binary"
_ANSWERS = "block long, kind int, answers binary"
_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary"


def _report(parts: list[repeats.Slice], covered: list[np.ndarray]) -> pa.Table:
    rows: dict[str, list] = {n: [] for n in ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes")}
    for part, removed in zip(parts, covered):
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        at_start = part.firsts[:-1][np.diff(part.firsts) > 0]
        begins[at_start] = removed[at_start]
        gone = np.append(0, np.cumsum(removed))[part.firsts]
        spans = np.append(0, np.cumsum(begins))[part.firsts]
        kept = part.data[~removed].tobytes()
        edges = part.firsts - gone
        texts = [kept[a:b] for a, b in zip(edges[:-1], edges[1:])]
        rows["doc_id"] += [None if d == repeats.NO_ID else int(d) for d in part.doc_ids]
        rows["n_bytes"] += np.diff(part.firsts).tolist()
        rows["n_removed"] += np.diff(gone).tolist()
        rows["n_spans"] += np.diff(spans).tolist()
        rows["kept_sha256"] += [hashlib.sha256(t).hexdigest() for t in texts]
        rows["kept_bytes"] += texts
    kinds = {"kept_sha256": pa.string(), "kept_bytes": pa.binary()}
    return pa.table({n: pa.array(v, kinds.get(n, pa.int64())) for n, v in rows.items()})


def _anchors_of_block(windows: repeats.Windows, buckets: int) -> Callable:
    def send(key, docs):
        anchors = np.concatenate([p.anchors for p in repeats.read_slices(docs, windows)])
        anchors, counts = np.unique(anchors, return_counts=True)
        return packing.send(key[0].as_py(), buckets, anchors, np.minimum(counts, 2))
    return send


def _repeated_anchors(table: pa.Table) -> pa.Table:
    (anchors, counts), rows = packing.gather(table, "entries", 2)
    order, firsts, group = packing.groups(anchors)
    several = np.add.reduceat(counts[order], firsts)[group] > 1 if len(order) else np.zeros(0, bool)
    told = order[several]
    return repeats.answer(table.column("block").to_numpy()[rows[told]], 0, anchors[told])


def _suffixes_of_block(windows: repeats.Windows, buckets: int) -> Callable:
    """Sends each distinct surrounding of a repeated anchor once, as sorted runs."""
    def send(key, docs, answers):
        (repeated,), _ = packing.gather(answers, "answers", 1)
        repeated.sort()
        keys, counts, anchors, after, before = [], [], [], [], []
        for part in repeats.read_slices(docs, windows) if len(repeated) else ():
            runs = np.flatnonzero(repeats.look_up(part.anchors, (repeated, repeated))[0])
            distinct, places, times = np.unique(part.keys[runs], return_index=True, return_counts=True)
            runs, text = runs[places], part.data.tobytes()
            keys.append(distinct)
            counts.append(times)
            anchors.append(part.anchors[runs])
            ends = part.run_last[runs] + windows.size
            for first, at, end in zip(part.run_first[runs].tolist(), part.run_anchor[runs].tolist(), ends.tolist()):
                after.append(text[at:end])
                before.append(text[first:at][::-1])
        rows = {name: [] for name in ("bucket", "block", "entries", "after", "before")}
        if after:
            keys, places, group = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
            counts = np.bincount(group, np.concatenate(counts))
            bucket = (np.concatenate(anchors)[places] >> np.uint64(20)) % np.uint64(buckets)
            order, firsts, _ = packing.groups(bucket)
            for chosen in np.split(order, firsts[1:]):
                chosen = np.array(sorted(chosen.tolist(), key=lambda i: after[places[i]]))
                backwards = sorted(range(len(chosen)), key=lambda i: before[places[chosen[i]]])
                right = string_merge.front_code(string_merge.Run.of([after[i] for i in places[chosen]]))
                left = string_merge.front_code(string_merge.Run.of([before[i] for i in places[chosen[backwards]]]))
                rows["bucket"].append(int(bucket[chosen[0]]))
                rows["block"].append(key[0].as_py())
                rows["entries"].append(packing.pack(keys[chosen], np.minimum(counts[chosen], 2), *right[:2],
                                                    np.array(backwards), *left[:2]))
                rows["after"].append(right[2])
                rows["before"].append(left[2])
        kinds = {"bucket": pa.int64(), "block": pa.int64()}
        return pa.table({n: pa.array(v, kinds.get(n, pa.binary())) for n, v in rows.items()})
    return send


def _ranks(order: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    return ranks


def _same_strings(order: np.ndarray, shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number for each string, the same for equal ones."""
    sizes = sizes[order]
    new = shared != sizes
    new[1:] |= sizes[1:] != sizes[:-1]
    return np.cumsum(new)[_ranks(order)]


def _repeated_reach(windows: repeats.Windows, after: tuple, before: tuple, counts: np.ndarray):
    """Fewest and most bytes before its anchor at which a repeated string starts, for each surrounding.

    `after` and `before` hold the merged order, shared prefixes and sizes. A
    string starting n bytes before two anchors is the same if they share n
    bytes before and the rest of its length after. Without any, fewest > most.
    """
    order, firsts, group = packing.groups(_same_strings(*after), _same_strings(*before))
    kept, total = order[firsts], np.add.reduceat(counts[order], firsts)
    right, left = _ranks(after[0])[kept], _ranks(before[0])[kept]
    least, longest = windows.size - after[2][kept], before[2][kept]
    fewest = np.where(total > 1, least, windows.size)
    most = np.where(total > 1, longest, -1)
    anchor = np.cumsum(after[1] < windows.gram)[right]
    open_anchors = np.bincount(anchor, total == 1) > 0
    compared = np.flatnonzero(open_anchors[anchor] & (np.bincount(anchor)[anchor] > 1))
    for reach in range(windows.size - windows.gram + 1 if len(compared) else 0):
        these = compared[(least[compared] <= reach) & (longest[compared] >= reach)]
        alike = (np.cumsum(after[1] < windows.size - reach)[right[these]] << 32) + np.cumsum(before[1] < reach)[left[these]]
        by_text = np.argsort(alike)
        equal = np.diff(alike[by_text]) == 0
        found = these[by_text[np.append(equal, False) | np.append(False, equal)]] if len(these) else these
        fewest[found] = np.minimum(fewest[found], reach)
        most[found] = np.maximum(most[found], reach)
    back = np.empty(len(order), np.int64)
    back[order] = group
    return fewest[back], most[back]


def _merge_suffixes(windows: repeats.Windows) -> Callable:
    def merge(table):
        entries, rows = packing.gather(table, "entries", 7)
        keys, counts, right_shared, right_own, backwards, left_shared, left_own = entries
        bounds = np.searchsorted(rows, np.arange(table.num_rows + 1))

        def merged(name, shared, own):
            runs = [string_merge.front_decode(shared[a:b], own[a:b], packed.as_py())
                    for a, b, packed in zip(bounds[:-1], bounds[1:], table.column(name))]
            return string_merge.merge(runs)

        right = *merged("after", right_shared, right_own), (right_shared + right_own).astype(np.int64)
        order, shared = merged("before", left_shared, left_own)
        entry = backwards.astype(np.int64) + bounds[rows]
        sizes = np.empty(len(entry), np.int64)
        sizes[entry] = left_shared + left_own
        fewest, most = _repeated_reach(windows, right, (entry[order], shared, sizes), counts.astype(np.int64))
        told = fewest <= most
        return repeats.answer(table.column("block").to_numpy()[rows[told]], 0, keys[told], fewest[told], most[told])
    return merge


def _remove_in_block(windows: repeats.Windows) -> Callable:
    def remove(docs, answers):
        (keys, fewest, most), _ = packing.gather(answers, "answers", 3)
        order = np.argsort(keys)
        parts = list(repeats.read_slices(docs, windows)) if docs.num_rows else []
        covered = []
        for part in parts:
            hit, row = repeats.look_up(part.keys, (keys[order], order))
            at, row = part.run_anchor[hit], row[hit].astype(np.int64)
            change = np.zeros(len(part.sums), np.int32)
            np.add.at(change, at - most[row].astype(np.int64), 1)
            np.add.at(change, at - fewest[row].astype(np.int64) + windows.size, -1)
            covered.append(np.cumsum(change[:-1]) > 0)
        return _report(parts, covered)
    return remove


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Drop every byte covered by a string of `length` bytes that also starts anywhere else.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and
    kept_bytes for each input row. Matches never cross documents and are judged
    on the input. A null text is empty; a repeated row repeats its text, so
    both lose it; an empty table gives an empty result; other columns are
    ignored. Kept bytes may end inside a character, so they stay binary.
    """
    windows = repeats.Windows(size=length, gram=max(1, length // 4), by_bytes=True)
    by_block, buckets = repeats.deal_to_blocks(docs)
    anchors = (by_block.applyInArrow(_anchors_of_block(windows, buckets), packing.ENTRIES)
               .groupBy("bucket").applyInArrow(_repeated_anchors, _ANSWERS))
    found = (by_block.cogroup(anchors.groupBy("block")).applyInArrow(_suffixes_of_block(windows, buckets), _RUNS)
             .groupBy("bucket").applyInArrow(_merge_suffixes(windows), _ANSWERS))
    return by_block.cogroup(found.groupBy("block")).applyInArrow(_remove_in_block(windows), _SCHEMA)


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that each document keeps once long repeated strings are gone."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_strings(docs).drop("kept_bytes")
