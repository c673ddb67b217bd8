"""Find every window of items (words or bytes) that also stands elsewhere, without pairs.

Each window is anchored at its smallest gram (winnowing), so equal windows
have equal anchors. Neighbouring windows with one anchor form a run, and the
text a run spans is its context. Three exchanges settle all windows:

1. Blocks of documents send one entry per distinct (anchor, context). Equal
   contexts make all their windows equal, which settles most runs at once.
2. Where an anchor stands in several contexts, one holder of each context
   sends the window fingerprints of that run, which extends the match in both
   directions as far as it goes.
3. The answers return to the blocks, which mark the covered items.

A block or a bucket of fingerprints holds a bounded share of the corpus, and a
passage in a third of all documents costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from strata.llm import packing, words

BLOCK_BYTES = 2 << 20
NO_ID = np.iinfo(np.int64).max
_ANSWERS = "block long, kind int, answers binary"


@dataclass(frozen=True)
class Windows:
    """`size` items in a row, bytes or words, anchored at grams of `gram` items."""

    size: int
    gram: int
    by_bytes: bool


@dataclass
class Slice:
    """Documents handled together, with their runs of windows."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    sums: np.ndarray
    doc_ids: np.ndarray
    run_first: np.ndarray
    run_last: np.ndarray
    run_anchor: np.ndarray
    anchors: np.ndarray
    contexts: np.ndarray
    run_docs: np.ndarray

    @property
    def keys(self) -> np.ndarray:
        return run_keys(self.anchors, self.contexts)


def run_keys(anchors: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return words.mix(anchors * np.uint64(3) + contexts)


def _smallest_gram(grams: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value among each `width` values in a row."""
    value, place, reach = grams, np.arange(len(grams), dtype=np.int32), 1
    while reach < width:
        step = min(reach, width - reach)
        right = value[step:] < value[:-step]
        place = np.where(right, place[step:], place[:-step])
        value = np.minimum(value[step:], value[:-step])
        reach += step
    return place


def read_slices(docs: pa.Table, windows: Windows) -> Iterator[Slice]:
    """Runs of windows of all texts, about a megabyte of text at a time."""
    column = docs.column("text").combine_chunks()
    ids = docs.column("doc_id").combine_chunks().cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
    for low, high in words.text_slices(column):
        data, offsets = words.text_bytes(column[low:high])
        codes = words.prefix_codes(data)
        if windows.by_bytes:
            starts = ends = np.zeros(0, np.int64)
            firsts, sums = offsets, codes
        else:
            starts, ends, firsts = words.word_spans(data, offsets)
            sums = words.prefix_sums(words.span_hashes(codes, starts, ends))
        total = len(sums) - 1
        count = max(0, total - windows.size + 1)
        valid = words.inside_texts(firsts, windows.size, total)[:count]
        if valid.any():
            places = np.arange(total - windows.gram + 1)
            grams = words.span_hashes(sums, places, places + windows.gram)
            anchor = _smallest_gram(grams, windows.size - windows.gram + 1)
            new = valid.copy()
            new[1:] &= ~valid[:-1] | (anchor[1:] != anchor[:-1])
            last = valid.copy()
            last[:-1] &= ~valid[1:] | new[1:]
            run_first, run_last = np.flatnonzero(new), np.flatnonzero(last)
            run_anchor = anchor[run_first].astype(np.int64)
            anchors = grams[run_anchor]
        else:
            run_first = run_last = run_anchor = np.zeros(0, np.int64)
            anchors = np.zeros(0, np.uint64)
        contexts = words.span_hashes(sums, run_first, run_last + windows.size)
        doc_of = np.searchsorted(firsts, run_first, "right") - 1
        yield Slice(data, offsets, starts, ends, firsts, sums, ids[low:high],
                    run_first, run_last, run_anchor, anchors, contexts, ids[low:high][doc_of])


def _smallest(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(values, firsts) if len(firsts) else values[:0]


def answer(blocks: np.ndarray, kind: int, *columns: np.ndarray) -> pa.Table:
    """One row per block that gets answers."""
    order, firsts, _ = packing.groups(blocks)
    bounds = np.append(firsts, len(order))
    packed = [packing.pack(*(c[order[a:b]] for c in columns)) for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.table({"block": pa.array(blocks[order[firsts]], pa.int64()),
                     "kind": pa.array([kind] * len(packed), pa.int32()), "answers": pa.array(packed, pa.binary())})


def _runs_of_block(windows: Windows, buckets: int) -> Callable:
    def send(key, docs):
        found = [(p.anchors, p.contexts, p.run_docs.astype(np.uint64)) for p in read_slices(docs, windows)]
        anchors, contexts, values = (np.concatenate(c) for c in zip(*found))
        order, firsts, _ = packing.groups(run_keys(anchors, contexts))
        values = _smallest(values[order], firsts)
        kept = order[firsts]
        return packing.send(key[0].as_py(), buckets, anchors[kept], contexts[kept], values)
    return send


_SETTLED, _ASKED, _WINDOW = 0, 1, 2


def _settle_runs(windows: Windows) -> Callable:
    def settle(table):
        (anchors, contexts, values), rows = packing.gather(table, "entries", 3)
        blocks = table.column("block").to_numpy()[rows]
        order, firsts, group = packing.groups(anchors, contexts)
        anchors, contexts, values, blocks = anchors[order], contexts[order], values[order], blocks[order]
        total = _smallest(values, firsts)
        keys = run_keys(anchors, contexts)
        differs = total[group] != values
        head = anchors[firsts]
        several = np.zeros(len(firsts), bool)
        several[1:] |= head[1:] == head[:-1]
        several[:-1] |= head[1:] == head[:-1]
        asked = (values == total[group]) & several[group]
        return pa.concat_tables([
            answer(blocks[differs], _SETTLED, keys[differs], total[group][differs]),
            answer(blocks[asked], _ASKED, keys[asked], total[group][asked])])
    return settle


def _answers_of(table: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of one kind with their values."""
    chosen = table.filter(pc.equal(table.column("kind"), kind))
    (keys, values), _ = packing.gather(chosen, "answers", 2)
    keys, places = np.unique(keys, return_index=True)
    return keys, values[places]


def look_up(keys: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key has an answer, and which."""
    if not len(table[0]):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.uint64)
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return table[0][at] == keys, table[1][at]


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges first..last, and the range of each."""
    sizes = last - first + 1
    owner = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner], owner


def _windows_of_block(windows: Windows, buckets: int) -> Callable:
    def send(key, docs, answers):
        asked = _answers_of(answers, _ASKED)
        if not len(asked[0]) or not docs.num_rows:
            return pa.table({"bucket": pa.array([], pa.int64()), "block": pa.array([], pa.int64()),
                             "entries": pa.array([], pa.binary())})
        found = []
        for part in read_slices(docs, windows):
            keys = part.keys
            hit, value = look_up(keys, asked)
            hit &= value == part.run_docs.astype(np.uint64)
            runs = np.flatnonzero(hit)
            runs = runs[np.unique(keys[runs], return_index=True)[1]]
            place, owner = _spread(part.run_first[runs], part.run_last[runs])
            found.append((words.span_hashes(part.sums, place, place + windows.size),
                          value[runs][owner], keys[runs][owner]))
        hashes, values, keys = (np.concatenate(c) for c in zip(*found))
        order, firsts, _ = packing.groups(hashes, keys)
        hashes, values = hashes[order[firsts]], values[order[firsts]]
        order, firsts, _ = packing.groups(hashes)
        values = values[order]
        most = np.maximum.reduceat(values, firsts) if len(firsts) else values
        return packing.send(key[0].as_py(), buckets, hashes[order[firsts]], _smallest(values, firsts), most)
    return send


def _settle_windows(windows: Windows) -> Callable:
    def settle(table):
        (hashes, values, most), rows = packing.gather(table, "entries", 3)
        order, firsts, group = packing.groups(hashes)
        total = _smallest(values[order], firsts)[group]
        told = most[order] > total
        return answer(table.column("block").to_numpy()[rows][order][told], _WINDOW, hashes[order][told], total[told])
    return settle


def _repeated(part: Slice, windows: Windows, own: tuple, settled: tuple, single: tuple) -> np.ndarray:
    """Marks the items of a slice that a repeated window covers."""
    keys, docs = part.keys, part.run_docs.astype(np.uint64)
    _, value = look_up(keys, own)
    told, other = look_up(keys, settled)
    whole = (value < docs) | (told & (other < docs))
    open_runs = np.flatnonzero(~whole)
    first, last = part.run_first[whole], part.run_last[whole]
    if len(single[0]) and len(open_runs):
        place, owner = _spread(part.run_first[open_runs], part.run_last[open_runs])
        hit, smallest = look_up(words.span_hashes(part.sums, place, place + windows.size), single)
        hit &= smallest < docs[open_runs][owner]
        first, last = np.append(first, place[hit]), np.append(last, place[hit])
    change = np.zeros(len(part.sums), np.int32)
    np.add.at(change, first, 1)
    np.add.at(change, last + windows.size, -1)
    return np.cumsum(change[:-1]) > 0


def _mark_block(windows: Windows, report: Callable) -> Callable:
    def mark(docs, answers):
        parts = list(read_slices(docs, windows)) if docs.num_rows else []
        if not parts:
            return report([], [])
        keys = np.concatenate([p.keys for p in parts])
        order, firsts, _ = packing.groups(keys)
        values = np.concatenate([p.run_docs.astype(np.uint64) for p in parts])
        own = keys[order[firsts]], _smallest(values[order], firsts)
        settled, single = _answers_of(answers, _SETTLED), _answers_of(answers, _WINDOW)
        return report(parts, [_repeated(p, windows, own, settled, single) for p in parts])
    return mark


def deal_to_blocks(docs: DataFrame) -> tuple[GroupedData, int]:
    """Documents grouped into blocks of about BLOCK_BYTES, and the number of buckets for what blocks send."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(max(1, total // BLOCK_BYTES))
    buckets = max(1, blocks // 2)
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
    return dealt.groupBy("block"), buckets


def report_repeats(docs: DataFrame, windows: Windows, report: Callable, schema: str) -> DataFrame:
    """Apply `report(slices, covered)` to every block of documents, with the items that repeats cover.

    `docs` needs doc_id and text. A null text is empty; a null id counts as
    larger than all others.
    """
    by_block, buckets = deal_to_blocks(docs)
    runs = (by_block.applyInArrow(_runs_of_block(windows, buckets), packing.ENTRIES)
            .groupBy("bucket").applyInArrow(_settle_runs(windows), _ANSWERS))
    single = (by_block.cogroup(runs.groupBy("block")).applyInArrow(_windows_of_block(windows, buckets), packing.ENTRIES)
              .groupBy("bucket").applyInArrow(_settle_windows(windows), _ANSWERS))
    return by_block.cogroup(runs.unionByName(single).groupBy("block")).applyInArrow(_mark_block(windows, report), schema)
