"""Columns of numbers packed into few shuffle rows, and sorted grouping of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

ENTRIES = "bucket long, block long, entries binary"


def pack(*columns: np.ndarray) -> bytes:
    """Columns of unsigned numbers, the ones after the first in as few bytes as they need."""
    arrays = [np.ascontiguousarray(c, np.uint64) for c in columns]
    kinds = [np.min_scalar_type(int(a.max()) if len(a) else 0) for a in arrays]
    head = np.array([len(arrays[0]), *(k.itemsize for k in kinds)], np.int64)
    return b"".join([head.tobytes(), *(a.astype(k).tobytes() for a, k in zip(arrays, kinds))])


def unpack(packed: bytes, columns: int) -> list[np.ndarray]:
    head = np.frombuffer(packed, np.int64, columns + 1)
    out, at = [], head.nbytes
    for width in head[1:]:
        out.append(np.frombuffer(packed, f"u{width}", int(head[0]), at).astype(np.uint64))
        at += int(head[0] * width)
    return out


def gather(table: pa.Table, column: str, columns: int) -> tuple[list[np.ndarray], np.ndarray]:
    """All packed rows of a table as one set of columns, and the row of each entry."""
    parts = [unpack(x.as_buffer(), columns) for x in table.column(column)]
    if not parts:
        return [np.zeros(0, np.uint64)] * columns, np.zeros(0, np.int64)
    rows = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
    return [np.concatenate(c) for c in zip(*parts)], rows


def groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort order by the keys, first place of each group in it, group of each sorted row."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        ordered = key[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def deal(block: int, buckets: int, spread: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """The columns in one row per bucket, dealt by the fingerprints `spread`."""
    bucket = (spread >> np.uint64(20)) % np.uint64(buckets)
    order, firsts, _ = groups(bucket)
    used = bucket[order[firsts]].astype(np.int64)
    packed = [pack(*(c[rows] for c in columns)) for rows in np.split(order, firsts[1:])] if len(order) else []
    return pa.table({"bucket": pa.array(used, pa.int64()), "block": pa.array([block] * len(used), pa.int64()),
                     "entries": pa.array(packed, pa.binary())})


def send(block: int, buckets: int, key: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """One row per bucket of keys, which travel along."""
    return deal(block, buckets, key, key, *columns)
