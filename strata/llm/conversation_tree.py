"""The tree of shared conversation openings, from fingerprints that combine without their texts.

The fingerprint of a run of turns is a sum of turn codes times rising powers
of an odd base, modulo 2 ** 64. Fingerprints of two runs combine into that of
their concatenation by one multiplication, so a conversation rebuilt from the
head of one and the tail of another is never assembled, and a long conversation
is fingerprinted in pieces on several tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import checkpointed

_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 2**64)
_WORD = r"[^\x20\x09-\x0D]+"
# Turns of one conversation that a join sends to one task.
_SEGMENT = 1 << 16
# Range of conversation ids whose ends are joined to one text.
_IDS = 1 << 10
# State after a turn, and what it was before that turn.
_STATE = "place long, a long, b long, words long, prior_a long, prior_b long, prior_words long"
_SUMS = ("a", "b", "words")


def _powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """base ** exponents modulo 2 ** 64, by repeated squaring."""
    out = np.ones(len(exponents), np.uint64)
    left = exponents.astype(np.uint64)
    while left.any():
        out = np.where(left & np.uint64(1), out * np.uint64(base), out)
        base, left = base * base % 2**64, left >> np.uint64(1)
    return out


def _unsigned(column) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def _append(left: tuple, right: tuple) -> tuple:
    """State (turns, code sums, words) of one run of turns followed by another."""
    shift = pow(_BASE, left[0], 2**64)
    return (left[0] + right[0], *((x + shift * y) % 2**64 for x, y in zip(left[1:3], right[1:3])), left[3] + right[3])


def _running(batches: Iterator[pa.RecordBatch], conv_id: int | None, state: tuple):
    """For each batch of sorted turns: ids, states after each turn, and the open conversation with its state."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id").to_numpy()
        rows = np.arange(len(ids))
        first = np.r_[True, ids[1:] != ids[:-1]]
        start = np.maximum.accumulate(np.where(first, rows, 0))
        going_on = (start == 0) & (ids[0] == conv_id)
        place = rows - start + 1 + np.where(going_on, state[0], 0)
        power = _powers(_BASE, place - 1)
        after, before = [place], []
        for name, carried in zip(_SUMS, state[1:]):
            values = _unsigned(batch.column(name))
            sums = np.r_[np.uint64(0), np.cumsum(values if name == "words" else values * power)]
            base = np.where(going_on, np.uint64(carried), np.uint64(0)) - sums[start]
            after.append(sums[1:] + base)
            before.append(sums[:-1] + base)
        conv_id, state = int(ids[-1]), tuple(int(c[-1]) for c in after)
        yield ids, after + before, conv_id, state


def turn_states(turns: DataFrame) -> DataFrame:
    """The state after every turn: its place from 1, fingerprint and words of all turns so far, and the state before it.

    The turns are sorted over all tasks. What a task must know of a
    conversation that began on an earlier one is a single state, so only one
    state per task passes through the driver.
    """
    order = ["conv_id", F.col("turn").asc_nulls_first(), "a", "b"]
    ordered = checkpointed(turns.repartitionByRange(*order).sortWithinPartitions(*order))
    nothing = (0, 0, 0, 0)

    def last_states(batches):
        first = None
        for ids, _, conv_id, state in _running(batches, None, nothing):
            first = int(ids[0]) if first is None else first
        if first is not None:
            yield pa.RecordBatch.from_pylist([{"task": TaskContext.get().partitionId(), "first": first, "last": conv_id,
                                               "state": [x.to_bytes(8, "little") for x in state]}])

    open_states, conv_id, state = {}, None, nothing
    pieces = ordered.mapInArrow(last_states, "task long, first long, last long, state array<binary>").collect()
    for piece in sorted(pieces):
        if piece["first"] == conv_id:
            open_states[piece["task"]] = (conv_id, state)
        own = tuple(int.from_bytes(x, "little") for x in piece["state"])
        state = _append(state, own) if piece["first"] == piece["last"] == conv_id else own
        conv_id = piece["last"]

    def states(batches):
        for ids, columns, _, _ in _running(batches, *open_states.get(TaskContext.get().partitionId(), (None, nothing))):
            yield pa.RecordBatch.from_arrays([pa.array(ids), *(pa.array(c.view(np.int64)) for c in columns)],
                                             ["conv_id", "place", *_SUMS, *(f"prior_{n}" for n in _SUMS)])

    return checkpointed(ordered.mapInArrow(states, f"conv_id long, {_STATE}"))


def _tails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """States of own turns behind a head: the head's state plus the shifted difference to the own head."""
    for batch in batches:
        col = {n: _unsigned(batch.column(n)) for n in batch.schema.names}
        shift = _powers(_INVERSE, col["skipped"] - col["head_place"])
        out = {"conv_id": col["conv_id"], "size": col["size"], "place": col["place"] - col["skipped"] + col["head_place"]}
        for prefix in ("", "prior_"):
            for name in _SUMS:
                factor = np.uint64(1) if name == "words" else shift
                out[prefix + name] = col[f"head_{name}"] + factor * (col[prefix + name] - col[f"own_{name}"])
        yield pa.RecordBatch.from_pydict({n: pa.array(c.view(np.int64)) for n, c in out.items()})


def _segments(size: str):
    """Every segment of a conversation with this many turns, to join each on a task of its own."""
    return F.explode(F.sequence(F.lit(0), F.floor(F.col(size) / _SEGMENT).cast("int"))).alias("segment")


def _with_segment(states: DataFrame) -> DataFrame:
    return states.withColumn("segment", F.floor(F.col("place") / _SEGMENT).cast("int"))


def rebuilt_states(states: DataFrame, splices: DataFrame) -> DataFrame:
    """States of all conversations after their head is replaced by that of another.

    `splices` has one row per conversation: conv_id, base_id and head. The
    first `head` turns of base_id (all, if it has fewer) stand before the own
    turns after the first `head`. Every conversation starts with a state at place 0.
    """
    sizes = states.groupBy("conv_id").agg(F.max("place").alias("own_size"))
    heads = states.where(F.col("place") <= splices.agg(F.max("head")).scalar())

    def at(prefix):
        return heads.select(F.col("conv_id").alias(f"{prefix}_id"),
                            *[F.col(c).alias(f"{prefix}_{c}") for c in ("place", *_SUMS)])

    plan = (splices.join(sizes, "conv_id")
            .join(sizes.select(F.col("conv_id").alias("base_id"), F.col("own_size").alias("base_size")), "base_id", "left")
            .withColumn("taken", F.least("head", F.coalesce("base_size", F.lit(0))))
            .withColumn("size", F.col("taken") + F.greatest(F.col("own_size") - F.col("head"), F.lit(0))))
    roots = plan.select("conv_id", "size", *[F.lit(0).cast("long").alias(f.split()[0]) for f in _STATE.split(", ")])
    openings = plan.select("conv_id", "size", "taken", "base_id").join(
        heads.withColumnRenamed("conv_id", "base_id"), "base_id").where("place <= taken").select(*roots.columns)
    joints = (plan.where("own_size > head")
              .join(at("head"), (F.col("base_id") == F.col("head_id")) & (F.col("head_place") == F.col("taken")), "left")
              .join(at("own"), (F.col("conv_id") == F.col("own_id")) & (F.col("own_place") == F.col("head")), "left")
              .na.fill(0)
              .select("conv_id", "size", F.col("head").cast("long").alias("skipped"), _segments("own_size"), "head_place",
                      *[f"{p}_{c}" for p in ("head", "own") for c in _SUMS]))
    tails = (_with_segment(states).join(joints, ["conv_id", "segment"]).where("place > skipped").drop("segment")
             .mapInArrow(_tails, f"conv_id long, size long, {_STATE}"))
    return roots.unionByName(openings).unionByName(tails)


def _hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each node joined by commas, one text in memory at a time."""
    node = digest = None
    for batch in batches:
        done = []
        for *key, text in zip(*(batch.column(n).to_pylist() for n in ("place", "a", "b", "ids"))):
            if key == node:
                digest.update(b"," + text.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(text.encode())
        yield _hashes(done)
    if node:
        yield _hashes([(*node, digest.hexdigest())])


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["place", "a", "b", "ends_sha256"])


def ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Ids are joined within fixed ranges of ids first, so a node where very many
    conversations end is hashed from a few long texts.
    """
    node = ["place", "a", "b"]
    texts = (ends.groupBy(*node, F.floor(F.col("conv_id") / _IDS).alias("range"))
             .agg(F.array_join(F.sort_array(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (texts.repartition(*node).sortWithinPartitions(*node, "range").drop("range")
            .mapInArrow(_hash_texts, "place long, a long, b long, ends_sha256 string"))


def opening_tree(conversations: DataFrame, splices: DataFrame) -> DataFrame:
    """One row per distinct sequence of opening turns of the spliced conversations.

    Turns are ordered by `turn`, NULL first; turns that tie follow in a fixed
    order, and repeated rows are turns of their own. A NULL role or text is
    empty, rows without conv_id are ignored, and so are other columns. An
    empty table has no nodes. Raises if two different turns or openings share
    a fingerprint of 128 bits.

    Columns: conv_id (smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens (words that storing each node once
    saves in its subtree) and ends_sha256.

    Every node belongs to its smallest member, which then owns all deeper
    nodes on its path. What a node's subtree holds is therefore the sum, over
    its members, of what each one owns, and no level is visited by itself.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"))
    said = F.struct("role", "text")
    if not turns.groupBy("a", "b").agg(F.min(said).alias("low"), F.max(said).alias("high")).where("low <> high").isEmpty():
        raise ValueError("two different turns share a code")

    states = turn_states(turns.select("conv_id", "turn", "a", "b", F.regexp_count("text", F.lit(_WORD)).cast("long").alias("words")))
    splices = splices.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("base_id").cast("long").alias("base_id"), "head")
    rebuilt = checkpointed(rebuilt_states(states, splices))
    return _count_tree(rebuilt)


def _count_tree(rebuilt: DataFrame) -> DataFrame:
    node = ["place", "a", "b"]
    one_parent = "min(prior_a) = max(prior_a) AND min(prior_b) = max(prior_b)"
    prior = ["prior_a", "prior_b", "prior_words"]
    nodes = rebuilt.groupBy(*node).agg(
        F.expr(f"IF({one_parent}, min(conv_id), raise_error('two different openings share a fingerprint'))").alias("owner"),
        *[F.min(c).alias(c) for c in prior], (F.max("size") == F.col("place")).alias("childless"))
    owned = nodes.groupBy("owner").agg(F.min("place").alias("first_place"), F.max("childless").alias("has_leaf"),
                                       *[F.min_by(c, "place").alias(c) for c in prior])
    parents = nodes.select(F.col("owner").alias("parent"), (F.col("place") + 1).alias("first_place"),
                           F.col("a").alias("prior_a"), F.col("b").alias("prior_b"))
    owners = (owned.join(parents, ["first_place", "prior_a", "prior_b"], "left")
              .select(F.col("owner").alias("conv_id"), "first_place", "has_leaf", "parent", F.col("prior_words").alias("shared_words")))
    ends = rebuilt.where("place = size").select("conv_id", *node, "size", "words")
    members = (ends.join(owners, "conv_id", "left")
               .select("conv_id", _segments("size"), "parent", F.coalesce("has_leaf", F.lit(False)).cast("int").alias("leaf"),
                       F.coalesce("first_place", F.col("size") + 1).alias("own_from"),
                       F.coalesce("shared_words", "words").alias("shared_words")))
    # Only the owner of a node owns anything at or above its depth.
    parent = F.expr("CASE WHEN own_from < place THEN conv_id WHEN own_from = place THEN parent END")
    counted = (_with_segment(rebuilt).join(members, ["conv_id", "segment"]).groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), F.min(parent).alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        F.sum(F.expr("int(own_from <= place + 1 AND place < size)")).alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum(F.expr("IF(own_from > place, shared_words - prior_words, 0)")).alias("saved_tokens")))
    return (counted.join(ends_digests(ends), node, "left")
            .select("conv_id", F.col("place").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of conversations of which each takes a head of up to three turns from the first of its block of twenty."""
    conversations = spark.read.parquet(f"{data_dir}/conversations.parquet")
    conv_id = F.col("conv_id")
    splices = (conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
               .select("conv_id", (conv_id - conv_id % 20).alias("base_id"),
                       (F.crc32(conv_id.cast("string")) % 4).alias("head")))
    return opening_tree(conversations, splices)
