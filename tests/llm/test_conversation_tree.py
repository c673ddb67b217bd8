"""The tree of openings against one built from assembled conversations; all turns are made up for the test."""

import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from strata.llm import conversation_tree

TURNS = "conv_id long, turn long, role string, text string"


def rebuilt_by_hand(rows, splice):
    own = {}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own.setdefault(conv_id, []).append((role or "", text or ""))
    out = {}
    for conv_id, turns in own.items():
        base, head = splice(conv_id)
        out[conv_id] = own.get(base, [])[:head] + turns[head:]
    return out


def tree_by_hand(rebuilt):
    members = {}
    for conv_id, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = sorted(c for c in ids if len(rebuilt[c]) == len(path))
        rows.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
                     sum(len(p) == len(path) + 1 for p in below),
                     sum(not any(q[:-1] == p for q in members if q) for p in below),
                     sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def block_rule(conv_id):
    return conv_id - conv_id % 20, zlib.crc32(str(conv_id).encode()) % 4


def splices(spark, rebuilt, splice):
    return spark.createDataFrame([(c, *splice(c)) for c in rebuilt], "conv_id long, base_id long, head int")


@pytest.mark.parametrize("seed", [1, 2])
def test_tree_equals_one_of_assembled_texts(spark, tmp_path, seed):
    rng = random.Random(seed)
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(["a b", "", "c", None, "x  y\nz"]))
            for c in range(70) if c % 20 or c != 40 for t in [None, *range(rng.randrange(6))]]
    rows += [(45, t, "user", "long") for t in range(6, 60)]
    spark.createDataFrame(rows, TURNS).withColumn("size", F.lit(1)).repartition(7).write.parquet(f"{tmp_path}/conversations.parquet")
    got = conversation_tree.shared_openings(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect()), key=str) == tree_by_hand(rebuilt_by_hand(rows, block_rule))


def test_conversations_are_split_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "_SEGMENT", 5)
    monkeypatch.setattr(conversation_tree, "_IDS", 3)
    rows = [(7, t, "user", f"word {t % 3}") for t in range(90)] + [(c, t, "user", f"word {t % 3}") for c in (1, 8, 9, 11, 12) for t in range(4)]

    def rule(conv_id):
        return {8: (7, 3), 9: (99, 2), 11: (7, 2)}.get(conv_id, (conv_id, 0))

    rebuilt = rebuilt_by_hand(rows, rule)
    got = conversation_tree.opening_tree(spark.createDataFrame(rows, TURNS).repartition(8), splices(spark, rebuilt, rule))
    assert sorted(map(tuple, got.collect()), key=str) == tree_by_hand(rebuilt)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], TURNS)
    assert conversation_tree.opening_tree(empty, splices(spark, {}, block_rule)).isEmpty()
