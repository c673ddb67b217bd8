"""Targets against repeated resharing, quotas of the tree, and the taken words of a small corpus."""
import random
from collections import defaultdict

import numpy as np
import pytest

from strata.llm import mixing


def reshared(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    stopped = {s: 0.0 for s in names if not sizes[s]}
    while True:
        free = [s for s in names if s not in stopped]
        level = (sum(sizes.values()) - sum(stopped.values())) / max(1, sum(weight[s] for s in free))
        over = [s for s in free if level * weight[s] > 3 * sizes[s]]
        if not over:
            return {s: stopped.get(s, level * weight[s]) for s in names}
        stopped |= {s: 3.0 * sizes[s] for s in over}


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 5, None: 70}, {"a": 0, "b": 0}, {"é": 9, "z": 0, "Z": 4000, "": 3}, {"one": 8},
    {"a": 45240, "b": 14139, "c": 23842, "empty": 0, None: 15274}])
def test_targets_equal_repeated_resharing(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(frame).collect()}
    assert got == pytest.approx(reshared(sizes))


def test_shards_share_all_draws():
    quotas = np.array([1000, 3, 0, 77])
    leaves = [mixing.split_quotas(quotas, 7, s, 1) for s in range(7)]
    assert (sum(n for _, n in leaves) == quotas).all()
    assert all((a + n == b).all() for (a, n), (b, _) in zip(leaves, leaves[1:]))
    assert max(n.sum() for _, n in leaves) - min(n.sum() for _, n in leaves) <= 3


def test_taken_words_meet_the_targets(documents):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 60), None, rng.choice(["a", "a", "a", "b", None, "c"])) for i in range(3000)]
    rows += [(9000, None, None, "a"), (9001, "", None, "empty"), (9002, "x " * 9000, None, "c")]
    docs = documents(rows).selectExpr("*", "1 as shard", "2 as size", "3 as pass", "4 as block", "5 as goal", "6 as doc")
    drawn = mixing.mix_sources(docs).collect()
    assert {r.doc_id for r in drawn} == {r[0] for r in rows}
    per_doc, per_source, sizes = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in drawn:
        per_doc[r.doc_id] += r.taken or 0
        per_source[r.source] += r.taken or 0
    for i, text, _, source in rows:
        n = len((text or "").split())
        sizes[source] += n
        assert per_doc[i] <= 3 * n
    for source, target in reshared(sizes).items():
        assert per_source[source] == pytest.approx(target, rel=0.01, abs=2)
    assert sorted(map(str, drawn)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    cut = defaultdict(int)
    for r in drawn:
        cut[r.source] += bool(r.taken) and r.taken < r.size
    assert max(cut.values()) == 1
    mixed = mixing.mixed_corpus(docs).collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(per_doc.values())
    assert len({r.shard for r in mixed}) == mixing.SHARDS
    assert mixing.mixed_corpus(documents([])).count() == 0
