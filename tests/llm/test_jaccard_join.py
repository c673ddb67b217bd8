"""Groups of near copies against brute force, on invented texts."""
import random
import re

import pytest

from strata.llm import jaccard_join
from strata.llm.components import component_roots
from strata.llm.jaccard_join import Likeness, near_duplicate_groups


def shingles(text, size):
    w = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())


def expected(rows, size, percent):
    sets = [(d, shingles(t, size)) for d, t in rows]
    root = {d: d for d, _ in sets}
    changed = True
    links = [(a, b) for i, (a, x) in enumerate(sets) for b, y in sets[:i]
             if x and y and 100 * len(x & y) >= percent * len(x | y)]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
    return {d: (len(s), root[d]) for d, s in sets}


@pytest.mark.parametrize("size, percent, leaf", [(3, 90, 256), (3, 90, 7), (5, 80, 7)])
def test_groups_equal_brute_force(documents, size, percent, leaf, monkeypatch):
    monkeypatch.setattr("strata.llm.jaccard_join.LEAF_DOCUMENTS", leaf)
    rng = random.Random(size + leaf)
    vocabulary = [f"Word{i}" for i in range(300)] + ["É", "x"]
    rows = [(9000, None), (9001, ""), (9002, " \n"), (9003, "one"), (9004, "ONE"), (9005, "one two"), (9006, "a " * 4000)]
    for family in range(25):
        base = rng.choices(vocabulary, k=rng.choice([4, 12, 25, 60, 200, 230]))
        for _ in range(rng.choice([1, 2, 20])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 5, 8]) * len(base) // 150 + rng.randint(0, 1)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((rng.randrange(10**6) * 10 + family % 10, " ".join(copy[:rng.choice([len(copy), len(copy), len(copy) - 2])])))
    rows = list(dict(rows).items())
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(rows), Likeness(size, percent)).collect()}
    assert got == expected(rows, size, percent)


@pytest.mark.parametrize("copies", [60, 120])
def test_large_groups_of_near_copies_leave_no_pairs_of_leaves(documents, copies, monkeypatch):
    monkeypatch.setattr(jaccard_join, "LEAF_DOCUMENTS", 8)
    pairs = []

    def watched(*args, find=jaccard_join.unconnected_leaves):
        found = find(*args)
        pairs.append(found[0].count())
        return found
    monkeypatch.setattr(jaccard_join, "unconnected_leaves", watched)
    words = [f"w{i}" for i in range(200)]
    rows = [(n, " ".join(words[:n] + [f"new{n}"] + words[n + 1:])) for n in range(copies)]
    assert {r.component_id for r in near_duplicate_groups(documents(rows)).collect()} == {0}
    assert pairs == [0]


def test_repeated_rows_and_empty_table(documents):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f")]
    got = near_duplicate_groups(documents(rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(3, 3), (5, 3), (5, 3)]
    assert near_duplicate_groups(documents([])).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i * 7 % 101, (i + 1) * 7 % 101) for i in range(90)]
    star = [(500, i) for i in range(501, 560)] + [(500, 500)]
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(path + star, "a long, b long")).collect()}
    assert got == {**{x: 0 for p in path for x in p}, **{i: 500 for i in range(500, 560)}}
