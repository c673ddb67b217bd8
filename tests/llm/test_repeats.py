"""Repeated passages and strings against brute force, on texts invented for the tests."""
import hashlib
import random
import re
from collections import defaultdict

import pytest

from strata.llm import substring_dedup, suffix_dedup


def corpus(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)] + ["é", "日本", "a"]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 40))) for _ in range(12)]
    rows = []
    for i in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choices(vocabulary, k=rng.randint(1, 9)))
                 for _ in range(rng.randint(0, 8))]
        rows.append((i * 3, rng.choice([" ", "\n", "  \t"]).join(parts)))
    rows += [(1000, None), (1001, ""), (1002, " \n "), (1003, "a " * 300), (1004, "a " * 300), (1005, rows[5][1]),
             (7, rows[9][1]), (1006, "x" * 900)]
    return rows


def kept_words(rows, window):
    split = {d: re.findall("[^\x20\x09-\x0d]+", t or "") for d, t in rows}
    first = {}
    for d in sorted(split):
        for i in range(len(split[d]) - window + 1):
            first.setdefault(tuple(split[d][i:i + window]), d)
    out = {}
    for d, w in split.items():
        gone = {j for i in range(len(w) - window + 1) if first[tuple(w[i:i + window])] < d for j in range(i, i + window)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        out[d] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    return out


def kept_bytes(rows, length):
    places = defaultdict(int)
    texts = {d: (t or "").encode() for d, t in rows}
    for t in texts.values():
        for i in range(len(t) - length + 1):
            places[t[i:i + length]] += 1
    out = {}
    for d, t in texts.items():
        gone = {j for i in range(len(t) - length + 1) if places[t[i:i + length]] > 1 for j in range(i, i + length)}
        kept = bytes(b for j, b in enumerate(t) if j not in gone)
        spans = sum(j - 1 not in gone for j in gone)
        out[d] = (len(t), len(gone), spans, hashlib.sha256(kept).hexdigest(), kept)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_equal_brute_force(documents, seed, monkeypatch):
    monkeypatch.setattr("strata.llm.repeats.BLOCK_BYTES", 2000)
    rows = corpus(seed)
    got = {r[0]: tuple(r)[1:] for r in substring_dedup.remove_repeated_passages(documents(rows)).collect()}
    assert got == kept_words(rows, 13)


@pytest.mark.parametrize("length", [30, 61])
def test_strings_equal_brute_force(documents, length, monkeypatch):
    monkeypatch.setattr("strata.llm.repeats.BLOCK_BYTES", 2000)
    rows = corpus(3)
    got = {r[0]: (*r[1:5], bytes(r[5])) for r in suffix_dedup.remove_repeated_strings(documents(rows), length).collect()}
    assert got == kept_bytes(rows, length)


def test_repeated_rows_null_ids_and_empty_table(documents):
    text = " ".join(map(str, range(30)))
    rows = [(1, text), (1, text), (None, text), (2, "short")]
    passages = substring_dedup.remove_repeated_passages(documents(rows)).collect()
    assert sorted((r.doc_id or 99, r.n_removed) for r in passages) == [(1, 0), (1, 0), (2, 0), (99, 30)]
    strings = suffix_dedup.remove_repeated_strings(documents(rows), 20).collect()
    assert sorted((r.doc_id or 99, r.n_removed) for r in strings) == [(1, len(text)), (1, len(text)), (2, 0), (99, len(text))]
    assert substring_dedup.remove_repeated_passages(documents([])).count() == 0
    assert suffix_dedup.remove_repeated_strings(documents([])).count() == 0
