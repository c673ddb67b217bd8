"""Count the tokens of whole texts for a byte-pair vocabulary."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from strata.llm import words

_MOST_KNOWN = 400_000
_NO_RANK = np.iinfo(np.int64).max


class WordCounter:
    """Token counts of white-space separated words under one vocabulary file.

    Words are normalised and cut into pre-tokens by the vocabulary's own rules.
    All pre-tokens then merge together: they lie in one ragged array, and each
    step applies in every pre-token its pair of lowest rank, wherever it occurs.
    """

    def __init__(self, vocabulary: str):
        parsed = json.loads(vocabulary)
        model, added = parsed["model"], parsed.get("added_tokens", [])
        self.tokenizer = Tokenizer.from_str(vocabulary)
        if model["type"] != "BPE" or any(t["single_word"] or t["normalized"] or re.search(r"\s", t["content"]) for t in added):
            raise ValueError("only byte-pair vocabularies with plain added tokens are supported")
        pieces = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str("a b")]
        if pieces != ["a", "b"]:
            raise ValueError("the vocabulary's pre-tokens must not hold white space")
        marks = sorted((re.escape(t["content"]) for t in added), key=len, reverse=True)
        self.added = re.compile(f"({'|'.join(marks)})") if marks else None
        ids, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        singles = [t for t in ids if len(t) == 1]
        self.inner = np.zeros(max(map(ord, singles)) + 1, np.int64)
        self.last = self.inner.copy()
        for t in singles:
            self.inner[ord(t)], self.last[ord(t)] = ids[t], ids[t + suffix]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
        self.pairs, self.ranks = np.unique(pairs, return_index=True)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.forget()

    def forget(self) -> None:
        self.known, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def count_pieces(self, pieces: list[str]) -> np.ndarray:
        """Symbols left in each pre-token once no pair can merge."""
        points = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        symbols = self.inner[points]
        symbols[ends - 1] = self.last[points[ends - 1]]
        owner = np.repeat(np.arange(len(pieces)), np.diff(ends, prepend=0))
        left = np.zeros(len(pieces), np.int64)
        while len(symbols) > 1:
            pair = (symbols[:-1] << 32) | symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            rank = np.where((self.pairs[at] == pair) & (owner[:-1] == owner[1:]), self.ranks[at], _NO_RANK)
            rank = np.append(rank, _NO_RANK)
            heads = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, len(owner))))
            done = lowest == _NO_RANK
            left += np.bincount(owner[done], minlength=len(left))
            chosen = np.flatnonzero((rank == lowest) & ~done)
            if not len(chosen):
                return left
            # Of overlapping pairs, as in "aaa", every second one merges.
            run = np.cumsum(np.diff(chosen, prepend=chosen[0] - 2) != 1) - 1
            run_start = chosen[np.flatnonzero(np.diff(run, prepend=-1))]
            chosen = chosen[(chosen - run_start[run]) % 2 == 0]
            symbols[chosen] = self.merged[rank[chosen]]
            stays = ~done
            stays[chosen + 1] = False
            symbols, owner = symbols[stays], owner[stays]
        return left + np.bincount(owner, minlength=len(left))

    def count_words(self, texts: list[str]) -> np.ndarray:
        normal, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        pieces, owner = [], []
        counts = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            parts = [text]
            if self.added and self.added.search(text):
                parts = self.added.split(text)
                counts[i] += len(parts) // 2
                parts = parts[::2]
            for part in parts:
                found = [p for p, _ in cut.pre_tokenize_str(normal.normalize_str(part) if normal else part) if p]
                pieces += found
                owner += [i] * len(found)
        if pieces:
            np.add.at(counts, owner, self.count_pieces(pieces))
        return counts

    def count_texts(self, column: pa.Array) -> np.ndarray:
        """Tokens of each text of an Arrow column; counts of words met before are reused."""
        found = []
        for low, high in words.text_slices(column):
            data, offsets = words.text_bytes(column[low:high])
            starts, ends, firsts = words.word_spans(data, offsets)
            hashes = words.span_hashes(words.prefix_codes(data), starts, ends)
            distinct, place, back = np.unique(hashes, return_index=True, return_inverse=True)
            new = ~np.isin(distinct, self.known)
            if new.any():
                if len(self.known) > _MOST_KNOWN:
                    self.forget()
                    new[:] = True
                raw = data.tobytes()
                fresh = self.count_words([raw[a:b].decode() for a, b in zip(starts[place[new]], ends[place[new]])])
                known = np.append(self.known, distinct[new])
                order = np.argsort(known)
                self.known, self.counts = known[order], np.append(self.counts, fresh)[order]
            per_word = self.counts[np.searchsorted(self.known, distinct)][back] if len(distinct) else np.zeros(0, np.int64)
            found.append(np.diff(np.append(0, np.cumsum(per_word))[firsts]))
        return np.concatenate(found) if found else np.zeros(0, np.int64)


@lru_cache(maxsize=2)
def word_counter(vocabulary: str) -> WordCounter:
    """One counter per Python worker, which keeps the words it has met."""
    return WordCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (n_tokens > limit) of every row.

    The file is a `tokenizers` JSON file whose pre-tokens hold no white space.
    No begin or end tokens are added; added tokens written in a text count as
    one. A null or text of white space has no tokens. Rows are kept as they
    are, repeated ones too; other columns are ignored.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def count(batches):
        counter = word_counter(vocabulary)
        for batch in batches:
            column = batch.column("text")
            _, offsets = words.text_bytes(column)
            tokens = counter.count_texts(column)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(offsets)), pa.array(tokens), pa.array(tokens > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it overruns a context of 2048."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
