"""Token counts against the vocabulary's own library, on invented odd texts."""
import os

from tokenizers import Tokenizer

from strata.llm import token_counts

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD = [None, "", " \n", "Hello, World! it's we'll 1234 aaaaaaaaa aaa", "a<|endoftext|>b <|startoftext|><|endoftext|> <|endoftext|",
       "ÉCOLE École Σίσυφος ΟΔΟΣ ß ﬁ 日本語のテキスト 🙂🙂🙂 \u00a0x\u2003y\u0085z\x1cq\x1f", "e\u0301 \u0301a 가각 \u200d",
       "x" * 5000, "ab " * 3000, "''''s 's's don't've", "\x00\x01 a\tb\x0bc"]


def test_counts_equal_the_library(spark, documents, data_dir):
    library = Tokenizer.from_file(FILE)
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    docs = table.unionByName(documents([(-i - 1, t) for i, t in enumerate(ODD)]).select("doc_id", "text"))
    got = {r.doc_id: tuple(r)[1:] for r in token_counts.count_tokens(docs, FILE).collect()}
    rows = docs.collect()
    assert len(got) == len(rows)
    for row in rows:
        text = row.text or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert got[row.doc_id] == (len(text.encode()), n, n > 2048), text[:80]


def test_empty_table_and_forgotten_words(documents, monkeypatch):
    assert token_counts.count_tokens(documents([]), FILE).count() == 0
    monkeypatch.setattr(token_counts, "_MOST_KNOWN", 0)
    with open(FILE, encoding="utf-8") as file:
        counter = token_counts.WordCounter(file.read())
    import pyarrow as pa
    assert counter.count_texts(pa.array(["one two", "two three"])).tolist() == counter.count_texts(pa.array(["one two", "two three"])).tolist()
