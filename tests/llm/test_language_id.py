"""Language prediction: held-out accuracy and odd texts."""
from strata.llm import language_id


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "lang")
    got = language_id.document_languages(spark, f"{data_dir}/sf0.1").join(docs, "doc_id").where("held_out").toPandas()
    assert (got.lang_pred == got.lang).mean() > 0.97
    assert got.score.between(0, 1).all()
    assert got.rejected.mean() < 0.002


def test_odd_texts_and_empty_tables(documents):
    rows = [(1, "the cat and the dog", "en", None), (2, "der Hund und die Katze", "de", None), (3, None, "de", None), (4, "x", None, None)]
    model = language_id.learn_languages(documents(rows))
    odd = [(1, None), (2, ""), (3, "123 !?"), (4, "und die"), (4, "und die"), (5, "and the " * 5000), (None, "日本")]
    got = language_id.predict_language(documents(odd).selectExpr("*", "1 as score"), model).collect()
    assert [r.lang_pred for r in got][:6] == ["und", "und", "und", "de", "de", "en"]
    assert [r.rejected for r in got] == [True, True, True, False, False, False, True]
    assert language_id.predict_language(documents([]), model).count() == 0
    nothing = language_id.learn_languages(documents([]))
    assert language_id.predict_language(documents(odd), nothing).where("rejected").count() == len(odd)


def test_any_number_of_languages(documents):
    # Made-up languages, each of which writes one word of its own.
    names = [f"l{i}" for i in range(260)]
    word = {n: "".join(chr(97 + (i * 7 + i // 26 * 5 + k * k * (i % 11 + 1)) % 26) for k in range(9)) for i, n in enumerate(names)}
    model = language_id.learn_languages(documents([(i, f"{word[n]} " * 5, n, None) for i, n in enumerate(names)]))
    got = language_id.predict_language(documents([(i, word[n]) for i, n in enumerate(names)]), model).collect()
    assert sum(r.lang_pred == names[r.doc_id] for r in got) > 250
