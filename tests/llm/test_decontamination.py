"""Benchmark items hidden in invented documents, word for word and with other values."""
from strata.llm import decontamination

ITEM = "Every morning the farmer Anna sells 12 baskets of pears for 3 dollars each and then walks 5 km back home with Anna 's dog"
FILL = "plain words about rivers and hills that nobody would ever put into a test of any kind at all"


def find(spark, texts, items=((1, ITEM),)):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id long")
    bench = spark.createDataFrame(list(items), "item_id long, text string")
    return {(r.doc_id, r.item_id): r for r in decontamination.find_benchmark_items(docs, bench).collect()}


def test_finds_copies_and_consistent_rewrites_only(spark):
    rewrite = ITEM.replace("Anna", "Bertil").replace("12", "40").replace("3 dollars", "7 euros").replace("5 km", "9 miles")
    inconsistent = rewrite.replace("with Bertil", "with Carlos")
    texts = [f"{FILL} {ITEM}. {FILL}", f"{FILL}\n{rewrite}", f"{FILL} {inconsistent}", FILL, None, "", ITEM[:60],
             f"{FILL} {ITEM.replace('then walks', 'then slowly walks')}", f"{ITEM} " * 50, "1 2 3 4 5 6 7 8 9 " * 500]
    got = find(spark, texts)
    assert set(got) == {(0, 1), (1, 1), (7, 1), (8, 1)}
    assert got[0, 1].changed == 0 and got[0, 1].covered >= 0.95
    assert got[1, 1].changed == 6


def test_every_offset_is_found_and_empty_tables_give_nothing(spark):
    short = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"
    got = find(spark, [f"{'pad ' * i}{short} pad pad" for i in range(14)], [(5, short), (6, None), (7, "one two"), (None, short)])
    assert set(got) == {(i, 5) for i in range(14)}
    assert find(spark, [None, ""]) == {}


def test_short_and_edited_items_are_found_at_every_offset(spark):
    short, long = "Seven grey geese crossed our pond", "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"
    texts = [f"{'pad ' * i}{text} pad pad" for text in (short, long.replace("theta", "other")) for i in range(7)]
    assert set(find(spark, texts, [(1, short), (2, long)])) == {(i, 1 + i // 7) for i in range(14)}


def test_questions_of_a_few_words_are_found_word_for_word(spark):
    items = [(1, "Who painted the Mona Lisa?"), (2, "Name three rivers."), (3, "Why?")]
    texts = [f"{'pad ' * i}{text} {FILL}" for _, text in items for i in range(3)] + ["Who painted the Mona Rosa?", "name three big rivers", FILL]
    assert set(find(spark, texts, items)) == {(i, 1 + i // 3) for i in range(6)}


def test_items_of_numbers_names_or_capitals_are_found_word_for_word(spark):
    items = ["3 14 15 92 65 35 89 79 32 38", "Anna Bertil Carlos Dora Emil Frida Gustav Hanna Ivar Jonna", "WHICH OF THESE RIVERS IS THE LONGEST ONE"]
    texts = [f"{'pad ' * i}{item}. {FILL}" for item in items for i in range(3)]
    others = [f"{FILL} 2 71 82 81 28 45 90 4 52 35", f"{FILL} Anna Bertil Carlos Dora Emil Frida Nils Olga Per Rut", f"{FILL} WHERE DO ALL MY OLD BLUE SHOES GO"]
    got = find(spark, texts + others + ["0 " * 5000], [*enumerate(items), (3, "0 0 0 0 0 0 0")])
    assert set(got) == {(i, i // 3) for i in range(9)} | {(12, 3)}
    assert all(r.covered == 1 and r.changed == 0 for r in got.values())


def test_given_leaks(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/sf0.01/benchmark.parquet").collect()
    holding = {(d.doc_id, i.item_id) for d in docs.collect() for i in items if " ".join(i.text.split()) in " ".join((d.text or "").split())}
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated_documents(spark, f"{data_dir}/sf0.01").collect()}
    assert holding and holding <= got
    assert len(got - holding) <= 0.1 * len(got)
