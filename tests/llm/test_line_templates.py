"""Recurring line templates in invented documents."""
import random
from collections import Counter, defaultdict

from strata.llm import line_templates


def own(i):
    return f"text number{'abcdefghijklmnopqrst'[i]} speaks of {'qwertyuiopasdfghjklz'[i]} things and others"


def test_templates_go_and_own_lines_stay(documents):
    rows = [(i, f"{own(i)}\nPosted on 2024-01-{i} by user{i} in the garden forum section\n\nAll rights reserved.\nshort {i}") for i in range(20)]
    rows += [(100, None), (101, ""), (102, "All rights reserved.\n" * 300), (None, "All rights reserved."), (103, "All rights reserved")]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(documents(rows).selectExpr("*", "1 as line", "2 as leaf")).collect()}
    assert len(got) == len(rows)
    assert got[0].text == rows[0][1] and got[0].n_dropped == 0
    for i in range(1, 20):
        assert got[i].text == f"{own(i)}\n\nshort {i}"
    assert got[100].text is None and got[101].text == "" and got[102].text == "" and got[102].n_dropped == 300
    assert got[None].text == "All rights reserved." and got[103].text == "All rights reserved"


def test_variable_words_are_fields_and_rare_templates_stay(documents):
    names = "ada bob cyd dan eve fay gus hal ivy jon kim leo".split()
    rows = [(i, f"Please log in as {n} to read the remaining comments of this long thread\n{own(i)}") for i, n in enumerate(names)]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(rows)).collect()}
    assert got == {0: rows[0][1], **{i: own(i) for i in range(1, 12)}}
    assert line_templates.drop_recurring_lines(documents(rows[:9])).where("n_dropped > 0").count() == 0
    assert line_templates.drop_recurring_lines(documents([])).count() == 0


def test_one_document_is_not_a_template(documents):
    assert line_templates.drop_recurring_lines(documents([(1, "the same line again\n" * 50)])).first().n_dropped == 0


def test_lines_of_one_and_two_words_go_too(documents):
    rows = [(i, f"Menu\n{own(i)}\nRead more\nPage {i}") for i in range(12)]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(rows)).collect()}
    assert got == {0: rows[0][1], **{i: f"{own(i)}\nPage {i}" for i in range(1, 12)}}


def dropped_by_hand(texts):
    """The same rules line by line, over a dict of all texts."""
    lines = []
    for doc, text in texts.items():
        for number, line in enumerate(text.split("\n")):
            parts = line.split()
            if parts:
                lines.append((doc, number, tuple("#" if len(parts) >= 3 and any(c.isdigit() for c in w) else w for w in parts)))
    docs_of = defaultdict(set)
    for doc, _, parts in lines:
        docs_of[parts].add(doc)
    whole = {p for p, docs in docs_of.items() if len(docs) >= 10}
    out = {(doc, number) for doc, number, p in lines if p in whole and doc > min(docs_of[p])}
    leaves = defaultdict(list)
    for doc, number, parts in lines:
        if parts not in whole and len(parts) >= 6:
            leaves[len(parts), parts[:3]].append((doc, number, parts))
    for (size, _), members in leaves.items():
        of = len({doc for doc, _, _ in members})
        seen = defaultdict(set)
        for doc, _, parts in members:
            for place in range(3, size):
                seen[place, parts[place]].add(doc)
        fixed = {key for key, docs in seen.items() if len(docs) >= 10 and 2 * len(docs) > of}
        follow = [(doc, number) for doc, number, parts in members
                  if sum((i, parts[i]) in fixed for i in range(3, size)) >= max(3, 0.75 * (size - 3))]
        if len({doc for doc, _ in follow}) >= 10:
            out |= {(doc, number) for doc, number in follow if doc > min(follow)[0]}
    return out


def test_equals_comparison_line_by_line(documents):
    rng = random.Random(3)
    some = [f"w{chr(97 + i)}" for i in range(12)]
    patterns = ["we saw the {} by the old mill today", "we saw the {} {} {} old mill today", "page {} of 10", "{} {}", "{} {} {} {} {} {} {}",
                "we saw the {} by the 7 mill today", "read the {} news on our site every day"]
    texts = {i: "\n".join(p.format(*rng.choices(some, k=7)) for p in rng.choices(patterns, k=rng.randrange(6))) for i in range(150)}
    got = {(r.doc_id, r.line) for r in line_templates.recurring_lines(documents(list(texts.items())).repartition(5)).collect()}
    assert got == dropped_by_hand(texts) and len(got) > 100


def test_ordinary_text_stays_in_a_large_corpus(spark):
    rng = random.Random(8)
    vocabulary = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrs"]
    frequency = [1 / (i + 1) for i in range(len(vocabulary))]

    def line(pattern):
        return pattern.format(*rng.choices(vocabulary, frequency, k=8))

    rows = [(i, line("{} {} {} {} {} {} {} {}") + "\n" + line("The {} {} met a {} {} near the {}")) for i in range(60_000)]
    counts = Counter(said for _, text in rows for said in text.split("\n"))
    dropped = line_templates.recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert not [r for r in dropped if counts[rows[r.doc_id][1].split("\n")[r.line]] == 1]
