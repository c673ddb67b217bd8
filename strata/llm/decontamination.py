"""Find documents that hold benchmark items, also with other numbers, names or units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 6
# Items of fewer words stand in any text.
LEAST_WORDS = 3
LEAST_COVERED = 0.8
MOST_BROADCAST_ROWS = 1_000_000

#: Units of measure and money that a rewritten question may exchange.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "miles", "g", "kg", "pounds", "ml", "l", "litres", "liters",
         "seconds", "minutes", "hours", "days", "weeks", "months", "years", "percent", "dollars", "euros", "cents")
_SPACE = r"[\x20\x09-\x0D]+"
_CLOSING = r"(?<=[^\x20\x09-\x0D])[.,;:!?]+(?=[\x20\x09-\x0D]|\z)"


def _words(text: Column | str) -> Column:
    return F.filter(F.split(text, _SPACE), lambda w: w != "")


def plain_words(text: Column | str) -> Column:
    """Lower-case words without closing punctuation."""
    return _words(F.lower(F.regexp_replace(text, _CLOSING, "")))


def template_words(text: Column | str) -> Column:
    """Lower-case words in which numbers, units after a number and names became placeholders.

    A name is a capitalised word that does not open a sentence.
    """
    marked = F.regexp_replace(text, rf"(?<=[^.!?\x20\x09-\x0D][\x20\x09-\x0D])\p{{Lu}}[^\x20\x09-\x0D]*", "\u0001")
    marked = F.regexp_replace(marked, r"[^\x20\x09-\x0D]*[0-9][^\x20\x09-\x0D]*", "\u0002")
    marked = F.regexp_replace(marked, rf"(?i)(?<=\x02[\x20\x09-\x0D])(?:{'|'.join(UNITS)})(?![^\x20\x09-\x0D.,;:!?])", "\u0003")
    return plain_words(marked)


def _windows(tokens: str, size: int = WINDOW) -> Column:
    """Start and fingerprint of every window, numbered from 0."""
    starts = F.when(F.size(tokens) >= size, F.sequence(F.lit(0), F.size(tokens) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.xxhash64(F.slice(tokens, i + 1, size)).alias("hash")))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, covered, changed) for each benchmark item that a document holds.

    Windows of WINDOW template words join documents and items, from every word
    of either, so any shared run of WINDOW words is enough. An item's first word
    may be a name in running text and is filed both ways. Windows of an item with
    few words besides slots would fit too much as templates; they are joined by
    their plain words, and alignments found by those alone count equal words
    only. Items shorter than a window are joined by all their plain words. Each join gives an alignment, along which the item's words are compared. An alignment counts if
    its slots are consistent: one value in the item stands for one value in the
    document throughout, and the reverse. `covered` is the share of the item's
    words found over all alignments, at least LEAST_COVERED; `changed` counts
    slots with other values.

    Null texts, items of fewer than LEAST_WORDS words and rows with null ids match
    nothing; repeated rows give one result; other columns are ignored.
    """
    items = (benchmark.where("item_id is not null and text is not null")
             .select("item_id", plain_words("text").alias("item_words"), template_words("text").alias("item_template"),
                     template_words(F.concat_ws(" ", F.lit("a"), _words("text"))).alias("running")))
    slot_marks = F.array(*map(F.lit, "\u0001\u0002\u0003"))
    both_ways = items.select("item_id", "item_words", F.explode(F.array("item_template", F.slice("running", F.lit(2), F.size("item_words")))).alias("template"))
    by_template = both_ways.select("item_id", "item_words", F.size("item_words").alias("size"), F.inline(_windows("template")), "template")
    few_fixed = F.size(F.array_except(F.slice("template", F.col("start") + 1, WINDOW), slot_marks)) * 2 < WINDOW
    of_items = (by_template.withColumn("plain", few_fixed)
                .select("item_id", "size", F.col("start").alias("item_start"), "plain",
                        F.when(F.col("plain"), F.xxhash64(F.slice("item_words", F.col("start") + 1, WINDOW))).otherwise(F.col("hash")).alias("hash"))
                .distinct())
    short = items.where(F.size("item_words").between(LEAST_WORDS, WINDOW - 1)).select(
        "item_id", F.size("item_words").alias("size"), F.lit(0).alias("item_start"), F.lit(True).alias("plain"),
        F.xxhash64("item_words").alias("hash"))
    of_items = of_items.unionByName(short)
    filed = of_items.agg(F.count("*").alias("rows"),
                         F.collect_set(F.when(F.col("plain"), F.least("size", F.lit(WINDOW)))).alias("plain_sizes")).first()
    if filed.rows <= MOST_BROADCAST_ROWS:
        of_items = F.broadcast(of_items)
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    of_docs = texts.select("doc_id", template_words("text").alias("template"), plain_words("text").alias("words"))
    of_docs = of_docs.select("doc_id", F.inline(F.concat(_windows("template"), *[_windows("words", n) for n in sorted(filed.plain_sizes)])))
    aligned = (of_docs.join(of_items, "hash").groupBy("doc_id", "item_id", (F.col("start") - F.col("item_start")).alias("shift"))
               .agg(F.max("size").alias("size"), F.min("plain").alias("plain"))
               .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shift", "size", "plain")).alias("aligned")))

    def beside_item(at: Column) -> Column:
        here, skipped = F.greatest(at["shift"], F.lit(0)), F.greatest(-at["shift"], F.lit(0))
        return F.struct(at["item_id"].alias("item_id"), at["plain"].alias("plain"), skipped.alias("skipped"),
                        F.slice("words", here + 1, at["size"] - skipped).alias("doc_words"),
                        F.slice("template", here + 1, at["size"] - skipped).alias("doc_template"))

    beside = (texts.join(aligned, "doc_id").select("doc_id", "aligned", plain_words("text").alias("words"), template_words("text").alias("template"))
              .select("doc_id", F.inline(F.transform("aligned", beside_item))).join(items, "item_id"))
    places = F.filter(F.transform("doc_template", lambda t, i: F.struct(
        (i + F.col("skipped")).alias("place"), t.alias("template"), (t == F.get("item_template", i + F.col("skipped"))).alias("fits"),
        F.get("doc_words", i).alias("here"), F.get("item_words", i + F.col("skipped")).alias("there"))),
        lambda p: (p["here"] == p["there"]) | (p["fits"] & ~F.col("plain")))
    slots = F.array_distinct(F.transform(F.filter("places", lambda p: p["fits"] & F.array_contains(slot_marks, p["template"])),
                                         lambda p: F.struct(p["here"].alias("here"), p["there"].alias("there"))))
    checked = (beside.withColumn("places", places).withColumn("slots", slots)
               .where((F.size(F.array_distinct("slots.here")) == F.size("slots")) & (F.size(F.array_distinct("slots.there")) == F.size("slots")))
               .select("doc_id", "item_id", F.size("item_words").alias("size"),
                       F.size(F.filter("slots", lambda s: s["here"] != s["there"])).alias("changed"), F.explode("places.place").alias("place")))
    return (checked.groupBy("doc_id", "item_id", "size").agg(F.count_distinct("place").alias("found"), F.min("changed").alias("changed"))
            .withColumn("covered", F.col("found") / F.col("size")).where(F.col("covered") >= LEAST_COVERED)
            .select("doc_id", "item_id", "covered", "changed"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that would leak benchmark items into training, with the items they hold."""
    return find_benchmark_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
