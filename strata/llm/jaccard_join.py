"""Link documents whose sets of word n-grams overlap, and group what is linked."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import packing, words
from strata.llm.components import checkpointed, component_roots

LEAF_DOCUMENTS = 256
LEAF_GRAMS = 1 << 20
COORDINATES = 64
_COLUMNS = 8192
_STEP = 1.5625
_MOST_AGREEING = 16


@dataclass(frozen=True)
class Likeness:
    """Sets of `size`-word grams are alike if 100 x shared >= percent x united."""

    size: int = 5
    percent: int = 80

    def unlike_grams(self, largest: np.ndarray) -> np.ndarray:
        """Most grams that only one of two alike sets holds, the larger having `largest`."""
        return 2 * largest * (100 - self.percent) // (100 + self.percent)

    def enough(self, shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (100 + self.percent) * shared >= self.percent * (sizes[:, None] + sizes[None, :])


def gram_sets(column: pa.Array, size: int):
    """Distinct gram fingerprints of each text: yields (sets end to end, their bounds) per slice of rows.

    A-Z count as a-z. Fewer words than `size` make one gram; no words, none.
    """
    for low, high in words.text_slices(column):
        data, offsets = words.text_bytes(column[low:high])
        data = np.where((data >= 0x41) & (data <= 0x5A), data + 32, data).astype(np.uint8)
        starts, ends, firsts = words.word_spans(data, offsets)
        hashes = words.span_hashes(words.prefix_codes(data), starts, ends)
        grams, sums = words.gram_hashes(hashes, size), words.prefix_sums(hashes)
        found = []
        for first, last in zip(firsts[:-1], firsts[1:]):
            if last - first >= size:
                found.append(np.unique(grams[first:last - size + 1]))
            else:
                short = words.span_hashes(sums, np.array([first]), np.array([last]))
                found.append(short if last > first else short[:0])
        yield low, high, np.concatenate(found), np.append(0, np.cumsum([len(f) for f in found]))


def _set_keys(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One fingerprint per set, whatever its order."""
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(words.mix(grams), dtype=np.uint64))
    return words.mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def describe_sets(docs: DataFrame, likeness: Likeness) -> DataFrame:
    """(doc_id, n_shingles, key) per row; equal sets have equal keys."""
    def describe(batches):
        for batch in batches:
            for low, high, grams, bounds in gram_sets(batch.column("text"), likeness.size):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[low:high].cast(pa.int64()), pa.array(np.diff(bounds)), pa.array(_set_keys(grams, bounds))],
                    names=["doc_id", "n_shingles", "key"])
    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, key long")


def _cells(grams: np.ndarray, bounds: np.ndarray, likeness: Likeness) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell fingerprints of each set, the number of the set of each, and how many of them alike sets share.

    The grams are dealt to more groups than alike sets can have differing
    grams, so alike sets agree on at least one whole group. The number of
    groups depends on a size class; a set that may be alike to one of the next
    class is filed there too. Of its filled groups a set sends the first ones,
    `agreeing` more than can differ from any partner: whichever of two alike
    sets stops first has that many equal groups among them, and the other sent
    them as well. A set with too few filled groups sends all, empty ones included.
    """
    sizes = np.diff(bounds)
    partner = np.maximum(sizes * 100 // likeness.percent, 1)
    level = np.floor(np.log(np.maximum(sizes, 1)) / np.log(_STEP) + 1e-9).astype(np.int64)
    reach = np.floor(np.log(partner) / np.log(_STEP) + 1e-9).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    cells, sets, shares = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for up in range(int((reach - level).max(initial=0)) + 1):
        target = level + up
        top = np.ceil(_STEP ** (target + 1.0)).astype(np.int64)
        most = likeness.unlike_grams(top)
        groups = np.where((sizes > 0) & (target <= reach), most + most // 4 + 2, 0)
        agreeing = np.minimum(1 + most // 8, _MOST_AGREEING)
        needed = likeness.unlike_grams(np.minimum(top, partner)) + agreeing
        starts = np.append(0, np.cumsum(groups))
        chosen = groups[owner] > 0
        place = starts[owner[chosen]] + ((grams[chosen] >> np.uint64(20)) % groups[owner[chosen]].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(starts[-1], np.uint64)
        np.add.at(sums, place, words.mix(grams[chosen]))
        holder = np.repeat(np.arange(len(sizes)), groups)
        number = np.arange(len(holder)) - starts[:-1][holder]
        filled = np.bincount(place, minlength=len(holder)) > 0
        before = np.append(0, np.cumsum(filled))
        few = before[starts[1:]] - before[starts[:-1]] < needed
        used = (filled & (before[:-1] - before[starts[:-1]][holder] < needed[holder])) | few[holder]
        cells.append(words.mix(sums * np.uint64(3) + words.mix((target[holder] << 32 | number).astype(np.uint64)))[used])
        sets.append(holder[used])
        shares.append(agreeing[holder[used]])
    return np.concatenate(cells), np.concatenate(sets), np.concatenate(shares)


def shared_cells(docs: DataFrame, likeness: Likeness, buckets: int) -> DataFrame:
    """(cell, key, family, agreeing) of each set that shares a cell with a different set.

    family is the cell's smallest key; alike sets share `agreeing` such cells.
    Half of a cell's fingerprint travels. Within a bucket that tells cells apart
    but for a few, which only cost a comparison.
    """
    def send(batches):
        for batch in batches:
            for _, _, grams, bounds in gram_sets(batch.column("text"), likeness.size):
                cells, sets, agreeing = _cells(grams, bounds, likeness)
                keys = _set_keys(grams, bounds).view(np.uint64)[sets]
                order, firsts, _ = packing.groups(cells, keys)
                cells, keys, agreeing = (c[order[firsts]] for c in (cells, keys, agreeing))
                yield from packing.deal(0, buckets, cells, words.mix(cells) >> np.uint64(32), keys, agreeing).to_batches()

    def meet(table):
        (cells, keys, agreeing), _ = packing.gather(table, "entries", 3)
        cells = words.mix(cells | np.uint64(table.column("bucket")[0].as_py() << 32))
        order, firsts, _ = packing.groups(cells, keys)
        cells, keys, agreeing = cells[order[firsts]], keys[order[firsts]].view(np.int64), agreeing[order[firsts]]
        order, firsts, group = packing.groups(cells)
        shared = np.diff(np.append(firsts, len(order)))[group] > 1
        family = np.minimum.reduceat(keys[order], firsts)[group] if len(order) else keys
        return pa.table({"cell": cells[order][shared].view(np.int64), "key": keys[order][shared], "family": family[shared],
                         "agreeing": agreeing[order][shared].astype(np.int32)})

    return (docs.select("text").mapInArrow(send, packing.ENTRIES)
            .groupBy("bucket").applyInArrow(meet, "cell long, key long, family long, agreeing int"))


def _link_leaves(likeness: Likeness):
    def link(table):
        """Sets of one or two leaves: a link from each to the smallest key it reaches among them."""
        keys = table.column("key").to_numpy()
        parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("grams")]
        sizes = np.array([len(p) for p in parts])
        grams, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), sizes)
        points = np.zeros((COORDINATES, len(parts)), np.int32)
        np.add.at(points, ((grams >> np.uint64(40)) % np.uint64(COORDINATES), owner), 1)
        bound = np.zeros((len(parts), len(parts)), np.int64)
        for axis in points:
            bound += np.minimum(axis[:, None], axis[None, :])
        possible = likeness.enough(bound, sizes)
        np.fill_diagonal(possible, False)
        rows = np.flatnonzero(possible.any(axis=1))
        place = np.full(len(parts), -1)
        place[rows] = np.arange(len(rows))
        held = place[owner] >= 0
        _, column, times = np.unique(grams[held], return_inverse=True, return_counts=True)
        common = times > 1
        number = np.cumsum(common) - 1
        column, member = number[column[common[column]]], place[owner[held]][common[column]]
        order = np.argsort(column, kind="stable")
        column, member = column[order], member[order]
        shared = np.zeros((len(rows), len(rows)), np.float64)
        for first in range(0, int(common.sum()), _COLUMNS):
            low, high = np.searchsorted(column, [first, first + _COLUMNS])
            present = np.zeros((len(rows), _COLUMNS), np.float32)
            present[member[low:high], column[low:high] - first] = 1
            shared += present @ present.T
        alike = likeness.enough(shared.astype(np.int64), sizes[rows]) & possible[np.ix_(rows, rows)]
        np.fill_diagonal(alike, True)
        root = keys[rows]
        while len(rows):
            lower = np.where(alike, root[None, :], np.iinfo(np.int64).max).min(axis=1)
            if (lower == root).all():
                break
            root = lower
        linked = root != keys[rows]
        return pa.table({"a": keys[rows][linked], "b": root[linked]})
    return link


def _in_leaves(nodes: DataFrame) -> DataFrame:
    """nodes (key, doc_id, n, family) with the leaf of each, and the number of leaves and members of its family."""
    size = nodes.groupBy("family").agg(
        F.greatest(F.ceil(F.count("*") / LEAF_DOCUMENTS), F.ceil(F.sum("n") / LEAF_GRAMS)).alias("leaves"), F.count("*").alias("members"))
    return checkpointed(nodes.join(size, "family").withColumn("leaf", F.xxhash64("family", F.pmod(F.xxhash64("key"), "leaves"))))


def _read_sets(docs: DataFrame, leaves: DataFrame, likeness: Likeness) -> DataFrame:
    """(leaf, key, grams) of the sets in the leaves, from their texts."""
    def read(batches):
        for batch in batches:
            for low, high, grams, bounds in gram_sets(batch.column("text"), likeness.size):
                keys = _set_keys(grams, bounds)
                fits = np.flatnonzero(keys == batch.column("key")[low:high].to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("leaf")[low:high].take(pa.array(fits)), pa.array(keys[fits]),
                     pa.array([grams[bounds[i]:bounds[i + 1]].tobytes() for i in fits], pa.binary())], names=["leaf", "key", "grams"])

    return (docs.select("doc_id", "text").join(leaves.select("doc_id", "key", "leaf"), "doc_id").select("leaf", "key", "text")
            .mapInArrow(read, "leaf long, key long, grams binary"))


def link_upwards(docs: DataFrame, leaves: DataFrame, likeness: Likeness) -> tuple[DataFrame, DataFrame]:
    """Link the sets of each leaf, then the roots of these groups in the nodes above, up to one node per family.

    Returns the links (a, b) and what they connect (node, root). A family of
    near copies costs about one comparison per leaf this way. Levels end where
    they no longer halve a family.
    """
    level, links = leaves, None
    while True:
        found = checkpointed(_read_sets(docs, level, likeness).groupBy("leaf").applyInArrow(_link_leaves(likeness), "a long, b long"))
        links = found if links is None else links.unionByName(found)
        roots = component_roots(links)
        heads = level.where("leaves > 1").join(roots.withColumnRenamed("node", "key"), "key", "left").where("root is null or root = key")
        halved = heads.groupBy("family").agg(F.count("*").alias("heads"), F.first("members").alias("members")).where("2 * heads <= members")
        above = checkpointed(heads.select("key", "doc_id", "n", "family").join(halved.select("family"), "family", "left_semi"))
        if above.isEmpty():
            return links, roots
        level = _in_leaves(above)


def unconnected_leaves(cells: DataFrame, leaves: DataFrame, roots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of leaves (left, right) that may hold alike sets not connected yet, and the sets (key, doc_id, leaf) to compare.

    Alike sets share `agreeing` cells, so only cells in which several groups meet count.
    """
    cell = ["cell", "agreeing"]
    rooted = leaves.join(roots.withColumnRenamed("node", "key"), "key", "left").select("key", "doc_id", "leaf", F.coalesce("root", "key").alias("root"))
    placed = cells.select(*cell, "key").join(rooted, "key")
    several = placed.groupBy(*cell).agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    placed = checkpointed(placed.join(several.select(*cell), cell, "left_semi"))
    sides = placed.groupBy(*cell, "leaf").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    other = sides.select(*cell, F.col("leaf").alias("right"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    pairs = (sides.withColumnRenamed("leaf", "left").join(other, cell)
             .where("left < right and least(low, other_low) < greatest(high, other_high)")
             .groupBy("left", "right", "agreeing").agg(F.count("*").alias("shared"))
             .where("shared >= agreeing").select("left", "right").distinct())
    return checkpointed(pairs), placed.select("key", "doc_id", "leaf").distinct()


def link_sets(docs: DataFrame, described: DataFrame, likeness: Likeness, buckets: int) -> DataFrame:
    """(a, b) links between keys of alike sets that connect all that are alike.

    Sets that share a cell lie in leaves of bounded size, sorted by family, and
    leaves in nodes of the same size above. Within a node each set is a point of
    gram counts in COORDINATES groups, the sum of the smaller coordinates bounds
    the overlap of two sets, and the pairs left are counted exactly. Leaves are
    then compared in pairs only where alike sets may still be unconnected.
    """
    cells = checkpointed(shared_cells(docs, likeness, buckets))
    holder = described.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    nodes = (cells.groupBy("key", "agreeing").agg(F.count("*").alias("shared"), F.min("family").alias("family"))
             .where("shared >= agreeing").groupBy("key").agg(F.min("family").alias("family")).join(holder, "key"))
    leaves = _in_leaves(nodes)
    links, roots = link_upwards(docs, leaves, likeness)
    pairs, members = unconnected_leaves(cells, leaves, roots)
    wanted = pairs.select("left", "right", F.explode(F.array("left", "right")).alias("leaf"))
    members = members.join(wanted.select("leaf").distinct(), "leaf", "left_semi")
    crossing = (wanted.join(_read_sets(docs, members, likeness), "leaf").groupBy("left", "right")
                .applyInArrow(_link_leaves(likeness), "a long, b long"))
    return links.unionByName(crossing)


def near_duplicate_groups(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row: the smallest doc_id reachable by links.

    Equal sets count once, so groups of copies cost one set. A text without
    words, or null, has no shingles and no links. Rows with a null doc_id are
    left out; rows that share a doc_id keep a row each; an empty table gives an
    empty result; other columns are ignored.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    described = checkpointed(describe_sets(docs, likeness))
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    links = link_sets(docs, described, likeness, buckets=max(1, total // 500_000))
    roots = component_roots(links)
    groups = (described.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first_doc"))
              .join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key")))
    smallest = groups.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = groups.join(smallest, "root").select("key", "component_id")
    return (described.join(named, "key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles overlap by 90 percent or more."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), Likeness(size=3, percent=90))
