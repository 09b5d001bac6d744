"""Exact self-join of documents whose word n-gram sets have a high Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import checkpointed
from tidemark.llm.words import mix, shingle_sets

def text_batches(batches: Iterator[pa.RecordBatch], size: int = 1000) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Ids and texts, few enough at a time that their hashes take little memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            yield part.column(0), part.column(1)


def set_key(shingles: np.ndarray) -> int:
    """A number for the whole set; other sets have others but for one chance in 2**64."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and key of each document's shingle set."""
    for ids, texts in text_batches(batches):
        sets = shingle_sets(texts)
        columns = [ids, pa.array([len(x) for x in sets], pa.int64()), pa.array([set_key(x) for x in sets], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "key"])


def spare(count, percent: int):
    """Pivots that two linked documents share beyond the first, if the larger one has ``count`` shingles."""
    return count * percent // 1000


def first_pivots(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The pivots whose regions a document belongs to: its shingles with the lowest hashes.

    Of a linked document's ``n`` shingles at most ``n - ceil(percent * n)`` are not shared.  So among
    that many and ``k`` more, ``k`` are shared, and the other document has them among its first, too.
    A tenth of the shingles more than needed are taken, to tell copies from documents that only
    have a passage in common.
    """
    count = len(shingles) - -(-percent * len(shingles) // 100) + 1 + len(shingles) // 10
    return shingles[: min(count, len(shingles))]


class Groups:
    """Which of the numbered members have been linked, directly or by way of others."""

    def __init__(self, count: int):
        self.parent = np.arange(count)

    def roots(self, members: np.ndarray) -> np.ndarray:
        """The first member of the group of each of ``members``."""
        roots = self.parent[members]
        while (self.parent[roots] != roots).any():
            roots = self.parent[roots]
        self.parent[members] = roots
        return roots

    def link(self, members: np.ndarray) -> None:
        if len(members):
            roots = self.roots(members)
            self.parent[roots] = roots.min()


def rare_meetings(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Groups of sets that share one of their rarest shingles; two linked sets are in one of them together.

    Of ``n`` shingles at most ``n - ceil(percent * n)`` are missing in a linked set.  With the shingles of all
    sets in one order, the rarest ones first, both therefore have a common one among that many and one more.
    """
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), dtype=np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    ordered = np.sort(owner << 32 | rank[number])
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ordered = ordered[place <= np.repeat(sizes - -(-percent * sizes // 100), sizes)]
    ordered = np.sort((ordered & 0xFFFFFFFF) << 32 | ordered >> 32)
    members = np.split(ordered & 0xFFFFFFFF, np.flatnonzero(np.diff(ordered >> 32)) + 1)
    return list({x.tobytes(): x for x in members if len(x) > 1}.values())


def first_regions(sets: list[np.ndarray], percent: int, few: int = 256) -> list[np.ndarray]:
    """Regions in which all links can be found: sets that meet, directly or by way of others, while they are ``few``."""
    meetings, met = rare_meetings(sets, percent), Groups(len(sets))
    for members in meetings:
        met.link(members)
    roots = met.roots(np.arange(len(sets)))
    sizes = np.bincount(roots)
    order = np.argsort(roots, kind="stable")
    regions = np.split(order, np.flatnonzero(np.diff(roots[order])) + 1)
    return [x for x in regions if 1 < len(x) <= few] + [x for x in meetings if sizes[roots[x[0]]] > few]


def shared_with(pivot: np.ndarray, flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many shingles each set shares with the pivot; ``flat`` has the sets, none empty, one after the other."""
    same = pivot[np.minimum(np.searchsorted(pivot, flat), len(pivot) - 1)] == flat
    return np.add.reduceat(same.astype(np.int64), np.cumsum(sizes) - sizes)


def link_region(sets: list[np.ndarray], percent: int, known: np.ndarray | None = None) -> np.ndarray:
    """For each set the number of the first one that it is linked with, directly or by way of others.

    Sets that share none of their rarest shingles are kept apart from the start, so a passage that many
    have in common does not bring them together.  What remains are regions, each of which is split by a pivot.
    Sets near it are linked with it at once.  With distance 1 minus
    the Jaccard similarity, two linked sets are at most ``reach`` apart, so a partner of a set inside
    the border lies no further than ``reach`` beyond it.  The inner region therefore also holds the
    sets in that window, the outer one all sets beyond the border, and both are split again.
    Regions whose members are already linked with each other are done.  The numbers in ``known`` are
    of sets that are linked from the start.
    """
    groups, reach = Groups(len(sets)), 1 - percent / 100
    if known is not None and len(known):
        groups.link(known)
    sizes = np.array([len(x) for x in sets])
    regions = first_regions(sets, percent)
    while regions:
        region = regions.pop()
        own = groups.roots(region)
        if len(region) < 2 or (own == own[0]).all():
            continue
        roots, counts = np.unique(own, return_counts=True)
        pivot = region[np.argmax(own == roots[np.argmin(counts)])]  # of the smallest group
        flat = np.concatenate([sets[i] for i in region])
        shared = shared_with(sets[pivot], flat, sizes[region])
        union = sizes[region] + sizes[pivot] - shared
        groups.link(region[100 * shared >= percent * union])
        others = region != pivot
        distance = 1 - shared / union
        # the border that leaves least to do in both regions, away from the window's rounding errors
        borders = np.arange(0.1, 1 - reach, 0.1)
        inner = [(others & (distance <= border + reach + 1e-9)).sum() for border in borders]
        outer = [(others & (distance > border)).sum() for border in borders]
        best = int(np.argmin(np.square(inner, dtype=float) + np.square(outer, dtype=float)))
        regions += [region[others & (distance <= borders[best] + reach + 1e-9)], region[others & (distance > borders[best])]]
        if inner[best] >= others.sum() or outer[best] >= others.sum():
            regions[-2:] = [region[others]]
    return groups.roots(np.arange(len(sets)))


def measured(members: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    """``members`` with their likeness to the pivots of their region, worked out slice by slice.

    ``near`` is the sum over all pivots.  ``belt`` (the likeness in tenths) and ``linked`` are those of the first one.
    """
    empty = {
        "component": pa.int64(), "node": pa.int64(), "text": pa.string(), "size": pa.int64(), "near": pa.float64(),
        "belt": pa.int64(), "linked": pa.bool_(),
    }

    def measure(table: pa.Table, pivots: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({name: pa.array([], kind) for name, kind in empty.items()})
        sets = shingle_sets(table["text"].combine_chunks())
        sizes = np.array([len(x) for x in sets], dtype=np.int64)
        flat, near = np.concatenate(sets), np.zeros(len(sets))
        belt, linked = np.zeros(len(sets), np.int64), np.zeros(len(sets), bool)
        for i, pivot in enumerate(shingle_sets(pivots["pivot"].combine_chunks())):
            shared = shared_with(pivot, flat, sizes)
            union = sizes + len(pivot) - shared
            near += shared / union
            if i == 0:
                belt, linked = 10 * shared // union, 100 * shared >= percent * union
        found = {"size": sizes, "near": near, "belt": belt, "linked": linked}
        return pa.table({name: table[name] for name in ("component", "node", "text")} | found)

    schema = "component bigint, node bigint, text string, size bigint, near double, belt bigint, linked boolean"
    slices = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
    spread = pivots.select(F.col("component").alias("region"), F.col("text").alias("pivot"), slices.alias("part"))
    return members.groupBy("component", "slice").cogroup(spread.groupBy("region", "part")).applyInArrow(measure, schema)


def split_regions(members: DataFrame, percent: int, samples: int = 16) -> tuple[DataFrame, DataFrame]:
    """Cut regions that are too large for one task into parts in which all their links can be found.

    ``members`` has ``component``, ``node``, ``text`` and ``slices``, in how many tasks the region fits.
    Returns the links (``a``, ``b``) with each region's centre, and the members of the parts, told
    apart by ``component``, ``one`` and ``other``.

    The centre is the document most like a few others, so most near copies of one text are linked
    with it at once and need no comparison among themselves.  The other members are dealt to blocks
    by their likeness to the centre.  Likeness to a third document differs by no more than the
    distance of two documents, so only blocks of similar likeness can have links between them.
    Each pair of such blocks is a part.
    """
    members = checkpointed(members.withColumn("slice", F.pmod(F.xxhash64("node"), F.col("slices"))))
    order = W.partitionBy("component").orderBy(F.xxhash64("node", F.lit("sample")))
    some = members.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= samples)
    best = measured(members, some.select("component", "text", "slices"), percent)
    best = best.groupBy("component").agg(F.max(F.struct("near", "node")).alias("best")).select(F.col("best.node").alias("node"))
    centres = members.join(best, "node").groupBy("component", "slices").agg(F.min("text").alias("text"), F.min("node").alias("centre"))
    centres = checkpointed(centres)
    near = checkpointed(measured(members, centres.select("component", "text", "slices"), percent))
    links = near.filter("linked").join(centres, "component").select(F.col("node").alias("a"), F.col("centre").alias("b"))

    per_slice = members.groupBy("component").agg(F.first("slices").alias("slices"))
    sizes = near.groupBy("component", "belt", "linked").agg(F.sum("size").alias("size"))
    whole = sizes.groupBy("component").agg(F.sum("size").alias("whole")).join(per_slice, "component")
    belts = sizes.join(whole, "component").select(
        "component", "belt", "linked", F.ceil(2 * F.col("size") * F.col("slices") / F.col("whole")).alias("parts")
    )
    # a block's number tells its belt and whether its members are linked with the centre
    number = lambda part: part * 32 + F.col("belt") * 2 + F.col("linked").cast("int")
    blocks = belts.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    blocks = blocks.select("component", number(F.col("part")).alias("one"))
    belt = lambda name: F.floor(F.col(name) % 32 / 2)
    pairs = blocks.join(blocks.withColumnRenamed("one", "other"), "component").filter(
        (F.col("one") <= F.col("other"))
        & ((F.col("one") % 2 == 0) | (F.col("other") % 2 == 0))
        & (10 * (F.abs(belt("one") - belt("other")) - 1) < 100 - percent)
    )
    pairs = pairs.withColumn("block", F.explode(F.array_distinct(F.array("one", "other"))))
    part = F.pmod(F.xxhash64("node", F.lit("part")), F.col("parts"))
    dealt = near.join(belts, ["component", "belt", "linked"]).withColumn("block", number(part))
    return links, dealt.join(pairs, ["component", "block"]).select("component", "one", "other", "node", "text", "linked")


def meetings(texts: DataFrame, percent: int, every: bool = False) -> DataFrame:
    """Pairs ``key``, ``head`` that tell which shingle sets of ``texts`` (``doc_id``, ``text``) meet in the region of a shingle.

    A set lies in the regions of its first pivots or, with ``every``, of all its shingles.  It leaves as many of
    its fullest regions as it can miss, so that it still meets each set that it is linked with.
    """

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, texts in text_batches(batches):
            pivots, keys, needed = [], [], []
            for shingles in shingle_sets(texts):
                key = set_key(shingles)
                if key not in seen and len(shingles):
                    seen.add(key)
                    pivots.append(shingles if every else first_pivots(shingles, percent))
                    keys.append(np.full(len(pivots[-1]), key))
                    shared = -(-percent * len(shingles) // 100) if every else 1 + spare(len(shingles), percent)
                    needed.append(np.full(len(pivots[-1]), shared, dtype=np.int32))
            if pivots:
                columns = [np.concatenate(pivots).view(np.int64), np.concatenate(keys), np.concatenate(needed)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["pivot", "key", "needed"])

    region, document = W.partitionBy("pivot"), W.partitionBy("key")
    met = texts.filter("doc_id is not null").mapInArrow(regions, "pivot bigint, key bigint, needed int")
    met = met.withColumn("others", F.count("*").over(region) - 1).filter("others > 0")
    met = (
        met.withColumn("place", F.row_number().over(document.orderBy("others", "pivot")))
        .withColumn("regions", F.count("*").over(document))
        .filter("place <= regions - needed + 1")
    )
    return met.withColumn("head", F.min("key").over(region)).filter("key != head").select("key", "head").distinct()


def ngram_components(docs: DataFrame, percent: int = 80, most_shingles: int = 4_000_000) -> DataFrame:
    """Link documents (``doc_id``, ``text``) that share ``percent`` of their united five-word shingles.

    Returns per document ``n_shingles``, the size of its set, and ``component_id``, the smallest
    ``doc_id`` that links lead to.  No link is missed and none is guessed.

    1. One row stands for all documents with the same set.
    2. Single shingles are the first pivots; a document lies in the regions of those with its lowest
       hashes.  Linked documents meet in many regions, so documents that meet others in few are
       left out, and the others leave as many of their fullest regions as they can miss.  Passages
       that many documents share fill regions more than copies do, so they bring few together.
       Documents that still meet, directly or by way of others, form a larger region.  If that has more
       than ``most_shingles``, its documents meet once more, now in the regions of the rarest of all their shingles.
    3. These regions are split by documents as pivots until all links are known; see ``link_region``.
       Regions that still have more than ``most_shingles`` are first cut into parts of about that size; see
       ``split_regions``.

    Documents without words, null texts too, have no shingles and are linked with nothing.  Repeated
    rows are equal documents.  Rows without ``doc_id`` are left as they are, each a component of its own (null).
    """
    texts = docs.select("doc_id", "text")
    sets = checkpointed(texts.mapInArrow(describe, "doc_id bigint, n_shingles bigint, key bigint"))
    classes = sets.filter("n_shingles > 0 and doc_id is not null").groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size")
    )

    def brought_together(met: DataFrame, classes: DataFrame) -> DataFrame:
        ids = lambda name: classes.select(F.col("key").alias(name), F.col("first_id").alias(f"{name}_id"))
        pairs = met.join(ids("key"), "key").join(ids("head"), "head")
        return connected_components(pairs.select(F.col("key_id").alias("a"), F.col("head_id").alias("b")))

    def too_large(candidates: DataFrame) -> DataFrame:
        sizes = candidates.join(classes, F.col("node") == F.col("first_id")).groupBy("component").agg(F.sum("size").alias("size"))
        slices = F.ceil(F.col("size") / most_shingles).alias("slices")
        return checkpointed(sizes.filter(F.col("size") > most_shingles).select("component", slices))

    def link(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        nodes = table["node"].to_numpy()
        firsts = link_region(shingle_sets(table["text"].combine_chunks()), percent)
        return pa.table({"first_id": nodes, "component_id": nodes[firsts]})

    def link_part(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        firsts = link_region(shingle_sets(table["text"].combine_chunks()), percent, np.flatnonzero(table["linked"].to_numpy()))
        return pa.table({"a": nodes, "b": nodes[firsts]})

    candidates = brought_together(meetings(texts, percent), classes)
    large = too_large(candidates)
    if not large.isEmpty():
        crowd = checkpointed(candidates.join(F.broadcast(large), "component", "left_semi").select(F.col("node").alias("first_id")))
        met = meetings(texts.join(crowd, F.col("doc_id") == F.col("first_id"), "left_semi"), percent, every=True)
        apart = brought_together(met, classes.join(crowd, "first_id", "left_semi"))
        candidates = candidates.join(F.broadcast(large), "component", "left_anti").select("node", "component").unionByName(apart)
        large = too_large(candidates)
    members = texts.join(candidates, F.col("doc_id") == F.col("node")).select("node", "text", "component")
    small = members.join(F.broadcast(large), "component", "left_anti")
    linked = small.groupBy("component").applyInArrow(link, "first_id bigint, component_id bigint")
    if not large.isEmpty():
        links, parts = split_regions(members.join(F.broadcast(large), "component"), percent)
        found = parts.groupBy("component", "one", "other").applyInArrow(link_part, "a bigint, b bigint")
        linked = linked.unionByName(connected_components(links.unionByName(found)).toDF("first_id", "component_id"))
    linked = linked.groupBy("first_id").agg(F.min("component_id").alias("component_id"))  # one row for repeated ids
    found = classes.join(linked, "first_id", "left").select("key", F.coalesce("component_id", "first_id").alias("component_id"))
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return (
        sets.withColumn("key", F.when(~alone, F.col("key")))
        .join(found, "key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
