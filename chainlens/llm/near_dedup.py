"""Near-duplicate documents by the overlap of their word shingles.

Texts are compared as sets of five-word shingles. SuperMinHash signs each set: every
shingle ranks all slots of the signature in a random order of its own, one rank per
step, and a set is done as soon as no later rank can lower a slot, which for all but
short texts is after one or two steps. Signatures are cut into bands; texts that share
a band are candidates, and a candidate pair becomes a link only if the full sets
overlap enough. Linked texts form groups.

Work stays in proportion to the corpus when copies abound. Texts with equal sets are
one class from the start. In a band bucket, members are compared with a few hubs, not
with each other. Buckets with more members than hubs get a second round, whose hubs are the
members most alike to those compared before; pairs already in one group are left out.
Where a bucket then still holds several groups, an exact join on their rarest common
shingles finds the links between them that no hub showed.

A text with fewer than five words is a single shingle; one without words is linked
with nothing, as are null texts. Repeated rows are copies of each other. Only
``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chainlens.llm.words import NOT_SPACE, Texts, mix, text_slices, windows
from chainlens.sources.scratch import stored
from chainlens.sources.sizes import broadcast_if_small

SHINGLE = 5
#: Signature slots in a band. Bands are as many as let one in 100,000 pairs at the
#: threshold go unseen.
ROWS = 4
MISSED = 1e-5
#: Members of a bucket that the others are compared with in a round. A first round over a
#: crowded bucket takes few, picked by hash: it finds out which members are central.
HUBS, FIRST_HUBS = 8, 3


def bands_for(similarity: float) -> int:
    return math.ceil(math.log(MISSED) / math.log(1 - similarity ** ROWS))


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted 64-bit hashes."""
    words = Texts.of(column, lower=True).words(NOT_SPACE)
    hashes = words.hashes()
    shingles = windows(hashes, size)
    sets = []
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        n = last - first
        sets.append(np.unique(shingles[first:last - size + 1]) if n >= size
                    else windows(hashes[first:last], n) if n else np.zeros(0, np.uint64))
    return sets


def super_min_hash(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """One row of ``slots`` ranks for each set; two sets agree in a slot as often as
    their elements do."""
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    best = np.full(len(sets) * slots, float(slots))
    order = None
    for step in range(slots):
        if not len(items):
            break
        draw = mix(items + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2 ** 64))
        rank = step + (draw >> np.uint64(11)) * 2.0 ** -53
        other = step + (mix(draw) % np.uint64(slots - step)).astype(np.int64)
        if step:
            rows = np.arange(len(items))
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.uint8 if slots < 256 else np.int32), (len(items), 1))
                order[rows, first], order[:, 0] = 0, first
            slot = order[rows, other].astype(np.int64)
            order[rows, other] = order[:, step]
        else:
            slot = first = other
        np.minimum.at(best, owner * slots + slot, rank)
        going = best.reshape(-1, slots).max(axis=1)[owner] >= step + 1
        items, owner, first = items[going], owner[going], first[going] if order is None else first
        order = order[going] if order is not None else None
    return best.reshape(-1, slots)


def _signed(docs: DataFrame, bands: int) -> DataFrame:
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch.column(1)):
                part = batch.slice(first, last - first)
                sets = shingle_sets(part.column(1))
                slots = mix(super_min_hash(sets, bands * ROWS).view(np.uint64))
                keys = slots.reshape(-1, bands, ROWS).copy()
                band = np.arange(bands, dtype=np.uint64)
                for k in range(ROWS):
                    band = mix(band + keys[:, :, k])
                low = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
                high = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
                short = (slots & np.uint64(0xFFFF)).astype("<u2")
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, band.size + 1, bands), pa.int32()),
                                              pa.array(band.reshape(-1).view(np.int64))),
                     pa.array([s.tobytes() for s in short], pa.binary())],
                    ["doc_id", "n_shingles", "low", "high", "bands", "signature"])

    return docs.mapInArrow(signed, "doc_id bigint, n_shingles bigint, low bigint, high bigint, "
                                   "bands array<bigint>, signature binary")


def _sets(docs: DataFrame) -> DataFrame:
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch.column(1)):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([s.tobytes() for s in shingle_sets(part.column(1))], pa.binary())],
                    ["doc_id", "shingles"])

    return docs.mapInArrow(made, "doc_id bigint, shingles binary")


def _compared(pairs: DataFrame, column: str, kind: str, compare) -> DataFrame:
    """pairs (a, b, left, right) with ``compare(left, right)`` in place of both."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [compare(np.frombuffer(x.as_buffer(), kind), np.frombuffer(y.as_buffer(), kind))
                      for x, y in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values, pa.int64())],
                                             ["a", "b", column])

    return pairs.mapInArrow(run, f"a bigint, b bigint, {column} bigint")


def _beside(pairs: DataFrame, values: DataFrame, key: str, value: str) -> DataFrame:
    """Both texts' values next to each pair."""
    left = values.select(F.col(key).alias("a"), F.col(value).alias("left"))
    right = values.select(F.col(key).alias("b"), F.col(value).alias("right"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "left", "right")


def _equal_slots(x: np.ndarray, y: np.ndarray) -> int:
    return int((x == y).sum())


def _overlap_percent_met(percent: int):
    """1 if 100 * |intersection| >= percent * |union|."""
    def met(x: np.ndarray, y: np.ndarray) -> int:
        if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
            return 0
        small, large = (x, y) if len(x) < len(y) else (y, x)
        at = np.searchsorted(large, small)
        both = int((large[np.minimum(at, len(large) - 1)] == small).sum())
        return int(100 * both >= percent * (len(x) + len(y) - both))
    return met


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap enough."""
    met = _compared(_beside(pairs, sets, "doc_id", "shingles"), "met", "<u8", _overlap_percent_met(percent))
    return stored(met.where("met = 1").select("a", "b"), "links")


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over a partition's links: each text with the smallest of its group."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    for first in range(0, len(nodes), 100_000):
        part = nodes[first:first + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(map(root, part), pa.int64())], ["u", "v"])


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that links (a, b) reach from each node. The
    smallest nodes themselves have no row.

    Every partition first joins its own links by union-find. Then stars are merged
    until nothing changes, which takes a number of rounds that grows with the
    logarithm of the longest chain; no task holds a group.
    """
    edges = stored(links.select("a", "b").mapInArrow(_forest, "u bigint, v bigint").where("u != v"), "forest")
    before = None
    while True:
        # Each node hands its smallest neighbour to its larger ones, then to all.
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "large-star")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
                 .union(least.select("u", F.col("m").alias("v"))).distinct())
        edges = stored(small, "small-star")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now


def _shingle_rows(texts: DataFrame) -> DataFrame:
    """texts (rep, group, shingles) with a row for each shingle."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch.column(2)):
                part = batch.slice(first, last - first)
                sets = [np.frombuffer(s.as_buffer(), "<i8") for s in part.column(2)]
                sizes = np.array([len(s) for s in sets])
                owner = pa.array(np.repeat(np.arange(len(sets)), sizes))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(owner), part.column(1).take(owner), pa.array(np.repeat(sizes, sizes)),
                     pa.array(np.concatenate(sets))], ["rep", "group", "n", "shingle"])

    return texts.select("rep", "group", "shingles").mapInArrow(rows, "rep bigint, group bigint, n bigint, shingle bigint")


def _pairs_with_hubs(members: DataFrame, rank: Column, chosen: Column, across_groups: bool = False) -> DataFrame:
    """Pairs (a, b) of each bucket's members with its hubs: the ``chosen`` ones among the
    first HUBS members by ``rank``."""
    by_rank = W.partitionBy("band").orderBy(rank, "rep")
    hubs = members.withColumn("nth", F.row_number().over(by_rank)).where(F.col("nth") <= HUBS).where(chosen)
    hubs = hubs.select("band", F.col("rep").alias("hub"), *[F.col("group").alias("hub_group")][:across_groups])
    pairs = members.join(hubs, "band").where("rep != hub")
    if across_groups:
        pairs = pairs.where("group != hub_group")
    return pairs.select(F.least("rep", "hub").alias("a"), F.greatest("rep", "hub").alias("b")).distinct()


def _grouped(crowded: DataFrame, groups: DataFrame) -> DataFrame:
    """``crowded`` with each text's group, at first the text itself."""
    return (crowded.join(groups.select(F.col("node").alias("rep"), "component"), "rep", "left")
            .select("rep", "band", "size", "apart", F.coalesce("component", "rep").alias("group")))


def _unsettled(crowded: DataFrame, sets: DataFrame) -> DataFrame:
    """(rep, group, shingles) of the texts in buckets that hold several groups."""
    mixed = crowded.groupBy("band").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g < h")
    texts = crowded.join(mixed, "band", "left_semi").select("rep", "group").distinct()
    return texts.join(sets.withColumnRenamed("doc_id", "rep"), "rep")


def pairs_across_groups(texts: DataFrame, percent: int) -> DataFrame:
    """Every pair (a, b) of ``texts`` (rep, group, shingles) from different groups whose
    sets can overlap by ``percent`` per cent, and few others.

    Only shingles that several groups have can be in such an overlap. All texts list
    theirs in one order, rare ones first. From the first shingle that two texts share,
    each must have enough of its list left to make up the overlap, so a text is looked
    for under the head of its list only, and not at all if most shingles are its own.
    """
    shingles = _shingle_rows(texts)
    seen = (shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"), F.min("group").alias("g"),
                                            F.max("group").alias("h")).where("g < h").select("shingle", "texts"))
    from_the_end = W.partitionBy("rep").orderBy(F.desc("texts"), "shingle")
    heads = stored(shingles.join(seen, "shingle").withColumn("left", F.row_number().over(from_the_end))
                   .where(F.col("left") * 100 >= F.col("n") * percent).drop("texts"), "heads")
    a, b = heads.alias("a"), heads.alias("b")
    enough = F.least("a.left", "b.left") * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.rep") < F.col("b.rep"))
                   & (F.col("a.group") != F.col("b.group")) & enough)
            .select(F.col("a.rep").alias("a"), F.col("b.rep").alias("b")).distinct())


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document: the smallest doc_id that
    links of at least ``percent`` per cent overlap reach from it."""
    docs = docs.select("doc_id", "text")
    bands = bands_for(percent / 100)
    slots = bands * ROWS
    signed = stored(_signed(docs, bands), "signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("low", "high", "n_shingles")
                     .agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands"),
                          F.first("signature").alias("signature")), "classes")
    buckets = classes.select("rep", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(buckets.join(shared, "band"), "buckets")

    spread = slots * percent / 100 * (1 - percent / 100)
    likely = math.floor(slots * percent / 100 - 5 * math.sqrt(spread))
    def scored(pairs: DataFrame) -> DataFrame:
        return stored(_compared(_beside(pairs, classes, "rep", "signature"), "score", "<u2", _equal_slots), "scores")

    scores = scored(_pairs_with_hubs(members, F.xxhash64("rep"), (F.col("nth") <= FIRST_HUBS) | (F.col("size") <= HUBS + 1)))
    close = scores.where(F.col("score") >= likely)
    ends = scores.select(F.col("a").alias("rep"), "score").union(scores.select("b", "score"))
    apart = ends.groupBy("rep").agg((-F.avg("score")).alias("apart"))
    crowded = stored(members.where(F.col("size") > HUBS + 1).join(apart, "rep"), "crowded")
    wanted = close.select(F.col("a").alias("doc_id")).union(close.select("b")).union(crowded.select("rep")).distinct()
    wanted = broadcast_if_small(stored(wanted, "compared"))
    sets = stored(_sets(docs.join(wanted, "doc_id", "left_semi")).dropDuplicates(["doc_id"]), "shingles")
    links = _confirmed(close, sets, percent)
    groups = linked_groups(links)
    if not crowded.isEmpty():
        across = _pairs_with_hubs(_grouped(crowded, groups), F.col("apart"), F.lit(True), across_groups=True)
        links = links.union(_confirmed(scored(across).where(F.col("score") >= likely), sets, percent))
        groups = linked_groups(links)
        found = _confirmed(pairs_across_groups(_unsettled(_grouped(crowded, groups), sets), percent), sets, percent)
        if not found.isEmpty():
            groups = linked_groups(links.union(found))
    named = (classes.select("low", "high", "n_shingles", "rep")
             .join(groups.select(F.col("node").alias("rep"), "component"), "rep", "left")
             .select("low", "high", "n_shingles", F.coalesce("component", "rep").alias("component")))
    return (signed.select("doc_id", "n_shingles", "low", "high").join(named, ["low", "high", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, all columns as
    they are. Of rows with the same doc_id one stays; rows without a doc_id all stay."""
    named = docs.where("doc_id is not null")
    groups = near_duplicates(named, percent)
    dropped = stored(groups.where("doc_id != component_id").select("doc_id").distinct(), "dropped")
    kept = docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(*docs.columns)
    repeated = stored(named.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    repeated = broadcast_if_small(repeated)
    return (kept.join(repeated, "doc_id", "left_anti")
            .unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns))
