"""Exact similarity join of texts on their word shingles.

Two texts link when the Jaccard similarity of their sets of five-word shingles
reaches a threshold. Each text is indexed by a prefix of its shingles in one
order that all texts share: shingles that few texts hold come first, frequent
ones last. A rare shingle is an index key of its own. Frequent ones are indexed
as combinations of two neighbours in that order, for which the prefix is
extended so far that two similar texts still share a combination:

* A text of n shingles can lack at most ``e = n - ceil(t * n)`` of them in a
  similar text, so among any e + 1 rare shingles one is shared.
* With only r <= e rare shingles, 2 * (e - r) + 2 frequent ones follow, and one
  more if a similar text can hold a further shingle while e are missing from it.
  The differences of both texts can't part all shared neighbours among them, as
  long as the threshold is above two thirds.

Texts that share a key are candidates. At the first key that two texts share, no
rare shingle before it is common to both, which bounds their similarity; what passes
is compared by sketches and then on whole sets. A group that shares a key is never expanded into pairs as such:
its members are first held against the most common text among them, which
merges large groups of near copies, and only pairs of texts that aren't
connected yet are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.llm.components import connected_components
from skyfold.llm.shared import MAP_BITS, bit_map, flagged, slices, stored
from skyfold.llm.words import mix, shingle_sets
from skyfold.session import ship_package

#: Words of a shingle.
SHINGLE_WORDS = 5

#: Least Jaccard similarity of linked texts, in percent.
PERCENT = 80

#: A shingle is frequent when more texts than this hold it.
FREQUENT = 32

#: Least bits of the sketch of a set for each of its shingles. Most pairs that are just not
#: similar enough are ruled out by their sketches, before whole sets are compared.
SKETCH_BITS = 2

#: Shingle counts are kept in 2**32 counters, dealt out over so many shares.
COUNTER_SHARES = 1024


def _counter_rows(batches: Iterator[pa.RecordBatch], size: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Counter numbers of all shingles, packed by share; one that occurs more than ``limit`` times in a slice comes limit + 1 times."""
    width = 32 - COUNTER_SHARES.bit_length() + 1
    for part in slices(batches):
        found = [s for s in shingle_sets(part["text"], size) if len(s)]
        counters, times = np.unique((np.concatenate(found) >> np.uint64(32)).astype(np.uint32), return_counts=True) if found else (np.zeros(0, np.uint32), np.zeros(0, int))
        counters = np.repeat(counters, np.minimum(times, limit + 1))
        shares, starts = np.unique(counters >> np.uint32(width), return_index=True)
        packed = [x.tobytes() for x in np.split(counters & np.uint32((1 << width) - 1), starts[1:])] if len(shares) else []
        yield pa.record_batch({"share": pa.array(shares, pa.int32()), "counters": pa.array(packed, pa.binary())})


def _frequent_counters(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Counters above ``limit``; rows come sorted by share, and one share is counted at a time."""
    width = 32 - COUNTER_SHARES.bit_length() + 1
    share, counts = None, np.zeros(1 << width, np.uint32)

    def done() -> pa.RecordBatch:
        over = np.flatnonzero(counts > limit)
        return pa.record_batch({"counter": pa.array(over + (int(share or 0) << width), pa.int64())})

    for batch in batches:
        for s, packed in zip(batch["share"].to_pylist(), batch["counters"], strict=True):
            if s != share:
                if share is not None:
                    yield done()
                share = s
                counts[:] = 0
            np.add.at(counts, np.frombuffer(packed.as_buffer(), np.uint32), np.uint32(1))
    if share is not None:
        yield done()


def _frequent_shingles(texts: DataFrame, size: int, frequent: int) -> np.ndarray:
    """Bit map of the shingles that more than ``frequent`` texts hold.

    It may flag a few others too. That costs a little time and changes no result,
    since all texts see the same map.
    """
    rows = texts.select("text").mapInArrow(partial(_counter_rows, size=size, limit=frequent), "share int, counters binary")
    over = rows.repartition("share").sortWithinPartitions("share").mapInArrow(partial(_frequent_counters, limit=frequent), "counter long")
    return bit_map(over, F.shiftright("counter", 32 - MAP_BITS))


def index_keys(shingles: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of one text: single rare shingles, then pairs of neighbouring frequent ones."""
    spare, spare_of_next = (n - -(-percent * n // 100) for n in (len(shingles), len(shingles) + 1))
    rare = shingles[~common][: spare + 1]
    if len(rare) > spare:
        return rare
    rest = shingles[common][: spare + spare_of_next - 2 * len(rare) + 2]
    pairs = mix(rest[:-1] * np.uint64(0x9E3779B97F4A7C15) + rest[1:]) if len(rest) > 1 else rest
    return np.concatenate([rare, pairs])


def sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit for each remainder that some shingle has; the number of bits is a power of two."""
    bits = max(64, 1 << (SKETCH_BITS * len(shingles)).bit_length())
    out = np.zeros(bits, bool)
    out[(shingles % np.uint64(bits)).astype(np.int64)] = True
    return np.packbits(out).view(np.int64)


def _arrays(rows: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)], dtype=np.int32), np.concatenate([*rows, np.zeros(0, np.int64)]))


def _profiles(batches: Iterator[pa.RecordBatch], size: int, percent: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        n, n_rare, share, print_a, print_b, sketches, keys = [], [], [], [], [], [], []
        for s in shingle_sets(part["text"], size):
            common = flagged(frequent, s >> np.uint64(64 - MAP_BITS))
            n.append(len(s))
            n_rare.append(len(s) - int(common.sum()))
            share.append(1 - common.mean() if len(s) else 1.0)
            print_a.append(int(np.bitwise_xor.reduce(s).astype(np.int64)) if len(s) else None)
            print_b.append(int(np.add.reduce(mix(s)).astype(np.int64)) if len(s) else None)
            sketches.append(sketch(s))
            keys.append(index_keys(s, common, percent).view(np.int64))
        yield pa.record_batch({
            "doc_id": part["doc_id"], "n_shingles": pa.array(n, pa.int64()), "n_rare": pa.array(n_rare, pa.int32()), "rare_share": pa.array(share, pa.float64()),
            "print_a": pa.array(print_a, pa.int64()), "print_b": pa.array(print_b, pa.int64()),
            "sketch": _arrays(sketches), "keys": _arrays(keys),
        })


PROFILE = "doc_id long, n_shingles long, n_rare int, rare_share double, print_a long, print_b long, sketch array<long>, keys array<long>"


def _wanted_sets(batches: Iterator[pa.RecordBatch], size: int, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = flagged(wanted, np.asarray(batch["doc_id"]) % (1 << MAP_BITS))
        for part in slices(iter([batch.filter(pa.array(own))])):
            sets = list(shingle_sets(part["text"], size))
            yield pa.record_batch({"doc_id": part["doc_id"], "shingles": _arrays([s.view(np.int64) for s in sets])})


def _similar(shared: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (n_a + n_b - shared)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sketches of two sets leave room for a link; never wrong about a real one.

    A bit of one sketch whose place in the other is empty stands for a shingle that
    only the first set holds. Sketches of different lengths are compared by the longer
    one, whose places fall on the shorter one's again and again.
    """
    n_a, n_b, sketch_a, sketch_b = (F.col(f"{of}.{name}") for name in ("n_shingles", "sketch") for of in (a, b))

    def total(bits: Column) -> Column:
        return F.aggregate(bits, F.lit(0), lambda m, n: m + n)

    only_a = total(F.zip_with(sketch_a, sketch_b, lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))))
    large, small = F.when(n_a >= n_b, sketch_a).otherwise(sketch_b), F.when(n_a >= n_b, sketch_b).otherwise(sketch_a)
    only_large = total(F.transform(large, lambda bits, k: F.bit_count(bits.bitwiseAND(F.bitwise_not(F.get(small, k % F.size(small)))))))
    same_length = F.size(sketch_a) == F.size(sketch_b)
    shared = F.when(same_length, F.least(n_a - only_a, n_b)).otherwise(F.least(F.greatest(n_a, n_b) - only_large, F.least(n_a, n_b)))
    return _similar(shared, n_a, n_b, percent)


def _links(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ``pairs`` whose whole shingle sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    wanted = bit_map(ids, F.pmod("doc_id", F.lit(1 << MAP_BITS)))
    sets = stored(texts.mapInArrow(partial(_wanted_sets, size=size, wanted=wanted), "doc_id long, shingles array<long>"), "shingle-sets")
    both = (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
    )
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(_similar(shared, F.size("of_a"), F.size("of_b"), percent)).select("a", "b")


def similar_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, frequent: int = FREQUENT) -> DataFrame:
    """Group texts that links connect; one row (doc_id, n_shingles, component_id) per row of ``docs``.

    Only the columns doc_id and text of ``docs`` are read. Ids are unique. A text
    with fewer than ``size`` words has its whole word sequence as its one shingle.
    A null text, or one without words, has no shingles, links with nothing and is
    a group of its own. Equal texts always link. component_id is the smallest id
    in the group.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    common = _frequent_shingles(texts, size, frequent)
    profiles = stored(texts.mapInArrow(partial(_profiles, size=size, percent=percent, frequent=common), PROFILE), "profiles")

    # Texts with equal sets are one class, named by the smallest id.
    # Their names are stored before the join, which can then split the copies of one text over tasks.
    filled = profiles.where("n_shingles > 0")
    named = stored(filled.groupBy("print_a", "print_b").agg(F.min("doc_id").alias("class"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "repeated-sets")
    copies = stored(filled.select("doc_id", "print_a", "print_b").join(named, ["print_a", "print_b"]).where("doc_id != class").select("doc_id", "class"), "copies")

    # ``before``: rare shingles of the text that come before the key.
    keyed = profiles.select(F.posexplode("keys").alias("place", "key"), "doc_id", "rare_share", "n_rare").withColumn("before", F.least("place", "n_rare"))
    groups = keyed.groupBy("key").agg(F.count("*").alias("members"), F.min_by("doc_id", "rare_share").alias("leader")).where("members > 1")
    own_class = copies.select("doc_id", "class")
    shared = stored(
        keyed.select("key", "doc_id", "before").join(groups.select("key", "leader"), "key")
        .join(own_class, "doc_id", "left").withColumn("id", F.coalesce("class", "doc_id")).select("key", "id", "leader", "before").distinct()
        .join(own_class.select(F.col("doc_id").alias("leader"), F.col("class").alias("lead_class")), "leader", "left")
        .select("key", "id", "before", F.coalesce("lead_class", "leader").alias("leader")),
        "shared-keys",
    )

    # Sizes rule out many pairs before any sketch is moved.
    traits, sizes = profiles.select("doc_id", "n_shingles", "sketch"), profiles.select("doc_id", "n_shingles")
    near = (
        shared.where("id != leader").select("id", "leader").distinct()
        .join(sizes.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n")), "id")
        .join(sizes.select(F.col("doc_id").alias("leader"), F.col("n_shingles").alias("m")), "leader")
        .where(100 * F.least("n", "m") >= percent * F.greatest("n", "m")).select("id", "leader")
        .join(traits.select(F.col("doc_id").alias("id"), F.struct("n_shingles", "sketch").alias("a")), "id")
        .join(traits.select(F.col("doc_id").alias("leader"), F.struct("n_shingles", "sketch").alias("b")), "leader")
        .where(_may_link("a", "b", percent)).select(F.col("id").alias("a"), F.col("leader").alias("b"))
    )
    first = connected_components(_links(texts, stored(near, "leader-pairs"), size, percent))

    # Keys whose members aren't all connected yet. Similar texts share many keys, so of all
    # keys with the same members the first is enough.
    placed = shared.select("key", "id", "before").join(first.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = stored(placed, "placed-keys")
    same_members = (F.count("*").alias("members"), F.bit_xor(F.xxhash64("id")).alias("ids_a"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("ids_b"), F.sum("before").alias("before"))
    apart = (
        placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), *same_members).where("low < high")
        .groupBy("members", "ids_a", "ids_b").agg(F.min_by("key", "before").alias("key")).select("key")
    )
    members = placed.join(apart, "key").join(traits.withColumnRenamed("doc_id", "id"), "id")
    size_a, size_b = F.col("a.n_shingles"), F.col("b.n_shingles")
    left = F.least(size_a - F.col("a.before"), size_b - F.col("b.before"))
    apart_yet = (F.col("a.key") == F.col("b.key")) & (F.col("a.component") < F.col("b.component")) & _similar(left, size_a, size_b, percent)
    rest = (
        members.alias("a").join(members.alias("b"), apart_yet & _may_link("a", "b", percent))
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    )
    links = _links(texts, stored(rest, "open-pairs"), size, percent)

    edges = first.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(links).unionAll(copies.select("doc_id", "class"))
    groups_of = connected_components(edges).withColumnRenamed("node", "doc_id")
    return profiles.select("doc_id", "n_shingles").join(groups_of, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def one_per_group(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Keep the row with the smallest doc_id of each group of similar texts, with all its columns.

    Of fully repeated rows one counts. Rows that share an id, or have none, are
    grouped by their own texts. A missing id counts as the smallest.
    """
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("repeated_id")), "repeated-ids")
    if repeated.isEmpty():
        gone = similar_groups(docs, size, percent).where("doc_id != component_id").select(F.col("doc_id").alias("similar_to_another"))
        return docs.join(gone, docs["doc_id"] == F.col("similar_to_another"), "left_anti")
    again = docs["doc_id"].eqNullSafe(F.col("repeated_id"))
    rows = (
        docs.join(repeated, again, "left_anti").withColumn("row_for_grouping", F.col("doc_id").cast("long"))
        .unionAll(docs.join(repeated, again, "left_semi").distinct().withColumn("row_for_grouping", F.xxhash64(*docs.columns)))
    )
    groups = similar_groups(rows.select(F.col("row_for_grouping").alias("doc_id"), "text"), size, percent).select(F.col("doc_id").alias("row_for_grouping"), "component_id")
    first = groups.join(rows.select("row_for_grouping", "doc_id"), "row_for_grouping").groupBy("component_id").agg(F.min(F.struct("doc_id", "row_for_grouping")).alias("first"))
    return rows.join(first.select("first.row_for_grouping"), "row_for_grouping", "left_semi").select(*docs.columns)
