"""Near-duplicate documents by an exact Jaccard join of their word 5-grams.

A document is the set of its distinct shingles, stored as 64-bit hashes.  Two
sets whose similarity reaches the threshold must share an element of their
prefixes: the first ``n - ceil(threshold * n) + 1`` shingles in one order common
to all documents.  The order here is by rising number of documents that have the
shingle, so passages shared by unrelated documents come last and start no
comparison.

* Documents with equal sets are one set from the start.
* The shingles with the lowest hashes (LOW of all, always enough for a prefix) are
  dealt out by hash; those that only one set has are dropped where they meet.
  Sets whose prefix holds nothing but such shingles have no partner.  The few that
  remain deal out all their shingles in the same way, for their final prefixes.
* Sets with identical prefixes and size form one group.  Groups are compared
  first with one other group for each shared shingle: the one with fewest
  shingles of its own, which is the original that edited copies come from.  That
  links families of copies in a number of comparisons that grows with their
  size, not its square.
* Every other pair of groups that share a prefix shingle is then expanded into
  its members, but only between sets that are not connected yet, and only if the
  shingles before the common one in either prefix leave room for the similarity:
  they all count as differences.
* Every pair is verified on the full sets.

No link between different components is lost: each pair of sets that could reach
the threshold is either connected already or compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.arrays import CHUNK_BYTES, hash_spans, mix, slices, utf8, windows, word_spans
from weft.llm.components import connected_components
from weft.llm.store import keep, key_filter, may_hold
from weft.session import read_table, ship_package

SHINGLE_WORDS = 5
THRESHOLD = Fraction(3, 4)
#: Share of all shingles, lowest hashes first, whose document counts set the order.
LOW = Fraction(5, 16)
#: Shingles compared at a time in one task.
BUCKET = 1 << 19
#: Shingles held by a task before it passes them on.
HELD = 1 << 18
#: Shingles in so many sets or more all rank last in the common order.
OFTEN = 127


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text of fewer words is one shingle; one without words has none.
    """
    data, offsets = utf8(texts)
    for a, b in slices(offsets, CHUNK_BYTES):
        part, cuts = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        starts, ends, first = word_spans(part, cuts)
        hashes = hash_spans(part, starts, ends)
        runs = windows(hashes, words)
        for k in range(b - a):
            i, j = first[k], first[k + 1]
            if j - i >= words:
                yield np.unique(runs[i : j - words + 1])
            else:
                yield mix(windows(hashes[i:j], j - i) + np.uint64(j - i)) if j > i else np.zeros(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a set: equal for equal sets."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def prefix_length(n: int, threshold: Fraction) -> int:
    return n - -(-threshold.numerator * n // threshold.denominator) + 1


def dealt_length(shingles: np.ndarray, threshold: Fraction) -> int:
    """How many of the lowest hashes are dealt out: all in the low region, and a prefix at least."""
    low = int(np.searchsorted(shingles, np.uint64((1 << 64) * LOW.numerator // LOW.denominator)))
    return max(low, prefix_length(len(shingles), threshold))


def _describe(words: int, threshold: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), set_id(s), dealt_length(s, threshold)) if len(s) else (0, None, 0) for s in shingle_sets(batch["text"], words)]
            n, ids, dealt = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(ids, pa.int64()), pa.array(dealt, pa.int64())],
                names=["doc_id", "n_shingles", "set_id", "dealt"],
            )

    return run


def _packed(sets: dict[int, np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    """Shingles of several sets, packed per bucket with the sets they belong to."""
    if not sets:
        return
    every = np.concatenate(list(sets.values()))
    owner = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(x) for x in sets.values()])
    bucket = (every % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(cuts))
    pick = [order[cuts[k] : cuts[k + 1]] for k in full]
    columns = [pa.array([x[p].tobytes() for p in pick], pa.binary()) for x in (every, owner)]
    yield pa.record_batch([pa.array(full), *columns], names=["bucket", "shingles", "sets"])


def _different_sets(texts: pa.Array, words: int, part=lambda s: s, wanted=lambda own: True) -> Iterator[dict[int, np.ndarray]]:
    """``part`` of each different set that is ``wanted`` by its id, a few at a time."""
    seen, held, size = set(), {}, 0
    for shingles in shingle_sets(texts, words):
        if len(shingles) and (own := set_id(shingles)) not in seen:
            seen.add(own)
            if wanted(own):
                held[own] = part(shingles).copy()
                size += len(held[own])
        if size > HELD:
            yield held
            held, size = {}, 0
    yield held


def _deal_low(words: int, threshold: Fraction, buckets: int):
    """The low shingles of each different set in a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sets in _different_sets(batch["text"], words, lambda s: s[: dealt_length(s, threshold)]):
                yield from _packed(sets, buckets)

    return run


def _deal_all(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.cumsum([0, *pc.binary_length(batch["shingles"]).to_pylist()])
            for a, b in slices(offsets, 8 * HELD):
                rows = batch.slice(a, b - a)
                sets = {i: np.frombuffer(s.as_buffer(), np.uint64) for i, s in zip(rows["id"].to_pylist(), rows["shingles"], strict=True)}
                yield from _packed(sets, buckets)

    return run


class _Shared:
    """Passes on the shingles of one bucket that more than one set has, by their place in the common order.

    A place is a long: the number of sets, then the shingle's upper 56 bits.
    Memory holds each different shingle once at most, however many sets share it:
    what is passed on before the end of a bucket ranks with the most frequent.
    """

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size, self.limit = 0, 4 * BUCKET
        self.known = np.zeros(0, np.uint64)

    def add(self, shingles: np.ndarray, sets: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.parts.append((shingles, sets))
        self.size += len(shingles)
        if self.size > self.limit:
            yield from self.sift(last=False)

    def sift(self, last: bool = True) -> Iterator[pa.RecordBatch]:
        if not self.size:
            return
        shingles, sets = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        order = np.lexsort((sets, shingles))
        shingles, sets = shingles[order], sets[order]
        new = np.ones(len(shingles), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (sets[1:] != sets[:-1])
        shingles, sets = shingles[new], sets[new]
        starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
        n = np.diff(np.append(starts, len(shingles)))
        n, known = np.repeat(n, n), np.isin(shingles, self.known)
        shared = (n > 1) | known
        rank = np.where(known, OFTEN, np.minimum(n, OFTEN)) if last else np.full(len(n), OFTEN)
        place = (rank.astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8))
        yield pa.record_batch([pa.array(place[shared].view(np.int64)), pa.array(sets[shared])], names=["shingle", "set_id"])
        self.known = np.union1d(self.known, shingles[shared])
        self.parts = [(shingles[~shared], sets[~shared])]
        self.size = int((~shared).sum())
        self.limit = max(self.limit, 2 * self.size)


def _shared_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by bucket and sets, so that a repeated task ranks all shingles as before."""
    now, held = None, _Shared()
    for batch in batches:
        for k, bucket in enumerate(batch["bucket"].to_pylist()):
            if bucket != now:
                yield from held.sift()
                now, held = bucket, _Shared()
            shingles, sets = (np.frombuffer(batch[c][k].as_buffer(), t) for c, t in (("shingles", np.uint64), ("sets", np.int64)))
            yield from held.add(shingles, sets)
    yield from held.sift()


def _full_sets(words: int, bitmap: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sets in _different_sets(batch["text"], words, wanted=lambda own: may_hold(bitmap, np.array([own]))[0]):
                shingles = pa.array([s.tobytes() for s in sets.values()], pa.binary())
                yield pa.record_batch([pa.array(sets, pa.int64()), shingles], names=["id", "shingles"])

    return run


def _among(bitmap: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(bitmap, batch["id"].to_numpy())))

    return run


def _similar(threshold: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for k in range(len(batch)):
                a, b = (np.frombuffer(batch[c][k].as_buffer(), np.uint64) for c in ("left", "right"))
                both = len(np.intersect1d(a, b, assume_unique=True))
                good.append(both * threshold.denominator >= threshold.numerator * (len(a) + len(b) - both))
            yield batch.select(["u", "v"]).filter(pa.array(good, pa.bool_()))

    return run


def _verified(pairs: DataFrame, full: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs (u, v) of sets whose similarity reaches the threshold."""
    left = full.select(F.col("id").alias("u"), F.col("shingles").alias("left"))
    right = full.select(F.col("id").alias("v"), F.col("shingles").alias("right"))
    return pairs.join(left, "u").join(right, "v").mapInArrow(_similar(threshold), "u long, v long")


def _may_reach(threshold: Fraction, a: str, b: str) -> F.Column:
    """Whether two sets can reach the threshold, given their sizes and how many shingles (``own``) each has that the other lacks."""
    t, one = threshold.numerator, threshold.denominator
    common = F.least(F.col(f"{a}.size") - F.col(f"{a}.own"), F.col(f"{b}.size") - F.col(f"{b}.own"))
    return common * (one + t) >= (F.col(f"{a}.size") + F.col(f"{b}.size")) * t


def _pair(a: str, b: str) -> list[F.Column]:
    return [F.least(a, b).alias("u"), F.greatest(a, b).alias("v")]


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD
) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id linked to it, directly or not) of every row.

    Words are runs of anything but ASCII white space, with A-Z lowered.  Rows
    without words link with nothing; null ids never name a component; repeated
    rows are copies of each other and all come back; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = rows.mapInArrow(_describe(words, threshold), "doc_id long, n_shingles long, set_id long, dealt long")
    members = keep(spark, described, "shingle_sets")
    links = _links(spark, rows, members, words, threshold)
    sets = members.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    sets = sets.join(links.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = F.coalesce("component", "set_id")
    smallest = sets.groupBy(named.alias("component")).agg(F.min("first").alias("component_id"))
    names = sets.select("set_id", named.alias("component")).join(smallest, "component").select("set_id", "component_id")
    return members.join(names, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _prefixes(source: DataFrame, deal, sizes: DataFrame, threshold: Fraction) -> DataFrame:
    """The prefix of each set: set_id, size, prefix, group, own.

    ``deal(buckets)`` packs the shingles of ``source``; ``sizes`` says how many of
    each set's are dealt.  A prefix keeps the shingles that others have too,
    rarest first; the set's own ones (``own`` of them) come before and take their
    places.  Sets without such a shingle are left out.
    """
    buckets = max(16, -(-(sizes.agg(F.sum("dealt")).first()[0] or 0) // BUCKET))
    packed = source.mapInArrow(deal(buckets), "bucket long, shingles binary, sets binary").repartition(buckets, "bucket")
    shared = packed.sortWithinPartitions("bucket", "sets").mapInArrow(_shared_shingles, "shingle long, set_id long")
    room = F.expr(f"size - CEIL({threshold.numerator} * size / {threshold.denominator}) + 1 - own").cast("int")
    prefixes = (
        shared.groupBy("set_id")
        .agg(F.sort_array(F.collect_set("shingle")).alias("common"))
        .join(sizes, "set_id")
        .withColumn("own", F.col("dealt") - F.size("common"))
        .withColumn("prefix", F.slice("common", F.lit(1), F.greatest(room, F.lit(0))))
        .where(F.size("prefix") > 0)
        .select("set_id", "size", "prefix", F.xxhash64("size", "prefix").alias("group"), "own")
    )
    return keep(source.sparkSession, prefixes, "shingle_prefixes")


def _parts(prefixes: DataFrame, edges: DataFrame) -> DataFrame:
    """Prefixes with ``part``, the component that the links so far put a set in."""
    found = connected_components(edges).withColumnRenamed("node", "set_id")
    named = prefixes.join(found, "set_id", "left").withColumn("part", F.coalesce("component", "set_id"))
    return keep(prefixes.sparkSession, named.drop("component"), "connected_prefixes")


def _links(spark: SparkSession, rows: DataFrame, members: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """(node, component) of every set that is similar to another."""
    texts = rows.select("text")
    sizes = members.where("set_id IS NOT NULL").select("set_id", F.col("n_shingles").alias("size"), "dealt").distinct()
    open_sets = _prefixes(texts, lambda n: _deal_low(words, threshold, n), sizes, threshold).select("set_id", "size")
    full = texts.mapInArrow(_full_sets(words, key_filter(open_sets, "set_id")), "id long, shingles binary")
    full = keep(spark, full.join(open_sets, F.col("id") == F.col("set_id"), "left_semi").dropDuplicates(["id"]), "full_sets")
    prefixes = _prefixes(full, _deal_all, open_sets.withColumn("dealt", F.col("size")), threshold)

    # groups through one central group of each shingle, and each group's members through one of them
    centre = F.struct("own", "size", F.col("set_id").alias("head"))
    groups = prefixes.groupBy("group").agg(F.min(centre).alias("centre"), F.first("prefix").alias("prefix"))
    entries = groups.select("centre", F.explode("prefix").alias("shingle"))
    hubs = entries.groupBy("shingle").agg(F.min("centre").alias("hub"))
    near = entries.join(hubs, "shingle").where(_may_reach(threshold, "centre", "hub"))
    inside = prefixes.join(groups.select("group", "centre"), "group").select(*_pair("set_id", "centre.head"))
    first = inside.union(near.select(*_pair("centre.head", "hub.head"))).where("u != v").distinct()
    first = keep(spark, first, "first_pairs")
    edges = keep(spark, _verified(first, full, threshold), "first_links")
    # what is left: pairs of groups with a common prefix shingle, between sets not yet connected
    parts = _parts(prefixes, edges)
    # at their first common shingle, two sets share nothing that stands before it in either prefix
    entries = parts.select("part", "group", "size", "own", F.posexplode("prefix").alias("place", "shingle"))
    entries = entries.withColumn("own", F.col("own") + F.col("place")).drop("place").distinct()
    open_ones = entries.groupBy("shingle").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a != b")
    entries = keep(spark, entries.join(open_ones.select("shingle"), "shingle"), "open_shingles")
    weight = entries.groupBy("shingle", "part").agg(F.count(F.lit(1)).alias("n"))
    main = weight.groupBy("shingle").agg(F.max(F.struct("n", "part"))["part"].alias("main"))
    # of two sets in different parts, one at least is outside the shingle's largest part
    outside = entries.join(main, "shingle").where("part != main").drop("main")
    a, b = outside.alias("a"), entries.alias("b")
    across = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.part") != F.col("b.part")) & _may_reach(threshold, "a", "b")).select(
        *(F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "ab" for c in ("group", "part"))
    )
    inner = parts.select("group", "part", "set_id")
    expanded = across.distinct()
    for s in "ab":
        expanded = expanded.join(inner.toDF(f"group_{s}", f"part_{s}", f"set_{s}"), [f"group_{s}", f"part_{s}"])
    pairs = expanded.select(*_pair("set_a", "set_b")).distinct().join(first, ["u", "v"], "left_anti")
    pairs = keep(spark, pairs, "more_pairs")
    asked = key_filter(pairs.select(F.explode(F.array("u", "v")).alias("id")), "id")
    full = full.mapInArrow(_among(asked), "id long, shingles binary")
    more = keep(spark, _verified(pairs, full, threshold), "more_links")
    return keep(spark, connected_components(edges.union(more)), "near_duplicate_components")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with one of each near-duplicate component, the one with the smallest doc_id.

    Documents without words all stay, and so do repeated rows of the one that is kept.
    """
    found = near_duplicates(docs)
    copies = keep(spark, found.where("doc_id != component_id").select("doc_id").distinct(), "near_copies")
    row = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_row"), docs["doc_id"].alias("_id"))
    return row.join(copies, F.col("_id").eqNullSafe(copies["doc_id"]), "left_anti").select("_row.*")
