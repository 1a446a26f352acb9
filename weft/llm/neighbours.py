"""Nearest neighbours by inner product, abandoning candidates after a few dimensions.

Inner products become distances: with one more component that brings every
vector to the length of the longest, the nearest vector is the one with the
largest inner product.  A random rotation then spreads each distance evenly over
all dimensions, so the distance over the first few estimates the whole.

Vectors are filed in lists around centroids fitted to a bounded sample; all
vectors are filed.  A query scans the lists nearest to it; how many is measured:
the true neighbours of a few queries, found among all vectors, must lie in them
as often as the wanted recall says.  Within a list, vectors lie in blocks, column by column: after each group of columns a hypothesis test
drops the candidates that are almost surely farther than the neighbours found so
far.  What is left is ranked by the exact inner product of the original vectors.

Each query scans its nearest list first.  The score of the last neighbour found
there goes along to its other lists: it bounds distances from the first column
on, and lists that lie wholly beyond it are not scanned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.llm.sampling import hashed_share
from weft.llm.store import keep
from weft.session import read_table, ship_package

#: Vectors in a block, and queries that scan it together.
BLOCK = 2048
#: Dimensions between two tests.
COLUMNS = 16
#: How sure a test must be, in standard deviations.
CERTAINTY = 2.3


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(column), -1)


def _centroids(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """k-means; empty clusters keep their centre."""
    centres = sample[np.random.default_rng(5).choice(len(sample), count, replace=False)].copy()
    for _ in range(rounds):
        near = _nearest_lists(sample, centres, 1)[:, 0]
        n = np.bincount(near, minlength=count)
        order = np.argsort(near, kind="stable")
        full = np.flatnonzero(n)
        sums = np.add.reduceat(sample[order], (np.cumsum(n) - n)[full], axis=0)
        centres[full] = sums / n[full, None]
    return centres


def _nearest_lists(vectors: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    distance = (centres**2).sum(axis=1) - 2 * vectors @ centres.T
    return np.argsort(distance, axis=1, kind="stable")[:, :count] if count > 1 else distance.argmin(axis=1)[:, None]


class Index:
    """Rotation and centroids, as sent to every task."""

    def __init__(self, sample: np.ndarray, longest: float, lists: int):
        size = sample.shape[1] + 1
        self.longest = longest
        self.rotation = np.linalg.qr(np.random.default_rng(3).standard_normal((size, size)))[0].astype(np.float32)
        placed = self.place(sample)
        self.centres = _centroids(placed, min(lists, len(placed)))

    def place(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors brought to one length and rotated; queries get no length added."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest**2 - (vectors.astype(float) ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]).astype(np.float32) @ self.rotation

    def limits(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The squared distance at which a vector has each placed query's score."""
        return (queries.astype(float) ** 2).sum(axis=1) + self.longest**2 - 2 * scores


def _file(index: Index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                placed = index.place(_matrix(batch["embedding"]))
                lists = _nearest_lists(placed, index.centres, 1)[:, 0]
                away = np.sqrt(((placed - index.centres[lists]) ** 2).sum(axis=1)).astype(float)
                columns = [pa.array(lists.astype(np.int32)), batch["vec_id"], batch["embedding"], pa.array(away)]
                yield pa.record_batch(columns, names=["list", "vec_id", "embedding", "away"])

    return run


def _probe(index: Index, sizes: np.ndarray, radii: np.ndarray, probes: int, k: int, first: bool):
    """Each query with the lists it scans: the nearest ``probes``, and more until they hold k others.

    Either only the nearest list, or all but that, less those too far away to hold
    anything better than ``known``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors, known = index.place(_matrix(batch["embedding"]), query=True), batch["known"].to_numpy()
            near = _nearest_lists(vectors, index.centres, len(sizes)).reshape(len(batch), -1)
            before = np.cumsum(sizes[near], axis=1) - sizes[near]
            place = np.arange(near.shape[1])
            wanted = place < 1 if first else (place > 0) & ((place < probes) | (before <= k))
            if not first:
                centre = np.sqrt(np.maximum(_distances(vectors, index.centres), 0))
                reach = np.sqrt(np.maximum(index.limits(vectors, known), 0))[:, None] * (1 + 1e-4) + 1e-4
                wanted = wanted & np.take_along_axis(centre - radii <= reach, near, axis=1)
            query, place = np.nonzero(np.broadcast_to(wanted, near.shape))
            pick = pa.array(query)
            columns = [batch[c].take(pick) for c in ("vec_id", "embedding", "known")]
            yield pa.record_batch([pa.array(near[query, place].astype(np.int32)), *columns], names=["list", "vec_id", "embedding", "known"])

    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by list and block become one row per block (or a few, at the edges of batches)."""
    for batch in batches:
        lists, blocks = batch["list"].to_numpy(), batch["block"].to_numpy()
        cuts = np.flatnonzero(np.diff(lists, prepend=-1).astype(bool) | np.diff(blocks, prepend=-1).astype(bool))
        for a, b in zip(cuts, [*cuts[1:], len(batch)], strict=True):
            rows = batch.slice(a, b - a)
            values = rows["vec_id"].to_numpy(), _matrix(rows["embedding"]), rows["known"].to_numpy()
            yield pa.record_batch(
                [pa.array([lists[a]], pa.int32()), *(pa.array([v.tobytes()], pa.binary()) for v in values)],
                names=["list", "ids", "vectors", "known"],
            )


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two matrices."""
    return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T


def _slack(seen: int, size: int) -> float:
    """How far the distance estimated from ``seen`` of ``size`` dimensions may lie above the true one.

    After a random rotation the share of a squared distance in those dimensions has a
    beta distribution; this is CERTAINTY standard deviations above its mean.
    """
    return 1 + CERTAINTY * np.sqrt(2 * (size - seen) / (seen * (size + 2)))


def scan(queries: np.ndarray, vectors: np.ndarray, k: int, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector (by position) that may be among the query's k nearest.

    ``limits`` are squared distances beyond which nothing is wanted (infinite if unknown).
    Columns are added for all pairs at once while most pairs are left, then for each that is.
    """
    size, pairs, partial = vectors.shape[1], None, 0
    for at in range(0, size, COLUMNS):
        seen = min(at + COLUMNS, size)
        q, v = queries[:, at:seen], np.ascontiguousarray(vectors[:, at:seen])
        partial = partial + (_distances(q, v) if pairs is None else ((q[pairs[0]] - v[pairs[1]]) ** 2).sum(axis=1))
        if not at and len(vectors) > k:  # the distances of the k that look nearest bound those of the k nearest
            best = np.argpartition(partial, k - 1, axis=1)[:, :k]
            limits = np.minimum(limits, ((vectors[best] - queries[:, None]) ** 2).sum(axis=2).max(axis=1))
        bounds = (limits * (seen / size * _slack(seen, size)) * (1 + 1e-4) + 1e-4).astype(np.float32)
        stay = partial <= (bounds[:, None] if pairs is None else bounds[pairs[0]])
        if pairs is not None:
            pairs, partial = (pairs[0][stay], pairs[1][stay]), partial[stay]
        elif seen == size or stay.mean() < 1 / 16:
            pairs, partial = np.nonzero(stay), partial[stay]
    return pairs


def _search(index: Index, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, queries = (np.frombuffer(batch[c][row].as_buffer(), np.int64) for c in ("ids", "query_ids"))
                vectors, asked = (
                    np.frombuffer(batch[c][row].as_buffer(), np.float32).reshape(len(i), -1)
                    for c, i in (("vectors", ids), ("query_vectors", queries))
                )
                placed = index.place(asked, query=True)
                limits = index.limits(placed, np.frombuffer(batch["known"][row].as_buffer(), float))
                query, near = scan(placed, index.place(vectors), k + 1, limits)
                other = ids[near] != queries[query]
                query, near = query[other], near[other]
                scores = np.einsum("ij,ij->i", vectors[near].astype(float), asked[query].astype(float))
                order = np.lexsort((ids[near], -scores, query))
                rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
                best = order[rank < k]
                yield pa.record_batch([pa.array(x[best]) for x in (queries[query], ids[near], scores)], names=["query_id", "vec_id", "score"])

    return run


def _true_lists(queries: np.ndarray, query_ids: np.ndarray, k: int):
    """The lists of each query's k nearest vectors of a batch, with their scores."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch["vec_id"].to_numpy(), batch["list"].to_numpy()
            scores = queries @ _matrix(batch["embedding"]).T
            scores[query_ids[:, None] == ids] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            query = np.repeat(np.arange(len(queries), dtype=np.int32), best.shape[1])
            found = np.take_along_axis(scores, best, axis=1).ravel().astype(float)
            yield pa.record_batch([pa.array(query), pa.array(found), pa.array(lists[best.ravel()])], names=["query", "score", "list"])

    return run


def probes_for(index: Index, filed: DataFrame, queries: DataFrame, k: int, recall: float, tested: int = 200) -> int:
    """How many lists a query must scan, measured on about ``tested`` queries against all vectors."""
    n = max(1, queries.count())
    few = queries.where(hashed_share("probes", "vec_id", tested / n)).toPandas()
    if few.empty:
        return len(index.centres)
    asked = np.stack(list(few["embedding"])).astype(np.float32)
    found = filed.mapInArrow(_true_lists(asked, few["vec_id"].to_numpy(), k), "query int, score double, list int")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "list"))
    true = found.withColumn("rank", rank).where(F.col("rank") <= k).toPandas()
    order = _nearest_lists(index.place(asked, query=True), index.centres, len(index.centres)).reshape(len(few), -1)
    place = np.argsort(order, axis=1)[true["query"], true["list"]]
    return int(np.quantile(place, recall, method="higher")) + 1 if len(place) else 1


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Packs each list's rows into blocks of about ``size``, so that a list of any length is spread out."""
    counts = rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    spread = rows.join(counts, "list").select("list", block.alias("block"), "vec_id", "embedding", "known")
    return spread.repartition("list", "block").sortWithinPartitions("list", "block").mapInArrow(_pack, "list int, ids binary, vectors binary, known binary")


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors (vec_id, embedding) without null or non-finite components, not zero, of the commonest length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    length = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (length["n"] if length else 0)).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97, sample: int = 20_000
) -> DataFrame:
    """The k rows of ``vectors`` with the largest inner product with each query, other than the query's own id.

    Both tables have vec_id and embedding; the result has query_id, rank (from 1),
    vec_id and score, ties by vec_id.  Vectors that ``usable`` drops take no part.
    The lists are fitted to about ``sample`` vectors and scanned for ``recall``.  An empty table gives none.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = keep(spark, usable(vectors), "vectors")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    n, longest = vectors.agg(F.count(F.lit(1)), F.max(length)).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    chosen = vectors.where(hashed_share("lists", "vec_id", sample / n)).select("embedding").toPandas()["embedding"]
    if chosen.empty:
        chosen = vectors.limit(1).toPandas()["embedding"]
    index = Index(np.stack(list(chosen)).astype(np.float32), longest, lists=int(min(4096, max(1, n**0.5))))
    filed = keep(spark, vectors.mapInArrow(_file(index), "list int, vec_id long, embedding array<float>, away double"), "vector_lists")
    sizes, radii = np.zeros(len(index.centres), np.int64), np.zeros(len(index.centres))
    for number, count, away in filed.groupBy("list").agg(F.count(F.lit(1)), F.max("away")).collect():
        sizes[number], radii[number] = count, away
    queries = keep(spark, usable(queries).dropDuplicates(["vec_id"]), "queries")
    probes = probes_for(index, filed, queries, k, recall)
    blocks = keep(spark, _blocks(filed.withColumn("known", F.lit(0.0)), BLOCK).drop("known"), "vector_blocks")

    def search(asked: DataFrame, first: bool) -> DataFrame:
        lists = asked.mapInArrow(_probe(index, sizes, radii, probes, k, first), "list int, vec_id long, embedding array<float>, known double")
        packed = _blocks(lists, 256).toDF("list", "query_ids", "query_vectors", "known")
        found = blocks.join(packed, "list").mapInArrow(_search(index, k), "query_id long, vec_id long, score double")
        return _best(found, k)

    nothing = F.lit(float("-inf"))
    nearest = keep(spark, search(queries.withColumn("known", nothing), first=True), "nearest_lists")
    last = nearest.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("known"))
    bounded = queries.join(last, "vec_id", "left").withColumn("known", F.coalesce("known", nothing))
    return _best(nearest.drop("rank").unionByName(search(bounded, first=False).drop("rank")), k).select("query_id", "rank", "vec_id", "score")


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of every twentieth embedding among all embeddings."""
    table = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(table, table.where("vec_id % 20 = 0"))
