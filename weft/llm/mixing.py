"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a share of the mix by its weight, at most ``max_epochs`` times
its own size; what a small source cannot fill goes to the others by weight.  A
source whose target exceeds its size is taken whole as often as it fits
(complete epochs); the rest of the target is filled by Efraimidis-Spirakis
sampling: each document draws the exponential key ``-ln(u) / quality`` and the
smallest keys are taken until their sizes reach the rest.

The draw ``u`` is a hash of the document itself, so reruns agree and no order or
random state has to be kept.  Which documents are taken follows from one
threshold key per source.  It is found without sorting a source in one task:
sizes are summed by key range first, and only the range in which the target is
reached is ordered.  Documents are then read once more and compared with their
source's threshold; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.llm.store import keep
from weft.session import read_table

WORD = r"[^\x20\x09-\x0D]+"

#: Key ranges of a source; the largest one sorted in one task holds about 1/RANGES of it.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """Quality weight of a document, 0.25 to 1: the share of its characters that are not symbols or digits."""
    odd = F.length(text) - F.length(F.translate(text, "0123456789#$%&*|<>{}[]\\/=+_^~@", ""))
    share = 1 - 4 * odd / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.25), share), F.lit(0.25))


def default_weights(sources: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, repeating, for sources in code-point order with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    return sources.withColumn("weight", F.when(place == 1, 3.0).when(place == 2, 1.0).otherwise(2.0))


def source_targets(sizes: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size, weight).

    The targets are ``min(max_epochs * source_size, level * weight)`` at the one
    level at which they add up to ``share`` of all sizes.  With sources in
    ascending order of size by weight, the level is the largest of "what is
    left, by the weight that is left".  One row per source is all that meets
    in one task here.
    """
    cap = F.col("source_size") * max_epochs
    everything = Window.partitionBy()
    order = Window.orderBy(cap / F.col("weight"), F.col("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    return (
        sizes.withColumn("_level", left / F.sum("weight").over(rest))
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least(cap, F.col("_level") * F.col("weight")).cast("double"))
        .drop("_level")
    )


def _draws(docs: DataFrame, seed: int, quality: Column | None) -> dict[str, Column]:
    text = docs["text"]
    draw = F.xxhash64(docs["doc_id"], text, F.lit(seed))
    uniform = (F.shiftrightunsigned(draw, 11) + F.lit(0.5)) / float(1 << 53)
    weight = letter_share(text) if quality is None else quality
    return {"_key": -F.log(uniform) / weight, "_draw": draw}


def mixed(
    spark: SparkSession,
    docs: DataFrame,
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 7,
    weights=default_weights,
    quality: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Per document (doc_id, source, size, copies) and per source (source, source_size, target, ...).

    ``copies`` is how often the mix takes the document: 0 up to ``ceil(max_epochs)``.
    A source's taken words differ from its target by half of one document at most.
    Null texts have size 0; a null source is a source of its own; equal rows draw
    the same key and are taken together.  An empty table gives empty tables.
    """
    narrow = keep(
        spark,
        docs.select(
            docs["doc_id"], docs["source"], word_count(docs["text"]).alias("size"),
            *(c.alias(n) for n, c in _draws(docs, seed, quality).items()),
        ),
        "mixing_sizes",
    )
    sources = mix_table(spark, narrow, share, max_epochs, weights)
    return _copies(narrow, sources), sources


def mix_table(spark: SparkSession, narrow: DataFrame, share: float, max_epochs: float, weights) -> DataFrame:
    """One row per source: size, target, whole epochs and the largest key taken after them."""
    by_range = F.floor((1 - F.exp(-F.col("_key"))) * RANGES).cast("int")
    narrow = narrow.withColumn("_range", by_range)
    ranges = keep(spark, narrow.groupBy("source", "_range").agg(F.sum("size").alias("size")), "mixing_ranges")
    sizes = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(weights(sizes), share, max_epochs).withColumn("epochs", whole.cast("int"))
    targets = keep(
        spark, targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mixing_targets"
    )
    upto = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    reached = (
        ranges.withColumn("before", F.coalesce(F.sum("size").over(upto), F.lit(0)))
        .join(targets.select(F.col("source").alias("_s"), "rest"), F.col("source").eqNullSafe(F.col("_s")))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest")))
        .select(F.col("source").alias("_s"), F.col("_range").alias("_r"), "before", "rest")
    )
    edge = narrow.join(reached, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
    running = Window.partitionBy("source").orderBy("_key", "_draw")  # equal rows are summed together
    last = (
        edge.groupBy("source", "_key", "_draw", "before", "rest")
        .agg(F.sum("size").alias("size"))
        .withColumn("upto", F.col("before") + F.sum("size").over(running))
        # a document is taken if the sum is then nearer to the target than without it
        .where(F.col("upto") - F.col("rest") <= F.col("rest") - (F.col("upto") - F.col("size")))
        .groupBy(F.col("source").alias("_s"))
        .agg(F.max(F.struct("_key", "_draw")).alias("last"))
    )
    first = reached.select(F.col("_s").alias("_t"), (F.col("_r") / RANGES).alias("_from"))
    return keep(
        spark,
        targets.join(last, F.col("source").eqNullSafe(F.col("_s")), "left")
        .join(first, F.col("source").eqNullSafe(F.col("_t")), "left")
        .select("source", "source_size", "target", "epochs", "rest", "last", "_from"),
        "mixing_sources",
    )


def _copies(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds source_size, target and copies; joins by source, which Spark broadcasts if its stored size allows."""
    table = sources.withColumnRenamed("source", "_s")
    key = F.struct("_key", "_draw")
    # no document of the reached range taken: everything before that range still is
    below = F.floor((1 - F.exp(-F.col("_key"))) * RANGES) < F.round(F.col("_from") * RANGES)
    extra = F.when(F.col("last").isNotNull(), key <= F.col("last")).otherwise(F.coalesce(below, F.lit(False)))
    return (
        docs.join(table, docs["source"].eqNullSafe(table["_s"]))
        .withColumn("copies", F.col("epochs") + extra.cast("int"))
        .drop("_s", "epochs", "rest", "last", "_from", "_key", "_draw")
    )


def mix_documents(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, with their own columns."""
    seed, quality = options.get("seed", 7), options.get("quality")
    _, sources = mixed(spark, docs, **options)
    row = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_row"))
    inner = row.select("_row", *(F.col("_row")[c].alias(c) for c in ("doc_id", "text", "source")))
    keyed = inner.select("_row", "source", *(c.alias(n) for n, c in _draws(inner, seed, quality).items()))
    taken = _copies(keyed, sources).where("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents at 150% of their words: how many words of each document it takes."""
    taken, _ = mixed(spark, read_table(spark, tables_dir, "documents"))
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
