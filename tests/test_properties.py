"""Properties that hold for any input: sums agree, partitioning does not
change results, and partial summaries merge exactly."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import data_dir
from weft.operators import stats as S
from weft.operators import text as T
from weft.plans import corpus


def test_postings_sum_to_word_counts(spark):
    docs = corpus.current_texts(spark, data_dir("sf0.01"))
    counts = T.word_count(docs)
    summed = T.word_count_from_index(T.inverted_index(docs))
    assert counts.exceptAll(summed).count() == 0 and summed.exceptAll(counts).count() == 0


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_results_do_not_depend_on_partition_count(spark, parts):
    d = data_dir("odd")
    base = sorted(T.word_count(corpus.current_texts(spark, d)).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        docs = corpus.current_texts(spark, d).repartition(parts)
        assert sorted(T.word_count(docs).collect()) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


values = st.lists(
    st.tuples(st.integers(0, 4), st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)),
    min_size=1, max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=values)
def test_merging_any_sharding_gives_the_whole(spark, rows):
    df = spark.createDataFrame([(f"s{k}", v) for k, v in rows], "file string, value double")
    merged = S.merge_partials(S.partial_stats(df)).first()
    xs = [v for _, v in rows]
    n = len(xs)
    mean = sum(xs) / n
    m2 = sum((x - mean) ** 2 for x in xs)
    assert merged["n"] == n
    assert merged["min"] == min(xs) and merged["max"] == max(xs)
    assert math.isclose(merged["m2"], m2, rel_tol=1e-6, abs_tol=1e-3)


def test_maps_and_token_rows_give_the_index(spark):
    from pyspark.sql import functions as F

    from weft.plans import corpus as C

    d = data_dir("odd")
    index = C.build_inverted_index(spark, d).select("term", "doc_id", "tf")
    exploded = C.term_frequencies(spark, d).select(
        "doc_id", F.explode("term_counts").alias("term", "tf")).select("term", "doc_id", "tf")
    counted = C.tokenize_docs(spark, d).groupBy("term", "doc_id").agg(F.count(F.lit(1)).cast("int").alias("tf"))
    for other in (exploded, counted):
        assert index.exceptAll(other).count() == 0 and other.exceptAll(index).count() == 0
    positions = C.tokenize_docs(spark, d).groupBy("doc_id").agg(
        F.min("pos").alias("lo"), F.max("pos").alias("hi"), F.count(F.lit(1)).alias("n"))
    assert positions.where((F.col("lo") != 1) | (F.col("hi") != F.col("n"))).count() == 0
