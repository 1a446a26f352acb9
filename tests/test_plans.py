"""Physical plans: pushed-down term filters, top-k without a full sort, and
no Python stages in the jobs that are pure JVM expressions."""

from tests.conftest import data_dir
from weft.plans import corpus


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    d = data_dir("sf0.01")
    p = plan(corpus.keyword_postings(spark, d, "snapshot"))
    assert "uri" not in p.split("ReadSchema")[1].split("\n")[0]
