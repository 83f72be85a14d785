"""Property tests: definitions hold for generated inputs, results ignore partitioning."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.histogram import histogram
from quarry.operators.sequence import gaps_in_order, nulls_first
from quarry.plans import visits
from quarry.sources.tables import read_table, with_row_identity

values = st.lists(
    st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)), min_size=1, max_size=40
)


@settings(max_examples=15, deadline=None)
@given(values, st.integers(min_value=1, max_value=12))
def test_histogram_matches_definition(spark, xs, bins):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = {r["bin"]: r["n"] for r in histogram(df, "x", bins).collect()}
    present = [x for x in xs if x is not None]
    if not present:
        assert got == {}
        return
    lo, hi = min(present), max(present)
    want = {b: 0 for b in range(1, bins + 1)}
    for x in present:
        if hi == lo:
            b = 1
        else:
            b = min(math.floor((x - lo) / ((hi - lo) / bins)) + 1, bins)
        want[b] += 1
    assert got == want


def test_debounce_ignores_partitioning(spark, sf01):
    base = visits.debounced_log(spark, sf01)
    log = with_row_identity(read_table(spark, sf01, "visit_log").select("user_id", "visit_time", "medium"))
    shuffled = log.repartition(13, "medium").withColumn("t_us", F.unix_micros("visit_time"))
    again = gaps_in_order(shuffled, [], "t_us", [F.col("user_id"), *nulls_first("medium")], "_row")
    again = again.where(F.col("gap_us").isNull() | (F.col("gap_us") > visits.TEN_SECONDS_US)).select(*base.columns)
    assert base.exceptAll(again).count() == 0 and again.exceptAll(base).count() == 0
