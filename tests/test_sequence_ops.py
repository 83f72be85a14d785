"""The bucketed sequence operators against plain sequential computations.

Small bucket widths force many buckets, empty buckets between rows, and keys
that span many buckets; one key holds most rows to mimic a hot key.
"""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators.sequence import dense_index, fill_forward, gaps_in_order, nulls_first, previous_row, running_sum


def _frame(seed: int, n: int = 300):
    rng = np.random.default_rng(seed)
    keys = np.where(rng.random(n) < 0.6, 0, rng.integers(1, 6, n))
    order = rng.choice(np.arange(10 * n), size=n, replace=False)
    values = np.where(rng.random(n) < 0.4, None, rng.integers(0, 5, n).astype(object))
    return pd.DataFrame({"k": keys.astype("int64"), "o": order.astype("int64"), "v": values})


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("width", [1, 7, 50, 100_000])
def test_previous_running_fill_dense(spark, seed, width):
    pdf = _frame(seed)
    df = spark.createDataFrame(pdf, "k long, o long, v long")
    got = previous_row(df, ["k"], "o", ["v", "o"], width)
    got = running_sum(got.withColumn("one", F.lit(1)), ["k"], "o", "one", width, "run")
    got = fill_forward(got, ["k"], "o", "v", width, "ff")
    got = dense_index(got, ["k", "o"], "idx").toPandas().sort_values(["k", "o"]).reset_index(drop=True)

    want = pdf.sort_values(["k", "o"]).reset_index(drop=True)
    g = want.groupby("k", sort=False)
    want["prev_o"] = g["o"].shift(1)
    want["prev_v"] = g["v"].shift(1)
    want["run"] = g.cumcount() + 1
    want["ff"] = g["v"].transform(lambda s: s.ffill())
    want["idx"] = np.arange(len(want))

    def same(a, b):
        return all((pd.isna(x) and pd.isna(y)) or x == y for x, y in zip(a, b))

    for c in ["prev_o", "prev_v", "run", "ff", "idx"]:
        assert same(got[c].tolist(), want[c].tolist()), c


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("width", [3, 1_000_000])
def test_gaps_with_ties_and_repeats(spark, seed, width):
    rng = np.random.default_rng(seed)
    n = 200
    # Made-up event rows: few distinct times so ties and exact repeats are common.
    pdf = pd.DataFrame(
        {
            "u": rng.integers(0, 3, n).astype("int64"),
            "t": rng.integers(0, 40, n).astype("int64") * 5,
            "m": np.where(rng.random(n) < 0.3, None, rng.choice(["a", "b"], n)),
            "rid": np.arange(n).astype("int64"),
        }
    )
    df = spark.createDataFrame(pdf, "u long, t long, m string, rid long")
    for keys, ties in [([], ["u", "m"]), (["u"], ["m"])]:
        tie_cols = []
        for c in ties:
            tie_cols += nulls_first(c) if c == "m" else [F.col(c)]
        got = gaps_in_order(df, keys, "t", tie_cols, "rid", width=width).toPandas()
        want = pdf.copy()
        want["m_key"] = want["m"].map(lambda x: (0, "") if x is None else (1, x))
        want = want.sort_values([*keys, "t", *[("m_key" if c == "m" else c) for c in ties], "rid"])
        if keys:
            want["prev"] = want.groupby(keys)["t"].shift(1)
        else:
            want["prev"] = want["t"].shift(1)
        want["gap"] = want["t"] - want["prev"]
        merged = got.merge(want[["rid", "gap"]], on="rid")
        assert len(merged) == n
        for a, b in zip(merged["gap_us"], merged["gap"]):
            assert (pd.isna(a) and pd.isna(b)) or a == b


@pytest.mark.parametrize("hot_rows", [1, 4])
@pytest.mark.parametrize("keys", [[], ["k"]])
def test_hot_buckets_are_split(spark, hot_rows, keys):
    pdf = _frame(9)
    # A burst: many rows inside one bucket of width 1000.
    pdf.loc[:150, "o"] = np.arange(151) * 3 + 5000
    df = spark.createDataFrame(pdf, "k long, o long, v long")
    got = previous_row(df, keys, "o", ["o"], 1000, hot_rows=hot_rows)
    got = running_sum(got.withColumn("one", F.lit(1)), keys, "o", "one", 1000, "run", hot_rows=hot_rows).toPandas()
    want = pdf.sort_values([*keys, "o"]).reset_index(drop=True)
    if keys:
        g = want.groupby(keys, sort=False)
        want["prev_o"], want["run"] = g["o"].shift(1), g.cumcount() + 1
    else:
        want["prev_o"], want["run"] = want["o"].shift(1), np.arange(1, len(want) + 1)
    got = got.sort_values([*keys, "o"]).reset_index(drop=True)
    assert [None if pd.isna(x) else int(x) for x in got["prev_o"]] == [None if pd.isna(x) else int(x) for x in want["prev_o"]]
    assert list(got["run"]) == list(want["run"])


def test_huge_order_values(spark):
    # Order values near the ends of the long range stay in order.
    vals = [-(2**62), -5, 0, 7, 2**62, 2**63 - 10]
    df = spark.createDataFrame([(v,) for v in vals], "o long").withColumn("one", F.lit(1))
    got = running_sum(df, [], "o", "one", 1 << 40, "run", hot_rows=1).orderBy("o").collect()
    assert [r["run"] for r in got] == list(range(1, len(vals) + 1))
