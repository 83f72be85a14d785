import datetime as dt

from pyspark.sql import functions as F

from quarry.operators.calendar import zero_fill_days, zero_fill_minutes
from quarry.operators.histogram import histogram


def test_histogram_constant_and_nulls(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,)], "x double")
    h = {r["bin"]: r["n"] for r in histogram(df, "x", 4).collect()}
    assert h == {1: 2, 2: 0, 3: 0, 4: 0}


def test_histogram_maximum_in_last_bin_and_groups(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 10.0), ("a", 2.5), ("b", 1.0)], "g string, x double")
    rows = {(r["g"], r["bin"]): (r["n"], r["lower"], r["upper"]) for r in histogram(df, "x", 4, ["g"]).collect()}
    assert rows[("a", 1)][0] == 1 and rows[("a", 2)][0] == 1 and rows[("a", 4)][0] == 1
    assert rows[("a", 2)][1:] == (2.5, 5.0)
    assert rows[("b", 1)][0] == 1 and sum(v[0] for k, v in rows.items() if k[0] == "b") == 1


def test_zero_fill_days_own_spans(spark):
    def d(i):
        return dt.date(2025, 1, i)

    counts = spark.createDataFrame([("x", d(1), 2), ("x", d(4), 1), ("y", d(3), 5)], "s string, day date, n long")
    got = sorted((r["s"], r["day"].day, r["n"]) for r in zero_fill_days(counts, ["s"]).collect())
    assert got == [("x", 1, 2), ("x", 2, 0), ("x", 3, 0), ("x", 4, 1), ("y", 3, 5)]


def test_zero_fill_minutes_across_midnight(spark):
    def t(day, h, m):
        return dt.datetime(2025, 1, day, h, m)

    counts = spark.createDataFrame([("x", t(1, 23, 58), 1), ("x", t(2, 0, 1), 3)], "s string, minute timestamp_ntz, n long")
    got = sorted((r["minute"], r["n"]) for r in zero_fill_minutes(counts, ["s"]).collect())
    assert [n for _, n in got] == [1, 0, 0, 3]
    assert got[0][0] == t(1, 23, 58) and got[-1][0] == t(2, 0, 1)
