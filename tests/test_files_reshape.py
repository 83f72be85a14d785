import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.operators.reshape import keyed_update, pivot_wide, set_comparison, transpose, union_distinct, unpivot_long
from quarry.session import fresh_dir
from quarry.sources.files import read_delimited, read_folder, with_file_ordinal, write_delimited


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_semicolon_file_with_inferred_types(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    # Made-up clinical rows for the test, ';'-separated like the source file.
    _write(f"{d}/records.csv", "Glucose;Insulin;Outcome\n148;Zero;1\n85;0;N\n")
    df = read_delimited(spark, f"{d}/records.csv", sep=";")
    assert dict(df.dtypes) == {"Glucose": "int", "Insulin": "string", "Outcome": "string"}
    assert df.count() == 2


def test_typed_read_fails_on_bad_number(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    _write(f"{d}/bars.csv", "Time,Open\n00:00:00,1.5\n00:01:00,oops\n")
    df = read_delimited(spark, f"{d}/bars.csv", schema="Time string, Open double")
    with pytest.raises(Exception):
        df.collect()


def test_folder_scan_with_names_and_ordinals(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    for name in ["station2.csv", "station10.csv", "station1.csv"]:
        _write(f"{d}/{name}", "flavor,amount\nlime,0.5\n")
    _write(f"{d}/notes.txt", "not data\n")
    df = with_file_ordinal(read_folder(spark, d, "station*.csv"))
    got = {r["source"]: r["file_ordinal"] for r in df.collect()}
    assert got == {"station1.csv": 0, "station10.csv": 1, "station2.csv": 2}


def test_csv_round_trip(spark):
    df = spark.createDataFrame([(1, "a", 1.25), (2, None, -3.0)], "id int, s string, x double")
    path = fresh_dir(spark, "csv_round_trip")
    write_delimited(df, path)
    back = read_delimited(spark, path, schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_pivot_transpose_unpivot(spark):
    long = spark.createDataFrame([("EU", "a"), ("EU", "a"), ("US", "b")], "region string, segment string")
    wide = pivot_wide(long, ["region"], "segment", F.count(F.lit(1)), fill=0)
    rows = {r["region"]: (r["a"], r["b"]) for r in wide.collect()}
    assert rows == {"EU": (2, 0), "US": (0, 1)}
    t = transpose(wide, "region", "segment")
    assert {r["segment"]: (r["EU"], r["US"]) for r in t.collect()} == {"a": (2, 0), "b": (0, 1)}
    back = unpivot_long(wide, ["region"], ["a", "b"], "segment", "n").where("n > 0")
    assert sorted((r["region"], r["segment"], r["n"]) for r in back.collect()) == [("EU", "a", 2), ("US", "b", 1)]


def test_keyed_update(spark):
    base = spark.createDataFrame([(1, "x", 1.0), (2, "y", 2.0)], "k int, s string, v double")
    patch = spark.createDataFrame([(2, None, 9.0), (3, "z", 3.0)], "k int, s string, v double")
    got = sorted(tuple(r) for r in keyed_update(base, patch, ["k"]).collect())
    assert got == [(1, "x", 1.0), (2, "y", 9.0)]


def test_union_and_set_comparison(spark):
    a = spark.createDataFrame([(1,), (2,), (2,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    assert sorted(r[0] for r in union_distinct(a, b).collect()) == [1, 2, 3]
    r = set_comparison(a, b).first()
    assert (r["n_a"], r["n_b"], r["only_in_a"], r["only_in_b"], r["equal"]) == (2, 2, 1, 1, False)
