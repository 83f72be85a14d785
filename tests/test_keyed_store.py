"""Stores that grow by batches, with lasting surrogate keys."""

import re

import pytest

from quarry.operators.keyed_store import KeyedStore
from quarry.plans import packets
from tests.oracle import assert_same

UUID = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}")


def test_keys_stay_and_only_new_names_get_one(spark, tmp_path):
    rows = lambda *names: spark.createDataFrame([(n, i) for i, n in enumerate(names)], "owner string, n int")
    store = KeyedStore(spark, str(tmp_path), "owner", "owner_id")
    assert store.rows() is None and store.keys().count() == 0
    assert store.append("first", rows("a", "b", "a", None))
    first = {r.owner: r.owner_id for r in store.keys().collect()}
    assert first.keys() == {"a", "b"} and all(map(UUID.fullmatch, first.values()))
    assert store.append("second", rows("b", "c", "A"))
    keys = {r.owner: r.owner_id for r in store.keys().collect()}
    assert keys.keys() == {"a", "b", "c", "A"} and first.items() <= keys.items() and len(set(keys.values())) == 4
    # A batch that is stored already changes nothing.
    assert not store.append("first", rows("x", "y"))
    names = {v: k for k, v in keys.items()} | {None: None}
    stored = sorted(((names[r.owner_id] or "", r.n) for r in store.rows().collect()))
    assert stored == [("", 3), ("A", 2), ("a", 0), ("a", 2), ("b", 0), ("b", 1), ("c", 1)]
    assert {r.owner: r.owner_id for r in store.keys().collect()} == keys


def test_a_failed_load_leaves_no_trace(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), "owner", "owner_id")
    good = spark.createDataFrame([("a", 1)], "owner string, n int")
    store.append("first", good)
    # The keys of this batch are written before its rows fail.
    bad = spark.createDataFrame([("b", 0)], "owner string, n int").selectExpr("owner", "CAST(assert_true(n > 0) AS int) AS n")
    with pytest.raises(Exception):
        store.append("second", bad)
    assert [r.owner for r in store.keys().collect()] == ["a"] and store.rows().count() == 1
    assert store.append("second", spark.createDataFrame([("b", 2)], "owner string, n int"))
    assert store.keys().count() == store.rows().count() == 2


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_packets_by_month(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = packets.packet_monthly_store(spark, data_dir)
    assert_same(found.drop("source_uuid"), data_dir, packets.PACKET_MONTHLY_STORE_SQL)
    assert found.select("source_uuid").distinct().count() == found.count()


def test_a_month_loads_once(spark, tmp_path):
    lines = [f"2025-0{m}-01 00:00:00,h,1,TCP,,1,2,{s},,,,,,," for m, s in [(3, "a"), (4, "a"), (4, "b"), (5, "")]]
    rows = packets.parse_capture_lines(
        spark.createDataFrame([(i, "h/f", line) for i, line in enumerate(lines)], "line_id long, capture_file string, line string")
    )[0].selectExpr("*", "trunc(datetime, 'month') AS month")
    store = KeyedStore(spark, str(tmp_path), "srcstr", "source_uuid")
    assert packets.load_months(store, rows.where("month < '2025-05-01'")) == ["2025-03-01", "2025-04-01"]
    assert packets.load_months(store, rows) == ["2025-05-01"]
    assert packets.load_months(store, rows) == []
    assert store.rows().count() == 4 and store.keys().count() == 2


def test_no_packets(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/packet_lines.parquet").limit(0).write.parquet(f"{tmp_path}/packet_lines.parquet")
    assert packets.packet_monthly_store(spark, str(tmp_path)).count() == 0
    assert packets.packet_load_repair(spark, str(tmp_path)).count() == 0
