import re

import pytest

from quarry.plans import lots, packets
from tests.oracle import assert_same, duckdb_result


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lot_size_ratios_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(lots.lot_size_ratios(spark, data_dir), data_dir, lots.LOT_SIZE_RATIOS_SQL)


def test_lot_ratio_example(spark):
    # Made-up orders for the test: minimum lot 1, quantities 1, 9, 10, 80.
    import tempfile

    d = tempfile.mkdtemp(prefix="lots-")
    spark.createDataFrame([(1, float(q)) for q in (1, 9, 10, 80)], "l_partkey long, l_quantity double").write.parquet(f"{d}/lineitem.parquet")
    spark.createDataFrame([(1, "S", 1)], "p_partkey long, p_brand string, p_size int").write.parquet(f"{d}/part.parquet")
    r = lots.lot_size_ratios(spark, d).first()
    assert (r["min_count_ratio"], r["small_count_ratio"]) == (0.25, 0.5)
    assert abs(r["min_qty_ratio"] - 0.01) < 1e-12 and abs(r["small_qty_ratio"] - 0.1) < 1e-12


def test_owner_keys_are_fixed_and_distinct(spark, sf001):
    keys = packets.owner_surrogate_keys(spark, sf001)
    first = {r["owner"]: r["owner_uuid"] for r in keys.collect()}
    second = {r["owner"]: r["owner_uuid"] for r in keys.collect()}
    assert first == second
    assert len(set(first.values())) == len(first)
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pattern.match(u) for u in first.values())
    want = duckdb_result(sf001, "SELECT owner, count(*) AS n FROM ip_blocks WHERE owner IS NOT NULL GROUP BY owner")
    assert dict(zip(want["owner"], want["n"])) == {r["owner"]: r["n_blocks"] for r in keys.collect()}
