import pytest
from pyspark.sql import functions as F

from quarry.plans import packets
from quarry.sources.packets import parse_capture_lines
import tempfile

from tests.oracle import assert_same, assert_same_large, duckdb_result

CASES = [
    (packets.packet_load_repair, packets.PACKET_LOAD_REPAIR_SQL),
    (packets.packet_count_reconcile, packets.PACKET_COUNT_RECONCILE_SQL),
    (packets.packet_top_combos, packets.PACKET_TOP_COMBOS_SQL),
    (packets.packet_top_values, packets.PACKET_TOP_VALUES_SQL),
    (packets.packet_no_geo, packets.PACKET_NO_GEO_SQL),
    (packets.packet_daily_counts, packets.PACKET_DAILY_COUNTS_SQL),
    (packets.packet_daily_by_protocol, packets.PACKET_DAILY_BY_PROTOCOL_SQL),
    (packets.packet_source_bands, packets.PACKET_SOURCE_BANDS_SQL),
    (packets.packet_owner_lookup, packets.PACKET_OWNER_LOOKUP_SQL),
    (packets.host_set_check, packets.HOST_SET_CHECK_SQL),
    (packets.packet_spike_ports, packets.PACKET_SPIKE_PORTS_SQL),
    (packets.packet_port_scan_sources, packets.PACKET_PORT_SCAN_SOURCES_SQL),
    (packets.packet_scan_countries, packets.PACKET_SCAN_COUNTRIES_SQL),
    (packets.packet_source_companions, packets.PACKET_SOURCE_COMPANIONS_SQL),
    (packets.packet_spike_alerts, packets.PACKET_SPIKE_ALERTS_SQL),
    (packets.packet_host_moves, packets.PACKET_HOST_MOVES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_line_slice_matches_sql(spark, sf01):
    n = assert_same(packets.packet_line_slice(spark, sf01), sf01, packets.PACKET_LINE_SLICE_SQL)
    assert n in (0, 5)


def test_line_slice_small_positions(spark, sf001):
    got = packets.packet_line_slice(spark, sf001, 10, 15).toPandas()
    want = duckdb_result(sf001, packets.PACKET_LINE_SLICE_SQL.replace("30825", "10").replace("30830", "15"))
    assert list(got["line_id"]) == list(want.sort_values("position")["line_id"])


def test_repair_and_quarantine(spark):
    # Made-up capture lines for the test, including a split place name,
    # a short line, a bad time, an empty line and a repeated header.
    header = packets.PACKETS_CTE and "datetime,host,src,proto,type,spt,dpt,srcstr,cc,country,locale,localeabbr,postalcode,latitude,longitude"
    good = "2025-03-01 02:15:36,h1,1,TCP,,7499,53,1.2.3.4,RO,Romania,Dinulka,DI,,-40.4,163.0"
    split = "2025-03-01 02:15:37,h1,1,TCP,,7499,53,1.2.3.4,RO,Romania,Vimarra, V.I.,VI,,-30.3,91.5"
    short = "2025-03-01 02:15:38,h1,1,TCP,,7499"
    bad_time = "2025-13-01 02:15:38,h1,1,TCP,,7499,53,1.2.3.4,RO,Romania,X,XX,,1,2"
    rows = [(1, "h1/a", header), (2, "h1/a", good), (3, "h1/a", split), (4, "h1/a", short), (5, "h1/a", bad_time), (6, "h1/a", ""), (7, "h1/a", good)]
    df = spark.createDataFrame(rows, "line_id long, capture_file string, line string")
    pk, q = parse_capture_lines(df)
    got = {r["line_id"]: r for r in pk.collect()}
    assert sorted(got) == [2, 3, 7]
    assert got[3]["locale"] == "Vimarra V.I." and got[3]["localeabbr"] == "VI"
    assert got[2]["postalcode"] is None and got[2]["cc_locale"] == "RO_DI"
    assert got[2]["srcstr_proto"] == "1.2.3.4 TCP"
    quarantined = {r["line_id"]: r["n_fields"] for r in q.collect()}
    assert quarantined == {4: 6, 5: 15}


def test_distinct_sources_within_tolerance(spark, sf01):
    got = packets.packet_distinct_sources_approx(spark, sf01)
    p = packets.packets(spark, sf01).where(F.col("host").isNotNull())
    exact = p.groupBy("host", F.to_date("datetime").alias("day")).agg(F.count_distinct("srcstr").alias("exact"))
    rows = got.join(exact, ["host", "day"]).collect()
    assert rows
    for r in rows:
        if r["exact"] < 20:
            assert abs(r["approx_sources"] - r["exact"]) <= 1
        else:
            assert abs(r["approx_sources"] - r["exact"]) <= 0.05 * r["exact"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_source_trends_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    out = tempfile.mkdtemp(prefix="trends-") + "/out"
    n = assert_same_large(packets.packet_top_source_trends(spark, data_dir), data_dir, packets.PACKET_TOP_SOURCE_TRENDS_SQL, out)
    assert n > 0
