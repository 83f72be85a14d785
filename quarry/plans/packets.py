"""Honeypot traffic analytics over raw capture lines.

Every job starts from ``packet_lines`` (raw text of the capture files),
repairs it with :func:`quarry.sources.packets.parse_capture_lines`, and
answers one question: frequency tables, daily and per-minute trends, spikes,
address ownership and consistency checks.  The parsed table is a narrow
projection, so Catalyst prunes every column a job does not use right down to
the scan of the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.functions.ipv4 import cidr_address, cidr_length, ipv4_to_long, prefix_of
from quarry.operators.calendar import zero_fill_days, zero_fill_minutes
from quarry.operators.keyed_store import KeyedStore
from quarry.operators.ranking import top_k, top_k_frequent, top_k_per_group
from quarry.operators.sequence import previous_row, running_sum
from quarry.operators.similar_sets import closest_sets
from quarry.session import fresh_dir, write_named, write_table
from quarry.sources.packets import parse_capture_lines, split_tagged, tag_capture_lines
from quarry.sources.tables import read_table


def packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repaired packet table (lazy; nothing is written)."""
    return parse_capture_lines(read_table(spark, data_dir, "packet_lines"))[0]


# The same parse in SQL, shared by the SQL statements below.
PACKETS_CTE = r"""
body AS (
  SELECT line_id, capture_file, line, string_split(line, ',') AS p FROM packet_lines
  WHERE line <> 'datetime,host,src,proto,type,spt,dpt,srcstr,cc,country,locale,localeabbr,postalcode,latitude,longitude'
    AND line <> ''),
f AS (
  SELECT line_id, capture_file,
         CASE WHEN len(p) = 15 THEN p
              WHEN len(p) = 16 THEN p[1:10] || [p[11] || p[12]] || p[13:16] END AS q
  FROM body),
pk AS (
  SELECT line_id, capture_file,
         CASE WHEN regexp_matches(q[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(q[1], '%Y-%m-%d %H:%M:%S') END AS datetime,
         nullif(q[2], '') AS host, nullif(q[3], '') AS src, nullif(q[4], '') AS proto, nullif(q[5], '') AS type,
         nullif(q[6], '') AS spt, nullif(q[7], '') AS dpt, nullif(q[8], '') AS srcstr, nullif(q[9], '') AS cc,
         nullif(q[10], '') AS country, nullif(q[11], '') AS locale, nullif(q[12], '') AS localeabbr,
         nullif(q[13], '') AS postalcode, nullif(q[14], '') AS latitude, nullif(q[15], '') AS longitude
  FROM f WHERE q IS NOT NULL),
packets AS (
  SELECT *, cc || '_' || localeabbr AS cc_locale, srcstr || ' ' || proto AS srcstr_proto
  FROM pk WHERE datetime IS NOT NULL)
"""


def packet_load_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and repair the capture lines; write the packet and quarantine tables.

    Returns the written packet table.  The quarantine rows (line_id,
    capture_file, text, n_fields) are written beside it, in the
    ``accepted=false`` partition.
    """
    # One scan and one parse: accepted and quarantined lines are written
    # together, partitioned by the ``accepted`` flag.
    tagged = tag_capture_lines(read_table(spark, data_dir, "packet_lines"))
    written = write_table(tagged, fresh_dir(spark, "packets"), partition_by=["accepted"])
    return split_tagged(written)[0]


PACKET_LOAD_REPAIR_SQL = f"WITH {PACKETS_CTE} SELECT * FROM packets"


def packet_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do group counts over fully populated keys add up to their protocol subset?

    All four numbers come from one pass over the packets.
    """
    p = packets(spark, data_dir)
    row = p.agg(
        F.count_if(F.col("proto").isNotNull() & F.col("type").isNotNull()).alias("g1"),
        F.count_if(F.col("proto") == "ICMP").alias("s1"),
        F.count_if(F.col("proto").isNotNull() & F.col("spt").isNotNull() & F.col("dpt").isNotNull()).alias("g2"),
        F.count_if(F.col("proto").isin("TCP", "UDP")).alias("s2"),
    )
    checks = row.select(
        F.inline(
            F.array(
                F.struct(F.lit("icmp_by_type").alias("check_name"), F.col("g1").alias("g"), F.col("s1").alias("s")),
                F.struct(F.lit("tcp_udp_by_ports").alias("check_name"), F.col("g2").alias("g"), F.col("s2").alias("s")),
            )
        )
    )
    return checks.select(
        "check_name",
        F.col("g").cast("bigint").alias("grouped_total"),
        F.col("s").cast("bigint").alias("subset_total"),
        (F.col("g") == F.col("s")).alias("equal"),
    )


PACKET_COUNT_RECONCILE_SQL = f"""WITH {PACKETS_CTE},
a AS (SELECT count(*) FILTER (WHERE proto IS NOT NULL AND type IS NOT NULL) AS g1,
             count(*) FILTER (WHERE proto = 'ICMP') AS s1,
             count(*) FILTER (WHERE proto IS NOT NULL AND spt IS NOT NULL AND dpt IS NOT NULL) AS g2,
             count(*) FILTER (WHERE proto IN ('TCP', 'UDP')) AS s2 FROM packets)
SELECT 'icmp_by_type' AS check_name, CAST(g1 AS BIGINT) AS grouped_total, CAST(s1 AS BIGINT) AS subset_total, g1 = s1 AS equal FROM a
UNION ALL
SELECT 'tcp_udp_by_ports', CAST(g2 AS BIGINT), CAST(s2 AS BIGINT), g2 = s2 FROM a
"""


def packet_top_combos(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent (proto, type) and (proto, spt, dpt) groups."""
    # Parsed once; these few columns are read again for each family.
    fields = write_named(packets(spark, data_dir).select("proto", "type", "spt", "dpt"), "packet_fields").where("proto IS NOT NULL")
    none = F.lit(None).cast("string")
    by_type = top_k_frequent(fields.where("type IS NOT NULL"), ["proto", "type"], k)
    by_ports = top_k_frequent(fields.where("spt IS NOT NULL AND dpt IS NOT NULL"), ["proto", "spt", "dpt"], k)
    by_type = by_type.withColumns({"family": F.lit("proto_type"), "spt": none, "dpt": none})
    by_ports = by_ports.withColumns({"family": F.lit("proto_ports"), "type": none})
    return by_type.unionByName(by_ports).select("family", "rank", "proto", "type", "spt", "dpt", "n")


PACKET_TOP_COMBOS_SQL = f"""WITH {PACKETS_CTE},
a AS (SELECT proto, type, count(*) AS n FROM packets WHERE proto IS NOT NULL AND type IS NOT NULL GROUP BY proto, type),
b AS (SELECT proto, spt, dpt, count(*) AS n FROM packets WHERE proto IS NOT NULL AND spt IS NOT NULL AND dpt IS NOT NULL
      GROUP BY proto, spt, dpt),
ra AS (SELECT *, row_number() OVER (ORDER BY n DESC, proto, type) AS rank FROM a),
rb AS (SELECT *, row_number() OVER (ORDER BY n DESC, proto, spt, dpt) AS rank FROM b)
SELECT 'proto_type' AS family, CAST(rank AS INTEGER) AS rank, proto, type, NULL::VARCHAR AS spt, NULL::VARCHAR AS dpt,
       CAST(n AS BIGINT) AS n FROM ra WHERE rank <= 5
UNION ALL
SELECT 'proto_ports', CAST(rank AS INTEGER), proto, NULL::VARCHAR, spt, dpt, CAST(n AS BIGINT) FROM rb WHERE rank <= 5
"""

# Frequency-table columns and how many values each reports (None: all values).
TOP_VALUE_COLUMNS = {"cc": 20, "cc_locale": 20, "spt": 20, "dpt": 20, "host": None, "proto": None}


def packet_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables with counts and shares for several packet columns.

    One scan: the packet columns are unpivoted into (column_name, value)
    pairs, counted in one aggregation, and ranked within each column by a
    window over the (small) counted rows.
    """
    p = packets(spark, data_dir)
    pairs = p.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in TOP_VALUE_COLUMNS]))
    ).where(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("column_name"))
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value")))
    ranked = counts.select("column_name", "value", "n", total.alias("total"), rank.cast("int").alias("rank"))
    limit = F.lit(None).cast("int")
    for c, k in TOP_VALUE_COLUMNS.items():
        if k is not None:
            limit = F.when(F.col("column_name") == c, F.lit(k)).otherwise(limit)
    kept = ranked.where(limit.isNull() | (F.col("rank") <= limit))
    return kept.select(
        "column_name", "rank", "value", F.col("n").cast("bigint"), (F.col("n") / F.col("total")).alias("share")
    )


PACKET_TOP_VALUES_SQL = f"""WITH {PACKETS_CTE},
u AS (SELECT 'cc' AS column_name, cc AS value FROM packets UNION ALL SELECT 'cc_locale', cc_locale FROM packets
      UNION ALL SELECT 'spt', spt FROM packets UNION ALL SELECT 'dpt', dpt FROM packets
      UNION ALL SELECT 'host', host FROM packets UNION ALL SELECT 'proto', proto FROM packets),
c AS (SELECT column_name, value, count(*) AS n FROM u WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank,
             sum(n) OVER (PARTITION BY column_name) AS total FROM c)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, CAST(n AS BIGINT) AS n, n / total AS share FROM r
WHERE column_name IN ('host', 'proto') OR rank <= 20
"""


def packet_no_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets without geolocation, and how many of them are DHCP (port 67 to 68)."""
    p = packets(spark, data_dir).where(F.col("latitude").isNull())
    return p.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_no_geo"),
        F.count_if((F.col("spt") == "67") & (F.col("dpt") == "68")).cast("bigint").alias("n_dhcp"),
    )


PACKET_NO_GEO_SQL = f"""WITH {PACKETS_CTE}
SELECT CAST(count(*) AS BIGINT) AS n_no_geo, CAST(count(*) FILTER (WHERE spt = '67' AND dpt = '68') AS BIGINT) AS n_dhcp
FROM packets WHERE latitude IS NULL
"""


def packet_daily_counts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Daily counts worldwide and for the ``k`` busiest source countries, zero-filled.

    The packets are reduced once to (country, day) counts; the world series,
    the country ranking and the per-country series all come from that small
    table.
    """
    p = packets(spark, data_dir).select("country", F.to_date("datetime").alias("day"))
    per = write_named(p.groupBy("country", "day").agg(F.count(F.lit(1)).alias("n")), "packet_country_days")
    world = per.groupBy("day").agg(F.sum("n").alias("n")).select(F.lit("WORLD").alias("series"), "day", "n")
    totals = per.where(F.col("country").isNotNull()).groupBy("country").agg(F.sum("n").alias("t"))
    busiest = top_k(totals, k, [F.col("t").desc(), F.col("country")]).select("country")
    countries = per.join(busiest, "country").select(F.col("country").alias("series"), "day", "n")
    return zero_fill_days(world.unionByName(countries), ["series"])


PACKET_DAILY_COUNTS_SQL = f"""WITH {PACKETS_CTE},
d AS (SELECT country, CAST(datetime AS DATE) AS day FROM packets),
top AS (SELECT country FROM d WHERE country IS NOT NULL GROUP BY country ORDER BY count(*) DESC, country LIMIT 10),
s AS (SELECT 'WORLD' AS series, day FROM d UNION ALL SELECT d.country, day FROM d JOIN top ON d.country = top.country),
c AS (SELECT series, day, count(*) AS n FROM s GROUP BY 1, 2),
g AS (SELECT series, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c GROUP BY series)
SELECT g.series, g.day, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM g LEFT JOIN c ON g.series = c.series AND g.day = c.day
"""


def packet_daily_by_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts per protocol and overall, zero-filled, from one grouping pass.

    ``GROUPING SETS ((day, proto), (day))`` yields both levels from one
    aggregation; ``grouping_id`` tells a NULL protocol from the overall row.
    """
    p = packets(spark, data_dir).select(F.to_date("datetime").alias("day"), "proto")
    grouped = p.groupingSets([["day", "proto"], ["day"]], "day", "proto").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")
    )
    series = F.when(F.col("gid") == 1, F.lit("ALL")).otherwise(F.col("proto"))
    counts = grouped.select(series.alias("series"), "day", "n").where(F.col("series").isNotNull())
    return zero_fill_days(counts, ["series"])


PACKET_DAILY_BY_PROTOCOL_SQL = f"""WITH {PACKETS_CTE},
d AS (SELECT proto, CAST(datetime AS DATE) AS day FROM packets),
c AS (SELECT 'ALL' AS series, day, count(*) AS n FROM d GROUP BY day
      UNION ALL SELECT proto, day, count(*) FROM d WHERE proto IS NOT NULL GROUP BY proto, day),
g AS (SELECT series, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c GROUP BY series)
SELECT g.series, g.day, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM g LEFT JOIN c ON g.series = c.series AND g.day = c.day
"""


def packet_top_source_trends(
    spark: SparkSession, data_dir: str, n_countries: int = 3, k: int = 10
) -> DataFrame:
    """Per-minute and cumulative traffic of the top source-protocol pairs of the busiest countries.

    Packets are reduced to (country, pair, minute) counts first; ranking,
    calendar expansion and the running total all work on that reduced table.
    """
    p = packets(spark, data_dir).select("country", "srcstr_proto", F.date_trunc("minute", "datetime").alias("minute"))
    per = write_named(
        p.where(F.col("country").isNotNull()).groupBy("country", "srcstr_proto", "minute").agg(F.count(F.lit(1)).alias("n")),
        "packet_pair_minutes",
    )
    c_tot = per.groupBy("country").agg(F.sum("n").alias("t"))
    countries = top_k(c_tot, n_countries, [F.col("t").desc(), F.col("country")]).select("country")
    pairs = per.join(countries, "country").where(F.col("srcstr_proto").isNotNull())
    pair_tot = pairs.groupBy("country", "srcstr_proto").agg(F.sum("n").alias("t"))
    kept = top_k_per_group(pair_tot, k, ["country"], [F.col("t").desc(), F.col("srcstr_proto")]).select(
        "country", "srcstr_proto", "rank"
    )
    series = pairs.join(kept, ["country", "srcstr_proto"]).select(
        "country", "srcstr_proto", F.col("minute").cast("timestamp_ntz").alias("minute"), "n"
    )
    dense = zero_fill_minutes(series, ["country", "srcstr_proto"])
    dense = dense.withColumn("_m", F.unix_micros(F.col("minute").cast("timestamp")))
    dense = running_sum(dense, ["country", "srcstr_proto"], "_m", "n", 24 * 3600 * 1_000_000, "cum_n")
    return dense.join(kept, ["country", "srcstr_proto"]).select(
        "country", "rank", "srcstr_proto", "minute", F.col("n").cast("bigint"), F.col("cum_n").cast("bigint")
    )


PACKET_TOP_SOURCE_TRENDS_SQL = f"""WITH {PACKETS_CTE},
m AS (SELECT country, srcstr_proto, date_trunc('minute', datetime) AS minute FROM packets WHERE country IS NOT NULL),
tc AS (SELECT country FROM m GROUP BY country ORDER BY count(*) DESC, country LIMIT 3),
pc AS (SELECT m.country, srcstr_proto, count(*) AS t FROM m JOIN tc ON m.country = tc.country
       WHERE srcstr_proto IS NOT NULL GROUP BY 1, 2),
kp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY t DESC, srcstr_proto) AS rank FROM pc) WHERE rank <= 10),
c AS (SELECT m.country, m.srcstr_proto, minute, count(*) AS n FROM m JOIN kp ON m.country = kp.country AND m.srcstr_proto = kp.srcstr_proto
      GROUP BY 1, 2, 3),
g AS (SELECT country, srcstr_proto, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM c GROUP BY 1, 2),
dense AS (SELECT g.country, g.srcstr_proto, g.minute, coalesce(c.n, 0) AS n FROM g LEFT JOIN c
      ON g.country = c.country AND g.srcstr_proto = c.srcstr_proto AND g.minute = c.minute)
SELECT dense.country, CAST(kp.rank AS INTEGER) AS rank, dense.srcstr_proto, dense.minute, CAST(dense.n AS BIGINT) AS n,
       CAST(sum(dense.n) OVER (PARTITION BY dense.country, dense.srcstr_proto ORDER BY dense.minute ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cum_n
FROM dense JOIN kp ON dense.country = kp.country AND dense.srcstr_proto = kp.srcstr_proto
"""

# Rank cut points of the source bands: band b holds the ranks after the
# (b-1)-th cut up to and including the b-th.
BAND_CUTS = [6, 10, 12, 16]


def packet_source_bands(spark: SparkSession, data_dir: str, k: int = 30, cuts: list[int] | None = None) -> DataFrame:
    """Rank the ``k`` largest ICMP (source, type, host) labels and cut them into bands."""
    cuts = cuts or BAND_CUTS
    p = packets(spark, data_dir).where(F.col("proto") == "ICMP")
    label = F.concat(
        F.col("srcstr"), F.lit(" ("), F.col("country"), F.lit(") ICMP type = "), F.col("type"), F.lit(", "), F.col("host")
    )
    counts = p.select(label.alias("label")).where(F.col("label").isNotNull()).groupBy("label").agg(
        F.count(F.lit(1)).alias("n")
    )
    ranked = top_k(counts, k, [F.col("n").desc(), F.col("label")])
    band = F.lit(1)
    for c in cuts:
        band = band + F.when(F.col("rank") > c, 1).otherwise(0)
    return ranked.select("label", F.col("n").cast("bigint"), "rank", band.cast("int").alias("band"))


PACKET_SOURCE_BANDS_SQL = f"""WITH {PACKETS_CTE},
c AS (SELECT srcstr || ' (' || country || ') ICMP type = ' || type || ', ' || host AS label, count(*) AS n
      FROM packets WHERE proto = 'ICMP' GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, label) AS rank FROM c WHERE label IS NOT NULL)
SELECT label, CAST(n AS BIGINT) AS n, CAST(rank AS INTEGER) AS rank,
       CAST(CASE WHEN rank <= 6 THEN 1 WHEN rank <= 10 THEN 2 WHEN rank <= 12 THEN 3 WHEN rank <= 16 THEN 4 ELSE 5 END AS INTEGER) AS band
FROM r WHERE rank <= 30
"""


def owner_by_longest_prefix(addresses: DataFrame, blocks: DataFrame, address_col: str = "address") -> DataFrame:
    """Attach the block that owns each address by longest matching prefix.

    ``addresses`` has an integer ``address_col`` (NULL for invalid text);
    ``blocks`` has ``block_id, network, owner``.  Every address is paired with
    its prefix under each prefix length the registry uses (at most 33), and
    those (length, prefix) pairs are equi-joined to the blocks, so the join
    never compares an address with every block.  The longest length wins, ties to the smaller
    block_id.  The blocks are a registry, orders of magnitude smaller than the
    traffic, and Spark broadcasts them when its size estimate allows.
    """
    keyed_blocks = blocks.select(
        "block_id",
        "network",
        "owner",
        cidr_length(F.col("network")).alias("_len"),
        prefix_of(cidr_address(F.col("network")), cidr_length(F.col("network"))).alias("_pfx"),
    ).where(F.col("_pfx").isNotNull())
    # Probe only the prefix lengths the registry uses (at most 33 values).
    lengths = keyed_blocks.select(F.sort_array(F.collect_set("_len"))).scalar()
    probes = addresses.select("*", F.explode(lengths).alias("_len")).withColumn(
        "_pfx", prefix_of(F.col(address_col), F.col("_len"))
    )
    hits = probes.where(F.col("_pfx").isNotNull()).join(keyed_blocks, ["_len", "_pfx"])
    best = hits.groupBy(address_col).agg(
        F.max(F.struct(F.col("_len"), (-F.col("block_id")).alias("_nb"), "block_id", "network", "owner")).alias("_b")
    )
    return addresses.join(best, address_col, "left").select(
        *addresses.columns,
        F.col("_b.block_id").alias("block_id"),
        F.col("_b.network").alias("network"),
        F.col("_b.owner").alias("owner"),
    )


def packet_owner_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every source address seen, its owning address block by longest prefix.

    Packets are first reduced to one row per distinct address, so the prefix
    probes grow with the number of addresses, not of packets.
    """
    p = packets(spark, data_dir).where(F.col("srcstr").isNotNull())
    seen = p.groupBy("srcstr").agg(F.count(F.lit(1)).cast("bigint").alias("n_packets"))
    # Written once: the lookup reads the addresses twice, and without this
    # boundary the optimizer would push the address filters into the raw-line
    # scan, re-running the whole line parse for every copy of the filter.
    seen = write_named(seen.withColumn("address", ipv4_to_long(F.col("srcstr"))), "packet_sources")
    blocks = read_table(spark, data_dir, "ip_blocks")
    return owner_by_longest_prefix(seen, blocks).select("srcstr", "n_packets", "block_id", "network", "owner")


PACKET_OWNER_LOOKUP_SQL = f"""WITH {PACKETS_CTE},
s AS (SELECT srcstr, count(*) AS n FROM packets WHERE srcstr IS NOT NULL GROUP BY srcstr),
a AS (SELECT srcstr, n,
        CASE WHEN regexp_matches(srcstr, '^[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}$')
              AND list_max(list_transform(string_split(srcstr, '.'), lambda x: CAST(x AS BIGINT))) <= 255
             THEN list_reduce(list_transform(string_split(srcstr, '.'), lambda x: CAST(x AS BIGINT)), lambda acc, x: acc * 256 + x) END AS ip
      FROM s),
b AS (SELECT block_id, network, owner, CAST(split_part(network, '/', 2) AS INTEGER) AS len,
        list_reduce(list_transform(string_split(split_part(network, '/', 1), '.'), lambda x: CAST(x AS BIGINT)), lambda acc, x: acc * 256 + x) AS net
      FROM ip_blocks),
m AS (SELECT a.srcstr, b.block_id, b.network, b.owner,
             row_number() OVER (PARTITION BY a.srcstr ORDER BY b.len DESC, b.block_id) AS r
      FROM a JOIN b ON (a.ip >> (32 - b.len)) = (b.net >> (32 - b.len)))
SELECT a.srcstr, CAST(a.n AS BIGINT) AS n_packets, m.block_id, m.network, m.owner
FROM a LEFT JOIN m ON a.srcstr = m.srcstr AND m.r = 1
"""


def host_set_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Are the honeypot names in the capture paths the same set as the packets' host field?

    Both sets are distinct values of small cardinality, taken in one
    aggregation each; the differences are anti joins between them.
    """
    pairs = write_named(
        packets(spark, data_dir).select(F.substring_index("capture_file", "/", 1).alias("file_host"), "host").distinct(),
        "packet_host_pairs",
    )
    a = pairs.select(F.col("file_host").alias("h")).distinct()
    b = pairs.where(F.col("host").isNotNull()).select(F.col("host").alias("h")).distinct()
    only_a = a.join(b, "h", "left_anti").select(F.count(F.lit(1))).scalar()
    only_b = b.join(a, "h", "left_anti").select(F.count(F.lit(1))).scalar()
    n_a = a.select(F.count(F.lit(1))).scalar()
    n_b = b.select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        n_a.cast("bigint").alias("n_files_hosts"),
        n_b.cast("bigint").alias("n_line_hosts"),
        only_a.cast("bigint").alias("only_in_files"),
        only_b.cast("bigint").alias("only_in_lines"),
        ((only_a == 0) & (only_b == 0)).alias("equal"),
    )


HOST_SET_CHECK_SQL = f"""WITH {PACKETS_CTE},
a AS (SELECT DISTINCT split_part(capture_file, '/', 1) AS h FROM packets),
b AS (SELECT DISTINCT host AS h FROM packets WHERE host IS NOT NULL)
SELECT CAST((SELECT count(*) FROM a) AS BIGINT) AS n_files_hosts, CAST((SELECT count(*) FROM b) AS BIGINT) AS n_line_hosts,
       CAST((SELECT count(*) FROM (SELECT h FROM a EXCEPT SELECT h FROM b)) AS BIGINT) AS only_in_files,
       CAST((SELECT count(*) FROM (SELECT h FROM b EXCEPT SELECT h FROM a)) AS BIGINT) AS only_in_lines,
       (SELECT count(*) FROM (SELECT h FROM a EXCEPT SELECT h FROM b)) = 0
         AND (SELECT count(*) FROM (SELECT h FROM b EXCEPT SELECT h FROM a)) = 0 AS equal
"""

def packet_line_slice(spark: SparkSession, data_dir: str, start: int = 30825, stop: int = 30830) -> DataFrame:
    """Accepted packets at 0-based positions ``start`` to ``stop - 1`` in line_id order.

    Each task hands over its first ``stop`` rows at most, so the work in one
    place depends on the slice and not on the table.
    """
    cols = ["line_id", "datetime", "host", "srcstr", "proto", "locale", "localeabbr", "postalcode"]
    rows = packets(spark, data_dir).select(*cols).orderBy("line_id").limit(stop).offset(start)
    position = F.row_number().over(Window.orderBy("line_id")) + F.lit(start - 1)
    return rows.select(position.cast("bigint").alias("position"), *cols)


PACKET_LINE_SLICE_SQL = f"""WITH {PACKETS_CTE},
n AS (SELECT *, row_number() OVER (ORDER BY line_id) - 1 AS position FROM packets)
SELECT CAST(position AS BIGINT) AS position, line_id, datetime, host, srcstr, proto, locale, localeabbr, postalcode
FROM n WHERE position >= 30825 AND position < 30830
"""


def packet_distinct_sources_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct source addresses per honeypot and day (HyperLogLog++).

    The sketch is mergeable, so every task aggregates partially and only
    small sketches are shuffled, whatever the number of distinct addresses.
    """
    p = packets(spark, data_dir).where(F.col("host").isNotNull())
    return p.groupBy("host", F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.approx_count_distinct("srcstr", rsd).cast("bigint").alias("approx_sources"),
    )


def packet_spike_ports(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Port breakdown of the ``k`` sources with the busiest single minute."""
    p = packets(spark, data_dir).where(F.col("srcstr").isNotNull())
    # Parsed once.  Ports are only grouped for the top sources: with random ones there are nearly as many groups as packets.
    fields = write_named(p.select("srcstr", F.date_trunc("minute", "datetime").alias("m"), "spt", "dpt"), "packet_source_minutes")
    per_minute = fields.groupBy("srcstr", "m").agg(F.count(F.lit(1)).alias("c"))
    peaks = per_minute.groupBy("srcstr").agg(F.max("c").alias("peak"))
    top = top_k(peaks, k, [F.col("peak").desc(), F.col("srcstr")]).select("srcstr", "peak")
    rows = fields.join(F.broadcast(top), "srcstr")
    return rows.groupBy("srcstr", "peak", "spt", "dpt").agg(F.count(F.lit(1)).alias("n")).select(
        "srcstr", F.col("peak").cast("bigint"), "spt", "dpt", "n"
    )


PACKET_SPIKE_PORTS_SQL = f"""WITH {PACKETS_CTE},
pm AS (SELECT srcstr, date_trunc('minute', datetime) AS m, count(*) AS c FROM packets WHERE srcstr IS NOT NULL GROUP BY 1, 2),
peaks AS (SELECT srcstr, max(c) AS peak FROM pm GROUP BY srcstr),
top AS (SELECT * FROM peaks ORDER BY peak DESC, srcstr LIMIT 3)
SELECT p.srcstr, CAST(top.peak AS BIGINT) AS peak, p.spt, p.dpt, CAST(count(*) AS BIGINT) AS n
FROM packets p JOIN top ON p.srcstr = top.srcstr GROUP BY p.srcstr, top.peak, p.spt, p.dpt
"""


def owner_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random UUID surrogate key for every distinct address-block owner.

    ``uuid()`` is non-deterministic, so the key table is written before it is
    returned: every later read or join sees the stored keys, even if a stage
    is recomputed after an executor is lost.
    """
    blocks = read_table(spark, data_dir, "ip_blocks").where(F.col("owner").isNotNull())
    owners = blocks.groupBy("owner").agg(F.count(F.lit(1)).cast("bigint").alias("n_blocks"))
    keyed = owners.select("owner", F.expr("uuid()").alias("owner_uuid"), "n_blocks")
    return write_table(keyed, fresh_dir(spark, "owner_keys"))


def packet_owner_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every source's owner by its surrogate key, and read the store back with names.

    The key table is written first, so the stored keys stay valid for later
    reads.  Sources without an owner are not stored.
    """
    keys = owner_surrogate_keys(spark, data_dir).select("owner", "owner_uuid")
    lookups = packet_owner_lookup(spark, data_dir).where(F.col("owner").isNotNull())
    stored = write_named(lookups.join(keys, "owner").select("srcstr", "owner_uuid", "n_packets"), "packet_owners")
    return stored.join(keys, "owner_uuid").select("srcstr", "owner_uuid", "owner", "n_packets")


def load_months(store: KeyedStore, rows: DataFrame) -> list[str]:
    """Append the packets of every month that ``store`` lacks, earliest first; returns those months.

    ``rows`` has a column month, by which its files should be partitioned.
    """
    months = [str(r.month) for r in rows.select("month").distinct().orderBy("month").collect()]
    return [m for m in months if store.append(m, rows.where(F.col("month") == F.lit(m).cast("date")))]


def packet_monthly_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the capture month by month into a growing store, and sum it up by source.

    Every source address has one surrogate key for good, from the month on in
    which it first occurs.
    """
    dated = packets(spark, data_dir).withColumn("month", F.trunc("datetime", "month"))
    staged = write_named(dated, "packet_months", partition_by=["month"])
    store = KeyedStore(spark, fresh_dir(spark, "packet_store"), "srcstr", "source_uuid")
    load_months(store, staged)
    if (rows := store.rows()) is None:
        return spark.createDataFrame([], "srcstr string, source_uuid string, first_month date, n_months bigint, n_packets bigint")
    monthly = rows.where("source_uuid IS NOT NULL").groupBy("source_uuid", "month").agg(F.count("*").alias("n"))
    totals = monthly.groupBy("source_uuid").agg(
        F.min("month").alias("first_month"), F.count("*").alias("n_months"), F.sum("n").alias("n_packets")
    )
    return store.keys().join(totals, "source_uuid").select("srcstr", "source_uuid", "first_month", "n_months", "n_packets")


# The random keys left out.
PACKET_MONTHLY_STORE_SQL = f"""WITH {PACKETS_CTE}
SELECT srcstr, CAST(min(date_trunc('month', datetime)) AS DATE) AS first_month,
       count(DISTINCT date_trunc('month', datetime)) AS n_months, count(*) AS n_packets
FROM packets WHERE srcstr IS NOT NULL GROUP BY srcstr
"""


def packet_port_scan_sources(spark: SparkSession, data_dir: str, minutes: int = 60, min_ports: int = 10) -> DataFrame:
    """Sources that touch at least ``min_ports`` distinct destination ports within ``minutes``.

    A window starts at any of a source's packets.  A packet adds its port to
    all windows that start after the port's packet before it, and at most
    ``minutes`` earlier.  Those spans of starts don't overlap for one port, so a
    running sum of where they begin and end counts the distinct ports of every
    window, without comparing packets with each other.
    """
    p = packets(spark, data_dir).where(F.col("srcstr").isNotNull() & F.col("dpt").isNotNull() & F.col("datetime").isNotNull())
    seconds = F.unix_seconds(F.col("datetime").cast("timestamp")).alias("t")
    seen = write_named(p.select("srcstr", "dpt", seconds).distinct(), "packet_port_times")
    span = 60 * minutes
    touched = previous_row(seen, ["srcstr", "dpt"], "t", ["t"], 24 * 3600)
    begins = F.greatest(F.coalesce(F.col("prev_t"), F.col("t") - span), F.col("t") - span) + 1
    change = lambda at, n: F.struct(at.alias("t"), F.lit(n).alias("change"), F.lit(False).alias("starts"))
    changes = touched.select("srcstr", F.explode(F.array(change(begins, 1), change(F.col("t") + 1, -1))).alias("c")).select("srcstr", "c.*")
    starts = seen.select("srcstr", "t", F.lit(0).alias("change"), F.lit(True).alias("starts"))
    places = changes.union(starts).groupBy("srcstr", "t").agg(F.sum("change").alias("change"), F.max("starts").alias("starts"))
    ports = running_sum(places, ["srcstr"], "t", "change", 24 * 3600, "ports").where("starts")
    best = F.max(F.struct("ports", (-F.col("t")).alias("before"))).alias("best")
    found = ports.groupBy("srcstr").agg(best).where(F.col("best.ports") >= min_ports)
    start = F.timestamp_seconds(-F.col("best.before")).cast("timestamp_ntz")
    return found.select("srcstr", F.col("best.ports").cast("bigint").alias("max_ports"), start.alias("window_start"))


PACKET_PORT_SCAN_SOURCES_SQL = f"""WITH {PACKETS_CTE},
d AS (SELECT DISTINCT srcstr, dpt, datetime AS t FROM packets WHERE srcstr IS NOT NULL AND dpt IS NOT NULL AND datetime IS NOT NULL),
w AS (SELECT a.srcstr, a.t, count(DISTINCT b.dpt) AS n FROM (SELECT DISTINCT srcstr, t FROM d) a
      JOIN d b ON a.srcstr = b.srcstr AND b.t >= a.t AND b.t < a.t + INTERVAL 60 MINUTE GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY srcstr ORDER BY n DESC, t) AS r FROM w)
SELECT srcstr, CAST(n AS BIGINT) AS max_ports, t AS window_start FROM r WHERE r = 1 AND n >= 10
"""


def packet_scan_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each country's sources scan for open ports, and how much of its traffic is theirs.

    Packets are counted per country and source before scanners are looked up.
    """
    scanners = packet_port_scan_sources(spark, data_dir).select("srcstr", F.lit(True).alias("scans"))
    per_source = packets(spark, data_dir).where("country IS NOT NULL").groupBy("country", "srcstr").agg(F.count("*").alias("n"))
    found = per_source.join(scanners, "srcstr", "left").groupBy("country").agg(
        F.count("srcstr").alias("n_sources"),
        F.count_if("scans").alias("n_scanners"),
        F.sum("n").alias("n_packets"),
        F.coalesce(F.sum(F.when(F.col("scans"), F.col("n"))), F.lit(0)).cast("bigint").alias("scanner_packets"),
    )
    share = F.try_divide("n_scanners", "n_sources").alias("scanner_share")
    return found.select("country", "n_sources", "n_scanners", share, "n_packets", "scanner_packets")


PACKET_SCAN_COUNTRIES_SQL = f"""WITH scanners AS ({PACKET_PORT_SCAN_SOURCES_SQL}), {PACKETS_CTE}
SELECT country, count(DISTINCT p.srcstr) AS n_sources, count(DISTINCT s.srcstr) AS n_scanners,
       count(DISTINCT s.srcstr) / nullif(count(DISTINCT p.srcstr), 0) AS scanner_share,
       count(*) AS n_packets, count(s.srcstr) AS scanner_packets
FROM packets p LEFT JOIN scanners s ON p.srcstr = s.srcstr WHERE country IS NOT NULL GROUP BY country
"""


def packet_spike_alerts(spark: SparkSession, data_dir: str, factor: float = 2) -> DataFrame:
    """Days on which a honeypot gets more than ``factor`` times its normal traffic, and the busiest source of each.

    Normal is the median day of the honeypot and protocol; days without packets count.
    """
    series, cell = ["host", "proto"], ["host", "proto", "day"]
    p = packets(spark, data_dir).where("host IS NOT NULL AND proto IS NOT NULL").withColumn("day", F.to_date("datetime"))
    # A source's packets of a day are one row from here on, however many they are.
    sources = write_named(p.groupBy(*cell, "srcstr").agg(F.count("*").alias("n")), "packet_source_days")
    daily = zero_fill_days(sources.groupBy(*cell).agg(F.sum("n").alias("n")), series)
    normal = daily.groupBy(*series).agg(F.median("n").alias("normal"))
    spikes = daily.join(normal, series).where(F.col("n") > factor * F.col("normal"))
    busiest = F.min(F.struct((-F.col("n")).alias("less"), "srcstr")).alias("top")
    top = sources.where("srcstr IS NOT NULL").join(spikes.select(*cell), cell, "left_semi").groupBy(*cell).agg(busiest)
    return spikes.join(top, cell, "left").select(
        *cell, F.col("n").alias("n_packets"), "normal", F.col("top.srcstr").alias("top_source"), (-F.col("top.less")).alias("top_packets")
    )


PACKET_SPIKE_ALERTS_SQL = f"""WITH {PACKETS_CTE},
p AS (SELECT host, proto, CAST(datetime AS DATE) AS day, srcstr FROM packets WHERE host IS NOT NULL AND proto IS NOT NULL),
c AS (SELECT host, proto, day, count(*) AS n FROM p GROUP BY ALL),
g AS (SELECT host, proto, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c GROUP BY host, proto),
d AS (SELECT host, proto, day, coalesce(n, 0) AS n FROM g LEFT JOIN c USING (host, proto, day)),
m AS (SELECT host, proto, CAST(median(n) AS DOUBLE) AS normal FROM d GROUP BY ALL),
s AS (SELECT host, proto, day, srcstr, count(*) AS k FROM p WHERE srcstr IS NOT NULL GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY host, proto, day ORDER BY k DESC, srcstr) AS r FROM s)
SELECT d.host, d.proto, d.day, n AS n_packets, normal, srcstr AS top_source, k AS top_packets
FROM d JOIN m USING (host, proto) LEFT JOIN (SELECT * FROM t WHERE r = 1) t USING (host, proto, day) WHERE n > 2 * normal
"""


def packet_host_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a source goes from one honeypot straight to another, for every pair of honeypots.

    Moves are counted per source first, so a very busy source is one row per
    pair before sources are put together.
    """
    p = packets(spark, data_dir).where(F.col("srcstr").isNotNull() & F.col("host").isNotNull())
    seen = write_named(p.select("srcstr", "host", F.unix_seconds(F.col("datetime").cast("timestamp")).alias("t"), "line_id"), "packet_visits")
    moved = previous_row(seen, ["srcstr"], "t", ["host"], 60, tie_break=["line_id"]).where("prev_host <> host")
    per_source = moved.groupBy(F.col("prev_host").alias("from_host"), F.col("host").alias("to_host"), "srcstr").agg(F.count(F.lit(1)).alias("n"))
    return per_source.groupBy("from_host", "to_host").agg(
        F.sum("n").cast("bigint").alias("n_moves"), F.count(F.lit(1)).cast("bigint").alias("n_sources")
    )


PACKET_HOST_MOVES_SQL = f"""WITH {PACKETS_CTE},
m AS (SELECT srcstr, host, lag(host) OVER (PARTITION BY srcstr ORDER BY datetime, line_id) AS before
      FROM packets WHERE srcstr IS NOT NULL AND host IS NOT NULL)
SELECT before AS from_host, host AS to_host, CAST(count(*) AS BIGINT) AS n_moves, CAST(count(DISTINCT srcstr) AS BIGINT) AS n_sources
FROM m WHERE before <> host GROUP BY before, host
"""


def packet_source_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source, the other one that most often probes the same honeypot in the same minute.

    Machines that one program steers move in lockstep.  A source's probes are
    its distinct honeypots and minutes, and two sources are as similar as the
    share of their probes that both have.
    """
    probes = packets(spark, data_dir).select("srcstr", "host", F.date_trunc("minute", "datetime").alias("minute"))
    return closest_sets(probes, "srcstr", ["host", "minute"]).select(
        F.col("owner").alias("srcstr"), F.col("other").alias("companion"), F.col("n_items").alias("n_probes"), "n_shared", "similarity"
    )


PACKET_SOURCE_COMPANIONS_SQL = f"""WITH {PACKETS_CTE},
p AS (SELECT DISTINCT srcstr, host, date_trunc('minute', datetime) AS minute FROM packets WHERE srcstr IS NOT NULL AND host IS NOT NULL),
n AS (SELECT srcstr, count(*) AS n FROM p GROUP BY srcstr),
s AS (SELECT a.srcstr, b.srcstr AS companion, count(*) AS n_shared
      FROM p a JOIN p b ON a.host = b.host AND a.minute = b.minute AND a.srcstr <> b.srcstr GROUP BY a.srcstr, b.srcstr),
j AS (SELECT s.srcstr, companion, a.n AS n_probes, n_shared, n_shared / (a.n + b.n - n_shared) AS similarity
      FROM s JOIN n a ON a.srcstr = s.srcstr JOIN n b ON b.srcstr = companion)
SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY srcstr ORDER BY similarity DESC, companion) = 1
"""
