"""Where jobs may write, what streams read, and how stores behave when a folder is emptied."""

import re

import pytest
from pyspark.sql import functions as F

from quarry.operators.histogram import histogram
from quarry.operators.sequence import gaps_in_order
from quarry.plans import  packets
from quarry.session import fresh_dir, read_if_exists, shared_dir
from quarry.sources.files import folder_files, read_folder, with_file_ordinal
from quarry.streaming import packets as stream_packets
from quarry.streaming.common import read_attempts, run_to_end, write_attempt


class _Cluster:
    """A session on a cluster without a shared folder."""

    class conf:
        get = staticmethod(lambda name, default=None: default)

    class sparkContext:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)


def test_a_cluster_needs_a_shared_folder(spark):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_Cluster)
    assert shared_dir(spark)


def test_stream_reads_a_table_of_several_files(spark, sf001):
    landing, out = fresh_dir(spark, "landing"), fresh_dir(spark, "stream")
    lines = spark.read.parquet(f"{sf001}/packet_lines.parquet")
    lines.repartition(3).write.parquet(f"{landing}/packet_lines.parquet")
    # Another table whose name starts the same way is not part of it.
    lines.limit(50).write.parquet(f"{landing}/packet_lines_old.parquet")
    for query in stream_packets.start_packet_counts(spark, landing, "packet_lines", out):
        run_to_end(query)
    want = packets.packets(spark, sf001).where("host is not null").groupBy("host", F.to_date("datetime").alias("day")).count()
    got = stream_packets.current_counts(spark, out)
    assert got.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_an_incomplete_attempt_is_not_read(spark):
    out = fresh_dir(spark, "attempts")
    assert read_attempts(spark, out, "x long").count() == 0
    write_attempt(spark.range(3).select(F.col("id").alias("x")), out, 0)
    half = spark.range(1).select(F.col("id").alias("x"), F.lit(0).cast("long").alias("batch_id"), F.lit("0").alias("attempt"))
    half.write.parquet(f"{out}/rows/000000000000-0")
    assert read_attempts(spark, out, "x long").count() == 3


def test_only_a_missing_path_counts_as_no_table(spark, tmp_path):
    assert read_if_exists(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_if_exists(spark, str(tmp_path / "broken.parquet")).count()


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_every_value_lies_within_the_edges_of_its_bin(spark, groups):
    rows = spark.range(0, 492).select((F.lit(18.2) + F.col("id") / 10).alias("x"), (F.col("id") % 2).alias("g"))
    edges = histogram(rows, "x", 40, groups)
    pairs = edges.join(rows, groups) if groups else edges.join(rows, F.lit(True))
    inside = (F.col("x") >= F.col("lower")) & ((F.col("x") < F.col("upper")) | (F.col("bin") == 40))
    counted = pairs.where(inside).groupBy(*groups, "bin").count()
    assert edges.where("n > 0").select(*groups, "bin", "n").exceptAll(counted).isEmpty()


def test_raw_rows_are_not_joined_to_group_ranges(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(100).select(F.col("id").cast("double").alias("x"), (F.col("id") % 3).alias("g"))
        plan = histogram(rows, "x", 4, ["g"])._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(re.findall(r"\bJoin\b", plan)) == 1


def test_a_burst_within_a_minute_is_split(spark):
    rows = spark.range(200).select((F.col("id") * 1000).alias("t"), "id")
    got = gaps_in_order(rows, [], "t", [], "id", hot_rows=10)
    assert {r.gap_us for r in got.collect()} == {None, 1000}
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "_split" in plan


def test_header_only_files_count_in_the_order(spark, tmp_path):
    # Made-up files, the first with a header only.
    for name, text in {"a 1.csv": "x\n", "b+2.csv": "x\n1\n", "c.csv": "x\n2\n", "d.txt": "x\n"}.items():
        (tmp_path / name).write_text(text)
    rows = read_folder(spark, str(tmp_path), schema="x int")
    rows = rows.withColumn("source", F.url_decode(F.regexp_replace("source", r"\+", "%2B")))
    got = with_file_ordinal(rows, files=folder_files(spark, str(tmp_path)))
    assert {(r.source, r.file_ordinal) for r in got.collect()} == {("b+2.csv", 1), ("c.csv", 2)}


def test_stored_owners_keep_their_keys(spark, sf001):
    stored = packets.packet_owner_store(spark, sf001).collect()
    owner = {r.srcstr: r.owner for r in packets.packet_owner_lookup(spark, sf001).where("owner is not null").collect()}
    assert {r.srcstr: r.owner for r in stored} == owner
    assert len({(r.owner, r.owner_uuid) for r in stored}) == len({r.owner for r in stored}) == len({r.owner_uuid for r in stored})
