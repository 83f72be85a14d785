"""Streaming per-honeypot daily packet counts over arriving capture lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.session import fresh_dir
from quarry.sources.packets import parse_capture_lines
from quarry.streaming.common import read_attempts, run_to_end, table_stream, write_attempt

LINES_SCHEMA = "line_id long, capture_file string, line string"
COUNT_SCHEMA = "host string, day date, n bigint"


def start_packet_counts(spark: SparkSession, landing: str, name: str, out: str, files_per_batch: int | None = None):
    """Start the two queries of the job: quarantine rows and running (host, day) counts.

    The counts are a stateful aggregation without a watermark, so a line
    stamped long before lines already seen still lands in its day; the state
    holds one row per (host, day), which grows with hosts and days, not with
    lines.  Each micro-batch's updated counts are appended under its batch
    id; the current table keeps the latest count per key.
    """
    parsed, quarantine = parse_capture_lines(table_stream(spark, landing, name, LINES_SCHEMA, files_per_batch))
    q_quarantine = (
        quarantine.writeStream.format("parquet")
        .option("path", f"{out}/quarantine")
        .option("checkpointLocation", f"{out}/checkpoint_quarantine")
        .trigger(availableNow=True)
        .start()
    )
    counts = parsed.where(F.col("host").isNotNull()).groupBy("host", F.to_date("datetime").alias("day")).count()
    q_counts = (
        counts.select("host", "day", F.col("count").cast("bigint").alias("n"))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/checkpoint_counts")
        .foreachBatch(lambda df, batch_id: write_attempt(df, f"{out}/updates", batch_id))
        .trigger(availableNow=True)
        .start()
    )
    return q_quarantine, q_counts


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest count of every (host, day)."""
    updates = read_attempts(spark, f"{out}/updates", COUNT_SCHEMA)
    return updates.groupBy("host", "day").agg(F.max_by("n", "batch_id").cast("bigint").alias("n"))


def packet_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the capture lines of ``data_dir`` to their end; return the per-host daily counts."""
    out = fresh_dir(spark, "packet_stream")
    for q in start_packet_counts(spark, data_dir, "packet_lines", out):
        run_to_end(q)
    return current_counts(spark, out)


def _counts_sql() -> str:
    from quarry.plans.packets import PACKETS_CTE

    return f"""WITH {PACKETS_CTE}
SELECT host, CAST(datetime AS DATE) AS day, CAST(count(*) AS BIGINT) AS n FROM packets WHERE host IS NOT NULL GROUP BY 1, 2
"""


PACKET_STREAM_COUNTS_SQL = _counts_sql()
