"""Streaming visit sessions that stay exact when entries arrive out of order.

Entries within ten seconds of a user's previous entry are dropped, so all that
matters of a burst of entries is its first entry and the time of its last one.
A late entry may start, prolong or join bursts, and any order of arrival leads
to the same bursts.  A batch stores what it adds to each user and day: at most
one burst every ten seconds, however many entries there are.  These stored parts
are the stream's state, which is only added to and never read by a later batch.
Sessions are put together from the parts of all batches.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.visits import TEN_SECONDS_US, VISIT_SESSIONS_SQL, sessions_of
from quarry.session import fresh_dir, write_named
from quarry.streaming.common import read_attempts, run_to_end, table_stream, write_attempt

LOG_SCHEMA = "user_id long, visit_time timestamp, medium string"
BURSTS = "starts array<long>, ends array<long>, mediums array<string>"
DAY_SCHEMA = f"user_id long, day long, {BURSTS}"
BURST_TYPE = pa.struct([("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("mediums", pa.list_(pa.string()))])
DAY_US = 86_400_000_000


def join_bursts(starts: list[int], ends: list[int], mediums: list[str | None]) -> tuple[list, list, list]:
    """Bursts in order, those within ten seconds of each other joined.  Of first entries at one time, the lower medium counts, NULL first."""
    joined: list[list] = []
    for start, end, medium in sorted(zip(starts, ends, mediums), key=lambda b: (b[0], b[2] is not None, b[2] or "")):
        if joined and start - joined[-1][1] <= TEN_SECONDS_US:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end, medium])
    return tuple(map(list, zip(*joined)))


def joined_bursts(starts: Column, ends: Column, mediums: Column) -> Column:
    """:func:`join_bursts` for three columns of arrays."""

    def join(starts: pa.Array, ends: pa.Array, mediums: pa.Array) -> pa.Array:
        days = map(join_bursts, starts.to_pylist(), ends.to_pylist(), mediums.to_pylist())
        return pa.array([dict(zip(("starts", "ends", "mediums"), day)) for day in days], BURST_TYPE)

    return F.arrow_udf(join, f"struct<{BURSTS.replace(' ', ':').replace(',:', ',')}>").asNondeterministic()(starts, ends, mediums)


def write_days(entries: DataFrame, out: str, batch_id: int) -> None:
    """Store what one batch adds to each user and day.

    Of entries within the same ten seconds only the first one and the last time
    matter, so a day has few rows to put in its lists, however busy the user.
    """
    t = F.unix_micros("visit_time")
    slots = entries.groupBy("user_id", F.floor(t / TEN_SECONDS_US).alias("slot")).agg(
        F.min(F.struct(t.alias("t"), "medium")).alias("first"), F.max(t).alias("last")
    )
    day = F.floor(F.col("slot") * TEN_SECONDS_US / DAY_US).alias("day")
    lists = slots.groupBy("user_id", day).agg(F.collect_list(F.struct("first.t", "last", "first.medium")).alias("s"))
    write_attempt(lists.select("user_id", "day", F.col("s.t").alias("starts"), F.col("s.last").alias("ends"), F.col("s.medium").alias("mediums")), out, batch_id)


def start_visit_sessions(spark: SparkSession, landing: str, name: str, out: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Bring the days under ``out`` up to date with all files of table ``name`` in ``landing``, then stop."""
    log = table_stream(spark, landing, name, LOG_SCHEMA, files_per_batch)
    return (
        log.writeStream.option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(lambda df, batch_id: write_days(df, f"{out}/days", batch_id))
        .trigger(availableNow=True)
        .start()
    )


def current_sessions(spark: SparkSession, out: str) -> DataFrame:
    """All sessions by the entries read so far."""
    written = read_attempts(spark, f"{out}/days", DAY_SCHEMA)
    days = written.groupBy("user_id", "day").agg(F.collect_list(F.struct("starts", "ends", "mediums")).alias("b"))
    days = days.select("user_id", "day", joined_bursts(*[F.flatten(F.col("b")[c]) for c in ("starts", "ends", "mediums")]).alias("b"))
    # A day's first burst may go on from the day before.
    before = F.lag(F.array_max("b.ends")).over(Window.partitionBy("user_id").orderBy("day"))
    bursts = days.withColumn("before", before).select("user_id", "before", F.inline(F.arrays_zip("b.starts", "b.mediums")))
    kept = bursts.where(F.col("before").isNull() | (F.col("starts") - F.col("before") > TEN_SECONDS_US))
    entries = kept.select("user_id", F.timestamp_micros("starts").alias("visit_time"), F.col("mediums").alias("medium"))
    # Written first: the session steps read their input more than once.
    return sessions_of(write_named(entries, "visit_bursts"))


def visit_stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the visit log of ``data_dir`` to its end; return the current sessions."""
    out = fresh_dir(spark, "visit_stream")
    run_to_end(start_visit_sessions(spark, data_dir, "visit_log", out))
    return current_sessions(spark, out)


VISIT_STREAM_SESSIONS_SQL = VISIT_SESSIONS_SQL
