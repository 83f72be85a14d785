"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.session import read_if_exists


def table_stream(spark: SparkSession, folder: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they appear in ``folder``.

    The table is ``<name>.parquet``, a file or a folder of files as Spark
    writes it, and any ``<name>-<anything>.parquet`` beside it; each new file
    is picked up once.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{.parquet,-*.parquet}}")


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available now, then stop (``availableNow`` trigger)."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_attempt(df: DataFrame, folder: str, batch_id: int) -> None:
    """Append one micro-batch as its own attempt, and mark it when it is complete.

    A replayed batch writes a second attempt; readers keep one complete attempt
    per batch (see :func:`read_attempts`), so nothing is counted twice, nothing
    half-written is read, and no earlier file is ever deleted.
    """
    attempt = uuid.uuid4().hex
    tagged = df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn("attempt", F.lit(attempt))
    tagged.write.parquet(f"{folder}/rows/{batch_id:012d}-{attempt}")
    mark = df.sparkSession.createDataFrame([(batch_id, attempt)], "batch_id bigint, attempt string")
    mark.write.parquet(f"{folder}/complete/{batch_id:012d}-{attempt}")


def read_attempts(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows written by :func:`write_attempt`, from one complete attempt per batch."""
    marks = read_if_exists(spark, f"{folder}/complete/*")
    if marks is None:
        return spark.createDataFrame([], schema + ", batch_id bigint, attempt string")
    chosen = marks.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return spark.read.parquet(f"{folder}/rows/*").join(chosen, ["batch_id", "attempt"], "left_semi")
