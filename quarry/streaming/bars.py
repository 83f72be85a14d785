"""Streaming load of price-bar files as they appear in their landing folder."""

from __future__ import annotations

from pyspark.sql import SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.bars import BAR_FILE_SCHEMA
from quarry.sources.bars import DATA_SUFFIX, VALUE_COLUMNS, bar_time, market_of


def start_bar_stream(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Append the lines of every new ``.csv`` file of ``landing`` to the Parquet table ``sink``, then stop.

    A batch reads new files only, whenever they arrive and whatever day they
    are for.  The checkpoint keeps which files are done and the sink which
    batches are complete, so a restart neither loses nor repeats a line.  Other
    files, such as partial uploads, are left alone.  A number that can't be
    read fails the stream; a line without a readable time has a NULL
    date_time.  No key check is made across files.
    """
    reader = spark.readStream.schema(BAR_FILE_SCHEMA).option("header", True).option("escape", '"').option("mode", "FAILFAST")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.option("pathGlobFilter", f"*{DATA_SUFFIX}").csv(landing)
    name = F.col("_metadata.file_name")
    bars = lines.select(
        market_of(name).alias("market"), bar_time(name, F.col("time_text")).alias("date_time"), *VALUE_COLUMNS, name.alias("source"), "line_no"
    )
    return bars.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink)
