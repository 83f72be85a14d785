"""Loading the Parquet tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    The session time zone is pinned to UTC so that dates taken from instants
    and instants shown as text mean the same on every machine.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(data_dir, name))


def with_row_identity(df: DataFrame, name: str = "_row") -> DataFrame:
    """Attach a stable identity to every stored row: (file, position in file).

    Exact repeats of a row stay distinguishable, and the identity does not
    change when a stage is recomputed after an executor is lost, unlike
    ``monotonically_increasing_id``.  The file is kept as a 64-bit hash of its
    path, so the identity is two longs wherever it is shuffled.
    """
    return df.withColumn(
        name,
        F.struct(
            F.xxhash64(F.col("_metadata.file_path")).alias("file"),
            F.col("_metadata.row_index").alias("pos"),
        ),
    )
