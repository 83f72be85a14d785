"""Session-level helpers: where jobs write, and how they cut lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage, so every executor can
    read what another one wrote.  A local session without the setting gets a
    folder of its own, registered as the checkpoint folder; on a cluster a
    missing setting is an error, since machines don't share local folders.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="quarry-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, never-used output folder under the shared scratch folder."""
    return f"{shared_dir(spark)}/quarry/{name}-{uuid.uuid4().hex}"


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; any other trouble is raised."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable in this session."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the re-read table.

    Re-reading cuts the lineage: later stages start from the written files and
    a lost executor never forces the upstream plan to be recomputed.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Given the columns, since a partitioned table without rows has no file to read them from.
    stored = [f for f in df.schema if f.name not in (partition_by or [])]
    parts = [f for f in df.schema if f.name in (partition_by or [])]
    return df.sparkSession.read.schema(StructType(stored + parts)).parquet(path)


def write_named(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared scratch folder."""
    return write_table(df, fresh_dir(df.sparkSession, name), partition_by)
