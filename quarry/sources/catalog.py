"""Named tables in the session's catalog that are replaced as a whole."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.session import fresh_dir


def create_table(df: DataFrame, name: str, bucket_by: str | None = None, buckets: int = 64) -> DataFrame:
    """Write ``df`` to a new folder and create table ``name`` over it.

    With ``bucket_by`` rows are stored in ``buckets`` by that column, sorted.
    Tables with as many buckets by the same key join on it without a shuffle.
    """
    # One task for each bucket, so that none is scattered over many small files.
    writer = df.repartition(buckets, bucket_by).write.bucketBy(buckets, bucket_by).sortBy(bucket_by) if bucket_by else df.write
    writer.option("path", fresh_dir(df.sparkSession, f"table-{name}")).saveAsTable(name)
    return df.sparkSession.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Forget table ``name``; its files stay."""
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")


def replace_table(df: DataFrame, name: str, bucket_by: str | None = None, buckets: int = 64) -> DataFrame:
    """Give table ``name`` the rows of ``df``, once all of them are written; until then, and on failure, it stays as it was.

    An existing table must have the same columns and buckets.
    """
    spark = df.sparkSession
    new = f"{name}_{uuid.uuid4().hex}"
    try:
        stored = create_table(df, new, bucket_by, buckets)
        if not spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE `{new}` RENAME TO `{name}`")
            return spark.table(name)
        if [(f.name, f.dataType) for f in stored.schema] != [(f.name, f.dataType) for f in spark.table(name).schema]:
            raise ValueError(f"table {name} has other columns")
        if _buckets(spark, new) != _buckets(spark, name):
            raise ValueError(f"table {name} has other buckets")
        location = _described(spark, new)["Location"]
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    finally:
        drop_table(spark, new)
    return spark.table(name)


def _described(spark: SparkSession, name: str) -> dict[str, str]:
    return {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED `{name}`").collect()}


def _buckets(spark: SparkSession, name: str) -> tuple:
    found = _described(spark, name)
    return found.get("Num Buckets"), found.get("Bucket Columns")
