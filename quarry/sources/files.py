"""Reading and writing delimited text files the way analysts receive them.

* :func:`read_delimited` - header line, ``,`` or ``;`` separator, types
  inferred or declared; with a declared schema a malformed number fails the
  read instead of silently becoming NULL.
* :func:`read_folder` - every matching file of a folder in one scan, each row
  tagged with its file name.
* :func:`with_file_ordinal` - the 0-based place of each row's file among the
  matched files in name order, the id a per-file loop would have given.
* :func:`write_delimited` - a CSV folder with a header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType


def read_delimited(
    spark: SparkSession, path: str, sep: str = ",", schema: StructType | str | None = None, strict: bool = True
) -> DataFrame:
    """Read CSV with a header line.

    Without ``schema`` the column types are inferred (one extra pass over the
    data).  With ``schema`` and ``strict`` the read runs in ``FAILFAST`` mode and
    checks the header against the schema, so a bad value stops the job.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    reader = reader.schema(schema)
    if strict:
        reader = reader.option("mode", "FAILFAST").option("enforceSchema", False)
    return reader.csv(path)


def read_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.csv",
    sep: str = ",",
    schema: StructType | str | None = None,
    file_col: str = "source",
    strict: bool = False,
) -> DataFrame:
    """All files of ``folder`` whose name matches ``pattern``, in one scan.

    Each row carries the name of its file (not the full path) in ``file_col``,
    read from the file metadata column, so no per-file loop is needed.  With
    ``schema`` and ``strict`` a value of the wrong type stops the job.  A quote
    inside quoted text is doubled.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("pathGlobFilter", pattern).option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    if strict:
        reader = reader.option("mode", "FAILFAST")
    df = reader.csv(folder)
    return df.withColumn(file_col, F.col("_metadata.file_name"))


def folder_files(spark: SparkSession, folder: str, pattern: str = "*.csv", file_col: str = "source") -> DataFrame:
    """The names of all matching files of ``folder``, those with only a header or nothing at all included."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return listing.select(F.url_decode(F.regexp_replace(F.substring_index("path", "/", -1), r"\+", "%2B")).alias(file_col))


def with_file_ordinal(df: DataFrame, file_col: str = "source", out: str = "file_ordinal", files: DataFrame | None = None) -> DataFrame:
    """Add the 0-based position of each row's file among all files, in name order.

    ``files`` lists the names (see :func:`folder_files`), so files without rows
    count too; without it only files with rows do.  The numbering runs over one
    row per file and is joined back to the rows.
    """
    names = (df if files is None else files).select(file_col).distinct()
    numbered = names.select(file_col, (F.row_number().over(Window.orderBy(file_col)) - 1).cast("int").alias(out))
    return df.join(numbered, file_col)


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as a CSV folder with a header line; fails if ``path`` exists."""
    df.write.mode("errorifexists").option("header", True).option("sep", sep).csv(path)
