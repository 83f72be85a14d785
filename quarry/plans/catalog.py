"""A catalog of books from one CSV file for each language."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.sources.catalog import create_table, drop_table, replace_table

BOOK_FILE_SCHEMA = "book_id bigint, author string, title string, paragraphs string"
# Quotes inside quoted text are doubled.  A quoted empty text is empty, one without quotes is NULL.
BOOK_FILE_OPTIONS = {
    "header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def build_book_catalog(spark: SparkSession, files: dict[str, str], table: str = "book") -> DataFrame:
    """Load one file for each language into staging tables, and put them together as ``table``.

    ``files`` maps the name of a language to a CSV file or folder.  The
    staging tables are dropped at the end, also after a failure; readers of
    ``table`` see its old rows until the new ones are complete.
    """
    run, staged = uuid.uuid4().hex, []
    try:
        for number, (language, path) in enumerate(files.items()):
            # Spark reads empty texts as NULL, unless they are given another value first.
            reader = spark.read.schema(BOOK_FILE_SCHEMA).options(**BOOK_FILE_OPTIONS).options(mode="FAILFAST", emptyValue=run)
            texts = {c: F.when(F.col(c) == run, "").otherwise(F.col(c)) for c in ("author", "title", "paragraphs")}
            rows = reader.csv(path).withColumns(texts)
            name = f"{table}_stage_{number}_{run}"
            staged.append(name)
            create_table(rows.select("book_id", F.lit(language).alias("language"), "author", "title", "paragraphs"), name)
        return replace_table(reduce(DataFrame.unionByName, map(spark.table, staged)), table, bucket_by="book_id")
    finally:
        for name in staged:
            drop_table(spark, name)
