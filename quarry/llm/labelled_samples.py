"""Labelled documents, and bounded samples of them for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def all_labelled(labels: DataFrame, label: str, value: int, where: Column | None = None) -> DataFrame:
    """(doc_id) of all documents whose ``label`` is ``value``, each once.

    An id with contradicting labels counts as 1.  NULL ids and labels are ignored.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if where is not None:
        known = known.where(where)
    return known.groupBy("doc_id").agg(F.max(label).alias("value")).where(F.col("value") == value).select("doc_id")


def labelled_ids(labels: DataFrame, label: str, value: int, rows: int, where: Column | None = None) -> list[int]:
    """Up to ``rows`` of the ids of ``all_labelled``, in a fixed pseudo-random order."""
    agreed = all_labelled(labels, label, value, where)
    return [r.doc_id for r in agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).collect()]


def ids_table(spark, ids: dict[int, int]) -> DataFrame:
    """(doc_id, label) of a bounded sample, small enough to broadcast."""
    return F.broadcast(spark.createDataFrame(list(ids.items()), "doc_id long, label int"))


def sampled_texts(docs: DataFrame, ids: dict[int, int]) -> DataFrame:
    """(label, text) of the documents in ``ids``, one row for each id, however often it is repeated; NULL texts are left out."""
    picked = docs.select("doc_id", "text").where("text is not null").join(ids_table(docs.sparkSession, ids), "doc_id")
    return picked.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("label", "text")
