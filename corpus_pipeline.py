"""A training corpus from raw documents: drop junk, drop copies, mask personal data, pack sequences.

Each stage reads what its predecessor kept, as a written table, and returns
documents with the same columns; the last one returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.packing import pack_documents
from quarry.llm.private_data import labelled_texts, redact
from quarry.llm.quality_classifier import with_quality_score
from quarry.llm.quality_rules import with_quality_rules
from quarry.llm.simhash_dedup import keep_one_per_group
from quarry.session import write_named
from quarry.sources.tables import read_table


def _apart(docs: DataFrame) -> DataFrame:
    """Each row as one struct, so that its columns can't clash with those of an operator."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", "text")


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality classifier scores under one half."""
    return with_quality_score(_apart(docs)).where("junk_score < 0.5").select("doc.*")


def apply_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    labels = read_table(spark, data_dir, "labels")
    return with_quality_rules(_apart(docs), labels).where("rules.kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_per_group(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind, and count the characters anew."""
    masked = redact(docs, labelled_texts(docs))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*[F.col(f"`{c}`") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", drop_junk),
    ("quality rules", apply_rules),
    ("near-duplicates", drop_near_duplicates),
    ("private data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to table ``documents``; every result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_named(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
