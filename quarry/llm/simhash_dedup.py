"""Near-duplicate groups of documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if more than half of the hashes of the
text's word shingles have it set.  Two fingerprints within ``max_distance``
bits of each other are linked, and linked documents form a group.

Links are found by meeting in the middle: every distinct fingerprint is sent
to each value within half the distance of it.  Two linked fingerprints always
meet at some value, and only fingerprints within the distance can meet, so a
meeting place holds few fingerprints whatever the data.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.llm.byte_ngrams import as_bytes
from quarry.llm.components import connected_components
from quarry.llm.text_batches import limit_batches
from quarry.session import write_named
from quarry.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
# Shingles whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text, as a signed 64-bit integer; 0 without words.

    Only A-Z are lower-cased, and words end at ASCII white space.  A text with
    fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), CHUNK):
        part = hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, out: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the signed 64-bit fingerprint of column ``text`` as ``out``."""
    limit_batches(docs.sparkSession)

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in as_bytes(texts)], pa.int64())

    return docs.withColumn(out, F.arrow_udf(compute, "long")("text"))


def flip_masks(radius: int) -> list[int]:
    """All 64-bit values with at most ``radius`` bits set, as signed integers."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``max_distance`` bits.

    Fingerprints that meet at one value are linked in a chain by size: all of
    them lie within the distance of each other, so the chain loses no group.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    masks = F.array(*[F.lit(m) for m in flip_masks(max_distance // 2)])
    sent = prints.select("fp", F.explode(masks).alias("mask")).select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("met"))
    before = F.lag("fp").over(Window.partitionBy("met").orderBy("fp"))
    pairs = sent.select(F.col("fp").alias("a"), before.alias("b")).where("b is not null").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def duplicate_groups(prints: DataFrame, id_col: str, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Add ``component``, the smallest ``id_col`` of each row's group, to rows with a fingerprint ``fp``.

    ``prints`` is read more than once, so it should be a written table.  Rows
    with a NULL id belong to groups but never name one, unless no other row of
    the group has an id; then the component is NULL.
    """
    distinct = write_named(prints.groupBy("fp").agg(F.min(id_col).alias("_low")), "fingerprints")
    groups = connected_components(linked_fingerprints(distinct, max_distance))
    named = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
    named = named.withColumn("_root", F.coalesce("component", "fp")).drop("component")
    lows = named.groupBy("_root").agg(F.min("_low").alias("component"))
    return prints.join(named.join(lows, "_root").select("fp", "component"), "fp")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and its near-duplicate group.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id of the group.  NULL and empty texts have fingerprint zero and are
    linked like any other; repeated rows stay separate rows.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    prints = write_named(with_fingerprints(docs, "fp").select("doc_id", "fp"), "document-fingerprints")
    groups = duplicate_groups(prints, "doc_id")
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def keep_one_per_group(docs: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group: the smallest doc_id.

    Among repeated rows with that id, one stays.  All columns are returned as
    they were, and a table without rows stays empty.
    """
    columns = docs.columns
    # The row number must not change when a task is repeated, so it is written once.
    stored = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), F.col("text"), F.monotonically_increasing_id().alias("row"))
    stored = write_named(with_fingerprints(stored, "fp").drop("text"), "fingerprinted-documents")
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    groups = duplicate_groups(stored.select("fp", order.alias("order")), "order")
    kept = groups.select(F.col("component.row").alias("row")).distinct()
    return stored.join(kept, "row", "left_semi").select("doc.*")
