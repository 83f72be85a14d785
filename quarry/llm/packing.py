"""Packing documents into training sequences with as little waste as possible.

Only what doesn't fill whole sequences needs packing: a document's first,
shorter piece.  A grouping genetic algorithm packs them.  A solution is a list
of sequences.  Crossover injects well-filled sequences of one parent into the
other, drops those that would hold a document twice, and fits the documents
set free where they leave the least room.

Documents are dealt to groups of bounded size that need several sequences each.
Every group is evolved on several islands, which send each other their best
solutions between epochs.
Sequences that stay poorly filled are opened again, and their documents from
all groups are packed together, until one group holds them all.
"""

from __future__ import annotations

import random
import sys
import zlib
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.tokenizer_files import byte_level_encoder, send_tokenizer
from quarry.session import write_named
from quarry.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
CAPACITY = 1024
END_OF_DOCUMENT = 2
GROUP = 4096
ISLANDS, EPOCHS = 2, 2
POPULATION, GENERATIONS = 6, 6
# Sequences of each group that are opened again for the next round, at most.
REOPENED = 4

Bins = list[list[int]]


def document_ids(text: str, encoder) -> bytes:
    """The ids of a text and ``END_OF_DOCUMENT``, as little-endian unsigned 32-bit integers."""
    ids = array("I", encoder.text(text) if text else [])
    ids.append(END_OF_DOCUMENT)
    if sys.byteorder == "big":
        ids.byteswap()
    return ids.tobytes()


def pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str = TOKENIZER, folder: str | None = None) -> DataFrame:
    """Cut every document into pieces: doc_id, piece, start, length and ids_crc32.

    A document's ids are those of its whole text, then ``END_OF_DOCUMENT``.
    All pieces but the first hold ``capacity`` ids.  NULL counts as empty.
    """
    source = send_tokenizer(docs.sparkSession, tokenizer, folder)
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]

    def cut(texts: pa.Array) -> pa.Array:
        encoder = byte_level_encoder(source.value)
        offsets, rows = [0], []
        for text in texts.to_pylist():
            ids = document_ids(text or "", encoder)
            n = len(ids) // 4
            start, end, piece = 0, n % capacity or capacity, 0
            while start < n:
                rows.append((piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
                start, end, piece = end, end + capacity, piece + 1
            offsets.append(len(rows))
        columns = zip(*rows) if rows else [[]] * 4
        values = pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    schema = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"
    # Every document has a piece.  "inline" would make Spark test for that first, by cutting the document twice.
    return docs.select("doc_id", F.arrow_udf(cut, schema)("text").alias("pieces")).selectExpr("doc_id", "inline_outer(pieces)")


def best_fit(items: list[int], sizes: list[int], bins: Bins, capacity: int) -> Bins:
    """Put each item where it leaves the least room, or into a new bin.  Changes and returns ``bins``."""
    open_at: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if some bin has room r
    for i, held in enumerate(bins):
        room = capacity - sum([sizes[x] for x in held])
        open_at.setdefault(room, []).append(i)
        rooms |= 1 << room
    for item in items:
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = open_at[room].pop()
            if not open_at[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        open_at.setdefault(room - size, []).append(at)
        rooms |= 1 << (room - size)
    return bins


def fitness(bins: Bins, sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins are better; with as many, unevenly filled ones are."""
    return -len(bins), sum(sum([sizes[x] for x in held]) ** 2 for held in bins) / capacity**2


def crossover(mother: Bins, father: Bins, sizes: list[int], capacity: int, dice: random.Random) -> Bins:
    """The mother's bins with some of the father's fullest, and displaced items fitted in again."""
    full = [held for held in father if sum([sizes[x] for x in held]) >= 0.98 * capacity]
    injected = dice.sample(full, dice.randint(1, max(1, len(full) // 4))) if full else []
    inside = {x for held in injected for x in held}
    child, displaced = [list(held) for held in injected], []
    for held in mother:
        if inside.isdisjoint(held):
            child.append(list(held))
        else:
            displaced += [x for x in held if x not in inside]
    # The emptiest bin is always opened: its items are what keeps the count up.
    if child:
        displaced += child.pop(min(range(len(child)), key=lambda i: sum([sizes[x] for x in child[i]])))
    displaced.sort(key=lambda x: -sizes[x])
    return best_fit(displaced, sizes, child, capacity)


def evolve(sizes: list[int], migrants: list[Bins], capacity: int, seed: int) -> Bins:
    """The best packing that one island finds in an epoch, starting from what other islands sent."""
    dice = random.Random(seed)
    least = -(-sum(sizes) // capacity)
    order = sorted(range(len(sizes)), key=lambda x: -sizes[x])
    population = [*migrants] or [best_fit(order, sizes, [], capacity)]
    rank = lambda bins: fitness(bins, sizes, capacity)
    best = max(population, key=rank)
    while len(population) < POPULATION and len(best) > least:
        noise = [sizes[x] * dice.uniform(0.8, 1) for x in range(len(sizes))]
        population.append(best_fit(sorted(order, key=lambda x: -noise[x]), sizes, [], capacity))
        best = max(best, population[-1], key=rank)
    for _ in range(GENERATIONS):
        if len(best) <= least or len(population) < 2:
            break
        population.sort(key=rank, reverse=True)
        half = population[: max(2, POPULATION // 2)]
        children = [crossover(*dice.sample(half, 2), sizes, capacity, dice) for _ in range(POPULATION - len(half))]
        population = half + children
        best = max(population, key=rank)
    return best


def _to_bins(numbers: np.ndarray) -> Bins:
    bins: dict[int, list[int]] = {}
    for item, number in enumerate(numbers.tolist()):
        bins.setdefault(number, []).append(item)
    return list(bins.values())


def pack_groups(items: DataFrame, capacity: int) -> DataFrame:
    """Pack (grp, item, length) within each group: adds bin, and room, what is left free in it."""

    def epoch(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("item", ignore_index=True)
        sizes = pdf["length"].tolist()
        sent = np.array(pdf["sent"].tolist(), dtype=np.int64).reshape(len(pdf), -1)
        best = evolve(sizes, [_to_bins(column) for column in sent.T], capacity, int(pdf["item"].iloc[0]) * ISLANDS + int(pdf["island"].iloc[0]))
        number, room = np.zeros(len(pdf), np.int64), np.zeros(len(pdf), np.int64)
        for i, held in enumerate(best):
            number[held], room[held] = i, capacity - sum(sizes[x] for x in held)
        return pdf[["grp", "item", "length", "island"]].assign(bin=number, room=room, bins=len(best))

    schema = "grp long, item long, length long, island int, bin long, room long, bins long"
    islands = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")
    state = items.select("grp", "item", "length", F.array().cast("array<long>").alias("sent"))
    for _ in range(EPOCHS):
        found = state.select("*", islands).groupBy("grp", "island").applyInPandas(epoch, schema)
        solutions = F.array_sort(F.collect_list(F.struct("bins", "island", "bin", "room"))).alias("found")
        state = found.groupBy("grp", "item", "length").agg(solutions).select("*", F.col("found.bin").alias("sent"))
    # Sorted by the number of bins, so the first island's solution is the best one's.
    return state.select("grp", "item", "length", F.col("found")[0]["bin"].alias("bin"), F.col("found")[0]["room"].alias("room"))


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack items (item: a unique long, length: 1 to ``capacity``) into sequences of at most ``capacity``.

    Returns item, sequence_id (the smallest item of the sequence) and offset,
    its place there.  An empty table gives an empty result.

    A group's items fill twice as many sequences as are opened again, on
    average, so every round settles half of them or more.
    """
    settled, waiting = [], write_named(items.select("item", "length"), "packing-items")
    while True:
        count, total = waiting.agg(F.count("*"), F.sum("length")).first()
        if not count:
            break
        groups = max(1, min(-(-count // GROUP), total // (2 * REOPENED * capacity)))
        dealt = waiting.withColumn("grp", F.pmod(F.xxhash64("item"), F.lit(groups)))
        packed = write_named(pack_groups(dealt, capacity), "packed-items")
        if groups > 1:
            bins = packed.groupBy("grp", "bin").agg(F.first("room").alias("room")).where("room > 0")
            opened = bins.groupBy("grp").agg(F.array_sort(F.collect_list(F.struct(-F.col("room"), "bin"))).alias("b"))
            opened = opened.select("grp", F.explode(F.slice("b", 1, REOPENED)).alias("b")).select("grp", "b.bin")
            waiting = write_named(packed.join(opened, ["grp", "bin"], "left_semi").select("item", "length"), "packing-items")
            packed = packed.join(opened, ["grp", "bin"], "left_anti")
        held = F.array_sort(F.collect_list(F.struct("item", "length"))).alias("held")
        settled.append(packed.groupBy("grp", "bin").agg(held))
        if groups == 1:
            break
    if not settled:
        return waiting.select("item", F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    bins = settled[0]
    for more in settled[1:]:
        bins = bins.union(more)
    before = F.expr("transform(held, (x, i) -> struct(x.item as item, aggregate(slice(held, 1, i), 0L, (s, y) -> s + y.length) as offset))")
    return bins.select(F.col("held")[0]["item"].alias("sequence_id"), F.explode(before).alias("x")).select("x.item", "sequence_id", "x.offset")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str = TOKENIZER, folder: str | None = None) -> DataFrame:
    """Pack all rows of ``docs`` (doc_id, text): one row for each piece with its sequence_id and offset.

    Pieces that fill a sequence have one of their own.  Repeated rows and rows
    without an id are packed like any other.
    """
    numbered = pieces(docs.select("doc_id", "text"), capacity, tokenizer, folder).withColumn("item", F.monotonically_increasing_id())
    cut = write_named(numbered, "document-pieces")
    full = cut.where(F.col("length") == capacity).select("*", F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = cut.where(F.col("length") < capacity)
    return full.union(short.join(pack(short, capacity), "item").select(full.columns)).drop("item")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most ``CAPACITY`` tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
