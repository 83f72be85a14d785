"""Ranked search: the documents that best match each of many long queries, exactly.

A document's score for an item is a sum over the item's terms of the term's
weight in the corpus times how strongly the document uses it.  Both sides are
kept in trees.  A node of the document tree holds, for every term, the highest
strength below it, and a node of the item tree whether some item below it has
the term.  Their product bounds every score between the two nodes; if it is
below the weakest k-th best score of the node's items, none of these pairs is
looked at.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.llm.byte_ngrams import as_bytes
from quarry.llm.license_scan import words_of
from quarry.llm.text_batches import limit_batches
from quarry.session import write_named
from quarry.sources.tables import read_table

TOP = 50
# Items searched at once, on average: their terms are sent to every task.
ITEMS_AT_ONCE = 256
# Documents in one tree, and children of a node.
TREE_DOCS, FAN_OUT = 512, 8
# One document in so many gives the first bounds; the final ranking covers all.
BOUND_SAMPLE = 16


class Items(NamedTuple):
    """Search items and the terms that they have: one row of ``has`` for each."""

    ids: list
    terms: dict[bytes, int]
    has: np.ndarray


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term), each once.  Rows that share an item_id are one item with the terms of all of them."""

    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set(words_of(t))) for t in as_bytes(texts).to_pylist()], pa.list_(pa.binary()))

    return items.select("item_id", F.explode(F.arrow_udf(terms, "array<binary>")("text")).alias("term")).distinct()


def to_items(rows: list) -> Items:
    terms = {t: i for i, t in enumerate(sorted({bytes(r.term) for r in rows}))}
    ids = {item: i for i, item in enumerate(dict.fromkeys(r.item_id for r in rows))}
    has = np.zeros((len(ids), len(terms)), bool)
    for r in rows:
        has[ids[r.item_id], terms[bytes(r.term)]] = True
    # Items that share their rarest terms come to stand side by side, and so in one node.
    order = np.lexsort((np.where(has, has.sum(axis=0), len(ids) + 1).argmin(axis=1),))
    names = list(ids)
    return Items([names[i] for i in order], terms, has[order])


def document_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """For every document with a term: doc_id, n (its terms with repeats), and the ids and counts of those in ``terms``."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def count(texts: pa.Array) -> pa.Array:
        sizes, ids, counts = [], [], []
        for text in as_bytes(texts).to_pylist():
            words = words_of(text)
            found = Counter(i for i in map(known.value.get, words) if i is not None)
            sizes.append(len(words))
            ids.append(list(found.keys()))
            counts.append(list(found.values()))
        columns = [pa.array(sizes, pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
        return pa.StructArray.from_arrays(columns, ["n", "terms", "counts"])

    counted = docs.select("doc_id", F.arrow_udf(count, "n long, terms array<int>, counts array<int>")("text").alias("found"))
    return counted.select("doc_id", "found.*").where("n > 0")


def term_weights(vectors: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Number of documents, their terms in all, and the weight of each item term."""
    n_docs, length = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(n_terms, np.int64)
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[r.term] = r["count"]
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()]
    return n_docs, length, np.array(weights, np.int64)


def relative_sizes(sizes: list[int], n_docs: int, length: int) -> np.ndarray:
    """Documents' sizes against the mean one, halfway drawn to it: 100 for the mean."""
    return np.array([100 - 50 + 50 * n * n_docs // length for n in sizes], np.int64)


def strengths(counts: np.ndarray, relative: np.ndarray) -> np.ndarray:
    """How strongly documents use terms that occur ``counts`` times in them: below a million."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * relative)


def levels(rows: np.ndarray, fan_out: int) -> list[np.ndarray]:
    """A tree over ``rows``, root first: each node holds the maxima of ``fan_out`` nodes below it."""
    tree = [rows]
    while len(tree[0]) > 1:
        tree.insert(0, np.maximum.reduceat(tree[0], np.arange(0, len(tree[0]), fan_out)))
    return tree


class Best:
    """The best documents of every item so far, and the score that a new one must reach."""

    def __init__(self, least: np.ndarray, top: int):
        self.least, self.top = least.copy(), top
        self.found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(least)

    def add(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = (np.concatenate(pair) for pair in zip(self.found[item], (scores, docs)))
        order = np.lexsort((docs, -scores))[: self.top]
        self.found[item] = scores[order], docs[order]
        if len(order) == self.top:
            self.least[item] = max(self.least[item], scores[order[-1]])


def search_trees(items: list[np.ndarray], docs: list[np.ndarray], doc_ids: np.ndarray, best: Best) -> int:
    """Compare two trees from their roots down; returns how many pairs were scored.

    A term adds less than 1e11 to a score, so sums of floats are exact for
    items of up to 90,000 different terms.
    """
    depth = max(len(items), len(docs))
    # The flatter tree keeps its root for a while.
    items, docs = ([tree[0]] * (depth - len(tree)) + tree for tree in (items, docs))
    weakest = [best.least]
    for upper, lower in zip(items[-2::-1], items[:0:-1]):
        same = len(upper) == len(lower)
        weakest.insert(0, weakest[0] if same else np.minimum.reduceat(weakest[0], np.arange(0, len(lower), FAN_OUT)))
    alive = np.ones((1, 1), bool)
    for level, (left, right) in enumerate(zip(items, docs)):
        for axis, side in ((0, left), (1, right)):
            if alive.shape[axis] < len(side):
                alive = np.repeat(alive, FAN_OUT, axis=axis).take(np.arange(len(side)), axis=axis)
        a, b = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        bounds = np.zeros(alive.shape)
        bounds[np.ix_(a, b)] = left[a] @ right[b].T
        alive &= (bounds > 0) & (bounds >= weakest[level][:, None])
        if not alive.any():
            return 0
    for item in np.flatnonzero(alive.any(axis=1)).tolist():
        hits = np.flatnonzero(alive[item])
        best.add(item, bounds[item, hits].astype(np.int64), doc_ids[hits])
    return int(alive.sum())


def search(vectors: DataFrame, items: Items, weights: np.ndarray, n_docs: int, length: int, least: np.ndarray, top: int) -> DataFrame:
    """(item, doc_id, score): documents that reach ``least``, and at most ``top`` for each item from every task."""
    sent = vectors.sparkSession.sparkContext.broadcast((np.where(items.has, weights, 0).astype(np.float64), least))

    def run(batches):
        weighted, least = sent.value
        best, heaviest = Best(least, top), weighted.max(axis=0)
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_DOCS):
                part = batch.slice(start, TREE_DOCS)
                doc_ids = part.column("doc_id").to_numpy()
                relative = relative_sizes(part.column("n").to_pylist(), n_docs, length)
                terms, counts = (part.column(c).flatten().to_numpy() for c in ("terms", "counts"))
                row = np.repeat(np.arange(len(doc_ids)), part.column("terms").value_lengths().to_numpy())
                values = strengths(counts.astype(np.int64), relative[row])
                # Only terms that these documents have take a column.
                used, column = np.unique(terms, return_inverse=True)
                matrix = np.zeros((len(doc_ids), len(used)))
                matrix[row, column] = values
                if not len(used):
                    continue
                # Documents that share the term which matters most to them come to stand side by side.
                order = np.argsort((matrix * heaviest[used]).argmax(axis=1), kind="stable")
                search_trees(levels(weighted[:, used], FAN_OUT), levels(matrix[order], FAN_OUT), doc_ids[order], best)
        sizes = [len(scores) for scores, _ in best.found]
        columns = [np.repeat(np.arange(len(sizes)), sizes), *(np.concatenate([f[i] for f in best.found]) for i in (1, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return vectors.mapInArrow(run, "item long, doc_id long, score long")


def best_of(found: DataFrame, top: int) -> DataFrame:
    """The ``top`` rows of every item with their rank; equal scores by doc_id."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id: long, text) for every item (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores rank by
    doc_id.  Documents that share no term with an item are not returned for it.
    Repeated rows rank one by one; documents without an id count in the corpus
    but are not ranked; NULL and empty texts have no terms.  Items are searched
    in groups of bounded size, however many there are.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    pairs = write_named(item_terms(items), "item-terms")
    groups = max(1, -(-pairs.select("item_id").distinct().count() // ITEMS_AT_ONCE))
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    results = spark.createDataFrame([], schema)
    for group in range(groups):
        rows = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        if not rows:
            continue
        chosen = to_items(rows)
        vectors = write_named(document_terms(docs, chosen.terms), "document-terms")
        n_docs, length, weights = term_weights(vectors, len(chosen.terms))
        named = vectors.where("doc_id is not null")
        ask = lambda part, least: search(part, chosen, weights, n_docs, length, least, top)
        # Scores reached within a part of the documents bound those of the whole from below.
        least = np.zeros(len(chosen.ids), np.int64)
        sample = named.where(F.pmod(F.xxhash64("doc_id"), F.lit(BOUND_SAMPLE)) == 0)
        for r in best_of(ask(sample, least), top).where(F.col("rank") == top).collect():
            least[r["item"]] = r.score
        names = spark.createDataFrame(list(enumerate(chosen.ids)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = best_of(ask(named, least), top).join(F.broadcast(names), "item")
        results = results.union(found.select("item_id", "rank", "doc_id", "score"))
    return results


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents nearest to every benchmark item, by the terms they share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return search_documents(docs, read_table(spark, data_dir, "benchmark").select("item_id", "text"))
