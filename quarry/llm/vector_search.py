"""Nearest neighbours by cosine, with a navigable small-world graph for each shard.

Vectors are dealt to shards of bounded size.  A shard's graph has layers: every
vector is in the lowest one, and each layer above holds a random share of the
layer below.  A vector is linked to near but differing neighbours among those
that came before it, which the graph so far finds, and they are linked back.
Graphs are built once and stored as a table with flat arrays of neighbour
numbers.  A search reads each graph once, walks down its layers for many
queries at once, and merges the nearest of every shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.session import write_named
from quarry.sources.tables import read_table

# Numbers in the vectors of a shard, and vectors that a shard of long ones may hold anyway.
SHARD_NUMBERS, SHARD_ROWS = 1 << 21, 8192
# Vectors that are compared with all others before a graph is good enough to search, and queries that walk together.
FIRST, TOGETHER = 16384, 1024
# Links of a vector: made when it is added, and kept in all.
LINKS, MOST_LINKS = 16, 32
# Nearest earlier vectors that links are chosen from, and vectors that a search keeps in view.  Among 25,000 vectors
# without clusters, half of each finds 89 % of the nearest, these find 98 %.
CANDIDATES, BREADTH = 96, 256
# Vectors in view whose links a search follows at once.
STRIDE = 4
SHARE_ABOVE = 16
SEED = 20

INDEX_SCHEMA = "shard int, place int, embedding array<double>, ids array<bigint>, links array<int>"


def choose_links(vectors: np.ndarray, near: np.ndarray, similarity: np.ndarray, most: int) -> np.ndarray:
    """Of each row's candidates, nearest first, those nearer to it than to any chosen before; -1 fills up.

    Rows that keep fewer than ``most`` take the nearest of the others too.
    """
    n, width = near.shape
    chosen = np.zeros((n, width), dtype=bool)
    valid = near >= 0
    at = np.where(valid, near, 0)
    between = vectors[at] @ vectors[at].transpose(0, 2, 1)
    for i in range(width):
        rival = np.where(chosen, between[:, i], -2).max(axis=1)
        chosen[:, i] = valid[:, i] & (similarity[:, i] > rival) & (chosen.sum(axis=1) < most)
    order = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :most]
    return np.take_along_axis(near, order, axis=1)


def nearest_earlier(vectors: np.ndarray, rows: np.ndarray, since: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of the consecutive ``rows`` the nearest of those from ``since`` up to itself, and their similarity."""
    similarity = vectors[rows] @ vectors[since : rows[-1] + 1].T
    similarity[np.arange(since, rows[-1] + 1) >= rows[:, None]] = -3
    width = min(CANDIDATES, similarity.shape[1])
    near = np.argpartition(-similarity, width - 1, axis=1)[:, :width]
    values = np.take_along_axis(similarity, near, axis=1)
    return np.where(values > -3, near + since, -1), values


class Graph:
    """Unit vectors in random order, and the links of each layer from the top.

    A layer holds the first vectors of the order, so a vector has the same
    place in all its layers.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray, first: int = FIRST) -> Graph:
        sizes = [len(vectors)]
        while sizes[-1] > MOST_LINKS:
            sizes.append(-(-sizes[-1] // SHARE_ABOVE))
        graph = cls(vectors, [])
        for size in reversed(sizes):
            graph.add_layer(size, first)
        return graph

    def add_layer(self, size: int, first: int) -> None:
        """Link the first ``size`` vectors one block after the other; -1 fills up their links."""
        links = np.full((size, MOST_LINKS), -1, dtype=np.int32)
        value = np.full((size, MOST_LINKS), -3, dtype=np.float32)
        # Entries for a search come from the layer above, so its vectors must be in this one already.
        first = max(first, len(self.layers[-1]) if self.layers else 0)
        vectors, block = self.vectors[:size], 512
        for start in range(0, size, block):
            rows = np.arange(start, min(size, start + block))
            near, near_value = nearest_earlier(vectors, rows, 0 if start < first else start)
            if start >= first:
                found, found_value = walk(vectors, links, vectors[rows], self.enter(vectors[rows]), CANDIDATES)
                near, near_value = np.concatenate([near, found], axis=1), np.concatenate([near_value, found_value], axis=1)
            order = np.argsort(-near_value, axis=1, kind="stable")[:, :CANDIDATES]
            near, near_value = np.take_along_axis(near, order, axis=1), np.take_along_axis(near_value, order, axis=1)
            chosen = choose_links(vectors, near, near_value, LINKS)
            links[rows, : chosen.shape[1]] = chosen
            later, earlier = np.repeat(rows, chosen.shape[1]), chosen.ravel()
            self.link_back(links, value, later[earlier >= 0], earlier[earlier >= 0])
        self.layers.append(links)

    def link_back(self, links: np.ndarray, value: np.ndarray, later: np.ndarray, earlier: np.ndarray) -> None:
        """Give the places after a vector's own links to the nearest of those that chose it."""
        similarity = np.einsum("nd,nd->n", self.vectors[later], self.vectors[earlier])
        touched = np.unique(earlier)
        at, place = np.nonzero(value[touched] > -3)
        before = touched[at]
        target = np.concatenate([before, earlier])
        source = np.concatenate([links[before, place], later])
        worth = np.concatenate([value[before, place], similarity])
        links[before, place], value[before, place] = -1, -3
        order = np.lexsort((-worth, target))
        target, source, worth = target[order], source[order], worth[order]
        place = np.arange(len(target)) - np.searchsorted(target, target) + (links[target] >= 0).sum(axis=1)
        fits = place < MOST_LINKS
        links[target[fits], place[fits]] = source[fits]
        value[target[fits], place[fits]] = worth[fits]

    def enter(self, queries: np.ndarray) -> np.ndarray:
        """Places near the queries, from a short walk down the given layers."""
        places = np.zeros((len(queries), 1), dtype=np.int64)
        for links in self.layers:
            places, _ = walk(self.vectors[: len(links)], links, queries, places, 4)
        return places

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Places of about the ``k`` nearest vectors of each query; -1 fills up."""
        above = Graph(self.vectors, self.layers[:-1])
        return walk(self.vectors, self.layers[-1], queries, above.enter(queries), max(k, BREADTH))[0][:, :k]


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search from ``entry`` for all queries together, keeping the ``breadth`` nearest in view, nearest first.

    Every step follows the links of a query's ``STRIDE`` nearest vectors whose links it has not followed yet.
    """
    n = len(queries)
    view = np.full((n, breadth), -1, dtype=np.int32)
    value = np.full((n, breadth), -3, dtype=np.float32)
    done = np.ones((n, breadth), dtype=bool)
    seen = np.zeros((n, len(vectors)), dtype=bool)
    fresh, active = entry.astype(np.int32), np.arange(n)
    while len(active):
        fresh.sort(axis=1)
        new = (fresh >= 0) & ~seen[active[:, None], fresh]
        new[:, 1:] &= fresh[:, 1:] != fresh[:, :-1]
        row, place = np.nonzero(new)[0], fresh[new]
        seen[active[row], place] = True
        near = np.full(fresh.shape, -3, dtype=np.float32)
        near[new] = np.einsum("nd,nd->n", vectors[place], queries[active[row]])
        places, values = np.concatenate([view[active], fresh], axis=1), np.concatenate([value[active], near], axis=1)
        flags = np.concatenate([done[active], ~new], axis=1)
        best = np.argpartition(-values, breadth - 1, axis=1)[:, :breadth]
        places, values, flags = (np.take_along_axis(x, best, axis=1) for x in (places, values, flags))
        left = ~flags.all(axis=1)
        following = np.argpartition(np.where(flags, 4, -values), min(STRIDE, breadth) - 1, axis=1)[:, :STRIDE]
        fresh = np.where(np.take_along_axis(flags, following, axis=1)[:, :, None], -1, links[np.take_along_axis(places, following, axis=1)])
        np.put_along_axis(flags, following, True, axis=1)
        view[active], value[active], done[active] = places, values, flags
        active = active[left]
        fresh = fresh[left].reshape(len(active), fresh.shape[1] * fresh.shape[2])
    order = np.argsort(-value, axis=1, kind="stable")
    value = np.take_along_axis(value, order, axis=1)
    return np.where(value > -3, np.take_along_axis(view, order, axis=1), -1), value


def usable(vector: Column) -> Column:
    """Whether a vector is neither NULL, empty nor zero, and all its parts are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, k: int = 5) -> DataFrame:
    """Store the graphs of all ``vectors`` (vec_id, embedding) as a table for :func:`search_index`.

    Its rows are distinct vectors with their place in the graph of their shard,
    links in each layer from the lowest, and their ``k`` + 1 smallest ids: no
    other of them can be among the ``k`` nearest of a query.  Vectors must be
    :func:`usable`, have an id, and all have the same length.
    """
    first = vectors.select(F.size("embedding").alias("d")).first()
    if first is None:
        return vectors.sparkSession.createDataFrame([], INDEX_SCHEMA)
    shards = -(-vectors.count() // max(SHARD_ROWS, SHARD_NUMBERS // first.d))
    smallest = lambda ids: F.slice(F.array_sort(F.array_distinct(ids)), 1, k + 1)
    spread = vectors.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("salt"))
    partial = spread.groupBy("embedding", "salt").agg(smallest(F.collect_set("vec_id")).alias("ids"))
    distinct = partial.groupBy("embedding").agg(smallest(F.flatten(F.collect_list("ids"))).alias("ids"))
    shard_of = F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sample(frac=1, random_state=SEED)
        graph = Graph.build(unit(np.array(rows["embedding"].tolist(), dtype=np.float64)).astype(np.float32))
        links = [np.concatenate([layer[i] for layer in reversed(graph.layers) if i < len(layer)]) for i in range(len(rows))]
        return rows.assign(place=np.arange(len(rows)), links=links)[["shard", "place", "embedding", "ids", "links"]]

    return write_named(distinct.withColumn("shard", shard_of).groupBy("shard").applyInPandas(build, INDEX_SCHEMA), "vector-index")


def stored_graph(rows: pd.DataFrame) -> Graph:
    """The graph of one shard's rows, which are in the order of their places."""
    vectors = unit(np.array(rows["embedding"].tolist(), dtype=np.float64)).astype(np.float32)
    links = rows["links"].to_numpy()
    layers = []
    while len(links) and len(links[0]) > len(layers) * MOST_LINKS:
        at = len(layers) * MOST_LINKS
        layers.append(np.array([flat[at : at + MOST_LINKS] for flat in links if len(flat) > at]))
    return Graph(vectors, layers[::-1])


def search_index(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors in ``index`` for each of ``queries`` (query_id, embedding).

    Returns query_id, rank from 1, vec_id and score, the cosine in double
    precision; ties go to the smaller vec_id.  A vector is no neighbour of its
    own.  One task loads a shard's graph, then queries pass through it in
    batches, so neither graphs nor queries are ever gathered as a whole.
    """
    shards = index.agg(F.max("shard")).first()[0]
    shards = 0 if shards is None else shards + 1
    # Queries come after all places of a graph.
    asked = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1)) if shards else F.array().cast("array<int>")).alias("shard"),
        F.lit(2**31 - 1).alias("place"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.array(F.col("query_id").cast("bigint")).alias("ids"), F.lit(None).cast("array<int>").alias("links"),
    )

    def answers(graph: Graph, stored: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        exact = unit(np.array(wanted["embedding"].tolist(), dtype=np.float64))
        found = graph.search(exact.astype(np.float32), 4 * k)
        at, place = np.nonzero(found >= 0)
        rows = found[at, place]
        score = np.einsum("nd,nd->n", exact[at], unit(np.array(stored["embedding"].to_numpy()[rows].tolist())))
        ids = stored["ids"].to_numpy()[rows]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        query_ids = np.concatenate(wanted["ids"].to_numpy())
        out = pd.DataFrame({"query_id": np.repeat(query_ids[at], counts), "vec_id": np.concatenate(ids), "score": np.repeat(score, counts)})
        out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return out.groupby("query_id").head(k)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, parts, graph, stored = None, [], None, None
        for batch in batches:
            for (number, asks), rows in batch.groupby(["shard", batch["links"].isna()]):
                if number != shard:
                    shard, parts, graph = number, [], None
                if not asks:
                    parts.append(rows)
                    continue
                if graph is None and parts:
                    stored = pd.concat(parts)
                    graph, parts = stored_graph(stored), []
                for start in range(0, len(rows) if graph else 0, TOGETHER):
                    yield answers(graph, stored, rows.iloc[start : start + TOGETHER])

    ordered = index.union(asked).repartition(max(1, min(shards, 1 << 14)), "shard").sortWithinPartitions("shard", "place")
    found = ordered.mapInPandas(search, "query_id long, vec_id long, score double")
    best = F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("away"), "vec_id"))), 1, k)
    merged = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("place", "near"))
    return merged.select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", (-F.col("near.away")).alias("score"))


def nearest(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest of all ``vectors`` (vec_id, embedding) for those where ``queries`` holds.

    Returns the columns of :func:`search_index`.  Vectors that are not
    :func:`usable` take no part, nor do rows without an id.
    """
    parts = F.transform("embedding", lambda x: x.cast("double")).alias("embedding")
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", parts, F.coalesce(queries, F.lit(False)).alias("is_query"))
    rows = write_named(rows, "usable-vectors")
    asked = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding")
    return search_index(build_index(rows.select("vec_id", "embedding"), k), asked, k)


def unit(vectors: np.ndarray) -> np.ndarray:
    """The rows at length one, without overflow for very large or small parts."""
    scaled = vectors / np.abs(vectors).max(axis=1)[:, None]
    return scaled / np.sqrt((scaled**2).sum(axis=1))[:, None]


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by id, among all others."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
