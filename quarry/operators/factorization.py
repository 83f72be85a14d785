"""Factors of two sides from their pairs, where one row stands for all ratings of a pair."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, functions as F

from quarry.session import write_named

# Pairs that one task works on at a time.
BLOCK_PAIRS = 20_000


def column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()


def equations(pairs: pa.Table, known: pa.Table, key: str, other: str) -> Iterator[tuple[int, float, np.ndarray, np.ndarray]]:
    """For each id in ``key``: its number of ratings and the two sides of its least-squares equations."""
    ids = column(known, "id")
    order = np.argsort(ids)
    vectors = np.stack(known["factors"].to_pylist()).astype(float)[order]
    pairs = pairs.sort_by(key)
    place = np.searchsorted(ids[order], column(pairs, other))
    keys, n, total = column(pairs, key), column(pairs, "n").astype(float), column(pairs, "total")
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    for start, end in zip(starts, [*starts[1:], len(keys)]):
        v, weight = vectors[place[start:end]], n[start:end]
        yield int(keys[start]), weight.sum(), (v.T * weight) @ v, total[start:end] @ v


def solved(n: float, left: np.ndarray, right: np.ndarray, reg: float) -> np.ndarray:
    return np.linalg.solve(left + reg * n * np.eye(len(right)), right).astype(np.float32)


def pair_factors(pairs: DataFrame, rank: int, reg: float, max_iter: int, blocks: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """The factors (id, factors) of users and items, as MLlib's ALS fits them to every single rating.

    ``pairs`` has ``user, item`` (int), the number ``n`` of ratings and their
    ``total``; ``user`` counts from 0 without gaps.  Ratings of one pair differ
    in nothing that the factors depend on but their number and total, so the
    work grows with the pairs, not with the ratings.  MLlib gives the random
    start.  Then items and users are fitted in turn: users within blocks, items
    from sums that each block adds to, so no task gets a whole popular item.
    """
    start = ALS(
        rank=rank, maxIter=0, userCol="user", itemCol="item", ratingCol="total", numUserBlocks=blocks, numItemBlocks=blocks, seed=seed
    ).fit(pairs)
    n_pairs, n_users = pairs.agg(F.count("*"), F.max("user") + 1).first()
    block = lambda user: F.floor(F.col(user) / max(1, BLOCK_PAIRS * n_users // n_pairs))
    pairs = write_named(pairs.withColumn("block", block("user")), "factor-pairs")
    asked = write_named(pairs.select("block", F.col("item").alias("id")).distinct(), "factor-items")

    def item_sums(pairs: pa.Table, users: pa.Table) -> pa.Table:
        sums = [(i, n, left.ravel(), right) for i, n, left, right in equations(pairs, users, "item", "user")]
        ids, n, left, right = map(list, zip(*sums))
        return pa.table({"id": pa.array(ids, pa.int32()), "n": n, "left": left, "right": right})

    def item_factors(sums: pa.Table) -> pa.Table:
        left, right = (sum(part.values.to_numpy() for part in sums[c]) for c in ("left", "right"))
        found = solved(column(sums, "n").sum(), left.reshape(len(right), -1), right, reg)
        return pa.table({"id": sums["id"][:1], "factors": [found]})

    def user_factors(pairs: pa.Table, items: pa.Table) -> pa.Table:
        found = [(u, solved(n, left, right, reg)) for u, n, left, right in equations(pairs, items, "user", "item")]
        ids, factors = map(list, zip(*found))
        return pa.table({"id": pa.array(ids, pa.int32()), "factors": factors})

    by_block, kind = pairs.groupBy("block"), "id int, factors array<float>"
    sums_kind = "id int, n double, left array<double>, right array<double>"
    next_sums = lambda pairs, items: item_sums(pairs, user_factors(pairs, items))
    with_items = lambda items: by_block.cogroup(asked.join(items, "id").groupBy("block"))
    # Written, so that each round starts from the one before instead of repeating it.
    fitted = lambda sums: write_named(sums.groupBy("id").applyInArrow(item_factors, kind), "item-factors")

    users = start.userFactors.select("id", F.col("features").alias("factors"), block("id").alias("block"))
    items = fitted(by_block.cogroup(users.groupBy("block")).applyInArrow(item_sums, sums_kind))
    for _ in range(max_iter - 1):
        items = fitted(with_items(items).applyInArrow(next_sums, sums_kind))
    return write_named(with_items(items).applyInArrow(user_factors, kind), "user-factors"), items
