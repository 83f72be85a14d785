"""Factors from one row for each pair against MLlib's ALS on every single rating."""

import random

import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from quarry.operators import factorization
from quarry.plans import recommend


def test_equals_als_on_single_ratings(spark, monkeypatch):
    # Made-up ratings: most pairs have several, some have none, and users fill many blocks.
    monkeypatch.setattr(factorization, "BLOCK_PAIRS", 20)
    dice = random.Random(3)
    rows = [(u, i, dice.choice([2.0, -1.0])) for u in range(40) for i in range(6) for _ in range(dice.choice([0, 1, 4, 9])) if (u + i) % 5]
    ratings = spark.createDataFrame(rows, "user int, item int, score double")
    pairs = ratings.groupBy("user", "item").agg(F.count("*").alias("n"), F.sum("score").alias("total"))
    found = factorization.pair_factors(pairs, rank=8, reg=0.02, max_iter=4, blocks=3, seed=5)
    als = ALS(rank=8, regParam=0.02, maxIter=4, numUserBlocks=3, numItemBlocks=3, seed=5, userCol="user", itemCol="item", ratingCol="score")
    model = als.fit(ratings)
    for got, want in zip(found, (model.userFactors, model.itemFactors)):
        got, want = dict(got.collect()), dict(want.collect())
        assert got.keys() == want.keys()
        assert all(got[k] == pytest.approx(want[k], abs=1e-3) for k in want)


def test_factors_are_fitted_to_one_row_for_each_pair(spark, monkeypatch):
    sizes, fit = [], ALS.fit
    monkeypatch.setattr(ALS, "fit", lambda self, rows: sizes.append(rows.count()) or fit(self, rows))
    # Made-up ratings: 4 pairs, 50 times each.
    ratings = spark.createDataFrame([(s, f, 2 if s == 1 else -1) for s in (1, 2) for f in ("lime", "mint")] * 50, "station_id long, flavor string, score int")
    recommend.fit(ratings, rank=3, max_iter=2)
    assert sizes == [4]
