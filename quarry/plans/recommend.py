"""Flavor recommender: biased matrix factorization over station-flavor scores.

The model predicts ``mean + station bias + flavor bias + p_station . q_flavor``
and minimises the squared error plus, for every rating, ``REG`` times the
squares of the biases and factors that it involves.  Mean and biases are
averages that a few alternating aggregations refine over the ratings reduced to
one row per pair; the factors are fitted to what the biases leave unexplained,
by alternating least squares over the same rows.  The ratings never pass through
the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.operators.factorization import pair_factors
from quarry.operators.sequence import dense_index
from quarry.plans.vending import choice_scores, flavor_scores
from quarry.session import fresh_dir, write_named, write_table

SCALE = (-1.0, 2.0)
RANK = 100
REG = 0.02
BIAS_ROUNDS = 5
FOLDS = 5
SEED = 7
# Ratings of one ALS block; small data sets use MLlib's own ten blocks.
BLOCK_RATINGS = 5_000_000


@dataclass
class FittedRecommender:
    """A model as stored: its mean, and per station and flavor the bias (bs, bf), index (sidx, fidx) and factors (ps, qf)."""

    mean: float
    stations: DataFrame
    flavors: DataFrame


def load(spark: SparkSession, path: str) -> FittedRecommender:
    """The model that :func:`fit` stored at ``path``."""
    return FittedRecommender(
        spark.read.parquet(f"{path}/mean").first()["mean"],
        spark.read.parquet(f"{path}/stations"),
        spark.read.parquet(f"{path}/flavors"),
    )


def fit(
    ratings: DataFrame, rank: int = RANK, reg: float = REG, seed: int = SEED, max_iter: int = 10, path: str | None = None
) -> FittedRecommender:
    """Fit mean, biases and factors on ``(station_id, flavor, score)`` ratings and store them at ``path``, a new folder."""
    spark = ratings.sparkSession
    path = path or fresh_dir(spark, "recommender")
    score = F.col("score").cast("double")
    cells = ratings.groupBy("station_id", "flavor").agg(F.count(score).alias("n"), F.sum(score).alias("total"))
    cells = write_named(cells, "rating-cells")
    n_ratings, total = cells.agg(F.sum("n"), F.sum("total")).first()
    mean = total / n_ratings
    write_table(spark.createDataFrame([(mean,)], "mean double"), f"{path}/mean")

    def bias(known: DataFrame, key: str, other: str, out: str) -> DataFrame:
        left = F.sum(F.col("total") - F.col("n") * (F.lit(mean) + F.col(other)))
        return known.groupBy(key).agg((left / (F.sum("n") * (1 + reg))).alias(out))

    stations = cells.select("station_id").distinct().withColumn("bs", F.lit(0.0))
    for _ in range(BIAS_ROUNDS):
        flavors = bias(cells.join(stations, "station_id"), "flavor", "bs", "bf")
        # Written, so that each round starts from the one before instead of repeating it.
        flavors = write_named(flavors, "flavor-biases")
        stations = write_named(bias(cells.join(flavors, "flavor"), "station_id", "bf", "bs"), "station-biases")
    # ALS needs 32-bit ids.
    stations = write_named(dense_index(stations, ["station_id"], "sidx").withColumn("sidx", F.col("sidx").cast("int")), "station-ids")
    flavors = write_named(dense_index(flavors, ["flavor"], "fidx").withColumn("fidx", F.col("fidx").cast("int")), "flavor-ids")
    unexplained = F.col("total") - F.col("n") * (F.lit(mean) + F.col("bs") + F.col("bf"))
    pairs = cells.join(stations, "station_id").join(flavors, "flavor").select(
        F.col("sidx").alias("user"), F.col("fidx").alias("item"), "n", unexplained.alias("total")
    )
    blocks = max(10, -(-n_ratings // BLOCK_RATINGS))
    ps, qf = pair_factors(write_named(pairs, "rating-pairs"), rank, reg, max_iter, blocks, seed)
    write_table(stations.join(ps.toDF("sidx", "ps"), "sidx"), f"{path}/stations")
    write_table(flavors.join(qf.toDF("fidx", "qf"), "fidx"), f"{path}/flavors")
    return load(spark, path)


def predict(model: FittedRecommender, pairs: DataFrame) -> DataFrame:
    """Add ``predicted`` to ``(station_id, flavor)`` pairs, clipped to the score scale.

    Unknown stations or flavors fall back to the biases that exist, else the mean.
    """
    known = pairs.join(model.stations, "station_id", "left").join(model.flavors, "flavor", "left")
    product = F.aggregate(F.zip_with("ps", "qf", lambda p, q: p.cast("double") * q), F.lit(0.0), lambda a, b: a + b)
    raw = F.lit(model.mean) + sum(F.coalesce(part, F.lit(0.0)) for part in (F.col("bs"), F.col("bf"), product))
    clipped = F.least(F.greatest(raw, F.lit(SCALE[0])), F.lit(SCALE[1]))
    return known.withColumn("predicted", clipped).drop("bs", "bf", "sidx", "fidx", "ps", "qf")


def flavor_recommender_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all ratings and predict every station-flavor pair, tried or not.

    The grid is every rated station times every rated flavor; the flavor list
    is a small array exploded per station.  The fitted model is stored, so that
    :func:`load` can bring it back for other predictions.
    """
    ratings = write_table(choice_scores(spark, data_dir), fresh_dir(spark, "ratings"))
    model = fit(ratings)
    flavors = ratings.select(F.sort_array(F.collect_set("flavor"))).scalar()
    grid = ratings.select("station_id").distinct().select("station_id", F.explode(flavors).alias("flavor"))
    observed = flavor_scores(ratings).select("station_id", "flavor", F.col("mean_score").alias("observed_mean"))
    return predict(model, grid).join(observed, ["station_id", "flavor"], "left").select(
        "station_id", "flavor", "predicted", "observed_mean"
    )


def station_flavor_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every station, its worst scoring flavor and the untried one with the best prediction."""
    pairs = flavor_recommender_fit(spark, data_dir)
    tried = F.col("observed_mean").isNotNull()
    # The smallest struct: lowest score or highest prediction, then the first name.
    chosen = pairs.groupBy("station_id").agg(
        F.min(F.when(tried, F.struct("observed_mean", "flavor"))).alias("cut"),
        F.min(F.when(~tried, F.struct((-F.col("predicted")).alias("against"), "flavor"))).alias("add"),
    )
    return chosen.select(
        "station_id", F.col("cut.flavor").alias("cut_flavor"), F.col("cut.observed_mean").alias("cut_score"),
        F.col("add.flavor").alias("add_flavor"), (-F.col("add.against")).alias("add_predicted"),
    )


def flavor_recommender_cv(spark: SparkSession, data_dir: str, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """k-fold cross-validated RMSE and MAE of the recommender.

    A rating's fold is a hash of its identity (station_id, line_no, slot) and
    the seed, so it is the same on every run and partitioning.  Each of the
    ``folds`` fits is a distributed job.
    """
    ratings = choice_scores(spark, data_dir).withColumn(
        "fold", F.pmod(F.xxhash64("station_id", "line_no", "slot", F.lit(seed)), F.lit(folds)).cast("int")
    )
    ratings = write_table(ratings, fresh_dir(spark, "ratings_folds"))

    def errors(fold: int) -> DataFrame:
        model = fit(ratings.where(F.col("fold") != fold))
        # Equal ratings have equal errors.
        test = ratings.where(F.col("fold") == fold).groupBy("station_id", "flavor", "score").agg(F.count("*").alias("n"))
        off = F.abs(F.col("predicted") - F.col("score"))
        return predict(model, test).agg(
            F.lit(fold).cast("int").alias("fold"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_test"),
            F.sqrt(F.sum(F.col("n") * off * off) / F.sum("n")).alias("rmse"),
            (F.sum(F.col("n") * off) / F.sum("n")).alias("mae"),
        )

    # A fit is many short jobs, so the folds share the cluster.
    with ThreadPoolExecutor(folds) as pool:
        return reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(spark)(errors), range(folds)))


def flavor_recommender_predict(spark: SparkSession, data_dir: str, draws: int = 10, seed: int = SEED) -> DataFrame:
    """Predict ``draws`` seeded random station-flavor pairs beside their observed mean.

    The station and the flavor of a draw are picked independently and
    uniformly from those in the ratings, by hashing (seed, draw) into their
    dense id ranges; the same seed gives the same pairs.
    """
    ratings = write_table(choice_scores(spark, data_dir), fresh_dir(spark, "ratings"))
    model = fit(ratings)
    n_st = model.stations.select(F.count(F.lit(1))).scalar()
    n_fl = model.flavors.select(F.count(F.lit(1))).scalar()
    picks = spark.range(draws).select(
        F.col("id").cast("int").alias("draw"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit("station")), n_st).cast("int").alias("sidx"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit("flavor")), n_fl).cast("int").alias("fidx"),
    )
    pairs = picks.join(model.stations, "sidx").join(model.flavors, "fidx").select("draw", "station_id", "flavor")
    observed = flavor_scores(ratings).select("station_id", "flavor", F.col("mean_score").alias("observed_mean"))
    return predict(model, pairs).join(observed, ["station_id", "flavor"], "left").select(
        "draw", "station_id", "flavor", "predicted", "observed_mean"
    )
