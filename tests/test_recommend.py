import pytest
from pyspark.sql import functions as F

from quarry.plans import recommend
from quarry.plans.vending import choice_scores, station_flavor_scores
from quarry.session import fresh_dir


def test_fit_beats_global_mean(spark, sf001):
    got = recommend.flavor_recommender_fit(spark, sf001)
    ratings = choice_scores(spark, sf001)
    stations = ratings.select("station_id").distinct().count()
    flavors = ratings.select("flavor").distinct().count()
    assert got.count() == stations * flavors
    rows = got.agg(F.min("predicted"), F.max("predicted")).first()
    assert rows[0] >= -1 and rows[1] <= 2
    joined = ratings.join(got, ["station_id", "flavor"])
    mean = ratings.select(F.avg("score")).first()[0]
    e = joined.agg(
        F.sqrt(F.avg((F.col("predicted") - F.col("score")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("score")) ** 2)).alias("base"),
    ).first()
    assert e["model"] <= e["base"]


def test_cv_folds_cover_ratings(spark, sf001):
    cv = recommend.flavor_recommender_cv(spark, sf001).toPandas()
    assert sorted(cv["fold"]) == [0, 1, 2, 3, 4]
    assert cv["n_test"].sum() == choice_scores(spark, sf001).count()
    assert (cv["rmse"] >= cv["mae"]).all()
    # Baseline: predict each fold with the mean score of the other folds.
    ratings = choice_scores(spark, sf001).withColumn(
        "fold", F.pmod(F.xxhash64("station_id", "line_no", "slot", F.lit(recommend.SEED)), F.lit(5))
    ).toPandas()
    base = []
    for k in range(5):
        train_mean = ratings[ratings["fold"] != k]["score"].mean()
        test = ratings[ratings["fold"] == k]["score"]
        base.append(((test - train_mean) ** 2).mean() ** 0.5)
    assert cv["rmse"].mean() <= sum(base) / 5


def test_predict_is_repeatable(spark, sf001):
    a = recommend.flavor_recommender_predict(spark, sf001).orderBy("draw").toPandas()
    b = recommend.flavor_recommender_predict(spark, sf001).orderBy("draw").toPandas()
    assert list(a["draw"]) == list(range(10))
    assert list(a["station_id"]) == list(b["station_id"]) and list(a["flavor"]) == list(b["flavor"])
    assert ((a["predicted"] >= -1) & (a["predicted"] <= 2)).all()


def test_loaded_model_predicts_the_same(spark, sf001):
    path = fresh_dir(spark, "model-test")
    ratings = choice_scores(spark, sf001)
    model = recommend.fit(ratings, rank=5, path=path)
    pairs = spark.createDataFrame([(1, "lime"), (2, "lime"), (1, "unknown"), (-7, "unknown")], "station_id long, flavor string")
    rows = [sorted(recommend.predict(m, pairs).collect()) for m in (model, recommend.load(spark, path))]
    assert rows[0] == rows[1] and len(rows[0]) == 4
    # Nothing is known of the last pair but the mean of all scores.
    (unknown,) = [r for r in rows[0] if r["station_id"] == -7]
    assert unknown["predicted"] == pytest.approx(ratings.select(F.avg("score")).first()[0])


def test_swaps_name_only_untried_flavors(spark, odd):
    swaps = recommend.station_flavor_swaps(spark, odd).toPandas().set_index("station_id")
    scores = station_flavor_scores(spark, odd).toPandas()
    tried = scores.groupby("station_id")["flavor"].agg(set)
    assert set(swaps.index) == set(tried.index)
    for station, swap in swaps.iterrows():
        worst = scores[scores["station_id"] == station].sort_values(["mean_score", "flavor"]).iloc[0]
        assert (swap["cut_flavor"], swap["cut_score"]) == (worst["flavor"], worst["mean_score"])
        assert swap["add_flavor"] not in tried[station] and -1 <= swap["add_predicted"] <= 2
