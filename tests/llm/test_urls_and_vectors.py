"""URL verdicts, nearest neighbours, and the whole corpus pipeline."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import url_filter, vector_search
from quarry.session import fresh_dir


def test_rules_hosts_and_paths(spark):
    urls = [
        ("https://A.Example.ORG/es/1?x=/fr/", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org/en/12#a/b", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("x://b.com?/de/", "b.com", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = spark.createDataFrame([(i, u[0], "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    for r in url_filter.with_verdicts(rows, None).collect():
        assert (r.url, r.host, r.path, r.rule, r.verdict) == urls[r.page_id]
    assert url_filter.train(url_filter.labelled_by_host(rows.limit(0))) is None


def test_model_judges_unseen_hosts(spark):
    # Invented hosts; the unwanted ones in the test share no name with those in training.
    site = lambda name, i: f"https://{name}.example.net/en/{i}.html"
    known = [(site("casino-win", i), 1) for i in range(60)] + [(site("ththon", i), 0) for i in range(200)]
    model = url_filter.train(spark.createDataFrame(known, "url string, label int"))
    new = spark.createDataFrame([(site("free-stuff", 5),), (site("therha", 5),), (None,)], "url string")
    got = {r.url: r.verdict for r in url_filter.with_verdicts(new, model).collect()}
    assert got[site("free-stuff", 5)] == "block" and got[site("therha", 5)] == "allow" and len(got) == 3


def test_neighbours_against_brute_force(spark):
    dice = np.random.default_rng(1)
    vectors = dice.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in vector_search.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 50):
        score = unit @ unit[q]
        score[q] = -9
        best = np.lexsort((np.arange(3000), -np.round(score, 12)))[:5]
        hits += len({v for v, _ in got[q]} & set(best.tolist()))
        assert all(abs(s - score[v]) < 1e-12 for v, s in got[q])
    assert sorted(got) == list(range(0, 3000, 50)) and hits >= 0.95 * 5 * 60
    assert [v for v, _ in got[150]] == [100, 101, 102, 103, 104]
    assert vector_search.nearest(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_graph_grown_by_search_finds_the_nearest():
    # Clustered vectors, most of them added by searching the graph so far.
    dice = np.random.default_rng(4)
    vectors = vector_search.unit(dice.normal(size=(40, 24))[dice.integers(0, 40, 6000)] + 0.5 * dice.normal(size=(6000, 24))).astype(np.float32)
    graph = vector_search.Graph.build(vectors, first=600)
    assert [len(layer) for layer in graph.layers] == [24, 375, 6000]
    found = graph.search(vectors[:300], 10)
    best = np.argsort(-(vectors[:300] @ vectors.T), axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found, best)]) > 0.95


def test_graph_finds_the_nearest_without_clusters():
    # Directions drawn at random: the nearest is hardly nearer than many others.
    dice = np.random.default_rng(6)
    vectors = vector_search.unit(dice.normal(size=(8000, 64))).astype(np.float32)
    graph = vector_search.Graph.build(vectors, first=600)
    asked = vector_search.unit(dice.normal(size=(200, 64))).astype(np.float32)
    best = np.argsort(-(asked @ vectors.T), axis=1)[:, :5]
    assert np.mean([np.isin(a, b).mean() for a, b in zip(best, graph.search(asked, 20))]) > 0.95


def test_stored_graphs_serve_later_queries(spark):
    dice = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(dice.normal(size=(900, 8)))]
    index = vector_search.build_index(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert index.count() == 900
    asked = spark.createDataFrame([(-1, rows[7][1]), (-2, [-x for x in rows[9][1]])], "query_id long, embedding array<double>")
    got = vector_search.search_index(index, asked, 3).collect()
    assert sorted((r.query_id, r["rank"]) for r in got) == [(q, i) for q in (-2, -1) for i in (1, 2, 3)]
    assert [(r.vec_id, round(r.score, 12)) for r in got if r.query_id == -1 and r["rank"] == 1] == [(7, 1.0)]


def test_pipeline_keeps_clean_documents_and_masks_the_rest(spark):
    # Invented prose, one exact copy, one near copy, shouted junk and a made-up address.
    dice = random.Random(9)
    prose = lambda: " ".join("".join(dice.choices("etaoinshrdlu", k=dice.randint(2, 8))) for _ in range(120)) + "."
    texts = [prose() for _ in range(60)]
    texts += [texts[0], "mail ab.12@mail.example.com " + prose()] + [(prose().upper().replace(" ", "!! ")) for _ in range(8)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    labels = docs.where("doc_id < 40").select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    folder = fresh_dir(spark, "pipeline-test")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    current = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        current = stage(spark, current, folder)
        assert current.columns == docs.columns, name
        current = spark.createDataFrame(current.collect(), docs.schema)
    kept = {r.doc_id: r.text for r in current.collect()}
    assert sorted(kept) == [*range(60), 61]
    assert "<email>" in kept[61] and "@" not in kept[61] and kept[5] == texts[5]
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(kept)
