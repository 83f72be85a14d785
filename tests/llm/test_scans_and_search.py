"""Licenses, periodic runs and ranked search against plain versions on small, made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from quarry.llm import license_scan, ranked_search
from quarry.llm.license_scan import TemplateIndex, with_licenses, words_of
from quarry.llm.periodic_runs import grammar_runs, re_pair, run_digests, with_periodic_runs, word_runs
from quarry.llm.ranked_search import search_documents

LICENSE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", " \t\n", "word", "é\x1c\x85 x " * 3, "a " * 3000, "x" * 50_000]


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


# Licenses


def test_words_of_licenses():
    for text in ["Under THE (MIT)  License_v2.0", "Éa\x00b`c{d\x7fe 9:8", *filter(None, ODD_TEXTS)]:
        assert [w.decode() for w in words_of(text.encode())] == LICENSE_WORD.findall(lower_ascii(text))


def plain_blocks(words, templates, threshold):
    """Every block of two template sizes, compared with every template."""
    found = set()
    for label, text in templates:
        template = words_of(text.encode())
        step = 1
        while step < len(template):
            step *= 2
        for start in range(0, max(1, len(words)), step):
            block = words[start : start + 2 * step]
            share = len(set(block) & set(template)) / len(set(template))
            if share >= threshold:
                found.add((start, start + len(block), label, share))
    return sorted(found)


def test_blocks_equal_a_comparison_with_every_template():
    dice = random.Random(3)
    vocabulary = [f"w{i}" for i in range(14)]
    for _ in range(300):
        templates = [(f"t{i}", " ".join(dice.choices(vocabulary, k=dice.randint(1, 9)))) for i in range(4)]
        words = [w.encode() for w in dice.choices(vocabulary, k=dice.randint(0, 70))]
        threshold = dice.choice([0.5, 0.8, 1.0])
        index = TemplateIndex(templates, Counter(words), threshold)
        assert index.matches(words) == plain_blocks(words, templates, threshold)


def test_licenses_of_documents(spark, tmp_path):
    texts = [
        "Some text.\nReleased under the MIT License. under-the mit LICENSE",
        "Licensed under the Apache License, Version 2.0",
        "This work is licensed under the GNU\nGeneral Public License, version 2.",
        "Licensed under CC BY-NC 4.0.",
        "the license of a work is under the general heading",
        *ODD_TEXTS,
    ]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in license_scan.document_licenses(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    assert rows[0][1:] == (11, 2, 3, 7, "mit", "mit", 1.0)
    assert (rows[1].base_labels, rows[1].first_word, rows[1].labels) == ("apache-2", 3, "apache-2")
    assert (rows[2].n_base, rows[2].first_word, rows[2].base_labels, rows[2].labels) == (0, None, "", "gpl")
    assert 0.8 <= rows[2].score < 1
    assert (rows[3].base_labels, rows[3].labels) == ("cc-by-nc", "cc-by-nc")
    for i in range(4, len(texts)):
        n = len(LICENSE_WORD.findall(lower_ascii(texts[i] or "")))
        assert rows[i][1:] == (n, 0, None, None, "", "", 0.0)


def test_license_column_beside_clashing_names(spark):
    docs = spark.createDataFrame([("cc by nc", "kept", 1)], "text string, n_words string, places int")
    row = with_licenses(docs).first()
    assert (row.n_words, row.places, row.licenses.n_words) == ("kept", 1, 3)
    assert with_licenses(docs.limit(0)).count() == 0


# Periodic runs


def plain_runs(words, least=12):
    """Runs by the definition: stretches with a period that no neighbour continues."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(least, 2 * q):
                found.setdefault((start, end + q), q)
            start = end + 1
    return sorted(((a, b, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_sequences():
    dice = random.Random(5)
    for _ in range(400):
        letters = dice.choice(["ab", "abc", "abcdefgh"])
        words = dice.choices(letters, k=dice.randint(1, 40))
        for _ in range(dice.randint(0, 3)):
            a = dice.randrange(len(words))
            words = words[:a] + words[a : a + dice.randint(1, 15)] * dice.randint(1, 6) + words[a:]
        yield words[:300]
    yield ["a"] * 500
    yield list("abaab" * 40)


def test_runs_equal_the_definition():
    for words in made_up_sequences():
        want = plain_runs(words)
        assert word_runs([w.encode() for w in words]) == want
        assert grammar_runs([ord(w) - 97 for w in words]) == want


def test_grammar_gives_the_sequence_back():
    for words in made_up_sequences():
        ids = [ord(w) - 97 for w in words]
        out, rules = re_pair(ids)
        base = max(ids) + 1
        while any(s >= base for s in out):
            out = [x for s in out for x in (rules[s - base] if s >= base else (s,))]
        assert out == ids


def test_digests_of_runs(spark):
    unit = "one two three four five"
    texts = [f"before {unit} {unit}  {unit}\none after", *ODD_TEXTS]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in run_digests(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[0][1:] == (1, 1, 16, 5, 3200, sha("1,16,5\n"), sha(f"before {unit} after"))
    for i in (1, 2, 3):
        assert rows[i][1:] == (0, None, None, None, None, sha(""), sha(""))
    assert rows[6][1:] == (1, 0, 3000, 1, 3_000_000, sha("0,3000,1\n"), sha("a"))
    assert rows[7].collapsed_sha256 == sha("x" * 50_000)
    assert with_periodic_runs(docs).first().runs == "x"
    assert run_digests(docs.limit(0)).count() == 0


# Ranked search


def plain_ranking(docs, items, top):
    """Scores by the formula, for every item and document."""
    terms = lambda text: TERM.findall(lower_ascii(text or ""))
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counted = [(d, c) for d, c in counted if c]
    n_docs, length = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            m = 50 + (50 * c.total() * n_docs) // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(terms(text))
                if t in c
            )
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("items_at_once", [4, 256])
def test_ranking_equals_the_formula(spark, monkeypatch, items_at_once):
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", items_at_once)
    dice = random.Random(9)
    vocabulary = [f"W{i}é" for i in range(400)]
    texts = [" ".join(vocabulary[int(400 * dice.random() ** 3)] for _ in range(dice.randint(1, 60))) for _ in range(1500)]
    docs = list(enumerate(texts + texts[:200] + ODD_TEXTS)) + [(None, texts[0])]
    items = [(i, " ".join(dice.choices(vocabulary, k=dice.randint(1, 30)))) for i in range(20)] + [(20, None), (21, ""), (22, "unseen")]
    found = search_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(items, "item_id long, text string"), top=7
    )
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, 7)


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
    assert search_documents(docs, items).select("doc_id", "rank").collect() == [(1, 1)]


def test_trees_skip_pairs():
    """Most pairs are never scored once the best documents are known."""
    import numpy as np

    dice = np.random.default_rng(1)
    items = np.repeat(np.eye(16), 4, axis=0) * 100.0
    docs = np.repeat(np.eye(16), 32, axis=0) * dice.integers(1, 1000, (512, 1))
    best = ranked_search.Best(np.zeros(64, np.int64), 5)
    trees = [ranked_search.levels(side, ranked_search.FAN_OUT) for side in (items, docs)]
    first = ranked_search.search_trees(*trees, np.arange(512), best)
    again = ranked_search.search_trees(*trees, np.arange(512), best)
    assert first == 64 * 32 and again < first / 4
