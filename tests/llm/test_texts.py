"""Operators on texts, against the libraries and plain rules they must agree with."""

import hashlib
import json
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from quarry.llm import bpe_codec, packing, private_data, quality_classifier, quality_rules, simhash_dedup, token_counts, toxicity
from quarry.llm.components import connected_components
from quarry.llm.text_batches import limit_batches

# Texts made up to be awkward: white space of all kinds, control characters, special tokens, long words.
ODD_TEXTS = [
    None, "", " ", "a", "  a   b ", "a\n \n b\n ", "a\x1cb c\x00", "x" * 5000, "É́ ÀΣΑΣ Σ İstanbul", "don't I'LL 123 4é5",
    "a<|endoftext|>B <|startoftext|> c", "日本語テキスト 😀😀", "one two", "the the the the the", "a | b # c", "\u00a0 a\u2003b",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "made up") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "made up"), (3, "a", "made up"), (3, "a", "made up")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_counts_equal_the_library(odd_docs):
    tokenizer = library(token_counts.TOKENIZER)
    rows = token_counts.with_token_counts(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert r.n_tokens == len(tokenizer.encode(r.text or "", add_special_tokens=False).ids), r.text


def test_token_counts_with_two_tokenizers_of_one_name(spark, tmp_path):
    docs = spark.createDataFrame([("one unfamiliar wordlikething",)], "text string")
    spec = json.loads(library(token_counts.TOKENIZER).to_str())
    spec["model"]["merges"] = []
    (tmp_path / token_counts.TOKENIZER).write_text(json.dumps(spec))
    first = token_counts.with_token_counts(docs).first().n_tokens
    assert token_counts.with_token_counts(docs, folder=str(tmp_path)).first().n_tokens == 28
    assert token_counts.with_token_counts(docs).first().n_tokens == first < 28


def test_frequent_words_come_from_all_texts(spark):
    docs = spark.range(0, 400, 1, 8).selectExpr("concat('start w', id div 100, ' w', id div 100, ' common') AS text")
    assert token_counts.frequent_words(docs) == ["common", "w0", "w1", "w2", "w3"]


def test_batch_limits_read_any_size(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    for given, want in [("64m", "8388608"), ("1k", "1k"), ("4194304", "4194304")]:
        spark.conf.set(name, given)
        limit_batches(spark)
        assert spark.conf.get(name) == want
    spark.conf.set(name, before)


def test_codec_equals_the_library(odd_docs):
    tokenizer = library(bpe_codec.TOKENIZER)
    for r in bpe_codec.with_round_trip(odd_docs).collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        want = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
        assert tuple(r.codec) == want, r.text


def test_very_long_words_encode_quickly():
    dice = random.Random(4)
    word = "".join(dice.choices("etaoinshrdlu", k=80_000))
    source = library(bpe_codec.TOKENIZER).to_str()
    codec = bpe_codec.Codec(source)
    codec.table.rank_of
    began = time.monotonic()
    codec.learn([word])
    assert time.monotonic() - began < 5
    assert codec.ids[word] == np.array(library(bpe_codec.TOKENIZER).encode(word, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("few", [0, 16, 1000])
def test_segment_tree_merges_like_repeated_scans(monkeypatch, few):
    monkeypatch.setattr(bpe_codec, "FEW_WORDS", few)
    merges = [["a", "b"], ["b", "b"], ["ab", "a"], ["bb", "a"], ["a", "a"]]
    vocab = {t: i for i, t in enumerate(["a", "b", "ab", "bb", "aba", "bba", "aa"])}
    rank = {tuple(m): i for i, m in enumerate(merges)}
    dice = random.Random(3)
    words = [[dice.choice("ab") for _ in range(dice.randint(1, 40))] for _ in range(300)]
    flat = np.array([vocab[c] for w in words for c in w])
    got, sizes = bpe_codec.merge_words(flat, np.array([len(w) for w in words]), bpe_codec.MergeTable(vocab, merges))
    ends = np.cumsum(sizes)
    for word, start, end in zip(words, ends - sizes, ends):
        while pairs := [(rank[p], i) for i, p in enumerate(zip(word, word[1:])) if p in rank]:
            _, i = min(pairs)
            word = [*word[:i], word[i] + word[i + 1], *word[i + 2 :]]
        assert got[start:end].tolist() == [vocab[t] for t in word]


def test_packing_cuts_every_document_once(odd_docs):
    plan = packing.pieces(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("ArrowEvalPython", plan)) == 1


def test_packing_keeps_every_token_once(odd_docs):
    tokenizer = library(packing.TOKENIZER)
    pieces = packing.pack_documents(odd_docs, capacity=64).collect()
    places = {}
    for p in pieces:
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64
    text = {r.doc_id: r.text for r in odd_docs.collect()}
    long = sorted((p for p in pieces if p.doc_id == 7), key=lambda p: p.piece)
    ids = np.array([*tokenizer.encode(text[7], add_special_tokens=False).ids, 2], "<u4")
    assert sum(p.length for p in long) == len(ids) and all(p.length == 64 for p in long[1:])
    assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in long)
    assert len(pieces) - len(long) == odd_docs.count() - 1


def test_packing_is_close_to_the_least_number(spark):
    dice = random.Random(5)
    sizes = [dice.randint(1, 400) for _ in range(6000)]
    packed = packing.pack(spark.createDataFrame(list(enumerate(sizes)), "item long, length long"), 1024)
    assert packed.count() == 6000
    assert packed.select("sequence_id").distinct().count() <= -(-sum(sizes) // 1024) + 2


@pytest.mark.parametrize("capacity", [1024, 100_000])
def test_packing_ends_when_a_group_fits_into_few_sequences(spark, monkeypatch, capacity):
    rounds = []
    pack_groups = packing.pack_groups

    def counted(*args):
        rounds.append(args)
        assert len(rounds) < 10
        return pack_groups(*args)

    monkeypatch.setattr(packing, "pack_groups", counted)
    # As many empty texts: each is one token.
    packed = packing.pack(spark.range(5000).selectExpr("id AS item", "1L AS length"), capacity)
    assert packed.select("item").distinct().count() == packed.count() == 5000
    assert packed.select("sequence_id").distinct().count() == -(-5000 // capacity)


def test_text_statistics():
    text = "a b c a b c x\nsame line\n \nsame line\n#é"
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    # "a b c" twice; "same line" twice, but no window of three words around it repeats.
    assert quality_rules.text_statistics(text.encode()) == (len(words), sum(map(len, words)), 1, 1, 6)
    assert quality_rules.repeated_words([b"a"] * 5) == 5
    assert quality_rules.text_statistics(b"") == (0, 0, 0, 0, 0)


def test_rules_reject_what_trusted_text_never_looks_like(spark):
    dice = random.Random(1)
    plain = lambda: " ".join("".join(dice.choices("etaoinshr", k=5)) for _ in range(80))
    rows = [(i, plain()) for i in range(60)] + [(i, plain().upper()) for i in range(60, 70)] + [(99, None), (98, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(None, 1), (61, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.rules.kept for r in quality_rules.with_quality_rules(docs, labels).collect()}
    assert [i for i, k in kept.items() if k] == list(range(60))
    empty = quality_rules.with_quality_rules(docs.limit(0), labels.limit(0))
    assert empty.count() == 0


@pytest.mark.parametrize("slots", [1, 7, 1 << 20])
def test_trusted_documents_are_joined_exactly(spark, monkeypatch, slots):
    monkeypatch.setattr(quality_rules, "SLOTS", slots)
    rows = [(i % 90, f"text {i % 7}") for i in range(200)] + [(None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ids = spark.createDataFrame([(i,) for i in range(0, 300, 3)], "doc_id long")
    found = quality_rules.documents_in(docs, ids)
    assert sorted(map(tuple, found.collect())) == sorted(r for r in rows if r[0] is not None and r[0] % 3 == 0)
    assert "SortMergeJoin" in found._jdf.queryExecution().executedPlan().toString()


def test_every_trusted_document_counts(spark):
    docs = spark.range(10_100).selectExpr("id AS doc_id", "concat('text ', id, ' ', hex(id * 7919)) AS text")
    judged = quality_rules.with_quality_rules(docs, docs.selectExpr("doc_id", "1 AS quality"))
    # Where all documents are trusted, both multinomials are the same.
    assert judged.where("rules.ratio != 0").count() == 0


def test_junk_probabilities_find_the_noisy_patterns():
    got = quality_classifier.junk_probabilities({0: 900, 0b11: 60, 0b10: 5, 0b1100: 40})
    assert got[0] < 0.1 and min(got[0b11], got[0b1100]) > 0.9
    assert quality_classifier.junk_probabilities({}) == {}


def test_quality_agrees_with_held_back_labels(spark, sf01):
    scores = quality_classifier.document_quality_scores(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = scores.join(labels, "doc_id").select("kept", "quality").collect()
    assert sum(r.kept == bool(r.quality) for r in rows) >= 0.97 * len(rows)


def test_quality_of_odd_and_no_documents(odd_docs):
    assert quality_classifier.with_quality_score(odd_docs).where("junk_score between 0 and 1").count() == odd_docs.count()
    assert quality_classifier.with_quality_score(odd_docs.limit(0)).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_by_the_definition():
    for text in ODD_TEXTS:
        assert simhash_dedup.fingerprint((text or "").encode()) % 2**64 == plain_fingerprint(text)


def test_groups_equal_brute_force(spark):
    dice = random.Random(7)
    base = [dice.getrandbits(63) for _ in range(40)]
    prints = base + [p ^ (1 << dice.randrange(63)) ^ (1 << dice.randrange(63)) for p in base for _ in range(3)] + base[:5] + [0, 0, 1, 7]
    rows = list(enumerate(prints))
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in rows:
            for j, b in rows:
                if (a ^ b).bit_count() <= 2 and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    got = simhash_dedup.duplicate_groups(spark.createDataFrame(rows, "id long, fp long"), "id")
    assert {r.id: r.component for r in got.collect()} == dict(enumerate(root))


def test_components_of_a_long_path_and_none(spark):
    path = [(i, i + 1) for i in range(200)] + [(500, 400), (400, 500), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {400: 400, 500: 400}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(odd_docs):
    kept = simhash_dedup.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = kept.collect()
    assert len({plain_fingerprint(r.text) for r in rows}) == len(rows)
    assert [r.doc_id for r in rows if r.text == "a"] == [3] and [r.doc_id for r in rows if not (r.text or "").strip()] == [0]


def test_toxicity_on_labels_that_were_held_back(spark):
    # Invented words: documents with "zork" or "blarg" count as toxic.
    dice = random.Random(2)
    text = lambda extra: " ".join(dice.sample([*("".join(dice.choices("abcdefgh", k=4)) for _ in range(60)), *extra], 60 + len(extra)))
    rows = [(i, text([dice.choice(["Zork!", "blarg"])] if i % 4 == 0 else [])) for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs, labels).collect()}
    right = sum((got[i].score >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert right >= 98 and got[1000].score == got[1001].score == 0
    hit = next(got[i] for i in range(300, 400, 4) if got[i].score >= 0.5)
    source = dict(rows)
    assert all(source[i][s.start : s.end] in ("Zork!", "blarg") for i in range(300, 400) for s in got[i].spans) and hit.spans
    assert toxicity.with_toxicity(docs, labels.limit(0)).where("toxicity.score = 0").count() == docs.count()


PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def test_toxic_words_late_in_a_text_are_learnt():
    # Made-up words stand for toxic ones: one early in each text, another one after hundreds of plain words.
    dice = random.Random(6)
    plain = lambda n: dice.choices([f"{a}{b}en" for a in "bdfgkl" for b in "aeiou"], k=n)
    toxic = [" ".join([*plain(3), *["grobian"] * 6, *plain(300), "schurke", *plain(5)]) for _ in range(60)]
    clean = [" ".join(plain(200)) for _ in range(200)]
    scores = toxicity._WordScores(toxicity.train(toxic, clean))
    found, spans = toxicity.score_texts(["baden schurke baden", "baden daben"], scores)
    assert found[0] > 0.5 > found[1] and spans[0] == [(6, 13)]


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    fits = [
        lambda m: True,
        lambda m: all(int(p) <= 255 for p in m[0].split(".")),
        lambda m: 16 <= len(digits(m)) <= 19 and private_data.passes_luhn(digits(m)),
        lambda m: 8 <= len(digits(m)) <= 15,
    ]
    return [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if fits[k](m)]


def test_patterns_by_their_definition():
    # Made-up contacts and numbers, joined at random.
    dice = random.Random(4)
    parts = ["a.b@c.de", "@", "x@y", "1.2.3.4", "1.2.3.256.7", "4111111111111111", "4111 1111-1111 1111", "+1 (269) 555-3296", "+", " ", ".", "é", "-5", "\n", "9"]
    for _ in range(3000):
        text = "".join(dice.choices(parts, k=dice.randint(1, 8)))
        assert private_data.base_spans(text) == plain_spans(text), text


def test_a_repeated_id_gives_one_training_text(spark):
    docs = spark.range(50).selectExpr("id div 49 AS doc_id", "concat('text ', id) AS text")
    assert private_data.labelled_texts(docs) == ["text 0", "text 49"]


def test_field_adds_what_a_pattern_misses(spark):
    # The greedy phone pattern swallows the card number here and fails; all numbers are made up.
    known = [f"call +1 ({i}) 555-{i}9 or mail ab.{i}@mail.example.com about 4111111111111111 on {i}" for i in range(200, 400)]
    docs = spark.createDataFrame([(1, "see +1 (269) 555-3296 4111111111111111 now"), (2, None), (3, "nothing here")], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in private_data.redact(docs, known).collect()}
    assert "<phone>" in clean[1] and "<card>" in clean[1] and "555" not in clean[1]
    assert clean[2] is None and clean[3] == "nothing here"
