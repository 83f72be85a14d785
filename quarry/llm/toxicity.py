"""Toxic spans and scores of documents, by a conditional random field over words.

Training documents are only labelled as a whole.  Words that set toxic
documents apart from clean ones become the labelled tokens of the field, which
learns from the words and their beginnings, so it also knows words that no
training document holds.  A document scores as its most toxic word does.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm import crf
from quarry.llm.labelled_samples import labelled_ids, sampled_texts
from quarry.sources.tables import read_table

# Training documents of each label.
TOXIC_DOCS, CLEAN_DOCS = 1_500, 4_000
# Words of a training window, and windows spread over each document beside those around telling words.
WINDOW, SPREAD = 12, 4
# Texts scored together, in words, and words whose scores a worker remembers.
BATCH_WORDS = 2_000_000
CACHED_WORDS = 500_000
EDGES = string.punctuation + "«»„“”¿¡"
WORD = re.compile(r"\S+")


def normal(word: str) -> str:
    return word.strip(EDGES).lower()


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings."""
    word = normal(word)
    return ["", word, *(word[:n] + "*" for n in (4, 5) if len(word) > n)]


def without_copies(texts: list[list[str]]) -> list[list[str]]:
    """Texts, given as words, without near copies: texts that share their lowest hash of five words."""
    seen, out = set(), []
    for words in texts:
        key = min((zlib.crc32(" ".join(words[i : i + 5]).encode()) for i in range(max(1, len(words) - 4))))
        if key not in seen:
            seen.add(key)
            out.append(words)
    return out


def toxic_words(toxic: list[list[str]], clean: list[list[str]]) -> set[str]:
    """Words that explain why documents are toxic.

    A candidate is at least thirty times as frequent among toxic documents, and
    in more of them than chance would bring about for any word as rare.  In
    each document the best supported candidate counts, and those with a fifth
    of its support; rare words that happen to stand nearby do not.
    """
    inside = lambda words: {w for w in set(map(normal, words)) if w}
    toxic, clean = list(map(inside, toxic)), list(map(inside, clean))
    bad, good = Counter(w for doc in toxic for w in doc), Counter(w for doc in clean for w in doc)
    spread = Counter((bad + good).values())
    surprise = math.log((len(toxic) + len(clean) + 1) / (len(toxic) + 0.5))
    often = lambda w: (bad[w] + 0.5) / (len(toxic) + 1) > 30 * (good[w] + 0.5) / (len(clean) + 1)
    candidates = {w for w, n in bad.items() if n * surprise > math.log(spread[n + good[w]]) + 1 and often(w)}
    chosen = set()
    for doc in toxic:
        here = doc & candidates
        most = max((bad[w] for w in here), default=0)
        chosen |= {w for w in here if 5 * bad[w] >= most}
    return chosen


def training_windows(words: list[str], telling: set[str]) -> list[int]:
    """Starts of the windows that a document teaches: around every word with a feature in ``telling``, and some others."""
    starts, end = [], 0
    for i, word in enumerate(words):
        if i >= end and not telling.isdisjoint(word_features(word)[1:]):
            starts.append(max(end, i - WINDOW // 2))
            end = starts[-1] + WINDOW
    step = max(1, len(words) // SPREAD)
    return sorted({*starts, *range(0, min(len(words), SPREAD * step), step)})


def train(toxic: list[str], clean: list[str]) -> crf.ChainModel:
    """Fit the field on toxic and clean documents.

    Every toxic word of a text counts, and so does every other word that
    begins like one: these are what the field has to tell apart.
    """
    toxic, clean = (without_copies([t.split() for t in texts]) for texts in (toxic, clean))
    found = toxic_words(toxic, clean)
    telling = {f for w in found for f in word_features(w)[1:]}
    tokens, states, lengths = [], [], []
    for words, is_toxic in [(w, True) for w in toxic] + [(w, False) for w in clean]:
        marks = [is_toxic and normal(w) in found for w in words]
        for start in training_windows(words, telling):
            part = words[start : start + WINDOW]
            tokens += map(word_features, part)
            states += marks[start : start + WINDOW]
            lengths.append(len(part))
    return crf.fit(tokens, np.array(states, dtype=np.int64), np.array(lengths, dtype=np.int64), 2, rounds=60)


class _WordScores(dict):
    """How much more a word looks toxic than ordinary, worked out once for each."""

    def __init__(self, model: crf.ChainModel):
        self.model = model
        self.difference = dict(zip(model.features, (model.weights[:, 1] - model.weights[:, 0]).tolist()))

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        score = self[word] = sum(self.difference.get(f, 0.0) for f in word_features(word))
        return score


def score_texts(texts: list[str], scores: _WordScores) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """The score of each text and its toxic spans (code points, end exclusive)."""
    words = [t.split() for t in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    local = np.zeros((int(lengths.sum()), 2))
    local[:, 1] = np.fromiter((s for w in words for s in map(scores.__getitem__, w)), float, len(local))
    toxic = crf.marginals(local, scores.model.transitions, lengths)[0][:, 1]
    out, spans, end = np.zeros(len(texts)), [[] for _ in texts], 0
    for i, n in enumerate(lengths.tolist()):
        start, end = end, end + n
        if n:
            out[i] = toxic[start:end].max()
            if out[i] >= 0.5:
                hits = (toxic[start:end] >= 0.5).tolist()
                spans[i] = [m.span() for m, hit in zip(WORD.finditer(texts[i]), hits) if hit]
    return np.clip(out, 0, 1), spans


def with_toxicity(docs: DataFrame, labels: DataFrame, where: Column | None = None, out: str = "toxicity") -> DataFrame:
    """Add ``out``, a struct of score (0 to 1) and spans (start, end), for column ``text``.

    ``labels`` (doc_id, toxic) marks documents of ``docs``; ``where`` limits the
    labels to learn from.  At most ``TOXIC_DOCS`` and ``CLEAN_DOCS`` are used.
    NULL and empty texts score 0.  If no toxic document is labelled, all do.
    """
    ids = dict.fromkeys(labelled_ids(labels, "toxic", 0, CLEAN_DOCS, where), 0)
    ids |= dict.fromkeys(labelled_ids(labels, "toxic", 1, TOXIC_DOCS, where), 1)
    rows = sorted((r.label, r.text) for r in sampled_texts(docs, ids).collect())
    toxic, clean = ([t for label, t in rows if label == want] for want in (1, 0))
    scores = docs.sparkSession.sparkContext.broadcast(_WordScores(train(toxic, clean)) if toxic else None)

    def run(texts: pa.Array) -> pa.Array:
        texts = [t or "" for t in texts.to_pylist()]
        values, spans = np.zeros(len(texts)), [[] for _ in texts]
        start = 0
        while start < len(texts) and scores.value is not None:
            end, size = start, 0
            while end < len(texts) and (end == start or size + len(texts[end]) // 5 < BATCH_WORDS):
                size += len(texts[end]) // 5
                end += 1
            values[start:end], spans[start:end] = score_texts(texts[start:end], scores.value)
            start = end
        pairs = [[{"start": a, "end": b} for a, b in s] for s in spans]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(values), pa.array(pairs, kind)], ["score", "spans"])

    return docs.withColumn(out, F.arrow_udf(run, "score double, spans array<struct<start: long, end: long>>")("text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt from four fifths of the labels.

    held_out marks the documents whose labels are not used, by a checksum of
    their id; spans are the toxic words.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, read_table(spark, data_dir, "labels"), where=fold != 0)
    score = F.col("toxicity.score")
    held_out = F.coalesce(fold == 0, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "toxicity.spans")
