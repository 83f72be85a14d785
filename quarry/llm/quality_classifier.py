"""A quality classifier trained without labels, from heuristics that disagree.

Simple labellers each vote whether a text is junk.  Expectation-maximisation
over the counts of all vote patterns estimates how often each labeller fires on
junk and on good text, and so the probability that a pattern means junk.  Those
probabilities are the training labels of a linear scorer over hashed byte
trigrams and hashed text statistics, which then judges every document.
"""

from __future__ import annotations

import math
import zlib
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.byte_ngrams import as_bytes, byte_blocks, mean_trigram_weight, trigram_buckets
from quarry.llm.text_batches import limit_batches
from quarry.session import write_named
from quarry.sources.tables import read_table

BITS = 12
# Documents that the scorer is fitted on.
TRAINING_DOCS = 4_000
SYMBOLS = b"#*$%&|<>"
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
# The share above which a statistic counts as a vote for junk.
LABELLERS = {
    "symbols": 0.2,  # symbol characters a word
    "marks": 0.6,  # punctuation characters a word
    "shouting": 0.5,  # capitals among letters
    "exclaiming": 0.3,  # exclamation marks a word
    "separators": 0.2,  # vertical bars a word
    "echoing": 0.2,  # words equal to the one before
    "monotone": 0.85,  # words that occurred before
}
TEXT = "text"


def statistics(text: bytes) -> tuple[float, ...]:
    """The labellers' statistics of one UTF-8 text; all zero without words."""
    words = text.split()
    n = len(words)
    if not n:
        return (0.0,) * len(LABELLERS)
    count = lambda chars: len(text) - len(text.translate(None, chars))
    upper = count(UPPER)
    return (
        count(SYMBOLS) / n,
        count(MARKS) / n,
        upper / max(1, upper + count(LOWER)),
        text.count(b"!") / n,
        text.count(b"|") / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(words)) / n,
    )


def votes(values: tuple[float, ...]) -> int:
    """The labellers' votes as bits; a set bit means junk."""
    return sum(1 << i for i, (v, most) in enumerate(zip(values, LABELLERS.values())) if v > most)


def junk_probabilities(counts: dict[int, int], rounds: int = 200) -> dict[int, float]:
    """The probability of junk for each vote pattern, from how often the patterns occur.

    Labellers are taken as independent given the class.  The start, junk where
    any labeller fired, names the classes; accuracies are smoothed, so a
    labeller that never fires does no harm.
    """
    if not counts:
        return {}
    patterns = np.array(list(counts))
    weight = np.array([counts[p] for p in patterns.tolist()], dtype=float)
    fired = (patterns[:, None] >> np.arange(len(LABELLERS)) & 1).astype(float)
    junk = np.where(patterns > 0, 0.9, 0.02)
    for _ in range(rounds):
        log_odds = np.log((weight @ junk + 1) / (weight @ (1 - junk) + 1))
        for share, sign in ((junk, 1), (1 - junk, -1)):
            rate = ((weight * share) @ fired + 0.5) / (weight @ share + 1)
            rate = np.clip(rate, 1e-4, 1 - 1e-4)
            log_odds = log_odds + sign * (fired @ np.log(rate) + (1 - fired) @ np.log(1 - rate))
        updated = 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))
        if np.abs(updated - junk).max() < 1e-9:
            break
        junk = updated
    return dict(zip(patterns.tolist(), junk.tolist()))


def level_bucket(labeller: int, value: float) -> int:
    """The hashed feature for a statistic's level, in steps of a fifth of its labeller's limit."""
    step = min(10, math.floor(5 * value / list(LABELLERS.values())[labeller]))
    return zlib.crc32(b"%d:%d" % (labeller, step)) >> (32 - BITS)


def level_buckets(texts: list[bytes]) -> np.ndarray:
    return np.array([[level_bucket(i, v) for i, v in enumerate(statistics(t))] for t in texts], dtype=np.int64).reshape(-1, len(LABELLERS))


def fit_scorer(texts: list[bytes], junk: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic model: trigram buckets, level buckets, and the intercept last."""
    size = 1 << BITS
    x = np.zeros((len(texts), 2 * size + 1), dtype=np.float32)
    x[:, -1] = 1
    for row, data, offsets in byte_blocks(pa.array(texts, pa.binary()).cast(pa.string())):
        for i, (start, end) in enumerate(zip(offsets, offsets[1:])):
            buckets = trigram_buckets(data[start:end], BITS)
            if len(buckets):
                x[row + i, :size] = TRIGRAM_SCALE * np.bincount(buckets, minlength=size) / len(buckets)
    np.add.at(x, (np.arange(len(texts))[:, None], size + level_buckets(texts)), 1)
    weights, speed, seen = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for step in range(1, rounds + 1):
        error = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - junk.astype(np.float32)
        slope = x.T @ error / max(1, len(texts)) + 1e-4 * weights
        speed, seen = 0.9 * speed + 0.1 * slope, 0.99 * seen + 0.01 * slope**2
        weights -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(seen / (1 - 0.99**step)) + 1e-6)
    return weights.astype(float)


# Trigram frequencies are small numbers; scaled up, they learn as fast as the levels.
TRIGRAM_SCALE = 20.0


def with_quality_score(docs: DataFrame, out: str = "junk_score") -> DataFrame:
    """Add ``out``: the probability that column ``text`` is junk, from 0 to 1.

    All documents are read to count vote patterns and again to be scored; the
    scorer is fitted on at most ``TRAINING_DOCS`` of them.  NULL and empty
    texts get the score of a text without features.  Without any document the
    score is 0.5 for whatever comes later.
    """
    limit_batches(docs.sparkSession)
    vote = F.arrow_udf(lambda texts: pa.array([votes(statistics(t.as_py())) for t in as_bytes(texts)], pa.int32()), "int")
    # Equal texts cast one ballot and one sample, so large groups of copies don't decide alone.
    given = docs.where(F.col(TEXT).isNotNull())
    cast = given.select(F.xxhash64(TEXT).alias("key"), vote(TEXT).alias("votes"))
    ballots = write_named(cast.groupBy("key").agg(F.min("votes").alias("votes")), "quality-votes")
    counts = {r.votes: r["count"] for r in ballots.groupBy("votes").count().collect()}
    junk = junk_probabilities(counts)
    chosen = ballots.orderBy("key").limit(TRAINING_DOCS)
    keyed = given.select(F.xxhash64(TEXT).alias("key"), F.col(TEXT))
    rows = keyed.join(F.broadcast(chosen), "key").dropDuplicates(["key"]).select(TEXT, "votes").collect()
    rows.sort(key=lambda r: r[0])
    texts = [r[0].encode() for r in rows]
    weights = fit_scorer(texts, np.array([junk[r.votes] for r in rows]))
    size = 1 << BITS

    def score(values: pa.Array) -> pa.Array:
        total = weights[-1] + TRIGRAM_SCALE * mean_trigram_weight(values, weights[:size], BITS)
        total += weights[size:-1][level_buckets([t.as_py() for t in as_bytes(values)])].sum(axis=1)
        return pa.array(1 / (1 + np.exp(-np.clip(total, -50, 50))))

    return docs.withColumn(out, F.arrow_udf(score, "double")(TEXT))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's junk_score, and kept: whether the score is under one half."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", TEXT)
    return with_quality_score(docs).select("doc_id", "junk_score", (F.col("junk_score") < 0.5).alias("kept"))
