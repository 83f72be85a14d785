"""Quality rules: plain text statistics, and how much a text resembles trusted writing.

The resemblance is the log-likelihood ratio of a text's hashed byte trigrams
between two multinomials, one counted over all trusted documents and one over
the whole corpus, divided by the number of trigrams.  Ordinary text scores near
zero; text that trusted documents would hardly contain scores far below.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.byte_ngrams import as_bytes, mean_trigram_weight, trigram_counts
from quarry.llm.labelled_samples import all_labelled
from quarry.llm.text_batches import limit_batches
from quarry.session import write_named
from quarry.sources.tables import read_table

BITS = 14
# Slots that trusted ids are dealt to: a bound for what is sent to every task, whatever the number of ids.
SLOTS = 1 << 20
# Partial sums of the corpus counts that Spark's driver adds up.
LAST_SUMS = 16
# Lowest mean log-likelihood ratio of a text that is kept, in nats a trigram.
MIN_RATIO = -0.25
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
WORD = re.compile(rb"[^\x20\x09-\x0D]")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    inside = bytearray(len(words))
    for i, window in enumerate(windows):
        seen = first.setdefault(window, i)
        if seen != i:
            inside[seen : seen + 3] = inside[i : i + 3] = b"\x01\x01\x01"
    return sum(inside)


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if WORD.search(line)] if b"\n" in text else []
    return len(lines) - len(set(lines))


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of one UTF-8 text."""
    words = text.split()
    chars = len(b"".join(words).translate(None, CONTINUATION))
    return len(words), chars, len(text) - len(text.translate(None, SYMBOLS)), repeated_lines(text), repeated_words(words)


def documents_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids`` (doc_id, each once).

    Ids share a fixed number of slots.  The slots in use are sent to every task
    and hold back all documents of other slots, whose texts so never move; only
    the rest is joined with the ids themselves.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("slot")
    used = F.broadcast(ids.select(slot).distinct())
    likely = docs.select("*", slot).join(used, "slot", "left_semi").select(docs.columns)
    return likely.join(ids.hint("merge"), "doc_id", "left_semi")


def count_trigrams(docs: DataFrame) -> np.ndarray:
    """Trigram counts of all ``docs`` by bucket.

    Each task sums its texts into one row that holds all buckets; a fixed number
    of tasks add these rows up, and the last few sums come to Spark's driver.
    """
    row = lambda total: pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    def count(batches):
        total = np.zeros(1 << BITS, dtype=np.int64)
        for batch in batches:
            total += trigram_counts(batch.column("text"), BITS)
        yield row(total)

    def add(batches):
        total = np.zeros(1 << BITS, dtype=np.int64)
        for batch in batches:
            for counts in batch.column("counts").to_pylist():
                total += np.frombuffer(counts, np.int64)
        yield row(total)

    sums = docs.select("text").mapInArrow(count, "counts binary").repartition(LAST_SUMS).mapInArrow(add, "counts binary")
    return sum((np.frombuffer(r.counts, np.int64) for r in sums.collect()), np.zeros(1 << BITS))


def log_ratio(trusted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of the smoothed probabilities of each bucket; all zero without trusted text."""
    if not trusted.sum():
        return np.zeros(len(raw))
    smooth = lambda counts: (counts + 0.5) / (counts.sum() + 0.5 * len(counts))
    return np.log(smooth(trusted)) - np.log(smooth(raw))


def with_quality_rules(docs: DataFrame, labels: DataFrame, out: str = "rules") -> DataFrame:
    """Add ``out``, a struct of the text statistics, base_failed, ratio and kept, for column ``text``.

    ``docs`` is read three times: to count the corpus, to count its trusted
    part, and to judge every document.  ``labels`` (doc_id, quality) names the trusted documents, those
    of quality 1, which all count; without any, only the base rules decide.
    NULL and empty texts have no words and fail.
    """
    limit_batches(docs.sparkSession)
    trusted = write_named(all_labelled(labels, "quality", 1), "trusted-ids")
    texts = docs.select("doc_id", "text")
    weights = log_ratio(count_trigrams(documents_in(texts, trusted)), count_trigrams(texts))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(texts: pa.Array) -> pa.Array:
        counts = np.array([text_statistics(t.as_py()) for t in as_bytes(texts)], dtype=np.int64).reshape(-1, 5)
        ratio = np.round(mean_trigram_weight(texts, weights, BITS), 9)
        failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
        columns = [*counts.T, failed, ratio, ~failed & (ratio >= MIN_RATIO)]
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], [*names, "base_failed", "ratio", "kept"])

    schema = ", ".join(f"{n} long" for n in names) + ", base_failed boolean, ratio double, kept boolean"
    return docs.withColumn(out, F.arrow_udf(judge, schema)("text"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether the rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = with_quality_rules(docs, read_table(spark, data_dir, "labels"))
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"]
    return judged.select("doc_id", *[f"rules.{f}" for f in fields])
