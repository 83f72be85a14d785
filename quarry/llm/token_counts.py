"""Exact token counts of documents without moving words between machines.

Most words of a corpus are few in kind.  A compact table with the token counts
of frequent words is broadcast; each task looks its words up there, and encodes
the others, keeping their counts in a cache of the worker.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.tokenizer_files import byte_level_encoder, joins_space, send_tokenizer, spaced_words
from quarry.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 512
# Size of the table of frequent words, and how many each task proposes for it.  They
# only decide which words are looked up and which are encoded, never a count.
FREQUENT_WORDS, PROPOSED_WORDS = 50_000, 5_000
# Words that a worker remembers, or counts, before it starts afresh.
CACHED_WORDS = 400_000

# Token counts of words by the tokenizer file's checksum.
_seen: dict[str, dict[str, int | None]] = {}


def word_length(encoder, word: str) -> int | None:
    """Tokens of ``word`` after a space; None if it takes part in longer white space."""
    return None if joins_space(word) else len(encoder.piece(" " + word))


def frequent_words(docs: DataFrame) -> list[str]:
    """The most frequent words of all texts, by the counts of each task's own most frequent ones."""

    def count(batches):
        words = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words.update(spaced_words(text or "")[1:])
                if len(words) > CACHED_WORDS:
                    words = Counter(dict(words.most_common(CACHED_WORDS // 2)))
        top = [(w, n) for w, n in words.most_common(PROPOSED_WORDS) if n > 1 and not joins_space(w)]
        yield pa.RecordBatch.from_pylist([{"word": w, "n": n} for w, n in top], pa.schema([("word", pa.string()), ("n", pa.int64())]))

    parts = docs.select("text").mapInArrow(count, "word string, n long")
    best = parts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    return [r.word for r in best.collect()]


def with_token_counts(docs: DataFrame, out: str = "n_tokens", tokenizer: str = TOKENIZER, folder: str | None = None) -> DataFrame:
    """Add ``out``: the number of tokens of column ``text``, as the tokenizer's library counts them.

    Whole texts are counted, without added special tokens; the string of a
    special token inside a text counts as that token.  NULL and empty texts
    have none.  ``docs`` is read twice: once to find frequent words.  An existing column named ``out`` is replaced.
    """
    spark = docs.sparkSession
    source = send_tokenizer(spark, tokenizer, folder)
    encoder = byte_level_encoder(source.value)
    frequent = spark.sparkContext.broadcast({w: word_length(encoder, w) for w in frequent_words(docs)})
    version = hashlib.sha256(source.value.encode()).hexdigest()

    def count(texts: pa.Array) -> pa.Array:
        encoder, table = byte_level_encoder(source.value), frequent.value
        seen = _seen.setdefault(version, {})
        out = []
        for text in texts.to_pylist():
            if not text:
                out.append(0)
                continue
            if encoder.has_special(text):
                out.append(len(encoder.text(text)))
                continue
            first, *words = spaced_words(text)
            total, whole = len(encoder.piece(first)) if first else 0, not first
            lengths = list(map(table.get, words))
            for i in [i for i, n in enumerate(lengths) if n is None]:
                word = words[i]
                n = seen.get(word)
                if n is None:
                    n = word_length(encoder, word)
                    if n is None:
                        whole = True
                        break
                    if len(seen) >= CACHED_WORDS:
                        seen.clear()
                    seen[word] = n
                lengths[i] = n
            out.append(len(encoder.piece(text)) if whole else total + sum(lengths))
        return pa.array(out, pa.int64())

    return docs.withColumn(out, F.arrow_udf(count, "long")("text"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document: doc_id, n_bytes (UTF-8), n_tokens, and over_limit (above ``LIMIT`` tokens)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return with_token_counts(docs).select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
