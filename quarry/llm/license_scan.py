"""License notices in documents: fixed phrases, and blocks of text that hold most of a known notice.

The second part is an exact set-similarity join between notice templates and
overlapping blocks of every text.  Words are ordered by how often they occur in
all documents, rarest first.  A block that holds enough of a template must share
one of the template's first words in that order, so only blocks around such
words are looked at; their size and the place of the first shared word rule out
most of them before any set is compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.byte_ngrams import as_bytes
from quarry.llm.text_batches import limit_batches
from quarry.sources.tables import read_table

# Least share of a template's distinct words that a block must hold.
THRESHOLD = 0.8

# Phrases that name a license wherever their words stand in a row.
PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]

# Customary notices of widespread licenses.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
]

# Lower-cases A to Z and turns every other ASCII character but digits and letters into a space.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and other characters beyond ASCII of a UTF-8 text, A to Z lower-cased."""
    return text.translate(WORD_BYTES).split()


class Template(NamedTuple):
    label: str
    ranks: tuple[int, ...]  # its distinct words by their place in the corpus order, rarest first
    least: int  # words that a block must share


class TemplateIndex:
    """The prefixes of templates, by word, for blocks of one size."""

    def __init__(self, templates: Sequence[tuple[str, str]], counts: dict[bytes, int], threshold: float):
        texts = [(label, words_of(text.encode())) for label, text in templates]
        vocabulary = {w for _, words in texts for w in words}
        order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(order)}
        # Block step -> rank -> templates that have it in their prefix, with its place there.
        self.prefixes: dict[int, dict[int, list[tuple[Template, int]]]] = {}
        for label, words in texts:
            if not words:
                continue
            ranks = tuple(sorted(self.rank[w] for w in set(words)))
            template = Template(label, ranks, -int(-threshold * len(ranks) // 1))
            step = 1 << (len(words) - 1).bit_length()
            by_rank = self.prefixes.setdefault(step, defaultdict(list))
            for place, rank in enumerate(ranks[: len(ranks) - template.least + 1]):
                by_rank[rank].append((template, place))
        self.rare = {order[r] for by_rank in self.prefixes.values() for r in by_rank}

    def matches(self, words: list[bytes]) -> list[tuple[int, int, str, float]]:
        """(first word, end, label, containment) of every block that holds enough of a template.

        Blocks for a template of up to s words, s a power of two, are 2 s words
        long and start at every s-th word, so each passage of s words lies
        within one.
        """
        if self.rare.isdisjoint(words):
            return []
        found = []
        places = [(i, self.rank[w]) for i, w in enumerate(words) if w in self.rare]
        for step, prefixes in self.prefixes.items():
            numbers = {i // step - back for i, rank in places if rank in prefixes for back in (0, 1)}
            for start in sorted(step * max(0, number) for number in numbers):
                block = sorted({self.rank[w] for w in words[start : start + 2 * step] if w in self.rank})
                seen = set()
                for j, rank in enumerate(block):
                    for template, i in prefixes.get(rank, ()):
                        if template in seen:
                            continue
                        seen.add(template)
                        # This is the first word they share, so what follows it bounds the rest.
                        if min(len(template.ranks) - i, len(block) - j) < template.least:
                            continue
                        shared = len(set(block).intersection(template.ranks))
                        if shared >= template.least:
                            found.append((start, min(start + 2 * step, len(words)), template.label, shared / len(template.ranks)))
        return sorted(set(found))


def phrase_places(words: list[bytes], phrases: Sequence[tuple[bytes, str]]) -> list[tuple[int, str]]:
    """(first word, label) of every place where a phrase's words stand in a row."""
    line, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in phrases:
        at = line.find(phrase)
        while at >= 0:
            found.append((line.count(b" ", 0, at), label))
            at = line.find(phrase, at + 1)
    return sorted(found)


def count_words(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` occurs in column ``text``; tasks send one row for each such word."""

    def count(batches):
        total = Counter()
        for batch in batches:
            for text in as_bytes(batch.column(0)).to_pylist():
                total.update(filter(vocabulary.__contains__, words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], ["word", "n"])

    parts = docs.select("text").mapInArrow(count, "word binary, n long")
    return {bytes(r.word): r.n for r in parts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def with_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    threshold: float = THRESHOLD,
    out: str = "licenses",
) -> DataFrame:
    """Add ``out``, a struct that tells which licenses column ``text`` names.

    n_words; places, (word, label) of every phrase, words counted from 0;
    blocks, (start, end, label, containment) of every block of words that holds
    at least ``threshold`` of a template's distinct words.  NULL and empty texts
    have no words, places or blocks.  ``docs`` is read twice: once to count the
    templates' words.  ``templates`` and ``phrases`` are lists of (label, text)
    and (text, label).
    """
    limit_batches(docs.sparkSession)
    vocabulary = {w for _, text in templates for w in words_of(text.encode())}
    index = TemplateIndex(templates, count_words(docs, vocabulary), threshold)
    spaced = [(b" " + b" ".join(words_of(text.encode())) + b" ", label) for text, label in phrases]
    place = pa.struct([("word", pa.int64()), ("label", pa.string())])
    block = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("containment", pa.float64())])

    def scan(texts: pa.Array) -> pa.Array:
        counts, places, blocks = [], [], []
        for text in as_bytes(texts).to_pylist():
            words = words_of(text)
            counts.append(len(words))
            places.append([dict(zip(("word", "label"), p)) for p in phrase_places(words, spaced)])
            blocks.append([dict(zip(("start", "end", "label", "containment"), b)) for b in index.matches(words)])
        columns = [pa.array(counts, pa.int64()), pa.array(places, pa.list_(place)), pa.array(blocks, pa.list_(block))]
        return pa.StructArray.from_arrays(columns, ["n_words", "places", "blocks"])

    schema = (
        "n_words long, places array<struct<word: long, label: string>>, "
        "blocks array<struct<start: long, end: long, label: string, containment: double>>"
    )
    return docs.withColumn(out, F.arrow_udf(scan, schema)("text"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names.

    Returns doc_id, n_words, n_base (places of phrases), first_word and
    last_word (of the first and the last such place), base_labels (of phrases),
    labels (of phrases and of templates), both sorted and joined by commas, and
    score: 1 with a phrase, else the largest share of a template found, else 0.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    places, blocks = F.col("licenses.places"), F.col("licenses.blocks")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return with_licenses(docs).select(
        "doc_id",
        "licenses.n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places["word"]).alias("first_word"),
        F.array_max(places["word"]).alias("last_word"),
        joined(places["label"]).alias("base_labels"),
        joined(F.concat(places["label"], blocks["label"])).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(F.array_max(blocks["containment"]), F.lit(0.0))).alias("score"),
    )
