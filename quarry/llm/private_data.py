"""Personal data in texts: strict patterns, plus a conditional random field over word shapes.

Patterns find e-mail addresses, IPv4 addresses, card and phone numbers.  The
field is trained on a small table of texts labelled by those patterns.  It
knows tokens only by their shape and that of their neighbours, and so adds
spans that look the same but miss a pattern's letter.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm import crf
from quarry.llm.labelled_samples import sampled_texts
from quarry.llm.text_batches import limit_batches
from quarry.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Documents of the labelled table.
LABELLED_DOCS = 4_000
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its start only: later starts can't succeed where that fails.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Neighbouring words with a digit or an @; nothing else can be personal data.
CANDIDATES = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*(?:[ \t]+[^\s0-9@]*[0-9@]\S*)*")
TOKEN = re.compile(r"\S+")
AROUND = ".,;:!?\"'<>[]{}"

Span = tuple[int, int, int]  # kind's place in KINDS, start, end (code points, end exclusive)


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, in linear time."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        name = at - len(text[free:at]) + len(text[free:at].rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at) if name < at else None
        free = found.end() if found else at + 1
        if found:
            out.append((name, free))
        at = text.find("@", free)
    return out


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and start; matches that fail their check are dropped."""
    out = [(0, *span) for span in emails(text)] if "@" in text else []
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    out += [(1, *m.span()) for m in ADDRESS.finditer(text) if all(map(small, m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                out.append((2, *m.span()))
    if "+" in text:
        out += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return out


@lru_cache(maxsize=100_000)
def shape(token: str) -> str:
    """The token with letters as a, digits as 9 and runs of letters cut to one; at most 40 characters."""
    token = re.sub(r"[^\W\d_]+", "a", token.strip(AROUND))
    return re.sub(r"\d", "9", token)[:40]


def run_features(shapes: list[str]) -> list[list[str]]:
    """Features of each token of a run of candidates."""
    around = ["", *shapes, ""]
    out = []
    for before, own, after in zip(around, shapes, around[2:]):
        digits = own.count("9")
        out.append(["", "s" + own, "r" + re.sub("9+", "9", own), f"d{min(digits, 20)}", "b" + before + "|" + own, "a" + own + "|" + after])
    return out


def runs(text: str) -> list[list[tuple[int, int, str]]]:
    """Runs of neighbouring candidates: start and end without punctuation around them, and shape."""
    out = []
    for run in CANDIDATES.finditer(text):
        tokens = []
        for m in TOKEN.finditer(text, *run.span()):
            left = m.end() - len(m[0].lstrip(AROUND))
            core = m[0].strip(AROUND)
            tokens.append((left, left + len(core), shape(m[0])))
        out.append(tokens)
    return out


def true_states(run: list[tuple[int, int, str]], spans: list[Span]) -> list[int]:
    """0 for an ordinary token, else 1 + 2 * kind for the first token of a span and 2 + 2 * kind for others."""
    out = []
    for start, end, _ in run:
        hit = next((s for s in spans if s[1] < end and start < s[2]), None)
        out.append(0 if hit is None else 1 + 2 * hit[0] + (start > hit[1]))
    return out


def train(texts: list[str]) -> crf.ChainModel:
    """Fit the field on the small labelled table, whose labels are the patterns' spans."""
    tokens, states, lengths = [], [], []
    for text in texts:
        spans = base_spans(text)
        for run in runs(text):
            tokens += run_features([t[2] for t in run])
            states += true_states(run, spans)
            lengths.append(len(run))
    return crf.fit(tokens, np.array(states, dtype=np.int64), np.array(lengths, dtype=np.int64), 1 + 2 * len(KINDS), rounds=200)


def added_spans(texts: list[str], base: list[list[Span]], model: crf.ChainModel) -> list[list[Span]]:
    """Spans that the field finds in ``texts`` beside the patterns' own, which they never touch."""
    found = [(i, run) for i, text in enumerate(texts) for run in runs(text)]
    out: list[list[Span]] = [[] for _ in texts]
    if not found or not model.features:
        return out
    known: dict[tuple, int] = {}
    scores, places = [], []
    for _, run in found:
        for names in run_features([t[2] for t in run]):
            place = known.setdefault(tuple(names), len(scores))
            if place == len(scores):
                scores.append(model.score(names))
            places.append(place)
    lengths = np.array([len(run) for _, run in found], dtype=np.int64)
    states = crf.viterbi(np.array(scores)[places], model.transitions, lengths).tolist()
    at = 0
    for i, run in found:
        spans: list[list[int]] = []
        previous = 0
        for (start, end, _), state in zip(run, states[at : at + len(run)]):
            kind = (state - 1) // 2
            if state and state % 2 == 0 and previous and (previous - 1) // 2 == kind:
                spans[-1][2] = end
            elif state:
                spans.append([kind, start, end])
            previous = state
        at += len(run)
        free = [s for s in spans if s[1] < s[2] and not any(b[1] < s[2] and s[1] < b[2] for b in base[i])]
        out[i] += [(k, a, b) for k, a, b in free if plausible(k, texts[i][a:b])]
    return out


def plausible(kind: int, text: str) -> bool:
    """Whether a span that only looks like its kind can be real: card numbers have a check digit."""
    digits = re.sub("[^0-9]", "", text)
    if KINDS[kind] == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return KINDS[kind] != "phone" or 7 <= len(digits) <= 15


def labelled_texts(docs: DataFrame, rows: int = LABELLED_DOCS) -> list[str]:
    """The texts of up to ``rows`` documents, in a fixed pseudo-random order of their ids."""
    ids = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return sorted(r.text for r in sampled_texts(docs, {r.doc_id: 0 for r in ids.collect()}).collect())


def with_private_spans(docs: DataFrame, texts: list[str], out: str = "private") -> DataFrame:
    """Add ``out``, a struct of base and all: spans (kind, start, end) in column ``text``.

    base holds the patterns' spans, all also those that the field adds; both
    are sorted by kind, in the order of ``KINDS``, and start.  The field is
    trained on ``texts``.  NULL counts as an empty text: no spans.
    """
    limit_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(train(texts))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(values: pa.Array) -> pa.Array:
        texts = [t or "" for t in values.to_pylist()]
        base = [base_spans(t) for t in texts]
        more = added_spans(texts, base, model.value)
        named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(spans)]
        columns = [list(map(named, base)), [named(b + m) for b, m in zip(base, more)]]
        return pa.StructArray.from_arrays([pa.array(c, pa.list_(span)) for c in columns], ["base", "all"])

    spans = "array<struct<kind: string, start: long, end: long>>"
    return docs.withColumn(out, F.arrow_udf(find, f"base {spans}, all {spans}")("text"))


def redact(docs: DataFrame, texts: list[str]) -> DataFrame:
    """``docs`` with every span of personal data in column ``text`` replaced by its kind, such as ``<email>``.

    Where spans overlap, the text that any of them covers is replaced once.
    NULL stays NULL; other columns stay as they are.
    """
    limit_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(train(texts))

    def clean(values: pa.Array) -> pa.Array:
        given = values.to_pylist()
        texts = [t or "" for t in given]
        base = [base_spans(t) for t in texts]
        out = []
        for value, text, old, new in zip(given, texts, base, added_spans(texts, base, model.value)):
            parts, free = [], 0
            for start, end, kind in sorted((a, b, k) for k, a, b in old + new):
                if start >= free:
                    parts += [text[free:start], f"<{KINDS[kind]}>"]
                free = max(free, end)
            out.append(None if value is None else "".join(parts) + text[free:])
        return pa.array(out, pa.string())

    return docs.withColumn("text", F.arrow_udf(clean, "string")("text"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_private_spans(docs, labelled_texts(docs))
    base = F.col("private.base")
    of_kind = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("private.all")).alias("spans"))
