"""Periodic runs: stretches of a text in which the same words come round again and again.

Each text is compressed to a grammar: the most frequent pair of neighbours
becomes a new symbol, again and again (Re-Pair).  Every run of the text crosses
the boundary between the two halves of some symbol, so runs are searched once
for each symbol, however often it occurs, and then carried to all its places.
There a run may go on beyond the symbol; of the intervals with one period only
those that no other contains are kept.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarry.llm.byte_ngrams import as_bytes
from quarry.llm.text_batches import limit_batches

# Least length of a run, in words; it also holds its period twice or more.
MIN_LENGTH = 12

Run = tuple[int, int, int]  # first word, end, period


def repeated_stretches(words: list[bytes], min_length: int) -> list[tuple[int, int]]:
    """Stretches of words that may hold runs: those covered by windows that occur twice.

    In a run of at least ``min_length`` words, half as many neighbouring words
    equal those one period later, so windows of that many words that occur
    twice cover the whole run.  Windows are compared by hashes: a collision
    only adds a stretch.
    """
    size = -(-min_length // 2)
    n = len(words) - size + 1
    if len(words) < min_length:
        return []
    codes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(size):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n]
    order = np.argsort(windows)
    same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    if not len(same):
        return []
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.union1d(order[same], order[same + 1])
    edges[starts] += 1
    edges[starts + size] -= 1
    inside = np.concatenate([[0], np.cumsum(edges) > 0]).astype(np.int8)
    turns = np.flatnonzero(np.diff(inside))
    return [(a, b) for a, b in turns.reshape(-1, 2).tolist() if b - a >= min_length]


def re_pair(ids: list[int]) -> tuple[list[int], list[tuple[int, int]]]:
    """The compressed sequence and the rules: symbol ``max(ids) + 1 + i`` stands for the pair ``rules[i]``.

    Of equally frequent pairs the one seen first goes first, which keeps the
    grammar flat.
    """
    symbols, n = list(ids), len(ids)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    places: dict[tuple[int, int], list[int]] = {}
    for i, pair in enumerate(zip(symbols, symbols[1:])):
        places.setdefault(pair, []).append(i)
    queue = [(-len(at), serial, pair) for serial, (pair, at) in enumerate(places.items()) if len(at) > 1]
    heapify(queue)
    serial, rules, fresh_symbol = len(places), [], max(ids) + 1
    while queue:
        count, age, pair = heappop(queue)
        left, right = pair
        at, end = [], -1
        for i in sorted(places.pop(pair)):
            # Places where a neighbour has been replaced since, or that overlap the last one, don't count.
            if symbols[i] == left and i != end and after[i] < n and symbols[after[i]] == right:
                at.append(i)
                end = after[i]
        if len(at) < 2:
            continue
        if len(at) < -count:
            places[pair] = at
            heappush(queue, (-len(at), age, pair))
            continue
        created: dict[tuple[int, int], list[int]] = {}
        for i in at:
            second = after[i]
            third = after[i] = after[second]
            symbols[i], symbols[second] = fresh_symbol, -1
            if third < n:
                before[third] = i
                created.setdefault((fresh_symbol, symbols[third]), []).append(i)
            if before[i] >= 0:
                created.setdefault((symbols[before[i]], fresh_symbol), []).append(before[i])
        for new, where in created.items():
            if len(where) > 1:
                places[new] = where
                heappush(queue, (-len(where), serial, new))
                serial += 1
        rules.append(pair)
        fresh_symbol += 1
    return [s for s in symbols if s >= 0], rules


def common_prefixes(pattern: list[int], text: list[int]) -> list[int]:
    """For every place of ``text`` how many items from there on equal the beginning of ``pattern``."""
    s = [*pattern, -1, *text]
    n, out = len(s), [0] * len(s)
    left = right = 0
    for i in range(1, n):
        k = min(right - i, out[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        out[i] = k
    return out[len(pattern) + 1 :]


def crossing_runs(ids: list[int], middle: int, min_length: int) -> list[Run]:
    """Runs of ``ids`` with words on both sides of ``middle``, each with its smallest period."""
    ahead = common_prefixes(ids[middle:], ids)
    behind = common_prefixes(ids[:middle][::-1], ids[::-1])[::-1]
    found: dict[tuple[int, int], int] = {}
    for at, forward in enumerate(ahead):
        # Words around ``at`` equal those around ``middle``: a run, if they reach over the period between.
        period = abs(at - middle)
        back = behind[at - 1] if at else 0
        if period and forward + back >= period and forward + back + period >= min_length:
            start, end = min(at, middle) - back, max(at, middle) + forward
            if start < middle < end:
                found[start, end] = min(period, found.get((start, end), period))
    return [(start, end, period) for (start, end), period in found.items()]


def grammar_runs(ids: list[int], min_length: int = MIN_LENGTH) -> list[Run]:
    """All runs of a sequence of numbers from 0 on, by start and period."""
    top, rules = re_pair(ids)
    base = max(ids) + 1
    while len(top) > 1:
        # What no longer repeats is joined two by two, up to a single symbol.
        pairs = list(zip(top[::2], top[1::2]))
        fresh = range(base + len(rules), base + len(rules) + len(pairs))
        top = [*fresh, *top[2 * len(pairs) :]]
        rules += pairs
    sizes = [1] * base
    for left, right in rules:
        sizes.append(sizes[left] + sizes[right])
    places: dict[int, list[int]] = {top[0]: [0]}
    intervals = set()
    for symbol in range(len(sizes) - 1, base - 1, -1):
        at = places.pop(symbol, None)
        if at is None or sizes[symbol] < min_length:
            continue
        left, right = rules[symbol - base]
        middle = sizes[left]
        places.setdefault(left, []).extend(at)
        places.setdefault(right, []).extend([i + middle for i in at])
        for start, end, period in crossing_runs(ids[at[0] : at[0] + sizes[symbol]], middle, min_length):
            intervals.update([(period, i + start, -i - end) for i in at])
    runs, last, reach = [], 0, 0
    for period, start, end in sorted(intervals):
        if period != last or -end > reach:
            runs.append((start, -end, period))
            last, reach = period, -end
    return sorted(runs, key=lambda run: (run[0], run[2]))


def word_runs(words: list[bytes], min_length: int = MIN_LENGTH) -> list[Run]:
    """All runs of a text's words: no word beside a run continues its period."""
    runs = []
    for start, end in repeated_stretches(words, min_length):
        number: dict[bytes, int] = {}
        ids = [number.setdefault(w, len(number)) for w in words[start:end]]
        runs += [(start + a, start + b, period) for a, b, period in grammar_runs(ids, min_length)]
    return runs


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` without those that stand in some run after its first period."""
    if not runs:
        return words
    edges = [0] * (len(words) + 1)
    for start, end, period in runs:
        edges[start + period] += 1
        edges[end] -= 1
    return [w for w, depth in zip(words, accumulate(edges)) if not depth]


def with_periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH, out: str = "periodic") -> DataFrame:
    """Add ``out``, a struct of the runs of column ``text`` and the text without their repeats.

    runs holds (start, length, period) in words, counted from 0, by start and
    period; collapsed holds the words that stay, joined by single spaces.
    NULL, empty and blank texts have no runs and collapse to an empty text.
    """
    limit_batches(docs.sparkSession)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(texts: pa.Array) -> pa.Array:
        found, kept = [], []
        for text in as_bytes(texts).to_pylist():
            words = text.split()
            runs = word_runs(words, min_length)
            found.append([{"start": a, "length": b - a, "period": p} for a, b, p in runs])
            kept.append(b" ".join(without_repeats(words, runs)).decode())
        return pa.StructArray.from_arrays([pa.array(found, pa.list_(run)), pa.array(kept, pa.string())], ["runs", "collapsed"])

    schema = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.withColumn(out, F.arrow_udf(find, schema)("text"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of every document in short: one row for each row of ``docs`` (doc_id, text).

    Returns n_runs; start, length, period and exponent_milli (a thousand times
    length over period, rounded down) of the longest run, the first of equals;
    and SHA-256 digests of the list of runs and of the text without repeats.
    """
    runs = F.col("periodic.runs")
    longest = F.array_min(F.transform(runs, lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size(runs) > 0, "\n").otherwise(""))
    found = with_periodic_runs(docs.select("doc_id", "text")).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        longest.alias("longest"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"),
    )
    return found.select(
        "doc_id",
        "n_runs",
        "longest.start",
        (-F.col("longest.less")).alias("length"),
        "longest.period",
        F.expr("-1000 * longest.less div longest.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
