"""Hashed byte trigrams of whole texts, computed on Arrow buffers with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled a few megabytes at a time, so a batch of long ones stays small in memory.
BLOCK_BYTES = 2 << 20


def as_bytes(texts: pa.Array) -> pa.Array:
    """The UTF-8 bytes of ``texts``; NULL becomes an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return texts.fill_null("").cast(pa.large_binary())


def byte_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``BLOCK_BYTES``."""
    data = as_bytes(texts)
    n = len(data)
    if n == 0:
        return
    offsets = np.frombuffer(data.buffers()[1], dtype=np.int64)[data.offset : data.offset + n + 1]
    buffer = data.buffers()[2]
    whole = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        end = min(n, max(end, row + 1))
        yield row, whole[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def trigram_buckets(data: np.ndarray, bits: int) -> np.ndarray:
    """The hash bucket, of ``2 ** bits``, of the trigram starting at each byte but the last two."""
    if len(data) < 3:
        return np.zeros(0, dtype=np.uint32)
    code = data[:-2].astype(np.uint32)
    code |= data[1:-1].astype(np.uint32) << np.uint32(8)
    code |= data[2:].astype(np.uint32) << np.uint32(16)
    code *= np.uint32(2654435761)
    code >>= np.uint32(32 - bits)
    return code


def mean_trigram_weight(texts: pa.Array, weights: np.ndarray, bits: int) -> np.ndarray:
    """Per text, the mean of ``weights`` over its trigrams; 0 for texts under three bytes."""
    out = np.zeros(len(texts))
    for row, data, offsets in byte_blocks(texts):
        if len(data) < 3:
            continue
        sums = np.concatenate([[0.0], np.cumsum(weights[trigram_buckets(data, bits)])])
        n = np.diff(offsets) - 2
        some = n > 0
        first = offsets[:-1][some]
        out[row : row + len(n)][some] = (sums[first + n[some]] - sums[first]) / n[some]
    return out


def trigram_counts(texts: pa.Array, bits: int) -> np.ndarray:
    """How often each bucket occurs in all ``texts`` together; no trigram spans two texts."""
    total = np.zeros(1 << bits, dtype=np.int64)
    for _, data, offsets in byte_blocks(texts):
        buckets = trigram_buckets(data, bits)
        inside = np.ones(len(buckets), dtype=bool)
        for back in (1, 2):
            cut = offsets[1:-1] - back
            inside[cut[(cut >= 0) & (cut < len(buckets))]] = False
        total += np.bincount(buckets[inside], minlength=1 << bits)
    return total
