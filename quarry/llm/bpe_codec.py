"""BPE encoding with a segment tree over the ranks of adjacent pairs, and decoding.

The leaves of a word's tree hold the merge rank of each symbol with the next
one; every inner node holds the smaller of its children.  The root therefore
tells the lowest rank, and walking down to the left finds its leftmost place.
A merge changes three leaves and their ancestors.  Merging ends when the root
holds no rank.  Many words are merged at once: their trees are the rows of one
numpy array.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from quarry.llm.tokenizer_files import byte_characters, send_tokenizer
from quarry.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
NO_RANK = np.int32(2**31 - 1)
# Words whose trees are built together, in leaves, and words that a worker remembers.
LEAVES = 1 << 20
CACHED_WORDS = 500_000
# Words merged one by one rather than together: numpy's cost for each step only pays for more of them.
FEW_WORDS = 16
# Separators that are white space for Python but not for the tokenizer's patterns.
SEPARATORS = re.compile("[\x1c-\x1f]")
SPACE = re.compile(r"[^\S\x1c-\x1f]+")
# How the tokenizer splits normalized words.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


class MergeTable:
    """Merge ranks by pair of symbols, looked up for whole arrays."""

    def __init__(self, vocab: dict[str, int], merges: list):
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)

    @cached_property
    def rank_of(self) -> dict[int, int]:
        """Ranks by key, for single lookups."""
        return dict(zip(self.keys.tolist(), self.ranks.tolist()))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of symbol pairs; ``NO_RANK`` where they never merge or one is missing (-1)."""
        if not len(self.keys):
            return np.full(len(left), NO_RANK)
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[at], NO_RANK)


def merge_words(symbols: np.ndarray, lengths: np.ndarray, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of each word, always the leftmost pair of lowest rank first.

    ``symbols`` holds all words one after the other, ``lengths`` their sizes;
    so do the two arrays that are returned.  Words of similar length share a
    tree size, so a very long one doesn't widen the others.
    """
    widths = np.left_shift(1, np.maximum(1, np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)))
    ends = np.cumsum(lengths)
    parts, members = [], []
    for width in np.unique(widths).tolist():
        chosen = np.flatnonzero(widths == width)
        step = max(1, LEAVES // width)
        for rows in (chosen[i : i + step] for i in range(0, len(chosen), step)):
            n = lengths[rows]
            places = np.repeat(ends[rows] - np.cumsum(n), n) + np.arange(n.sum())
            merge = _merge_each if len(rows) < FEW_WORDS else _merge_rows
            parts.append(merge(symbols[places], n, width, table))
            members.append(rows)
    if not parts:
        return symbols, lengths
    order = np.argsort(np.concatenate(members), kind="stable")
    flat, sizes = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    places = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return flat[places], sizes


def _merge_each(flat: np.ndarray, lengths: np.ndarray, width: int, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """As ``_merge_rows``, with a tree in a plain list for one word after the other."""
    rank_of, none, merged = table.rank_of, int(NO_RANK), table.merged.tolist()
    out, sizes = [], []
    for word in np.split(flat, np.cumsum(lengths)[:-1]):
        symbols, n = word.tolist(), len(word)
        before, following = list(range(-1, n - 1)), list(range(1, n + 1))
        tree = [none] * (2 * width)
        tree[width : width + n - 1] = [rank_of.get(a << 32 | b, none) for a, b in zip(symbols, symbols[1:])]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while (lowest := tree[1]) != none:
            node = 1
            while node < width:
                node *= 2
                if tree[node] != lowest:
                    node += 1
            at = node - width
            gone = following[at]
            after = following[at] = following[gone]
            symbols[at], symbols[gone] = merged[lowest], -1
            changed = [(gone, none), (at, none)]
            if after < n:
                before[after] = at
                changed[1] = at, rank_of.get(symbols[at] << 32 | symbols[after], none)
            if (left := before[at]) >= 0:
                changed.append((left, rank_of.get(symbols[left] << 32 | symbols[at], none)))
            for leaf, rank in changed:
                node = width + leaf
                tree[node] = rank
                while node > 1:
                    node //= 2
                    low = min(tree[2 * node], tree[2 * node + 1])
                    if tree[node] == low:
                        break
                    tree[node] = low
        kept = [s for s in symbols if s >= 0]
        out += kept
        sizes.append(len(kept))
    return np.array(out, dtype=np.int64), np.array(sizes, dtype=np.int64)


def _merge_rows(flat: np.ndarray, lengths: np.ndarray, width: int, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    n = len(lengths)
    # A last column of -1 stands for "no neighbour" on either side.
    symbols = np.full((n, width + 1), -1, dtype=np.int64)
    symbols[:, :width][np.arange(width) < lengths[:, None]] = flat
    following = np.tile(np.arange(1, width + 2), (n, 1))
    following[:, width] = width
    before = np.tile(np.arange(-1, width), (n, 1))
    before[:, 0] = width
    tree = np.full((n, 2 * width), NO_RANK, dtype=np.int32)
    tree[:, width:] = table.rank(symbols[:, :-1].ravel(), symbols[:, 1:].ravel()).reshape(n, width)
    level = width
    while level > 1:
        half = level // 2
        tree[:, half:level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level = half
    rows = np.flatnonzero(tree[:, 1] != NO_RANK)
    while len(rows):
        lowest = tree[rows, 1]
        node = np.ones(len(rows), dtype=np.int64)
        for _ in range(width.bit_length() - 1):
            node *= 2
            node += tree[rows, node] != lowest
        at = node - width
        gone = following[rows, at]
        after = following[rows, gone]
        symbols[rows, at] = table.merged[lowest]
        symbols[rows, gone] = -1
        following[rows, at] = after
        inner = after < width
        before[rows[inner], after[inner]] = at[inner]
        left = before[rows, at]
        tree[rows, width + gone] = NO_RANK
        tree[rows, width + at] = table.rank(symbols[rows, at], symbols[rows, after])
        inner = left < width
        tree[rows[inner], width + left[inner]] = table.rank(symbols[rows[inner], left[inner]], symbols[rows[inner], at[inner]])
        changed = [(rows, width + gone), (rows, width + at), (rows[inner], width + left[inner])]
        for _ in range(width.bit_length() - 1):
            changed = [(r, leaf // 2) for r, leaf in changed]
            for r, parent in changed:
                tree[r, parent] = np.minimum(tree[r, 2 * parent], tree[r, 2 * parent + 1])
        rows = rows[tree[rows, 1] != NO_RANK]
    kept = symbols[:, :width]
    return kept[kept >= 0], (kept >= 0).sum(axis=1)


class Codec:
    """Encoder and decoder for a tokenizer file with word ends, lower case and no white space."""

    def __init__(self, source: str):
        spec = json.loads(source)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        self.table = MergeTable(vocab, spec["model"]["merges"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        names = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self.names = np.array([names.get(i, "") for i in range(max(names) + 1)], dtype=object)
        # The symbol of each byte inside a piece, and at its end.
        self.inner, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for c, byte in byte_characters().items():
            self.inner[byte], self.last[byte] = vocab[c], vocab[c + end]
        self.normalizer = Tokenizer.from_str(source).normalizer
        # Ids (little-endian, four bytes each) and decoded text of words seen so far.
        self.ids: dict[str, bytes] = {}
        self.decoded: dict[str, str] = {}
        self.learn(list(self.special))

    def learn(self, words: list[str]) -> None:
        """Encode and decode new words together and remember them."""
        ordinary = [w for w in words if w not in self.special]
        for token in self.special.keys() & set(words):
            self.ids[token], self.decoded[token] = int(self.special[token]).to_bytes(4, "little"), token
        # No word holds white space, so all of them pass through the normalizer as one text.
        normal = self.normalizer.normalize_str(" ".join(ordinary)).split(" ") if ordinary else []
        groups = [[w] if w.isalpha() else PIECES.findall(w) for w in normal]
        pieces = list(dict.fromkeys([p for group in groups for p in group]))
        raw = [p.encode() for p in pieces]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        merged, sizes = merge_words(symbols, lengths, self.table)
        ids, names = merged.astype("<u4").tobytes(), self.names[merged].tolist()
        stops = np.cumsum(sizes).tolist()
        place = dict(zip(pieces, zip([0, *stops], stops)))
        for word, group in zip(ordinary, groups):
            at = [place[p] for p in group]
            self.ids[word] = b"".join([ids[4 * a : 4 * b] for a, b in at])
            self.decoded[word] = " ".join([n for a, b in at for n in names[a:b]])

    def split(self, text: str) -> list[str]:
        """Words and special tokens in order; white space is dropped."""
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(part)
            elif SEPARATORS.search(part):
                out.extend([w for w in SPACE.split(part) if w])
            else:
                out.extend(part.split())
        return out

    def batch(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """(number of ids, SHA-256 of the ids, SHA-256 of the decoded text) for each text."""
        split = [self.split(t) for t in texts]
        needed = set().union(*split)
        new = needed - self.ids.keys()
        if len(self.ids) + len(new) > CACHED_WORDS:
            self.ids.clear()
            self.decoded.clear()
            new = needed
        self.learn(list(new))
        out = []
        for words in split:
            ids = b"".join(map(self.ids.__getitem__, words))
            decoded = " ".join(map(self.decoded.__getitem__, words))
            out.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
        return out


@lru_cache(maxsize=2)
def _codec(source: str) -> Codec:
    return Codec(source)


def with_round_trip(docs: DataFrame, tokenizer: str = TOKENIZER, folder: str | None = None, out: str = "codec") -> DataFrame:
    """Add ``out``: a struct of n_tokens, ids_sha256 and decoded_sha256 for column ``text``.

    Each whole text is encoded as the tokenizer's library does without adding
    special tokens, and its ids are decoded again.  The string of a special
    token inside a text becomes that token.  NULL counts as empty: no ids.
    """
    source = send_tokenizer(docs.sparkSession, tokenizer, folder)

    def run(texts: pa.Array) -> pa.Array:
        codec, rows = _codec(source.value), []
        texts = texts.to_pylist()
        for i in range(0, len(texts), 1000):
            rows += codec.batch([t or "" for t in texts[i : i + 1000]])
        n, ids, decoded = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn(out, F.arrow_udf(run, "n_tokens long, ids_sha256 string, decoded_sha256 string")("text"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens, and digests of the ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_round_trip(docs).select("doc_id", "codec.n_tokens", "codec.ids_sha256", "codec.decoded_sha256")
