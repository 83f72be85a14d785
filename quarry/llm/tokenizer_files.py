"""Tokenizer files, read once by Spark's driver and sent to the tasks that need them."""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tiktoken import Encoding
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies with contractions.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer pieces of text go to the tokenizers library, whose pattern engine has no stack limit.
LONGEST_FAST = 200_000


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or the one named by the environment variable TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


def send_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """Broadcast the text of one tokenizer file (a megabyte or two, whatever the data)."""
    with open(os.path.join(tokenizer_folder(folder), name), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, and back.

    Printable Latin-1 characters stand for themselves; the other bytes follow
    from code point 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevelEncoder:
    """Token ids of a byte-level BPE file, as the tokenizers library gives them.

    Short pieces are encoded from the same vocabulary by tiktoken, which is
    several times faster; texts that hold a special token's string go to the
    tokenizers library, which turns it into that token.
    """

    def __init__(self, source: str):
        spec = json.loads(source)
        self.library = Tokenizer.from_str(source)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t["content"] for t in spec["added_tokens"]]
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merged = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in merges]
        plain = spec["normalizer"] is None and spec["pre_tokenizer"] == {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True
        }
        byte_of, special = byte_characters(), set(self.special)
        self.fast = None
        # The faster encoder merges by the order of ids, and into every token of the vocabulary.
        if plain and merged == sorted(i for t, i in vocab.items() if len(t) > 1 and t not in special):
            ranks = {bytes(byte_of[c] for c in t): i for t, i in vocab.items() if t not in special}
            self.fast = Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def has_special(self, text: str) -> bool:
        return any(s in text for s in self.special)

    def piece(self, text: str) -> list[int]:
        """Ids of a text without special strings."""
        if self.fast is None or len(text) > LONGEST_FAST:
            return self.library.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def text(self, text: str) -> list[int]:
        """Ids of any text."""
        return self.library.encode(text, add_special_tokens=False).ids if self.has_special(text) else self.piece(text)


@lru_cache(maxsize=4)
def _encoder(key: str, source: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(source)


def byte_level_encoder(source: str) -> ByteLevelEncoder:
    """The encoder for a tokenizer file's text, built once per Python worker."""
    return _encoder(hashlib.sha256(source.encode()).hexdigest(), source)


def spaced_words(text: str) -> list[str]:
    """``text`` cut before every single space that starts a token, without those spaces.

    The first item starts the text; each later one follows a space.  Byte-level
    tokens never run across such a cut, except inside longer white space: an
    item that is empty or starts with white space (see :func:`joins_space`)
    means that the text must be encoded as a whole.
    """
    return text.split(" ")


def joins_space(word: str) -> bool:
    return not word or word[0].isspace()
