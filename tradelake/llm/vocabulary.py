"""A byte-level BPE vocabulary: its tokens, merges, special strings and word pattern."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property
from typing import Generic, TypeVar

import numpy as np
import regex
from pyspark.sql import SparkSession

# How byte-level BPE cuts a text into words before any merge.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DEFAULT_FILE = "byte_bpe_50k.json"
T = TypeVar("T")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 bytes stand for themselves, the others for U+0100 and up in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """Tokens as bytes by id, and per merge (in order) its two parts and result."""

    tokens: dict[int, bytes]
    merges: np.ndarray
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def parse(cls, source: str) -> Vocabulary:
        """Read the JSON of a byte-level BPE tokenizer without normalisation."""
        content = json.loads(source)
        model, to_byte = content["model"], byte_characters()
        if model["type"] != "BPE" or content["normalizer"] or content["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("not a plain byte-level BPE tokenizer")
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ids = model["vocab"]
        tokens = {i: bytes(map(to_byte.__getitem__, t)) for t, i in ids.items() if t not in special}
        tokens |= {i: t.encode() for t, i in special.items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], dtype=np.int64).reshape(-1, 3)
        if len(np.unique(merges[:, 2])) < len(merges):
            raise ValueError("a token is built by more than one merge")
        return cls(tokens, merges, special)

    @cached_property
    def ids(self) -> dict[bytes, int]:
        """Ordinary tokens by their bytes."""
        special = set(self.special.values())
        return {t: i for i, t in self.tokens.items() if i not in special}

    @cached_property
    def lengths(self) -> dict[bytes, tuple[int, ...]]:
        """By four leading bytes, the lengths of the longer tokens that begin so, longest first."""
        found: dict[bytes, set[int]] = {}
        for token in self.ids:
            if len(token) > 3:
                found.setdefault(token[:4], set()).add(len(token))
        return {k: (*sorted(v, reverse=True), 3, 2, 1) for k, v in found.items()}

    @cached_property
    def splitter(self) -> regex.Pattern | None:
        """Finds special strings, which stand for one token wherever they occur."""
        options = sorted(self.special, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, options)) + ")") if options else None

    def words(self, text: str) -> list[str]:
        """The text's words in order; special strings are words of their own."""
        if not self.splitter or not any(s in text for s in self.special):
            return WORDS.findall(text)
        parts = self.splitter.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else WORDS.findall(part))]


WORDS = regex.compile(WORD_PATTERN)


def read_vocabulary(path: str | None = None) -> str:
    """The JSON at ``path``, by default in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), encoding="utf-8") as file:
        return file.read()


class OnWorkers(Generic[T]):
    """Something built from a vocabulary once per Python worker and kept between its tasks.

    The file's text is broadcast (about 2 MB). A worker keeps a broadcast value for as long
    as it lives, so what is built stays beside the text.
    """

    def __init__(self, spark: SparkSession, path: str | None, build: Callable[[Vocabulary], T]):
        self.kept = spark.sparkContext.broadcast({"source": read_vocabulary(path)})
        self.build = build

    def get(self) -> T:
        kept = self.kept.value
        if "built" not in kept:
            kept["built"] = self.build(Vocabulary.parse(kept["source"]))
        return kept["built"]
