"""Token ids as the tokenizers library gives them, for word vocabularies over large corpora.

The library encodes about one megabyte a second. Texts repeat their words, so each word is
encoded by the library once and its ids are remembered within a task. Each batch is cut and its
repeated chunks are found on whole columns, so Python handles only the different ones. That is exact where
white space is dropped and no token crosses it, which is checked in the tokenizer's own
settings; with any other tokenizer whole texts go through the library.

Cuts fall at white space, and between a Latin letter and an ASCII mark or digit. Never before
a letter that follows an apostrophe (``'s`` is one piece), and never beside a character outside
ASCII that could join a letter.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tradelake.llm.bpe import Memory

DEFAULT_FILE = "word_bpe_49k.json"

# The word pattern for which the cuts are safe.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Letters that stay one word under composition and lower-casing; U+0130 does not.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_PIECES = re.compile(
    rf"[{_LETTERS}]++(?![^\x00-\x7f])"  # a word before the end or an ASCII character
    r"|[!-&(-@\[-`{-~]++(?=[A-Za-z \t\n\r]|\Z)"  # marks and digits before a letter or space
    r"|[^ \t\n\r]+"
)

# Distinct chunks between spaces, and words in them, remembered per worker. A memory starts
# afresh when full; results do not depend on it.
REMEMBERED_CHUNKS = 500_000
REMEMBERED_WORDS = 1_000_000
# Words that go through the library as one text.
WORDS_AT_ONCE = 1_000


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Chunks that each end with their only space, and how many come before each text's end."""
    closed = pc.binary_join_element_wise(texts, "", " ")
    ends = np.frombuffer(closed.buffers()[1], np.int32)[: len(closed) + 1]
    data = np.frombuffer(closed.buffers()[2] or b"", np.uint8)[: ends[-1]]
    data = np.where(data == ord("\n"), np.uint8(ord(" ")), data)
    cuts = np.concatenate([[0], np.flatnonzero(data == ord(" ")) + 1]).astype(np.int32)
    chunks = pa.Array.from_buffers(pa.string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    return chunks, np.searchsorted(cuts, ends[1:])


def _joined(strings: pa.Array) -> str:
    """All strings of an array in one, which is far quicker to make than each by itself."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(strings)], pa.int32()), strings), "")[0].as_py()


class LibraryEncoder:
    """Encodes whole texts with one tokenizer of the library."""

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        settings = json.loads(source)
        steps = (settings["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
        model = settings["model"]
        suffix = model.get("end_of_word_suffix")
        self.by_word = (
            steps[0].get("pattern") == {"Regex": WORD_PATTERN}
            and steps[0]["behavior"] == "Removed"
            and steps[0]["invert"]
            and not any(step.get("add_prefix_space") for step in steps)
            and bool(suffix)
            and not settings["post_processor"]
        )
        self.largest = max(self.tokenizer.get_vocab().values())
        self.special = [token["content"] for token in settings["added_tokens"]]
        if self.by_word:
            self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
            self.ends_word[[i for token, i in model["vocab"].items() if token.endswith(suffix)]] = True
        self.chunks, self.words = Memory(), Memory()

    def id_type(self, *others: int) -> type:
        """The smallest integer type that holds every id of the vocabulary and ``others``."""
        return np.uint16 if max(self.largest, *others) < 1 << 16 else np.uint32

    def encode(self, texts: pa.Array | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each text has."""
        texts = pa.array(texts, pa.string()).fill_null("")
        if not self.by_word:
            return self._whole(texts.to_pylist())
        if len(self.chunks.known) > REMEMBERED_CHUNKS:
            self.chunks = Memory()
        if len(self.words.known) > REMEMBERED_WORDS:
            self.words = Memory()
        chunks, ends = _cut(texts)
        chunks = chunks.dictionary_encode()
        places = self.chunks.places(_joined(chunks.dictionary).split(" ")[:-1])
        if new := self.chunks.unlearnt():
            self._learn_chunks(new)
        ids, sizes = self.chunks.look_up(places, [1] * len(places))
        by_chunk = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(ids))
        found = by_chunk.take(chunks.indices)
        return found.flatten().to_numpy(), np.diff(found.offsets.to_numpy()[ends], prepend=0)

    def _learn_chunks(self, chunks: list[str]) -> None:
        pieces = [_PIECES.findall(chunk) for chunk in chunks]
        together = " ".join(chunks)
        if any(special in together for special in self.special):
            pieces = [[c] if any(s in c for s in self.special) else p for c, p in zip(chunks, pieces, strict=True)]
        places = self.words.places(list(chain.from_iterable(pieces)))
        if new := self.words.unlearnt():
            self._learn_words(new)
        self.chunks.learn(*self.words.look_up(places, [len(p) for p in pieces]))

    def _learn_words(self, words: list[str]) -> None:
        """Plain words go through the library many at a time; each ends with an end token."""
        plain = np.fromiter(map(bool, map(_PLAIN.fullmatch, words)), bool, len(words))
        alone = list(compress(words, ~plain))
        joined = list(compress(words, plain))
        ids, _ = self._whole([" ".join(joined[i : i + WORDS_AT_ONCE]) for i in range(0, len(joined), WORDS_AT_ONCE)])
        other_ids, other_sizes = self._whole(alone)
        sizes = np.zeros(len(words), dtype=np.int64)
        sizes[plain] = np.diff(np.flatnonzero(self.ends_word[ids]) + 1, prepend=0)
        sizes[~plain] = other_sizes
        found = np.zeros(int(sizes.sum()), dtype=np.int64)
        in_plain = np.repeat(plain, sizes)
        found[in_plain], found[~in_plain] = ids, other_ids
        self.words.learn(found, sizes)

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum())), sizes


_PLAIN = re.compile(rf"[{_LETTERS}]+")


class LibraryOnWorkers:
    """A ``LibraryEncoder`` built once per Python worker from a broadcast of its file (about 2 MB)."""

    def __init__(self, spark: SparkSession, path: str | None):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), encoding="utf-8") as file:
            self.kept = spark.sparkContext.broadcast({"source": file.read()})

    def get(self) -> LibraryEncoder:
        kept = self.kept.value
        if "built" not in kept:
            # Spark runs one task per core; the library's own threads would compete with them.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            kept["built"] = LibraryEncoder(kept["source"])
        return kept["built"]
