"""Byte-level BPE encoding and decoding by speculation and verification.

For each new word, a greedy longest match proposes tokens. A proposal is the true encoding
exactly if no merge could have joined two neighbouring tokens while they were being built.
That is checked for all neighbours of a batch at once; only words with a failing pair are
merged step by step. Encoded words are remembered within a task, since texts repeat them.

Null texts encode like empty ones, to no tokens. Special strings inside a text become their
one token. Decoding replaces bytes that are not UTF-8 by U+FFFD, and null by an empty text.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tradelake.llm.common import bound_batches
from tradelake.llm.vocabulary import OnWorkers, Vocabulary

# Words remembered per task. The memory starts afresh when full; results do not depend on it.
REMEMBERED_WORDS = 250_000
REMEMBERED_CHUNKS = 200_000
BLOCK_CHARACTERS = 1 << 20
SHORT_WORD = 48
NEVER = np.int64(1) << 40


# A space before anything but white space begins a word, whatever comes before it.
CHUNKS = re.compile(r"(?= \S)")
NO_CHUNK = re.compile(r" \s|\x00")


def chunks(text: str) -> list[str]:
    """The text cut at spaces that begin words; no word crosses a cut."""
    if NO_CHUNK.search(text):
        return CHUNKS.split(text)
    return text.replace(" ", "\x00 ").split("\x00")


class Places(dict[str, int]):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


class Memory:
    """Ids of the strings seen so far, all in one array."""

    def __init__(self):
        self.known = Places()
        self.starts = self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def places(self, strings: list[str]) -> np.ndarray:
        return np.fromiter(map(self.known.__getitem__, strings), np.int64, len(strings))

    def unlearnt(self) -> list[str]:
        """Strings looked up since the last ``learn``, in the order of their places."""
        return list(islice(reversed(self.known), len(self.known) - len(self.sizes)))[::-1]

    def learn(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])

    def look_up(self, places: np.ndarray, groups: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the strings at ``places``, and how many ids each group of strings has."""
        sizes = self.sizes[places]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[spread(self.starts[places], sizes)], np.diff(ends[np.cumsum([0, *groups])])


class Encoder:
    """Encodes words under one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        size = max(vocabulary.tokens) + 1
        left, right, made = vocabulary.merges.T
        self.size = size
        # Per token: the merge that makes it and its two parts; single bytes come first.
        self.born = np.full(size, -1, dtype=np.int64)
        self.born[made] = np.arange(len(made))
        self.left, self.right = np.arange(size), np.arange(size)
        self.left[made], self.right[made] = left, right
        order = np.argsort(left * size + right)
        self.pairs, self.ranks = (left * size + right)[order], order
        self.merges = {(a, b): (rank, c) for rank, (a, b, c) in enumerate(vocabulary.merges.tolist())}
        self.made = made
        self.of_byte = np.array([vocabulary.ids[bytes([b])] for b in range(256)])
        self.chunks = Memory()
        self.forget()

    def forget(self) -> None:
        """Start with no remembered words: their places, and all their tokens in one array."""
        self.known = Places()
        self.starts = self.sizes = np.zeros(0, dtype=np.int64)
        self.tokens = np.zeros(0, dtype=np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge that joins each pair, or ``NEVER``."""
        if not len(self.pairs):
            return np.full(len(left), NEVER)
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], NEVER)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether neighbouring tokens would stay apart while merges run in order.

        Both tokens are taken apart from the last merge back. At each moment the parts that
        touch must not have a merge that comes before either of them is merged away; at the
        same merge, the leftmost pair goes first.
        """
        fine = np.ones(len(left), dtype=bool)
        which = np.arange(len(left))
        left_ends, right_ends = np.full(len(left), NEVER), np.full(len(left), NEVER)
        while len(which):
            joined = self.rank(left, right)
            apart = (joined >= left_ends) | (joined > right_ends) | (joined == NEVER)
            fine[which[~apart]] = False
            later_left = self.born[left] > self.born[right]
            left_ends = np.where(later_left, self.born[left], left_ends)
            right_ends = np.where(later_left, right_ends, self.born[right])
            single = (self.born[left] < 0) & (self.born[right] < 0)
            left, right = np.where(later_left, self.right[left], left), np.where(later_left, right, self.left[right])
            going = apart & ~single
            which, left, right = which[going], left[going], right[going]
            left_ends, right_ends = left_ends[going], right_ends[going]
        return fine

    def propose(self, word: bytes) -> list[int]:
        """Tokens of a word by greedy longest match."""
        token, lengths = self.vocabulary.ids.get, self.vocabulary.lengths.get
        found, at = [], 0
        while at < len(word):
            for length in lengths(word[at : at + 4], (3, 2, 1)):
                match = token(word[at : at + length])
                if match is not None:
                    break
            found.append(match)
            at += len(self.vocabulary.tokens[match])
        return found

    def merge_long(self, word: bytes) -> list[int]:
        """Tokens of one word by its merges in order, the leftmost first among equals."""
        tokens = [self.vocabulary.ids[word[i : i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(word):
                pair = tokens[at], tokens[after[at]]
                if pair in self.merges:
                    heapq.heappush(heap, (self.merges[pair][0], at, *pair))

        for at in range(len(word) - 1):
            offer(at)
        while heap:
            _, at, left, right = heapq.heappop(heap)
            gone = after[at]
            if tokens[at] != left or gone >= len(word) or tokens[gone] != right:
                continue
            tokens[at], tokens[gone] = self.merges[left, right][1], -1
            after[at] = after[gone]
            if after[gone] < len(word):
                before[after[gone]] = at
            offer(before[at])
            offer(at)
        return [t for t in tokens if t >= 0]

    def merge_short(self, words: list[bytes]) -> list[list[int]]:
        """As ``merge_long`` for many words at once: each round makes one merge per word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        tokens = self.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        done: list[list[int]] = [[] for _ in words]
        while len(tokens):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            joined = np.append(self.rank(tokens[:-1], tokens[1:]), NEVER)
            joined[starts[1:] - 1] = NEVER
            first = np.minimum.reduceat(joined, starts)
            sizes = np.diff(starts, append=len(tokens))
            final = first == NEVER
            for at, size in zip(starts[final].tolist(), sizes[final].tolist(), strict=True):
                done[owner[at]] = tokens[at : at + size].tolist()
            places = np.flatnonzero((joined == np.repeat(first, sizes)) & (joined < NEVER))
            places = places[np.diff(owner[places], prepend=-1) != 0]
            tokens[places] = self.made[joined[places]]
            kept = np.repeat(~final, sizes)
            kept[places + 1] = False
            tokens, owner = tokens[kept], owner[kept]
        return done

    def learn(self, words: list[str]) -> None:
        """Encode the newest ``known`` words and remember their tokens."""
        special = self.vocabulary.special
        raw = [w.encode() for w in words]
        found = [[special[w]] if w in special else self.propose(b) for w, b in zip(words, raw, strict=True)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        tokens = np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        failed = np.unique(owner[inner[~self.compatible(tokens[inner], tokens[inner + 1])]]).tolist()
        short = [at for at in failed if len(raw[at]) <= SHORT_WORD]
        for at, exact in zip(short, self.merge_short([raw[at] for at in short]), strict=True):
            found[at] = exact
        for at in failed:
            if len(raw[at]) > SHORT_WORD:
                found[at] = self.merge_long(raw[at])
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate([self.starts, len(self.tokens) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.tokens = np.concatenate([self.tokens, np.fromiter(chain.from_iterable(found), np.int32)])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of whole texts in one array, and how many each text has."""
        if len(self.chunks.known) > REMEMBERED_CHUNKS:
            self.chunks = Memory()
        # A special string with a space in it could be cut apart.
        whole = any(" " in special for special in self.vocabulary.special)
        split = [[text or ""] if whole else chunks(text or "") for text in texts]
        places = self.chunks.places(list(chain.from_iterable(split)))
        if new := self.chunks.unlearnt():
            self.chunks.learn(*self.encode_words([self.vocabulary.words(chunk) for chunk in new]))
        return self.chunks.look_up(places, [len(parts) for parts in split])

    def encode_words(self, split: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and how many each list of words has."""
        words = list(chain.from_iterable(split))
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        which = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        if len(self.known) > len(self.sizes):
            self.learn(list(islice(reversed(self.known), len(self.known) - len(self.sizes)))[::-1])
        sizes = self.sizes[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        text_ends = np.cumsum([0, *map(len, split)])
        return self.tokens[spread(self.starts[which], sizes)], np.diff(ends[text_ends])


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1``, ... of each run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def blocks(texts: pa.Array) -> Iterator[list[str | None]]:
    """A batch's texts in runs of about ``BLOCK_CHARACTERS``, which bound the memory for words."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py())
        size += len(block[-1] or "")
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    yield block


def token_bytes(vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in one array, and by id where each starts and its length."""
    tokens = [vocabulary.tokens.get(i, b"") for i in range(max(vocabulary.tokens) + 1)]
    sizes = np.fromiter(map(len, tokens), np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


def encoded(spark: SparkSession, text: str | Column = "text", path: str | None = None) -> Column:
    """Column of token ids for a text column."""
    encoder = OnWorkers(spark, path, Encoder)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = [encoder.get().encode(block) for block in blocks(texts)]
        ids = np.concatenate([p[0] for p in parts]).astype(np.int32)
        ends = np.cumsum(np.concatenate([[0], *(p[1] for p in parts)]))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))

    # Spark may repeat a deterministic function inside a later one that reads its result.
    return encode.asNondeterministic()(text)


def decoded(spark: SparkSession, ids: str | Column, path: str | None = None) -> Column:
    """Column of texts for a column of token ids."""
    table = OnWorkers(spark, path, token_bytes)

    @arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        characters, starts, sizes = table.get()
        texts = []
        for row in rows:
            ids = row.values.to_numpy() if row.is_valid else np.zeros(0, np.int64)
            texts.append(characters[spread(starts[ids], sizes[ids])].tobytes().decode("utf-8", "replace"))
        return pa.array(texts, pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, text: str = "text", path: str | None = None) -> DataFrame:
    """``docs`` plus ``token_ids``, which replaces a column of that name."""
    return bound_batches(docs).withColumn("token_ids", encoded(docs.sparkSession, F.col(text), path))


def decode_documents(docs: DataFrame, ids: str = "token_ids", path: str | None = None) -> DataFrame:
    """``docs`` plus ``decoded``, the text that its token ids stand for."""
    return bound_batches(docs).withColumn("decoded", decoded(docs.sparkSession, F.col(ids), path))
