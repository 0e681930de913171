"""Token counts under a unigram model, by dynamic programming over a trie of words.

A word's tokens are the most probable way to cut it into vocabulary entries. The forward score
of a prefix does not depend on what follows, so the distinct new words of a batch are walked
as a trie: words that share a beginning share its scores, and each word stores the token
count at its end. Texts then only add up the counts of their words.

The vocabulary lists entries by falling frequency without giving it, so an entry's probability
follows Zipf's law over its place in the list. Single bytes stand in where nothing longer
fits and count as the rarest entries. Of equally probable cuts, the one with fewer tokens
counts. Null and empty texts have no tokens; special strings inside texts are ordinary text.
"""

from __future__ import annotations

import math
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tradelake.llm.bpe import REMEMBERED_WORDS, Places, blocks
from tradelake.llm.common import bound_batches
from tradelake.llm.vocabulary import WORDS, OnWorkers, Vocabulary


class UnigramCounter:
    """Counts the tokens of words and remembers them."""

    def __init__(self, vocabulary: Vocabulary):
        size = len(vocabulary.ids)
        self.scores = {
            token: -math.log(place + 1 if len(token) > 1 else size)
            for place, token in enumerate(sorted(vocabulary.ids, key=vocabulary.ids.__getitem__))
        }
        # By a token's last two bytes, the lengths of the tokens that end so.
        ends: dict[bytes, set[int]] = {}
        for token in self.scores:
            ends.setdefault(token[-2:], set()).add(len(token))
        self.ends = {end: tuple(sorted(lengths)) for end, lengths in ends.items()}
        self.forget()

    def forget(self) -> None:
        self.known = Places()
        self.counts = np.zeros(0, dtype=np.int64)

    def learn(self, words: list[str]) -> None:
        """Count the tokens of new words, sorted so that a shared beginning is scored once."""
        raw = [word.encode() for word in words]
        counts = np.zeros(len(words), dtype=np.int64)
        path, forward = b"", [(0.0, 0)]  # (score, minus the token count) of every prefix of path
        for at in sorted(range(len(raw)), key=raw.__getitem__):
            word = raw[at]
            shared = len(commonprefix((path, word)))
            del forward[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                best = (-math.inf, 0)
                lengths = {1, *self.ends.get(word[max(end - 2, 0) : end], ())}
                for length in lengths:
                    if length <= end and (score := self.scores.get(word[end - length : end])) is not None:
                        before = forward[end - length]
                        best = max(best, (before[0] + score, before[1] - 1))
                forward.append(best)
            path = word
            counts[at] = -forward[-1][1]
        self.counts = np.concatenate([self.counts, counts])

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each whole text."""
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        places = [np.fromiter(map(self.known.__getitem__, WORDS.findall(t or "")), np.int64) for t in texts]
        if len(self.known) > len(self.counts):
            self.learn(list(self.known)[len(self.counts) :])
        return [int(self.counts[p].sum()) for p in places]


def token_count(spark: SparkSession, text: str | Column = "text", path: str | None = None) -> Column:
    """Column of token counts for a text column."""
    counter = OnWorkers(spark, path, UnigramCounter)

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([n for block in blocks(texts) for n in counter.get().count(block)], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, text: str = "text", path: str | None = None) -> DataFrame:
    """``docs`` plus ``n_tokens``, which replaces a column of that name."""
    return bound_batches(docs).withColumn("n_tokens", token_count(docs.sparkSession, F.col(text), path))
