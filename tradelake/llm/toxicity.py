"""Toxicity scores by weak supervision.

Many weak voters look at a text: each fires on one lexicon word or one word beginning that is
typical of toxic texts. The given labels are one more voter, which may err as well. A generative
label model estimates, from how voters agree, how often each fires on toxic and on other texts
and how far voters merely repeat each other. Its posterior probabilities label the training
texts, and a linear classifier trained on those labels scores every text by which
voters fire and how often.

Labels are read from the given training rows only, of which at most ``TRAINING_ROWS`` are
used, and repeated texts count once; a text's score depends on nothing but the text. Null and empty texts get the score of a
text on which no voter fires. Without toxic training rows every score is 0.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tradelake.llm.common import bound_batches, stored

# A bound of the model, not of the texts that it scores.
TRAINING_ROWS = 10_000

SHORTEST_BEGINNING, LONGEST_BEGINNING = 4, 12
WORD_END = "$"
# A pattern is typical of toxic texts from this many of them, however many labels there are.
MIN_TOXIC_TEXTS = 4
MIN_TOXIC_SHARE = 0.9
EM_ROUNDS = 50
GIVEN_LABEL_ACCURACY = 0.95
RIDGE, NEWTON_STEPS, GRADIENT_STEPS = 1e-5, 25, 200
WORDS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Voters:
    """Patterns (a word ending in ``WORD_END``, or a word's beginning) and their numbers."""

    patterns: tuple[str, ...]

    @cached_property
    def places(self) -> dict[str, int]:
        return {p: i for i, p in enumerate(self.patterns)}

    @cached_property
    def lengths(self) -> list[int]:
        return sorted({len(p) for p in self.patterns})

    def fired(self, text: str | None) -> list[int]:
        """The voters that fire on the words of a whole text, once for every word."""
        found = []
        for word in WORDS.findall((text or "").lower()):
            whole = word + WORD_END
            for length in self.lengths:
                if length > len(whole):
                    break
                place = self.places.get(whole[:length])
                if place is not None:
                    found.append(place)
        return found


@dataclass(frozen=True)
class Votes:
    """Which voters fire on which texts and on how many words: one entry per text and voter."""

    texts: np.ndarray
    voters: np.ndarray
    words: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, fired: list[list[int]], voters: int) -> "Votes":
        """From the voters that fire on each text, listed once per word."""
        text = np.repeat(np.arange(len(fired)), [len(f) for f in fired])
        voter = np.fromiter((v for f in fired for v in f), np.int64, len(text))
        cells, words = np.unique(text * voters + voter, return_counts=True)
        return cls(cells // max(voters, 1), cells % max(voters, 1), words.astype(float), (len(fired), voters))

    def by_text(self, of_voter: np.ndarray, values: np.ndarray | float = 1.0) -> np.ndarray:
        """Sums over the voters that fire on each text."""
        return np.bincount(self.texts, of_voter[self.voters] * values, self.shape[0])

    def by_voter(self, of_text: np.ndarray, values: np.ndarray | float = 1.0) -> np.ndarray:
        """Sums over the texts that each voter fires on."""
        return np.bincount(self.voters, of_text[self.texts] * values, self.shape[1])


@dataclass(frozen=True)
class Classifier:
    """A linear classifier over each voter's vote and the logarithm of its number of words."""

    voters: Voters
    vote_weights: np.ndarray
    word_weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        fired, words = np.unique(np.array(self.voters.fired(text), np.int64), return_counts=True)
        margin = self.intercept + self.vote_weights[fired].sum() + self.word_weights[fired] @ np.log1p(words)
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def find_voters(training: DataFrame) -> Voters:
    """All words and word beginnings that occur almost only in toxic texts.

    ``training`` holds every text once, so a text's copies do not make its words typical.
    Of beginnings with the same occurrences the longest is used, so a slur does not condemn
    the harmless words that start like it; a pattern covered by a shorter one is left out.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    occurrences = (
        training.select("toxic", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
    )
    whole = F.concat("word", F.lit(WORD_END))
    longest = F.least(F.length(whole), F.lit(LONGEST_BEGINNING))
    beginnings = F.when(
        F.length("word") >= SHORTEST_BEGINNING,
        F.transform(F.sequence(F.lit(SHORTEST_BEGINNING), longest), lambda n: F.substr(whole, F.lit(1), n)),
    ).otherwise(F.array().cast("array<string>"))
    typical = (
        occurrences.where(F.length("word") > 0)
        .select("toxic", "texts", F.explode(F.array_distinct(F.concat(beginnings, F.array(whole)))).alias("pattern"))
        .groupBy("pattern")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .where(F.col("toxic") >= MIN_TOXIC_TEXTS)
        .where(F.col("toxic") >= MIN_TOXIC_SHARE * F.col("texts"))
        .orderBy(F.desc("toxic"), F.desc(F.length("pattern")), "pattern")
    )
    found = {row["pattern"]: row["toxic"] for row in typical.collect()}
    longer = {(p[:n], t) for p, t in found.items() for n in range(SHORTEST_BEGINNING, len(p))}
    closed = {p: t for p, t in found.items() if (p, t) not in longer}
    return Voters(tuple(p for p in closed if not any(p[:n] in closed for n in range(SHORTEST_BEGINNING, len(p)))))


def label_model(votes: Votes, given: np.ndarray) -> np.ndarray:
    """The probability of each text being toxic, from the ``votes`` and its ``given`` label (0 or 1).

    Expectation maximisation alternates between the texts' posteriors and the voters' rates of
    firing on either class. A voter that does not fire abstains: a toxic text holds few of the
    many toxic words, so the others' absence says little. Voters that still correlate given the class share evidence: each
    one's weight falls by the sum of its correlations. That sum needs no table of all pairs of
    voters, as it is a voter's correlation with the sum of all voters' scaled residuals.
    """
    share = given.mean()
    trust = np.log(GIVEN_LABEL_ACCURACY / (1 - GIVEN_LABEL_ACCURACY))
    prior = np.log(share / (1 - share)) + np.where(given > 0, trust, -trust)
    posterior = np.clip(given, 0.05, 0.95)
    for _ in range(EM_ROUNDS):
        other = 1 - posterior
        on_toxic = (votes.by_voter(posterior) + 0.5) / (posterior.sum() + 1)
        on_other = (votes.by_voter(other) + 0.05) / (other.sum() + 1)
        # A voter's residual is its vote less the rate expected under the text's posterior.
        expected = posterior @ posterior * on_toxic**2 + 2 * (posterior @ other) * on_toxic * on_other
        expected += other @ other * on_other**2
        met = votes.by_voter(posterior) * on_toxic + votes.by_voter(other) * on_other
        scale = np.sqrt(np.maximum(votes.by_voter(np.ones_like(given)) - 2 * met + expected, 1e-9))
        every = votes.by_text(1 / scale) - posterior * (on_toxic / scale).sum() - other * (on_other / scale).sum()
        shared = votes.by_voter(every) - (posterior @ every) * on_toxic - (other @ every) * on_other
        weight = 1 / np.maximum(shared / scale, 1)
        margin = prior + votes.by_text(weight * np.log(on_toxic / on_other))
        posterior = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
    return posterior


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Classifier:
    """Fit voters, label model and classifier on ``labels(doc_id, toxic)``.

    Rows are chosen by a hash of their id. At most ``TRAINING_ROWS`` small rows are broadcast,
    so the documents are not shuffled. A text whose copies are labelled both ways gets the
    label of most of them.
    """
    spark = docs.sparkSession
    chosen = labels.where("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    known = chosen.select(F.col("doc_id").alias(doc_id), F.col("toxic").cast("long"))
    labelled = docs.select(doc_id, F.col(text).alias("text")).join(F.broadcast(known), doc_id)
    texts = labelled.groupBy("text").agg((F.avg("toxic") >= 0.5).cast("long").alias("toxic"))
    training = stored(texts, "toxicity-training")
    total, toxic = training.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    voters = find_voters(training)
    if not voters.patterns or toxic == total:
        return Classifier(Voters(()), np.zeros(0), np.zeros(0), -500.0 if toxic < total or not total else 500.0)

    @arrow_udf("array<int>")
    def fire(texts: pa.Array) -> pa.Array:
        return pa.array([voters.fired(t.as_py()) for t in texts], pa.list_(pa.int32()))

    cast = bound_batches(training).select(fire("text"), F.col("toxic").cast("double")).collect()
    votes = Votes.of([row[0] for row in cast], len(voters.patterns))
    posterior = label_model(votes, np.array([row[1] for row in cast]))
    return Classifier(voters, *fit_linear(votes, posterior))


def fit_linear(votes: Votes, posterior: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights of votes and word counts, and the intercept, of a ridge logistic regression on soft labels.

    Newton steps, each solved by conjugate gradients, so time and memory follow the number of
    votes cast and not the square of the number of voters.
    """
    texts, voters = votes.shape
    logs = np.log1p(votes.words)
    penalty = np.append(np.full(2 * voters, RIDGE * texts), 1e-6)

    def margins(weights: np.ndarray) -> np.ndarray:
        return votes.by_text(weights[:voters]) + votes.by_text(weights[voters:-1], logs) + weights[-1]

    def gathered(of_text: np.ndarray, power: int = 1) -> np.ndarray:
        return np.concatenate([votes.by_voter(of_text), votes.by_voter(of_text, logs**power), [of_text.sum()]])

    weights = np.zeros(2 * voters + 1)
    for _ in range(NEWTON_STEPS):
        fitted = 1 / (1 + np.exp(-np.clip(margins(weights), -30, 30)))
        spread = fitted * (1 - fitted)
        weights -= solve(
            lambda step, spread=spread: gathered(spread * margins(step)) + penalty * step,
            gathered(fitted - posterior) + penalty * weights,
            gathered(spread, 2) + penalty,
        )
    return weights[:voters], weights[voters:-1], float(weights[-1])


def solve(times: Callable[[np.ndarray], np.ndarray], target: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """The x with ``times(x) = target`` for a positive definite matrix, by conjugate gradients."""
    found, rest = np.zeros_like(target), target.copy()
    direction = scaled = rest / diagonal
    size = rest @ scaled
    enough = 1e-16 * size
    for _ in range(GRADIENT_STEPS):
        if size <= enough:
            break
        moved = times(direction)
        step = size / (direction @ moved)
        found, rest = found + step * direction, rest - step * moved
        scaled = rest / diagonal
        size, before = rest @ scaled, size
        direction = scaled + size / before * direction
    return found


def toxicity(classifier: Classifier, text: str | Column = "text") -> Column:
    """Column of scores from 0 to 1 for a text column."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([classifier.score(t.as_py()) for t in texts], pa.float64())

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` plus ``score``, which replaces a column of that name."""
    classifier = train(docs, labels, doc_id, text)
    return bound_batches(docs).withColumn("score", toxicity(classifier, F.col(text)))
