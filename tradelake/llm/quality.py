"""Quality rules kept as a ledger: one row per document with measurements and a bitmask.

Every rule is evaluated once per document. The ledger stores what was measured and one bit
per failed rule, so policies (named sets of rules) and ablations are bit operations over
the ledger and never read a text again.

Null and empty texts measure zero everywhere and fail the minimum length. Repeated rows get
one ledger row each. An empty table gives an empty ledger.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from tradelake.llm.common import bound_batches

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
REPEAT_WINDOW = 8

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_letters",
)


@dataclass(frozen=True)
class Rule:
    """A named test; ``fails`` builds the condition from the measurement columns."""

    name: str
    fails: Callable[[], Column]


# A rule's place in this tuple is its bit in the ledger: append new rules, never reorder.
RULES = (
    Rule("too_few_words", lambda: F.col("n_words") < 20),
    Rule("repeated_passages", lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    Rule("symbol_heavy", lambda: 10 * F.col("n_symbols") > 3 * F.col("n_words")),
    Rule("duplicate_lines", lambda: 10 * F.col("n_dup_lines") > 6 * F.col("n_lines")),
    Rule("few_letters", lambda: 10 * F.col("n_letters") < 5 * F.col("word_chars")),
    Rule("overlong_words", lambda: F.col("word_chars") > 40 * F.col("n_words")),
)

# Versions of the filter. A published version keeps its rules; a change gets a new name.
POLICIES = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": tuple(rule.name for rule in RULES),
}


def repeated_words(words: list[bytes], width: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``width`` words that occur at least twice in ``words``.

    Windows are compared exactly: each gets a rank, and ranks of two neighbouring windows
    combine into the rank of a window twice as wide.
    """
    n = len(words) - width + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    ranks = np.array([seen.setdefault(word, len(seen)) for word in words], dtype=np.int64)
    if len(seen) == len(words):
        return 0
    span = 1
    while span < width:
        step = min(span, width - span)
        pairs = ranks[:-step] * len(words) + ranks[step:]
        ranks = np.unique(pairs, return_inverse=True)[1]
        span += step
    repeated = np.bincount(ranks)[ranks] > 1
    change = np.zeros(len(words) + 1, dtype=np.int64)
    change[:n] += repeated
    change[width : width + n] -= repeated
    return int(np.count_nonzero(np.cumsum(change)))


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one whole text."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(str.isalpha, text)),
    )


@arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measure(texts: pa.Array) -> pa.Array:
    rows = np.array([measure(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=list(MEASURES))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus the measurements and ``failed_rules``, the bitmask.

    Columns of ``docs`` that bear the name of a ledger column are replaced.
    """
    kept = [c for c in docs.columns if c not in (*MEASURES, "failed_rules", text)]
    measured = bound_batches(docs).select(*kept, _measure(F.col(text)).alias("measured"))
    bits = sum(
        (F.when(rule.fails(), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES)),
        F.lit(0),
    )
    return measured.select(*kept, "measured.*").withColumn("failed_rules", bits.cast("long"))


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule.name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those only it rejects.

    Counts are first taken per combination of failed rules, of which there are few, so the
    ledger is read once and the shuffle carries counts only.
    """
    mask = policy_mask(policy)
    combos = rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.array(
        *(
            F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
            for bit, rule in enumerate(RULES)
            if mask >> bit & 1
        )
    )
    failed = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        combos.select("bits", "count", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(failed, F.col("count"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias(
                "rejected_alone"
            ),
        )
    )


def keep_good(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """The documents that pass ``policy``, with their columns unchanged."""
    whole = bound_batches(docs).withColumn("__measured", _measure(F.col(text)))
    bits = F.lit(False)
    for rule in RULES:
        if rule.name in POLICIES[policy]:
            bits = bits | rule.fails()
    return whole.select(F.struct(*docs.columns).alias("__doc"), "__measured.*").where(~bits).select("__doc.*")
