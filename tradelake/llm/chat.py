"""Chat formatting with one training example per assistant turn.

Every assistant turn becomes an example of its own: all preceding turns are its context and
only its reply is trained on. The examples of a conversation share their beginnings, so each
turn is formatted once and an example is a range of the conversation's text: from its start
to the end of the reply, with the reply's own range as the loss mask. Storage and work thus
grow with the conversations, not with the square of their lengths; ``example_texts`` writes
examples out in full where a trainer needs them.

A turn reads ``### role: text</turn>`` and a line feed. Marks inside texts and roles are
broken up by a backslash, so they never end a turn and every text can be read back exactly.
Null roles and texts format as empty ones. Rows are ordered by turn, null turns first; rows
with the same turn are ordered by role and text. Repeated rows stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.common import MAX_BATCH_BYTES

TRAINED_ROLE = "assistant"
START, COLON, END = "### ", ": ", "</turn>\n"


def escaped(text: Column) -> Column:
    """``text`` with a backslash inside every mark of the template, and backslashes doubled."""
    safe = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    safe = F.regexp_replace(safe, r"#(?=##)", r"#\\")
    return F.replace(safe, F.lit("</turn>"), F.lit("<\\/turn>"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(conversations: DataFrame) -> DataFrame:
    """One row per turn of ``conversations(conv_id, turn, role, text)``, in order.

    ``segment`` is the formatted turn and ``start`` its place in the conversation's text.
    ``example`` counts the assistant turns before it. For an assistant turn ``trained`` is
    true: its example is the text up to the end of this segment, ``context_turns`` turns come
    before it, and the loss covers ``loss_start`` to ``loss_end``, in code points.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(START), F.replace(escaped(role), F.lit(":"), F.lit("\\:")), F.lit(COLON))
    body = escaped(F.coalesce("text", F.lit("")))
    turns = conversations.select("conv_id", "turn", "role", "text", head.alias("head"), body.alias("body"))
    length = F.length("head") + F.length("body") + len(END)
    trained = F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False))
    placed = turns.select(
        "conv_id",
        (F.row_number().over(order) - 1).alias("context_turns"),
        trained.alias("trained"),
        F.coalesce(F.sum(trained.cast("long")).over(before), F.lit(0)).alias("example"),
        F.coalesce(F.sum(length.cast("long")).over(before), F.lit(0)).alias("start"),
        F.length("head").alias("head_chars"),
        F.length("body").alias("body_chars"),
        F.concat("head", "body", F.lit(END)).alias("segment"),
    )
    loss_start = F.col("start") + F.col("head_chars")
    return placed.select(
        "conv_id",
        "context_turns",
        "example",
        "start",
        "segment",
        "trained",
        F.when(F.col("trained"), loss_start).alias("loss_start"),
        F.when(F.col("trained"), loss_start + F.col("body_chars")).alias("loss_end"),
    )


def read_turns(segments: DataFrame) -> DataFrame:
    """The original role and text of every formatted turn, and the reply under the loss mask."""
    role = F.regexp_extract("segment", r"(?s)^### ((?:[^:\\]|\\.)*+): ", 1)
    body = F.substr("segment", F.length(role) + len(START) + len(COLON) + 1)
    body = F.substr(body, F.lit(1), F.length(body) - len(END))
    masked = F.substr(
        "segment",
        (F.col("loss_start") - F.col("start") + 1).cast("int"),
        (F.col("loss_end") - F.col("loss_start")).cast("int"),
    )
    return segments.select(
        "conv_id",
        "context_turns",
        unescaped(role).alias("role"),
        unescaped(body).alias("text"),
        unescaped(masked).alias("reply"),
        F.length("segment").alias("segment_chars"),
    )


def example_texts(segments: DataFrame) -> DataFrame:
    """Each example written out: ``(conv_id, example, text, loss_start, loss_end)``.

    A conversation passes through one task in order, which holds its text so far. The output
    repeats every context, so its size grows with the square of a conversation's length.
    """

    names = ["conv_id", "example", "text", "loss_start", "loss_end"]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, text = None, ""
        done, chars = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.start == 0 and row.context_turns == 0:
                    conversation, text = row.conv_id, ""
                text += row.segment
                if row.trained:
                    done.append((conversation, row.example, text, row.loss_start, row.loss_end))
                    chars += len(text)
                if chars > MAX_BATCH_BYTES // 4:
                    yield pd.DataFrame(done, columns=names)
                    done, chars = [], 0
        yield pd.DataFrame(done, columns=names)

    kind = segments.schema["conv_id"].dataType.simpleString()
    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "context_turns")
    return ordered.mapInPandas(
        write, f"conv_id {kind}, example long, text string, loss_start long, loss_end long"
    )
