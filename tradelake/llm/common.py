"""Helpers shared by the text operators: work tables, row keys and Arrow batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.session import run_folder

# Texts are handed to Python in batches; a bound in bytes keeps a batch of very long texts
# as small in memory as one of short texts.
MAX_BATCH_BYTES = 8 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps read the written copy, so a lost executor costs only its own tasks and the
    pass that produced the table runs once.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def bound_batches(df: DataFrame) -> DataFrame:
    """``df``, after bounding the bytes of each batch its session hands to Python."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(MAX_BATCH_BYTES))
    return df


def text_key(text: str | Column = "text") -> Column:
    """A hash that tells apart rows which share an id but not their text (null text: null)."""
    column = F.col(text) if isinstance(text, str) else text
    return F.when(column.isNotNull(), F.xxhash64(column))


def same_row(left: DataFrame, right: DataFrame, *names: str) -> Column:
    """Join condition on ``names`` under which null equals null."""
    condition = F.lit(True)
    for name in names:
        condition = condition & left[name].eqNullSafe(right[name])
    return condition
