"""How far the word use of each source departs from the others of its language.

Each batch of texts counts its terms by source, and Spark adds the counts up term by term. Each
source gives each kept term of its language a share in parts per ``SCALE``, with one added to every
count. The divergence of shares p from shares q adds up (p - q)^2 / q over all kept terms, in whole
numbers throughout.

Most terms are absent from most sources. Pairs of sources are therefore compared term by term
only where both use the term; all other terms follow from how many terms a source uses how
often. Each task adds up its own terms, so no term or source is gathered whole.

Null texts, languages and sources count as empty text. A source without terms still takes part.
Languages without kept terms have divergence 0. A vocabulary grows with its corpus, so it stays a
table: no process holds all terms of a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.bpe import spread
from tradelake.llm.common import bound_batches, stored
from tradelake.operators.joins import join_small

SCALE = 1_000_000_000
# What each byte of a text becomes: ASCII letters small, other ASCII a gap between terms (0).
TERM_BYTES = np.array([ord(chr(b).lower()) if chr(b).isalpha() else 0 for b in range(128)] + [*range(128, 256)], np.uint8)
# Pairs of sources that a task compares at once.
PAIRS_AT_ONCE = 2_000_000


@dataclass
class Usage:
    """``sources(lang, source, source_id, total, kept, absent)`` and ``terms(lang, term, uses)``.

    ``total`` is a source's uses of kept terms, ``kept`` the number of its language's kept
    terms, and ``absent`` the share of a term it lacks. ``uses`` lists the sources that use a
    term, with their counts and shares.
    """

    sources: DataFrame
    terms: DataFrame


def _term_lists(texts: pa.Array) -> pa.Array:
    """The terms of each text, cut for all texts of a batch at once."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    small = TERM_BYTES[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]]
    ends = ends - ends[0]
    inside = small > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = ends[:-1][np.diff(ends) > 0]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    letters = np.concatenate([[0], np.cumsum(inside, dtype=np.int32)])
    offsets = np.append(letters[starts], letters[-1]).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(small[inside])])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, ends), pa.int32()), words)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch, language, source and term: its uses ``n``, and the documents ``docs`` that use it."""
    for batch in batches:
        lang, source = (column.dictionary_encode() for column in batch.columns[:2])
        lists = _term_lists(batch.column(2))
        words = lists.values.dictionary_encode()
        # Never 0, so that an empty batch divides by something.
        n_terms, n_sources = max(1, len(words.dictionary)), max(1, len(source.dictionary))
        group = lang.indices.to_numpy().astype(np.int64) * n_sources + source.indices.to_numpy()
        doc = np.repeat(np.arange(len(group)), np.diff(lists.offsets.to_numpy()))
        in_docs, n = np.unique(doc * n_terms + words.indices.to_numpy(), return_counts=True)
        uses = pa.table({"group": group[in_docs // n_terms], "term": in_docs % n_terms, "n": n})
        found = uses.group_by(["group", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
        group = found["group"].to_numpy()
        columns = [
            lang.dictionary.take(pa.array(group // n_sources)),
            source.dictionary.take(pa.array(group % n_sources)),
            words.dictionary.take(found["term"].combine_chunks()),
            found["n_sum"].combine_chunks(),
            found["n_count"].combine_chunks(),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def share(count: Column, total: Column, kept: Column) -> Column:
    """Parts per ``SCALE`` of a term, at least 1. Decimals: the product can leave 64 bits."""
    uses = (count.cast("decimal(25,0)") + 1) * F.lit(SCALE).cast("decimal(10,0)")
    return F.when(kept > 0, F.call_function("div", uses, (total + kept).cast("decimal(25,0)")).cast("long") + 1)


def gap(p: Column, q: Column) -> Column:
    """One term's part of the divergence of p from q, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def source_usage(docs: DataFrame, min_docs: int = 3) -> Usage:
    """Count the kept terms (in at least ``min_docs`` documents of their language) by source."""
    lang, source, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text"))
    found = bound_batches(docs).select(lang, source, text).mapInArrow(
        _count_terms, "lang string, source string, term string, n long, docs long"
    )
    counts = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    known = stored(by_term.where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    counts = known.select("lang", "term", F.inline("counts"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    kept = known.groupBy("lang").agg(F.count("*").alias("kept"))
    every = docs.select(lang, source).distinct()
    sources = every.join(totals, ["lang", "source"], "left").join(kept, "lang", "left").na.fill(0, ["total", "kept"])
    absent = share(F.lit(0), F.col("total"), F.col("kept"))
    sources = stored(sources.withColumn("absent", absent), "source-totals")
    sources = stored(sources.withColumn("source_id", F.monotonically_increasing_id()), "numbered-sources")
    shares = join_small(counts, sources, ["lang", "source"], "inner")
    use = F.struct("source_id", "n", share(F.col("n"), F.col("total"), F.col("kept")).alias("p"), "absent")
    return Usage(sources, stored(shares.groupBy("lang", "term").agg(F.collect_list(use).alias("uses")), "term-uses"))


def _gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Per pair of sources, what terms that both use add beyond one of them lacking the term."""
    for batch in batches:
        uses = batch.column(0)
        sizes = np.diff(uses.offsets.to_numpy())
        source, p, absent = (uses.flatten().field(name).to_numpy() for name in ("source_id", "p", "absent"))
        start = np.cumsum(sizes) - sizes
        blocks = np.cumsum(sizes**2) // PAIRS_AT_ONCE
        for block in np.unique(blocks):
            rows = np.flatnonzero(blocks == block)
            own = spread(start[rows], sizes[rows])
            a = np.repeat(own, np.repeat(sizes[rows], sizes[rows]))
            b = spread(np.repeat(start[rows], sizes[rows]), np.repeat(sizes[rows], sizes[rows]))
            value = _gaps(p[a], p[b]) - _gaps(absent[a], p[b]) - _gaps(p[a], absent[b]) + _gaps(absent[a], absent[b])
            found = pd.DataFrame({"a": source[a], "b": source[b], "value": value})
            yield found.groupby(["a", "b"], as_index=False).sum()


def source_pairs(usage: Usage) -> DataFrame:
    """``lang``, ``source``, ``other`` and their divergence ``value``, for all pairs of a language."""
    exact = "decimal(38,0)"
    sources = usage.sources.select("lang", "source", "source_id", "kept", "absent")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = pd.concat([pd.DataFrame({"a": [], "b": [], "value": []}, dtype="int64"), *_shared_terms(batches)])
        yield pa.RecordBatch.from_pandas(parts.groupby(["a", "b"], as_index=False).sum(), preserve_index=False)

    shared = usage.terms.select("uses").mapInArrow(add_up, "a long, b long, value long")
    # How many terms each source uses with each share; few different ones, as most terms are rare.
    use = usage.terms.select(F.inline("uses"))
    levels = use.groupBy("source_id", "p").agg(F.count("*").alias("terms"))
    levels = levels.join(sources, "source_id").select("lang", F.col("source_id").alias("user"), "p", "absent", "terms")
    # A source's terms against every source of the language that may lack them, both ways.
    others = sources.select("lang", F.col("source_id").alias("other"), F.col("absent").alias("q"))
    met = levels.join(others, "lang")
    times = F.col("terms").cast("decimal(18,0)")
    both_absent = gap(F.col("absent"), F.col("q"))
    reverse = gap(F.col("q"), F.col("absent"))
    one_way = met.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("user").alias("a"),
                    F.col("other").alias("b"),
                    ((gap(F.col("p"), F.col("q")) - both_absent) * times).alias("value"),
                ),
                F.struct(
                    F.col("other").alias("a"),
                    F.col("user").alias("b"),
                    ((gap(F.col("q"), F.col("p")) - reverse) * times).alias("value"),
                ),
            )
        )
    )
    parts = shared.select("a", "b", F.col("value").cast(exact).alias("value")).unionByName(
        one_way.select("a", "b", F.col("value").cast(exact).alias("value"))
    )
    sums = parts.groupBy("a", "b").agg(F.sum("value").alias("value"))
    left = sources.withColumnRenamed("source_id", "a")
    right = sources.select("lang", F.col("source").alias("other"), F.col("source_id").alias("b"), F.col("absent").alias("q"))
    pairs = left.join(right, "lang").where(F.col("a") != F.col("b")).join(sums, ["a", "b"], "left")
    neither = F.coalesce(gap(F.col("absent"), F.col("q")) * F.col("kept").cast("decimal(18,0)"), F.lit(0))
    value = (neither + F.coalesce("value", F.lit(0))).cast("long")
    return pairs.select("lang", "source", "other", value.alias("value"))


def typical_terms(usage: Usage, most: int = 200) -> DataFrame:
    """``lang``, ``source``, ``term``, ``value`` and ``rank`` of the terms a source uses more than its language."""
    langs = usage.sources.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.max("kept").alias("lang_kept"))
    n = F.aggregate("uses", F.lit(0).cast("long"), lambda total, use: total + use["n"])
    known = join_small(usage.terms.withColumn("lang_n", n), langs, "lang", "inner")
    known = known.withColumn("q", share(F.col("lang_n"), F.col("lang_total"), F.col("lang_kept")))
    more = known.select("term", "q", F.inline("uses")).where(F.col("p") > F.col("q"))
    order = Window.partitionBy("source_id").orderBy(F.desc("value"), "term")
    ranked = more.select("source_id", "term", gap(F.col("p"), F.col("q")).alias("value"))
    top = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return join_small(top, usage.sources.select("source_id", "lang", "source"), "source_id", "inner").select(
        "lang", "source", "term", "value", "rank"
    )
