"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A text's fingerprint sums up its word shingles in 64 bits, so texts that share most shingles
differ in few bits. Documents within ``max_bits`` bits of each other are linked, and linked
documents form one group, named after the smallest id in it.

Null and empty texts have fingerprint zero and are linked like any other. Documents without
an id take part in links but never name a group unless all its ids are null. Repeated rows
share a fingerprint and stay one row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tradelake.llm.common import bound_batches, stored, text_key
from tradelake.llm.components import component_labels
from tradelake.llm.vptree import HALVES, fit_tree, links, route

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# The trees that deal fingerprints out to shards are fitted on this many of them; every
# fingerprint is then routed and searched. Shards aim at SHARD_ROWS fingerprints,
# or as many more as the sample allows with LEAF_SAMPLE of its points in each.
TREE_SAMPLE = 20_000
SHARD_ROWS = 4_000
LEAF_SAMPLE = 8
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, with A-Z lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    span = min(shingle_words, len(words))
    last = len(words) - span + 1
    digest = xxhash.xxh64_digest
    hashes = [
        digest(line[start:end], HASH_SEED)
        for start, end in zip(starts[:last].tolist(), (ends[span - 1 :] - 1).tolist(), strict=True)
    ]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, last, COUNTED_AT_ONCE):
        block = np.frombuffer(b"".join(hashes[at : at + COUNTED_AT_ONCE]), dtype=np.uint8)
        ones += np.unpackbits(block.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


def fingerprints(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``(doc_id, text_key, fingerprint)`` per document; the fingerprint is a signed long."""

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
        return pa.array(values.view(np.int64))

    return bound_batches(docs).select(
        F.col(doc_id).alias("doc_id"), text_key(text).alias("text_key"), simhash(text).alias("fingerprint")
    )


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` bits.

    A tree per half of the bits assigns each fingerprint to its own shard and to those whose
    boundary it lies near. Each shard then searches a tree of its own.
    """
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(TREE_SAMPLE)
    known = np.array([r[0] for r in sample.collect()], dtype=np.int64).view(np.uint64)
    reach = max_bits // len(HALVES)
    leaf = max(LEAF_SAMPLE, SHARD_ROWS * len(known) / max(total, 1))
    trees = [fit_tree(known, mask, reach, leaf) for mask in HALVES]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for half, (tree, mask) in enumerate(zip(trees, HALVES, strict=True)):
                rows, shards = route(points, tree, mask, reach)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shards * len(HALVES) + half), pa.array(points[rows].view(np.int64))],
                    names=["shard", "fingerprint"],
                )

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        mask = HALVES[int(shard["shard"].iloc[0]) % len(HALVES)]
        a, b = links(shard["fingerprint"].to_numpy().view(np.uint64), mask, max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = distinct.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long")
    return dealt.groupBy("shard").applyInPandas(search, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(doc_id, text_key, fingerprint, component_id)`` per document.

    Exact copies share a fingerprint and are counted once, however many there are.
    """
    marked = stored(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    labels = component_labels(fingerprint_links(distinct, max_bits))
    labelled = distinct.join(labels, distinct["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label")
    )
    names = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    classes = labelled.join(names, "label").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """One document of each group: the one with the smallest id, columns unchanged.

    Rows without an id are kept when nothing else names their group. Of repeated rows, and of
    different texts under the winning id, one stays.
    """
    found = near_duplicates(docs, doc_id, text, **settings)
    unnamed = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    winners = (
        found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy(F.col("doc_id").alias("__id"), unnamed.alias("__unnamed"))
        .agg(F.min("text_key").alias("__key"), F.count("*").alias("__copies"))
    )
    keyed = docs.withColumn("__doc_key", text_key(text))
    matched = (
        F.col(doc_id).eqNullSafe(F.col("__id")) & F.col("__doc_key").eqNullSafe(F.col("__key"))
    )
    kept = keyed.join(winners, matched)
    once = kept.where("__copies = 1").select(*docs.columns)
    repeated = kept.where("__copies > 1").dropDuplicates(["__id", "__key"]).select(*docs.columns)
    return once.unionByName(repeated)
