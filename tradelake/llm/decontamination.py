"""Benchmark decontamination: word passages that documents share with test items.

Both sides are fingerprinted by winnowing: of the hashes of ``SEED_WORDS`` consecutive words,
the smallest in every run of neighbouring hashes is kept. Two texts that share a passage of
``WINDOW_WORDS`` words share all hashes inside it and so keep the same one, whatever
surrounds it. Fingerprints are joined, and each joined seed is extended word by word into the
passages around it, so a result holds exactly the passages that really occur.

Words are runs of letters and digits with A-Z lower-cased. An item with fewer words than a
window counts as one window of its own length; one without words matches nothing. Null texts
have no words. Repeated rows each get their own result; items without an id are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tradelake.llm.common import bound_batches, same_row, stored, text_key

WINDOW_WORDS = 10
SEED_WORDS = 8

# A bit table of the items' fingerprints goes to every task, so that only seeds that can join
# leave it. Its size is fixed: more items set more bits and let more false seeds through to
# the join, which drops them.
FILTER_BITS = 24
BITS_PER_BITMAP = 1 << 15

WORD_CHARACTERS = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
TO_WORDS = bytes(b if b in WORD_CHARACTERS else 0x20 for b in bytes(range(256)).lower())

SEED = StructType(
    [
        StructField("span", IntegerType()),
        StructField("seed", LongType()),
        StructField("start", IntegerType()),
        StructField("context", ArrayType(StringType())),
    ]
)
SEEDED = StructType([StructField("n_words", LongType()), StructField("seeds", ArrayType(SEED))])


def split_words(text: str | None) -> list[bytes]:
    """The words of a whole text. Bytes from 0x80 up only occur in characters from U+0080 up."""
    return (text or "").encode().translate(TO_WORDS).split()


def seed_words(span: int) -> int:
    return min(span, SEED_WORDS)


def seed_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, from the words' hashes."""
    count = len(words) - length + 1
    total = np.zeros(max(count, 0), dtype=np.uint64)
    for at in range(length if count > 0 else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[at : at + count]
    total ^= total >> np.uint64(29)
    return total * np.uint64(0xBF58476D1CE4E5B9)


def winnow(hashes: np.ndarray, run: int) -> np.ndarray:
    """Places of the smallest hash in every ``run`` neighbours; the last one wins a tie."""
    if len(hashes) < run:
        return np.zeros(0, dtype=np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(hashes, run)[:, ::-1]
    return np.unique(np.arange(len(runs)) + run - 1 - np.argmin(runs, axis=1))


def seeds(words: list[bytes], spans: list[int], known: np.ndarray | None) -> list[tuple]:
    """Winnowed fingerprints for windows of each of ``spans`` words, as ``SEED`` rows.

    ``context`` holds the words of every window that contains the seed, null beyond the
    text's ends, and ``start`` the place of its first word. With ``known``, a bit table,
    only fingerprints whose bit is set are returned.
    """
    found: list[tuple] = []
    if not words:
        return found
    hashed = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), dtype=">u8").astype(np.uint64)
    for span in spans:
        length = seed_words(span)
        run = span - length + 1
        hashes = seed_hashes(hashed, length)
        hit = None
        if known is not None:
            bit = hashes >> np.uint64(64 - FILTER_BITS)
            hit = known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1
            if not hit.any():
                continue
        for place in winnow(hashes, run).tolist():
            if hit is None or hit[place]:
                start = place - run + 1
                inside = words[max(start, 0) : start + run - 1 + span]
                before = [None] * max(-start, 0)
                after = [None] * (run - 1 + span - len(before) - len(inside))
                context = [*before, *(w.decode() for w in inside), *after]
                found.append((span, int(hashes[place].view(np.int64)), start, context))
    return found


def _seeded(text: str, spans: list[int], known: np.ndarray | None) -> Column:
    """A struct of the text's word count and its seeds."""

    @arrow_udf(SEEDED)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = split_words(text.as_py())
            found = seeds(words, spans or [min(len(words), WINDOW_WORDS)], known)
            rows.append({"n_words": len(words), "seeds": [dict(zip(SEED.names, s, strict=True)) for s in found]})
        seed = pa.struct(
            [("span", pa.int32()), ("seed", pa.int64()), ("start", pa.int32()), ("context", pa.list_(pa.string()))]
        )
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("seeds", pa.list_(seed))]))

    return find(F.col(text))


def _bit_table(items: DataFrame) -> np.ndarray:
    """One bit per leading ``FILTER_BITS`` bits of a seed, set for the seeds of ``items``."""
    place = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    bitmaps = (
        items.select(place.alias("place"))
        .groupBy((F.col("place") / BITS_PER_BITMAP).cast("int").alias("part"))
        .agg(F.bitmap_construct_agg(F.col("place") % BITS_PER_BITMAP).alias("bits"))
    )
    table = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for part, bits in bitmaps.collect():
        at = part * BITS_PER_BITMAP // 8
        table[at : at + len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return table


def _same_window(at: Column) -> Column:
    """Whether the window ``at`` words into both contexts exists and holds the same words."""
    own = F.slice("context", at + 1, F.col("span"))
    return ~F.exists(own, F.isnull) & (own == F.slice("item_context", at + 1, F.col("span")))


def shared_passages(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Word counts and shared passages of all documents.

    The first table is ``(doc_id, text_key, n_words)`` with one row per document. The second
    holds, per document and distinct passage place, ``(doc_id, text_key, start, span,
    item_ids)``: words ``start`` to ``start + span`` occur in each of those items.
    """
    item_seeds = (
        bound_batches(items)
        .where(F.col(item_id).isNotNull())
        .select(F.col(item_id).alias("item_id"), _seeded(item_text, [], None).alias("found"))
        .select("item_id", F.inline("found.seeds"))
        .groupBy("span", "seed", F.col("context").alias("item_context"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    item_seeds = stored(item_seeds, "item-seeds")
    spans = sorted(row[0] for row in item_seeds.select("span").distinct().collect())
    known = _bit_table(item_seeds)

    seeded = stored(
        bound_batches(docs)
        .select(
            F.col(doc_id).alias("doc_id"),
            text_key(text).alias("text_key"),
            _seeded(text, spans or [WINDOW_WORDS], known).alias("found"),
        )
        .select("doc_id", "text_key", "found.*"),
        "document-seeds",
    )
    run = F.col("span") - F.least("span", F.lit(SEED_WORDS))
    passages = (
        seeded.select("doc_id", "text_key", F.inline("seeds"))
        .join(item_seeds, ["span", "seed"])
        .withColumn("at", F.explode(F.filter(F.sequence(F.lit(0), run), _same_window)))
        .select("doc_id", "text_key", (F.col("start") + F.col("at")).alias("start"), "span", "item_ids")
    )
    return seeded.select("doc_id", "text_key", "n_words"), passages


def _covered(passages: Column) -> Column:
    """Words covered by an array of ``(start, end)`` passages sorted by start."""
    state = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(
        passages,
        state,
        lambda s, p: F.struct(
            F.greatest(s["end"], p["end"]).alias("end"),
            (s["words"] + F.greatest(p["end"] - F.greatest(s["end"], p["start"]), F.lit(0))).alias("words"),
        ),
        lambda s: s["words"],
    )


def contamination(docs: DataFrame, items: DataFrame, **columns: str) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` words inside shared passages, sorted ``item_ids``."""
    words, passages = shared_passages(docs, items, **columns)
    row = ["doc_id", "text_key"]
    places = (
        passages.groupBy(*row, "start", (F.col("start") + F.col("span")).alias("end"))
        .agg(F.collect_set("item_ids").alias("item_ids"))
        .groupBy(*row)
        .agg(
            F.array_sort(F.collect_list(F.struct("start", "end"))).alias("places"),
            F.array_distinct(F.flatten(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        )
        .select(*row, _covered(F.col("places")).alias("n_hit"), "item_ids")
    )
    no_items = F.array().cast(places.schema["item_ids"].dataType)
    return words.join(places, same_row(words, places, *row), "left").select(
        words["doc_id"],
        words["text_key"],
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.array_sort(F.coalesce("item_ids", no_items)).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that share no passage with an item, columns unchanged."""
    _, passages = shared_passages(docs, items, doc_id, text)
    hit = passages.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).distinct()
    matched = F.col(doc_id).eqNullSafe(F.col("__id")) & text_key(text).eqNullSafe(F.col("__key"))
    return docs.join(hit, matched, "left_anti")
