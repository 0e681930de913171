"""Token-id files: a corpus as compressed token ids, readable in parallel from any document.

A folder holds Parquet tables:

* ``ids``: one row per document, in ascending order of its key. ``words`` is the rANS stream
  of its blocks, ``states`` and ``checkpoints`` (words before each block) let every block be
  decoded on its own, and ``checksum`` is the CRC-32 of its ids.
* ``parts``: how many ids come before each part of the table.
* ``frequencies``: the one frequency table that all blocks share, from all of the corpus.

Null texts are like empty ones and still get the end id. Documents with a null key come first;
those with the same key are ordered by a hash of their text. Other columns are not stored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm import range_coder as coder
from tradelake.llm.common import bound_batches, text_key
from tradelake.llm.library_tokens import LibraryOnWorkers
from tradelake.session import run_folder

_IDS = "part int, first long, key {key}, n_ids long, states binary, checkpoints binary, words binary, checksum long"


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value per row of a flat array, given where each row ends."""
    offsets = np.concatenate([[0], ends * data.itemsize]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _flat(column: pa.Array, kind) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column in one array, and how many each row has."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    size = np.dtype(kind).itemsize
    data = column.buffers()[2] or b""
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(kind), np.diff(offsets) // size


def _columns(batch: pa.RecordBatch, names: list[str]) -> list[pa.Array]:
    return [batch.column(batch.schema.get_field_index(name)) for name in names]


def tokenize(docs: DataFrame, end_id: int, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """``key``, a tie-breaker and the token ids of each whole text, each closed by ``end_id``.

    Ids are 32-bit little-endian integers, or 16-bit ones where the vocabulary allows.
    """
    encoder = LibraryOnWorkers(docs.sparkSession, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ties, texts = batch.columns
            found, sizes = encoder.get().encode(texts)
            ids = np.full(int(sizes.sum()) + len(sizes), end_id, dtype=encoder.get().id_type(end_id))
            ends = np.cumsum(sizes + 1)
            ordinary = np.ones(len(ids), dtype=bool)
            ordinary[ends - 1] = False
            ids[ordinary] = found
            width = pa.array(np.full(len(keys), ids.itemsize, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([keys, ties, width, _binary(ids, ends)], ["key", "tie", "width", "ids"])

    rows = bound_batches(docs).select(F.col(key).alias("key"), text_key(text).alias("tie"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, tie long, width int, ids binary")


def _ids_of(column: pa.Array, width: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return _flat(column, np.uint16 if len(width) and width[0].as_py() == 2 else np.uint32)


def count_ids(tokens: DataFrame) -> dict[int, int]:
    """How often each id occurs in the whole corpus: at most one row per vocabulary entry."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(_ids_of(*batch.columns)[0], minlength=len(total))
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = tokens.select("ids", "width").mapInArrow(count, "id long, n long")
    return {row.id: int(row.n) for row in counts.groupBy("id").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n")).collect()}


def write_token_files(
    docs: DataFrame, folder: str, end_id: int = 1, key: str = "doc_id", text: str = "text", path: str | None = None
) -> None:
    """Tokenise every whole text and write the corpus to ``folder`` in ascending order of ``key``.

    The corpus is tokenised once into the shared checkpoint folder, counted there, sorted by
    range and coded in the task that holds each range.
    """
    spark = docs.sparkSession
    work = run_folder(spark, "token-ids")
    found = tokenize(docs, end_id, key, text, path)
    found.write.option("compression", "zstd").parquet(work)
    tokens = spark.read.schema(found.schema).parquet(work)
    table = coder.FrequencyTable.of_counts(count_ids(tokens))
    used = np.flatnonzero(table.frequency).tolist()
    shares = [(table.bits, i, int(table.frequency[i])) for i in used]
    spark.createDataFrame(shares, "bits int, id int, share long").coalesce(1).write.parquet(f"{folder}/frequencies")
    kept = spark.sparkContext.broadcast((table.bits, table.frequency))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, shared = 0, coder.FrequencyTable(*kept.value)
        for batch in batches:
            part, keys, width, column = batch.columns
            ids, sizes = _ids_of(column, width)
            block_sizes, n_blocks = coder.block_sizes(sizes)
            states, n_words, words = coder.encode_blocks(shared, ids, block_sizes)
            last_block = np.cumsum(n_blocks)
            words_before = np.cumsum(n_words) - n_words
            words_by_doc = np.diff(np.concatenate([[0], np.cumsum(n_words)])[last_block], prepend=0)
            doc_start = np.repeat(np.cumsum(words_by_doc) - words_by_doc, n_blocks)
            ends = np.cumsum(sizes)
            wide = ids.astype("<u4")
            sums = [zlib.crc32(wide[end - size : end]) for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    part,
                    pa.array(before + ends - sizes),
                    keys,
                    pa.array(sizes.astype(np.int64)),
                    _binary(states.ravel(), last_block * coder.LANES),
                    _binary((words_before - doc_start).astype("<u4"), last_block),
                    _binary(coder.word_bytes(words), np.cumsum(words_by_doc) * coder.WORD_BYTES),
                    pa.array(sums, pa.int64()),
                ],
                ["part", "first", "key", "n_ids", "states", "checkpoints", "words", "checksum"],
            )
            before += int(sizes.sum())

    ordered = tokens.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie")
    parted = ordered.select(F.spark_partition_id().alias("part"), "key", "width", "ids")
    schema = _IDS.format(key=tokens.schema["key"].dataType.simpleString())
    parted.mapInArrow(code, schema).write.parquet(f"{folder}/ids")
    # One row per part: as many as the write had tasks.
    totals = sorted(spark.read.parquet(f"{folder}/ids").groupBy("part").agg(F.sum("n_ids")).collect())
    starts = [0, *accumulate(total for _, total in totals)]
    parts = [(part, start) for (part, _), start in zip(totals, starts, strict=False)]
    spark.createDataFrame(parts, "part int, ids_before long").coalesce(1).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``key``, ``start`` (ids of all documents before it), ``n_ids`` and ``ids`` of every document.

    ``ids`` holds 32-bit little-endian integers, ready for ``numpy.frombuffer``. A document
    whose ids do not match their checksum fails the read.
    """
    shares = spark.read.parquet(f"{folder}/frequencies").orderBy("id").collect()
    table = coder.FrequencyTable.of_shares(shares[0].bits, [s.id for s in shares], [s.share for s in shares])
    kept = spark.sparkContext.broadcast((table.bits, table.frequency))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = coder.FrequencyTable(*kept.value)
        slots = shared.by_slot()
        names = ["n_ids", "states", "checkpoints", "words", "checksum"]
        for batch in batches:
            n_ids, states, checkpoints, words, checksums = _columns(batch, names)
            sizes = n_ids.to_numpy()
            block_sizes, n_blocks = coder.block_sizes(sizes)
            raw, n_bytes = _flat(words, np.uint8)
            words_by_doc = n_bytes // coder.WORD_BYTES
            first = _flat(checkpoints, "<u4")[0] + np.repeat(np.cumsum(words_by_doc) - words_by_doc, n_blocks)
            state = _flat(states, np.uint64)[0].reshape(-1, coder.LANES)
            ids = coder.decode_blocks(shared, slots, state, block_sizes, first, coder.read_words(raw)).astype("<u4")
            ends = np.cumsum(sizes)
            for end, size, checksum in zip(ends.tolist(), sizes.tolist(), checksums.to_pylist(), strict=True):
                if zlib.crc32(ids[end - size : end]) != checksum:
                    raise ValueError(f"damaged token file: a document of {size} ids does not match its checksum")
            yield pa.RecordBatch.from_arrays(
                [*_columns(batch, ["key", "start"]), n_ids, _binary(ids, ends)], ["key", "start", "n_ids", "ids"]
            )

    parts = F.broadcast(spark.read.parquet(f"{folder}/parts"))
    rows = bound_batches(spark.read.parquet(f"{folder}/ids")).join(parts, "part")
    rows = rows.withColumn("start", F.col("first") + F.col("ids_before")).drop("part", "first", "ids_before")
    return rows.mapInArrow(decode, f"key {rows.schema['key'].dataType.simpleString()}, start long, n_ids long, ids binary")
