"""Jobs of ``(spark, data_dir)`` that run the text operators over whole tables.

Each job applies one operator with its production settings and returns one row per document
or page: ids, counts, and SHA-256 digests of results too large to compare by eye.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.llm import (
    bpe,
    centroids,
    chat,
    decontamination,
    divergence,
    html_text,
    pii,
    quality,
    sharding,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from tradelake.llm.common import bound_batches, same_row
from tradelake.session import run_folder
from tradelake.sources.tables import read_table


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and failed rules of every document, and whether the current policy keeps it."""
    rows = quality.ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base_failed = ~quality.passes("base")
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & quality.passes("v1")).alias("kept"),
        "failed_rules",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie inside passages of benchmark items, and which items."""
    found = decontamination.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    both = bpe.decode_documents(bpe.encode_documents(docs))
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("certain_spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in pii.CERTAIN
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed("certain_spans"), 256).alias("base_sha256"),
        listed("personal_spans").alias("spans"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str, shards: int = 40, folder: str | None = None) -> DataFrame:
    """Write all documents into shards; size, checksum and place of each as read back from them."""
    folder = folder or run_folder(spark, "shards")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sharding.write_shards(docs, None, shards, folder)
    text = F.coalesce("text", F.lit(""))
    return sharding.read_shards(spark, folder, docs.schema).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and of the replies in its written-out examples.

    ``formatted_chars`` counts the examples' texts, each with all turns before its reply.
    """
    segments = bound_batches(chat.format_turns(conversations))
    ordered = chat.read_turns(segments).repartition("conv_id").sortWithinPartitions("conv_id", "context_turns")
    turns = _digests(
        ordered.select(
            "conv_id",
            F.col("context_turns").alias("place"),
            F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("part"),
            F.lit(0).alias("chars"),
        )
    ).select("conv_id", F.col("parts").alias("n_turns"), F.col("sha256").alias("turns_sha256"))
    reply = F.substr("text", (F.col("loss_start") + 1).cast("int"), (F.col("loss_end") - F.col("loss_start")).cast("int"))
    examples = _digests(
        chat.example_texts(segments).select(
            "conv_id",
            F.col("example").alias("place"),
            chat.unescaped(reply).alias("part"),
            F.length("text").alias("chars"),
        )
    )
    return turns.join(examples, same_row(turns, examples, "conv_id"), "left").select(
        turns["conv_id"],
        "n_turns",
        "turns_sha256",
        F.coalesce("part_chars", F.lit(0)).alias("loss_chars"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("loss_sha256"),
        F.coalesce("chars", F.lit(0)).alias("formatted_chars"),
    )


def _digests(parts: DataFrame) -> DataFrame:
    """One row per conversation from ``parts(conv_id, place, part, chars)``.

    SHA-256 needs the parts in order, so a conversation's rows must follow each other in one
    task, the first with place 0; the task keeps a running hash, not the text.
    """
    kind = parts.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "parts", "sha256", "part_chars", "chars"]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if row.place == 0:
                    if current:
                        done.append(current.row())
                    current = _Digest(row.conv_id)
                current.add(row)
            yield pd.DataFrame(done, columns=names)
        if current:
            yield pd.DataFrame([current.row()], columns=names)

    return parts.mapInPandas(digest, f"conv_id {kind}, parts long, sha256 string, part_chars long, chars long")


class _Digest:
    """Running counts and hash of one conversation."""

    def __init__(self, conv_id):
        self.conv_id = None if pd.isna(conv_id) else conv_id
        self.parts = self.part_chars = self.chars = 0
        self.hash = hashlib.sha256()

    def add(self, row) -> None:
        self.parts += 1
        self.part_chars += len(row.part)
        self.chars += row.chars
        self.hash.update(row.part.encode())

    def row(self) -> tuple:
        return self.conv_id, self.parts, self.hash.hexdigest(), self.part_chars, self.chars


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.extract_pages(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and characters per token of every document under the unigram model."""
    docs = token_counts.count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    characters = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", "n_tokens", characters.alias("n_chars"))


def token_id_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in token-id files, as read back from them."""
    folder = folder or run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder)
    return token_files.read_token_files(spark, folder).select(
        F.col("key").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and distance of every embedding, with the tightness and digest of its cluster."""
    found, means = centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    digests = [(j, hashlib.sha256(",".join(map(str, mean)).encode()).hexdigest()) for j, mean in enumerate(means)]
    tightness = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()
    by_cluster = {row.cluster: int(row.d) for row in tightness}
    facts = [(j, by_cluster.get(j, 0), sum(by_cluster.values()), digest) for j, digest in digests]
    clusters = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source's word use departs from the other sources of its language, and by which terms."""
    usage = divergence.source_usage(read_table(spark, data_dir, "documents"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "other")
    pairs = divergence.source_pairs(usage).withColumn("rank", F.row_number().over(order))
    terms = divergence.typical_terms(usage)
    return pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value", "rank").unionByName(
        terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    )


TOXIC_FROM = 0.3


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A quarter of the labels, by id, is held out for evaluation."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = toxicity.score_documents(docs, labels)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.when(F.col("score") >= TOXIC_FROM, 1).otherwise(0).alias("predicted"),
    )
