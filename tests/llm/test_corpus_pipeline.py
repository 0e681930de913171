"""The corpus stages on small tables with planted cases. All texts here are made up."""

import hashlib
import random

import pytest

import corpus_pipeline
from tradelake.llm import bpe

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
CLASHING = "copies string, certain_spans string, personal_spans string, n_words string, span string, label string"
GOOD = (0, 6, 9, 10)


def passage(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents of every kind that a stage removes or changes, and one benchmark item."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = passage("item", 30)
    texts = [
        passage(0),
        passage(0),  # an exact copy
        None,
        "",
        "too short",
        "again and again " * 40,
        passage(6) + " write to jo@mail.example soon",
        passage(7) + " " + item + " " + passage(70),  # holds the benchmark item
        passage(6) + " write to jo@mail.example soon",
        passage(9, 20_000),
        passage(10),
    ]
    rows = [(i, t, None if i == 10 else "en", None if i == 0 else "web", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[10]], DOCUMENTS)
    docs.write.parquet(f"{folder}/documents.parquet")
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs


def test_stages_remove_what_they_name_and_keep_the_rest(spark, tables):
    folder, docs = tables
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(rows) == list(GOOD)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    texts[6] = texts[6].replace("jo@mail.example", "[EMAIL]")
    ids = spark.createDataFrame([(i, rows[i]["token_ids"]) for i in GOOD], "doc_id long, token_ids array<int>")
    assert {r["doc_id"]: r["decoded"] for r in bpe.decode_documents(ids).collect()} == {i: texts[i] for i in GOOD}
    assert all(r["n_tokens"] == len(r["token_ids"]) for r in rows.values())
    assert all(rows[i]["decoded_sha256"] == hashlib.sha256(texts[i].encode()).hexdigest() for i in GOOD)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_each_stage_takes_odd_rows_clashing_columns_and_empty_tables(spark, tables, name, stage):
    folder, docs = tables
    odd = docs.union(spark.createDataFrame([(None,) * 5, (None, passage(10), None, None, None)], DOCUMENTS))
    wide = odd.selectExpr("*", *(f"'kept' AS {c.split()[0]}" for c in CLASHING.split(", ")))
    found = stage(spark, wide, folder)
    assert 0 < found.count() <= odd.count()
    if name != corpus_pipeline.STAGES[-1][0]:
        assert found.columns == wide.columns
        assert {r[0] for r in found.select("copies").union(found.select("personal_spans")).collect()} == {"kept"}
    assert stage(spark, wide.limit(0), folder).count() == 0
