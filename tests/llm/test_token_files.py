"""Token files and their coder: exact round trips, and ids equal to the tokenizers library's."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradelake.llm import bpe, library_tokens, range_coder, token_files, vocabulary

# Made-up texts whose words, marks and spaces meet in every way the encoder must respect.
ODD_TEXTS = [
    None,
    "",
    " ",
    "'",
    "it's 'start IT'S don't! 's a'b 'tis",
    "A\x1cb\x85c\xa0d \t e\r\n\nf",
    "é ́x x̸ ≠ İstanbul ΣΑΣ. ﬁne ẞ",
    "<|endoftext|>x<|startoftext|> <|endoftext| >",
    "12.5% (a.b)--c… «été» l’air",
    "word " * 30_000,
    "same text",
    "same text",
]


@pytest.fixture(scope="module")
def source():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], library_tokens.DEFAULT_FILE), encoding="utf-8") as file:
        return file.read()


def expected_ids(source, texts):
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_remembered_words_give_the_library_s_ids(source, monkeypatch):
    rng = random.Random(2)
    marks = ["a", "Bc", "é", "é", "'", "'s", "S", ".", "-", "7", " ", "\n", "́", "ß", "İ", "中", "\x1d", "<", "|>"]
    texts = ODD_TEXTS + ["".join(rng.choices(marks, k=rng.randrange(1, 40))) for _ in range(3000)]
    monkeypatch.setattr(library_tokens, "REMEMBERED_CHUNKS", 500)  # the memory is emptied on the way
    encoder = library_tokens.LibraryEncoder(source)
    assert encoder.by_word
    found = []
    for at in range(0, len(texts), 100):
        ids, sizes = encoder.encode(texts[at : at + 100])
        found += [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == expected_ids(source, texts)


def test_repeated_words_of_a_batch_are_looked_up_once(source, monkeypatch):
    looked_up = []
    places = bpe.Memory.places
    monkeypatch.setattr(bpe.Memory, "places", lambda self, strings: looked_up.extend(strings) or places(self, strings))
    texts = ["some words\nsome words " * 500, None, "words"] * 4
    ids, sizes = library_tokens.LibraryEncoder(source).encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == expected_ids(source, texts)
    assert len(looked_up) < 10


def test_other_tokenizers_encode_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        other = file.read()
    encoder = library_tokens.LibraryEncoder(other)
    assert not encoder.by_word
    ids, _ = encoder.encode(ODD_TEXTS)
    assert ids.tolist() == sum(expected_ids(other, ODD_TEXTS), [])


@pytest.mark.parametrize("different", [1, 2, 300, 60_000])
def test_coded_blocks_decode_to_the_same_ids(different):
    rng = np.random.default_rng(different)
    sizes = np.array([0, 1, 3, 4, 5, 2047, 2048, 2049, 9000, 0])
    ids = rng.zipf(1.2, int(sizes.sum())) % different
    counts = dict(zip(*(x.tolist() for x in np.unique(ids, return_counts=True)), strict=True))
    table = range_coder.FrequencyTable.of_counts(counts)
    assert int(table.frequency.sum()) == 1 << table.bits
    blocks, _ = range_coder.block_sizes(sizes)
    states, n_words, words = range_coder.encode_blocks(table, ids, blocks)
    assert (range_coder.read_words(range_coder.word_bytes(words)) == words).all()
    first = np.cumsum(n_words) - n_words
    assert (range_coder.decode_blocks(table, table.by_slot(), states, blocks, first, words) == ids).all()
    # Any block decodes without the others.
    alone = range_coder.decode_blocks(table, table.by_slot(), states[6:7], blocks[6:7], first[6:7], words)
    start = int(blocks[:6].sum())
    assert (alone == ids[start : start + blocks[6]]).all()


def test_files_hold_every_document_in_order(spark, workdir, source):
    order = list(range(len(ODD_TEXTS)))
    random.Random(3).shuffle(order)
    rows = [(i, ODD_TEXTS[i], "k", 0) for i in order]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, ids int").repartition(5)
    token_files.write_token_files(docs, f"{workdir}/corpus")
    read = token_files.read_token_files(spark, f"{workdir}/corpus").orderBy("key").collect()
    expected = [ids + [1] for ids in expected_ids(source, ODD_TEXTS)]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in read] == expected
    assert [r.start for r in read] == np.cumsum([0, *map(len, expected[:-1])]).tolist()


def test_damaged_files_fail_the_read(spark, workdir):
    token_files.write_token_files(spark.createDataFrame([(1, "some words here")], "doc_id long, text string"), workdir + "/a")
    ids = spark.read.parquet(f"{workdir}/a/ids")
    ids.withColumn("checksum", F.col("checksum") + 1).write.parquet(f"{workdir}/b/ids")
    for table in ("parts", "frequencies"):
        spark.read.parquet(f"{workdir}/a/{table}").write.parquet(f"{workdir}/b/{table}")
    assert token_files.read_token_files(spark, f"{workdir}/a").select(F.crc32("ids")).first()[0] > 0
    with pytest.raises(Exception, match="does not match its checksum"):
        token_files.read_token_files(spark, f"{workdir}/b").collect()


def test_an_empty_corpus(spark, workdir):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{workdir}/corpus")
    assert token_files.read_token_files(spark, f"{workdir}/corpus").count() == 0


def test_byte_level_ids_do_not_depend_on_the_cuts(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        other = file.read()
    rng = random.Random(4)
    marks = ["a", "Bc", " ", "  ", "\n", "\t", "'s", " 's", ".", "7", "é", "\x00", "\x1c", "\xa0", "<|endoftext|>", "中", "\r\n"]
    texts = ODD_TEXTS + ["".join(rng.choices(marks, k=rng.randrange(1, 30))) for _ in range(3000)]
    monkeypatch.setattr(bpe, "REMEMBERED_CHUNKS", 500)
    encoder = bpe.Encoder(vocabulary.Vocabulary.parse(other))
    found = []
    for at in range(0, len(texts), 100):
        ids, sizes = encoder.encode(texts[at : at + 100])
        found += [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == expected_ids(other, texts)
