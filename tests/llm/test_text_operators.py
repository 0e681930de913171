"""The text operators against plain versions, on small rows built here, odd ones included.

All texts, addresses and chat turns in this file are made up for the tests.
"""

import hashlib
import itertools
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelake.llm import (
    bpe,
    chat,
    decontamination,
    html_text,
    pii,
    quality,
    queries,
    sharding,
    simhash,
    token_counts,
    toxicity,
    vocabulary,
)

ODD_TEXTS = [None, "", " ", "\n\n", "a", "word " * 3000, "é漢😀  x", "x" * 50_000, "same text here", "same text here"]
# Extra columns bear the names that operators add.
DOCS = "doc_id long, text string, n_words string, fingerprint string, token_ids string, shard string, score string"


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "n", "f", "t", "s", "c") for i, t in zip(ids, texts, strict=True)], DOCS)


def words_text(rng, count):
    return " ".join(rng.choice(["ash", "birch", "cedar", "elm", "fir", "oak", "pine", "yew"]) for _ in range(count))


def test_repeated_words_match_a_plain_count():
    rng = random.Random(1)
    for size in [0, 5, 8, 9, 40, 200]:
        for _ in range(30):
            words = [rng.choice([b"a", b"b", b"c"]) for _ in range(size)]
            windows = [tuple(words[i : i + 8]) for i in range(max(0, size - 7))]
            inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
            assert quality.repeated_words(words) == len(inside)


def test_ledger_policies_and_ablation(spark):
    good = " ".join(f"word{i}" for i in range(30))
    docs = documents(spark, [*ODD_TEXTS, good, good.replace(" ", "# ")])
    rows = quality.ledger(docs)
    assert "text" not in rows.columns and rows.count() == len(ODD_TEXTS) + 2
    kept = {r["doc_id"] for r in rows.where(quality.passes("v1")).collect()}
    assert kept == {10}
    assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == kept
    assert quality.keep_good(docs).columns == docs.columns
    found = {r["rule"]: r for r in quality.ablation(rows, "v1").collect()}
    assert found["symbol_heavy"]["rejected_alone"] == 1
    assert found["too_few_words"]["failed"] == sum(len((t or "").split()) < 20 for t in ODD_TEXTS)
    assert quality.ledger(docs.limit(0)).count() == 0


def brute_groups(values, max_bits):
    groups = list(range(len(values)))
    for a, b in itertools.combinations(range(len(values)), 2):
        if (values[a] ^ values[b]).bit_count() <= max_bits:
            old, new = sorted((groups[a], groups[b]))[::-1]
            groups = [new if g == old else g for g in groups]
    return groups


def test_fingerprint_links_connect_what_brute_force_connects(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 40)
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(150)] + [0, 2**64 - 1, 1 << 63]
    for value in values[:60]:  # chains of close fingerprints
        for _ in range(4):
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.append(value)
    values = sorted(set(values))
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    labels = {r["node"]: r["label"] for r in simhash.component_labels(simhash.fingerprint_links(frame)).collect()}
    expected = brute_groups(values, 3)
    found = [labels.get(v, v) for v in signed]
    for a, b in itertools.combinations(range(len(values)), 2):
        assert (found[a] == found[b]) == (expected[a] == expected[b])


def test_near_duplicates_keep_one_document_of_each_group(spark):
    rng = random.Random(3)
    text = words_text(rng, 400)
    texts = [*ODD_TEXTS, text, text + " elm", text, words_text(rng, 400)]
    docs = documents(spark, texts, [None, *range(1, len(texts))]).union(documents(spark, [text], [10]))
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    apart = (simhash.fingerprint(text) ^ simhash.fingerprint(text + " elm")).bit_count()
    assert found[10] == found[12] == 10 and found[13] == 13
    assert found[11] == (10 if apart <= simhash.MAX_BITS else 11)
    assert found[None] == found[1] == 1 and found[9] == found[8] == 8
    kept = sorted(r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect())
    assert kept == sorted(set(found.values()))
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_contamination_matches_a_plain_search(spark):
    rng = random.Random(4)
    items = [words_text(rng, n) for n in (0, 1, 3, 9, 10, 11, 40)] + [None]
    docs = [*ODD_TEXTS, *(words_text(rng, n) for n in (5, 30, 200)), f"x {items[6]} y", items[4].upper() + "!", items[3]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.contamination(documents(spark, docs), benchmark).collect()}
    pattern = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")
    for doc_id, text in enumerate(docs):
        words = pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hit, hit_items = set(), set()
        for item_id, item in enumerate(items):
            own = pattern.findall(item or "")
            span = min(10, len(own))
            windows = {tuple(own[i : i + span]) for i in range(len(own) - span + 1)} if span else set()
            for at in range(len(words) - span + 1):
                if tuple(words[at : at + span]) in windows:
                    hit.update(range(at, at + span))
                    hit_items.add(item_id)
        row = got[doc_id]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(words), len(hit), sorted(hit_items))
    clean = decontamination.drop_contaminated(documents(spark, docs), benchmark.where("item_id = 6"))
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(docs))) - {13}
    assert decontamination.drop_contaminated(documents(spark, docs), benchmark.limit(0)).count() == len(docs)


def test_every_assistant_turn_is_read_back_once(spark):
    texts = ["</turn>", "###", "####### a", "\\", "\\### x: </turn>\n", "a:b", None, "", "<\\/turn>", "\\\\", "ü\n"]
    rows = [(1, i, ("user", "assistant", "a:b\\", None)[i % 4], t) for i, t in enumerate(texts)]
    rows += [(None, None, "assistant", "lone"), (2, 0, "user", "no reply"), (2, 0, "user", "no reply")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    segments = chat.format_turns(turns)
    back = [r for r in chat.read_turns(segments).orderBy("conv_id", "context_turns").collect() if r["conv_id"] == 1]
    assert [(r["role"], r["text"]) for r in back] == [(role or "", text or "") for _, _, role, text in rows[:11]]
    assert [r["reply"] for r in back if r["reply"] is not None] == [t or "" for _, _, r, t in rows[:11] if r == "assistant"]
    full = {(r["conv_id"], r["example"]): r for r in chat.example_texts(segments).collect()}
    assert len(full) == 4
    second = full[1, 1]
    assert second["text"].startswith(full[1, 0]["text"])
    assert second["text"][second["loss_start"] : second["loss_end"]] == "a:b"


def test_formatted_characters_count_every_example_with_its_context(spark):
    # Made-up chat turns.
    roles = ["user", "assistant", "user", "assistant", "user"]
    rows = [(1, i, role, f"text {i}") for i, role in enumerate(roles)] + [(2, 0, "user", "hi"), (None, 0, "assistant", "é")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in queries.chat_round_trip(turns).collect()}
    formatted = [f"### {role}: text {i}</turn>\n" for i, role in enumerate(roles)]
    assert found[1]["formatted_chars"] == len("".join(formatted[:2])) + len("".join(formatted[:4]))
    assert found[1]["loss_sha256"] == hashlib.sha256(b"text 1text 3").hexdigest()
    assert (found[1]["n_turns"], found[1]["loss_chars"]) == (5, 12)
    assert (found[2]["n_turns"], found[2]["loss_chars"], found[2]["formatted_chars"]) == (1, 0, 0)
    assert (found[None]["n_turns"], found[None]["loss_chars"]) == (1, 1)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary.DEFAULT_FILE))


def test_encoding_equals_the_reference_tokenizer(spark, tokenizer):
    rng = random.Random(5)
    parts = ["a", "the", " tion", "'s", "é", "漢", "😀", " ", "\n", " ", "12", "<|endoftext|>", "----", "ab" * 40]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    rows = bpe.decode_documents(bpe.encode_documents(documents(spark, texts))).collect()
    for row in rows:
        expected = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == expected
        assert row["decoded"] == (row["text"] or "")


def test_token_counts_equal_a_plain_search(spark):
    counter = token_counts.UnigramCounter(vocabulary.Vocabulary.parse(vocabulary.read_vocabulary()))

    def plain(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            starts = (s for s in range(end) if word[s:end] in counter.scores)
            best.append(max((best[s][0] + counter.scores[word[s:end]], best[s][1] - 1) for s in starts))
        return -best[-1][1]

    texts = [t if t is None else t[:400] for t in ODD_TEXTS] + ["unbelievable unbelief undone <|endoftext|>"]
    rows = token_counts.count_tokens(documents(spark, texts)).orderBy("doc_id").collect()
    expected = [sum(plain(w.encode()) for w in vocabulary.WORDS.findall(t or "")) for t in texts]
    assert [r["n_tokens"] for r in rows] == expected


@pytest.mark.parametrize("size", [0, 1, 2, 7, 50, 1003])
def test_shards_are_level_complete_and_reproducible(spark, size):
    rows = spark.range(size).withColumn("shard", F.lit("old"))
    placed = [tuple(r) for r in sharding.assign_shards(rows, ["id"], 5, seed=1).collect()]
    assert sorted(slot * 5 + shard for _, shard, slot in placed) == list(range(size))
    again = sharding.assign_shards(rows.repartition(3), ["id"], 5, seed=1)
    assert sorted(placed) == sorted(tuple(r) for r in again.collect())


def test_repeated_and_null_keys_get_places_of_their_own(spark):
    rows = spark.createDataFrame([(None,), (None,), (3,), (3,), (3,)], "id long")
    placed = sharding.assign_shards(rows, ["id"], 2).collect()
    assert len({(r["shard"], r["slot"]) for r in placed}) == 5


def test_toxic_words_are_learnt_and_found(spark):
    rng = random.Random(6)
    texts = [words_text(rng, 40) + (" grumbleword zonkerly" if i % 5 == 0 else "") for i in range(300)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 300, 2)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(docs, labels).collect()}
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(300))
    assert scores[300] == scores[301] < 0.3
    none = toxicity.score_documents(docs, labels.limit(0)).agg(F.max("score")).first()[0]
    assert none < 0.01


def test_copies_of_a_toxic_text_do_not_hide_rarer_toxic_words(spark):
    # Made-up words stand for a long toxic text with many copies, and for insults of any length.
    rng = random.Random(8)
    long_text = " ".join(f"{a}{b}{c}{a}ordinary" for a, b, c in itertools.product("abcdef", repeat=3))
    rare = [words_text(rng, 40) + (" zonkerly" if i % 2 else " qx") for i in range(40)]
    clean = [words_text(rng, 40) for _ in range(200)]
    texts = [*[long_text] * 100, *rare, *clean]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 140)) for i in range(len(texts))], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(docs, labels).collect()}
    assert all((scores[i] >= 0.3) == (i < 140) for i in range(len(texts)) if i >= 100)


def test_article_text_is_kept_whole(spark):
    page = (
        "<title>T</title><nav><a href=/>Home</a></nav><div class='ad'>Cheap shoes for all of you.</div>"
        "<article><h1>A &amp; B</h1><p><b>One\n  two.<br><p>Yes.</p><script>var x='</p>'</script><p>Last words.</article>"
        "<footer>&copy; us</footer>"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<nav><a>x</a>")], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_pages(pages).collect()}
    assert found == {1: "A & B\n\nOne two.\n\nYes.\n\nLast words.", 2: "", 3: "", 4: ""}


def test_marked_wrappers_do_not_hide_the_article(spark):
    text = "<p>Long ago the people of the hill carried water from the well to every house in the town.</p>"
    wrapped = [
        f"<body class='has-sidebar'><article>{text}</article>",
        f"<div class='no-sidebar'><article>{text}</article></div>",
        f"<article class='comments-open'>{text}</article>",
        f"<form><nav><a href=/>Home</a></nav><article>{text}</article></form>",
        f"<div class='sidebar'><main>{text}</main></div>",
    ]
    tree = html_text.train(spark)
    assert [html_text.main_text(page, tree) for page in wrapped] == [text[3:-4]] * len(wrapped)


def test_tree_fits_its_labelled_pages(spark):
    tree = html_text.train(spark)
    for page in html_text.LABELLED:
        assert html_text.main_text(page.html, tree) == "\n\n".join(page.main)


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match[0] if c.isdigit()]
            doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            valid = {
                "email": True,
                "ip": all(int(p) < 256 for p in match[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if valid:
                found.append((match.start(), order, match.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_personal_data_matches_plain_patterns_and_is_masked(spark):
    rng = random.Random(7)
    parts = ["a@b.c", "_d@e.f", "1.2.3.4", ".5", "300.", "4111 1111 1111 1111", "+1 (555) 010-9999", "+", "@", " ", "é", "0", "-"]
    texts = [*ODD_TEXTS, *("".join(rng.choices(parts, k=rng.randrange(1, 9))) for _ in range(400))]
    docs = documents(spark, texts)
    for row in pii.find_personal_data(docs).collect():
        assert [tuple(s) for s in row["certain_spans"]] == plain_spans(row["text"] or "")
        assert {tuple(s) for s in row["certain_spans"]} <= {tuple(s) for s in row["personal_spans"]}
    secret = hashlib.sha1(b"made up").hexdigest()
    sample = documents(spark, [f'Mail a@b.example now, token = "{secret}" é.', None, "order 12 of 30"])
    assert [r["text"] for r in pii.redact(sample).orderBy("doc_id").collect()] == [
        'Mail [EMAIL] now, token = "[SECRET]" é.',
        None,
        "order 12 of 30",
    ]


def test_addresses_with_zero_parts_are_found(spark):
    # Made-up texts.
    texts = ["at 10.0.0.1 now", "127.0.0.1", "00.000.0.255", "0.0.0.0", "0256.0.0.1", "192.168.000.01"]
    docs = documents(spark, texts)
    for row in pii.find_personal_data(docs).collect():
        assert [tuple(s) for s in row["certain_spans"]] == plain_spans(row["text"])
    assert pii.redact(docs.where("doc_id = 0")).first()["text"] == "at [IP] now"


def test_numbers_written_in_short_groups_are_found(spark):
    # Made-up numbers; the card is a well-known test number.
    card = "4111111111111111"
    texts = ["call +33 6 12 34 56 78", "+4 9 1 5 1 2 3 4 5 6", " ".join(card), "-".join(card)]
    for row in pii.find_personal_data(documents(spark, texts)).collect():
        assert [tuple(s) for s in row["certain_spans"]] == plain_spans(row["text"]) != []


def test_broken_pages_are_read_quickly_and_whole(spark):
    tree = html_text.train(spark)
    line = html_text.LONG
    page = f"<article><h1>Locks</h1><p>{line}.</p>%s<p>{line} end.</p></article>"
    whole = f"Locks\n\n{line}.\n\n{line} end."
    for odd in ("<![foo]>", "<![if !IE]><![endif]>", "<![%x>", "<![ foo[>", "<!-- x -->"):
        assert html_text.main_text(page % odd, tree) == whole
    for name in ("reader-comments", "user-comments", "commentlist", "gdpr-notice", "alert alert-info"):
        assert html_text.main_text(page % f'<div class="{name}"><p>{line}?</p></div>', tree) == whole
    linked = html_text.main_text(page % "<p><a href=/t>All locks of the valley</a></p>", tree)
    assert linked == f"Locks\n\n{line}.\n\nAll locks of the valley\n\n{line} end."
    begun = time.process_time()
    for part in ("<a ", '<a x="', "<!--x>", "<![CDATA[>", "<nav>x", "</a ", "&#"):
        html_text.main_text(part * (1_000_000 // len(part)), tree)
    assert time.process_time() - begun < 60
