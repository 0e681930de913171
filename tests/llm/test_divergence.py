"""Divergence of sources against a plain computation over dense counts."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tradelake.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, uses string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(rows):
    """All pairs, and the terms each source uses more than its language, by dense counts."""
    uses, in_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        uses[lang or "", source or ""].update(words)
        in_docs[lang or ""].update(set(words))
    pairs, terms = [], []
    for lang in {lang for lang, _ in uses}:
        kept = [t for t, n in in_docs[lang].items() if n >= 3]
        counts = {s: [uses[lang, s][t] for t in kept] for other, s in uses if other == lang}
        counts[None] = [sum(c) for c in zip(*counts.values(), strict=True)]
        shares = {s: [1 + 10**9 * (n + 1) // (sum(c) + len(kept)) for n in c] for s, c in counts.items()}
        for s, p in shares.items():
            if s is not None:
                for o, q in shares.items():
                    if o not in (None, s):
                        pairs.append((lang, s, o, sum((a - b) ** 2 // b for a, b in zip(p, q, strict=True))))
                for t, n, a, b in zip(kept, counts[s], p, shares[None], strict=True):
                    if n and a > b:
                        terms.append((lang, s, t, (a - b) ** 2 // b))
    return sorted(pairs), sorted(terms)


def test_matches_dense_counts(spark, monkeypatch):
    rng = random.Random(5)
    words = ["Ash", "ash", "été", "ÉTÉ", "x1y", "oak", "elm", "fir", "a_b", "Zürich", "中文", "yew"]
    rows = [
        (i, " ".join(rng.choices(words, range(1, 13), k=rng.randrange(30))), rng.choice(["en", "e n", "", None]), rng.choice("abcd"), "t", "u")
        for i in range(120)
    ]
    rows += [(200 + i, "copied words ash", "en", "a", "t", "u") for i in range(60)]  # one source holds a third
    rows += [(300, None, "en", "silent", "t", "u"), (301, "", "de", None, "t", "u"), (302, "rare", "de", "z", "t", "u")]
    monkeypatch.setattr(divergence, "PAIRS_AT_ONCE", 20)
    usage = divergence.source_usage(spark.createDataFrame(rows, SCHEMA))
    pairs, terms = plain_divergence(rows)
    assert sorted(map(tuple, divergence.source_pairs(usage).collect())) == pairs
    found = divergence.typical_terms(usage).collect()
    assert sorted(tuple(r)[:4] for r in found) == terms
    by_source = defaultdict(list)
    for r in sorted(found, key=lambda r: r["rank"]):
        by_source[r.lang, r.source].append((-r.value, r.term.encode()))
    assert all(order == sorted(order) for order in by_source.values())


def test_each_text_is_read_once_for_any_number_of_languages(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(text):
        read.add(1)
        return text

    rows = [(i, "ash oak elm", f"language {i % 7}", "ab"[i % 2], "t", "u") for i in range(70)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("text", noted("text"))
    assert divergence.source_usage(docs).terms.count() == 21
    assert read.value == 70


def test_an_empty_table(spark):
    usage = divergence.source_usage(spark.createDataFrame([], SCHEMA))
    assert divergence.source_pairs(usage).count() == 0 and divergence.typical_terms(usage).count() == 0
