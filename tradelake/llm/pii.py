"""Personal data in texts: certain formats by rule, doubtful ones by boosted trees.

Four formats (e-mail and IP addresses, payment cards, international phone numbers) are taken
whenever they are valid. Generators with high recall propose further, overlapping spans:
numbers written without a country code, spelt-out addresses, account numbers, access tokens.
Gradient-boosted trees judge those by their format and the words around them, and a threshold
calibrated on held-out examples selects what is redacted.

Everything is built from column functions, in one pass without a shuffle: a document's spans
are found and judged inside its own row, however often the row is repeated. Null texts hold
no spans and stay null. Positions count code points; the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.common import stored
from tradelake.llm.trees import as_column, rules

# Formats taken whenever valid, in the order in which equal starts are listed. A run of
# characters is only tried from its beginning (or from where the last match ended), which finds
# the same matches as trying everywhere but keeps the time in proportion to the text.
EMAIL_NAME = r"[A-Za-z0-9._%+-]"
CERTAIN = {
    "email": rf"(?:\G|(?<!{EMAIL_NAME})){EMAIL_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Proposals, with the kind that a selected span gets.
PROPOSED = {
    "phone": r"(?<![0-9])(?:\+?[0-9]{1,3}[\x20.-])?(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{4}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{1,7}(?![0-9])",
    "email": rf"(?<!{EMAIL_NAME}){EMAIL_NAME}++\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(](?:dot|DOT)[\])]\x20?)[A-Za-z0-9-]++)++",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "secret": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
}

# What a text must contain to be worth searching for a kind: a part of every match, whether
# taken by rule or proposed.
NEEDS = {
    "email": r"@|[\[(]",
    "ip": r"[0-9]\.[0-9]",
    "card": r"[0-9][\x20-]?[0-9]",
    "phone": r"\+[0-9]|[0-9]{3}",
    "account": "[A-Z]{2}[0-9]{2}",
    "national_id": "-[0-9]{2}-",
    "secret": "[A-Za-z0-9_-]{20}",
}

BEFORE, AFTER = 24, 8
CONTEXT_WORDS = {
    "phone": r"(?i)(?:phone|call|tel|mobile|fax|dial|number is|reach)\b[^\n]{0,12}$",
    "card": r"(?i)(?:card|visa|credit|debit|paid with)\b[^\n]{0,12}$",
    "secret": r"(?i)(?:token|key|secret|password|passwd|bearer|auth)\b[^\n]{0,6}$",
    "person": r"(?i)(?:iban|account|ssn|security|contact|mail|write to)\b[^\n]{0,12}$",
    "thing": r"(?i)(?:order|invoice|isbn|version|serial|ref|article|commit|hash|part|page|item|id)\b[^\n]{0,8}$",
}


@dataclass(frozen=True)
class Example:
    """A made-up text for training: ``#`` stands for a digit, ``~`` for a hex digit."""

    text: str
    personal: bool


# Examples per generator and context, filled with different digits for each copy.
EXAMPLES = (
    Example("You can call (###) ###-#### after six.", True),
    Example("Phone: ###-###-#### or come by.", True),
    Example("met her, ### ### #### is the one, then", True),
    Example("and then +1 (###) 555-#### ####### was", True),
    Example("my mobile ##-####-#### rings", True),
    Example("see order ###-###-#### for parts", False),
    Example("version ##.###.#### was built", False),
    Example("item ### ### #### in stock", False),
    Example("paid with card ####-####-####-#### today", True),
    Example("my visa #### #### #### #### expires", True),
    Example("invoice #### #### #### #### is due", False),
    Example("population 19## 20## 20## 20## by year", False),
    Example("the summers of 19## 19## 20## were dry", False),
    Example("it grew from 1### 2### 3### to more", False),
    Example("the sum ################ was even", False),
    Example("and ################ of them", False),
    Example("serial ################ on the back", False),
    Example("write to jo.doe## (at) mail#.example (dot) com now", True),
    Example("contact: team##[at]host#.example.org please", True),
    Example("sam## (at) post.example.net", True),
    Example("IBAN DE## #### #### #### #### ## thanks", True),
    Example("account GB##ABCD############## at the bank", True),
    Example("part AB## #### #### #### in the list", False),
    Example("her SSN is ###-##-#### and", True),
    Example("born there, ###-##-#### on file", True),
    Example("article ###-##-#### is sold out", False),
    Example('token = "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~" here', True),
    Example("api key: ~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~ set", True),
    Example("password ~~~~~~~~~~~~~~~~~~~~~~~~ works", True),
    Example("commit ~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~ broke it", False),
    Example("hash ~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~ of the file", False),
    Example("a veryveryveryverylongwordwithoutend here", False),
    Example("----------------------------------------", False),
    Example("snake_case_names_are_quite_long_here too", False),
)
COPIES = 40
TREES, DEPTH = 12, 3
WANTED_PRECISION = 0.95


def _occurrences(matches: Column, pieces: Column, kind: str, order: int) -> Column:
    """Matches with their places, from the ``pieces`` of text between them."""
    steps = F.transform(
        matches, lambda m, i: F.struct(m.alias("match"), pieces[i].alias("before"), pieces[i + 1].alias("after"))
    )
    span = "struct<start:int,order:int,end:int,kind:string,match:string,before:string,after:string>"
    found = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans")),
        lambda s, m: F.struct(
            (s["at"] + F.length(m["before"]) + F.length(m["match"])).alias("at"),
            F.concat(
                s["spans"],
                F.array(
                    F.struct(
                        (s["at"] + F.length(m["before"])).alias("start"),
                        F.lit(order).alias("order"),
                        (s["at"] + F.length(m["before"]) + F.length(m["match"])).alias("end"),
                        F.lit(kind).alias("kind"),
                        m["match"].alias("match"),
                        F.substring(m["before"], -BEFORE, BEFORE).alias("before"),
                        F.substring(m["after"], 1, AFTER).alias("after"),
                    ).cast(span)
                ),
            ).alias("spans"),
        ),
        lambda s: s["spans"],
    )
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(f"array<{span}>"))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check-digit rule of payment cards: from the right, every second digit doubles."""
    size = F.length(digits)

    def value(i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).try_cast("int")
        twice = digit * 2
        doubled = F.when(twice > 9, twice - 9).otherwise(twice)
        return F.when((size - i) % 2 == 1, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), size), F.lit(0), lambda s, i: s + value(i))
    return F.when(size > 0, total % 10 == 0).otherwise(False)


def _valid(kind: str) -> Callable[[Column], Column]:
    """The test that a match of ``kind`` has to pass."""

    def test(span: Column) -> Column:
        match = span["match"]
        count = F.length(_digits(match))
        if kind == "ip":
            return match.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
        if kind == "card":
            return count.between(14, 19) & passes_luhn(_digits(match))
        if kind == "phone":
            return count.between(10, 15)
        return F.lit(True)

    return test


def _features(span: Column) -> Column:
    """What the trees see of a proposal: its format and the text beside it."""
    match = span["match"]
    kinds = [(span["kind"] == kind) for kind in PROPOSED]
    context = [span["before"].rlike(words) for words in CONTEXT_WORDS.values()]
    groups = F.size(F.split(match, r"[^A-Za-z0-9]+"))
    changes = F.regexp_count(match, F.lit(r"[0-9][a-zA-Z]|[a-zA-Z][0-9]"))
    checked = F.length(_digits(match)).between(13, 19) & passes_luhn(_digits(match))
    numbers = [F.length(match), F.length(_digits(match)), groups, changes, F.length(F.trim(span["after"]))]
    return F.array(*(x.cast("double") for x in [*kinds, *context, *numbers, checked]))


def _with_spans(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` plus ``__certain`` (valid spans) and ``__proposed`` (spans to judge)."""
    column = F.col(text)
    patterns = [*CERTAIN.items(), *PROPOSED.items()]
    nothing = F.array().cast("array<string>")
    # Each pattern first looks for matches, then cuts the text around them where there are any.
    matched = docs.withColumns(
        {
            f"__matches_{i}": F.when(column.rlike(NEEDS[kind]), F.regexp_extract_all(column, F.lit(p), F.lit(0)))
            .otherwise(nothing)
            for i, (kind, p) in enumerate(patterns)
        }
    )
    cut = matched.withColumns(
        {
            f"__pieces_{i}": F.when(F.size(f"__matches_{i}") > 0, F.split(column, p, -1))
            for i, (_, p) in enumerate(patterns)
        }
    )
    spans = [
        _occurrences(F.col(f"__matches_{i}"), F.col(f"__pieces_{i}"), kind, i) for i, (kind, _) in enumerate(patterns)
    ]
    certain = [F.filter(found, _valid(kind)) for found, kind in zip(spans, CERTAIN, strict=False)]
    found = cut.select(
        *docs.columns,
        F.concat(*certain).alias("__certain"),
        F.concat(*spans[len(CERTAIN) :]).alias("__proposed"),
    )
    beside = F.filter(
        "__proposed",
        lambda p: ~F.exists("__certain", lambda c: (c["start"] < p["end"]) & (p["start"] < c["end"])),
    )
    return found.withColumn("__proposed", beside)


def _examples(spark: SparkSession) -> DataFrame:
    """The training texts, each copied with its own digits."""
    rows = spark.createDataFrame([(e.text, float(e.personal)) for e in EXAMPLES], "text string, label double")
    digits = F.transform(
        F.split("text", ""),
        lambda c, i: F.when(c == "#", F.pmod(F.xxhash64("text", "copy", i), F.lit(10)).cast("string"))
        .when(c == "~", F.lower(F.hex(F.pmod(F.xxhash64("text", "copy", i), F.lit(16)))))
        .otherwise(c),
    )
    copies = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(COPIES))))
    return copies.select("label", "copy", F.concat_ws("", digits).alias("text"))


@dataclass(frozen=True)
class Judge:
    """Boosted trees and the score from which a proposal counts as personal data."""

    trees: tuple
    weights: tuple[float, ...]
    threshold: float

    def accepts(self, span: Column) -> Column:
        features = _features(span)
        scores = F.transform(
            F.array(features),
            lambda f: reduce(
                lambda a, b: a + b,
                (as_column(t, lambda i: f[i]) * w for t, w in zip(self.trees, self.weights, strict=True)),
            ),
        )
        return scores[0] >= self.threshold


def train(spark: SparkSession) -> Judge:
    """Fit the trees on three quarters of the examples; calibrate the threshold on the rest.

    The threshold is the lowest score from which at least ``WANTED_PRECISION`` of held-out
    proposals are personal. The examples are written once, as fitting reads them many times.
    """
    rows = (
        _with_spans(_examples(spark), "text")
        .select("label", "copy", F.explode("__proposed").alias("span"))
        .coalesce(1)  # about a thousand rows
        .select("label", "copy", array_to_vector(_features(F.col("span"))).alias("features"))
    )
    rows = stored(rows, "personal-data-examples").coalesce(1)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7).fit(rows.where("copy % 4 != 0"))
    judged = model.transform(rows.where("copy % 4 = 0")).select(
        vector_to_array("rawPrediction")[1].alias("score"), "label"
    )
    scores = sorted(((r["score"], r["label"]) for r in judged.collect()), reverse=True)
    return Judge(tuple(rules(t) for t in model.trees), tuple(model.treeWeights), calibrate(scores))


def calibrate(scores: list[tuple[float, float]]) -> float:
    """The lowest score from which the wanted share of labels is 1, for ``scores`` in falling order.

    Equal scores are accepted or refused together.
    """
    threshold, right = float("inf"), 0.0
    for seen, (score, label) in enumerate(scores, 1):
        right += label
        last = seen == len(scores) or scores[seen][0] < score
        if last and right / seen >= WANTED_PRECISION:
            threshold = score
    return threshold


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus two arrays of spans, sorted by start and then kind.

    ``certain_spans`` holds the valid formats, ``personal_spans`` those and the selected
    proposals. Each span has ``start``, ``end`` and ``kind``.
    """
    judge = train(docs.sparkSession)
    found = _with_spans(docs, text)
    every = F.concat("__certain", F.filter("__proposed", judge.accepts))

    def shown(spans: str | Column) -> Column:
        return F.transform(F.array_sort(spans), lambda s: F.struct(s["start"], s["end"], s["kind"]))

    return found.withColumns({"certain_spans": shown("__certain"), "personal_spans": shown(every)}).drop(
        "__certain", "__proposed"
    )


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each personal span replaced by its kind in brackets; all rows stay."""
    whole = docs.select(F.struct(*docs.columns).alias("__doc"), F.col(text).alias("__text"))
    found = find_personal_data(whole, "__text")
    built = F.aggregate(
        "personal_spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda s, p: F.when(
            p["start"] >= s["at"],
            F.struct(
                p["end"].alias("at"),
                F.concat(
                    s["out"],
                    F.substr("__text", s["at"] + 1, p["start"] - s["at"]),
                    F.lit("["),
                    F.upper(p["kind"]),
                    F.lit("]"),
                ).alias("out"),
            ),
        ).otherwise(F.struct(F.greatest(s["at"], p["end"]).alias("at"), s["out"].alias("out"))),
        lambda s: F.concat(s["out"], F.substr("__text", s["at"] + 1)),
    )
    changed = F.when(F.size("personal_spans") > 0, built).otherwise(F.col("__text"))
    columns = [changed.alias(c) if c == text else F.col("__doc")[c].alias(c) for c in docs.columns]
    return found.select(*columns)
