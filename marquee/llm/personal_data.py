"""Personal data in texts: e-mail and IP addresses, payment card and phone numbers.

Plain patterns find the base spans, which always count. Whatever else looks like
personal data is a candidate: a number inside a longer run of digits that the
plain pattern took as a whole and had to drop, and other ways of writing.

No labelled texts are needed. Labelers vote on every span: patterns for its usual
form and for what touches it, gazetteers (domain endings, address ranges, card
issuers, calling codes), and the words before it. Expectation-maximisation
estimates from all votes of the corpus how far each labeler can be trusted and
how likely each span is personal data. A logistic classifier of votes and form
learns from these estimates and decides about the candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# A quantifier that ends in + never gives back, so long texts need no deep recursion. Each run is tried from its start only.
_LOCAL = r"[A-Za-z0-9._%+-]"
PLAIN = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Numbers inside a run that the plain pattern took as a whole.
INSIDE = {
    "card": r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([\x20-])[0-9]{6}\2[0-9]{5})(?![0-9])",
    "phone": r"\+[0-9](?:[\x20().-]*+[0-9]){8,14}?(?![0-9.-])",
}
#: Other ways of writing: addresses with words for their signs, the longer kind of IP address, numbers without a calling code.
OTHER = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]++(?: ?[(\[](?:dot|DOT)[)\]] ?[A-Za-z0-9-]++|\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "phone": r"(?<![0-9+][\x20.-]?)(?<!\+[0-9]{1,3}[\x20.-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![\x20.-]?[0-9])",
}
#: What every useful match of a pattern holds. Most texts lack it, and looking for it is cheap.
SIGNS = {
    PLAIN["email"]: "@", PLAIN["ip"]: r"[0-9]\.[0-9]++\.[0-9]", PLAIN["card"]: r"[0-9](?:[\x20-]?[0-9]){11}", PLAIN["phone"]: r"\+[0-9]",
    OTHER["email"]: r"[(\[](?:at|AT)[)\]]", OTHER["ip"]: r":[0-9A-Fa-f]{1,4}:", OTHER["phone"]: r"[0-9]{3}[.-][0-9]{4}",
}

#: The usual form of each kind.
FORM = {
    "email": r"^[A-Za-z0-9][A-Za-z0-9._%+-]*(?:@| ?[(\[](?:at|AT)[)\]] ?)[A-Za-z0-9].*[A-Za-z]{2,}$",
    "ip": r"^(?:(?:0|[1-9][0-9]*)\.){3}(?:0|[1-9][0-9]*)$|:",
    "card": r"^(?:[0-9]{13,16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5})$",
    "phone": r"^(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{1,5}\)[ .-]?)?[0-9]+(?:[ .-][0-9]+)*$",
}
#: Common domain endings, IP addresses outside reserved ranges, card issuers' first digits, calling codes.
LISTED = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|info|biz|io|me|eu|uk|us|ca|au|de|fr|es|it|nl|be|ch|at|pl|pt|se|no|dk|fi|ie|in|jp|cn|br|mx|ar|ru)$",
    "ip": r"^(?!0*(?:0|127|22[4-9]|23[0-9]|24[0-9]|25[0-5])\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[4-9]|6)",
    "phone": r"^\(|^[0-9]|^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|2[1-6]|29|3[578]|42|5[09]|6[7-9]|8[0578]|9[679])",
}
#: Words that come before personal data, in the four languages of the corpus, and words that come before other numbers.
HINTS = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write to|courriel|correo|kontakt)\b",
    "ip": r"(?i)\b(?:ip|address|host|client|login|adresse|direcci[oó]n|from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|credit|debit|carte|karte|tarjeta|kreditkarte)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|fax|t[eé]l[eé]phone|telefon|tel[eé]fono|m[oó]vil|handy)\b",
}
AGAINST = r"(?i)\b(?:version|release|build|isbn|issn|order|invoice|serial|sku|ticket|part|chapter|section|id|no|nr)\b[^\p{L}]*$"
LABELERS = 4

_SPAN = "struct<start:int,end:int,text:string,before:string,after:string>"
#: How many characters before a span count as its context, and how many running totals are kept in one list.
CONTEXT, TOTALS = 40, 1024


def find_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``, an array of ``start``, ``kind_no``, ``end`` int, ``kind``, ``text`` string and ``base`` boolean, in this order.

    Offsets count code points of the whole text and exclude the end. Spans of one
    kind never overlap. A null or empty text has no spans. Repeated rows are
    judged alike and count each time.
    """
    kept = [c for c in docs.columns if c.lower() != "spans"]
    weights = train_classifier(_candidates(docs.select("text")))
    accepted = lambda s: s["base"] | (_score(weights, s["features"]) > 0)
    plain = lambda s: F.struct(s["start"], s["kind_no"], s["end"], s["kind"], s["text"], s["base"])
    found = _candidates(docs.select(*kept))
    return found.select(*kept, F.transform(F.filter("_spans", accepted), plain).alias("spans"))


def _candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_spans``: all base spans and candidates with the features the classifier knows them by."""
    text = F.coalesce(F.col("text"), F.lit(""))
    runs = {f"_{k}": _find(text, p) for k, p in PLAIN.items()} | {f"_other_{k}": _find(text, p) for k, p in OTHER.items()}
    docs = docs.select("*", *(c.alias(name) for name, c in runs.items()))
    spans = []
    for kind in KINDS:
        valid = _valid(kind)
        spans.append(F.transform(F.filter(f"_{kind}", valid), _described(kind, True)))
        if kind in INSIDE:
            inner = F.flatten(F.transform(F.filter(f"_{kind}", _valid(kind, False)), _look_inside(kind)))
            spans.append(F.transform(F.filter(inner, valid), _described(kind, False)))
        if kind in OTHER:
            spans.append(F.transform(f"_other_{kind}", _described(kind, False)))
    return docs.withColumn("_spans", F.array_sort(F.concat(*spans))).drop(*runs)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _find(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap, as an array of spans with what is around them."""

    def place(found: Column) -> Column:
        sizes = F.zip_with(found["gaps"], found["hits"], lambda gap, hit: F.length(gap) + F.coalesce(F.length(hit), F.lit(0)))
        return _with(_running_totals(sizes), lambda ends: F.transform(found["hits"], lambda hit, i: F.struct(
            (F.get(ends, i) - F.length(hit)).cast("int").alias("start"),
            F.get(ends, i).cast("int").alias("end"),
            hit.alias("text"),
            F.right(F.get(found["gaps"], i), F.lit(CONTEXT)).alias("before"),
            F.left(F.get(found["gaps"], i + 1), F.lit(1)).alias("after"),
        )))

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = F.when(F.regexp_like(text, F.lit(SIGNS.get(pattern, pattern))), _with(F.struct(hits.alias("hits"), F.split(text, pattern, -1).alias("gaps")), place))
    return F.coalesce(found, F.array().cast(f"array<{_SPAN}>"))


def _running_totals(sizes: Column) -> Column:
    """The sum up to each entry. Totals are added up in short lists first, as a list is copied whenever it grows."""
    none = F.array().cast("array<bigint>")
    last = lambda x: F.coalesce(F.get(x, F.size(x) - 1), F.lit(0).cast("bigint"))
    grow = lambda size: lambda done, x: F.array_append(done, last(done) + size(x))
    starts = F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(TOTALS))
    lists = F.transform(starts, lambda at: F.aggregate(F.slice(sizes, at, F.lit(TOTALS)), none, grow(lambda x: x.cast("bigint"))))
    return _with(lists, lambda lists: _with(F.aggregate(lists, none, grow(last)), lambda sums: F.flatten(
        F.transform(lists, lambda part, i: F.transform(part, lambda x: x + F.get(sums, i) - last(part)))
    )))


def _look_inside(kind: str) -> Callable[[Column], Column]:
    """Spans inside a longer run, placed in the text."""

    def look(run: Column) -> Column:
        return F.transform(_find(run["text"], INSIDE[kind]), lambda s: F.struct(
            (s["start"] + run["start"]).alias("start"),
            (s["end"] + run["start"]).alias("end"),
            s["text"],
            F.when(s["start"] == 0, run["before"]).otherwise(s["before"]).alias("before"),
            F.when(s["after"] == "", run["after"]).otherwise(s["after"]).alias("after"),
        ))

    return look


def _valid(kind: str, wanted: bool = True) -> Callable[[Column], Column]:
    """Whether it is as ``wanted`` that a span has the digits that its kind asks for."""

    def has_digits(s: Column) -> Column:
        digits = F.regexp_replace(s["text"], "[^0-9]", "")
        if kind == "ip":
            return s["text"].rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$")
        if kind == "phone":
            return F.length(digits).between(9, 15)
        if kind == "card":
            return _with(digits, lambda d: F.when(F.length(d).between(12, 19), _luhn(d)).otherwise(False))
        return F.lit(True)

    return lambda s: has_digits(s) == wanted


def _luhn(digits: Column) -> Column:
    """Whether the digits' weighted sum, the check digit included, ends in 0."""

    def add(total: Column, i: Column) -> Column:
        value = F.substr(digits, -i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + value - F.when(value > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _described(kind: str, base: bool) -> Callable[[Column], Column]:
    """A span with its kind and features: a number for each labeler's vote, and one for each trait of its form."""
    number = KINDS.index(kind)

    def describe(s: Column) -> Column:
        vote = lambda good, bad: F.when(bad, 0).when(good, 2).otherwise(1)
        votes = [
            vote(s["text"].rlike(FORM[kind]), ~s["text"].rlike(FORM[kind])),
            vote(s["after"].rlike(r"^[\s.,;:!?)\]]?$") & s["before"].rlike(r"(?:^|[\s(\[:])$"), s["after"].rlike(r"^[\p{L}\p{N}]") | s["before"].rlike(r"[\p{L}\p{N}]$")),
            vote(s["text"].rlike(LISTED[kind]), ~s["text"].rlike(LISTED[kind])),
            vote(s["before"].rlike(HINTS[kind]), s["before"].rlike(AGAINST)),
        ]
        features = [F.lit(3 * (LABELERS * number + i)) + v for i, v in enumerate(votes)]
        first = 3 * LABELERS * len(KINDS)
        features.append(first + 2 * number + s["text"].rlike(r"[ ().:-]").cast("int"))
        return F.struct(
            s["start"], F.lit(number).alias("kind_no"), s["end"], F.lit(kind).alias("kind"), s["text"], F.lit(base).alias("base"),
            F.array(*features).alias("features"),
        )

    return describe


N_FEATURES = (3 * LABELERS + 2) * len(KINDS)


def train_classifier(found: DataFrame) -> list[float]:
    """A weight for each feature, from how often each combination of features occurs in ``_spans``."""
    spans = found.select(F.explode_outer("_spans").alias("s")).where("s is not null")
    rows = spans.groupBy("s.features").count().collect()  # bounded by the labelers' votes
    rows = sorted((tuple(r["features"]), r["count"]) for r in rows)
    return fit_classifier(rows, estimate_truth(rows))


def estimate_truth(rows: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> list[float]:
    """How likely each combination is personal data, by expectation-maximisation over the labelers' votes.

    Each labeler starts out as right in four of five votes, as if seen on ten
    spans of each sort; what the corpus shows soon outweighs that.
    """
    sure = {2: (0.1, 0.6), 1: (0.3, 0.3), 0: (0.6, 0.1)}  # a vote's chance if the span is none, and if it is one
    start = {f: tuple(10 * p for p in sure[f % 3]) for f in range(3 * LABELERS * len(KINDS))}
    chance = {f: sure[f % 3] for f in start}
    share = dict.fromkeys(range(len(KINDS)), 0.5)
    truth: list[float] = []
    for _ in range(rounds):
        truth = []
        for features, _ in rows:
            votes = features[:LABELERS]
            p = share[votes[0] // (3 * LABELERS)]
            odds = math.log(p / (1 - p)) + sum(math.log(chance[f][1] / chance[f][0]) for f in votes)
            truth.append(_logistic(odds))
        seen = {f: list(n) for f, n in start.items()}
        held = {k: [5.0, 5.0] for k in share}
        for (features, n), p in zip(rows, truth, strict=True):
            votes = features[:LABELERS]
            for cell in (held[votes[0] // (3 * LABELERS)], *(seen[f] for f in votes)):
                cell[0] += n * (1 - p)
                cell[1] += n * p
        share = {k: n[1] / sum(n) for k, n in held.items()}
        for f in range(0, len(seen), 3):
            sums = [sum(seen[f + v][y] for v in range(3)) for y in (0, 1)]
            chance |= {f + v: tuple(seen[f + v][y] / sums[y] for y in (0, 1)) for v in range(3)}
    return truth


def fit_classifier(rows: list[tuple[tuple[int, ...], int]], truth: list[float], steps: int = 500) -> list[float]:
    """Logistic regression on the estimates, by gradient steps with a small ridge."""
    weights = [0.0] * N_FEATURES
    total = sum(n for _, n in rows) or 1
    held = [sum(n for features, n in rows if f in features) / total for f in range(N_FEATURES)]
    for _ in range(steps):
        slope = [0.0] * N_FEATURES
        for (features, n), p in zip(rows, truth, strict=True):
            error = n / total * (p - _logistic(sum(weights[f] for f in features)))
            for f in features:
                slope[f] += error
        weights = [w + (g - 1e-6 * w) / (h + 1e-6) for w, g, h in zip(weights, slope, held, strict=True)]
    return weights


def _logistic(x: float) -> float:
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, x))))


def _score(weights: list[float], features: Column) -> Column:
    values = F.array(*map(F.lit, weights))
    return F.aggregate(features, F.lit(0.0), lambda total, f: total + F.get(values, f))
