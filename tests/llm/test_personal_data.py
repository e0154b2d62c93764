"""Spans of personal data against plain patterns, and what the labelers add. All data are made up for the tests."""

from __future__ import annotations

import random
import re

from marquee.llm import personal_data
from marquee.llm.personal_data import find_spans
from tests.llm.rows import documents, none

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD, OTHER_CARD = "4111111111111111", "5500 0000 0000 0004"


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    good = {
        "email": lambda m: True, "ip": lambda m: all(int(x) <= 255 for x in m.split(".")),
        "card": lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m)),
        "phone": lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15,
    }
    found = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if good[k](m[0])]
    return [(k, a, b) for a, _, b, k in sorted(found)]


def spans(spark, texts, base=None):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(find_spans(docs).collect())
    return [[(s["kind"], s["start"], s["end"]) for s in r["spans"] if base is None or s["base"] == base] for r in rows]


def test_base_spans_equal_plain_patterns(spark):
    rng = random.Random(5)
    parts = ["a.b@c.de", "x_@y.z", "@", ".", "-", " ", "+", "+1 (974) 555-3436", CARD, OTHER_CARD, "4111111111111112", "10.0.0.255", "256.1.1.1",
             "1.2.3.4.5", "007.1.2.3", "é", "😀", "12", "9", "(", ")", "%", "word", "\n", "a@b", "a@b.c_d@e.f"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += [None, "", "7" * 60000, "x" * 60000, "1 " * 30000, "a." * 30000, "a@" * 20000, "1." * 20000, "+1" * 20000, " 1.2.3.4" * 5000]
    found = spans(spark, texts, base=True)
    assert found == [plain_spans(t or "") for t in texts]
    assert sum(map(len, found)) > 5000


def test_dropped_runs_are_looked_into(spark):
    phone, ip = "+1 (974) 555-3436", "10.20.30.40"
    texts = [f"{phone} {ip}", f"é {CARD} {CARD}.", f"{phone} {CARD}", f"call {phone}", f"card {OTHER_CARD}", "id 4111111111111112 4111111111111112", "7 " * 40]
    found = spans(spark, texts)
    assert found[0] == [("phone", 0, 17), ("ip", 18, 29)]
    assert found[1] == [("card", 2, 18), ("card", 19, 35)]
    assert found[2] == [("phone", 0, 17), ("card", 18, 34)]
    assert [len(f) for f in found[3:]] == [1, 1, 0, 0]


def test_other_ways_of_writing(spark):
    texts = ["write to joe (at) mail (dot) com", "phone (017) 555-7713", "meet (at) noon", "2001:db8:0:0:0:0:0:1 is my address", "10:20:30"]
    assert [[k for k, _, _ in found] for found in spans(spark, texts)] == [["email"], ["phone"], [], ["ip"], []]


def test_columns_and_rows_stay(spark):
    docs = documents(spark).withColumnRenamed("part", "Spans")
    found = find_spans(docs)
    assert found.columns == [c for c in docs.columns if c != "Spans"] + ["spans"] and found.count() == docs.count()
    assert find_spans(none(spark)).count() == 0
    assert "Python" not in found._jdf.queryExecution().toString() and "Pandas" not in found._jdf.queryExecution().toString()


def test_unreliable_labelers_lose_their_say():
    # Made-up votes: the third labeler says no to half of all spans, whatever the others say.
    votes = lambda *v: tuple(3 * i + x for i, x in enumerate(v)) + (48,)
    rows = [(votes(2, 2, 2, 1), 500), (votes(2, 2, 0, 1), 500), (votes(0, 0, 2, 0), 200), (votes(0, 0, 0, 0), 200)]
    truth = personal_data.estimate_truth(rows)
    assert min(truth[:2]) > 0.9 and max(truth[2:]) < 0.1
    weights = personal_data.fit_classifier(rows, truth)
    assert [sum(weights[f] for f in r) > 0 for r, _ in rows] == [True, True, False, False]
