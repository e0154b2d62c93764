"""Drawing documents by their likeness to a target, against a plain restatement."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.llm import resampling
from tests.llm.rows import documents, none

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {i: i + 32 for i in range(65, 91)}
TARGET = ["ban ban Kin éras do77", "ban lut lut! ban", None, "", "ÉRAS"]


def features(text):
    words = WORD.findall((text or "").translate(FOLD))
    return words, [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_weights_and_draw(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE", 7)  # longer texts are read in many pieces
    docs = documents(spark)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    source, wanted = Counter(), Counter()
    for r in docs.collect():
        source.update(features(r["text"])[1])
    for t in TARGET:
        wanted.update(features(t)[1])
    s, t = sum(source.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((source[b] + 1) * (t + 10000)))) for b in source}
    expected, field = [], []
    for r in docs.collect():
        words, found = features(r["text"])
        weight = sum(gain[b] for b in found)
        key = "" if r["doc_id"] is None else r["doc_id"]
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((r["doc_id"], len(words), len(found), weight, score))
        if len(words) >= 20:
            field.append((-score, r["doc_id"] is None, r["doc_id"]))
    weighed = resampling.weigh_texts(docs, target)
    assert weighed.columns[: len(docs.columns) - 1] == [c for c in docs.columns if c != "n_words"]
    found = resampling.draw(weighed, percent=30).collect()
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r[c] for c in ("doc_id", "n_words", "n_features", "weight", "score_"))) for r in map(with_score, found))
    drawn = sorted((r["rank"], r["doc_id"]) for r in found if r["rank"] is not None)
    assert drawn == [(i + 1, d) for i, (_, _, d) in enumerate(sorted(field)[: 30 * len(field) // 100])]


def with_score(row):
    return row.asDict() | {"score_": row["score"]}


def test_ties_and_large_draws(spark):
    # All weights are alike, and every id is there three times.
    rows = spark.range(9000).select((F.col("id") / 3).cast("long").alias("doc_id"), F.lit(25).alias("n_words"), F.lit(7).alias("weight"))
    found = resampling.draw(rows, percent=50).collect()
    ranked = sorted((r["rank"], -r["score"], r["doc_id"]) for r in found if r["rank"])
    assert [r for r, _, _ in ranked] == list(range(1, 4501))
    assert [x[1:] for x in ranked] == sorted((-r["score"], r["doc_id"]) for r in found)[:4500]


@pytest.mark.parametrize("percent", [0, 100])
def test_nothing_and_everything(spark, percent):
    docs = documents(spark)
    target = docs.select("text").limit(0)
    ranks = [r["rank"] for r in resampling.draw(resampling.weigh_texts(docs, target), percent, min_words=0).collect()]
    assert sum(r is not None for r in ranks) == docs.count() * percent // 100
    assert resampling.draw(resampling.weigh_texts(none(spark), docs), percent).count() == 0
