"""Importance resampling: draw the documents that look most like a target collection.

Features are runs of one to three words, counted in hashed buckets. A bucket's
gain is the log ratio of its share in the target to its share in the corpus, and
a text's weight is the sum of its features' gains, looked up in one array. With
Gumbel noise added, the highest scores are a draw without replacement in
proportion to the exponential of the weights.

The cutoff is found without sorting all scores: a quantile sketch brackets it,
exact counts of the rows above and inside validate the bracket or widen it, and
only the rows inside are put in order.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import put_columns, put_fields
from marquee.session import work_dir

BUCKETS = 10_000
ORDERS = 3
#: Words of a text that are in memory at a time.
PIECE = 1 << 17
#: How far the first bracket reaches to both sides, as a share of all rows.
REACH = 0.002
_WORD = re.compile(rb"[0-9a-z\x80-\xFF]+")
_RESULTS = "n_words long, n_features long, weight long"


def feature_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of a text's features, piece by piece. A-Z are folded; all but ASCII letters, digits and other scripts parts words."""
    words = (found.group() for found in _WORD.finditer(text.lower()))
    before: list[bytes] = []
    while piece := list(islice(words, PIECE)):
        run = before + piece
        spaced = [b" " + word for word in run]
        sums = list(map(crc32, run))
        new = [sums[len(before) :]]
        for order in range(1, ORDERS):  # a checksum goes on from that of the words before
            sums = list(map(crc32, spaced[order:], sums))
            new.append(sums[max(0, len(before) - order) :])
        yield np.fromiter((s for part in new for s in part), np.int64, sum(map(len, new))) % BUCKETS
        before = run[1 - ORDERS :]


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch["text"].cast(pa.binary()):
        yield text.as_py() or b""


def count_buckets(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in _texts(batch):
                for buckets in feature_buckets(text):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])

    found = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.collect():  # a row for each bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, add-one smoothed and rounded down."""
    above, below = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * above / ((s + 1.0) * below) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh_texts(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight`` long, by likeness to the texts of ``target``.

    Both have a column ``text``; a null text has no words and weight 0. Repeated
    rows and features count each time. Without any target text, rare features
    get the higher gains.
    """
    gains = bucket_gains(count_buckets(docs), count_buckets(target))

    def run(batches):
        for batch in batches:
            found = []
            for text in _texts(batch):
                features = weight = 0
                for buckets in feature_buckets(text):
                    features += len(buckets)
                    weight += int(gains[buckets].sum())
                found.append((_words_of(features), features, weight))
            columns = zip(*found, strict=True) if found else ((), (), ())
            new = {name: pa.array(values, pa.int64()) for name, values in zip(("n_words", "n_features", "weight"), columns, strict=True)}
            yield from put_columns(pa.Table.from_batches([batch]), new).to_batches()

    return docs.mapInArrow(run, put_fields(docs.schema, _RESULTS))


def _words_of(features: int) -> int:
    """How many words have so many runs of one to three words: 0, 1, 3, 6, 9, ..."""
    return features // 3 + 1 if features else 0


def draw(weighed: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """``weighed`` with ``score`` and ``rank`` long: the place in the draw, null for rows that were not drawn.

    Rows with at least ``min_words`` words take part; ``percent`` of them, rounded
    down, are drawn. The noise follows from ``seed`` and ``doc_id`` alone. Ties go
    to the smaller id, null ids last; equal rows are told apart by their place in
    the table. Clashing columns are replaced.
    """
    spark = weighed.sparkSession
    root = work_dir(spark, "resampling")
    kept = [c for c in weighed.columns if c.lower() not in ("score", "rank", "_row")]
    scored = weighed.select(*kept, (F.col("weight") + _noise(seed)).alias("score"), F.monotonically_increasing_id().alias("_row"))
    scored.write.parquet(f"{root}/scored")
    scored = spark.read.schema(scored.schema).parquet(f"{root}/scored")
    takes_part = F.coalesce(F.col("n_words") >= min_words, F.lit(False))
    field = scored.where(takes_part)
    wanted = percent * field.count() // 100
    result = [*kept, "score"]
    if not wanted:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    last = _cutoff(field, wanted, f"{root}/bracket")
    drawn = takes_part & (F.struct(*_order()) <= last)
    ranked = _rank(scored.where(drawn), f"{root}/drawn").select(*result, "rank")
    return scored.where(~drawn).select(*result, F.lit(None).cast("long").alias("rank")).unionByName(ranked)


def _noise(seed: int) -> Column:
    """A thousand times standard Gumbel noise, rounded down, from a hash of the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(even)))


def _order() -> list[Column]:
    """From the highest score down, no two rows alike."""
    return [(-F.col("score")).alias("down"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.col("_row")]


def _cutoff(field: DataFrame, wanted: int, path: str) -> Column:
    """:func:`_order` of the row that is ``wanted``-th, as a constant."""
    share, reach = 1 - wanted / field.count(), REACH
    while True:
        ends = [max(0.0, share - reach), min(1.0, share + reach)]
        low, high = field.agg(F.percentile_approx("score", ends, max(10_000, round(4 / reach)))).first()[0]
        if reach >= 1:
            low, high = field.agg(F.min("score"), F.max("score")).first()
        above, inside = field.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            break
        reach *= 8
    bracket = _rank(field.where(F.col("score").between(low, high)), path)
    row = bracket.where(F.col("rank") == wanted - above).select(*_order())
    return F.struct(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row.first(), row.schema, strict=True)))


def _rank(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with their ``rank`` from 1 on. They are sorted in ranges, and each range starts after the sizes of those before."""
    spark = rows.sparkSession
    ranges = rows.repartitionByRange(*_order()).sortWithinPartitions(*_order()).withColumn("_at", F.monotonically_increasing_id())
    ranges.write.parquet(path)
    ranges = spark.read.schema(ranges.schema).parquet(path)
    part = F.shiftright("_at", 33).cast("int")
    sizes = dict(ranges.groupBy(part).count().collect())  # a row for each range
    before = np.concatenate([[0], np.cumsum([sizes.get(i, 0) for i in range(max(sizes) + 1)])]).tolist()
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return ranges.withColumn("rank", F.get(F.array(*map(F.lit, before)), part).cast("long") + place + 1)
