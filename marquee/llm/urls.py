"""URL filtering with a cascade of Bloom filters: exact verdicts without a join.

A rule names a host, with all its subdomains, and the start of a path. The
candidates of a URL are the hosts and path starts that some rule could have,
cut from the URL itself. Whether a candidate is a rule is asked of a cascade:
the first Bloom filter holds all rules, the second those other candidates of the
whole corpus that the first one takes for rules, the third those rules that the
second one takes for such mistakes, and so on until no mistake is left. The first
filter that lacks a key decides about it. So every key of the corpus gets the
right answer, from filters that stay as small as the list of rules. A second
cascade tells rules that block from rules that allow.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import work_dir


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z folded, and path of a URL; both are empty if it is null or has no ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` string, from the column ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). The
    longest rule that fits decides, of equally long ones that with the longer
    host; without any, ``rule`` is null and the verdict is ``default``. Of two
    rules that differ in their verdict alone, the blocking one holds. Rules
    with a null are ignored.
    """
    spark = pages.sparkSession
    root = work_dir(spark, "urls")
    labels = F.size(F.split("host", r"\.")).alias("labels")
    rules.dropna().select(F.concat("host", "path").alias("key"), "verdict", labels, F.length("path").alias("chars")).write.parquet(
        f"{root}/rules"
    )
    listed = spark.read.schema("key string, verdict string, labels int, chars int").parquet(f"{root}/rules")
    shapes = [tuple(r) for r in listed.select("labels", "chars").distinct().collect()]  # bounded by the longest rule
    host, path = split_url(F.col("url"))
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    split = pages.select(*kept, host.alias("host"), path.alias("path"))
    if not shapes:
        return split.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    depth = F.length("host") - F.length(F.replace(F.col("host"), F.lit("."), F.lit(""))) + 1
    keys = [
        F.when(
            (depth >= labels) & (F.length("path") >= chars),
            F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)),
        )
        for labels, chars in shapes
    ]
    every = split.select(F.explode(F.array(*keys)).alias("key")).where("key is not null")
    blocking = listed.where("verdict = 'block'").select("key").distinct()
    is_rule = build_cascade(listed.select("key").distinct(), every, f"{root}/rule")
    is_block = build_cascade(blocking, listed.select("key"), f"{root}/block")
    found = [
        F.when(is_rule(key), F.struct(F.length(key).alias("n"), F.lit(labels).alias("labels"), key.alias("key")))
        for key, (labels, _) in zip(keys, shapes, strict=True)
    ]
    rule = F.array_max(F.array(*found))["key"]
    judged = split.withColumn("rule", rule)
    verdict = F.when(F.col("rule").isNull(), default).when(is_block(F.col("rule")), "block").otherwise("allow")
    return judged.withColumn("verdict", verdict)


def build_cascade(listed: DataFrame, every: DataFrame, path: str):
    """A function of a key column that tells exactly which keys of ``every`` are in ``listed``.

    Both have a string column ``key``. ``every`` may be large and repeat keys: it
    is read once, and only what the first filter gets wrong is kept.
    """
    spark = listed.sparkSession
    levels: list = []
    inside, outside = listed, every
    sizes = listed.count(), every.agg(F.approx_count_distinct("key")).first()[0]
    while sizes[0]:
        level = len(levels)
        tests = max(2, math.ceil(math.log2(max(1, sizes[1] / sizes[0]))))
        bits = math.ceil(1.45 * tests * sizes[0] / 64) * 64
        _write_filter(inside, level, tests, bits, f"{path}/{level}")
        levels.append((f"{path}/{level}", tests, bits))
        wrong = outside.where(_holds(spark, levels, level, F.col("key"))).distinct()
        if level == 0:
            wrong = wrong.join(listed, "key", "left_anti")
        wrong.write.parquet(f"{path}/wrong{level}")
        inside, outside = spark.read.schema("key string").parquet(f"{path}/wrong{level}"), inside
        sizes = inside.count(), sizes[0]

    def holds(key: Column) -> Column:
        answer = F.lit(len(levels) % 2 == 1)
        for level in reversed(range(len(levels))):
            answer = F.when(_holds(spark, levels, level, key), answer).otherwise(level % 2 == 1)
        return answer

    return holds


def _places(key: Column, level: int, tests: int, bits: int) -> list[Column]:
    """The bits of a filter that stand for a key."""
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(tests)]


def _write_filter(keys: DataFrame, level: int, tests: int, bits: int, path: str) -> None:
    """One row with the filter's bits as an array of 64-bit words."""
    spark = keys.sparkSession
    bit = F.explode(F.array(*_places(F.col("key"), level, tests, bits)))
    set_bits = keys.select(bit.alias("bit")).select(
        F.shiftright("bit", 6).alias("word"), F.expr("shiftleft(1L, int(bit & 63))").alias("bits")
    )
    words = set_bits.union(spark.range(bits // 64).select("id", F.lit(0).cast("long"))).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    in_order = F.array_sort(F.collect_list(F.struct("word", "bits")))
    words.agg(F.transform(in_order, lambda w: w["bits"]).alias("words")).write.parquet(path)


def _holds(spark, levels: list, level: int, key: Column) -> Column:
    path, tests, bits = levels[level]
    words = spark.read.schema("words array<long>").parquet(path).scalar()
    bit = lambda p: F.getbit(F.get(words, F.shiftright(p, 6).cast("int")), p.bitwiseAND(F.lit(63)).cast("int"))
    return reduce(Column.__and__, [bit(p) == 1 for p in _places(key, level, tests, bits)])
