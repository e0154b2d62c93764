"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b`` (long), each linked node with the smallest node it can reach: ``node``, ``root``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Chains shrink
    by a constant factor each time, so the number of steps follows the
    logarithm of the longest one. Each step is written, which cuts lineage.
    Null ends and links of a node to itself are ignored.
    """
    spark = links.sparkSession
    root = work_dir(spark, "components")
    schema = "a long, b long"  # a > b
    step, before = 0, None
    now = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        now.write.parquet(f"{root}/{step}")
        now = spark.read.schema(schema).parquet(f"{root}/{step}")
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
        before = state
        now = _to_smallest(_to_smallest(now, larger=True), larger=False)
        step += 1


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    ends = links.union(links.select("b", "a")) if larger else links
    ends = ends.toDF("u", "v")
    least = ends.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    near = ends.where("v > u") if larger else ends
    moved = near.join(least, "u").where("v != m").select("v", "m")
    kept = moved if larger else moved.union(least.select("u", "m"))
    return kept.toDF("a", "b").distinct()
