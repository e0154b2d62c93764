"""How totals by date were restated: which daily file brought each total, and which one ended it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ingest import changed_events


def revenue_restatements(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Every date's total revenue in time order: a row for each stretch of files over which it stayed the same.

    ``updates`` are applied to ``store`` in the order of ``seq``. A change takes
    its old amount from its old date and adds the new one to the new date. Only
    sums by date and file meet in a window, so no date gets more rows than
    there are files. A date whose rows all moved away has no total until it gets
    rows again.
    """
    given = store.groupBy("date").agg(F.sum("revenue").alias("revenue"), F.count("*").alias("n")).withColumn("ord", F.lit(""))
    taken = F.struct(F.col("old_date").alias("date"), (-F.col("old_revenue")).alias("revenue"), F.lit(-1).alias("n"))
    added = F.struct("date", "revenue", F.lit(1).alias("n"))
    moves = changed_events(store, updates).select("ord", F.inline(F.array(taken, added))).where("date IS NOT NULL")
    changes = moves.groupBy("date", "ord").agg(F.sum("revenue").alias("revenue"), F.sum("n").alias("n"))

    by_date = Window.partitionBy("date").orderBy("ord")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    states = given.unionByName(changes).select(
        "date", "ord", F.when(F.sum("n").over(so_far) > 0, F.sum("revenue").over(so_far)).cast("decimal(38,9)").alias("total")
    )
    turns = states.withColumn("before", F.lag("total").over(by_date)).where("NOT total <=> before")
    versions = turns.withColumn("until_file", F.lead("ord").over(by_date)).where("total IS NOT NULL")
    return versions.select(
        F.col("date").alias("revenue_date"),
        F.row_number().over(by_date).cast("bigint").alias("version_no"),
        F.nullif("ord", F.lit("")).alias("since_file"),
        "until_file",
        F.col("total").alias("total_revenue"),
        (F.col("total") - F.lag("total").over(by_date)).cast("decimal(38,9)").alias("revenue_change"),
    )
