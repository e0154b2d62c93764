"""Incremental daily data-quality measures over a stream of revenue rows.

Revenue rows stream in (late rows for any past date included) and are joined
to the static set of matched movie keys; a streaming aggregation keeps one
state row per revenue date in the checkpoint. No watermark is set, because a
correction for any past date must still count; the state is bounded by the
number of calendar days, not by rows. Each micro-batch writes the dates it
changed, tagged with its epoch; the newest row per date is the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators import quality
from marquee.operators.marts import silver_revenue
from marquee.schemas import REVENUE_STORE
from marquee.streaming.common import read_or_empty, run_until_drained

#: Landed files that one micro-batch takes. Busy months arrive in many files.
FILES_PER_BATCH = 8
_MONEY_COLUMNS = {"total_revenue", "unmatched_movie_revenue", "revenue_missing_distributor", "revenue_missing_theaters"}
UPDATES_SCHEMA = T.StructType(
    [T.StructField(c, T.DateType() if c == "revenue_date" else
                   T.DecimalType(38, 9) if c in _MONEY_COLUMNS else T.LongType())
     for c in quality.QUALITY_DAILY_COLUMNS]
    + [T.StructField("epoch", T.LongType())]
)


def measures_stream(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Streaming aggregate of the daily measures (rows as the store, movies static)."""
    silver = silver_revenue(rows)
    measures = quality.row_measures() | quality.unmatched_measures(F.col("_unmatched"), F.lit(1), F.col("revenue"))
    return quality.flag_unmatched(silver, movies).groupBy("revenue_date").agg(*[m.alias(c) for c, m in measures.items()])


def latest_measures(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Newest measures per revenue date from the epoch-tagged updates."""
    updates = read_or_empty(spark, updates_dir, UPDATES_SCHEMA)
    others = [c for c in quality.QUALITY_DAILY_COLUMNS if c != "revenue_date"]
    best = updates.groupBy("revenue_date").agg(F.max_by(F.struct(*others), F.col("epoch")).alias("m"))
    return best.select("revenue_date", *[F.col(f"m.{c}").alias(c) for c in others])


def quality_stream(spark: SparkSession, landing_dir: str, updates_dir: str, checkpoint_dir: str,
                   movies: DataFrame) -> DataFrame:
    """Fold every landed revenue file into the daily measures and return them."""
    rows = spark.readStream.schema(REVENUE_STORE).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(landing_dir)
    agg = measures_stream(rows.select(*REVENUE_STORE.fieldNames()), movies)

    def write_updates(batch: DataFrame, epoch: int) -> None:
        # The epoch is the folder name, so a replayed micro-batch rewrites its own folder.
        batch.select(*quality.QUALITY_DAILY_COLUMNS).write.mode("overwrite").parquet(f"{updates_dir}/epoch={epoch}")

    query = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_updates)
        .trigger(availableNow=True)
        .start()
    )
    run_until_drained(query)
    return latest_measures(spark, updates_dir)
