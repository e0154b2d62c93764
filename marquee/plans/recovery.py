"""Jobs that repair the enrichment state and bring split movies together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import consolidate, enrich, marts, recovery
from marquee.operators.identity import stamp_keys
from marquee.plans.common import NOW, tables
from marquee.plans.identity import written_identities
from marquee.schemas import FETCH_ATTEMPTS, FETCH_CONTROL
from marquee.session import work_dir
from marquee.sources.sinks import partitioned_table_sink


def rebuild_work_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment work queue, rebuilt from revenue and the attempt log after it was lost."""
    return recovery.rebuild_work_queue(*tables(spark, data_dir, "revenue_store", "fetch_attempts"))


def migrate_movie_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize fetched batches, then move queue, log and store to current movie keys; return the queue.

    All four tables are written to one folder, from which the next run can start.
    """
    control, store, log, rows, batches = tables(spark, data_dir, "fetch_control", "revenue_store", "fetch_attempts",
                                                "batch_attempts", "fetch_batches")
    root = work_dir(spark, "migrate_movie_keys")
    identities = written_identities(spark, store, f"{root}/identities")
    added, control, batches, _ = enrich.finalize_batches(log, control, batches, rows, NOW)
    control.write.parquet(f"{root}/finalized_control")
    control = spark.read.schema(FETCH_CONTROL).parquet(f"{root}/finalized_control")
    migrated = recovery.migrate_work_queue(control, identities)
    migrated.write.parquet(f"{root}/fetch_control.parquet")
    log = log.select(*FETCH_ATTEMPTS.fieldNames()).unionByName(added)
    recovery.migrate_attempts(log, identities).write.parquet(f"{root}/fetch_attempts.parquet")
    batches.write.parquet(f"{root}/fetch_batches.parquet")
    partitioned_table_sink(stamp_keys(store, identities), f"{root}/revenue_store.parquet", time_col="date", cluster_by=["id"])
    return spark.read.schema(FETCH_CONTROL).parquet(f"{root}/fetch_control.parquet")


def consolidate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie keys grouped by shared provider ids and title variants, with the revenue of each group."""
    store, log = tables(spark, data_dir, "revenue_store", "fetch_attempts")
    return consolidate.consolidate_movies(marts.silver_revenue(store), marts.silver_movies(log))
