"""Streaming append of fetched batch files to the attempt log.

Batch files land in a folder, each holding all rows of one batch. Every
micro-batch validates its batches whole against the ledger and the work queue
and appends the rows of valid batches whose attempt ids are not logged yet.
The insert-only anti-join makes a replayed micro-batch add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import enrich
from marquee.schemas import BATCH_ATTEMPTS, FETCH_ATTEMPTS
from marquee.streaming.common import read_or_empty, run_until_drained

#: Landed files that one micro-batch takes. Each micro-batch reads ledger, work queue and log, so few should do.
FILES_PER_BATCH = 1000


def current_log(spark: SparkSession, base_log: DataFrame, log_dir: str) -> DataFrame:
    """The stored log plus every attempt the stream appended."""
    added = read_or_empty(spark, log_dir, FETCH_ATTEMPTS)
    return base_log.select(*FETCH_ATTEMPTS.fieldNames()).unionByName(added)


def _append_batch(spark: SparkSession, rows: DataFrame, base_log: DataFrame, log_dir: str, batches: DataFrame,
                  control: DataFrame, now) -> None:
    rows = rows.persist()
    try:
        integrity = enrich.batch_integrity(rows, batches, control)
        valid_rows = enrich.valid_batch_rows(rows, batches, integrity)
        added = enrich.new_log_rows(current_log(spark, base_log, log_dir), valid_rows, now)
        added.write.mode("append").parquet(log_dir)
    finally:
        rows.unpersist()


def append_stream(spark: SparkSession, landing_dir: str, log_dir: str, checkpoint_dir: str, base_log: DataFrame,
                  batches: DataFrame, control: DataFrame, now) -> DataFrame:
    """Append every landed valid batch once and return the whole log."""
    stream = spark.readStream.schema(BATCH_ATTEMPTS).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(landing_dir)
    query = (
        stream.select(*BATCH_ATTEMPTS.fieldNames()).writeStream
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, epoch: _append_batch(spark, df, base_log, log_dir, batches, control, now))
        .trigger(availableNow=True)
        .start()
    )
    run_until_drained(query)
    return current_log(spark, base_log, log_dir)
