"""Jobs that validate, type and apply the daily revenue files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import ingest, restatements
from marquee.operators.identity import register_movies, stamp_keys
from marquee.plans.common import table, tables
from marquee.plans.identity import written_identities
from marquee.schemas import REVENUE_STORE
from marquee.session import work_dir
from marquee.sources.csv import file_names, read_csv_files
from marquee.sources.sinks import partitioned_table_sink, read_back
from marquee.sources.tables import null_violations


def revenue_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each daily file with the error a load would report."""
    return ingest.validate_files(table(spark, data_dir, "revenue_feed"))


def invalid_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that break a row rule, with one flag per rule; quarantined next to their file."""
    rows = ingest.invalid_rows(table(spark, data_dir, "revenue_feed"))
    out = work_dir(spark, "quarantine")
    rows.write.partitionBy("source_file").parquet(out)
    return read_back(spark, out, rows.columns, rows.schema)


def load_revenue_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows, all text, of the revenue CSV files under ``folder``.

    Files that can't be read whole give no rows; they are written by name, with
    the reason, as the table ``failed_files`` next to the staged records.
    """
    out = work_dir(spark, "load_revenue_csv")
    rows, failed = read_csv_files(spark, folder, f"{out}/records")
    failed.write.parquet(f"{out}/failed_files")
    return rows


def ingest_revenue_csv(spark: SparkSession, folder: str, store: DataFrame, control: DataFrame) -> DataFrame:
    """Take the revenue CSV files under ``folder`` all the way into ``store`` and register their titles.

    Files apply in name order. One that can't be read, has no records or breaks
    a rule changes nothing and is listed with the reason in the table
    ``failed_files``. Store and work queue are written next to it.
    """
    out = work_dir(spark, "ingest_revenue_csv")
    rows, unread = read_csv_files(spark, folder, f"{out}/records")
    validation = ingest.validate_files(rows)
    validation.write.parquet(f"{out}/file_validation")
    validation = spark.read.schema(validation.schema).parquet(f"{out}/file_validation")
    failed = unread.unionByName(validation.where("error IS NOT NULL").select("source_file", "error"))
    known = unread.select("source_file").union(validation.select("source_file"))
    empty = file_names(spark, folder).join(known, "source_file", "left_anti").withColumn("error", F.lit(ingest.ERROR_EMPTY))
    failed.unionByName(empty).write.parquet(f"{out}/failed_files")

    merged = ingest.upsert_changed(store, ingest.daily_file_updates(rows, validation))
    merged.write.parquet(f"{out}/merged_store")
    merged = spark.read.schema(REVENUE_STORE).parquet(f"{out}/merged_store")
    identities = written_identities(spark, merged, f"{out}/identities")
    stamped, queue = register_movies(merged, control, identities)
    partitioned_table_sink(stamped, f"{out}/revenue_store.parquet", time_col="date", cluster_by=["id"])
    queue.write.parquet(f"{out}/fetch_control.parquet")
    return read_back(spark, f"{out}/revenue_store.parquet", REVENUE_STORE.fieldNames(), REVENUE_STORE)


def typed_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row with date, revenue and theaters parsed; text columns verbatim."""
    return ingest.type_rows(table(spark, data_dir, "revenue_feed"))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct titles, date range, empty theaters and 'N/A' distributors per file."""
    return ingest.source_profile(table(spark, data_dir, "revenue_feed"))


def late_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted file: rows dated more than a week before the file's own date."""
    return ingest.late_rows(table(spark, data_dir, "revenue_feed"))


def revenue_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily file: accepted or rejected, and rows inserted, updated and unchanged."""
    store, feed = tables(spark, data_dir, "revenue_store", "revenue_feed")
    return ingest.revenue_change_audit(store, feed)


def ingest_revenue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every daily file in name order to the store and write the new store.

    The store is written partitioned by revenue month and clustered by id, then
    read back. Running it again on its own output changes nothing.
    """
    store, feed = tables(spark, data_dir, "revenue_store", "revenue_feed")
    next_store = ingest.apply_revenue_files(store, feed)
    out = work_dir(spark, "revenue_store")
    partitioned_table_sink(next_store, out, time_col="date", grain="month", cluster_by=["id"])
    return read_back(spark, out, REVENUE_STORE.fieldNames(), REVENUE_STORE)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the daily files restated each date's total revenue, so that any past report can be explained."""
    store, feed = tables(spark, data_dir, "revenue_store", "revenue_feed")
    return restatements.revenue_restatements(store, ingest.daily_file_updates(feed))


def store_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the declared NOT NULL columns of the store and the attempt log."""
    store, log = tables(spark, data_dir, "revenue_store", "fetch_attempts")
    return null_violations(store, "revenue_store").unionByName(null_violations(log, "fetch_attempts"))


def migrate_store(spark: SparkSession, old_store: DataFrame) -> DataFrame:
    """Bring an older store to the declared schema, then backfill movie keys on every row.

    Declared columns the old table lacks are added as NULL (columns it has keep
    their values, cast to the declared type); extra old columns are dropped.
    """
    present = set(old_store.columns)
    aligned = old_store.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in REVENUE_STORE.fields
    ])
    return stamp_keys(aligned, written_identities(spark, aligned, work_dir(spark, "migrate_store")))
