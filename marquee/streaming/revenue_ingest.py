"""Streaming ingestion of daily revenue files.

A daily file may arrive in several parts. Once all are written, a small record
reports the file's name and folder, and the stream reads these records. Each
file is validated whole; a rejected file is quarantined with its reason and
changes nothing, an accepted one is merged by the same change-aware upsert as
the batch job.

The store is the base table plus one delta folder per file with the new state
of the ids that it touched, so applying a file costs in proportion to the file.
An append-only ledger is the commit point: after a stop, a file is either in the
ledger and skipped, or it is applied again into its own delta folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators import ingest
from marquee.schemas import REVENUE_FEED, REVENUE_STORE
from marquee.streaming.common import read_or_empty, run_until_drained

LEDGER_SCHEMA = T.StructType([
    T.StructField("epoch", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])
DELTA_SCHEMA = T.StructType(REVENUE_STORE.fields + [T.StructField("epoch", T.LongType())])
READY_SCHEMA = "source_file string, path string"
# Numbers of the daily files in a micro-batch; each one has its own delta folder.
FILES_PER_EPOCH = 1_000_000
QUARANTINE_SCHEMA = T.StructType(
    REVENUE_FEED.fields + [T.StructField(f"bad_{c}", T.BooleanType())
                           for c in ("id", "title", "date", "revenue", "theaters")]
    + [T.StructField("error", T.StringType()), T.StructField("epoch", T.LongType())]
)


def ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per file the stream has judged: epoch, status and load error."""
    return read_or_empty(spark, f"{state_dir}/ledger", LEDGER_SCHEMA)


def quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every row of every rejected file, with a flag per row rule and the file's load error."""
    return read_or_empty(spark, f"{state_dir}/quarantine", QUARANTINE_SCHEMA)


def current_store(spark: SparkSession, state_dir: str, base_store: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every id at its newest state: the base row unless a committed delta replaced it.

    Only deltas of files in the ledger count, so a half-written delta of a
    crashed run is ignored until its file is applied again. With ``ids``, only
    those ids are resolved: both inputs are semi-joined before the grouping, so
    resolving a file's ids never shuffles the whole store.
    """
    committed = ledger(spark, state_dir).select("epoch").distinct()
    deltas = read_or_empty(spark, f"{state_dir}/deltas", DELTA_SCHEMA).join(committed, "epoch", "left_semi")
    deltas = deltas.select(*DELTA_SCHEMA.fieldNames())
    base = base_store.select(*REVENUE_STORE.fieldNames(), F.lit(-1).cast("bigint").alias("epoch"))
    if ids is not None:
        base, deltas = base.join(ids, "id", "left_semi"), deltas.join(ids, "id", "left_semi")
    others = [c for c in REVENUE_STORE.fieldNames() if c != "id"]
    newest = base.unionByName(deltas).groupBy("id").agg(F.max_by(F.struct(*others), F.col("epoch")).alias("r"))
    return newest.select("id", *[F.col(f"r.{c}").alias(c) for c in others])


def _apply_ready(spark: SparkSession, ready: DataFrame, epoch: int, state_dir: str, base_store: DataFrame,
                 load_hour: int) -> None:
    """Apply the daily files that a micro-batch reports as complete, one after another in name order."""
    done = ledger(spark, state_dir).select("source_file")
    # One row per daily file. A file's number is the same when the micro-batch is replayed after a stop.
    files = ready.groupBy("source_file").agg(F.min("path").alias("path")).orderBy("source_file").collect()
    applied = {r["source_file"] for r in done.collect()}
    for place, file in enumerate(files):
        if file["source_file"] not in applied:
            rows = spark.read.schema(REVENUE_FEED).parquet(file["path"])
            _apply_file(spark, rows, epoch * FILES_PER_EPOCH + place, state_dir, base_store, load_hour)


def _apply_file(spark: SparkSession, fresh: DataFrame, epoch: int, state_dir: str, base_store: DataFrame,
                load_hour: int) -> None:
    """Judge one whole daily file, then set it aside or write the new state of its ids; the ledger row comes last."""
    verdicts = ingest.validate_files(fresh).select("source_file", "status", "error").collect()
    accepted = [r["source_file"] for r in verdicts if r["status"] == "accepted"]
    rejected = [r["source_file"] for r in verdicts if r["status"] != "accepted"]
    if rejected:
        errors = spark.createDataFrame([(r["source_file"], r["error"]) for r in verdicts if r["status"] != "accepted"],
                                       "source_file string, error string")
        held = ingest.rule_flags(fresh.where(F.col("source_file").isin(rejected))).join(
            F.broadcast(errors), "source_file", "left")
        # The epoch is the folder name, so a replayed micro-batch rewrites its own rows.
        (held.select(*[c for c in QUARANTINE_SCHEMA.fieldNames() if c != "epoch"])
         .write.mode("overwrite").parquet(f"{state_dir}/quarantine/epoch={epoch}"))
    if accepted:
        updates = ingest.file_updates(fresh.where(F.col("source_file").isin(accepted)), load_hour)
        touched = current_store(spark, state_dir, base_store, ids=updates.select("id").distinct())
        delta = ingest.resolve_changes(touched, updates).withColumn("epoch", F.lit(epoch).cast("bigint"))
        delta.write.mode("overwrite").parquet(f"{state_dir}/deltas/epoch={epoch}")
    entries = spark.createDataFrame([(epoch, r["source_file"], r["status"], r["error"]) for r in verdicts],
                                    LEDGER_SCHEMA)
    entries.write.mode("append").parquet(f"{state_dir}/ledger")


def start_revenue_ingest(spark: SparkSession, ready_dir: str, state_dir: str, checkpoint_dir: str,
                         base_store: DataFrame, load_hour: int = ingest.DEFAULT_LOAD_HOUR, available_now: bool = True):
    """Start the stream of complete daily files; returns the running query.

    ``ready_dir`` receives a Parquet record of ``source_file`` and ``path`` once
    all parts of a daily file are written under ``path``. Files reported
    together are applied in name order.
    """
    ready = spark.readStream.schema(READY_SCHEMA).parquet(ready_dir)
    writer = ready.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, epoch: _apply_ready(spark, batch, epoch, state_dir, base_store, load_hour)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_stream(spark: SparkSession, ready_dir: str, state_dir: str, checkpoint_dir: str, base_store: DataFrame,
                  load_hour: int = ingest.DEFAULT_LOAD_HOUR) -> DataFrame:
    """Apply every complete daily file not applied yet and return the resulting store."""
    run_until_drained(start_revenue_ingest(spark, ready_dir, state_dir, checkpoint_dir, base_store, load_hour))
    return current_store(spark, state_dir, base_store)
