"""Jobs of the budgeted enrichment loop: claim, fetch, validate and finalize batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.operators import enrich, marts, matching, refresh
from marquee.plans.common import NOW, PROVIDER_KEY, table, tables
from marquee.schemas import BATCH_ATTEMPTS, FETCH_ATTEMPTS, FETCH_BATCHES, FETCH_CONTROL
from marquee.session import work_dir
from marquee.sources.ndjson import batch_roots, batch_uri, read_batch_files, write_batch_files


# ---------------------------------------------------------------------------
# Read-only reports
# ---------------------------------------------------------------------------

def classify_provider_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and error message of every provider answer, by the ordered rules."""
    return enrich.classify_responses(table(spark, data_dir, "provider_responses"), PROVIDER_KEY)


def redact_provider_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which bodies are JSON objects, which echoed the credential, and the scrubbed payload."""
    red = enrich.redact_bodies(table(spark, data_dir, "provider_responses"), PROVIDER_KEY)
    return red.select("title", "year", "is_object", "had_credential", "payload")


def eligible_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work-queue entities that may be claimed at the run clock."""
    rows = enrich.eligible_work(table(spark, data_dir, "fetch_control"), NOW)
    return rows.select("source_movie_id", "source_title", "estimated_release_year", "status", "next_retry_at")


def provider_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk lookup of every eligible entity, with the previous-year fallback, as joins."""
    control, provider = tables(spark, data_dir, "fetch_control", "provider_responses")
    entities = enrich.eligible_work(control, NOW).select("source_movie_id", "source_title", "estimated_release_year")
    attempts = enrich.lookup(entities, provider, PROVIDER_KEY)
    return attempts.select(
        "source_movie_id", "attempt_no", "requested_title", "requested_year", "http_status", "outcome",
        "error_message", "is_final",
    )


def budget_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests spent per run and on its day, what remains and the claim limit."""
    return enrich.budget_by_run(table(spark, data_dir, "fetch_batches"))


def backlog_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final run status from the work queue: partial while movies await a lookup."""
    return enrich.backlog_status(table(spark, data_dir, "fetch_control"))


def batch_spend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider request spend per UTC day from the batch ledger."""
    return enrich.batch_spend_daily(table(spark, data_dir, "fetch_batches"))


def work_queue_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work queue by status: entities, attempts, claims, due now and ever succeeded."""
    return enrich.work_queue_status(table(spark, data_dir, "fetch_control"), NOW)


def enrichment_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts and final results per UTC day and outcome."""
    return enrich.enrichment_outcomes_daily(table(spark, data_dir, "fetch_attempts"))


def batch_integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest and claim checks of every fetched, unfinalized batch file."""
    rows, batches, control = tables(spark, data_dir, "batch_attempts", "fetch_batches", "fetch_control")
    return enrich.batch_integrity(rows, batches, control)


def append_attempt_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attempt log with the attempts of every valid fetched batch inserted once."""
    log, rows, batches, control = tables(spark, data_dir, "fetch_attempts", "batch_attempts", "fetch_batches",
                                         "fetch_control")
    integrity = enrich.batch_integrity(rows, batches, control)
    return enrich.append_attempts(log, enrich.valid_batch_rows(rows, batches, integrity), NOW)


# ---------------------------------------------------------------------------
# State-changing jobs
# ---------------------------------------------------------------------------

@dataclass
class EnrichmentState:
    """Tables the enrichment loop advances: work queue, batch ledger and attempt log."""

    control: DataFrame
    batches: DataFrame
    log: DataFrame


def _write(df: DataFrame, path: str, schema) -> DataFrame:
    """Write ``df`` and read it back, which cuts the plan's lineage at ``path``."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def fetch_new_batches(spark: SparkSession, control: DataFrame, batches: DataFrame, provider: DataFrame,
                      files_root: str, now, secret: str | None, run_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Fetch every 'creating' batch, or those of run ``run_id``, that has no file yet, save its file and update the ledger.

    Returns (attempts of all 'creating' batches read back from their files, next
    ledger). A batch whose ledger row names a saved file is read back, not
    refetched, also when an earlier run saved it elsewhere; a batch with no
    claimed movies gets an error in the ledger and stays 'creating'.
    """
    creating = batches.where(F.col("status") == enrich.CREATING)
    creating = creating if run_id is None else creating.where(F.col("run_id") == run_id)
    earlier = [read_batch_files(spark, root) for root in batch_roots(creating) if root != files_root]
    creating = creating.select("batch_id")
    found = reduce(DataFrame.unionByName, earlier, read_batch_files(spark, files_root))
    to_fetch = creating.join(found.select("batch_id"), "batch_id", "left_anti")
    write_batch_files(enrich.fetch_batches(control, batches, provider, now, secret, batch_ids=to_fetch), files_root)
    saved = reduce(DataFrame.unionByName, earlier, read_batch_files(spark, files_root)).join(creating, "batch_id", "left_semi")
    ledger = enrich.batch_manifest(batches, saved)
    empty = creating.join(saved.select("batch_id").distinct(), "batch_id", "left_anti").withColumn("_empty", F.lit(True))
    ledger = ledger.join(empty, "batch_id", "left").select(*[
        F.when(F.col("_empty").isNotNull(), F.lit("No movies assigned to this batch")).otherwise(F.col(c)).alias(c)
        if c == "last_error" else
        F.when(F.col("_empty").isNotNull(), F.lit("fetch")).otherwise(F.col(c)).alias(c)
        if c == "error_stage" else F.col(c)
        for c in FETCH_BATCHES.fieldNames()
    ])
    return saved, ledger


def fetch_batch(spark: SparkSession, control: DataFrame, batches: DataFrame, provider: DataFrame, batch_id: str,
                files_root: str, now, secret: str | None, new_batch: bool = False) -> tuple[DataFrame, DataFrame]:
    """Fetch one batch; returns (its attempts, next ledger).

    An unknown batch, or a batch with no file that is not 'creating' or has no
    claimed movies, is an error. A batch that already has a file is read back.
    ``new_batch`` tells that the batch was just claimed (so it is 'creating' and
    has no file yet), which skips those lookups.
    """
    def saved_rows() -> DataFrame:
        return read_batch_files(spark, files_root, batch_id)

    saved = None
    if not new_batch:
        found = batches.where(F.col("batch_id") == batch_id).select("status").limit(1).collect()
        if not found:
            raise ValueError(f"Batch does not exist: {batch_id}")
        saved = saved_rows()
        if saved.limit(1).count() == 0:
            if found[0]["status"] != enrich.CREATING:
                raise ValueError(f"Previously saved batch file is missing: {batch_id}")
            saved = None
    if saved is None:
        one = batches.where(F.col("batch_id") == batch_id)
        write_batch_files(enrich.fetch_batches(control, batches, provider, now, secret, batch_ids=one), files_root)
        saved = saved_rows()
        if saved.limit(1).count() == 0:
            raise ValueError(f"No movies assigned to this batch: {batch_id}")
    return saved, enrich.batch_manifest(batches, saved)


def enrich_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every 'creating' batch: attempts per claimed movie, saved once as NDJSON."""
    control, batches, provider = tables(spark, data_dir, "fetch_control", "fetch_batches", "provider_responses")
    root = work_dir(spark, "enrich_batch")
    attempts, ledger = fetch_new_batches(spark, control, batches, provider, f"{root}/files", NOW, PROVIDER_KEY)
    ledger.write.parquet(f"{root}/fetch_batches")
    return attempts.select(
        "batch_id", "source_movie_id", "attempt_no", "requested_year", "http_status", "outcome", "error_message",
        "is_final",
    )


def finalize_all(state: EnrichmentState, batch_rows: DataFrame, now) -> tuple[EnrichmentState, DataFrame]:
    """Finalize every fetched batch of the ledger; returns the next state and the rows logged."""
    added, control, batches, _ = enrich.finalize_batches(state.log, state.control, state.batches, batch_rows, now)
    log = state.log.select(*FETCH_ATTEMPTS.fieldNames()).unionByName(added)
    return EnrichmentState(control, batches, log), added


def finalize_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize every fetched batch and return the next work queue.

    The ledger is written whole; the append-only log gets only its new rows
    (``fetch_attempts_added``), so finalizing never rewrites the log.
    """
    rows, batches, control, log = tables(spark, data_dir, "batch_attempts", "fetch_batches", "fetch_control",
                                         "fetch_attempts")
    state, added = finalize_all(EnrichmentState(control, batches, log), rows, NOW)
    root = work_dir(spark, "finalize_batch")
    added.write.parquet(f"{root}/fetch_attempts_added")
    state.batches.write.parquet(f"{root}/fetch_batches")
    return _write(state.control, f"{root}/fetch_control", FETCH_CONTROL)


def resume_interrupted_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch batches left 'creating', then finalize every fetched batch; return the next work queue."""
    control, batches, provider, rows, log = tables(
        spark, data_dir, "fetch_control", "fetch_batches", "provider_responses", "batch_attempts", "fetch_attempts"
    )
    root = work_dir(spark, "resume_run")
    fetched, ledger = fetch_new_batches(spark, control, batches, provider, f"{root}/files", NOW, PROVIDER_KEY)
    all_rows = rows.unionByName(fetched.select(*BATCH_ATTEMPTS.fieldNames()))
    state, added = finalize_all(EnrichmentState(control, ledger, log), all_rows, NOW)
    state.batches.write.parquet(f"{root}/fetch_batches")
    added.write.parquet(f"{root}/fetch_attempts_added")
    return _write(state.control, f"{root}/fetch_control", FETCH_CONTROL)


def claim_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim one batch for a manual run at the run clock; return the claimed movies."""
    control, batches = tables(spark, data_dir, "fetch_control", "fetch_batches")
    run_id, batch_id = "run_manual", "omdb_run_manual_0"
    root = work_dir(spark, "claim_batch")
    next_control, next_batches, selected = enrich.claim_batch(
        control, batches, run_id, batch_id, f"{root}/files/{batch_id}.ndjson", NOW
    )
    selected = _write(selected, f"{root}/selected", "source_movie_id bigint, source_title string, "
                      "estimated_release_year bigint")
    next_control.write.parquet(f"{root}/fetch_control")
    next_batches.write.parquet(f"{root}/fetch_batches")
    return selected


def run_enrichment(spark: SparkSession, state: EnrichmentState, provider: DataFrame, root: str, run_id: str, now,
                   secret: str | None, batch_rows: DataFrame | None = None, max_batches: int | None = None,
                   size: int = enrich.DEFAULT_BATCH_SIZE, daily_budget: int = enrich.DEFAULT_DAILY_BUDGET,
                   run_budget: int = enrich.DEFAULT_RUN_BUDGET, finish_others: bool = True, first_number: int = 0,
                   on_fetched: Callable[[str], None] | None = None) -> tuple[EnrichmentState, int]:
    """Claim, fetch and finalize batches until nothing is claimed or a batch asks to stop.

    An interrupted run is resumed first: batches left 'creating' are fetched,
    then every fetched batch (those and ``batch_rows``) is finalized. Every step
    saves the queue rows it changed, the newly logged attempts and the ledger
    under ``root``, a new folder. A claim is saved before its movies are looked
    up, so a stopped run goes on from ``last_state`` without asking twice.
    Without ``finish_others``, unfinished batches of other runs stay as they are.
    ``on_fetched`` is told each new batch whose answers are saved but not yet
    applied. Returns the final state and the number of batches run.
    """
    enrich.check_claim_parameters(size, daily_budget, run_budget)
    files = f"{root}/files"
    pending_rows = batch_rows if batch_rows is not None else spark.createDataFrame([], BATCH_ATTEMPTS)
    fetched, ledger = fetch_new_batches(spark, state.control, state.batches, provider, files, now, secret,
                                        None if finish_others else run_id)
    pending_rows = pending_rows.unionByName(fetched.select(*BATCH_ATTEMPTS.fieldNames()))
    only_batch = None
    if not finish_others:  # batches run one by one, so at most one of the run's own is unfinished
        own = ledger.where((F.col("run_id") == run_id) & F.col("status").isin(enrich.FETCHED)).select("batch_id").first()
        only_batch = own["batch_id"] if own else ""
    _finalize_step(EnrichmentState(state.control, ledger, state.log), pending_rows, now, root, 0, only_batch)
    ran, first = 0, max(first_number, enrich.next_batch_number(state.batches, run_id))
    while max_batches is None or ran < max_batches:
        step, batch_id = 2 * ran + 1, enrich.batch_name(run_id, first + ran)
        now_state = last_state(spark, root, state.log, step - 1)
        control, batches, _ = enrich.claim_batch(now_state.control, now_state.batches, run_id, batch_id,
                                                 batch_uri(files, batch_id), now, size, daily_budget, run_budget)
        claimed = _write(control.where(F.col("active_batch_id") == batch_id), f"{root}/queue/step={step}", FETCH_CONTROL)
        batches = _write(batches.coalesce(1), f"{root}/ledger/step={step}", FETCH_BATCHES)
        if claimed.isEmpty():
            return last_state(spark, root, state.log, step), ran
        attempts, batches = fetch_batch(spark, claimed, batches, provider, batch_id, files, now, secret, new_batch=True)
        if on_fetched is not None:
            on_fetched(batch_id)
        ledger = _finalize_step(EnrichmentState(claimed, batches, now_state.log),
                                attempts.select(*BATCH_ATTEMPTS.fieldNames()), now, root, step + 1, batch_id)
        ran += 1
        if not ledger.where((F.col("batch_id") == batch_id) & F.col("stop_requested")).isEmpty():
            break
    return last_state(spark, root, state.log, 2 * ran), ran


def _finalize_step(state: EnrichmentState, rows: DataFrame, now, root: str, step: int,
                   only_batch: str | None = None) -> DataFrame:
    """Finalize fetched batches and save the outcome as a step; returns the next ledger.

    The ledger, a row for each batch that the request budget allowed, is written
    last and as one file: a step without it did not finish. Batch rows and the
    integrity report feed all three writes, so they are kept for the step.
    """
    rows = rows.persist()
    added, control, batches, integrity = enrich.finalize_batches(state.log, state.control, state.batches, rows, now,
                                                                 only_batch)
    integrity.persist()
    try:
        added.select(*FETCH_ATTEMPTS.fieldNames()).write.mode("append").parquet(f"{root}/log_additions")
        _write(control, f"{root}/queue/step={step}", FETCH_CONTROL)
        return _write(batches.coalesce(1), f"{root}/ledger/step={step}", FETCH_BATCHES)
    finally:
        integrity.unpersist()
        rows.unpersist()


def resumed_state(spark: SparkSession, state: EnrichmentState, folders: list[str]) -> EnrichmentState:
    """Where the runs that saved their steps under ``folders``, each going on from the one before, left ``state``.

    A run that was stopped before its first step was finished changed nothing.
    """
    for folder in folders:
        try:
            state = last_state(spark, folder, state.log)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
    return state


def last_state(spark: SparkSession, root: str, log: DataFrame, step: int | None = None) -> EnrichmentState:
    """The tables after a step of the run that saved its steps under ``root``, by default its last finished one.

    ``log`` is the attempt log that the run started from. Step 0 saved the whole
    queue, later steps only the rows they changed, at most a batch each.
    """
    if step is None:
        ledgers = spark.read.schema(StructType([*FETCH_BATCHES, StructField("step", LongType())])).parquet(f"{root}/ledger")
        step = ledgers.agg(F.max("step")).first()[0] or 0
    batches = spark.read.schema(FETCH_BATCHES).parquet(f"{root}/ledger/step={step}")
    control = spark.read.schema(FETCH_CONTROL).parquet(f"{root}/queue/step=0")
    if step > 0:
        paths = [f"{root}/queue/step={n}" for n in range(1, step + 1)]
        saved = spark.read.schema(StructType([*FETCH_CONTROL, StructField("step", LongType())]))
        changes = saved.option("basePath", f"{root}/queue").parquet(*paths)
        newest = changes.groupBy("source_movie_id").agg(F.max_by(F.struct(*FETCH_CONTROL.fieldNames()), "step").alias("row"))
        untouched = control.join(changes.select("source_movie_id"), "source_movie_id", "left_anti")
        control = untouched.select(*FETCH_CONTROL.fieldNames()).unionByName(newest.select("row.*"))
    additions = spark.read.schema(FETCH_ATTEMPTS).parquet(f"{root}/log_additions")
    return EnrichmentState(control, batches, log.select(*FETCH_ATTEMPTS.fieldNames()).unionByName(additions))


def enrichment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat claim, fetch and finalize until nothing is eligible, the budget is spent or a stop.

    Returns the final work queue.
    """
    control, batches, provider, log, rows = tables(
        spark, data_dir, "fetch_control", "fetch_batches", "provider_responses", "fetch_attempts", "batch_attempts"
    )
    root = work_dir(spark, "enrichment_backfill")
    state, _ = run_enrichment(spark, EnrichmentState(control, batches, log), provider, root, "backfill", NOW,
                              PROVIDER_KEY, batch_rows=rows)
    return state.control


def title_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider titles spelled like those of movies that no lookup matched, for someone to settle."""
    return matching.title_match_candidates(*tables(spark, data_dir, "fetch_control", "provider_responses"))


def refresh_movie_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every movie with metadata once more, a day after the run clock; returns the written silver movies.

    The new attempts, failed ones too, are written as additions to the attempt log.
    """
    log, provider = tables(spark, data_dir, "fetch_attempts", "provider_responses")
    now, root = NOW.replace(hour=4) + timedelta(days=1), work_dir(spark, "refresh_movie_metadata")
    latest = marts.latest_successful_attempt(log)
    attempts = refresh.refresh_attempts(latest, provider, "refresh_" + now.strftime("%Y%m%d"), now, PROVIDER_KEY)
    attempts = _write(attempts, f"{root}/fetch_attempts_added", FETCH_ATTEMPTS)
    movies = refresh.refreshed_movies(latest, attempts)
    return _write(movies, f"{root}/silver_movies", movies.schema)
