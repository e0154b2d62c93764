"""Budgeted metadata enrichment: classify, look up, claim, fetch and finalize batches.

The provider is modelled as a table of answers keyed by (title, year); a lookup
of many movies is a join instead of serial requests, and the rule that a batch
stops at its first quota or key error becomes a per-batch cut-off key. State
tables (work queue, batch ledger, attempt log) are updated by joins that
return the next state; the caller writes it to a new location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.jsonfields import json_object, text_field
from marquee.functions.text import strip_unicode
from marquee.schemas import BATCH_ATTEMPTS, FETCH_ATTEMPTS, FETCH_BATCHES, FETCH_CONTROL

# Work-queue states.
PENDING = "pending"
IN_PROGRESS = "in_progress"
SUCCEEDED = "succeeded"
NOT_FOUND = "not_found"
NEEDS_REVIEW = "needs_review"
RETRY_PENDING = "retry_pending"
CLAIMABLE = [PENDING, RETRY_PENDING]
OPEN = [PENDING, RETRY_PENDING, IN_PROGRESS]

# Attempt outcomes that end a batch early.
QUOTA_EXCEEDED = "quota_exceeded"
CONFIGURATION_ERROR = "configuration_error"
FATAL = [QUOTA_EXCEEDED, CONFIGURATION_ERROR]

# Batch ledger states.
CREATING = "creating"
READY = "ready"
LOADING = "loading"
LOADED = "loaded"
FETCHED = [READY, LOADING]

# Provider messages and placeholders.
TRANSPORT_FAILURE_MESSAGE = "OMDb connection failure or timeout"
INVALID_RESPONSE_MESSAGE = "Invalid OMDb response"
NOT_FOUND_ERROR = "movie not found!"
NOT_FOUND_BODY = '{"Response":"False","Error":"Movie not found!"}'
REDACTED = "[REDACTED]"

# Retry delays, in hours.
RETRY_AFTER_ERROR_HOURS = 1
RETRY_AFTER_FATAL_HOURS = 24

# Claim limits of the provider plan: movies per batch and requests per run and UTC day.
DEFAULT_BATCH_SIZE = 50
DEFAULT_DAILY_BUDGET = 900
DEFAULT_RUN_BUDGET = 900
REQUESTS_PER_MOVIE = 2


def _hours_after(ts: Column, hours: int) -> Column:
    return ts + F.make_dt_interval(hours=F.lit(hours))


# ---------------------------------------------------------------------------
# Response handling
# ---------------------------------------------------------------------------

def redact(body: Column, secret: str | None) -> Column:
    """Body text with every occurrence of the credential replaced."""
    if not secret:
        return body
    return F.replace(body, F.lit(secret), F.lit(REDACTED))


def redact_bodies(responses: DataFrame, secret: str | None, body_col: str = "body") -> DataFrame:
    """Per response: is_object, had_credential, and the redacted payload (NULL unless an object).

    The payload keeps its spelling unless that hides the credential behind escapes.
    """
    body = F.col(body_col)
    scrubbed = redact(body, secret)
    written = json_object(scrubbed)
    payload = F.when(written.contains(secret), redact(written, secret)).otherwise(scrubbed) if secret else scrubbed
    had = body.contains(secret) if secret else F.lit(False)
    return responses.withColumns({
        "is_object": written.isNotNull(),
        "had_credential": F.coalesce(had, F.lit(False)),
    }).withColumn("payload", F.when(F.col("is_object"), payload))


def classify(answers: DataFrame, year_col: str) -> DataFrame:
    """Provider answers with their outcome and error_message; the first matching rule wins.

    Reads http_status, transport_error, the year that was asked and payload, which
    must already be redacted and NULL unless it is a JSON object. Its fields are
    taken out once, in a step of their own, because the rules use them many times.
    """
    fields = {f"_{name}": text_field(F.col("payload"), name) for name in ("Error", "Response", "imdbID", "Type", "Year")}
    error = F.coalesce("_Error", F.lit(""))
    lowered = F.lower(error)
    default_message = F.when(error != "", error)
    response_true = F.coalesce(F.col("_Response") == "True", F.lit(False))
    matches = (
        response_true
        & F.coalesce(F.col("_imdbID") != "", F.lit(False))
        & F.coalesce(F.col("_Type") == "movie", F.lit(False))
        & F.coalesce(F.col("_Year") == F.col(year_col).cast("string"), F.lit(False))
    )
    status = F.col("http_status")

    def result(outcome: str, message: Column) -> Column:
        return F.struct(F.lit(outcome).alias("outcome"), message.cast("string").alias("error_message"))

    verdict = (
        F.when(F.coalesce("transport_error", F.lit(False)), result(RETRY_PENDING, F.lit(TRANSPORT_FAILURE_MESSAGE)))
        .when(F.coalesce(status == 429, F.lit(False)) | lowered.contains("limit"), result(QUOTA_EXCEEDED, default_message))
        .when(F.coalesce(status.isin(401, 403), F.lit(False)) | lowered.contains("api key"),
              result(CONFIGURATION_ERROR, default_message))
        .when(F.coalesce(status != 200, F.lit(True)),
              result(RETRY_PENDING, F.coalesce(default_message, F.concat(F.lit("HTTP "), status.cast("string")))))
        .when(matches, result(SUCCEEDED, default_message))
        .when(response_true, result(NEEDS_REVIEW, default_message))
        .when(F.lower(strip_unicode(error)) == NOT_FOUND_ERROR, result(NOT_FOUND, default_message))
        .otherwise(result(RETRY_PENDING, F.coalesce(default_message, F.lit(INVALID_RESPONSE_MESSAGE))))
    )
    return answers.withColumns(fields).withColumn("_verdict", verdict).select(*answers.columns, "_verdict.*")


def classify_responses(responses: DataFrame, secret: str | None) -> DataFrame:
    """Outcome and error message of every provider answer (title, year) after redaction."""
    return classify(redact_bodies(responses, secret), "year").select("title", "year", "outcome", "error_message")


# ---------------------------------------------------------------------------
# Lookups as joins
# ---------------------------------------------------------------------------

def _answers(entities: DataFrame, provider: DataFrame, secret: str | None) -> DataFrame:
    """Answers to what the entities may ask, one per (title, year), redacted, ready to join.

    Other answers are dropped first, before their bodies are shuffled or parsed.
    """
    year = F.col("estimated_release_year")
    asked = entities.select("source_title", F.explode(F.array(year, year - 1)).alias("_asked_year"))
    wanted = provider.join(
        asked, (provider["title"] == F.col("source_title")) & (provider["year"] == F.col("_asked_year")), "left_semi"
    )
    one = wanted.dropDuplicates(["title", "year"])
    red = redact_bodies(one, secret)
    return red.select(
        F.col("title").alias("_p_title"), F.col("year").alias("_p_year"),
        F.col("http_status").alias("_p_status"), F.col("payload").alias("_p_payload"),
        F.col("transport_error").alias("_p_transport"), F.lit(True).alias("_p_hit"),
    )


def _ask(entities: DataFrame, answers: DataFrame, attempt_no: int) -> DataFrame:
    """Entities with ``_attempt_<n>``, what the provider answers to their n-th request: title and year, a year earlier each time."""
    asked = entities.withColumn("requested_year", F.col("estimated_release_year") - (attempt_no - 1))
    joined = asked.join(
        answers,
        (F.col("source_title") == F.col("_p_title")) & (F.col("requested_year") == F.col("_p_year")),
        "left",
    )
    hit = F.col("_p_hit").isNotNull()
    answered = joined.select(
        *entities.columns,
        F.lit(attempt_no).cast("bigint").alias("attempt_no"),
        "requested_year",
        F.when(hit, F.col("_p_status")).otherwise(F.lit(200).cast("bigint")).alias("http_status"),
        F.when(hit, F.col("_p_payload")).otherwise(F.lit(NOT_FOUND_BODY)).alias("payload"),
        F.when(hit, F.col("_p_transport")).otherwise(F.lit(False)).alias("transport_error"),
    )
    attempt = F.struct("attempt_no", "requested_year", "http_status", "payload", "outcome", "error_message")
    return classify(answered, "requested_year").select(*entities.columns, attempt.alias(f"_attempt_{attempt_no}"))


def ask_once(entities: DataFrame, provider: DataFrame, secret: str | None) -> DataFrame:
    """What the provider answers to each entity's title and estimated year, with no second try."""
    return _ask(entities, _answers(entities, provider, secret), 1).select(*entities.columns, "_attempt_1.*")


def lookup(entities: DataFrame, provider: DataFrame, secret: str | None) -> DataFrame:
    """Attempts for every entity: (title, estimated year), then year - 1 only after not_found.

    ``entities`` has source_movie_id, source_title and estimated_release_year
    (other columns are carried). One row per attempt with attempt_no,
    requested_title, requested_year, http_status, payload, outcome,
    error_message and is_final (only the last attempt of an entity is final).
    """
    answers = _answers(entities, provider, secret)
    both = _ask(_ask(entities, answers, 1), answers, 2)
    again = F.col("_attempt_1.outcome") == NOT_FOUND
    made = F.when(again, F.array("_attempt_1", "_attempt_2")).otherwise(F.array("_attempt_1"))
    return both.select(*entities.columns, again.alias("_again"), F.explode(made).alias("_attempt")).select(
        *entities.columns, "_attempt.*",
        (~F.col("_again") | (F.col("_attempt.attempt_no") == 2)).alias("is_final"),
        F.col("source_title").alias("requested_title"),
    )


def stop_on_fatal(attempts: DataFrame, group_col: str = "batch_id") -> DataFrame:
    """Keep, per batch in key order, entities up to and including the first fatal outcome.

    The cut-off is the least key with a quota or key error, found by a grouped
    aggregate (one row per batch) and joined back.
    """
    cutoff = attempts.groupBy(group_col).agg(
        F.min(F.when(F.col("outcome").isin(FATAL), F.col("source_movie_id"))).alias("_cutoff")
    )
    return (
        attempts.join(cutoff, group_col, "left")
        .where(F.col("_cutoff").isNull() | (F.col("source_movie_id") <= F.col("_cutoff")))
        .drop("_cutoff")
    )


# ---------------------------------------------------------------------------
# Work queue selection and budget
# ---------------------------------------------------------------------------

def eligible_work(control: DataFrame, now) -> DataFrame:
    """Entities that may be claimed now: pending or retry_pending, never succeeded, due."""
    now_c = F.lit(now).cast("timestamp")
    return control.where(
        F.col("status").isin(CLAIMABLE)
        & F.col("last_success_at").isNull()
        & (F.col("next_retry_at").isNull() | (F.col("next_retry_at") <= now_c))
    )


def batch_spend(batches: DataFrame) -> Column:
    """Requests a batch counts against the budget: actual use once loaded, else its reservation."""
    return F.coalesce(
        F.when(F.col("status") == LOADED, F.col("requests_used")).otherwise(F.col("reserved_requests")),
        F.lit(0),
    ).cast("bigint")


def _truncating_half(remaining: Column) -> Column:
    # Integer division truncating toward zero (negatives never reach a claim).
    return F.when(remaining >= 0, F.floor(remaining / 2)).otherwise(F.ceil(remaining / 2)).cast("bigint")


def budget_by_run(batches: DataFrame, size: int = DEFAULT_BATCH_SIZE, daily_budget: int = DEFAULT_DAILY_BUDGET,
                  run_budget: int = DEFAULT_RUN_BUDGET) -> DataFrame:
    """Per run: requests spent by it and on its UTC day, what remains and the claim limit."""
    spent = batches.withColumn("_spend", batch_spend(batches)).withColumn("_day", F.to_date("created_at"))
    runs = spent.groupBy("run_id").agg(
        F.sum("_spend").cast("bigint").alias("run_spent"),
        F.to_date(F.min("created_at")).alias("run_day"),
    )
    days = spent.where(F.col("_day").isNotNull()).groupBy(F.col("_day").alias("run_day")).agg(
        F.sum("_spend").cast("bigint").alias("day_spent")
    )
    joined = runs.join(days, "run_day", "left").withColumn("day_spent", F.coalesce("day_spent", F.lit(0).cast("bigint")))
    remaining = F.least(F.lit(daily_budget) - F.col("day_spent"), F.lit(run_budget) - F.col("run_spent")).cast("bigint")
    return joined.select(
        "run_id", "run_day", "run_spent", "day_spent",
        remaining.alias("remaining"),
    ).withColumn(
        "claim_limit",
        F.least(F.lit(size).cast("bigint"), F.greatest(F.lit(0).cast("bigint"), _truncating_half(F.col("remaining")))),
    )


def remaining_budget(batches: DataFrame, run_id: str, now, size: int = DEFAULT_BATCH_SIZE,
                     daily_budget: int = DEFAULT_DAILY_BUDGET, run_budget: int = DEFAULT_RUN_BUDGET,
                     batch_id: str | None = None) -> DataFrame:
    """One row: day_spent, run_spent, remaining and the claim limit for ``run_id`` at ``now``.

    With ``batch_id``, ``batch_known`` also tells whether the ledger already
    holds that batch, in the same pass.
    """
    today = F.to_date(F.lit(now).cast("timestamp"))
    spend = batch_spend(batches)
    known = F.count_if(F.col("batch_id") == batch_id) > 0 if batch_id is not None else F.lit(False)
    row = batches.agg(
        F.coalesce(F.sum(F.when(F.to_date("created_at") == today, spend)), F.lit(0)).cast("bigint").alias("day_spent"),
        F.coalesce(F.sum(F.when(F.col("run_id") == run_id, spend)), F.lit(0)).cast("bigint").alias("run_spent"),
        known.alias("batch_known"),
    )
    remaining = F.least(F.lit(daily_budget) - F.col("day_spent"), F.lit(run_budget) - F.col("run_spent")).cast("bigint")
    return row.withColumn("remaining", remaining).withColumn(
        "claim_limit",
        F.least(F.lit(size).cast("bigint"), F.greatest(F.lit(0).cast("bigint"), _truncating_half(F.col("remaining")))),
    )


def check_claim_parameters(size: int, daily_budget: int, run_budget: int) -> None:
    if not 1 <= size <= 100:
        raise ValueError("Batch size must be between 1 and 100")
    if not 2 <= daily_budget <= 1000:
        raise ValueError("Daily budget must be between 2 and 1000")
    if not 2 <= run_budget <= 900:
        raise ValueError("Run budget must be between 2 and 900")


def select_batch(eligible: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` smallest keys (signed order) of the eligible entities."""
    return eligible.orderBy("source_movie_id").limit(max(int(limit), 0)).select(
        "source_movie_id", "source_title", "estimated_release_year"
    )


def batch_name(run_id: str, number: int | str) -> str:
    return f"omdb_{run_id}_{number}"


def next_batch_number(batches: DataFrame, run_id: str) -> int:
    """The first number that no batch of ``run_id`` in the ledger has, so that a restarted run reuses no batch id."""
    prefix = batch_name(run_id, "")
    number = F.substr("batch_id", F.lit(len(prefix) + 1)).try_cast("int")
    last = batches.where(F.col("batch_id").startswith(prefix)).agg(F.max(number)).first()[0]
    return 0 if last is None else last + 1


def reserve_batch(batches: DataFrame, selected: DataFrame, run_id: str, batch_id: str, file_uri: str, now) -> DataFrame:
    """Ledger with one appended row reserving two requests per selected movie.

    An empty selection still adds a row, already 'loaded'.
    """
    now_c = F.lit(now).cast("timestamp")
    n = selected.agg(F.count(F.lit(1)).alias("n"))
    row = n.select(
        F.lit(batch_id).alias("batch_id"),
        F.lit(run_id).alias("run_id"),
        F.lit(file_uri).alias("file_uri"),
        F.regexp_substr(F.lit(file_uri), F.lit(r"[^/]+$")).alias("file_name"),
        F.when(F.col("n") == 0, F.lit(LOADED)).otherwise(F.lit(CREATING)).alias("status"),
        F.lit(0).cast("bigint").alias("requests_used"),
        (F.col("n") * REQUESTS_PER_MOVIE).cast("bigint").alias("reserved_requests"),
        F.lit(False).alias("stop_requested"),
        now_c.alias("created_at"),
    )
    return batches.unionByName(row, allowMissingColumns=True).select(*FETCH_BATCHES.fieldNames())


def mark_claimed(control: DataFrame, selected: DataFrame, batch_id: str, now) -> DataFrame:
    """Selected entities become 'in_progress', claimed by ``batch_id`` at ``now``."""
    sel = selected.select("source_movie_id").withColumn("_sel", F.lit(True))
    joined = control.join(sel, "source_movie_id", "left")
    hit = F.col("_sel").isNotNull()
    now_c = F.lit(now).cast("timestamp")
    updates = {
        "status": F.lit(IN_PROGRESS),
        "active_batch_id": F.lit(batch_id),
        "claimed_at": now_c,
    }
    return joined.select(*[
        (F.when(hit, updates[c]).otherwise(F.col(c)) if c in updates else F.col(c)).alias(c)
        for c in FETCH_CONTROL.fieldNames()
    ])


def claim_batch(control: DataFrame, batches: DataFrame, run_id: str, batch_id: str, file_uri: str, now,
                size: int = DEFAULT_BATCH_SIZE, daily_budget: int = DEFAULT_DAILY_BUDGET,
                run_budget: int = DEFAULT_RUN_BUDGET) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Claim a batch within budget; returns (next control, next ledger, selected entities).

    A batch id already in the ledger changes nothing and selects nobody. Only
    the claim limit (one number) reaches the driver.
    """
    check_claim_parameters(size, daily_budget, run_budget)
    budget = remaining_budget(batches, run_id, now, size, daily_budget, run_budget, batch_id=batch_id).first()
    if budget["batch_known"]:
        empty = control.limit(0).select("source_movie_id", "source_title", "estimated_release_year")
        return control, batches, empty
    selected = select_batch(eligible_work(control, now), budget["claim_limit"])
    return (
        mark_claimed(control, selected, batch_id, now),
        reserve_batch(batches, selected, run_id, batch_id, file_uri, now),
        selected,
    )


def backlog_status(control: DataFrame) -> DataFrame:
    """'partial' while any entity is pending, retry_pending or in_progress, else 'succeeded'."""
    return control.agg(F.count_if(F.col("status").isin(OPEN)).cast("bigint").alias("open_count")).select(
        F.when(F.col("open_count") > 0, "partial").otherwise("succeeded").alias("run_status"), "open_count"
    )


def work_queue_status(control: DataFrame, now) -> DataFrame:
    """Per status: entities, attempts spent, claims held, entities due now, ever succeeded."""
    now_c = F.lit(now).cast("timestamp")
    due = (
        F.col("status").isin(CLAIMABLE)
        & F.col("last_success_at").isNull()
        & (F.col("next_retry_at").isNull() | (F.col("next_retry_at") <= now_c))
    )
    return control.groupBy("status").agg(
        F.count(F.lit(1)).cast("bigint").alias("entity_count"),
        F.coalesce(F.sum("attempt_count"), F.lit(0)).cast("bigint").alias("attempt_total"),
        F.count_if(F.col("active_batch_id").isNotNull()).cast("bigint").alias("claimed_count"),
        F.count_if(F.coalesce(due, F.lit(False))).cast("bigint").alias("due_count"),
        F.count_if(F.col("last_success_at").isNotNull()).cast("bigint").alias("ever_succeeded_count"),
    )


def batch_spend_daily(batches: DataFrame) -> DataFrame:
    """Per UTC day of creation: batches, loaded batches, reserved, used and counted spend."""
    loaded = F.col("status") == LOADED
    return batches.where(F.col("created_at").isNotNull()).groupBy(F.to_date("created_at").alias("batch_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("batch_count"),
        F.count_if(loaded).cast("bigint").alias("loaded_count"),
        F.coalesce(F.sum("reserved_requests"), F.lit(0)).cast("bigint").alias("reserved"),
        F.coalesce(F.sum(F.when(loaded, F.col("requests_used"))), F.lit(0)).cast("bigint").alias("used"),
        F.coalesce(F.sum(batch_spend(batches)), F.lit(0)).cast("bigint").alias("spend"),
    )


def enrichment_outcomes_daily(log: DataFrame) -> DataFrame:
    """Per UTC day of request and outcome: attempts, finals, entities and HTTP errors."""
    return log.groupBy(F.to_date("requested_at").alias("attempt_date"), "outcome").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempt_count"),
        F.count_if(F.coalesce(F.col("is_final"), F.lit(False))).cast("bigint").alias("final_count"),
        F.count_distinct("source_movie_id").cast("bigint").alias("entity_count"),
        F.count_if(F.col("http_status").isNotNull() & (F.col("http_status") != 200)).cast("bigint").alias("http_error_count"),
    )


# ---------------------------------------------------------------------------
# Fetching claimed batches
# ---------------------------------------------------------------------------

def assigned_work(control: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Entities claimed by the given batches that never succeeded, with title and estimated year."""
    claimed = control.where((F.col("status") == IN_PROGRESS) & F.col("last_success_at").isNull())
    ids = batch_ids.select(F.col("batch_id").alias("active_batch_id"))
    return claimed.join(ids, "active_batch_id", "left_semi").select(
        F.col("active_batch_id").alias("batch_id"), "source_movie_id", "source_title", "estimated_release_year"
    )


def fetch_batches(control: DataFrame, batches: DataFrame, provider: DataFrame, now, secret: str | None,
                  batch_ids: DataFrame | None = None) -> DataFrame:
    """Attempts of every given 'creating' batch (all of them by default), cut at a fatal outcome.

    Rows carry the batch file columns: attempt ids are ``<batch>:<key>:<attempt_no>``,
    stable under task retries, and requests are stamped at ``now``.
    """
    creating = batches.where(F.col("status") == CREATING).select("batch_id", "run_id")
    if batch_ids is not None:
        creating = creating.join(batch_ids.select("batch_id"), "batch_id", "left_semi")
    work = assigned_work(control, creating)
    attempts = stop_on_fatal(lookup(work, provider, secret))
    with_run = attempts.join(creating, "batch_id", "left")
    return with_run.select(
        F.concat_ws(":", "batch_id", F.col("source_movie_id").cast("string"), F.col("attempt_no").cast("string")).alias("attempt_id"),
        "batch_id", "run_id", "source_movie_id", "requested_title", "requested_year",
        F.lit(now).cast("timestamp").alias("requested_at"),
        "http_status", "error_message", "payload", "outcome", "is_final", "attempt_no",
    )


def batch_manifest(batches: DataFrame, attempts: DataFrame) -> DataFrame:
    """Ledger after fetching: fetched batches become 'ready' with their request count.

    ``stop_requested`` is set when any attempt was a quota or key error. Batches
    already 'loaded' are left alone.
    """
    counts = attempts.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("_used"),
        F.max(F.col("outcome").isin(FATAL)).alias("_stop"),
    )
    joined = batches.join(counts, "batch_id", "left")
    hit = F.col("_used").isNotNull() & (F.col("status") != LOADED)
    return joined.select(*[
        F.when(hit, F.lit(READY)).otherwise(F.col(c)).alias(c) if c == "status"
        else F.when(hit, F.col("_used")).otherwise(F.col(c)).alias(c) if c == "requests_used"
        else F.when(hit, F.coalesce(F.col("_stop"), F.lit(False))).otherwise(F.col(c)).alias(c) if c == "stop_requested"
        else F.col(c)
        for c in FETCH_BATCHES.fieldNames()
    ])


# ---------------------------------------------------------------------------
# Finalizing fetched batches
# ---------------------------------------------------------------------------

def batch_integrity(batch_rows: DataFrame, batches: DataFrame, control: DataFrame) -> DataFrame:
    """Per fetched ('ready' or 'loading') batch: manifest and claim checks and a validity flag.

    row_count counts repeats; duplicate_attempt_ids is rows minus distinct ids;
    unassigned_attempts counts rows whose entity is not claimed by the batch;
    bad_final_entities counts entities without exactly one final attempt.
    """
    fetched = batches.where(F.col("status").isin(FETCHED)).select("batch_id", "requests_used")
    rows = batch_rows.join(fetched.select("batch_id"), "batch_id", "left_semi")
    claims = control.where(F.col("active_batch_id").isNotNull()).select(
        "source_movie_id", F.col("active_batch_id").alias("batch_id"), F.lit(True).alias("_claimed")
    )
    rows = rows.join(claims, ["source_movie_id", "batch_id"], "left")
    per_entity = rows.groupBy("batch_id", "source_movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(F.col("is_final"), F.lit(False))).alias("finals"),
        F.count_if(F.col("_claimed").isNull()).alias("unassigned"),
    )
    per_batch = per_entity.groupBy("batch_id").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.sum("unassigned").cast("bigint").alias("unassigned_attempts"),
        F.count_if(F.col("finals") != 1).cast("bigint").alias("bad_final_entities"),
    )
    distinct_ids = rows.groupBy("batch_id").agg(F.count_distinct("attempt_id").cast("bigint").alias("_ids"))
    zero = F.lit(0).cast("bigint")
    out = (
        fetched.join(per_batch, "batch_id", "left").join(distinct_ids, "batch_id", "left")
        .select(
            "batch_id",
            F.coalesce("row_count", zero).alias("row_count"),
            "requests_used",
            (F.coalesce("row_count", zero) - F.coalesce("_ids", zero)).alias("duplicate_attempt_ids"),
            F.coalesce("unassigned_attempts", zero).alias("unassigned_attempts"),
            F.coalesce("bad_final_entities", zero).alias("bad_final_entities"),
        )
    )
    valid = (
        (F.col("row_count") == F.col("requests_used"))
        & (F.col("duplicate_attempt_ids") == 0)
        & (F.col("unassigned_attempts") == 0)
        & (F.col("bad_final_entities") == 0)
    )
    return out.withColumn("valid", F.coalesce(valid, F.lit(False)))


def finalize_batch(log: DataFrame, control: DataFrame, batches: DataFrame, batch_rows: DataFrame, batch_id: str,
                   now) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Finalize one batch; returns (next log, next control, next ledger).

    A batch that is 'loaded' or unknown changes nothing. A batch failing its
    checks raises with the failing check, before anything changes.
    """
    state = batches.where(F.col("batch_id") == batch_id).select("status").limit(1).collect()
    if not state or state[0]["status"] == LOADED:
        return log, control, batches
    added, next_control, next_batches, integrity = finalize_batches(log, control, batches, batch_rows, now,
                                                                    only_batch=batch_id)
    verdict = integrity.select("valid", integrity_error().alias("error")).first()
    if verdict is None or not verdict["valid"]:
        raise BatchIntegrityError(verdict["error"] if verdict else f"Batch is not fetched: {batch_id}")
    next_log = log.select(*FETCH_ATTEMPTS.fieldNames()).unionByName(added)
    return next_log, next_control, next_batches


class BatchIntegrityError(RuntimeError):
    """A fetched batch does not match its manifest or its claims."""


def integrity_error() -> Column:
    """The load error of a rejected batch in the integrity report, in the order the checks run."""
    return (
        F.when(~F.col("row_count").eqNullSafe(F.col("requests_used")) | (F.col("duplicate_attempt_ids") > 0),
               F.format_string("Batch contents do not match manifest: %s has %s attempts, %s of them repeated; expected %s",
                               "batch_id", "row_count", "duplicate_attempt_ids", "requests_used"))
        .when(F.col("unassigned_attempts") > 0,
              F.format_string("Unassigned movie: %s has %s attempts for movies it did not claim", "batch_id",
                              "unassigned_attempts"))
        .otherwise(F.format_string("Expected one final outcome per processed movie: %s has %s movies without", "batch_id",
                                   "bad_final_entities"))
    )


def valid_batch_rows(batch_rows: DataFrame, batches: DataFrame, integrity: DataFrame) -> DataFrame:
    """Rows of valid batches with the batch's file URI."""
    valid = integrity.where("valid").select("batch_id")
    uris = batches.select("batch_id", F.col("file_uri").alias("_uri"))
    return batch_rows.join(valid, "batch_id", "left_semi").join(uris, "batch_id", "left")


def new_log_rows(log: DataFrame, new_rows: DataFrame, now, uri_col: str = "_uri") -> DataFrame:
    """Rows whose attempt_id is not logged yet, stamped with ``now`` and their file URI.

    Of an id that several batches hold, the row of the smallest batch_id counts.
    """
    row = F.struct(*new_rows.columns)
    once = new_rows.groupBy("attempt_id").agg(F.min_by(row, "batch_id").alias("row")).select("row.*")
    return once.join(log.select("attempt_id"), "attempt_id", "left_anti").select(
        *BATCH_ATTEMPTS.fieldNames(),
        F.lit(now).cast("timestamp").alias("loaded_at"),
        F.col(uri_col).alias("source_uri"),
    )


def append_attempts(log: DataFrame, new_rows: DataFrame, now, uri_col: str = "_uri") -> DataFrame:
    """Insert-only merge by attempt_id: the whole log plus the attempts it does not hold yet."""
    return log.select(*FETCH_ATTEMPTS.fieldNames()).unionByName(new_log_rows(log, new_rows, now, uri_col))


def final_with_attempt_count(rows: DataFrame) -> DataFrame:
    """Each entity's final attempt with the number of attempts it made in its batch.

    Grouped aggregation (not a window) so that it is combined map-side.
    """
    return rows.groupBy("batch_id", "source_movie_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.max_by(F.struct(*[c for c in BATCH_ATTEMPTS.fieldNames() if c not in ("batch_id", "source_movie_id")]),
                 F.when(F.col("is_final"), F.lit(1))).alias("f"),
    )


def queue_status(outcome: Column) -> Column:
    """Work-queue status after a final outcome: quota and key errors wait for a retry."""
    return F.when(outcome.isin(FATAL), F.lit(RETRY_PENDING)).otherwise(outcome)


def retry_time(outcome: Column, now: Column) -> Column:
    """When an entity whose final outcome was finalized at ``now`` may be asked again; NULL if it need not be."""
    return (
        F.when(outcome.isin(FATAL), _hours_after(now, RETRY_AFTER_FATAL_HOURS))
        .when(outcome == RETRY_PENDING, _hours_after(now, RETRY_AFTER_ERROR_HOURS))
    )


def apply_outcomes(control: DataFrame, finals: DataFrame, valid_batches: DataFrame, now) -> DataFrame:
    """Advance the work queue by each final outcome, then release unvisited claims.

    For an entity with attempts: status from the outcome (quota and key errors
    wait as retry_pending), attempt_count grows by its attempts, the final
    attempt's year, time, id, HTTP status and error are copied, a success sets
    matched_imdb_id and last_success_at, the retry time follows the outcome,
    and the claim is cleared. Entities still claimed by a valid batch without
    attempts become retry_pending for 24 hours.
    """
    now_c = F.lit(now).cast("timestamp")
    f = finals.select(
        "source_movie_id", F.col("n").alias("_n"), F.col("f").alias("_f"), F.lit(True).alias("_hit"),
    )
    vb = valid_batches.select(F.col("batch_id").alias("active_batch_id"), F.lit(True).alias("_closing"))
    joined = control.join(f, "source_movie_id", "left").join(vb, "active_batch_id", "left")
    hit = F.col("_hit").isNotNull()
    outcome = F.col("_f.outcome")
    success = outcome == SUCCEEDED
    release = ~hit & F.col("_closing").isNotNull()
    nxt = {
        "status": queue_status(outcome),
        "attempt_count": F.col("attempt_count") + F.col("_n"),
        "last_requested_year": F.col("_f.requested_year"),
        "last_attempt_at": F.col("_f.requested_at"),
        "last_attempt_id": F.col("_f.attempt_id"),
        "http_status": F.col("_f.http_status"),
        "last_error": F.col("_f.error_message"),
        "matched_imdb_id": F.when(success, text_field(F.col("_f.payload"), "imdbID")).otherwise(F.col("matched_imdb_id")),
        "last_success_at": F.when(success, F.col("_f.requested_at")).otherwise(F.col("last_success_at")),
        "next_retry_at": retry_time(outcome, now_c),
        "active_batch_id": F.lit(None).cast("string"),
        "claimed_at": F.lit(None).cast("timestamp"),
    }
    released = {
        "status": F.lit(RETRY_PENDING),
        "next_retry_at": _hours_after(now_c, RETRY_AFTER_FATAL_HOURS),
        "active_batch_id": F.lit(None).cast("string"),
        "claimed_at": F.lit(None).cast("timestamp"),
    }
    cols = []
    for field in FETCH_CONTROL.fields:
        c = field.name
        expr = F.col(c)
        if c in released:
            expr = F.when(release, released[c]).otherwise(expr)
        if c in nxt:
            expr = F.when(hit, nxt[c]).otherwise(expr)
        cols.append(expr.cast(field.dataType).alias(c))
    return joined.select(*cols)


def close_batches(batches: DataFrame, valid_batches: DataFrame, now) -> DataFrame:
    """Mark the given batches 'loaded' at ``now`` with their error fields cleared."""
    vb = valid_batches.select("batch_id", F.lit(True).alias("_closing"))
    joined = batches.join(vb, "batch_id", "left")
    hit = F.col("_closing").isNotNull()
    now_c = F.lit(now).cast("timestamp")
    updates = {
        "status": F.lit(LOADED),
        "loaded_at": now_c,
        "last_error": F.lit(None).cast("string"),
        "error_stage": F.lit(None).cast("string"),
    }
    return joined.select(*[
        (F.when(hit, updates[c]).otherwise(F.col(c)) if c in updates else F.col(c)).alias(c)
        for c in FETCH_BATCHES.fieldNames()
    ])


def record_rejections(batches: DataFrame, integrity: DataFrame, stage: str = "finalize") -> DataFrame:
    """Write the failing check of each rejected batch into its ledger row."""
    rejected = integrity.where(~F.col("valid")).select("batch_id", integrity_error().alias("_error"))
    joined = batches.join(rejected, "batch_id", "left")
    hit = F.col("_error").isNotNull()
    return joined.select(*[
        F.when(hit, F.col("_error")).otherwise(F.col(c)).alias(c) if c == "last_error"
        else F.when(hit, F.lit(stage)).otherwise(F.col(c)).alias(c) if c == "error_stage"
        else F.col(c)
        for c in FETCH_BATCHES.fieldNames()
    ])


def finalize_batches(log: DataFrame, control: DataFrame, batches: DataFrame, batch_rows: DataFrame, now,
                     only_batch: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Validate every fetched batch, log its attempts, advance the queue and close it.

    Returns (log rows added, next control, next ledger, integrity report).
    Invalid batches change nothing except their recorded error; a batch
    already 'loaded' is not fetched, so finalizing again changes nothing.
    With ``only_batch``, only that batch is checked and finalized.
    """
    candidates = batches if only_batch is None else batches.where(F.col("batch_id") == only_batch)
    if only_batch is not None:
        batch_rows = batch_rows.where(F.col("batch_id") == only_batch)
    integrity = batch_integrity(batch_rows, candidates, control)
    valid = integrity.where("valid").select("batch_id")
    rows = valid_batch_rows(batch_rows, batches, integrity)
    added = new_log_rows(log, rows, now)
    finals = final_with_attempt_count(rows)
    next_control = apply_outcomes(control, finals, valid, now)
    next_batches = record_rejections(close_batches(batches, valid, now), integrity)
    return added, next_control, next_batches, integrity
