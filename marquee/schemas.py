"""Declared schemas of the pipeline's tables. Schemas are fixed and never inferred."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "decimal(38,9)": T.DecimalType(38, 9),
}


def _schema(columns: str) -> T.StructType:
    """Nullable struct from "name type, name type, ..." (types as in ``_TYPES``)."""
    fields = []
    for item in columns.split(", "):
        name, type_name = item.split(" ")
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


MONEY = T.DecimalType(38, 9)

# Staged revenue file rows: six untyped strings plus the file they came from.
RAW_REVENUE = _schema(
    "id string, date string, title string, revenue string, theaters string, distributor string"
)
REVENUE_FEED = _schema(
    "source_file string, id string, date string, title string, revenue string, theaters string, distributor string"
)

# Current state of every revenue row (bronze), one row per id.
REVENUE_STORE = _schema(
    "id string, source_movie_id bigint, date date, title string, revenue decimal(38,9), theaters bigint, "
    "distributor string, loaded_at timestamp, updated_at timestamp, run_id string, source_file string"
)
REVENUE_STORE_REQUIRED = ["id", "date", "title", "revenue", "loaded_at", "updated_at"]

# Enrichment work queue, one row per movie key.
FETCH_CONTROL = _schema(
    "source_movie_id bigint, source_title string, first_revenue_date date, first_distributor string, "
    "estimated_release_year bigint, last_requested_year bigint, matched_imdb_id string, status string, "
    "attempt_count bigint, last_attempt_at timestamp, last_success_at timestamp, http_status bigint, "
    "last_error string, next_retry_at timestamp, last_attempt_id string, active_batch_id string, "
    "claimed_at timestamp"
)

# Ledger of lookup batches.
FETCH_BATCHES = _schema(
    "batch_id string, run_id string, file_uri string, file_name string, status string, requests_used bigint, "
    "reserved_requests bigint, stop_requested boolean, created_at timestamp, loaded_at timestamp, "
    "load_job_id string, last_error string, error_stage string"
)

# Provider attempts as written in a batch file.
BATCH_ATTEMPTS = _schema(
    "attempt_id string, batch_id string, run_id string, source_movie_id bigint, requested_title string, "
    "requested_year bigint, requested_at timestamp, http_status bigint, error_message string, payload string, "
    "outcome string, is_final boolean"
)

# Append-only attempt log (bronze): batch file columns plus load audit columns.
FETCH_ATTEMPTS = _schema(
    ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BATCH_ATTEMPTS.fields)
    + ", loaded_at timestamp, source_uri string"
)
FETCH_ATTEMPTS_REQUIRED = ["attempt_id", "batch_id", "run_id", "source_movie_id"]

# The provider's answer to a lookup of (title, year).
PROVIDER_RESPONSES = _schema(
    "title string, year bigint, http_status bigint, body string, transport_error boolean"
)

TABLES = {
    "revenue_feed": REVENUE_FEED,
    "revenue_store": REVENUE_STORE,
    "fetch_control": FETCH_CONTROL,
    "fetch_batches": FETCH_BATCHES,
    "fetch_attempts": FETCH_ATTEMPTS,
    "batch_attempts": BATCH_ATTEMPTS,
    "provider_responses": PROVIDER_RESPONSES,
}

REQUIRED_COLUMNS = {
    "revenue_store": REVENUE_STORE_REQUIRED,
    "fetch_attempts": FETCH_ATTEMPTS_REQUIRED,
}
