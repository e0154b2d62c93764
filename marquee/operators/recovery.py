"""Repair of the enrichment state: rebuild a lost work queue, or move it to current movie keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import enrich
from marquee.operators.identity import KeyCollisionError
from marquee.operators.marts import silver_movies
from marquee.schemas import FETCH_CONTROL


def rebuild_work_queue(store: DataFrame, log: DataFrame) -> DataFrame:
    """Work queue of every movie that has revenue or attempts, derived from both tables alone.

    A movie's state follows from its latest final attempt as if that attempt had
    just been finalized when it was logged; a movie without one is 'pending'.
    Title and first date come from its earliest revenue row, or from its
    attempts if it has none. Open claims are given up.
    """
    first = F.min_by(F.struct("title", "date", "distributor"), F.struct("date", "id"))
    revenue = store.where("source_movie_id is not null").groupBy("source_movie_id").agg(first.alias("first"))
    attempt = F.struct("requested_year", "requested_at", "attempt_id", "http_status", "error_message", "outcome", "loaded_at")
    attempts = log.where("source_movie_id is not null").groupBy("source_movie_id").agg(
        F.count("*").alias("n"),
        F.max("requested_title").alias("asked_title"),
        F.max("requested_year").alias("asked_year"),
        F.max_by(attempt, F.when(F.col("is_final"), F.struct("requested_at", "attempt_id"))).alias("last"),
    )
    found = silver_movies(log).select("source_movie_id", "imdb_id", "omdb_fetched_at")
    movies = revenue.join(attempts, "source_movie_id", "full_outer").join(found, "source_movie_id", "left")
    has_revenue = F.col("first").isNotNull()
    outcome = F.col("last.outcome")
    values = {
        "source_movie_id": F.col("source_movie_id"),
        "source_title": F.when(has_revenue, F.col("first.title")).otherwise(F.col("asked_title")),
        "first_revenue_date": F.col("first.date"),
        "first_distributor": F.col("first.distributor"),
        "estimated_release_year": F.when(has_revenue, F.year("first.date")).otherwise(F.col("asked_year")),
        "last_requested_year": F.col("last.requested_year"),
        "matched_imdb_id": F.col("imdb_id"),
        "status": F.when(F.col("last").isNull(), enrich.PENDING).otherwise(enrich.queue_status(outcome)),
        "attempt_count": F.coalesce("n", F.lit(0)),
        "last_attempt_at": F.col("last.requested_at"),
        "last_success_at": F.col("omdb_fetched_at"),
        "http_status": F.col("last.http_status"),
        "last_error": F.col("last.error_message"),
        "next_retry_at": enrich.retry_time(outcome, F.col("last.loaded_at")),
        "last_attempt_id": F.col("last.attempt_id"),
        "active_batch_id": F.lit(None),
        "claimed_at": F.lit(None),
    }
    return movies.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in FETCH_CONTROL.fields])


def migrate_work_queue(control: DataFrame, identities: DataFrame) -> DataFrame:
    """Work queue under the keys of ``identities``, matched by exact title; other rows keep their key.

    Of rows that come to share a key, the one with the latest success stays, then
    the latest attempt, then the smallest old key. Claims end, because a batch
    can't resume under other keys. A key that would stand for two titles raises
    before anything is returned.
    """
    current = identities.select(
        "source_title", F.struct("source_movie_id", "first_revenue_date", "first_distributor").alias("now")
    )
    joined = control.join(current, "source_title", "left")
    moved = {c: F.when(F.col("now").isNotNull(), F.col(f"now.{c}")).otherwise(F.col(c)).alias(c)
             for c in ("source_movie_id", "first_revenue_date", "first_distributor")}
    ended = {
        "status": F.when(F.col("status") == enrich.IN_PROGRESS, enrich.RETRY_PENDING).otherwise(F.col("status")).alias("status"),
        "active_batch_id": F.lit(None).cast("string").alias("active_batch_id"),
        "claimed_at": F.lit(None).cast("timestamp").alias("claimed_at"),
    }
    row = F.struct(*[(moved | ended).get(c, F.col(c)) for c in FETCH_CONTROL.fieldNames()])
    order = F.struct("last_success_at", "last_attempt_at", F.bitwise_not("source_movie_id"))
    rows = joined.select(row.alias("row"), order.alias("order"))

    titles = rows.select("row.source_movie_id", "row.source_title").union(identities.select("source_movie_id", "source_title"))
    shared = titles.groupBy("source_movie_id").agg(F.count_distinct("source_title").alias("n")).where("n > 1")
    collisions = [str(r[0]) for r in shared.limit(5).collect()]
    if collisions:
        raise KeyCollisionError(f"Movie key collision for keys: {', '.join(collisions)}")
    return rows.groupBy("row.source_movie_id").agg(F.max_by("row", "order").alias("row")).select("row.*")


def migrate_attempts(log: DataFrame, identities: DataFrame) -> DataFrame:
    """Every logged attempt under the current key of the title it asked for; other attempts keep theirs."""
    keys = identities.select(F.col("source_title").alias("requested_title"), F.col("source_movie_id").alias("current_key"))
    key = F.coalesce("current_key", "source_movie_id").alias("source_movie_id")
    return log.join(keys, "requested_title", "left").select(*[key if c == "source_movie_id" else c for c in log.columns])
