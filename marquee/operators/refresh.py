"""Looking up movies again that already have metadata, so that ratings and votes don't grow stale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import enrich, marts
from marquee.schemas import FETCH_ATTEMPTS


def refresh_attempts(latest: DataFrame, provider: DataFrame, run_id: str, now, secret: str | None) -> DataFrame:
    """One new attempt, as logged, for each movie's ``latest`` successful one, with the same title and year."""
    asked = latest.select(
        "source_movie_id", F.col("requested_title").alias("source_title"), F.col("requested_year").alias("estimated_release_year")
    )
    made = enrich.ask_once(asked, provider, secret).select(
        F.concat_ws(":", F.lit(run_id), "source_movie_id").alias("attempt_id"),
        F.lit(run_id).alias("batch_id"), F.lit(run_id).alias("run_id"), "source_movie_id",
        F.col("source_title").alias("requested_title"), "requested_year",
        F.lit(now).cast("timestamp").alias("requested_at"),
        "http_status", "error_message", "payload", "outcome", F.lit(True).alias("is_final"),
        F.lit(now).cast("timestamp").alias("loaded_at"), F.lit(None).cast("string").alias("source_uri"),
    )
    return made.select(*FETCH_ATTEMPTS.fieldNames())


def refreshed_movies(latest: DataFrame, attempts: DataFrame) -> DataFrame:
    """Silver movies after the new ``attempts``, with ``refreshed``: a failed attempt leaves a movie as it was."""
    new = attempts.where(F.col("outcome") == enrich.SUCCEEDED)
    movies = marts.silver_movies(latest.select(*FETCH_ATTEMPTS.fieldNames()).unionByName(new))
    return movies.join(new.select("source_movie_id", F.lit(True).alias("refreshed")), "source_movie_id", "left").select(
        *movies.columns, F.coalesce("refreshed", F.lit(False)).alias("refreshed")
    )
