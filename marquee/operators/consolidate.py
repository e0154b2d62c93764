"""Movie keys that probably stand for one movie, and their revenue together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import UNICODE_WHITESPACE, is_blank, strip_unicode
from marquee.operators.components import connected_components
from marquee.operators.marts import NOT_AVAILABLE


def consolidate_movies(revenue: DataFrame, movies: DataFrame) -> DataFrame:
    """Group the movies of cleaned ``revenue`` and enriched ``movies`` that share a provider id or a title.

    Titles are compared in lower case with each run of white space as one
    space. Every movie links to the smallest key that has the same id or title,
    so a title that many keys share gives one link each, not all pairs.
    """
    per_title = revenue.where("source_movie_id is not null").groupBy("source_movie_id", "source_title").agg(
        F.sum("revenue").alias("revenue")
    )
    movies = movies.where("source_movie_id is not null")
    title = F.lower(F.regexp_replace(strip_unicode("source_title"), f"[{UNICODE_WHITESPACE}]+", " "))
    titles = per_title.select("source_movie_id", "source_title").union(movies.select("source_movie_id", "source_title"))
    labels = titles.where(~is_blank("source_title")).select("source_movie_id", F.lit("title").alias("kind"), title.alias("label"))
    ids = movies.where(~is_blank("imdb_id") & (strip_unicode("imdb_id") != NOT_AVAILABLE))
    labels = labels.union(ids.select("source_movie_id", F.lit("imdb_id"), "imdb_id")).distinct()
    smallest = labels.groupBy("kind", "label").agg(F.min("source_movie_id").alias("b"))
    groups = connected_components(labels.join(smallest, ["kind", "label"]).select(F.col("source_movie_id").alias("a"), "b"))

    totals = per_title.select("source_movie_id", "revenue").union(movies.select("source_movie_id", F.lit(0)))
    totals = totals.groupBy("source_movie_id").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,9)").alias("movie_revenue"))
    members = totals.join(groups.withColumnRenamed("node", "source_movie_id"), "source_movie_id", "left").select(
        "source_movie_id", F.coalesce("root", "source_movie_id").alias("canonical_movie_id"), "movie_revenue"
    )
    sums = members.groupBy("canonical_movie_id").agg(
        F.count("*").alias("group_size"), F.sum("movie_revenue").cast("decimal(38,9)").alias("group_revenue")
    )
    return members.join(sums, "canonical_movie_id").select(
        "source_movie_id", "canonical_movie_id", "group_size", "movie_revenue", "group_revenue"
    )
