"""Silver and gold layers: cleaned revenue, enriched movies and the star schema.

Silver revenue is a projection of the store, so it keeps the store's
partitioning. The fact computes its distributor key from the same expression
as the distributor dimension instead of joining to it. Per-key "first" and
"latest" rows use grouped ``min_by``/``max_by`` so a hot key is combined
map-side instead of sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.jsonfields import scalar_field
from marquee.functions.keys import distributor_key
from marquee.functions.text import clean_distributor, distributor_label
from marquee.operators.enrich import SUCCEEDED

SILVER_REVENUE_COLUMNS = ["revenue_id", "source_movie_id", "revenue_date", "source_title", "revenue", "theaters", "distributor"]
SILVER_MOVIES_COLUMNS = [
    "source_movie_id", "source_title", "imdb_id", "omdb_title", "release_year", "genres", "director", "country",
    "imdb_rating", "imdb_votes", "omdb_fetched_at",
]
DIM_MOVIE_COLUMNS = [
    "movie_key", "source_title", "movie_title", "imdb_id", "release_year", "genres", "director", "country",
    "imdb_rating", "imdb_votes",
]
FACT_COLUMNS = ["revenue_id", "movie_key", "distributor_key", "revenue_date", "revenue", "theaters"]
REPORT_COLUMNS = FACT_COLUMNS + [
    "movie_title", "release_year", "genres", "director", "country", "imdb_id", "imdb_rating", "imdb_votes",
    "distributor_name",
]

# Placeholder attribute value the provider uses for "not available".
NOT_AVAILABLE = "N/A"


def silver_revenue(store: DataFrame) -> DataFrame:
    """Cleaned revenue rows: renamed columns, audit columns dropped, distributor cleaned."""
    return store.select(
        F.col("id").alias("revenue_id"),
        "source_movie_id",
        F.col("date").alias("revenue_date"),
        F.col("title").alias("source_title"),
        "revenue",
        "theaters",
        clean_distributor("distributor").alias("distributor"),
    )


def latest_successful_attempt(log: DataFrame) -> DataFrame:
    """Per entity, its newest final successful attempt (by request time, load time, attempt id).

    A later failure never hides a success because only successes are ranked.
    """
    ok = log.where((F.col("outcome") == SUCCEEDED) & F.col("is_final"))
    order = F.struct(
        F.col("requested_at").isNotNull(), "requested_at",
        F.col("loaded_at").isNotNull(), "loaded_at",
        F.col("attempt_id").isNotNull(), "attempt_id",
    )
    cols = [c for c in log.columns if c != "source_movie_id"]
    best = ok.groupBy("source_movie_id").agg(F.max_by(F.struct(*cols), order).alias("a"))
    return best.select("source_movie_id", *[F.col(f"a.{c}").alias(c) for c in cols])


def _not_available_to_null(value):
    return F.when(value != NOT_AVAILABLE, value)


def extract_attributes(attempts: DataFrame) -> DataFrame:
    """Movie attributes from each kept attempt's payload.

    Fields are read only when they are JSON scalars; 'N/A' genre, director and
    country become NULL; a year must be an integer, a rating a decimal, and
    votes may carry thousands separators.
    """
    p = F.col("payload")
    year = scalar_field(p, "Year")
    rating = scalar_field(p, "imdbRating")
    votes = F.replace(scalar_field(p, "imdbVotes"), F.lit(","), F.lit(""))
    return attempts.select(
        "source_movie_id",
        F.col("requested_title").alias("source_title"),
        scalar_field(p, "imdbID").alias("imdb_id"),
        scalar_field(p, "Title").alias("omdb_title"),
        F.when(year.rlike(r"^-?[0-9]+\z"), year.try_cast("bigint")).alias("release_year"),
        _not_available_to_null(scalar_field(p, "Genre")).alias("genres"),
        _not_available_to_null(scalar_field(p, "Director")).alias("director"),
        _not_available_to_null(scalar_field(p, "Country")).alias("country"),
        F.when(rating.rlike(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*\z"),
               rating.try_cast("decimal(38,9)")).alias("imdb_rating"),
        F.when(votes.rlike(r"^-?[0-9]+\z"), votes.try_cast("bigint")).alias("imdb_votes"),
        F.col("requested_at").alias("omdb_fetched_at"),
    )


def silver_movies(log: DataFrame) -> DataFrame:
    """Enriched movies: attributes of each movie's latest successful payload."""
    return extract_attributes(latest_successful_attempt(log)).select(*SILVER_MOVIES_COLUMNS)


def dim_movie(movies: DataFrame) -> DataFrame:
    """Movie dimension: enriched movies only; the provider's title wins over the source title."""
    return movies.select(
        F.col("source_movie_id").alias("movie_key"),
        "source_title",
        F.coalesce("omdb_title", "source_title").alias("movie_title"),
        "imdb_id", "release_year", "genres", "director", "country", "imdb_rating", "imdb_votes",
    )


def dim_distributor(silver: DataFrame) -> DataFrame:
    """One row per distinct cleaned distributor (NULL included) with its key and display name.

    A NULL distributor and one literally named 'Unknown' stay two rows with the
    same name and different keys.
    """
    names = silver.select("distributor").distinct()
    return names.select(
        distributor_key(F.col("distributor")).alias("distributor_key"),
        distributor_label("distributor").alias("distributor_name"),
    )


def fact_daily_revenue(silver: DataFrame) -> DataFrame:
    """One fact row per revenue row with its movie key and computed distributor key."""
    return silver.select(
        "revenue_id",
        F.col("source_movie_id").alias("movie_key"),
        distributor_key(F.col("distributor")).alias("distributor_key"),
        "revenue_date", "revenue", "theaters",
    )


def first_source_title(silver: DataFrame) -> DataFrame:
    """Per movie key, the source title of its earliest row (by date, then revenue id)."""
    keyed = silver.where(F.col("source_movie_id").isNotNull())
    first = keyed.groupBy("source_movie_id").agg(
        F.min_by("source_title", F.struct("revenue_date", "revenue_id")).alias("source_title")
    )
    return first


def movie_titles(dim: DataFrame, first_titles: DataFrame) -> DataFrame:
    """Display title and attributes per known movie key: dimension title, else first source title."""
    attrs = dim.select(
        "movie_key", F.col("movie_title").alias("_dim_title"),
        "release_year", "genres", "director", "country", "imdb_id", "imdb_rating", "imdb_votes",
    )
    firsts = first_titles.select(F.col("source_movie_id").alias("movie_key"), F.col("source_title").alias("_first_title"))
    return attrs.join(firsts, "movie_key", "full_outer").select(
        "movie_key",
        F.coalesce("_dim_title", "_first_title").alias("_known_title"),
        "release_year", "genres", "director", "country", "imdb_id", "imdb_rating", "imdb_votes",
    )


def title_fallback(movie_key, known_title):
    """Known title, else 'Unknown movie [<key>]', or '[missing ID]' for a NULL key."""
    return F.coalesce(
        known_title,
        F.concat(F.lit("Unknown movie ["), F.coalesce(movie_key.cast("string"), F.lit("missing ID")), F.lit("]")),
    )


def report_movie_revenue(fact: DataFrame, dim_movies: DataFrame, dim_distributors: DataFrame,
                         first_titles: DataFrame) -> DataFrame:
    """Reporting view: every fact row with movie attributes and title and distributor fallbacks."""
    movies = movie_titles(dim_movies, first_titles)
    names = dim_distributors.select("distributor_key", F.col("distributor_name").alias("_dist_name"))
    joined = fact.join(movies, "movie_key", "left").join(names, "distributor_key", "left")
    return joined.select(
        *FACT_COLUMNS,
        title_fallback(F.col("movie_key"), F.col("_known_title")).alias("movie_title"),
        "release_year", "genres", "director", "country", "imdb_id", "imdb_rating", "imdb_votes",
        F.coalesce("_dist_name", F.lit("Unknown")).alias("distributor_name"),
    )


def build_layers(store: DataFrame, log: DataFrame) -> dict[str, DataFrame]:
    """All silver and gold tables and the report, as lazy DataFrames keyed by table name."""
    silver = silver_revenue(store)
    movies = silver_movies(log)
    dmovie = dim_movie(movies)
    ddist = dim_distributor(silver)
    fact = fact_daily_revenue(silver)
    firsts = first_source_title(silver)
    return {
        "silver_revenue": silver,
        "silver_movies": movies,
        "dim_movie": dmovie,
        "dim_distributor": ddist,
        "fact_daily_revenue": fact,
        "first_source_title": firsts,
        "report_movie_revenue": report_movie_revenue(fact, dmovie, ddist, firsts),
    }
