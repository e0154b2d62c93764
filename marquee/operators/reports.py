"""Dashboard reports over the revenue fact.

Every report answers the same question as the reporting view (every fact row,
unmatched movies included), but movie and distributor attributes depend only
on their keys, so revenue is first aggregated by key (combined map-side) and
attributes are attached to the much smaller aggregate. Windows only ever run
over pre-aggregated rows, so a hot movie contributes one row per day, not one
per revenue row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import clean_distributor, distributor_label, strip_unicode
from marquee.operators.marts import title_fallback

MONEY = "decimal(38,9)"


def month_of(day: Column) -> Column:
    return F.trunc(day, "month")


# Month partition column of a fact written by month (see ``sources.sinks``).
FACT_MONTH_COLUMN = "revenue_date_month"


def in_period(day: Column, start, end) -> Column:
    return (day >= F.lit(start)) & (day <= F.lit(end))


def period_rows(fact: DataFrame, start, end) -> DataFrame:
    """Fact rows dated within [start, end].

    When the fact is a month-partitioned table, the matching month predicate is
    added too, so only the period's partitions are listed and read.
    """
    rows = fact.where(in_period(F.col("revenue_date"), start, end))
    if FACT_MONTH_COLUMN in fact.columns:
        rows = rows.where(in_period(F.col(FACT_MONTH_COLUMN), F.trunc(F.lit(start), "month"), end))
    return rows


def _titles(titles: DataFrame) -> DataFrame:
    """Key → display title lookup (``movie_titles`` output)."""
    return titles.select("movie_key", "_known_title")


def _attach_title(df: DataFrame, titles: DataFrame) -> DataFrame:
    joined = df.join(_titles(titles), "movie_key", "left")
    return joined.withColumn("movie_title", title_fallback(F.col("movie_key"), F.col("_known_title"))).drop("_known_title")


def _names(dim_distributors: DataFrame) -> DataFrame:
    return dim_distributors.select("distributor_key", F.col("distributor_name").alias("_name"))


def _attach_name(df: DataFrame, dim_distributors: DataFrame) -> DataFrame:
    joined = df.join(_names(dim_distributors), "distributor_key", "left")
    return joined.withColumn("distributor_name", F.coalesce("_name", F.lit("Unknown"))).drop("_name")


def revenue_trend_daily(fact: DataFrame, start, end) -> DataFrame:
    """Per day of the period with rows: revenue, rows and distinct movies."""
    rows = period_rows(fact, start, end)
    return rows.groupBy("revenue_date").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_distinct("movie_key").cast("bigint").alias("movie_count"),
    )


def revenue_trend_monthly(fact: DataFrame, dim_distributors: DataFrame) -> DataFrame:
    """Per calendar month: revenue, rows, distinct movies and distinct distributor names."""
    per_key = fact.groupBy(month_of(F.col("revenue_date")).alias("month"), "movie_key", "distributor_key").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("row_count")
    )
    named = _attach_name(per_key, dim_distributors)
    return named.groupBy("month").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.count_distinct("movie_key").cast("bigint").alias("movie_count"),
        F.count_distinct("distributor_name").cast("bigint").alias("distributor_count"),
    )


def movie_ranking(fact: DataFrame, titles: DataFrame, start, end, k: int = 10) -> DataFrame:
    """Top ``k`` movies by revenue in the period; a NULL key is one group; ties by key, NULL last."""
    per_movie = period_rows(fact, start, end).groupBy("movie_key").agg(
        F.sum("revenue").cast(MONEY).alias("revenue")
    )
    top = per_movie.orderBy(F.col("revenue").desc(), F.col("movie_key").asc_nulls_last()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("movie_key").asc_nulls_last()))
    )
    return _attach_title(ranked, titles).select(
        F.col("rank").cast("bigint"), "movie_key", "movie_title", "revenue"
    )


def distributor_ranking(fact: DataFrame, dim_distributors: DataFrame, start, end, k: int = 10) -> DataFrame:
    """Top ``k`` distributor names by revenue in the period ('Unknown' merges missing names)."""
    per_key = period_rows(fact, start, end).groupBy("distributor_key").agg(
        F.sum("revenue").alias("revenue")
    )
    per_name = _attach_name(per_key, dim_distributors).groupBy("distributor_name").agg(
        F.sum("revenue").cast(MONEY).alias("revenue")
    )
    order = [F.col("revenue").desc(), F.col("distributor_name").asc()]
    top = per_name.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "distributor_name", "revenue"
    )


def top_movies_by_month(fact: DataFrame, titles: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-grossing movies of every month (NULL key one group, ties by key)."""
    per = fact.groupBy(month_of(F.col("revenue_date")).alias("month"), "movie_key").agg(
        F.sum("revenue").cast(MONEY).alias("revenue")
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("movie_key").asc_nulls_last())
    top = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return _attach_title(top, titles).select(
        "month", F.col("rank").cast("bigint"), "movie_key", "movie_title", "revenue"
    )


def distributor_monthly_share(fact: DataFrame, dim_distributors: DataFrame) -> DataFrame:
    """Each distributor name's monthly revenue and share of the month's total (NULL when it is 0)."""
    per_key = fact.groupBy(month_of(F.col("revenue_date")).alias("month"), "distributor_key").agg(
        F.sum("revenue").alias("revenue")
    )
    per_name = _attach_name(per_key, dim_distributors).groupBy("month", "distributor_name").agg(
        F.sum("revenue").cast(MONEY).alias("revenue")
    )
    total = F.sum("revenue").over(Window.partitionBy("month"))
    return per_name.withColumn(
        "share", F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    ).select("month", "distributor_name", "revenue", "share")


def movie_cumulative_revenue(fact: DataFrame) -> DataFrame:
    """Per movie and day: daily revenue, running total to date and day number since its first day."""
    daily = fact.where(F.col("movie_key").isNotNull()).groupBy("movie_key", "revenue_date").agg(
        F.sum("revenue").cast(MONEY).alias("daily_revenue")
    )
    by_movie = Window.partitionBy("movie_key")
    running = by_movie.orderBy("revenue_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "movie_key", "revenue_date", "daily_revenue",
        F.sum("daily_revenue").over(running).cast(MONEY).alias("cumulative_revenue"),
        (F.datediff("revenue_date", F.min("revenue_date").over(by_movie)) + 1).cast("bigint").alias("day_number"),
    )


def movie_daily_series(fact: DataFrame, titles: DataFrame) -> DataFrame:
    """Per movie (NULL key one movie) and day: revenue, greatest theaters, rows, title and ratings.

    Theaters, ratings and votes are never summed across rows or days.
    """
    daily = fact.groupBy("movie_key", "revenue_date").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.max("theaters").alias("theaters"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
    )
    attrs = titles.select("movie_key", "_known_title", "imdb_rating", "imdb_votes")
    joined = daily.join(attrs, "movie_key", "left")
    return joined.select(
        "movie_key", "revenue_date",
        title_fallback(F.col("movie_key"), F.col("_known_title")).alias("movie_title"),
        "revenue", "theaters", "row_count", "imdb_rating", "imdb_votes",
    )


def revenue_by_genre(fact: DataFrame, dim_movies: DataFrame) -> DataFrame:
    """Per provider genre: revenue of movies listing it (full revenue under each genre) and movies."""
    per_movie = fact.where(F.col("movie_key").isNotNull()).groupBy("movie_key").agg(F.sum("revenue").alias("revenue"))
    genres = dim_movies.where(F.col("genres").isNotNull()).select(
        "movie_key",
        F.array_distinct(
            F.filter(F.transform(F.split("genres", ","), strip_unicode),
                     lambda g: g != "")
        ).alias("genre_list"),
    )
    exploded = per_movie.join(genres, "movie_key").select("movie_key", "revenue", F.explode("genre_list").alias("genre"))
    return exploded.groupBy("genre").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.count_distinct("movie_key").cast("bigint").alias("movie_count"),
    )


def approx_distinct_titles_by_month(store: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per month: estimated distinct titles (HyperLogLog++) and the exact row count."""
    return store.groupBy(month_of(F.col("date")).alias("month")).agg(
        F.approx_count_distinct("title", relative_sd).cast("double").alias("approx_titles"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
    )


def approx_revenue_quantiles_by_distributor(store: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Per cleaned distributor name: exact rows and estimated median, p90 and p99 of row revenue.

    Quantile sketches are merged map-side, so a distributor holding a large
    share of rows is summarised in parallel.
    """
    named = store.select(distributor_label(clean_distributor("distributor")).alias("distributor_name"), "revenue")
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return named.groupBy("distributor_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"), q.alias("q")
    ).select(
        "distributor_name", "row_count",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def title_sketches(store: DataFrame, log2_size: int = 14) -> DataFrame:
    """Per month, a sketch of its distinct titles. Sketches of any months can be merged; one takes at most 2^``log2_size`` bytes."""
    return store.groupBy(month_of(F.col("date")).alias("month")).agg(F.hll_sketch_agg("title", log2_size).alias("titles"))


def titles_on_screen(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Per month: estimated distinct titles in it, and in the ``months`` months that end with it, from ``title_sketches``."""
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    ends = sketches.select("month", "titles", later.alias("later")).select(
        F.add_months("month", F.col("later")).alias("month"), "titles", (F.col("later") == 0).alias("own")
    )
    return ends.groupBy("month").agg(
        F.hll_sketch_estimate(F.first(F.when(F.col("own"), F.col("titles")), ignorenulls=True)).alias("approx_titles"),
        F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("approx_titles_in_period"),
    ).where("approx_titles IS NOT NULL")


def revenue_cube(silver: DataFrame) -> DataFrame:
    """Revenue and rows by month and distributor, by each alone, and in total.

    ``by_month`` and ``by_distributor`` say what a row is for, which tells rows
    without a distributor from totals over all of them. Revenue is summed at the
    finest level first, so that only those sums are copied for each level.
    """
    finest = silver.groupBy(month_of(F.col("revenue_date")).alias("month"), "distributor").agg(
        F.sum("revenue").alias("revenue"), F.count("*").alias("row_count")
    )
    return finest.cube("month", "distributor").agg(
        (F.grouping("month") == 0).alias("by_month"),
        (F.grouping("distributor") == 0).alias("by_distributor"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("row_count").alias("row_count"),
    ).select("by_month", "by_distributor", "month", "distributor", "revenue", "row_count")


def first_week_revenue(fact: DataFrame, titles: DataFrame) -> DataFrame:
    """Each movie's revenue in its first seven days on screen, and on how many of them it has rows.

    The fact is summed by movie and day first, so only days meet per movie, and
    titles are attached to one row for each movie.
    """
    days = fact.where("movie_key IS NOT NULL").groupBy("movie_key", "revenue_date").agg(F.sum("revenue").alias("revenue"))
    first = F.min("revenue_date").over(Window.partitionBy("movie_key"))
    week = days.withColumn("first_date", first).where(F.datediff("revenue_date", "first_date") < 7)
    movies = week.groupBy("movie_key").agg(
        F.min("first_date").alias("first_date"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("first_week_revenue"),
        F.count(F.lit(1)).alias("reported_days"),
    )
    return _attach_title(movies, titles).select("movie_key", "movie_title", "first_date", "first_week_revenue", "reported_days")


def revenue_gaps(fact: DataFrame, titles: DataFrame) -> DataFrame:
    """Each movie's unbroken runs of days with rows, and how many days without rows follow.

    Revenue is summed by movie and day first. Days of one run differ from their
    rank by the same amount, so ranks tell runs apart; one shuffle by movie
    serves the ranks, the runs and the gaps.
    """
    days = fact.where("movie_key IS NOT NULL").groupBy("movie_key", "revenue_date").agg(F.sum("revenue").alias("revenue"))
    rank = F.row_number().over(Window.partitionBy("movie_key").orderBy("revenue_date"))
    runs = days.withColumn("run", F.date_sub("revenue_date", rank)).groupBy("movie_key", "run").agg(
        F.min("revenue_date").alias("first_date"),
        F.max("revenue_date").alias("last_date"),
        F.count("*").alias("day_count"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
    )
    following = F.lead("first_date").over(Window.partitionBy("movie_key").orderBy("first_date"))
    gap = (F.datediff(following, "last_date") - 1).cast("bigint")
    return _attach_title(runs.withColumn("gap_days", gap), titles).select(
        "movie_key", "movie_title", "first_date", "last_date", "day_count", "revenue", "gap_days"
    )
