"""Movies that share a title, such as remakes, told apart by the years between their revenue rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.keys import movie_key

#: A title's next movie begins after more days without revenue than this.
GAP_DAYS = 3650


def separate_remakes(store: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Each title's movies in order of date, with keys, first rows and revenue.

    No gap fits into a period of ``gap_days`` + 1 days, so rows are summed by title
    and period first. A title's window then has a row for each period at most.
    The first movie of a title has the key that the title has.
    """
    order = F.when(F.col("date").isNotNull(), F.struct("date", "id"))
    periods = store.where("title IS NOT NULL").groupBy("title", F.floor(F.unix_date("date") / (gap_days + 1)).alias("period")).agg(
        F.min("date").alias("from"), F.max("date").alias("to"), F.min_by(F.struct("distributor"), order).alias("first"),
        F.count("*").alias("n"), F.sum("revenue").alias("revenue"),
    )
    by_title = Window.partitionBy("title").orderBy("period")
    begins = F.datediff("from", F.lag("to").over(by_title)) > gap_days
    numbered = periods.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("bigint"))
    movies = numbered.withColumn("movie_no", F.sum("begins").over(by_title)).groupBy("title", "movie_no").agg(
        F.min("from").alias("first_revenue_date"),
        F.min_by("first", "from")["distributor"].alias("first_distributor"),
        F.max("to").alias("last_revenue_date"),
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,9)").alias("revenue"),
    )
    return movies.select(
        F.col("title").alias("source_title"), "movie_no",
        movie_key(F.col("title"), F.col("first_revenue_date"), F.col("first_distributor")).alias("source_movie_id"),
        "first_revenue_date", "first_distributor", F.year("first_revenue_date").cast("bigint").alias("estimated_release_year"),
        "last_revenue_date", "row_count", "revenue",
    )


def stamp_movies(store: DataFrame, movies: DataFrame) -> DataFrame:
    """Give every revenue row the key of its title's movie at its date.

    Tasks keep their movies in a hash table, so the rows need no sorting.
    """
    keys = movies.select(F.col("source_title").alias("title"), "first_revenue_date", "last_revenue_date", F.col("source_movie_id").alias("own_key"))
    own = (store["title"] == keys["title"]) & store["date"].between(keys["first_revenue_date"], keys["last_revenue_date"])
    joined = store.join(keys.hint("shuffle_hash"), own, "left")
    return joined.select(*(F.coalesce("own_key", store[c]).alias(c) if c == "source_movie_id" else store[c] for c in store.columns))
