"""Dashboard jobs: trends, rankings, movie series and approximate profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import marts, reports
from marquee.plans.common import PERIOD_END, PERIOD_START, table, tables
from marquee.session import work_dir


def _star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    store, log = tables(spark, data_dir, "revenue_store", "fetch_attempts")
    layers = marts.build_layers(store, log)
    layers["titles"] = marts.movie_titles(layers["dim_movie"], layers["first_source_title"])
    return layers


def revenue_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, rows, movies and distributors per calendar month."""
    s = _star(spark, data_dir)
    return reports.revenue_trend_monthly(s["fact_daily_revenue"], s["dim_distributor"])


def revenue_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, rows and movies per day of the reporting period."""
    s = _star(spark, data_dir)
    return reports.revenue_trend_daily(s["fact_daily_revenue"], PERIOD_START, PERIOD_END)


def movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten movies by revenue in the reporting period, unmatched movies included."""
    s = _star(spark, data_dir)
    return reports.movie_ranking(s["fact_daily_revenue"], s["titles"], PERIOD_START, PERIOD_END, 10)


def distributor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten distributors by revenue in the reporting period."""
    s = _star(spark, data_dir)
    return reports.distributor_ranking(s["fact_daily_revenue"], s["dim_distributor"], PERIOD_START, PERIOD_END, 10)


def top_movies_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-grossing movies of every month."""
    s = _star(spark, data_dir)
    return reports.top_movies_by_month(s["fact_daily_revenue"], s["titles"], 5)


def distributor_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distributor's monthly revenue and share of the month."""
    s = _star(spark, data_dir)
    return reports.distributor_monthly_share(s["fact_daily_revenue"], s["dim_distributor"])


def movie_cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running gross per movie and day."""
    s = _star(spark, data_dir)
    return reports.movie_cumulative_revenue(s["fact_daily_revenue"])


def movie_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's daily revenue and theater series with title and ratings."""
    s = _star(spark, data_dir)
    return reports.movie_daily_series(s["fact_daily_revenue"], s["titles"])


def revenue_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per provider genre."""
    s = _star(spark, data_dir)
    return reports.revenue_by_genre(s["fact_daily_revenue"], s["dim_movie"])


def approx_distinct_titles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct titles per month."""
    return reports.approx_distinct_titles_by_month(table(spark, data_dir, "revenue_store"))


def approx_revenue_quantiles_by_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 of row revenue per distributor."""
    return reports.approx_revenue_quantiles_by_distributor(table(spark, data_dir, "revenue_store"))


def movie_first_week_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's revenue in its first seven days, the opening figure of the detail page."""
    s = _star(spark, data_dir)
    return reports.first_week_revenue(s["fact_daily_revenue"], s["titles"])


def revenue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's runs of days with revenue rows and the gaps between, to spot missing data and re-releases."""
    s = _star(spark, data_dir)
    return reports.revenue_gaps(s["fact_daily_revenue"], s["titles"])


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by month and distributor with all subtotals, the data behind a pivot table."""
    return reports.revenue_cube(marts.silver_revenue(table(spark, data_dir, "revenue_store")))


def stored_title_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated titles on screen in each month and in the year that ends with it.

    Monthly sketches are written once; a period of any length then reads them
    and not the revenue rows.
    """
    out = work_dir(spark, "title_sketches")
    sketches = reports.title_sketches(table(spark, data_dir, "revenue_store"))
    sketches.write.parquet(out)
    return reports.titles_on_screen(spark.read.schema(sketches.schema).parquet(out))
