"""Jobs that build the silver and gold layers and the quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from marquee.operators import marts, quality
from marquee.plans.common import table, tables
from marquee.schemas import REVENUE_STORE
from marquee.session import work_dir
from marquee.sources.months import read_months, write_months
from marquee.sources.sinks import partitioned_table_sink, read_back
from marquee.sources.steps import Steps
from marquee.sources.tables import listed_months, months_step, read_table


def _layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    store, log = tables(spark, data_dir, "revenue_store", "fetch_attempts")
    return marts.build_layers(store, log)


def silver_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned revenue rows (renamed, audit columns dropped, distributor cleaned), written by month and movie."""
    silver = marts.silver_revenue(table(spark, data_dir, "revenue_store"))
    out = work_dir(spark, "silver_revenue")
    partitioned_table_sink(silver, out, time_col="revenue_date", cluster_by=["source_movie_id"])
    return read_back(spark, out, marts.SILVER_REVENUE_COLUMNS, silver.schema)


def latest_successful_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's newest final successful lookup."""
    latest = marts.latest_successful_attempt(table(spark, data_dir, "fetch_attempts"))
    return latest.select("source_movie_id", "attempt_id", "requested_at", "loaded_at")


def silver_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie attributes from each movie's latest successful payload."""
    return marts.silver_movies(table(spark, data_dir, "fetch_attempts"))


def dim_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie dimension over enriched movies."""
    return marts.dim_movie(marts.silver_movies(table(spark, data_dir, "fetch_attempts")))


def dim_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distributor dimension: one row per distinct cleaned distributor."""
    return marts.dim_distributor(marts.silver_revenue(table(spark, data_dir, "revenue_store")))


def fact_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue fact, written partitioned by month and clustered by its keys."""
    fact = marts.fact_daily_revenue(marts.silver_revenue(table(spark, data_dir, "revenue_store")))
    out = work_dir(spark, "fact_daily_revenue")
    partitioned_table_sink(fact, out, time_col="revenue_date", cluster_by=["movie_key", "distributor_key"])
    return read_back(spark, out, marts.FACT_COLUMNS, fact.schema)


def first_source_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie key's title from its earliest revenue row."""
    return marts.first_source_title(marts.silver_revenue(table(spark, data_dir, "revenue_store")))


def report_movie_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting view: every fact row with both dimensions and title fallbacks."""
    return _layers(spark, data_dir)["report_movie_revenue"]


def write_marts(spark: SparkSession, layers: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write the silver and gold tables under ``root`` and rebuild the reports over them.

    Revenue tables are partitioned by month and clustered by their keys. The
    reports are views (lazy DataFrames) over the written tables.
    """
    partitioned_table_sink(layers["silver_revenue"], f"{root}/silver_revenue", time_col="revenue_date",
                           cluster_by=["source_movie_id"])
    layers["silver_movies"].write.parquet(f"{root}/silver_movies")
    layers["dim_movie"].write.parquet(f"{root}/dim_movie")
    layers["dim_distributor"].write.parquet(f"{root}/dim_distributor")
    partitioned_table_sink(layers["fact_daily_revenue"], f"{root}/fact_daily_revenue", time_col="revenue_date",
                           cluster_by=["movie_key", "distributor_key"])
    return read_marts(spark, layers, root)


def read_marts(spark: SparkSession, layers: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """The tables that ``write_marts`` left under ``root``, and the reports over them. ``layers`` only give schemas."""
    silver = read_back(spark, f"{root}/silver_revenue", marts.SILVER_REVENUE_COLUMNS, layers["silver_revenue"].schema)
    movies = read_back(spark, f"{root}/silver_movies", marts.SILVER_MOVIES_COLUMNS, layers["silver_movies"].schema)
    dmovie = read_back(spark, f"{root}/dim_movie", marts.DIM_MOVIE_COLUMNS, layers["dim_movie"].schema)
    ddist = read_back(spark, f"{root}/dim_distributor", ["distributor_key", "distributor_name"],
                      layers["dim_distributor"].schema)
    # The month column stays on the fact so period filters can prune partitions.
    fact = read_back(spark, f"{root}/fact_daily_revenue", marts.FACT_COLUMNS + ["revenue_date_month"],
                     StructType([*layers["fact_daily_revenue"].schema, StructField("revenue_date_month", DateType())]))
    return _with_reports(silver, movies, dmovie, ddist, fact)


def _with_reports(silver: DataFrame, movies: DataFrame, dmovie: DataFrame, ddist: DataFrame, fact: DataFrame) -> dict[str, DataFrame]:
    firsts = marts.first_source_title(silver)
    return {
        "silver_revenue": silver, "silver_movies": movies, "dim_movie": dmovie, "dim_distributor": ddist,
        "fact_daily_revenue": fact, "first_source_title": firsts,
        "report_movie_revenue": marts.report_movie_revenue(fact, dmovie, ddist, firsts),
        "quality_daily": quality.quality_daily(silver, movies),
    }


def refresh_marts(spark: SparkSession, steps: Steps, state_dir: str, log: DataFrame) -> dict[str, DataFrame]:
    """The silver and gold tables of a run and the reports over them, brought up to date from those in ``state_dir``.

    A revenue row's silver and fact rows depend on that row alone. So the run
    makes them only for the months of the store that it wrote itself, and lists
    the earlier folders for all others. Use ``build_marts`` to make every month
    again, such as after a change of the cleaning rules.
    """
    now = listed_months(spark, steps.root, "revenue_store")
    before = listed_months(spark, state_dir, "revenue_store")

    def by_month(name: str, cluster_by: list[str]) -> DataFrame:
        made = {m["month"]: m for m in listed_months(spark, state_dir, name)}
        # A month without its mart, as after a run that stopped early, is made now.
        kept = {m["month"]: made[m["month"]] for m in now if m in before and m["month"] in made}
        store = read_months(spark, [m for m in now if m["month"] not in kept], REVENUE_STORE)
        layer = marts.build_layers(store, log)[name]
        steps.table(months_step(name), lambda: write_months(
            layer, steps.new_path(name), "revenue_date", cluster_by, list(kept.values()), rebalance=False))
        return read_table(spark, steps.root, name, layer.schema)

    silver = by_month("silver_revenue", ["source_movie_id"])
    fact = by_month("fact_daily_revenue", ["movie_key", "distributor_key"])
    movies = steps.table("silver_movies", lambda: marts.silver_movies(log))
    dmovie = steps.table("dim_movie", lambda: marts.dim_movie(movies))
    ddist = steps.table("dim_distributor", lambda: marts.dim_distributor(silver))
    return _with_reports(silver, movies, dmovie, ddist, fact)


def publish_views(built: dict[str, DataFrame], store: DataFrame) -> None:
    """Register the reports as temporary views for SQL users and dashboards."""
    built["report_movie_revenue"].createOrReplaceTempView("report_movie_revenue")
    built["quality_daily"].createOrReplaceTempView("report_data_quality_daily")
    quality.quality_summary(
        store, built["silver_revenue"], built["fact_daily_revenue"], built["dim_movie"], built["dim_distributor"]
    ).createOrReplaceTempView("report_data_quality_summary")


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver, gold and the reports in full; return the reporting view's rows."""
    store, log = tables(spark, data_dir, "revenue_store", "fetch_attempts")
    built = write_marts(spark, marts.build_layers(store, log), work_dir(spark, "marts"))
    publish_views(built, store)
    return built["report_movie_revenue"]


def quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data quality of cleaned revenue."""
    layers = _layers(spark, data_dir)
    return quality.quality_daily(layers["silver_revenue"], layers["silver_movies"])


def distributor_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data quality per cleaned distributor, to find whose feed is dirty."""
    layers = _layers(spark, data_dir)
    return quality.distributor_quality_daily(layers["silver_revenue"], layers["silver_movies"])


def layer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, revenue, missing and duplicate ids in the bronze, silver and gold layers."""
    store = table(spark, data_dir, "revenue_store")
    silver = marts.silver_revenue(store)
    return quality.all_layer_stats(store, silver, marts.fact_daily_revenue(silver))


def dimension_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated keys of both dimensions."""
    layers = _layers(spark, data_dir)
    return quality.dimension_key_integrity(layers["dim_movie"], layers["dim_distributor"])


def entity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source movies with and without a movie dimension row."""
    layers = _layers(spark, data_dir)
    return quality.entity_coverage(layers["silver_revenue"], layers["dim_movie"])


def fact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows and revenue lacking a movie key or a dimension row."""
    layers = _layers(spark, data_dir)
    return quality.fact_coverage(layers["fact_daily_revenue"], layers["dim_movie"], layers["dim_distributor"])


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row reconciling all layers."""
    store, log = tables(spark, data_dir, "revenue_store", "fetch_attempts")
    layers = marts.build_layers(store, log)
    return quality.quality_summary(store, layers["silver_revenue"], layers["fact_daily_revenue"],
                                   layers["dim_movie"], layers["dim_distributor"])
