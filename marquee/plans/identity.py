"""Jobs that derive movie identities and register them in the work queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import identity, remakes
from marquee.plans.common import table, tables
from marquee.schemas import FETCH_CONTROL
from marquee.session import work_dir
from marquee.sources.sinks import partitioned_table_sink, read_back


def movie_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's first revenue row and its stable 64-bit movie key."""
    return identity.derive_identities(table(spark, data_dir, "revenue_store")).select(*identity.IDENTITY_COLUMNS)


def identity_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys standing for more than one identity across new identities and the work queue."""
    store, control = tables(spark, data_dir, "revenue_store", "fetch_control")
    return identity.key_collisions(identity.derive_identities(store), control)


def written_identities(spark: SparkSession, store: DataFrame, path: str) -> DataFrame:
    """The store's identities, written to ``path`` and read back.

    A join with the result of a grouping keeps that grouping's partitions, which
    adaptive execution can't split; a join with a table can split a hot title.
    """
    identities = identity.derive_identities(store)
    identities.write.parquet(path)
    return spark.read.schema(identities.schema).parquet(path)


def stamp_movie_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revenue row with the current key of its exact title."""
    store = table(spark, data_dir, "revenue_store")
    return identity.stamp_keys(store, written_identities(spark, store, work_dir(spark, "identities")))


def register_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register titles and return the next work queue; the restamped store is written too."""
    store, control = tables(spark, data_dir, "revenue_store", "fetch_control")
    out = work_dir(spark, "register_movies")
    identities = written_identities(spark, store, f"{out}/identities")
    stamped, next_control = identity.register_movies(store, control, identities)
    partitioned_table_sink(stamped, f"{out}/revenue_store", time_col="date", cluster_by=["id"])
    next_control.write.parquet(f"{out}/fetch_control")
    return read_back(spark, f"{out}/fetch_control", FETCH_CONTROL.fieldNames(), FETCH_CONTROL)


def orphaned_control_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work-queue rows whose key is on no revenue row (identities left behind by re-keying)."""
    control, store = tables(spark, data_dir, "fetch_control", "revenue_store")
    return identity.orphaned_control_rows(control, store)


def separate_remakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's movies with keys of their own; the store is written with them, and new movies join the work queue."""
    store, control = tables(spark, data_dir, "revenue_store", "fetch_control")
    out = work_dir(spark, "separate_remakes")
    movies = remakes.separate_remakes(store)
    movies.write.parquet(f"{out}/movies")
    movies = spark.read.schema(movies.schema).parquet(f"{out}/movies")
    identity.stop_on_collision(movies, control)
    partitioned_table_sink(remakes.stamp_movies(store, movies), f"{out}/revenue_store.parquet", time_col="date", cluster_by=["id"])
    identity.register_entities(control, movies).write.parquet(f"{out}/fetch_control.parquet")
    return movies
