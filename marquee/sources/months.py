"""Tables kept month by month, so that a job writes only the months that it changes.

A table is a list of folders, one for each month. Nothing is overwritten: changed
months go into new folders, and a new list names them beside the folders of all
other months. Until that list is saved, and for whoever reads the old one, the
table stays as it was. The old folders must be kept as long as a list names them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from marquee.sources.sinks import partitioned_table_sink

MONTH_LIST = "month date, folder string"
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for rows without a partition value


def write_months(df: DataFrame, path: str, time_col: str, cluster_by: list[str], kept: list[Row] = (),
                 rebalance: bool = True) -> DataFrame:
    """Write ``df`` into a new folder for each of its months; returns the table's list, those ``kept`` included.

    Rows that were read month by month need no ``rebalance``.
    """
    spark = df.sparkSession
    partitioned_table_sink(df, path, time_col=time_col, cluster_by=cluster_by, partition_col="month", rebalance=rebalance)
    written = spark.read.schema(StructType([*df.schema, StructField("month", DateType())])).parquet(path)
    months = [r["month"] for r in written.select("month").distinct().collect()]
    return month_list(spark, [*kept, *((month, f"{path}/month={month or NO_MONTH}") for month in months)])


def month_list(spark: SparkSession, months: list) -> DataFrame:
    return spark.createDataFrame(months, MONTH_LIST).coalesce(1)


def read_months(spark: SparkSession, months: list[Row], schema: StructType) -> DataFrame:
    """The rows of the listed months."""
    folders = [r["folder"] for r in months]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
