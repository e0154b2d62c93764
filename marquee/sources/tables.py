"""Reading declared tables with their fixed schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files).
It is always read with its declared schema, so columns keep their types and a
projection only scans the columns it needs. In the folder of a job that works in
steps, a table lies where its record says, whole or month by month. A table that does not exist yet reads
as empty, which lets a first run start from nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import REQUIRED_COLUMNS, TABLES
from marquee.sources.months import MONTH_LIST, read_months
from marquee.sources.steps import Steps


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema; empty when missing."""
    schema = schema or TABLES[name]
    try:
        return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
    for path in Steps(spark, root).started(name):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return read_months(spark, listed_months(spark, root, name), schema)


def months_step(name: str) -> str:
    """The step that lists the month folders of table ``name``."""
    return f"{name}_months"


def listed_months(spark: SparkSession, root: str, name: str) -> list[Row]:
    """The month folders of table ``name`` in a job's folder; none if it isn't kept by month."""
    return [row for path in Steps(spark, root).started(months_step(name)) for row in spark.read.schema(MONTH_LIST).parquet(path).collect()]


def null_violations(df: DataFrame, table_name: str, required: list[str] | None = None) -> DataFrame:
    """One row per required column with its count of NULL values (empty strings are not NULL).

    All counts come from a single scan of the table.
    """
    required = required if required is not None else REQUIRED_COLUMNS[table_name]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    pairs = ", ".join(f"'{c}', `{c}`" for c in required)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(required)}, {pairs}) as (column_name, null_count)"),
    ).select("table_name", "column_name", F.col("null_count").cast("bigint"))


def contract_table_scan(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Read a declared table and report its NOT NULL violations."""
    df = read_table(spark, root, name)
    return df, null_violations(df, name)
