"""Shared settings of the jobs: the run clock, the report period and table loading."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from marquee.session import prepare
from marquee.sources.tables import read_table

# Clock of the current run: the daily job started at 04:00 UTC and the
# enrichment steps act at 06:00 UTC.
RUN_DAY = date(2024, 2, 1)
NOW = datetime(2024, 2, 1, 6, 0, 0, tzinfo=timezone.utc)

# Reporting period of the dashboard rankings and daily trend.
PERIOD_START = date(2023, 1, 1)
PERIOD_END = date(2023, 12, 31)

# Provider credential of the sample tables (a made-up demo key). Responses that
# echo it must be scrubbed before they are stored.
PROVIDER_KEY = "zq7-demo-credential-4411"


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables under ``data_dir`` with their declared schemas."""
    prepare(spark)
    return [read_table(spark, data_dir, n) for n in names]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables(spark, data_dir, name)[0]
