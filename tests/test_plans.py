"""Physical-plan checks: no Python in the hot path, pushdown and pruning reach the scans,
and no window runs over a single partition of unbounded input."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql.types import DateType, StructField, StructType

from marquee.operators import marts
from marquee.plans import enrich, identity, marts as mart_jobs, reports
from marquee.plans.common import tables
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_JOBS = {
    "report_movie_revenue": mart_jobs.report_movie_revenue,
    "quality_daily": mart_jobs.quality_daily,
    "quality_summary": mart_jobs.quality_summary,
    "silver_movies": mart_jobs.silver_movies,
    "revenue_trend_monthly": reports.revenue_trend_monthly,
    "top_movies_by_month": reports.top_movies_by_month,
    "movie_cumulative_revenue": reports.movie_cumulative_revenue,
    "revenue_by_genre": reports.revenue_by_genre,
    "distributor_monthly_share": reports.distributor_monthly_share,
    "provider_lookup": enrich.provider_lookup,
    "batch_integrity_violations": enrich.batch_integrity_violations,
    "stamp_movie_keys": identity.stamp_movie_keys,
    "register_inputs": identity.identity_key_collisions,
}


def unpartitioned_windows(text: str) -> int:
    """Window nodes of a formatted plan whose partition spec is empty."""
    count = 0
    blocks = text.split("\n\n")
    for block in blocks:
        lines = block.strip().splitlines()
        if lines and lines[0].endswith(") Window"):
            arguments = next((ln for ln in lines if ln.startswith("Arguments:")), "")
            if "], [], [" in arguments:
                count += 1
    return count


def tree_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_no_python_and_no_single_partition_window(spark, data_dir, name):
    text = plan_text(LAZY_JOBS[name](spark, data_dir))
    assert not any(node in text for node in PYTHON_NODES), name
    assert unpartitioned_windows(text) == 0, name


def test_period_filter_reaches_the_scan(spark, data_dir):
    text = plan_text(reports.revenue_trend_daily(spark, data_dir))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2023-01-01), LessThanOrEqual(date,2023-12-31)" \
        in text.replace("\n", " ")


def test_projection_prunes_scan_columns(spark, data_dir):
    text = plan_text(mart_jobs.dim_distributor(spark, data_dir))
    assert "ReadSchema: struct<distributor:string>" in text


def test_ranking_window_only_sees_the_top_rows(spark, data_dir):
    text = plan_text(reports.movie_ranking(spark, data_dir))
    assert "TakeOrderedAndProject" in text


def nearest_join_above(tree: str, table: str) -> str:
    lines = tree.splitlines()
    scan = next(i for i, ln in enumerate(lines) if "FileScan" in ln and table in ln)
    return next(ln for ln in reversed(lines[:scan]) if "Join " in ln)


def test_first_and_latest_rows_aggregate_instead_of_ranking(spark, data_dir):
    store, log = tables(spark, data_dir, "revenue_store", "fetch_attempts")
    for df in (marts.first_source_title(marts.silver_revenue(store)), marts.latest_successful_attempt(log)):
        text = plan_text(df)
        assert "Window" not in text
        assert "partial_min_by" in text or "partial_max_by" in text


def test_a_lookup_drops_other_answers_before_reading_their_bodies(spark, data_dir):
    assert "LeftSemi" in nearest_join_above(tree_text(enrich.provider_lookup(spark, data_dir)), "provider_responses")


@pytest.mark.parametrize("name", ["quality_daily", "fact_coverage"])
def test_quality_checks_sum_rows_before_joining_them(spark, data_dir, name):
    """A movie with a third of all rows must not reach the join row by row."""
    lines = tree_text(getattr(mart_jobs, name)(spark, data_dir)).splitlines()
    joins = [i for i, ln in enumerate(lines) if "Join [" in ln]
    store_scan = next(i for i, ln in enumerate(lines) if "revenue_store" in ln)
    assert joins and any("HashAggregate" in ln for ln in lines[joins[-1]:store_scan]), "\n".join(lines)
