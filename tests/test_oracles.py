"""Every job with a reference SQL statement must return exactly the statement's rows.

Both run over the same Parquet tables: the sf0.01 tables and the small odd set
with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from marquee.plans import (
    enrich, enrich_sql, identity, identity_sql, ingest, ingest_sql, marts, marts_sql, recovery, recovery_sql,
    reports, reports_sql,
)
from tests.conftest import assert_same_rows, data_root, duck

CASES = {
    "revenue_file_validation": (ingest.revenue_file_validation, ingest_sql.REVENUE_FILE_VALIDATION),
    "invalid_revenue_rows": (ingest.invalid_revenue_rows, ingest_sql.INVALID_REVENUE_ROWS),
    "typed_revenue_rows": (ingest.typed_revenue_rows, ingest_sql.TYPED_REVENUE_ROWS),
    "source_profile": (ingest.source_profile, ingest_sql.SOURCE_PROFILE),
    "late_revenue_rows": (ingest.late_revenue_rows, ingest_sql.LATE_REVENUE_ROWS),
    "revenue_change_audit": (ingest.revenue_change_audit, ingest_sql.REVENUE_CHANGE_AUDIT),
    "ingest_revenue_files": (ingest.ingest_revenue_files, ingest_sql.INGEST_REVENUE_FILES),
    "revenue_restatements": (ingest.revenue_restatements, ingest_sql.REVENUE_RESTATEMENTS),
    "revenue_gaps": (reports.revenue_gaps, reports_sql.REVENUE_GAPS),
    "revenue_cube": (reports.revenue_cube, reports_sql.REVENUE_CUBE),
    "store_contract_check": (ingest.store_contract_check, ingest_sql.STORE_CONTRACT_CHECK),
    "movie_identities": (identity.movie_identities, identity_sql.MOVIE_IDENTITIES),
    "identity_key_collisions": (identity.identity_key_collisions, identity_sql.IDENTITY_KEY_COLLISIONS),
    "stamp_movie_keys": (identity.stamp_movie_keys, identity_sql.STAMP_MOVIE_KEYS),
    "register_movies": (identity.register_movies, identity_sql.REGISTER_MOVIES),
    "separate_remakes": (identity.separate_remakes, identity_sql.SEPARATE_REMAKES),
    "orphaned_control_rows": (identity.orphaned_control_rows, identity_sql.ORPHANED_CONTROL_ROWS),
    "classify_provider_responses": (enrich.classify_provider_responses, enrich_sql.CLASSIFY_PROVIDER_RESPONSES),
    "redact_provider_bodies": (enrich.redact_provider_bodies, enrich_sql.REDACT_PROVIDER_BODIES),
    "eligible_work": (enrich.eligible_work, enrich_sql.ELIGIBLE_WORK),
    "provider_lookup": (enrich.provider_lookup, enrich_sql.PROVIDER_LOOKUP),
    "budget_by_run": (enrich.budget_by_run, enrich_sql.BUDGET_BY_RUN),
    "claim_batch": (enrich.claim_batch, enrich_sql.CLAIM_BATCH),
    "backlog_status": (enrich.backlog_status, enrich_sql.BACKLOG_STATUS),
    "batch_spend_daily": (enrich.batch_spend_daily, enrich_sql.BATCH_SPEND_DAILY),
    "work_queue_status": (enrich.work_queue_status, enrich_sql.WORK_QUEUE_STATUS),
    "enrichment_outcomes_daily": (enrich.enrichment_outcomes_daily, enrich_sql.ENRICHMENT_OUTCOMES_DAILY),
    "batch_integrity_violations": (enrich.batch_integrity_violations, enrich_sql.BATCH_INTEGRITY_VIOLATIONS),
    "append_attempt_log": (enrich.append_attempt_log, enrich_sql.APPEND_ATTEMPT_LOG),
    "finalize_batch": (enrich.finalize_batch, enrich_sql.FINALIZE_BATCH),
    "rebuild_work_queue": (recovery.rebuild_work_queue, recovery_sql.REBUILD_WORK_QUEUE),
    "migrate_movie_keys": (recovery.migrate_movie_keys, recovery_sql.MIGRATE_MOVIE_KEYS),
    "consolidate_movies": (recovery.consolidate_movies, recovery_sql.CONSOLIDATE_MOVIES),
    "silver_revenue": (marts.silver_revenue, marts_sql.SILVER_REVENUE),
    "latest_successful_attempt": (marts.latest_successful_attempt, marts_sql.LATEST_SUCCESSFUL_ATTEMPT),
    "silver_movies": (marts.silver_movies, marts_sql.SILVER_MOVIES),
    "dim_movie": (marts.dim_movie, marts_sql.DIM_MOVIE),
    "dim_distributor": (marts.dim_distributor, marts_sql.DIM_DISTRIBUTOR),
    "fact_daily_revenue": (marts.fact_daily_revenue, marts_sql.FACT_DAILY_REVENUE),
    "first_source_title": (marts.first_source_title, marts_sql.FIRST_SOURCE_TITLE),
    "report_movie_revenue": (marts.report_movie_revenue, marts_sql.REPORT_MOVIE_REVENUE),
    "build_marts": (marts.build_marts, marts_sql.REPORT_MOVIE_REVENUE),
    "quality_daily": (marts.quality_daily, marts_sql.QUALITY_DAILY),
    "distributor_quality_daily": (marts.distributor_quality_daily, marts_sql.DISTRIBUTOR_QUALITY_DAILY),
    "movie_first_week_revenue": (reports.movie_first_week_revenue, reports_sql.MOVIE_FIRST_WEEK_REVENUE),
    "layer_stats": (marts.layer_stats, marts_sql.LAYER_STATS),
    "dimension_key_integrity": (marts.dimension_key_integrity, marts_sql.DIMENSION_KEY_INTEGRITY),
    "entity_coverage": (marts.entity_coverage, marts_sql.ENTITY_COVERAGE),
    "fact_coverage": (marts.fact_coverage, marts_sql.FACT_COVERAGE),
    "quality_summary": (marts.quality_summary, marts_sql.QUALITY_SUMMARY),
    "revenue_trend_monthly": (reports.revenue_trend_monthly, reports_sql.REVENUE_TREND_MONTHLY),
    "revenue_trend_daily": (reports.revenue_trend_daily, reports_sql.REVENUE_TREND_DAILY),
    "movie_ranking": (reports.movie_ranking, reports_sql.MOVIE_RANKING),
    "distributor_ranking": (reports.distributor_ranking, reports_sql.DISTRIBUTOR_RANKING),
    "top_movies_by_month": (reports.top_movies_by_month, reports_sql.TOP_MOVIES_BY_MONTH),
    "distributor_monthly_share": (reports.distributor_monthly_share, reports_sql.DISTRIBUTOR_MONTHLY_SHARE),
    "movie_cumulative_revenue": (reports.movie_cumulative_revenue, reports_sql.MOVIE_CUMULATIVE_REVENUE),
    "movie_daily_series": (reports.movie_daily_series, reports_sql.MOVIE_DAILY_SERIES),
    "revenue_by_genre": (reports.revenue_by_genre, reports_sql.REVENUE_BY_GENRE),
}

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root(), folder)
    got = job(spark, data_dir).collect()
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(got, expected)
