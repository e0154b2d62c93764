"""Rerunning a step on its own output changes nothing, and results ignore input partitioning."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from marquee.operators import enrich, marts
from marquee.plans.common import NOW, PROVIDER_KEY, tables
from tests.conftest import assert_same_rows, data_root


def _dir(name="sf0.01"):
    return os.path.join(data_root(), name)


def test_known_batch_id_changes_nothing(spark):
    control, batches = tables(spark, _dir(), "fetch_control", "fetch_batches")
    known = batches.first()["batch_id"]
    c2, b2, selected = enrich.claim_batch(control, batches, "run_manual", known, "u", NOW)
    assert selected.count() == 0
    assert c2 is control and b2 is batches


def test_claim_never_reserves_more_than_remains(spark):
    control, batches = tables(spark, _dir(), "fetch_control", "fetch_batches")
    for size in (1, 7, 50, 100):
        budget = enrich.remaining_budget(batches, "run_x", NOW, size, 900, 900).first()
        _, ledger, selected = enrich.claim_batch(control, batches, "run_x", f"new_{size}", "u", NOW, size, 900, 900)
        n = selected.count()
        assert n <= budget["claim_limit"] <= size
        reserved = ledger.where(F.col("batch_id") == f"new_{size}").first()["reserved_requests"]
        assert reserved == 2 * n <= max(budget["remaining"], 0)


def test_finalizing_again_changes_nothing(spark):
    rows, batches, control, log = tables(spark, _dir(), "batch_attempts", "fetch_batches", "fetch_control",
                                         "fetch_attempts")
    added, c1, b1, _ = enrich.finalize_batches(log, control, batches, rows, NOW)
    log1 = log.unionByName(added).checkpoint()
    c1, b1 = c1.checkpoint(), b1.checkpoint()
    added2, c2, b2, integrity = enrich.finalize_batches(log1, c1, b1, rows, NOW)
    assert added2.count() == 0
    assert_same_rows(c2.collect(), c1.collect())
    assert b2.where("status = 'loaded'").count() == b1.where("status = 'loaded'").count()


def test_results_ignore_input_partitioning(spark):
    store, log = tables(spark, _dir(), "revenue_store", "fetch_attempts")
    base = marts.build_layers(store, log)["report_movie_revenue"].collect()
    shuffled = marts.build_layers(store.repartition(13, "title"), log.repartition(3))["report_movie_revenue"]
    assert_same_rows(shuffled.collect(), base)


def test_lookup_ignores_provider_row_order(spark):
    control, provider = tables(spark, _dir(), "fetch_control", "provider_responses")
    entities = enrich.eligible_work(control, NOW).select("source_movie_id", "source_title", "estimated_release_year")
    a = enrich.lookup(entities, provider, PROVIDER_KEY).drop("payload").collect()
    b = enrich.lookup(entities, provider.orderBy(F.rand(7)).repartition(5), PROVIDER_KEY).drop("payload").collect()
    assert_same_rows(a, b)


def test_odd_tables_keep_every_revenue_row_in_every_layer(spark):
    store, log = tables(spark, _dir("odd"), "revenue_store", "fetch_attempts")
    layers = marts.build_layers(store, log)
    n = store.count()
    assert layers["silver_revenue"].count() == n
    assert layers["fact_daily_revenue"].count() == n
    assert layers["report_movie_revenue"].count() == n


def test_enrichment_loop_resumes_then_stays_within_budget(spark):
    from marquee.plans.enrich import EnrichmentState, run_enrichment
    from marquee.session import work_dir

    control, batches, provider, log, rows = tables(
        spark, _dir(), "fetch_control", "fetch_batches", "provider_responses", "fetch_attempts", "batch_attempts")
    before = {r["batch_id"]: r["status"] for r in batches.collect()}
    state, ran = run_enrichment(spark, EnrichmentState(control, batches, log), provider, work_dir(spark, "loop_test"),
                                "loop", NOW, PROVIDER_KEY, batch_rows=rows)
    after = {r["batch_id"]: r for r in state.batches.collect()}
    for batch_id, status in before.items():
        if status in ("creating", "ready", "loading"):
            # Left behind by the interrupted run: loaded now, or rejected with the failing check.
            assert after[batch_id]["status"] == "loaded" or after[batch_id]["last_error"] is not None, batch_id
    new = [r for b, r in after.items() if b.startswith("omdb_loop_")]
    assert len(new) >= ran
    assert all(r["status"] == "loaded" for r in new)
    day = dt.date(2024, 2, 1)
    spent = sum((r["requests_used"] if r["status"] == "loaded" else r["reserved_requests"]) or 0
                for r in after.values() if r["created_at"] is not None and r["created_at"].date() == day)
    assert spent <= 900
    claimed = state.control.where(F.col("active_batch_id").startswith("omdb_loop_")).count()
    assert claimed == 0
