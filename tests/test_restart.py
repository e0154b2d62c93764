"""An enrichment run that is stopped goes on from what it saved."""

from __future__ import annotations

import os

import pytest

from marquee.plans import enrich
from marquee.plans.common import NOW, PROVIDER_KEY, tables
from marquee.session import work_dir
from marquee.sources.steps import Steps
from tests.conftest import data_root


def test_a_run_stopped_after_fetching_asks_nothing_twice(spark, monkeypatch):
    data_dir = os.path.join(data_root(), "sf0.001")
    control, batches, log, provider, rows = tables(
        spark, data_dir, "fetch_control", "fetch_batches", "fetch_attempts", "provider_responses", "batch_attempts")
    start = enrich.EnrichmentState(control, batches, log)
    first, second = work_dir(spark, "stopped"), work_dir(spark, "restarted")
    finalize = enrich._finalize_step

    def stop_at_first_claim(*args):
        if args[4] == 2:
            raise KeyboardInterrupt
        return finalize(*args)

    with monkeypatch.context() as patch:
        patch.setattr(enrich, "_finalize_step", stop_at_first_claim)
        with pytest.raises(KeyboardInterrupt):
            enrich.run_enrichment(spark, start, provider, first, "run", NOW, PROVIDER_KEY, batch_rows=rows)
    stopped = enrich.last_state(spark, first, log)
    asked = enrich.read_batch_files(spark, f"{first}/files", "omdb_run_0")
    claimed = {r[0] for r in stopped.control.where("active_batch_id = 'omdb_run_0'").select("source_movie_id").collect()}
    assert claimed and claimed >= {r[0] for r in asked.select("source_movie_id").collect()}

    # No answers are left to give: a second request for the same movies would find nothing.
    state, _ = enrich.run_enrichment(spark, stopped, provider.limit(0), second, "run", NOW, PROVIDER_KEY, max_batches=1)
    assert enrich.read_batch_files(spark, f"{second}/files", "omdb_run_0").isEmpty()
    logged = state.log.where("batch_id = 'omdb_run_0'")
    assert sorted(logged.select("attempt_id", "outcome").collect()) == sorted(asked.select("attempt_id", "outcome").collect())
    ids = [r[0] for r in state.batches.select("batch_id").collect()]
    assert len(ids) == len(set(ids)) and {"omdb_run_0", "omdb_run_1"} <= set(ids)
    assert state.batches.where("batch_id = 'omdb_run_0'").first()["status"] == "loaded"
    assert state.control.count() == control.count()


def test_a_finished_step_is_not_repeated(spark):
    steps, made = Steps(spark, work_dir(spark, "steps")), []

    def make():
        made.append(len(made))
        return spark.range(3)

    def stop(df, path):
        df.write.parquet(path)
        raise OSError("stopped before the step was recorded")

    with pytest.raises(OSError):
        steps.table("numbers", make, write=stop)
    assert [Steps(spark, steps.root).table("numbers", make).count() for _ in range(3)] == [3, 3, 3] and made == [0, 1]
    assert steps.started("others") == []
