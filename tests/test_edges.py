"""Edge cases of the rules, on small rows built by the tests (odd rows included)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.functions.keys import distributor_key, movie_key
from marquee.operators import enrich, marts
from marquee.schemas import (
    FETCH_ATTEMPTS, FETCH_BATCHES, FETCH_CONTROL, PROVIDER_RESPONSES, RAW_REVENUE, REVENUE_STORE,
)

UTC = dt.timezone.utc
NOW = dt.datetime(2024, 2, 1, 6, 0, tzinfo=UTC)
# Made-up credential for the test.
SECRET = "k-test-0001"


def _classified(spark, rows):
    df = spark.createDataFrame(rows, PROVIDER_RESPONSES)
    return {(r["title"], r["year"]): (r["outcome"], r["error_message"])
            for r in enrich.classify_responses(df, SECRET).collect()}


def test_classification_rules_in_order(spark):
    got = _classified(spark, [
        ("transport", 2020, None, None, True),
        ("quota by text", 2020, 401, '{"Response":"False","Error":"Request limit reached!"}', False),
        ("quota by status", 2020, 429, "", False),
        ("key", 2020, 403, '{"Error":"Invalid API key!"}', False),
        ("not found 404", 2020, 404, '{"Response":"False","Error":"Movie not found!"}', False),
        ("html 500", 2020, 500, "<html>oops</html>", False),
        ("match", 2020, 200, '{"Response":"True","imdbID":"tt1","Type":"movie","Year":"2020"}', False),
        ("series", 2020, 200, '{"Response":"True","imdbID":"tt1","Type":"series","Year":"2020"}', False),
        ("year range", 2019, 200, '{"Response":"True","imdbID":"tt1","Type":"movie","Year":"2019–2021"}', False),
        ("not found", 2020, 200, '{"Response":"False","Error":"  Movie NOT found!  "}', False),
        ("array", 2020, 200, "[1]", False),
        ("empty", 2020, 200, "", False),
        ("other error", 2020, 200, '{"Response":"False","Error":"Something odd"}', False),
    ])
    assert got[("transport", 2020)] == ("retry_pending", "OMDb connection failure or timeout")
    assert got[("quota by text", 2020)] == ("quota_exceeded", "Request limit reached!")
    assert got[("quota by status", 2020)] == ("quota_exceeded", None)
    assert got[("key", 2020)] == ("configuration_error", "Invalid API key!")
    assert got[("not found 404", 2020)] == ("retry_pending", "Movie not found!")
    assert got[("html 500", 2020)] == ("retry_pending", "HTTP 500")
    assert got[("match", 2020)] == ("succeeded", None)
    assert got[("series", 2020)] == ("needs_review", None)
    assert got[("year range", 2019)] == ("needs_review", None)
    assert got[("not found", 2020)] == ("not_found", "  Movie NOT found!  ")
    assert got[("array", 2020)] == ("retry_pending", "Invalid OMDb response")
    assert got[("empty", 2020)] == ("retry_pending", "Invalid OMDb response")
    assert got[("other error", 2020)] == ("retry_pending", "Something odd")


def test_credential_is_scrubbed_from_payload_and_message(spark):
    body = '{"Response":"False","Error":"Invalid API key: ' + SECRET + '"}'
    df = spark.createDataFrame([("t", 2020, 401, body, False), ("u", 2020, 200, "[\"" + SECRET + "\"]", False)],
                               PROVIDER_RESPONSES)
    red = {r["title"]: r for r in enrich.redact_bodies(df, SECRET).collect()}
    assert red["t"]["is_object"] and red["t"]["had_credential"]
    assert SECRET not in red["t"]["payload"] and "[REDACTED]" in red["t"]["payload"]
    assert red["u"]["payload"] is None and not red["u"]["is_object"] and red["u"]["had_credential"]
    message = enrich.classify_responses(df, SECRET).where("title = 't'").first()["error_message"]
    assert SECRET not in message and message.endswith("[REDACTED]")


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_REVENUE)


def test_keys_hash_json_with_nulls_in_place(spark):
    df = spark.createDataFrame([("x", None), (None, "x")], "a string, b string")
    keys = [r[0] for r in df.select(movie_key(F.col("a"), F.lit(None).cast("date"), F.col("b"))).collect()]
    assert keys[0] != keys[1] and None not in keys
    row = spark.range(1).select(distributor_key(F.lit(None).cast("string")).alias("k"),
                                distributor_key(F.lit("Unknown")).alias("u")).first()
    assert row["k"] is not None and row["k"] != row["u"]


def _ledger(spark, rows):
    return spark.createDataFrame(rows, FETCH_BATCHES)


@pytest.mark.parametrize("spent, limit", [(899, 0), (898, 1), (0, 50)])
def test_claim_limit_from_budget(spark, spent, limit):
    ledger = _ledger(spark, [("b", "other", None, None, "loaded", spent, 0, False, NOW, NOW, None, None, None)])
    assert enrich.remaining_budget(ledger, "run", NOW).first()["claim_limit"] == limit


def test_unfinished_batch_counts_its_reservation(spark):
    ledger = _ledger(spark, [("b", "run", None, None, "ready", 60, 100, False, NOW, None, None, None, None)])
    row = enrich.remaining_budget(ledger, "run", NOW).first()
    assert (row["day_spent"], row["run_spent"]) == (100, 100)


def test_claim_rejects_out_of_range_parameters(spark):
    for size, daily, run in ((0, 900, 900), (101, 900, 900), (50, 1, 900), (50, 900, 901)):
        with pytest.raises(ValueError):
            enrich.check_claim_parameters(size, daily, run)


def test_due_exactly_now_is_eligible(spark):
    control = spark.createDataFrame([
        (1, "a") + (None,) * 5 + ("retry_pending", 1, None, None, None, None, NOW, None, None, None),
        (2, "b") + (None,) * 5 + ("retry_pending", 1, None, NOW, None, None, None, None, None, None),
        (3, "c") + (None,) * 5 + ("Pending", 0) + (None,) * 8,
    ], FETCH_CONTROL)
    assert [r[0] for r in enrich.eligible_work(control, NOW).collect()] == [1]


def test_quota_error_cuts_the_batch_and_releases_the_rest(spark):
    control = spark.createDataFrame([
        (k, f"m{k}", None, None, 2020, None, None, "in_progress", 0, None, None, None, None, None, None, "b", NOW)
        for k in (1, 2, 3)
    ], FETCH_CONTROL)
    ledger = _ledger(spark, [("b", "run", "u", "f", "creating", 0, 6, False, NOW, None, None, None, None)])
    provider = spark.createDataFrame([
        ("m1", 2020, 200, '{"Response":"True","imdbID":"tt1","Type":"movie","Year":"2020"}', False),
        ("m2", 2020, 429, '{"Error":"Request limit reached!"}', False),
        ("m3", 2020, 200, '{"Response":"True","imdbID":"tt3","Type":"movie","Year":"2020"}', False),
    ], PROVIDER_RESPONSES)
    attempts = enrich.fetch_batches(control, ledger, provider, NOW, None).checkpoint()
    assert sorted(r["source_movie_id"] for r in attempts.collect()) == [1, 2]
    rows = attempts.drop("attempt_no")
    ledger = enrich.batch_manifest(ledger, rows).checkpoint()
    assert ledger.first()["stop_requested"] and ledger.first()["requests_used"] == 2
    log = spark.createDataFrame([], FETCH_ATTEMPTS)
    _, nxt, closed, _ = enrich.finalize_batches(log, control, ledger, rows, NOW)
    got = {r["source_movie_id"]: r for r in nxt.collect()}
    assert got[1]["status"] == "succeeded" and got[1]["matched_imdb_id"] == "tt1"
    for k in (2, 3):
        assert got[k]["status"] == "retry_pending"
        assert got[k]["next_retry_at"] == (NOW + dt.timedelta(hours=24)).replace(tzinfo=None)
        assert got[k]["active_batch_id"] is None
    assert got[3]["attempt_count"] == 0 and got[2]["attempt_count"] == 1
    assert closed.first()["status"] == "loaded"


def test_later_failure_does_not_hide_success(spark):
    t1, t2 = dt.datetime(2023, 1, 1, tzinfo=UTC), dt.datetime(2023, 6, 1, tzinfo=UTC)
    log = spark.createDataFrame([
        ("a1", "b", "r", 1, "T", 2020, t1, 200, None, '{"imdbID":"tt1","Title":"T","Year":"2020"}', "succeeded",
         True, t1, "u"),
        ("a2", "b", "r", 1, "T", 2020, t2, 500, "HTTP 500", None, "retry_pending", True, t2, "u"),
    ], FETCH_ATTEMPTS)
    movies = marts.silver_movies(log).collect()
    assert len(movies) == 1 and movies[0]["imdb_id"] == "tt1"


def test_payload_fields_only_read_as_scalars(spark):
    t = dt.datetime(2023, 1, 1, tzinfo=UTC)
    payload = ('{"imdbID":"tt1","Title":{"x":1},"Year":"2019–2021","Genre":"N/A","Director":["a"],'
               '"Country":"n/a","imdbRating":"N/A","imdbVotes":"12,345,678"}')
    log = spark.createDataFrame([("a", "b", "r", 1, "T", 2020, t, 200, None, payload, "succeeded", True, t, "u")],
                                FETCH_ATTEMPTS)
    m = marts.silver_movies(log).first()
    assert m["omdb_title"] is None and m["release_year"] is None and m["genres"] is None
    assert m["director"] is None and m["country"] == "n/a" and m["imdb_rating"] is None
    assert m["imdb_votes"] == 12345678
    assert marts.dim_movie(marts.silver_movies(log)).first()["movie_title"] == "T"


def test_null_movie_key_gets_missing_id_title(spark):
    store = spark.createDataFrame([("a", None, dt.date(2020, 1, 1), "T", Decimal("1"), None, None, NOW, NOW, "r", "f")],
                                  REVENUE_STORE)
    layers = marts.build_layers(store, spark.createDataFrame([], FETCH_ATTEMPTS))
    row = layers["report_movie_revenue"].first()
    assert row["movie_title"] == "Unknown movie [missing ID]" and row["distributor_name"] == "Unknown"


def _one_batch_state(spark):
    control = spark.createDataFrame([
        (k, f"m{k}", None, None, 2020, None, None, "in_progress", 0, None, None, None, None, None, None, "b", NOW)
        for k in (1, 2)
    ], FETCH_CONTROL)
    ledger = _ledger(spark, [
        ("b", "run", "u", "f", "creating", 0, 4, False, NOW, None, None, None, None),
        ("done", "run", "u", "f", "loaded", 2, 2, False, NOW, NOW, None, None, None),
        ("empty", "run", "u", "f", "creating", 0, 0, False, NOW, None, None, None, None),
    ])
    provider = spark.createDataFrame([
        ("m1", 2020, 200, '{"Response":"True","imdbID":"tt1","Type":"movie","Year":"2020"}', False),
    ], PROVIDER_RESPONSES)
    return control, ledger, provider


def test_single_batch_fetch_and_finalize(spark, tmp_path):
    from marquee.plans.enrich import fetch_batch

    control, ledger, provider = _one_batch_state(spark)
    root = str(tmp_path / "files")
    with pytest.raises(ValueError, match="does not exist"):
        fetch_batch(spark, control, ledger, provider, "nope", root, NOW, None)
    with pytest.raises(ValueError, match="No movies assigned"):
        fetch_batch(spark, control, ledger, provider, "empty", root, NOW, None)
    attempts, ledger2 = fetch_batch(spark, control, ledger, provider, "b", root, NOW, None)
    assert attempts.count() == 3          # m1 found at once; m2 not found twice
    again, _ = fetch_batch(spark, control, ledger2, provider, "b", root, NOW, None)
    assert sorted(again.collect()) == sorted(attempts.collect())
    ledger2 = ledger2.checkpoint()
    log = spark.createDataFrame([], FETCH_ATTEMPTS)
    rows = attempts.drop("attempt_no")
    log2, control2, ledger3 = enrich.finalize_batch(log, control, ledger2, rows, "b", NOW)
    statuses = {r["source_movie_id"]: r["status"] for r in control2.collect()}
    assert statuses == {1: "succeeded", 2: "not_found"}
    assert log2.count() == 3
    by_id = {r["batch_id"]: r["status"] for r in ledger3.collect()}
    assert by_id == {"b": "loaded", "done": "loaded", "empty": "creating"}
    same = enrich.finalize_batch(log2, control2, ledger3.checkpoint(), rows, "b", NOW)
    assert same[0] is log2
    unknown = enrich.finalize_batch(log2, control2, ledger3, rows, "nope", NOW)
    assert unknown[1] is control2


def test_single_batch_finalize_rejects_a_short_file(spark):
    control, ledger, _ = _one_batch_state(spark)
    ledger = _ledger(spark, [("b", "run", "u", "f", "ready", 3, 4, False, NOW, None, None, None, None)])
    rows = spark.createDataFrame([
        ("a1", "b", "run", 1, "m1", 2020, NOW, 200, None, None, "succeeded", True),
    ], "attempt_id string, batch_id string, run_id string, source_movie_id bigint, requested_title string, "
       "requested_year bigint, requested_at timestamp, http_status bigint, error_message string, payload string, "
       "outcome string, is_final boolean")
    with pytest.raises(enrich.BatchIntegrityError, match="manifest"):
        enrich.finalize_batch(spark.createDataFrame([], FETCH_ATTEMPTS), control, ledger, rows, "b", NOW)
