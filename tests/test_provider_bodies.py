"""Provider bodies: only single JSON objects count, and no spelling hides the credential."""

from __future__ import annotations

import json

from marquee.operators import enrich

SECRET = "zq7-made-up"  # made up for the test


def test_bodies_that_look_like_objects(spark):
    objects = ['{"a": 1}', ' {"Error":"key zq7\\u002dmade-up"} ', '{"a":1,"a":"x"}']
    others = ['{"a":1} xyz', '{"a":1}{"b":2}', "[1]", "1", "", "<p>", '{"a":1},"x":2', None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(objects + others)], "i int, body string")
    found = {r["i"]: r for r in enrich.redact_bodies(rows, SECRET).collect()}
    assert [found[i]["is_object"] for i in sorted(found)] == [True] * len(objects) + [False] * len(others)
    assert json.loads(found[1]["payload"]) == {"Error": "key [REDACTED]"}
    assert all(found[i]["payload"] is None for i in range(len(objects), len(found)))


def test_a_repeated_field_has_its_last_value(spark):
    # Deliberately contradictory bodies, made up for the test.
    bodies = ['{"Response":"True","imdbID":"tt1","Type":"movie","Year":"2001","Response":"False","Error":"Movie not found!"}',
              '{"Response":"False","Error":"Movie not found!","Error":null,"Response":"True","imdbID":"tt1","Type":"movie","Year":"1999","Year":2001}']
    rows = [(b, 200, False, 2001, "t") for b in bodies]
    answers = spark.createDataFrame(rows, "body string, http_status bigint, transport_error boolean, year bigint, title string")
    found = {(r["outcome"], r["error_message"]) for r in enrich.classify_responses(answers, SECRET).collect()}
    assert found == {("not_found", "Movie not found!"), ("succeeded", None)}


def test_empty_tables_can_be_written_and_read(spark, tmp_path):
    from marquee.plans import ingest, marts

    for job in (ingest.ingest_revenue_files, ingest.invalid_revenue_rows, marts.build_marts, marts.silver_revenue):
        assert job(spark, str(tmp_path)).count() == 0


def test_an_attempt_in_two_batches_is_logged_once(spark):
    from pyspark.sql.types import StringType, StructField, StructType

    from marquee.schemas import BATCH_ATTEMPTS, FETCH_ATTEMPTS

    names = BATCH_ATTEMPTS.fieldNames()
    rows = [tuple({"attempt_id": "x", "batch_id": b, "source_movie_id": 1}.get(c) for c in names) + ("uri",) for b in ("b2", "b1")]
    new = spark.createDataFrame(rows, StructType([*BATCH_ATTEMPTS, StructField("_uri", StringType())]))
    found = enrich.new_log_rows(spark.createDataFrame([], FETCH_ATTEMPTS), new, None).collect()
    assert [r["batch_id"] for r in found] == ["b1"]


def test_a_failed_refresh_keeps_a_movies_metadata(spark):
    import datetime as dt
    import json

    from marquee.operators import refresh
    from marquee.schemas import FETCH_ATTEMPTS

    # Made-up answers: movie 1 has a new rating, 2 is now unknown, 3 was never asked for this year again.
    body = lambda **f: json.dumps({"Response": "True", "Type": "movie", "imdbID": "tt1", "Year": "2001", "Title": "T", "imdbRating": "7.1"} | f)
    old, now = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 2, 4)
    names = FETCH_ATTEMPTS.fieldNames()
    row = lambda key, title: {"attempt_id": f"a{key}", "batch_id": "b", "run_id": "r", "source_movie_id": key, "requested_title": title, "requested_year": 2001,
                              "requested_at": old, "outcome": "succeeded", "is_final": True, "payload": body(Genre="Drama"), "loaded_at": old}
    latest = spark.createDataFrame([tuple(row(k, t).get(c) for c in names) for k, t in ((1, "one"), (2, "two"), (3, "three"))], FETCH_ATTEMPTS)
    provider = [("one", 2001, 200, body(imdbRating="8.2", key=SECRET), False), ("two", 2001, 200, '{"Response":"False","Error":"Movie not found!"}', False), ("three", 2000, 200, body(), False)]
    provider = spark.createDataFrame(provider, "title string, year bigint, http_status bigint, body string, transport_error boolean")
    attempts = refresh.refresh_attempts(latest, provider, "refresh", now, SECRET)
    assert {r["source_movie_id"]: r["outcome"] for r in attempts.collect()} == {1: "succeeded", 2: "not_found", 3: "not_found"}
    assert not any(SECRET in (r["payload"] or "") for r in attempts.collect())
    found = {r["source_movie_id"]: (float(r["imdb_rating"]), r["genres"], r["omdb_fetched_at"], r["refreshed"]) for r in refresh.refreshed_movies(latest, attempts).collect()}
    assert found == {1: (8.2, None, now, True), 2: (7.1, "Drama", old, False), 3: (7.1, "Drama", old, False)}
