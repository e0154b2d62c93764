"""Movies that share a title are told apart, however many rows they have."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marquee.operators.remakes import separate_remakes, stamp_movies

# Made-up first days of revenue; gaps of 3,650 days belong to one movie, longer ones don't.
DAYS = [0, 3650, 7300, 10951, 10952, 14602, 18253]


def test_rows_are_keyed_without_sorting_the_store(spark, capsys):
    rows = [(f"{title}{n}", 0, dt.date(1969, 1, 1) + dt.timedelta(day + start), title, Decimal(n), f"D{n}")
            for title, start in (("A", 0), ("B", 1234), ("C", 3000)) for n, day in enumerate(DAYS)]
    store = spark.createDataFrame(rows, "id string, source_movie_id bigint, date date, title string, revenue decimal(38,9), distributor string")
    movies = separate_remakes(store)
    found = movies.orderBy("source_title", "movie_no").select("source_title", "movie_no", "first_distributor", "row_count", "revenue").collect()
    assert [(r[0], r[1], r[2], r[3], int(r[4])) for r in found] == [
        (title, *movie) for title in "ABC" for movie in ((1, "D0", 3, 3), (2, "D3", 3, 12), (3, "D6", 1, 6))]

    stamped = stamp_movies(store, movies)
    assert {(r[0], r[1]) for r in stamped.groupBy("source_movie_id").count().collect()} == {
        (r["source_movie_id"], r["row_count"]) for r in movies.collect()}
    stamped.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
