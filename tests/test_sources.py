"""Scans and sinks keep values exactly: NULLs, 64-bit keys, microseconds, nested payloads."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.plans import ingest as ingest_jobs
from marquee.schemas import REVENUE_STORE
from marquee.sources.tables import contract_table_scan, read_table

UTC = dt.timezone.utc


def test_missing_table_reads_as_empty(spark, tmp_path):
    df = read_table(spark, str(tmp_path), "revenue_store")
    assert df.count() == 0 and df.schema == REVENUE_STORE
    _, violations = contract_table_scan(spark, str(tmp_path), "revenue_store")
    assert {r["column_name"]: r["null_count"] for r in violations.collect()} == {
        c: 0 for c in ("id", "date", "title", "revenue", "loaded_at", "updated_at")}


def test_migration_adds_columns_and_backfills_every_key(spark, sf001):
    store = read_table(spark, sf001, "revenue_store")
    old = store.drop("source_movie_id", "source_file").withColumn("legacy", F.lit("x"))
    migrated = ingest_jobs.migrate_store(spark, old)
    assert migrated.columns == REVENUE_STORE.fieldNames()
    assert migrated.count() == store.count()
    assert migrated.where(F.col("source_movie_id").isNull()).count() == 0
    assert migrated.where(F.col("source_file").isNotNull()).count() == 0


def test_csv_scan_keeps_quoted_newlines_quotes_and_empty_text(spark, tmp_path):
    from marquee.sources.csv import csv_stage_scan

    # Made-up staged file for the test.
    text = (
        "id,date,title,revenue,theaters,distributor\n"
        'r1,2020-01-03,"Two\nlines",100.50,,""\n'
        'r2,2020-01-04,"Say ""hi""",7,3,\n'
        "r3,2020-01-05,Ünïcode ,1,2, D \n"
    )
    (tmp_path / "box_office_20240201.csv").write_text(text, encoding="utf-8")
    rows = {r["id"]: r for r in csv_stage_scan(spark, str(tmp_path)).collect()}
    assert rows["r1"]["title"] == "Two\nlines" and rows["r1"]["theaters"] is None
    assert rows["r1"]["distributor"] == ""          # quoted empty text stays text
    assert rows["r2"]["title"] == 'Say "hi"' and rows["r2"]["distributor"] is None
    assert rows["r3"]["title"] == "Ünïcode " and rows["r3"]["distributor"] == " D "
    assert rows["r3"]["source_file"].endswith("box_office_20240201.csv")


def test_csv_scan_fails_on_a_malformed_row(spark, tmp_path):
    import pytest
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    from marquee.sources.csv import csv_stage_scan

    (tmp_path / "bad.csv").write_text("id,date,title,revenue,theaters,distributor\nr1,2020-01-03,a,1,2,d,extra\n",
                                      encoding="utf-8")
    with pytest.raises((PySparkException, Py4JJavaError)):
        csv_stage_scan(spark, str(tmp_path)).collect()


def test_csv_files_load_whole_or_not_at_all(spark, tmp_path):
    from marquee.sources.csv import ERROR_FIELDS, ERROR_QUOTE, read_csv_files

    # Made-up files for the test, some of them deliberately corrupted.
    header = "id,date,title,revenue,theaters,distributor\n"
    files = {
        "day/sound.csv": header + 'a,2020-01-03,"Two\nlines, ""quoted""",1,,""\na,2020-01-03,C:\\ ,1,2,',
        "day/windows.csv": "Row,Day\r\nb,2020-01-03, T ,1,2,D\r\n",
        "day/header.csv": header,
        "empty.csv": "",
        "short.csv": header + "c,2020-01-03,T,1,2,D\nc,2020-01-03,T,1,2\n",
        "long.csv": header + "d,2020-01-03,T,1,2,D,E\n",
        "open.csv": header + 'e,2020-01-03,T,1,2,D\ne,2020-01-03,T,1,2,"D\n',
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text, encoding="utf-8", newline="")
    rows, failed = read_csv_files(spark, str(tmp_path / "in"), str(tmp_path / "staged"))
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted([
        ("day/sound.csv", "a", "2020-01-03", 'Two\nlines, "quoted"', "1", None, ""),
        ("day/sound.csv", "a", "2020-01-03", "C:\\ ", "1", "2", None),
        ("day/windows.csv", "b", "2020-01-03", " T ", "1", "2", "D"),
    ], key=repr)
    assert sorted(map(tuple, failed.collect())) == [
        ("long.csv", ERROR_FIELDS), ("open.csv", ERROR_QUOTE), ("short.csv", ERROR_FIELDS),
    ]


def test_csv_line_ends_may_differ_within_a_file(spark, tmp_path):
    from marquee.sources.csv import csv_stage_scan, read_csv_files

    # Deliberately mixed line ends, made up for the test.
    (tmp_path / "in").mkdir()
    header = "id,date,title,revenue,theaters,distributor"
    lines = ["a,d,t,1,2,x\r\n", 'b,d,"t\r\nu",1,2,"x\r\ny"\r\n', "c,d,t,1,2,\r\n", 'd,d,t,1,2,""\r\n', "e,d,t,1,2,\n", "f,d,t,1,2,x\n", "g,d,t,1,2,x"]
    expected = [("a", "t", "x"), ("b", "t\r\nu", "x\r\ny"), ("c", "t", None), ("d", "t", ""), ("e", "t", None), ("f", "t", "x"), ("g", "t", "x")]
    for name, end in (("lf.csv", "\n"), ("crlf.csv", "\r\n")):
        (tmp_path / "in" / name).write_text(header + end + "".join(lines), newline="")
        found = csv_stage_scan(spark, str(tmp_path / "in" / name)).collect()
        assert [(r["id"], r["title"], r["distributor"]) for r in found] == expected
    rows, failed = read_csv_files(spark, str(tmp_path / "in"), str(tmp_path / "staged"))
    assert failed.count() == 0
    assert sorted((r["id"], r["title"], r["distributor"] or "-") for r in rows.collect()) == sorted((a, b, c or "-") for a, b, c in expected * 2)
