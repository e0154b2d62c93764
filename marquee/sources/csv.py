"""Staged revenue CSV files.

Files are read by position with a fixed six-string schema; nothing is inferred.
Fields may contain quoted newlines, which needs multi-line parsing (one task per
file); callers whose files never hold newlines inside quotes can switch it off
to let Spark split large files.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import RAW_REVENUE

ERROR_QUOTE = "A quote is never closed"
ERROR_FIELDS = "A record does not have six fields"
#: Lines end in LF here, so that line ends may differ within a file and those inside quotes stay as they are.
CSV_OPTIONS = {"header": True, "lineSep": "\n", "escape": '"', "quote": '"', "nullValue": "\u0000", "emptyValue": "", "encoding": "UTF-8"}


def csv_stage_scan(spark: SparkSession, path: str, multiline: bool = True, with_source_file: bool = True) -> DataFrame:
    """Read revenue CSV files as strings: one header row, quoted fields, '""' escapes.

    An empty field reads as NULL while a quoted empty field stays '' (the
    distributor text feeds the movie key, so the two must stay apart). The
    reader fails on malformed lines instead of dropping them.
    """
    df = spark.read.schema(RAW_REVENUE).options(**CSV_OPTIONS, multiLine=multiline, mode="FAILFAST").csv(path)
    source_file = [F.col("_metadata.file_path").alias("source_file")] if with_source_file else []
    return df.select(*source_file, *_columns())


def _columns() -> list[Column]:
    """The columns of a record. Where a line ends in CRLF, an unquoted last field still holds the CR."""
    *names, last = RAW_REVENUE.fieldNames()
    cut = F.nullif(F.regexp_replace(last, r"\r\z", ""), F.lit(""))
    return [*map(F.col, names), F.when(F.endswith(F.col(last), F.lit("\r")), cut).otherwise(F.col(last)).alias(last)]


def _below(folder: str) -> Column:
    """A file's path below ``folder``."""
    scheme = "^[A-Za-z][A-Za-z0-9+.-]*:/*"
    start = len(re.sub(scheme, "/", folder).rstrip("/")) + 2
    return F.substr(F.regexp_replace("_metadata.file_path", scheme, "/"), F.lit(start)).alias("source_file")


def file_names(spark: SparkSession, folder: str) -> DataFrame:
    """``source_file`` of every file under ``folder``, empty ones included; their content is not read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select(_below(folder))


def read_csv_files(spark: SparkSession, folder: str, staged: str) -> tuple[DataFrame, DataFrame]:
    """Rows of every sound revenue CSV file under ``folder``, and the other files with the reason: (rows, failed).

    A file fails as a whole if a record has more or fewer than six fields or a
    quote is never closed. Lines end in LF or CRLF, which may change within a
    file. ``source_file`` is the file's path below ``folder``.
    Records are parsed once, into a new table at ``staged``. One task streams
    each file, because only its start tells which line breaks are inside quotes.
    """
    name = _below(folder)
    records = (
        spark.read.schema(T.StructType([*RAW_REVENUE.fields, T.StructField("broken", T.StringType())]))
        .options(**CSV_OPTIONS, multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord="broken", recursiveFileLookup=True)
        .csv(folder)
    )
    records = records.select(name, *_columns(), F.col("broken").isNotNull().alias("broken"))
    records.write.parquet(staged)
    records = spark.read.schema(records.schema).parquet(staged)

    lines = spark.read.text(folder, recursiveFileLookup=True)
    quotes = lines.groupBy(name).agg(F.sum(F.regexp_count("value", F.lit('"'))).alias("quotes"))
    unclosed = quotes.where("quotes % 2 = 1").select("source_file", F.lit(ERROR_QUOTE).alias("error"))
    uneven = records.where("broken").select("source_file", F.lit(ERROR_FIELDS).alias("error"))
    failed = unclosed.union(uneven).groupBy("source_file").agg(F.min("error").alias("error"))
    return records.join(failed, "source_file", "left_anti").select("source_file", *RAW_REVENUE.fieldNames()), failed
