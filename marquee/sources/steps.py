"""Steps of a long job that may stop and be started again.

Every finished step leaves a table in a folder of its own, and a record in the
job's folder says where. A step that was stopped has no record, so it runs again
into another folder; nothing is ever overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RECORD = "step string, path string"


class Steps:
    """The steps of the job in folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def started(self, name: str) -> list[str]:
        """Folders recorded for step ``name``, in no certain order."""
        try:
            record = self.spark.read.schema(RECORD).parquet(f"{self.root}/steps")
            return [r["path"] for r in record.where(record["step"] == name).collect()]
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return []
            raise

    def in_order(self, name: str) -> list[str]:
        """Folders of a step that was started many times, recorded with a number before each."""
        return [path.partition(" ")[2] for path in sorted(self.started(name))]

    def record(self, name: str, path: str) -> None:
        self.spark.createDataFrame([(name, path)], RECORD).coalesce(1).write.mode("append").parquet(f"{self.root}/steps")

    def new_path(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def table(self, name: str, make: Callable[[], DataFrame], schema=None, write: Callable[[DataFrame, str], object] | None = None) -> DataFrame:
        """The table of step ``name``, which is made and written if that isn't done yet.

        ``write`` takes the table and its folder. Give the ``schema`` of tables
        that may be partitioned and empty, which have no file to tell it.
        """
        found = self.started(name)
        if not found:
            found = [self.new_path(name)]
            (write or (lambda df, path: df.write.option("compression", "zstd").parquet(path)))(make(), found[0])
            self.record(name, found[0])
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(found[0])
