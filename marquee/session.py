"""Session helpers: UTC time zone, adaptive execution and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: times are UTC, and adaptive execution re-plans
# joins (broadcast when a side turns out small, split skewed partitions).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "marquee",
                  driver_memory: str = "4g") -> SparkSession:
    """Create (or reuse) a session configured for marquee jobs.

    On a cluster the checkpoint folder comes from ``spark.checkpoint.dir``; a
    private temporary folder is only chosen when that setting is absent, which
    is the case for local runs and tests.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false").config("spark.driver.memory", driver_memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Set what jobs rely on in a session, and make sure that a checkpoint folder is set.

    Times are UTC, a repeated key in a JSON object has its last value, and
    batches handed to Python stay small, so long texts don't fill its memory.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    if not spark.sparkContext.getCheckpointDir():
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-ckpt-"))
    return spark


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the cluster's checkpoint folder.

    Written tables that cut lineage between steps, streaming checkpoints and
    batch files of a run all live here, so every executor can reach them.
    """
    prepare(spark)
    root = spark.sparkContext.getCheckpointDir().rstrip("/")
    return f"{root}/marquee/{job}/{uuid.uuid4().hex}"
