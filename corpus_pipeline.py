"""From raw documents to a training mixture: five stages, each written before the next one reads it.

A stage takes (spark, docs, folder of tables) and returns documents with the
columns of ``docs``; the last one adds their order in the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import benchmarks, languages, mixing, repeats, simhash
from marquee.llm.queries import read
from marquee.session import prepare, work_dir


INPUTS = ("doc_id", "text", "lang", "source")


def set_aside(docs: DataFrame) -> tuple[DataFrame, list]:
    """``docs`` with neutral names for columns that no operator reads, so results can't replace them, and the way back."""
    prepare(docs.sparkSession)
    names = {c: f"_column{i}" for i, c in enumerate(docs.columns) if c not in INPUTS}
    return docs.withColumnsRenamed(names), [F.col(names.get(c, c)).alias(c) for c in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that have no language: null texts and texts without letters. Without any labels, all others stay too."""
    docs, columns = set_aside(docs)
    return languages.predict_languages(docs, train=F.lit(True)).where("lang_pred != 'und' or score is null").select(*columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    docs, columns = set_aside(docs)
    return simhash.first_of_each_group(docs).select(*columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; drop documents that had nothing else."""
    names = docs.columns
    docs, columns = set_aside(docs)
    found = repeats.remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    new = dict(zip(names, columns, strict=True)) | {"text": F.col("kept_text").alias("text")}
    if "n_chars" in new:
        new["n_chars"] = F.when(F.col("n_removed") > 0, F.length("kept_text").cast("long")).otherwise(new["n_chars"]).alias("n_chars")
    return found.select(*new.values())


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a passage of a benchmark item."""
    docs, columns = set_aside(docs)
    return benchmarks.find_passages(docs, read(spark, folder, "benchmark")).where("n_hit = 0").select(*columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Raise small sources by temperature; a row for each use of a document, with its place in the mixture."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    root = work_dir(spark, "corpus_pipeline")
    for step, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, folder)
        result.write.parquet(f"{root}/{step}")
        docs = spark.read.schema(result.schema).parquet(f"{root}/{step}")
    return docs
