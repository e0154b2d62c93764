"""Jobs of (spark, folder of tables) that apply the operators to whole tables and digest their results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    benchmarks, centroids, html_text, language_model, languages, mixing, personal_data, repeats, resampling, simhash, token_lengths, urls,
)
from marquee.session import prepare

#: Host, path and verdict of the rules for crawled pages.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(parts: int) -> Column:
    """Whether a document is held out: its id falls into part 1 of so many. A null id never does."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 1, F.lit(False))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, the rule that decides about it, and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a third of the documents is never learned from."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    found = languages.predict_languages(docs, train=~fold(3))
    return found.select("doc_id", fold(3).alias("held_out"), "lang_pred", F.coalesce("score", F.lit(0.0)).alias("score"))


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses to repeated passages, and a digest of the rest."""
    found = repeats.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items every document has passages of, and how many of its words they cover."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = benchmarks.find_passages(docs, read(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    n_items = F.size("items").cast("long").alias("n_items")
    return found.select("doc_id", "n_words", "n_hit", n_items, digest, (F.col("n_hit") > 0).alias("contaminated"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability; a fifth of the documents is never learned from."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = language_model.score_texts(docs, train=~fold(5))
    return found.select("doc_id", fold(5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id in its group."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of all sources as document ids in training order, once for each use."""
    mixed = mixing.mix_sources(read(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    return html_text.extract_text(read(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit keeps of the documents' tokens."""
    return token_lengths.context_limits(token_lengths.length_histogram(read(spark, folder, "documents")))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark, and its rank if it is among the twentieth that is drawn."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    weighed = resampling.weigh_texts(docs, read(spark, folder, "benchmark")).drop("text")
    return resampling.draw(weighed).select("doc_id", "n_features", "weight", "score", "rank")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding's cluster and its distance to the cluster's centroid."""
    return centroids.cluster_vectors(read(spark, folder, "embeddings"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data every document has, and where."""
    found = personal_data.find_spans(read(spark, folder, "documents").select("doc_id", "text"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    joined = lambda spans: F.array_join(F.transform(spans, place), ",")
    found = found.select("doc_id", "spans", F.filter("spans", lambda s: s["base"]).alias("base"))
    counts = [F.size(F.filter("base", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def _of_kind(kind: str):
    return lambda s: s["kind"] == kind
