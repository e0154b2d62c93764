"""Benchmark decontamination: find passages of test questions and answers in documents.

All windows of ten words of the benchmark's items form one Aho-Corasick
automaton. It scans each text once, after A-Z is folded and whatever stands
between words has become one space; the numbers of the words lead a match back
to its place in the original text.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import put_columns, put_fields
from marquee.session import work_dir

WINDOW = 10
#: One automaton holds items of about so many characters, which bounds its memory. Larger benchmarks get several of
#: them. The texts are written after each one's scan, so only one is in memory at a time.
AUTOMATON_CHARS = 500_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# The same words in UTF-8: A-Z becomes a-z, and every byte outside a word becomes a space.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
# What the scans have found so far: the number of words, and for each occurrence of a window its words and items.
_FOUND = "struct<words: int, hits: array<struct<start: int, end: int, items: array<string>>>>"
_HIT = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("items", pa.list_(pa.string()))])
_FOUND_ARROW = pa.struct([("words", pa.int32()), ("hits", pa.list_(_HIT))])


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` long, ``items`` array<string> and ``passages``, an array of structs.

    A word is hit if it lies in any occurrence of a window. ``passages`` has the
    start and end of each unbroken run of hit words, in characters of the
    original text; ``items`` has the sorted ids of the items with a window in
    the text. An item of fewer words is one window; items without words or
    without an id are left out. A null text has no words. Repeated rows change
    nothing for other rows.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna().distinct()
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // AUTOMATON_CHARS
    marked = docs.withColumn("_found", F.lit(None).cast(_FOUND))
    root = work_dir(spark, "benchmark_passages")
    for part in range(parts):
        if part:
            marked.write.parquet(f"{root}/{part}")
            marked = spark.read.schema(marked.schema).parquet(f"{root}/{part}")
            if part > 1:
                _remove(spark, f"{root}/{part - 1}")
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        marked = marked.mapInArrow(_scanner(_windows(own.collect(), window)), marked.schema)
    fields = "n_words long, n_hit long, items array<string>, passages array<struct<start: long, end: long>>"
    return marked.mapInArrow(_summaries, put_fields(docs.schema, fields))


def _remove(spark: SparkSession, path: str) -> None:
    """Remove the texts of the scan before the last one, so that disk doesn't fill with a copy for each automaton."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _windows(items: list[tuple[str, str]], window: int) -> dict[str, list[str]]:
    """The windows of some items, between spaces, each with the ids of the items that have it."""
    found: dict[str, set[str]] = {}
    for item, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(_spaced(words[i : i + window]), set()).add(item)
    return {words: sorted(ids) for words, ids in found.items()}


def _spaced(words: list[bytes]) -> str:
    """One space before, between and after the words; a character for each byte."""
    return (b" %b " % b" ".join(words)).decode("latin-1")


def _scanner(windows: dict[str, list[str]]):
    """A function of Arrow batches that adds each occurrence of a window to the column ``_found``."""

    def run(batches):
        automaton = ahocorasick.Automaton()
        for words, items in windows.items():
            automaton.add_word(words, (words.count(" ") - 1, items))
        if windows:
            automaton.make_automaton()
        for batch in batches:
            table = pa.Table.from_batches([batch])
            found = []
            for text, old in zip(table["text"], table["_found"].to_pylist(), strict=True):
                words = normal_words(text.as_py())
                new = _occurrences(automaton, words) if windows and words else []
                found.append({"words": len(words), "hits": [*(old["hits"] if old else ()), *new]})
            place = table.column_names.index("_found")
            yield from table.set_column(place, "_found", pa.array(found, _FOUND_ARROW)).to_batches()

    return run


def _occurrences(automaton: ahocorasick.Automaton, words: list[bytes]) -> list[dict]:
    joined = _spaced(words)
    found = list(automaton.iter(joined))
    if not found:
        return []
    spaces = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32)
    ends = np.searchsorted(spaces, [end for end, _ in found]).tolist()
    return [{"start": end - n, "end": end, "items": items} for end, (_, (n, items)) in zip(ends, found, strict=True)]


def _summaries(batches):
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rows = [_summary(text, **found) for text, found in zip(table["text"], table["_found"].to_pylist(), strict=True)]
        n_words, n_hit, items, passages = zip(*rows, strict=True) if rows else ((), (), (), ())
        columns = {
            "n_words": pa.array(n_words, pa.int64()),
            "n_hit": pa.array(n_hit, pa.int64()),
            "items": pa.array(items, pa.list_(pa.string())),
            "passages": pa.array(passages, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        }
        yield from put_columns(table.drop_columns(["_found"]), columns).to_batches()


def _summary(text: pa.Scalar, words: int, hits: list[dict]) -> tuple[int, int, list[str], list[dict]]:
    if not hits:
        return words, 0, [], []
    edge = np.zeros(words + 2, np.int64)
    for hit in hits:
        edge[hit["start"] + 1] += 1
        edge[hit["end"] + 1] -= 1
    inside = (np.cumsum(edge) > 0).astype(np.int8)
    change = np.diff(inside)
    spans = [m.span() for m in WORD.finditer(text.as_py())]
    runs = zip(np.flatnonzero(change == 1).tolist(), np.flatnonzero(change == -1).tolist(), strict=True)
    passages = [{"start": spans[a][0], "end": spans[b - 1][1]} for a, b in runs]
    return words, int(inside.sum()), sorted({i for hit in hits for i in hit["items"]}), passages
