"""SimHash near-duplicates: link documents whose 64-bit fingerprints differ in a few bits, missing none.

A fingerprint has a bit set if over half of the text's word shingles have it set
in their hashes. Fingerprints within the radius are found by covering
locality-sensitive hashing. Every bit position has a non-zero code of
``radius + 1`` bits, and there is a table for each non-zero vector of as many
bits: it keeps the positions whose code has an odd overlap with the vector. For
any ``radius`` positions some vector is orthogonal to all their codes, so two
fingerprints that differ only there agree on that table's key.

Only fingerprints that share a key with another one go on. They are linked
through the fingerprints one bit away: two of them differ in at most two bits
exactly if they have such a neighbour, or themselves, in common. At most 65
fingerprints meet at one neighbour, so a large family is never expanded into its
pairs.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import LOWER, put_columns, put_fields
from marquee.operators.components import connected_components
from marquee.session import work_dir

SHINGLE, RADIUS, SEED = 3, 2, 42
_FOLD = LOWER.tobytes()


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of one text as an unsigned number; 0 without words. A text of fewer words is one shingle."""
    words = (text or "").encode().translate(_FOLD).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    spans = zip(starts[: len(words) - shingle + 1].tolist(), ends[shingle - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    # Bits are counted in pieces, so that a very long text needs no more memory than a short one.
    pieces = pairwise([*range(0, len(hashes), 1 << 16), len(hashes)])
    bits = sum(np.unpackbits(hashes[a:b].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64) for a, b in pieces)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with ``fingerprint`` long, the 64 bits as a signed number; from the column ``text``."""

    def run(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            marks = np.array([fingerprint(t.as_py(), shingle) for t in table["text"]], dtype=np.uint64)
            yield from put_columns(table, {"fingerprint": pa.array(marks.view(np.int64))}).to_batches()

    return docs.mapInArrow(run, put_fields(docs.schema, "fingerprint long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` long for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` of the group; it is null if no
    document of the group has an id. A null text has no words, so its
    fingerprint is 0, which links like any other. Repeated rows stay and share a
    group.
    """
    marked = _written(add_fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle).drop("text"))
    groups = group_fingerprints(marked, radius).select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: that with the smallest ``doc_id``, or any if none has one."""
    marked = _written(add_fingerprints(docs, shingle))
    groups = group_fingerprints(marked.select("doc_id", "fingerprint"), radius).where("fingerprint = holder")
    key = lambda c: (F.coalesce(c, F.lit(0)).cast("long").alias("_id"), F.col(c).isNull().alias("_none"))
    firsts = groups.select("fingerprint", *key("component_id"))
    names = ["fingerprint", "_id", "_none"]
    kept = marked.select("*", *key("doc_id")).join(firsts, names, "left_semi")
    return kept.dropDuplicates(names).select(*docs.columns)


def _written(marked: DataFrame) -> DataFrame:
    path = work_dir(marked.sparkSession, "simhash")
    marked.write.parquet(path)
    return marked.sparkSession.read.schema(marked.schema).parquet(path)


def group_fingerprints(marked: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For each distinct fingerprint its group's smallest id, ``component_id``, and a fingerprint that has it, ``holder``."""
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = connected_components(link_fingerprints(distinct.select("fingerprint"), radius))
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
    named = named.select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    first = F.min(F.struct(F.col("least").isNull().alias("none"), "least", "fingerprint")).alias("first")
    first = named.groupBy("root").agg(first).select("root", F.col("first.least").alias("component_id"), F.col("first.fingerprint").alias("holder"))
    return named.join(first, "root").select("fingerprint", "component_id", "holder")


def masks(radius: int) -> list[int]:
    """The bits that each table of the covering keeps, as signed 64-bit numbers."""
    top = 1 << (radius + 1)
    codes = [1 + bit % (top - 1) for bit in range(64)]
    kept = [sum(1 << bit for bit, code in enumerate(codes) if (code & v).bit_count() % 2) for v in range(1, top)]
    return [m - (1 << 64) if m >> 63 else m for m in kept]


def link_fingerprints(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints at most ``radius`` (0 to 2) bits apart, directly or in steps."""
    if radius not in (0, 1, 2):
        raise ValueError("the radius must be 0, 1 or 2 bits")
    mark = F.col("fingerprint")
    if radius == 0:
        return distinct.select(mark.alias("a"), mark.alias("b")).limit(0)
    tables = F.array(*(F.struct(F.lit(i).alias("i"), mark.bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks(radius))))
    keyed = distinct.select("fingerprint", F.inline(tables))
    shared = keyed.groupBy("i", "key").agg(F.count("*").alias("n")).where("n > 1").select("i", "key")
    close = keyed.join(shared, ["i", "key"], "left_semi").select("fingerprint").distinct()
    ones = [1 << bit for bit in range(63)] + [-(1 << 63)]
    if radius == 2:
        near = F.array(mark, *(mark.bitwiseXOR(F.lit(one)) for one in ones))
    else:  # the other fingerprint of a pair is the common neighbour; the bit keeps further ones apart
        near = F.array(*(F.struct(F.lit(i).alias("bit"), mark.bitwiseAND(F.lit(~one)).alias("rest")) for i, one in enumerate(ones)))
    met = close.select("fingerprint", F.explode(near).alias("near")).groupBy("near")
    met = met.agg(F.min("fingerprint").alias("b"), F.collect_list("fingerprint").alias("all")).where("size(all) > 1")
    return met.select(F.explode("all").alias("a"), "b").where("a != b").distinct()
