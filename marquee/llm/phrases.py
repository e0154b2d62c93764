"""Document fingerprints from Lempel-Ziv phrases.

Each text is parsed as a Lempel-Ziv compressor does: the next phrase is the
shortest piece not seen as a phrase before. Texts that would compress each other
well share many phrases. A fingerprint keeps, for each of 64 hash functions, the
smallest hash over the set of phrases; the share of equal minima estimates how
much of their phrases two texts have in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import mix, put_columns, put_fields

MINIMA = 64
#: Hex digits that a fingerprint keeps of each minimum.
DIGITS = 4
_SALTS = (mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_SPREAD = np.uint32(0x9E3779B1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def phrase_ends(text: str) -> list[int]:
    """Where the phrases of a text end; the last one may be an earlier phrase again."""
    seen: set[str] = set()
    ends, piece = [], ""
    for end, character in enumerate(text, 1):
        piece += character
        if piece not in seen:
            seen.add(piece)
            ends.append(end)
            piece = ""
    return [*ends, len(text)] if piece else ends


def fingerprint(text: str | None) -> str:
    """The fingerprint as 256 hex digits; all ``f`` for a null or empty text."""
    if not text:
        return "f" * MINIMA * DIGITS
    ends = np.array(phrase_ends(text))
    starts = np.append(0, ends[:-1])
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    hashes = (ends - starts).astype(np.uint64)
    longest = int((ends - starts).max())
    rest = np.arange(len(ends))
    for i in range(longest):
        rest = rest[starts[rest] + i < ends[rest]]
        hashes[rest] = (hashes[rest] ^ codes[starts[rest] + i]) * _STEP
        hashes[rest] ^= hashes[rest] >> np.uint64(29)
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)  # half the bits are enough for 64 minima, and much faster
    least = np.full(MINIMA, np.uint32(2**32 - 1))
    for a in range(0, len(hashes), 1024):
        least = np.minimum(least, ((hashes[a : a + 1024, None] ^ _SALTS) * _SPREAD).min(axis=0))
    return mix(least.astype(np.uint64)).astype(">u2").tobytes().hex()


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint column for each text column; ``columns`` maps text columns to their names.

    Equal texts have equal fingerprints. A null text counts as empty, and an
    empty text is like an empty text alone.
    """

    def run(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            new = {name: pa.array([fingerprint(t.as_py()) for t in table[text]], pa.string()) for text, name in columns.items()}
            yield from put_columns(table, new).to_batches()

    return docs.mapInArrow(run, put_fields(docs.schema, ", ".join(f"`{name}` string" for name in columns.values())))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal minima of two fingerprints, from 0 to 1; null if one is null."""
    part = lambda s, i: F.substring(s, i * DIGITS + 1, F.lit(DIGITS))
    same = F.filter(F.sequence(F.lit(0), F.lit(MINIMA - 1)), lambda i: part(a, i) == part(b, i))
    return F.when(a.isNotNull() & b.isNotNull(), F.size(same) / MINIMA)
