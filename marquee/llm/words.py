"""Words of an Arrow text column as arrays: where they lie, and 64-bit hashes of single words and runs of words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType

# A word is a run of bytes other than the space and the controls 9 to 13.
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    """Word ``i`` is ``data[start[i]:end[i]]``; document ``d`` owns words ``first[d]`` up to ``first[d + 1]``."""

    data: np.ndarray
    at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together, and where each text begins (with the end as last). Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def find_words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Find the words of every text; ``lower`` folds A-Z first."""
    data, at = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = ~_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1]
        heads = at[:-1][at[:-1] < at[1:]]
        begins[heads] = inside[heads]
        stops[:-1] &= ~inside[1:]
        tails = at[1:][at[:-1] < at[1:]] - 1
        stops[tails] = inside[tails]
    start = np.flatnonzero(begins)
    return Words(data, at, start, np.flatnonzero(stops) + 1, np.searchsorted(start, at))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that near inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, eight bytes at a time. Words of one length up to eight bytes never collide."""
    data = np.concatenate([words.data, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    left = words.end - words.start
    out = mix(left.astype(np.uint64) * _ODD + lanes_of(lanes, words.start, left))
    rest = np.flatnonzero(left > 8)
    at, left = words.start[rest] + 8, left[rest] - 8
    while len(rest):
        out[rest] = mix(out[rest] * _ODD + lanes_of(lanes, at, left))
        on = left > 8
        rest, at, left = rest[on], at[on] + 8, left[on] - 8
    return out


def lanes_of(lanes: np.ndarray, at: np.ndarray, left: np.ndarray) -> np.ndarray:
    return lanes[at] & _KEEP[np.minimum(left, 8)]


def join_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The hash of a run that is the run ``a[i]`` followed by the run ``b[i]``."""
    n = min(len(a), len(b))
    return mix(a[:n] * _ODD + b[:n])


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words, composed from runs of 1, 2, 4, ... words."""
    out, done, level, size = None, 0, hashes, 1
    while length:
        if length & 1:
            out = level if out is None else join_hashes(out, level[done:])
            done += size
        length >>= 1
        if length:
            level = join_hashes(level, level[size:])
            size *= 2
    return out


def put_columns(table: pa.Table, columns: dict[str, pa.Array]) -> pa.Table:
    """``table`` with result columns at its end; they replace columns of the same name in any case."""
    new = {name.lower() for name in columns}
    table = table.select([i for i, name in enumerate(table.column_names) if name.lower() not in new])
    for name, values in columns.items():
        table = table.append_column(name, values)
    return table


def put_fields(schema: StructType, fields: str) -> StructType:
    """The schema that goes with :func:`put_columns`; ``fields`` is a DDL string."""
    added = StructType.fromDDL(fields)
    new = {f.name.lower() for f in added}
    return StructType([f for f in schema if f.name.lower() not in new] + list(added))
