"""Substring deduplication: drop every word of a passage that occurs more than once in the corpus.

A window is a run of 35 consecutive words of one document. A word goes if any
window over it starts anywhere else too, in another document or the same one.

Windows are counted in two passes. The first fills a count-min sketch. Each
window is counted in the cells of its anchor, the run of eight words in it with
the smallest hash; equal windows have equal anchors at equal places, so the
smallest cell count of an anchor is never below the count of its windows, while
neighbouring windows share an anchor and the sketch stays small. Each block of
documents sketches its own anchors, and the sketches are added up by ranges of
cells. The second pass groups the hashes of exactly those windows whose estimate
is two or more, so no repeated window is lost and no other one is removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marquee.llm.blocks import ASKED, BLOCK_BYTES, ask, gathered, grow_sorted, no_rows, pack, same_keys, shrink_sorted, slots_for, unpack
from marquee.llm.words import Words, find_words, hash_runs, hash_words, mix, put_columns, put_fields
from marquee.session import work_dir

WINDOW = 35
ANCHOR = 8
ROWS = 2
_PLACE = np.uint64((1 << 30) - 1)
_FOUND = "block long, n int, keys binary"


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``kept_text`` string, ``n_words`` and ``n_removed`` long.

    ``kept_text`` is the text without the repeated words; the rest keeps its
    white space, and a text without repeats is unchanged. A null text has no
    words and stays null. Every occurrence of a repeated passage goes, in
    repeated rows too. Row order and ids don't matter.
    """
    blocks = pack(docs, work_dir(docs.sparkSession, "repeats"))
    count = blocks.count()
    slots = slots_for(docs.sparkSession, count)
    # One cell for each byte of text or two, at any size, so anchors that share a cell by chance stay rare.
    low = np.uint64(64 - (count * BLOCK_BYTES + 1).bit_length())
    schema = put_fields(docs.schema, "kept_text string, n_words long, n_removed long")

    nothing = no_rows(ASKED)

    def sketch(batches):
        for batch in batches:
            for block, rows in zip(batch["block"].to_pylist(), batch["rows"], strict=True):
                _, _, anchors, _ = _windows(find_words(unpack(rows)["text"]), window)
                keys, counts = np.unique(_cells(anchors, low), return_counts=True)
                yield from ask(block, 0, keys, counts, slots).to_batches()

    def estimated(left: pa.Table, right: pa.Table) -> pa.Table:
        """Ask about the windows whose anchor has no cell with a count of one."""
        if not len(left) or not len(right):
            return nothing
        hashes, starts, anchors, of = _windows(find_words(unpack(left["rows"][0])["text"]), window)
        crowded = _among(_cells(anchors, low), _keys(right)).reshape(ROWS, -1).all(axis=0)
        keys, counts = np.unique(hash_runs(hashes, window)[starts[crowded[of]]], return_counts=True)
        return ask(left["block"][0].as_py(), 0, keys, counts, slots)

    def remove(left: pa.Table, right: pa.Table) -> pa.Table:
        table = unpack(left["rows"][0])
        words = find_words(table["text"])
        gone = np.zeros(len(words.start) + 1, np.int64)
        if len(right):
            hashes = hash_words(words)
            starts = _starts(words, window)
            starts = starts[_among(hash_runs(hashes, window)[starts], _keys(right))]
            gone[starts] += 1
            gone[starts + window] -= 1
        return _without(table, words, np.cumsum(gone)[:-1] > 0)

    seen = _repeated(blocks.mapInArrow(sketch, ASKED))
    asked = blocks.groupBy("block").cogroup(seen.groupBy("block")).applyInArrow(estimated, ASKED)
    found = _repeated(asked)
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(remove, schema)


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, window starts, the hash of each anchor, and each window's anchor."""
    hashes, starts = hash_words(words), _starts(words, window)
    if not len(starts):
        return hashes, starts, np.zeros(0, np.uint64), starts
    size = min(ANCHOR, window)
    runs = hash_runs(hashes, size)
    level = (runs & ~_PLACE) | np.arange(len(runs), dtype=np.uint64)  # the first of equal ones is the least
    wide, size = window - size + 1, 1
    while 2 * size <= wide:
        level = np.minimum(level[:-size], level[size:])
        size *= 2
    level = np.minimum(level[: len(hashes) - window + 1], level[wide - size :])
    place = level[starts] & _PLACE
    new = np.append(True, place[1:] != place[:-1])
    return hashes, starts, runs[place[new].astype(np.int64)], np.cumsum(new) - 1


def _starts(words: Words, window: int) -> np.ndarray:
    """Words at which a window of one document starts."""
    counts = np.diff(words.first)
    left = np.repeat(words.first[1:], counts) - np.arange(len(words.start))
    return np.flatnonzero(left >= window)


def _cells(anchors: np.ndarray, low: np.uint64) -> np.ndarray:
    """The cells of each anchor in all rows of the sketch, row after row; the lowest bits name the row."""
    return np.concatenate([((mix(anchors + np.uint64(r + 1)) >> low) << low) | np.uint64(r) for r in range(ROWS)])


def _repeated(asked: DataFrame) -> DataFrame:
    """For each block, those of its keys that all blocks together count twice or more."""

    def add(table: pa.Table) -> pa.Table:
        keys, counts, at = gathered(table)
        _, place = same_keys(keys)
        often = np.bincount(place, counts)[place] > 1
        own = [keys[a:b][often[a:b]] for a, b in zip(at[:-1], at[1:], strict=True)]
        return pa.table(
            {
                "block": table["block"],
                "n": pa.array([len(k) for k in own], pa.int32()),
                "keys": pa.array([shrink_sorted(k) for k in own], pa.binary()),
            }
        ).filter(pa.array([len(k) > 0 for k in own]))

    return asked.groupBy("slot").applyInArrow(add, _FOUND)


def _keys(found: pa.Table) -> np.ndarray:
    return np.sort(np.concatenate([grow_sorted(k, n) for k, n in zip(found["keys"], found["n"].to_pylist(), strict=True)]))


def _among(values: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted, non-empty array."""
    at = np.searchsorted(ranked, values)
    return ranked[np.minimum(at, len(ranked) - 1)] == values


def _without(table: pa.Table, words: Words, gone: np.ndarray) -> pa.Table:
    """Cut the words that are gone, each with the white space after it."""
    removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
    text = table["text"]
    if gone.any():
        ends = np.append(words.start[1:], len(words.data))
        ends = np.minimum(ends, np.repeat(words.at[1:], np.diff(words.first)))
        edge = np.zeros(len(words.data) + 1, np.int32)
        edge[words.start[gone]] += 1
        edge[ends[gone]] -= 1
        keep = np.cumsum(edge[:-1], dtype=np.int32) == 0
        at = np.concatenate([[0], np.cumsum(keep)])[words.at]
        kept = pa.Array.from_buffers(
            pa.large_string(), len(table), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(words.data[keep])]
        )
        touched = pa.array(np.diff(removed) > 0)
        text = pc.if_else(touched, pc.ascii_rtrim_whitespace(kept), text.cast(pa.large_string())).cast(pa.string())
    return put_columns(
        table,
        {"kept_text": text, "n_words": pa.array(np.diff(words.first), pa.int64()), "n_removed": pa.array(np.diff(removed), pa.int64())},
    )
