"""Counting keys over a whole corpus without a row for each key.

Documents are packed into blocks: one row holds a few megabytes of consecutive
documents, compressed, under an id. A block asks about its keys (64-bit hashes
of whatever an operator counts) by sending each distinct key once, with its
count in the block, to the slot that owns the key's range. A slot adds up what
all blocks sent and answers each of them. So a key that fills a third of the
corpus costs one number a block, no document's id needs to be unique, and both
blocks and slots stay small however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20
BLOCKS = "block long, part int, rows binary"
ASKED = "slot int, block long, part int, n int, keys binary, counts binary"


def pack(docs: DataFrame, path: str, part: str | None = None) -> DataFrame:
    """Write ``docs`` as blocks under ``path`` and read them back.

    ``part`` names an integer column that documents of one block share (it is
    not kept); blocks have part 0 without it. Blocks follow the column ``text``
    in size; a longer text has a block of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.Table]] = {}
        size: dict[int, int] = {}
        block = (TaskContext.get().partitionId() << 32) - 1
        for batch in batches:
            table = pa.Table.from_batches([batch])
            groups = {0: table}
            if part:
                of = table[part]
                table = table.drop_columns([part])
                groups = {p: table.filter(pc.equal(of, p)) for p in pc.unique(of).to_pylist()}
            for p, rows in groups.items():
                lengths = pc.fill_null(pc.binary_length(rows["text"]), 0).to_numpy() + 16
                cut = np.cumsum(lengths) // BLOCK_BYTES
                edges = [0, *(np.flatnonzero(np.diff(cut)) + 1).tolist(), len(rows)]
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    held.setdefault(p, []).append(rows.slice(a, b - a))
                    size[p] = size.get(p, 0) + int(lengths[a:b].sum())
                    if size[p] >= BLOCK_BYTES:
                        block += 1
                        yield _block(block, p, held.pop(p))
                        size[p] = 0
        for p, tables in held.items():
            if any(len(t) for t in tables):
                block += 1
                yield _block(block, p, tables)

    docs.mapInArrow(run, BLOCKS).write.parquet(path)
    return docs.sparkSession.read.schema(BLOCKS).parquet(path)


def _block(block: int, part: int, tables: list[pa.Table]) -> pa.RecordBatch:
    table = pa.concat_tables(tables).combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return pa.RecordBatch.from_arrays(
        [pa.array([block], pa.int64()), pa.array([part], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
        names=["block", "part", "rows"],
    )


def unpack(rows: pa.Scalar) -> pa.Table:
    """The documents of one block."""
    return pa.ipc.open_stream(rows.as_buffer()).read_all()


def slots_for(spark: SparkSession, blocks: int) -> int:
    """How many slots share the keys: a few for each shuffle partition, more once a slot would get over 16 blocks' keys."""
    return max(3 * int(spark.conf.get("spark.sql.shuffle.partitions")), blocks // 16, 1)


def no_rows(schema: str) -> pa.Table:
    return to_arrow_schema(StructType.fromDDL(schema)).empty_table()


def ask(block: int, part: int, keys: np.ndarray, counts: np.ndarray, slots: int) -> pa.Table:
    """A block's distinct, sorted keys and their counts, as one row for each slot that owns some of them."""
    owner = np.array([(s << 64) // slots for s in range(slots)], dtype=np.uint64)
    cut = np.append(np.searchsorted(keys, owner), len(keys))
    owns = np.flatnonzero(np.diff(cut))
    pieces = [(int(cut[s]), int(cut[s + 1])) for s in owns]
    return pa.table(
        {
            "slot": pa.array(owns, pa.int32()),
            "block": pa.array(np.full(len(owns), block), pa.int64()),
            "part": pa.array(np.full(len(owns), part), pa.int32()),
            "n": pa.array([b - a for a, b in pieces], pa.int32()),
            "keys": pa.array([shrink_sorted(keys[a:b]) for a, b in pieces], pa.binary()),
            "counts": pa.array([shrink(counts[a:b].astype(np.uint32)) for a, b in pieces], pa.binary()),
        }
    )


def gathered(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a slot got: all keys, their counts, and where each row's keys begin (with the end as last)."""
    sizes = table["n"].to_numpy()
    keys = [grow_sorted(k, n) for k, n in zip(table["keys"], sizes, strict=True)]
    counts = [grow(c, n, np.uint32) for c, n in zip(table["counts"], sizes, strict=True)]
    return np.concatenate(keys), np.concatenate(counts), np.concatenate([[0], np.cumsum(sizes)])


def shrink(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: first all lowest bytes, then all second ones, and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def grow(data: pa.Scalar, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data.as_buffer(), int(n) * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).reshape(n)


def shrink_sorted(values: np.ndarray) -> bytes:
    return shrink(np.diff(values, prepend=np.uint64(0)))


def grow_sorted(data: pa.Scalar, n: int) -> np.ndarray:
    return np.cumsum(grow(data, n, np.uint64), dtype=np.uint64)


def same_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, and for each key its place among them."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.append(True, ranked[1:] != ranked[:-1])[: len(keys)]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return ranked[new], place
