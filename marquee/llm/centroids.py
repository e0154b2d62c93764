"""Centroid clustering of quantised vectors, with exact integer distances.

Vectors are written once in chunks. In a chunk, every two neighbouring dimensions
are replaced by a code into the dictionary of their distinct pairs of values,
which loses nothing. A round computes the squared distances between a chunk's
distinct pairs and the centroids once, and a vector's distance is the sum over
its codes. The same codes count which pairs each cluster holds, which gives the
sums for the next centroids. A dictionary never outgrows its chunk, so memory
stays bounded whatever values the vectors have, and a vector that fills a third
of the table is a few entries like any other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import work_dir

DIMENSIONS = 64
#: Dimensions that share a dictionary, and vectors that share dictionaries.
WIDTH, CHUNK = 2, 1 << 14
#: Components from here on are left out, so that distances and their sums fit 64 bits.
LARGEST = float(1 << 20)
_CODES = "pairs array<array<int>>, codes array<array<int>>"


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """``vec_id``, ``cluster`` int, ``distance``, ``cluster_inertia``, ``inertia`` long and ``centroid_sha256`` of every usable vector.

    The column ``embedding`` must hold 64 components, none null, infinite, not a
    number or a million and more in size; other rows are left out, and so are
    other columns. A component x becomes the whole number floor(64 x). The first centroids
    are the vectors with the least hashes of ``seed`` and ``vec_id``; with fewer
    vectors there are fewer clusters. Ties go to the smaller cluster number, and
    a cluster without vectors keeps its centroid. Repeated rows count each time.
    """
    spark = vectors.sparkSession
    root = work_dir(spark, "centroids")
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("int"))
    points = vectors.where(_usable(F.col("embedding"))).select("vec_id", whole.alias("point"))
    centroids = _first_centroids(points, clusters, seed)
    kind = points.schema["vec_id"].dataType.simpleString()
    schema = f"ids array<{kind}>, {_CODES}"
    points.mapInArrow(_encode, schema).write.parquet(f"{root}/chunks")
    chunks = spark.read.schema(schema).parquet(f"{root}/chunks")
    for _ in range(rounds if len(centroids) else 0):
        centroids = _next_centroids(chunks, centroids)

    def assign(batches):
        for ids, pairs, codes in _chunks(batches):
            nearest, distance = _nearest(pairs, codes, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = f"vec_id {kind}, cluster int, distance long"
    chunks.mapInArrow(assign, assigned).write.parquet(f"{root}/assigned")
    found = spark.read.schema(assigned).parquet(f"{root}/assigned")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # a row for each cluster
    of = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cluster")) if values else F.lit(None)
    return found.select(
        "*",
        of([inertia.get(c, 0) for c in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]).cast("string").alias("centroid_sha256"),
    )


def _usable(vector: Column) -> Column:
    # A value that is not a number counts as larger than all others.
    return (F.size(vector) == DIMENSIONS) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))


def _first_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = points.orderBy(digest, "point").limit(clusters).select("point").collect()
    return np.array([r["point"] for r in rows], np.int64).reshape(-1, DIMENSIONS)


def _encode(batches):
    """Chunks of vectors: their ids, the distinct pairs of each two dimensions, and each vector's codes."""
    for batch in batches:
        for at in range(0, len(batch), CHUNK):
            part = batch.slice(at, CHUNK)
            values = part["point"].flatten().to_numpy().reshape(len(part), -1, WIDTH)
            joined = np.ascontiguousarray(values.astype("<i4")).view("<i8")[:, :, 0]
            found = [np.unique(column, return_inverse=True) for column in joined.T]
            pairs = [distinct.view("<i4") for distinct, _ in found]
            yield pa.RecordBatch.from_arrays(
                [_lists([part["vec_id"]]), _lists([_lists(pairs)]), _lists([_lists([codes.astype(np.int32) for _, codes in found])])],
                names=["ids", "pairs", "codes"],
            )


def _lists(parts: list) -> pa.ListArray:
    """One list for each part."""
    parts = [p if isinstance(p, pa.Array) else pa.array(p) for p in parts]
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), pa.concat_arrays(parts))


def _chunks(batches):
    for batch in batches:
        for ids, pairs, codes in zip(*(batch[c] for c in ("ids", "pairs", "codes")), strict=True):
            yield ids.values, *([x.values.to_numpy() for x in lists.values] for lists in (pairs, codes))


def _nearest(pairs: list[np.ndarray], codes: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid and its squared distance."""
    total = np.zeros((len(codes[0]), len(centroids)), np.int64)
    for i, (distinct, code) in enumerate(zip(pairs, codes, strict=True)):
        apart = distinct.reshape(-1, 1, WIDTH) - centroids[:, i * WIDTH : (i + 1) * WIDTH]
        total += (apart**2).sum(axis=2)[code]
    nearest = total.argmin(axis=1)
    return nearest, total[np.arange(len(total)), nearest]


def _next_centroids(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster's vectors, rounded down."""
    k = len(centroids)

    def add(batches):
        sums = np.zeros((k, DIMENSIONS + 1), np.int64)  # the last column counts vectors
        for _, pairs, codes in _chunks(batches):
            nearest, _ = _nearest(pairs, codes, centroids)
            sums[:, -1] += np.bincount(nearest, minlength=k)
            for i, (distinct, code) in enumerate(zip(pairs, codes, strict=True)):
                distinct = distinct.reshape(-1, WIDTH).astype(np.int64)
                held = np.bincount(nearest * len(distinct) + code, minlength=k * len(distinct))
                sums[:, i * WIDTH : (i + 1) * WIDTH] += held.reshape(k, -1) @ distinct
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["place", "n"])

    added = chunks.mapInArrow(add, "place long, n long").groupBy("place").agg(F.sum("n")).collect()  # a row for each sum
    sums = np.zeros(k * (DIMENSIONS + 1), np.int64)
    for place, n in added:
        sums[place] = n
    sums = sums.reshape(k, -1)
    n = sums[:, -1:]
    return np.where(n > 0, sums[:, :-1] // np.maximum(n, 1), centroids)
