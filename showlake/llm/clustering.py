"""K-means over whole-number vectors, with dot products that are kept and corrected.

Components are turned into integers once, so every sum, distance and mean is exact and
does not depend on how Spark deals out the rows. Each vector keeps its dot product with
every centroid. When centroids move, a product is corrected by the components that
changed; a centroid that settles costs nothing more. The nearest centroid then follows
from the products and the centroids' own lengths.

Vectors with another number of components, a null, a component that is no finite number,
or one beyond +-65536 (whose squares could leave 64 bits) are left out. Rows are treated
alone, also when they repeat a vec_id. Fewer vectors than centroids give as many centroids
as there are vectors; an empty table gives an empty result.

The rows with their products are cached, in memory or on disk, one generation at a time.
What a lost executor held is worked out again from the source, row by row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showlake.llm.staging import stored
from showlake.llm.words import binaries

SCALE = 1024
LARGEST = 65536.0
STATE = "vec_id bigint, parts binary, dots binary"


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width).astype(np.int64)


def _rows(matrix: np.ndarray, kind: str) -> pa.Array:
    return binaries([row.tobytes() for row in matrix.astype(kind)])


def whole_vectors(vectors: DataFrame, size: int, column: str = "embedding") -> DataFrame:
    """(vec_id, parts): usable vectors as ``size`` 32-bit integers floor(1024 * x)."""
    x = F.col(column)
    usable = vectors.where((F.size(x) == size) & F.forall(x, lambda v: F.abs(v.cast("double")) <= LARGEST))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, size)
            parts = _rows(np.floor(values * SCALE), "<i4")
            yield pa.RecordBatch.from_arrays([batch.column(0), parts], ["vec_id", "parts"])

    return usable.select(F.col("vec_id").cast("bigint"), x.cast("array<double>").alias("x")).mapInArrow(
        run, "vec_id bigint, parts binary"
    )


def first_centroids(vectors: DataFrame, count: int, seed: int, size: int) -> np.ndarray:
    """The vectors whose seeded id hashes are smallest, in the order of these hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "parts").limit(count).collect()
    name = lambda r: (r.vec_id is None, hashlib.sha256(f"{seed}:{r.vec_id}".encode()).digest(), bytes(r.parts))
    found = [np.frombuffer(r.parts, "<i4") for r in sorted(rows, key=name)]
    return np.array(found, np.int64).reshape(len(found), size)


def _corrected(state: DataFrame, change: np.ndarray) -> DataFrame:
    """Products after every centroid moved by its row of ``change``."""
    count, size = change.shape
    moved = [(c, np.flatnonzero(change[c])) for c in range(count) if change[c].any()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts, dots = _matrix(batch.column(1), "<i4", size), _matrix(batch.column(2), "<i8", count)
                for c, where in moved:
                    dots[:, c] += parts[:, where] @ change[c, where]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], _rows(dots, "<i8")], batch.schema.names)

    return state.mapInArrow(run, STATE)


def _nearest(dots: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid (the smaller number on ties) and its distance less the row's own length."""
    distances = (centroids**2).sum(1) - 2 * dots
    cluster = distances.argmin(1)
    return cluster, distances[np.arange(len(dots)), cluster]


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the floor of their vectors' means; those without vectors stay.

    A task sends one row for each centroid and component, not its vectors.
    """
    count, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, size + 1), np.int64)  # the last column counts vectors
        for batch in batches:
            if batch.num_rows:
                cluster, _ = _nearest(_matrix(batch.column(2), "<i8", count), centroids)
                parts = np.c_[_matrix(batch.column(1), "<i4", size), np.ones(batch.num_rows, np.int64)]
                for c in np.unique(cluster):
                    totals[c] += parts[cluster == c].sum(0)
        places = np.arange(totals.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals.reshape(-1))], ["place", "total"])

    sums = state.mapInArrow(run, "place int, total bigint").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")))
    totals = {place: int(total) for place, total in sums.collect()}
    new = centroids.copy()
    for c in range(count):
        vectors = totals.get(c * (size + 1) + size, 0)
        if vectors:
            new[c] = [totals[c * (size + 1) + i] // vectors for i in range(size)]
    return new


def cluster(vectors: DataFrame, count: int = 8, rounds: int = 10, seed: int = 3, size: int = 64) -> DataFrame:
    """Each usable vector's cluster and squared distance, with its cluster's and the whole inertia.

    Returns (vec_id, cluster, distance, cluster_inertia, inertia, centroid), the last one
    as the centroid's components joined by commas. Stops early once no centroid moves.
    """
    whole = whole_vectors(vectors, size)
    centroids = first_centroids(whole, count, seed, size)
    count = len(centroids)
    state = whole.withColumn("dots", F.lit(bytes(8 * count)))
    change, held = centroids, []
    for _ in range(rounds if count else 0):
        state = _corrected(state, change).persist(StorageLevel.MEMORY_AND_DISK)
        held.append(state)
        new = _means(state, centroids)
        change, centroids = new - centroids, new
        for old in held[:-1]:
            old.unpersist()
        held = held[-1:]
        if not change.any():
            break

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = _nearest(_matrix(batch.column(2), "<i8", count), centroids)
                distance += (_matrix(batch.column(1), "<i4", size) ** 2).sum(1)
                columns = [batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    placed = stored(_corrected(state, change).mapInArrow(run, "vec_id bigint, cluster int, distance bigint"), "clusters")
    for old in held:
        old.unpersist()
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())  # a row for each centroid
    facts = [(c, inertia.get(c, 0), sum(inertia.values()), ",".join(map(str, centroids[c].tolist()))) for c in range(count)]
    about = placed.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid string")
    return placed.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
