"""Clusters of embedding vectors around centroids, read mostly from their approximations.

Every vector is kept twice: whole, and as a few bits a dimension that name the
cell in which its component lies. For each centroid, lookup tables say how much
each cell adds to the squared distance at least and at most. Summed over a
vector's cells they give an interval for its distance to each centroid. Whole
vectors are fetched only where intervals overlap, or where a vector changes its
cluster and moves from one centroid's sum to another's.

Components are whole numbers, so all sums and distances are exact, and results
don't depend on how the table is partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import work_root

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
#: Components are multiplied by this and rounded down.
SCALE = 64
#: Cells of each dimension, which six bits can name.
CELLS = 64
#: Scaled components stay below this, so that sums of squares fit 64 bits.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, vec_id: str, embedding: str, dimensions: int) -> DataFrame:
    """``(row, vec_id, v)``: the vectors with ``dimensions`` finite components, as whole numbers."""
    parts = F.transform(embedding, lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.where((F.size(embedding) == dimensions) & finite)
    whole = F.transform(parts, lambda x: F.when(F.abs(x) * SCALE < LARGEST, F.floor(x * SCALE)).otherwise(
        F.raise_error(F.lit(f"a component is not below {LARGEST // SCALE}"))).cast("int"))
    return (kept.select(F.col(vec_id).alias("vec_id"), whole.alias("v"))
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


class Cells:
    """The cells of each dimension: upper ends, and the range of values in each."""

    def __init__(self, whole: DataFrame, dimensions: int):
        shares = [k / CELLS for k in range(1, CELLS)]
        found = whole.agg(*[F.struct(F.min(x), F.percentile_approx(x, shares, 10 * CELLS), F.max(x))
                            for x in (F.get("v", k) for k in range(dimensions))]).first()
        self.ends = np.array([column[1] for column in found], np.int64)
        least, most = (np.array([[column[k]] for column in found], np.int64) for k in (0, 2))
        self.low = np.maximum(np.hstack([least, self.ends]), least)
        self.high = np.minimum(np.hstack([self.ends - 1, most]), most)

    def of(self, v: np.ndarray) -> np.ndarray:
        """The cell of each component of ``v``."""
        cells = [np.searchsorted(ends, v[:, k], side="right") for k, ends in enumerate(self.ends)]
        return np.stack(cells, axis=1).astype(np.uint8)

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each cell of each dimension adds to the squared distance to each centroid, at least and at most."""
        low, high = self.low[:, :, None] - centroids.T[:, None], self.high[:, :, None] - centroids.T[:, None]
        most = np.maximum(low * low, high * high)
        return np.where((low <= 0) & (high >= 0), 0, np.minimum(low * low, high * high)), most


def surely_nearest(codes: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """The centroid that must be nearest by its interval, or -1 where others could be."""
    low = np.zeros((len(codes), least.shape[2]), np.int64)
    high = np.zeros_like(low)
    for k in range(codes.shape[1]):
        low += least[k][codes[:, k]]
        high += most[k][codes[:, k]]
    best = high.argmin(axis=1)
    possible = (low <= high[np.arange(len(codes)), best][:, None]).sum(axis=1)
    return np.where(possible == 1, best, -1)


def distances(v: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of each row of ``v`` to each centroid."""
    return np.stack([((v - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)


def _assigned(state: DataFrame, whole: DataFrame, cells: Cells, centroids: np.ndarray) -> DataFrame:
    """``(row, codes, old, new)`` for ``state (row, codes, new)``; ties go to the smaller centroid number."""
    least, most = cells.tables(centroids)
    dimensions = centroids.shape[1]
    kind = "row long, codes binary, old int, new int"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                new = pa.array(surely_nearest(codes, least, most), pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, new], ["row", "codes", "old", "new"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                new = distances(_matrix(batch.column(3), dimensions), centroids).argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(new, pa.int32())],
                                                 ["row", "codes", "old", "new"])

    judged = state.select("row", "codes", "new").mapInArrow(judge, kind).checkpoint()
    fetched = judged.where("new < 0").join(whole.select("row", "v"), "row").select("row", "codes", "old", "v")
    return judged.where("new >= 0").union(fetched.mapInArrow(measure, kind)).checkpoint()


def cluster_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                    dimensions: int = DIMENSIONS, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for each vector that is complete.

    Vectors that are NULL, of another size, or hold NULL or no finite number are left out. The first centroids
    are the vectors with the smallest SHA-256 of ``1:<vec_id>``; with fewer vectors there are fewer clusters.
    Repeated rows count again, and further columns are left aside. Components of 2,097,152 or more raise an error.
    """
    work_root(vectors.sparkSession)
    whole = whole_vectors(vectors, vec_id, embedding, dimensions)
    drawn = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(drawn, "v").limit(clusters).select("v").collect()
    kind = "vec_id {}, cluster int, distance long".format(vectors.schema[vec_id].dataType.simpleString())
    if not first:
        return whole.select("vec_id", *[F.lit(None).cast(t).alias(name) for name, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid_sha256", "string"))])
    centroids = np.array([row["v"] for row in first], np.int64)
    cells = Cells(whole, dimensions)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = cells.of(_matrix(batch.column(1), dimensions))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([row.tobytes() for row in codes], pa.binary())],
                                             ["row", "codes"])

    state = whole.select("row", "v").mapInArrow(encode, "row long, codes binary").withColumn("new", F.lit(-1)).checkpoint()
    sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
    for _ in range(rounds):
        state = _assigned(state, whole, cells, centroids)
        moved = (state.where("old <> new").join(whole, "row").groupBy("old", "new")
                 .agg(F.count("*"), *[F.sum(F.get("v", k)) for k in range(dimensions)]).collect())
        for old, new, size, *total in moved:
            sizes[new] += size
            sums[new] += total
            if old >= 0:
                sizes[old] -= size
                sums[old] -= total
        filled = sizes > 0
        centroids = centroids.copy()
        centroids[filled] = sums[filled] // sizes[filled, None]
    state = _assigned(state, whole, cells, centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column(1).to_numpy()
            distance = ((_matrix(batch.column(2), dimensions) - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(distance, pa.int64())],
                                             ["vec_id", "cluster", "distance"])

    placed = (state.select("row", F.col("new").alias("cluster")).join(whole, "row")
              .select("vec_id", "cluster", "v").mapInArrow(measure, kind).checkpoint())
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    of_cluster = vectors.sparkSession.createDataFrame(
        [(k, inertia.get(k, 0), sum(inertia.values()), digest) for k, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row a cluster.
    return placed.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of each complete vector of ``embeddings``."""
    return cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
