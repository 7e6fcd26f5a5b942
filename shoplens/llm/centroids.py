"""K-means over vectors of whole numbers, with the dimensions dealt to shards.

A shard holds some columns of all vectors and the same columns of all centroids.
Its tasks compute exact partial distances; these are added up over the shards
and give each vector its nearest centroid.  Every shard then moves its own
columns of the centroids to the mean of their vectors.  Vectors travel in groups
of a few thousand, so what is shuffled are large binary blocks rather than rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import read_table, small_side
from shoplens.session import materialize

DIMENSIONS, CLUSTERS, ROUNDS, SEED = 64, 40, 5, 2
#: Vector components are multiplied by this and rounded down.
SCALE = 256
#: Whole components stay within this, so that a squared distance over 64 of them fits into 63 bits.
MOST = 1 << 27
SHARD_COLUMNS = 32
GROUP_ROWS = 4096
_EXACT = 1 << 53


def whole_components(vector: str, scale: int) -> Column:
    """The vector times ``scale``, rounded down and held within ``MOST``."""
    return F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-float(MOST)), F.least(
        F.lit(float(MOST)), x.cast("double") * scale))).cast("int"))


def usable_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                   dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector`` of the vectors with the right number of components, all of them finite."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size(vector_col) == dimensions) & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), whole_components(vector_col, scale).alias("vector"))


def deal_columns(vectors: DataFrame, dimensions: int, columns: int = SHARD_COLUMNS, rows: int = GROUP_ROWS) -> DataFrame:
    """Groups of vectors cut into blocks of columns, as ``shard, group, ids, block``; the first shard has the ids."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                values = part["vector"].flatten().to_numpy().reshape(-1, dimensions)
                blocks = [np.ascontiguousarray(values[:, at:at + columns]).tobytes() for at in range(0, dimensions, columns)]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array(range(len(blocks)), pa.int32()), "group": pa.array([group] * len(blocks), pa.int64()),
                    "ids": pa.array([part["vec_id"].to_pylist(), *[None] * (len(blocks) - 1)], pa.list_(pa.int64())),
                    "block": pa.array(blocks, pa.binary())})
                group += 1

    return materialize(vectors.mapInArrow(convert, "shard int, group long, ids array<long>, block binary"), "vector-blocks")


def partial_distances(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances over some columns of every row of ``block`` to every centroid, exactly."""
    largest = max(np.abs(block).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if 4 * int(largest) ** 2 * block.shape[1] < _EXACT else np.int64
    a, b = block.astype(kind), centroids.astype(kind)
    total = (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)
    return total.astype(np.int32 if total.max(initial=0) < 1 << 31 else np.int64)


def assign_groups(blocks: DataFrame, centroids: np.ndarray, columns: int, name: str) -> DataFrame:
    """The nearest centroid of every vector, as ``group, ids, cluster, distance`` with one array entry per vector."""
    shared = blocks.sparkSession.sparkContext.broadcast(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.slice(row, 1)
                at = part["shard"][0].as_py() * columns
                slices = shared.value[:, at:at + columns]
                block = np.frombuffer(part["block"][0].as_buffer(), np.int32).reshape(-1, slices.shape[1])
                found = partial_distances(block, slices)
                yield pa.RecordBatch.from_pydict({
                    "group": part["group"], "ids": part["ids"], "size": pa.array([len(block)], pa.int32()),
                    "partial": pa.array([found.tobytes()], pa.binary())})

    def nearest(rows: pa.Table) -> pa.Table:
        size, total = rows["size"][0].as_py(), 0
        for value in rows["partial"]:
            data = value.as_buffer()
            kind = np.int32 if data.size == 4 * size * len(shared.value) else np.int64
            total = total + np.frombuffer(data, kind).reshape(size, -1).astype(np.int64)
        cluster = total.argmin(axis=1)  # the first of equally near ones
        ids = next(value for value in rows["ids"] if value.is_valid)
        return pa.table({"group": rows["group"][:1], "ids": pa.array([ids.as_py()], pa.list_(pa.int64())),
                         "cluster": pa.array([cluster.astype(np.int32)], pa.list_(pa.int32())),
                         "distance": pa.array([total[np.arange(size), cluster]], pa.list_(pa.int64()))})

    partial = blocks.mapInArrow(measure, "group long, ids array<long>, size int, partial binary")
    return materialize(partial.groupBy("group").applyInArrow(
        nearest, "group long, ids array<long>, cluster array<int>, distance array<long>"), name)


def move_centroids(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray, columns: int, rows: int) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down; one without vectors stays."""
    n_clusters, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, sizes = np.zeros((n_clusters, dimensions), np.int64), np.zeros((n_clusters, dimensions), np.int64)
        for batch in batches:
            for shard, block, cluster in zip(batch["shard"].to_pylist(), batch["block"], batch["cluster"], strict=True):
                cluster = cluster.values.to_numpy()
                block = np.frombuffer(block.as_buffer(), np.int32).reshape(len(cluster), -1)
                order = np.argsort(cluster, kind="stable")
                found, first = np.unique(cluster[order], return_index=True)
                own = slice(shard * columns, shard * columns + block.shape[1])
                totals[found, own] += np.add.reduceat(block[order].astype(np.int64), first, axis=0)
                sizes[found, own] += np.diff(np.append(first, len(cluster)))[:, None]
        cluster, column = np.nonzero(sizes)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(cluster, pa.int32()), "column": pa.array(column, pa.int32()),
            "total": pa.array(totals[cluster, column]), "size": pa.array(sizes[cluster, column])})

    means = (blocks.select("shard", "group", "block").join(small_side(assigned.select("group", "cluster"), rows), "group")
             .mapInArrow(add, "cluster int, column int, total long, size long")
             .groupBy("cluster", "column").agg(F.sum("total").alias("total"), F.sum("size").alias("size")))
    moved = centroids.copy()
    for row in means.collect():  # one row per component of a centroid
        moved[row.cluster, row.column] = row.total // row.size
    return moved


def cluster_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                    dimensions: int = DIMENSIONS, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
                    scale: int = SCALE, columns: int = SHARD_COLUMNS) -> tuple[DataFrame, np.ndarray]:
    """The cluster of every vector as ``vec_id, cluster, distance``, and the centroids.

    Components are multiplied by ``scale`` and rounded down, and all further
    arithmetic is exact, so the result doesn't depend on how the work was split.
    The first centroids are the vectors whose seeded ids have the smallest
    hashes; equally near centroids go by their number.  Vectors of another length
    or with a component that is NULL or not finite are left out, and components
    beyond ``MOST`` are taken as ``MOST``.  Repeated rows count as often as they
    stand there, rows without an id start no cluster unless there are too few
    others, and other columns are ignored.
    """
    usable = usable_vectors(vectors, id_col=id_col, vector_col=vector_col, dimensions=dimensions, scale=scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, dimensions)
    if not first:
        return usable.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    blocks = deal_columns(usable, dimensions, columns)
    rows = blocks.agg(F.sum(F.size("ids"))).first()[0]
    for _ in range(rounds):
        assigned = assign_groups(blocks, centroids, columns, "nearest-centroids")
        centroids = move_centroids(blocks, assigned, centroids, columns, rows)
    last = assign_groups(blocks, centroids, columns, "nearest-centroids")
    return last.select(F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), "cluster", "distance"))), centroids


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, how tight it is, and a digest of its centroid."""
    found, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    digests = spark.createDataFrame([(number, ",".join(map(str, centroid))) for number, centroid in enumerate(centroids.tolist())],
                                    "cluster int, components string")
    sums = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    sums = sums.join(digests, "cluster").select("cluster", "cluster_inertia", F.sha2("components", 256).alias("centroid_sha256"))
    whole = found.agg(F.try_sum("distance")).first()[0]
    return found.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(whole).cast("long").alias("inertia"), "centroid_sha256")
