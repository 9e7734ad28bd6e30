"""Centroid clustering that rescans only vectors whose nearest centroid may have changed.

Vectors lie in blocks.  A block keeps one heap for each cluster.  An entry is the gap
between the distances to the second nearest centroid and to the own one, plus
the drift that the cluster had gathered when the entry was made.  Moving
centroids close a gap by no more than the own centroid's way and the longest way
of another; their sum is added to the cluster's drift after every round.  So the
vectors whose gap has expired are those at the top of the heap, below the drift.
They alone are compared with all centroids again.

Vectors and centroids hold whole numbers.  Distances are exact below 2 ** 53, and
so are the sums, whatever the order in which blocks are added up.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.session import free, stored

#: Vectors in a block.
BLOCK = 8192
#: Part of a distance by which a gap must exceed the drift, against rounding.
SLACK = 1e-9
#: Stands for a null id in a block.
NO_ID = -(1 << 63)

BLOCKS = "ids binary, vectors binary, heaps binary, sizes array<int>, sums binary, counts binary"


def squared_distances(vectors, centroids):
    """Exact squared distances between whole-number vectors, a row per vector."""
    import numpy as np

    own, others = ((x.astype(np.float64) ** 2).sum(axis=1) for x in (vectors, centroids))
    return own[:, None] - 2 * (vectors.astype(np.float64) @ centroids.astype(np.float64).T) + others


class Block:
    """Vectors with a heap of (gap plus drift, row) for every cluster."""

    def __init__(self, ids, vectors, heaps):
        self.ids, self.vectors, self.heaps = ids, vectors, heaps

    @classmethod
    def read(cls, row: dict, width: int) -> Block:
        import numpy as np

        entries = np.frombuffer(row["heaps"], "<f8,<i4").tolist()
        heaps, at = [], 0
        for size in row["sizes"]:
            heaps.append(entries[at: at + size])
            at += size
        return cls(np.frombuffer(row["ids"], "<i8"),
                   np.frombuffer(row["vectors"], "<i4").reshape(-1, width), heaps)

    def written(self) -> dict:
        import numpy as np

        entries = np.array([x for heap in self.heaps for x in heap], "<f8,<i4")
        return {"ids": self.ids.tobytes(), "vectors": self.vectors.tobytes(),
                "heaps": entries.tobytes(), "sizes": [len(h) for h in self.heaps]}

    def assign(self, centroids, drift, sums, counts) -> None:
        """Move expired vectors to their nearest centroid, in ``sums`` and ``counts`` too.

        At equal distances the smaller number wins: a gap of zero always expires.
        """
        import numpy as np

        rows, left = [], []
        if not any(self.heaps):
            rows = range(len(self.ids))
        for cluster, heap in enumerate(self.heaps):
            while heap and heap[0][0] <= drift[cluster]:
                rows.append(heapq.heappop(heap)[1])
                left.append(cluster)
        if not len(rows):
            return
        vectors = self.vectors[np.array(rows)]
        found = squared_distances(vectors, centroids)
        nearest = found.argmin(axis=1)
        own = np.sqrt(found.min(axis=1))
        found[np.arange(len(found)), nearest] = np.inf
        second = np.sqrt(found.min(axis=1))  # infinite if there is one centroid alone
        gaps = (1 - SLACK) * second - (1 + SLACK) * own + drift[nearest]
        for cluster, entry in zip(nearest.tolist(), zip(gaps.tolist(), rows)):
            self.heaps[cluster].append(entry) if not left else heapq.heappush(self.heaps[cluster], entry)
        if left:
            np.subtract.at(sums, left, vectors)
            np.subtract.at(counts, left, 1)
        else:
            for heap in self.heaps:
                heapq.heapify(heap)
        np.add.at(sums, nearest, vectors)
        np.add.at(counts, nearest, 1)


def _gathered(rows: DataFrame, clusters: int) -> DataFrame:
    """Rows (id, vector) in blocks, all heaps still empty."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        ids, vectors = [], []

        def block():
            new = Block(np.concatenate(ids), np.concatenate(vectors), [[] for _ in range(clusters)])
            return _batch(new.written())

        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                ids.append(part["id"].to_numpy())
                vectors.append(part["vector"].flatten().to_numpy().reshape(part.num_rows, -1).astype("<i4"))
                if sum(map(len, ids)) >= BLOCK:
                    yield block()
                    ids, vectors = [], []
        if ids:
            yield block()

    return rows.mapInArrow(gather, BLOCKS)


def _batch(row: dict) -> pa.RecordBatch:
    types = {"sizes": pa.list_(pa.int32())}
    names = ("ids", "vectors", "heaps", "sizes", "sums", "counts")
    return pa.RecordBatch.from_arrays(
        [pa.array([row.get(n)], types.get(n, pa.binary())) for n in names], names=list(names))


def _round(blocks: DataFrame, centroids, drift, shape: tuple[int, int]) -> DataFrame:
    """All blocks after one assignment.  A task's last row has its changes of sums and counts."""
    sent = blocks.sparkSession.sparkContext.broadcast((centroids, drift))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        centroids, drift = sent.value
        sums, counts = np.zeros(shape, "<i8"), np.zeros(shape[0], "<i8")
        for batch in batches:
            for at in range(batch.num_rows):
                block = Block.read(batch.slice(at, 1).to_pylist()[0], shape[1])
                block.assign(centroids, drift, sums, counts)
                yield _batch(block.written())
        yield _batch({"sums": sums.tobytes(), "counts": counts.tobytes()})

    return blocks.where("ids IS NOT NULL").mapInArrow(run, BLOCKS)


def _changes(blocks: DataFrame, shape: tuple[int, int]):
    """The changes of all tasks added up, task by task within Spark."""
    import numpy as np

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((shape[0], shape[1] + 1), "<i8")
        for batch in batches:
            for sums, counts in zip(batch["sums"].to_pylist(), batch["counts"].to_pylist()):
                total[:, :-1] += np.frombuffer(sums, "<i8").reshape(shape)
                total[:, -1] += np.frombuffer(counts, "<i8")
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

    # One number per centroid and component reaches the driver.
    found = blocks.where("sums IS NOT NULL").select("sums", "counts").mapInArrow(
        add, "at long, value long").groupBy("at").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(shape[0] * (shape[1] + 1), np.int64)
    for at, value in found:
        total[at] = value
    total = total.reshape(shape[0], -1)
    return total[:, :-1], total[:, -1]


def cluster_vectors(vectors: DataFrame, start: list[list[int]], rounds: int = 3,
                    id_col: str = "vec_id", vector_col: str = "embedding"
                    ) -> tuple[DataFrame, list[list[int]]]:
    """Rows (id, cluster, distance) of all vectors, and the centroids after ``rounds`` rounds.

    ``start`` has the first centroids.  A round assigns every vector to its
    nearest centroid, of equally near ones to that with the smaller number, and
    then moves every centroid that has vectors to their mean, rounded down.  The
    rows tell the assignment to the centroids returned, with squared distances.
    Vectors take no part that are null, of another length than the centroids, or
    hold a null or a number beyond 32 bits.  Repeated rows count as often as they
    come, a null id is kept, and without centroids there are no rows.
    """
    import numpy as np

    shape = len(start), len(start[0]) if start else 0
    centroids = np.array(start, np.int64).reshape(shape)
    rows = vectors.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                          F.col(vector_col).try_cast("array<int>").alias("vector")).where(
        (F.size("vector") == shape[1]) & F.forall("vector", lambda x: x.isNotNull()) & bool(start))
    blocks = stored(_gathered(rows, shape[0]), "vector-blocks")
    sums, counts, drift = np.zeros(shape, np.int64), np.zeros(shape[0], np.int64), np.zeros(shape[0])
    for _ in range(rounds if start else 0):
        new = stored(_round(blocks, centroids, drift, shape), "vector-blocks")
        free(blocks)
        blocks = new
        more, moved = _changes(blocks, shape)
        sums, counts = sums + more, counts + moved
        means = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        way = np.sqrt(((means - centroids).astype(np.float64) ** 2).sum(axis=1)) * (1 + SLACK)
        others = [max(np.delete(way, i), default=0.0) for i in range(len(way))]
        centroids, drift = means, drift + way + others
    return _round(blocks, centroids, drift, shape).where("ids IS NOT NULL").mapInArrow(
        _distances(centroids), "id long, cluster int, distance long") \
        .withColumn("id", F.when(F.col("id") != NO_ID, F.col("id"))), centroids.tolist()


def _distances(centroids):
    """A function from finished blocks to rows (id, cluster, distance)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for batch in batches:
            for at in range(batch.num_rows):
                block = Block.read(batch.slice(at, 1).to_pylist()[0], centroids.shape[1])
                own = np.zeros(len(block.ids), np.int32)
                for cluster, heap in enumerate(block.heaps):
                    own[[row for _, row in heap]] = cluster
                apart = block.vectors.astype(np.int64) - centroids[own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.ids), pa.array(own), pa.array((apart ** 2).sum(axis=1))],
                    names=["id", "cluster", "distance"])

    return run


def first_by_hash(vectors: DataFrame, count: int, seed: int = 1, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> list[list[int]]:
    """The vectors whose ids have the smallest digests with ``seed``: a random but fixed start."""
    order = F.sha2(F.concat_ws(":", F.lit(seed), F.col(id_col).cast("string")), 256)
    return [r[0] for r in vectors.orderBy(order, vector_col).limit(count).select(vector_col).collect()]


def clustered_vectors(spark, root: str, clusters: int = 16, width: int = 64) -> DataFrame:
    """Cluster, distance and inertia of every vector of ``width`` finite components, in 64ths."""
    vector = F.col("embedding").cast("array<double>")
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", F.transform(
        vector, lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(64 * x)))
        .alias("embedding")).where(
        (F.size("embedding") == width) & F.forall("embedding", lambda x: x.isNotNull()))
    found, centroids = cluster_vectors(vectors, first_by_hash(vectors, clusters))
    found = stored(found, "clustered-vectors")
    # One row per cluster.
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    names = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids)],
                                  "cluster int, centroid string")
    total = found.agg(F.sum("distance").alias("inertia"))
    clusters = sums.join(names, "cluster").crossJoin(total)
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2("centroid", 256).alias("centroid_sha256"))
