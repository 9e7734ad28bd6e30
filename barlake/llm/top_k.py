"""Exact top-k search by inner product, in tiles of queries and candidates.

Queries and candidates are gathered into blocks of bounded size.  Candidate
blocks stay in their shard, and every query block visits every shard.  A tile is
one matrix product, of which only each query's best are kept; these short lists
are then merged in a tree of fixed width.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.session import stored

#: Vectors in a block, candidate blocks in a shard, and lists merged at a time.
BLOCK, SHARD_BLOCKS, FAN_IN = 2048, 4, 16

BLOCKS = "block long, ids binary, width int, vectors binary"
LISTS = "queries long, part long, ids binary, found binary, scores binary"


def blocks(rows: DataFrame) -> DataFrame:
    """Gather rows (id, vector) into blocks; a shorter vector is filled up with zeros."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        ids, vectors = [], []

        def block():
            width = max(map(len, vectors))
            full = np.zeros((len(vectors), width))
            for i, v in enumerate(vectors):
                full[i, : len(v)] = v
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([np.array(ids, "<i8").tobytes()]),
                 pa.array([width], pa.int32()), pa.array([full.tobytes()])],
                names=["block", "ids", "width", "vectors"])

        for batch in batches:
            for i, v in zip(batch["id"].to_pylist(), batch["vector"]):
                ids.append(i)
                vectors.append(v.values.to_numpy(zero_copy_only=False))
                if len(ids) == BLOCK:
                    yield block()
                    ids, vectors, number = [], [], number + 1
        if ids:
            yield block()

    return rows.mapInArrow(gather, BLOCKS)


def best(ids, scores, k: int):
    """The columns of the ``k`` highest scores in each row; ties go to the smaller id."""
    import numpy as np

    if scores.shape[1] > k:
        # The k-th best score of a row bounds its candidates; ties on it are settled by id.
        bound = -np.partition(-scores, k - 1, axis=1)[:, k - 1: k]
        above = (scores > bound).sum(axis=1)
        tied = np.where(scores == bound, ids, np.iinfo(np.int64).max)
        tied = np.argpartition(tied, k - 1, axis=1)[:, :k]
        tied_ids = np.take_along_axis(np.broadcast_to(ids, scores.shape), tied, axis=1)
        level = np.take_along_axis(scores, tied, axis=1) == bound
        first = np.argsort(np.where(level, tied_ids, np.iinfo(np.int64).max), axis=1)
        tied = np.take_along_axis(tied, first, axis=1)
        order = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        order = np.take_along_axis(order, np.argsort(
            -np.take_along_axis(scores, order, axis=1), axis=1), axis=1)
        place = np.arange(k)
        order = np.where(place < above[:, None], order, np.take_along_axis(
            tied, np.maximum(place - above[:, None], 0), axis=1))
    else:
        order = np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    own = np.take_along_axis(np.broadcast_to(ids, scores.shape), order, axis=1)
    value = np.take_along_axis(scores, order, axis=1)
    by_rank = np.lexsort((own, -value), axis=1)
    return np.take_along_axis(own, by_rank, axis=1), np.take_along_axis(value, by_rank, axis=1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` best among all other rows: (query_id, rank, id, score).

    Scores are inner products of the vectors as given, in double precision;
    those of whole numbers are exact below 2 ** 53.  Null vectors and vectors
    with null or non-finite components take no part, nor do those without an
    id, and a missing last component counts as zero.  A repeated id is a candidate as often as it
    comes, but never for a query of the same id.
    """
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")) \
        .where(good & F.col("id").isNotNull())
    candidates = stored(blocks(rows.select("id", "vector")), "candidate-blocks")
    queries = stored(blocks(rows.where("asks").select("id", "vector")), "query-blocks")
    shards = 1 + candidates.count() // SHARD_BLOCKS

    shard = F.pmod(F.xxhash64("block"), F.lit(shards))
    visits = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    # Visits copy the query blocks many times over, which Spark's size estimate leaves out: merged,
    # they are never broadcast, and a task holds one shard's candidates while queries stream by.
    tiles = queries.select(visits.alias("shard"), "*").join(
        candidates.select(shard.alias("shard"), *[F.col(n).alias(f"c_{n}") for n in (
            "block", "ids", "width", "vectors")]).hint("merge"), "shard")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for batch in batches:
            for at in range(batch.num_rows):
                t = batch.slice(at, 1).to_pylist()[0]
                own, ids = (np.frombuffer(t[n], "<i8") for n in ("ids", "c_ids"))
                q, c = (np.frombuffer(t[v]).reshape(len(i), t[w]) for v, i, w in (
                    ("vectors", own, "width"), ("c_vectors", ids, "c_width")))
                width = min(t["width"], t["c_width"])
                scores = q[:, :width] @ c[:, :width].T
                scores[own[:, None] == ids] = -np.inf
                yield lists(t["block"], t["c_block"], t["ids"], *best(ids, scores, k))

    def lists(queries, part, ids, found, scores):
        return pa.RecordBatch.from_arrays(
            [pa.array([queries], pa.int64()), pa.array([part], pa.int64()), pa.array([ids]),
             pa.array([found.tobytes()]), pa.array([scores.tobytes()])],
            names=["queries", "part", "ids", "found", "scores"])

    def merge(group: pa.Table) -> pa.Table:
        import numpy as np

        ids = group["ids"][0].as_py()
        found, scores = (np.concatenate([np.frombuffer(x.as_py(), kind).reshape(len(ids) // 8, -1)
                                         for x in group[n]], axis=1)
                         for n, kind in (("found", "<i8"), ("scores", "<f8")))
        # Lists of one query hold different ids in each row, so rows are ranked one by one.
        order = np.lexsort((found, -scores), axis=1)[:, :k]
        return pa.Table.from_batches([lists(
            group["queries"][0].as_py(), group["part"][0].as_py(), ids,
            np.take_along_axis(found, order, axis=1), np.take_along_axis(scores, order, axis=1))])

    merged, parts = tiles.mapInArrow(multiply, LISTS), candidates.count()
    while parts > 1:
        parts = -(-parts // FAN_IN)
        merged = merged.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(parts))) \
            .groupBy("queries", "part").applyInArrow(merge, LISTS)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for batch in batches:
            for t in batch.to_pylist():
                ids = np.frombuffer(t["ids"], "<i8")
                found, scores = (np.frombuffer(t[n], kind).reshape(len(ids), -1)
                                 for n, kind in (("found", "<i8"), ("scores", "<f8")))
                row, rank = np.nonzero(scores > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row]), pa.array(rank + 1, pa.int32()),
                     pa.array(found[row, rank]), pa.array(scores[row, rank])],
                    names=["query_id", "rank", "id", "score"])

    return merged.mapInArrow(unpack, "query_id long, rank int, id long, score double")


def nearest_vectors(spark, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector, over components in 64ths."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", F.transform(
        F.col("embedding").cast("array<double>"), lambda x: F.when(
            F.isnan(x) | (F.abs(x) == float("inf")), None).otherwise(F.floor(64 * x)))
        .alias("embedding"))
    return top_k(vectors, F.col("vec_id") % 20 == 0).select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
