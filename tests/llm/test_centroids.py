"""Clustering with heap-ordered bounds against comparing every vector in every round."""

import numpy as np
import pytest

from barlake.llm import centroids


def plain_rounds(vectors, start, rounds):
    middle = np.array(start)
    for step in range(rounds + 1):
        apart = ((vectors[:, None] - middle) ** 2).sum(axis=2)
        own = apart.argmin(axis=1)
        if step < rounds:
            middle = np.array([vectors[own == i].sum(axis=0) // (own == i).sum()
                               if (own == i).any() else middle[i] for i in range(len(middle))])
    return own, apart.min(axis=1), middle


@pytest.mark.parametrize("spread", [3, 40])  # many ties and long ways; clear groups
def test_same_as_comparing_all(spark, spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread, (700, 5)) + 50 * rng.integers(0, 3, (700, 1))
    # the last centroid is far from all vectors, and two are equal
    start = [*vectors[:6].tolist(), vectors[2].tolist(), [9000] * 5]
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<long>")
    found, middle = centroids.cluster_vectors(table.repartition(3), start, rounds=6)
    own, apart, want = plain_rounds(vectors, start, 6)
    assert middle == want.tolist()
    assert {tuple(r) for r in found.collect()} == set(zip(range(700), own.tolist(), apart.tolist()))


def test_only_expired_vectors_are_compared_again(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-5, 5, (1000, 4)) + 1000 * rng.integers(0, 2, (1000, 1))).astype("<i4")
    vectors[0] = 480  # between the two groups
    block = centroids.Block(np.arange(1000), vectors, [[], []])
    sums, counts = np.zeros((2, 4), np.int64), np.zeros(2, np.int64)
    block.assign(np.array([[0] * 4, [1000] * 4]), np.zeros(2), sums, counts)
    compared = []
    plain = centroids.squared_distances
    monkeypatch.setattr(centroids, "squared_distances",
                        lambda v, c: compared.append(len(v)) or plain(v, c))
    block.assign(np.array([[-60] * 4, [980] * 4]), np.full(2, 160.0), sums, counts)
    assert compared == [1] and counts.tolist() == [len(h) for h in block.heaps]
    assert sums[0].tolist() == vectors[[row for _, row in block.heaps[0]]].sum(axis=0).tolist()


def test_odd_vectors(spark):
    rows = [(1, [0, 0]), (1, [0, 0]), (None, [4, 4]), (2, None), (3, [1]), (4, [1, None]),
            (5, [1 << 40, 0]), (6, [])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows],
                                  "vec_id long, embedding array<long>, cluster int")
    found, middle = centroids.cluster_vectors(table, [[0, 0]], rounds=1)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 0, 2), (1, 0, 2), (None, 0, 18)]
    assert middle == [[1, 1]]
    assert centroids.cluster_vectors(table, [])[0].count() == 0
    found, middle = centroids.cluster_vectors(table.where("false"), [[7, 7]])
    assert found.count() == 0 and middle == [[7, 7]]


def test_whole_table(spark, scratch_dir):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=3).tolist()) for i in range(90)] + [
        (90, None), (91, [float("nan")] * 3), (92, [float("inf"), 0.0, 0.0]), (93, [1.0, None, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>") \
        .write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = centroids.clustered_vectors(spark, scratch_dir, clusters=4, width=3).collect()
    assert {r.vec_id for r in found} == set(range(90))
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for r in found:
        assert r.cluster_inertia == sum(x.distance for x in found if x.cluster == r.cluster)
