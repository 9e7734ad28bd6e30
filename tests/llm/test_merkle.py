"""Merkle manifests against trees built row by row."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from barlake.llm import merkle

FIELDS = ["doc_id", "lang", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_manifest(rows, arity):
    """(leaf, root, the siblings before and after at every level) by row."""

    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    def levels(nodes):
        found = [nodes]
        while len(nodes) > 1:
            nodes = [digest(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]
            found.append(nodes)
        return found

    def path(tree, i):
        steps = []
        for level in tree[:-1]:
            first = i - i % arity
            steps.append(("".join(level[first:i]), "".join(level[i + 1:first + arity])))
            i //= arity
        return steps

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    ordered = {g: sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
               for g, rows in groups.items()}
    trees = {g: levels(list(map(leaf, ordered[g]))) for g in names}
    last = levels([trees[g][-1][0] for g in names])
    return sorted((leaf(row), last[-1][0], path(trees[g], i) + path(last, k))
                  for k, g in enumerate(names) for i, row in enumerate(ordered[g]))


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_manifest_matches_trees_built_row_by_row(spark, arity):
    rows = [(i, ["en", "de", "é", None, ""][i % 7 % 5], f"text {i} ü" * (i % 3)) for i in range(70)]
    rows += [(None, None, None), (3, "en", "other"), (3, "en", "other"), (900, "alone", "x" * 100000)]
    # columns named like those that the operator adds
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows],
                                 "doc_id long, lang string, text string, tree int, path int")
    found = merkle.manifest(docs.repartition(5), FIELDS, arity=arity)
    steps = F.transform("path", lambda s: F.struct(*[merkle.as_text(s[n]) for n in ("before", "after")]))
    got = found.select(merkle.as_text("leaf"), merkle.as_text("root"), steps).collect()
    assert sorted((r[0], r[1], [tuple(s) for s in r[2]]) for r in got) == plain_manifest(rows, arity)
    assert found.where(merkle.root_from("leaf") != F.col("root")).isEmpty()


def test_altered_rows_miss_the_root(spark):
    docs = spark.createDataFrame([(i, "en", f"Text {i}") for i in range(20)],
                                 "doc_id long, lang string, text string")
    altered = merkle.row_digest(F.col("doc_id"), F.col("lang"), F.when(
        F.col("doc_id") < 5, F.lower("text")).otherwise(F.col("text")))
    found = merkle.manifest(docs, FIELDS, received=altered)
    missed = found.where(merkle.root_from("received") != F.col("root"))
    assert sorted(r.id for r in missed.collect()) == [0, 1, 2, 3, 4]


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, None, "x")], "doc_id long, lang string, text string")
    row = merkle.manifest(docs, FIELDS).first()
    assert row.path == [] and row.leaf == row.subroot == row.root
    assert merkle.manifest(docs.where("false"), FIELDS).count() == 0
