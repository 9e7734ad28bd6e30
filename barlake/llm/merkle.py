"""Merkle manifest of a dataset: one digest vouches for every row of it.

Rows are the leaves of one tree per group, in order of their ids, and the trees'
roots are the leaves of a last tree.  A tree is built level by level.  Every node
sends its digest to the computed indices of its siblings, an equijoin hands each
node what was sent to it, and the first node of every run emits the parent.  What
a node has received is also the step of the proofs that lead through it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import stored

STEP = "struct<before:binary,after:binary>"


def sha256(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


def as_text(digest: Column | str) -> Column:
    """A digest, or several in a row, in lower-case hexadecimal."""
    return F.lower(F.hex(digest))


def row_digest(*columns: Column) -> Column:
    """The digest of a row: of each value its UTF-8 length, a colon and the value; ``-`` for null."""
    parts = [F.coalesce(F.concat(F.octet_length(text := c.cast("string")).cast("string"),
                                 F.lit(":"), text), F.lit("-")) for c in columns]
    return sha256(F.concat(*parts))


def siblings(index: Column, arity: int) -> Column:
    """The indices of the other nodes in the run of ``arity`` nodes that a node is in."""
    if arity == 2:
        return F.array(index.bitwiseXOR(F.lit(1).cast("long")))
    slot = index % arity
    return F.array(*[index - slot + (slot + k) % arity for k in range(1, arity)])


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``index`` in their tree, in the given order, and the tree's ``size``.

    Rows are dealt by ranges, so that a large tree spreads over many tasks; only
    the number of rows of each tree in each range is added up.
    """
    ordered = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("place", F.monotonically_increasing_id())
                     .withColumn("range", F.shiftright("place", 33)), "merkle-order")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ordered.groupBy("tree", "range").agg(
        F.min("place").alias("first"), F.count("*").alias("n")).select(
        "tree", "range", F.sum("n").over(tree).alias("size"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ordered.join(ranges, ["tree", "range"]) \
        .withColumn("index", F.col("place") + F.col("shift")).drop("place", "range", "shift")


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with the digests of the siblings ``before`` and ``after`` each, in order."""
    sent = nodes.select("tree", "size", F.struct("index", "digest").alias("node"),
                        F.explode(siblings(F.col("index"), arity)).alias("index")) \
        .where("index < size").groupBy("tree", "index").agg(
            F.sort_array(F.collect_list("node")).alias("others"))

    def joined(chosen: Column) -> Column:
        return F.aggregate(chosen, F.lit(b""), lambda a, x: F.concat(a, x["digest"]))

    others = F.coalesce("others", F.array().cast("array<struct<index:bigint,digest:binary>>"))
    return nodes.join(sent, ["tree", "index"], "left").withColumns({
        "before": joined(F.filter(others, lambda x: x["index"] < F.col("index"))),
        "after": joined(F.filter(others, lambda x: x["index"] > F.col("index")))}).drop("others")


def _folded(digest: Column, step: Column) -> Column:
    return sha256(as_text(F.concat(step["before"], digest, step["after"])))


def _levels(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """All levels of the trees, leaves first, each as a stored table with its siblings."""
    levels = [stored(_with_siblings(nodes, arity), "merkle-level")]
    size = levels[0].agg(F.max("size")).first()[0] or 0
    while size > 1:
        parents = levels[-1].where((F.col("size") > 1) & (F.col("index") % arity == 0)).select(
            "tree", F.expr(f"index div {arity}").alias("index"),
            F.ceil(F.col("size") / arity).cast("long").alias("size"),
            _folded(F.col("digest"), F.struct("before", "after")).alias("digest"))
        levels.append(stored(_with_siblings(parents, arity), "merkle-level"))
        size = -(-size // arity)
    return levels


def _proofs(levels: list[DataFrame], roots: DataFrame, arity: int) -> DataFrame:
    """The leaves with the ``path`` to the root of all, from the ``roots`` of their trees.

    A proof goes down the tree: the nodes of a run share that of their parent.
    The top of a tree has no parent; it takes up what ``roots`` has for the tree.
    """
    found = ["path", "subroot", "root"]
    above = tops = roots.select("tree", F.lit(-1).cast("long").alias("parent"), *found)
    for level in reversed(levels):
        own = F.when(F.col("size") > 1, F.array(F.struct("before", "after")))
        nodes = level.withColumn("parent", F.when(
            F.col("size") > 1, F.expr(f"index div {arity}")).otherwise(-1))
        nodes = nodes.join(above, ["tree", "parent"]).withColumn(
            "path", F.concat(F.coalesce(own, F.array().cast(f"array<{STEP}>")), "path")).drop("parent")
        above = tops.unionByName(nodes.select("tree", F.col("index").alias("parent"), *found))
    return nodes


def manifest(docs: DataFrame, fields: list[str], id_col: str = "doc_id", group_col: str = "lang",
             arity: int = 8, **also: Column) -> DataFrame:
    """One row (id, leaf, path, subroot, root) per row of ``docs``, and the columns in ``also``.

    ``leaf`` is the digest of the row's ``fields``, ``subroot`` that of its group
    and ``root`` that of the dataset.  ``path`` has the siblings of every node
    between the leaf and the root; see ``root_from``.  Runs hold ``arity`` nodes,
    the last one of a level perhaps fewer.  Null is a group, or an id, of its own
    and comes first; rows with the same id stand in order of their digests, and
    equal rows are leaves of their own.  An empty dataset has an empty manifest.
    """
    # A mark before the name keeps a null apart from all names, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = stored(docs.select(tree.alias("tree"), F.col(id_col).alias("id"), row_digest(
        *map(F.col, fields)).alias("digest"), *[c.alias(n) for n, c in also.items()]), "merkle-rows")
    trees = _levels(_in_order(leaves, "id", "digest"), arity)
    tops = None
    for level in trees:
        top = level.where("size = 1").select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                             "digest")
        tops = top if tops is None else tops.unionByName(top)
    last = _levels(_in_order(tops, "name"), arity)
    whole = last[-1].select("tree", F.array().cast(f"array<{STEP}>").alias("path"),
                            F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    roots = stored(_proofs(last, whole, arity).select(
        F.col("name").alias("tree"), "path", F.col("digest").alias("subroot"), "root"),
        "merkle-roots")
    return _proofs(trees, roots, arity).select(
        "id", F.col("digest").alias("leaf"), "path", "subroot", "root", *also)


def root_from(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that follows from a leaf and its path; any other root means another row."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, _folded)


def siblings_of(path: Column | str = "path") -> Column:
    """All digests of a path in a row, from the leaf's siblings to those below the root."""
    return F.aggregate(path, F.lit(b""), lambda a, s: F.concat(a, s["before"], s["after"]))
