"""Removal of lines that follow a template recurring across documents.

Lines are parsed by a tree of fixed depth: the first level is the number of
tokens, the next ones the leading tokens.  In a leaf, tokens with a digit and
tokens that few documents have at their place, or far fewer than have most other
tokens of the line, are fields of a template; the others are constant.  A
template recurs if it is found in enough different texts.  All copies of a text
count once, so their lines aren't taken for boilerplate.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.texts import WORD, map_slices, texts_of
from barlake.session import stored

FIELD = "<*>"
DIGIT = re.compile(r"\d")

#: Leading tokens that lead to a leaf, and the fewest tokens of a line that has a template.
DEPTH, LEAST_TOKENS = 3, 2
#: Share of constant tokens in a template.
CONSTANT = 0.7
#: A constant token is in at least this share of the documents that have the line's other constants.
COMMON = 0.25
#: A text that shares lines with many others is no copy if this share of its words is in other lines.
OWN = 0.1
#: Words at each end by which a line of twice as many is known again after changes between them.
ENDS = 8


def masked_tokens(line: str) -> list[str]:
    """The words of a line, those with a digit replaced by a field."""
    tokens = WORD.findall(line)
    if DIGIT.search(line):
        tokens = [FIELD if DIGIT.search(t) else t for t in tokens]
    return tokens


def pattern_hash(tokens: list[str]) -> int:
    from xxhash import xxh64_intdigest

    value = xxh64_intdigest(" ".join(tokens).encode())
    return value - (value >> 63 << 64)


def _lines(texts: DataFrame, with_tokens: bool) -> DataFrame:
    """The different lines of every document that have words: leaf, pattern, size and keys.

    The keys are hashes of both ends of a long line, or the pattern of a short one.
    """

    def make():
        def apply(batch):
            found = {n: [] for n in ("doc_id", "leaf", "pattern", "size", "keys", "tokens")}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                lines = {}
                for line in text.split("\n"):
                    tokens = masked_tokens(line)
                    lines[pattern_hash(tokens)] = tokens
                for pattern, tokens in lines.items():
                    if tokens and (not with_tokens or len(tokens) >= LEAST_TOKENS):
                        long = len(tokens) >= 2 * ENDS
                        found["doc_id"].append(doc_id)
                        found["leaf"].append(pattern_hash([str(len(tokens)), *tokens[:DEPTH]]))
                        found["pattern"].append(pattern)
                        found["size"].append(len(tokens))
                        found["keys"].append([pattern_hash(tokens[:ENDS]), pattern_hash(
                            tokens[-ENDS:])] if long and not with_tokens else [pattern])
                        found["tokens"].append(tokens if with_tokens else None)
            return found

        return apply

    schema = ("doc_id long, leaf long, pattern long, size int, keys array<long>, "
              "tokens array<string>")
    lines = map_slices(texts, make, schema)
    return lines.drop("size", "keys") if with_tokens else lines.drop("tokens")


def text_sketches(lines: DataFrame, least: int) -> DataFrame:
    """Rows (doc_id, sketch): copies of a text share the sketch, however many there are.

    A line is a document's own if fewer than ``least`` documents have one of its
    keys.  The sketch is one of the own lines, or, if they are a small part of the
    document, the rarest of its other lines: in a copied text that is a line of the
    text, not one that further documents have too.
    """
    keys = lines.select("doc_id", "pattern", "size", F.explode("keys").alias("key"))
    # Stored, it is small enough to broadcast, or lets the join split lines that very many texts have.
    common = stored(keys.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= least),
                    "frequent-lines")
    by_line = keys.join(common, "key", "left").repartition("doc_id") \
        .groupBy("doc_id", "pattern").agg(
            F.first("size").alias("size"), F.min(F.when(F.col("n").isNotNull(), F.struct("n", "key")))
            .alias("rarest"))
    own = F.col("rarest").isNull()
    return by_line.groupBy("doc_id").agg(F.when(
        F.coalesce(F.sum(F.when(own, F.col("size"))), F.lit(0)) >= OWN * F.sum("size"),
        F.min(F.when(own, F.col("pattern")))).otherwise(F.min("rarest")["key"]).alias("sketch"))


def _recurring(lines: DataFrame, least: int, key: str) -> DataFrame:
    """The keys found in at least ``least`` different texts."""
    return (lines.groupBy(key, "sketch").agg(F.lit(1).alias("one"))
            .groupBy(key).agg(F.count("*").alias("texts"))
            .where(F.col("texts") >= least).select(key))


def recurring_patterns(texts: DataFrame, lines: DataFrame, least: int) -> DataFrame:
    """The patterns, by their hash, of all lines whose template recurs."""
    sketches = stored(text_sketches(lines, least), "text-sketches")
    leaves = stored(_recurring(lines.where(F.col("size") >= LEAST_TOKENS).join(
        sketches, "doc_id"), least, "leaf"), "busy-leaves")
    busy = stored(_lines(texts, True).join(leaves, "leaf").join(sketches, "doc_id"), "busy-lines")
    patterns = busy.groupBy("leaf", "pattern").agg(
        F.first("tokens").alias("tokens"), F.count("*").alias("n"))
    tokens = patterns.select("leaf", "pattern", "n", F.posexplode("tokens").alias("at", "token"))
    common = tokens.where(F.col("token") != FIELD).groupBy("leaf", "at", "token") \
        .agg(F.sum("n").alias("docs")).where(F.col("docs") >= least)
    rank = F.ceil(CONSTANT * F.col("size")).cast("int")
    templates = (tokens.join(common, ["leaf", "at", "token"], "left")
                 .groupBy("leaf", "pattern").agg(
                     F.sort_array(F.collect_list(F.when(
                         F.col("docs").isNotNull(), F.struct("at", "token", "docs")))).alias("found"),
                     F.count("*").alias("size"))
                 .where(F.size("found") >= rank)
                 .withColumn("level", F.get(F.sort_array("found.docs", asc=False), rank - 1))
                 .select("pattern", F.xxhash64("leaf", F.transform(
                     F.filter("found", lambda x: x["docs"] >= COMMON * F.col("level")),
                     lambda x: F.struct(x["at"], x["token"]))).alias("template")))
    templates = stored(templates, "line-templates")
    found = busy.select("pattern", "sketch").join(templates, "pattern")
    return templates.join(_recurring(found, least, "template"), "template").select("pattern")


def drop_recurring_lines(docs: DataFrame, least: int = 10, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row (doc_id, n_lines, n_dropped, text) per row of ``docs``.

    Lines go whose template recurs in at least ``least`` different texts.
    Lines of a single word always stay, and so do all documents, even if no line
    is left.  A null text counts as empty.
    """
    texts = texts_of(docs, id_col, text_col)
    lines = stored(_lines(texts, False), "lines")
    patterns = stored(recurring_patterns(texts, lines, least), "recurring-patterns")
    hit = lines.join(patterns, "pattern").groupBy("doc_id").agg(
        F.collect_set("pattern").alias("patterns"))

    def make():
        def apply(batch):
            found = {"doc_id": batch["doc_id"], "n_lines": [], "n_dropped": [], "text": []}
            for text, patterns in zip(batch["text"].to_pylist(), batch["patterns"].to_pylist()):
                lines = kept = text.split("\n")
                if patterns:
                    gone = set(patterns)
                    kept = [x for x in lines if pattern_hash(masked_tokens(x)) not in gone]
                found["n_lines"].append(len(lines))
                found["n_dropped"].append(len(lines) - len(kept))
                found["text"].append("\n".join(kept))
            return found

        return apply

    return map_slices(texts.join(hit, "doc_id", "left"), make,
                      "doc_id long, n_lines long, n_dropped long, text string")


def documents_without_boilerplate(spark, root: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_recurring_lines(spark.read.parquet(f"{root}/documents.parquet"))
