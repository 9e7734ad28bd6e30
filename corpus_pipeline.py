"""Preparation of a document corpus for training, from raw documents to packed ids.

``STAGES`` lists the steps in order.  Each takes (spark, docs, sf_dir), keeps the
columns of ``documents`` except in the last step, and works on all that the one
before has kept.  ``run`` applies them all; between two stages the documents are
written to the shared checkpoint folder and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.line_templates import drop_recurring_lines
from barlake.llm.packing import pack_documents
from barlake.llm.quality import judge
from barlake.llm.secret_scan import mask_secrets, scan
from barlake.llm.simhash import near_duplicates
from barlake.session import stored


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with an id for every row, by which the stages tell documents apart.

    Rows without a doc_id, and those that share one, get a negative one from all
    their values.  Of such rows that are equal throughout one stays.
    """
    odd = stored(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 OR doc_id IS NULL")
                 .select(F.col("doc_id").alias("odd_id"), F.lit(True).alias("is_odd")), "odd-ids")
    if odd.isEmpty():
        return docs
    marked = docs.join(odd, docs["doc_id"].eqNullSafe(odd["odd_id"]), "left")
    own = F.least(F.xxhash64(*docs.columns), -1 - F.xxhash64(*docs.columns))
    return marked.where("is_odd IS NULL").select(docs.columns).unionByName(
        marked.where("is_odd").withColumn("doc_id", own).select(docs.columns).dropDuplicates(["doc_id"]))


def _quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    docs = with_own_ids(docs)
    judged = judge(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(judged.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def _line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that recur across them."""
    return _with_text(docs, drop_recurring_lines(docs).select("doc_id", "text"))


def _near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id."""
    groups = near_duplicates(docs, shingle=4, distance=4)
    return docs.join(groups.where("doc_id = component_id"), "doc_id", "left_semi") \
        .select(docs.columns)


def _secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    masked = mask_secrets(docs, scan(docs.select("doc_id", "text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of all documents in sequences of 2048, piece by piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _with_text(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``docs`` with the texts, and their lengths, of rows (doc_id, text)."""
    return docs.drop("text", "n_chars").join(texts, "doc_id").withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


STAGES = [
    ("quality rules", _quality_rules),
    ("line dedup", _line_dedup),
    ("near-duplicate removal", _near_dedup),
    ("secret scan", _secret_scan),
    ("packing", _packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
