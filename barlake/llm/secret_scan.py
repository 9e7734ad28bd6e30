"""Search for secrets in versioned texts, with a ledger of what was scanned before.

Every version of a text is addressed by its content.  The ledger holds, for each
content, the rules that have scanned it, with their versions, and what they
found.  A scan reads only contents and rule versions that the ledger lacks, each
content once however many paths and versions share it, and findings are then
joined back to all of them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import checkpoint_dir, path_exists


@dataclass(frozen=True)
class Rule:
    """A pattern; a match counts if the given group of it has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"

    def lengths(self, text: Column, group: int) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(self.pattern), F.lit(group)), F.length)

    def parts(self, text: Column) -> Column:
        """For every match the characters since the one before, in it, and in its group."""
        gaps = F.transform(F.split(text, self.pattern, -1), F.length)
        zipped = F.arrays_zip(gaps.alias("gap"), self.lengths(text, 0).alias("size"),
                              self.lengths(text, self.group).alias("value"))
        return F.when(text.rlike(self.pattern), F.transform(zipped, lambda x, i: F.struct(
            F.lit(self.name).alias("rule"), i.alias("at"), x["gap"].alias("gap"),
            x["size"].alias("size"), (x["value"] >= self.least).alias("counts"))))

    def mask(self, text: Column) -> Column:
        """The text with the group of every match that counts replaced by ``[SECRET]``."""
        hits = F.regexp_extract_all(text, F.lit(self.pattern), F.lit(0))
        pairs = F.arrays_zip(F.split(text, self.pattern, -1).alias("gap"), hits.alias("hit"),
                             self.lengths(text, self.group).alias("value"))
        masked = F.transform(pairs, lambda x: F.concat(x["gap"], F.when(
            x["value"] >= self.least, F.concat(F.substring(
                x["hit"], F.lit(1), F.length(x["hit"]) - x["value"]), F.lit("[SECRET]")))
            .otherwise(F.coalesce(x["hit"], F.lit("")))))
        return F.when(text.rlike(self.pattern), F.array_join(masked, "")).otherwise(text)


#: Assigned passwords and keys, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: A private key from its first line through its last one, or through its base64 lines if the last
#: one is missing.  Line ends may be escaped, as in JSON.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,30}PRIVATE KEY-----"
    r"|(?:(?:\s|\\[nr])*+(?:Proc-Type|DEK-Info): [^\n\\]*+)*+"
    r"(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{40,}+)*+"
    r"(?:(?:\s|\\[nr])++[A-Za-z0-9+/=]++(?=[\x20\t\r]*+(?:\n|\\[nr]|\z)))?+)")
#: Formats that are secrets by their look alone.
RULES = BASE_RULES + (
    Rule("private_key", PRIVATE_KEY, version=2),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def scan_into_ledger(versions: DataFrame, ledger: str, text_col: str = "text",
                     rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what the ledger folder lacks of the texts in ``versions``, and add it there."""
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text")) \
        .dropDuplicates(["blob"])
    every = F.array(*[F.lit(r.name) for r in rules])
    if path_exists(spark, ledger):
        seen = spark.read.parquet(ledger).groupBy("blob").agg(
            F.flatten(F.collect_list("rules")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").select("blob", "text", F.array_except(
            every, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules")) \
            .where(F.size("rules") > 0)
    else:
        blobs = blobs.withColumn("rules", every)
    none = F.array().cast("array<struct<rule:string,at:int,gap:int,size:int,counts:boolean>>")
    parts = F.concat(*[F.coalesce(F.when(F.array_contains("rules", r.name),
                                         r.parts(F.col("text"))), none) for r in rules])
    # A match starts after all gaps and matches before it.
    so_far = Window.partitionBy("blob", "rule").orderBy("at")
    spans = (blobs.select("blob", "rules", F.explode_outer(parts).alias("part"))
             .select("blob", "rules", "part.*")
             .withColumn("end", F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(so_far)))
    span = F.struct("rule", (F.col("end") - F.col("size")).alias("start"), "end")
    (spans.groupBy("blob").agg(F.first("rules").alias("rules"),
                               F.collect_list(F.when(F.col("counts"), span)).alias("found"))
     .write.mode("append").parquet(ledger))


def findings(versions: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text",
             rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row (doc_id, blob, found) per document and different text of it.

    ``found`` has the rule, start and end of every secret, in characters, the
    end exclusive.  A null text counts as empty; equal rows count once.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    paths = versions.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("blob"))
    known = versions.sparkSession.read.parquet(ledger).select("blob", "found")
    current = [r.name for r in rules]
    # Dealt anew by document, so that the join may split a content that many documents share.
    return paths.join(known, "blob", "left").repartition("doc_id").groupBy("doc_id", "blob").agg(
        F.filter(F.array_distinct(F.flatten(F.collect_list("found"))),
                 lambda x: x["rule"].isin(current)).alias("found"))


def scan(versions: DataFrame, ledger: str | None = None, **options) -> DataFrame:
    """Bring the ledger up to date with ``versions`` and return their findings.

    Without a ledger folder, a new one is made in the shared folder.
    """
    ledger = ledger or f"{checkpoint_dir(versions.sparkSession)}/ledger-{os.urandom(8).hex()}"
    scan_into_ledger(versions, ledger, options.get("text_col", "text"),
                     options.get("rules", RULES))
    return findings(versions, ledger, **options)


def mask_secrets(docs: DataFrame, found: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the secrets masked in the texts of documents that have findings.

    A finding counts for all rows with its doc_id, null included.
    """
    mark = "has_secrets"
    while mark in docs.columns:
        mark += "_"
    hit = found.where(F.size("found") > 0).select(F.col("doc_id").alias("hit_id")).distinct() \
        .withColumn(mark, F.lit(True))
    marked = docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"]), "left").select(
        *[docs[c] for c in docs.columns], mark)
    # Private keys go first: a match of another rule within one would cut it in two.
    for rule in sorted(rules, key=lambda r: r.kind != "private_key"):
        marked = marked.withColumn("text", F.when(F.col(mark), rule.mask(F.col("text")))
                                   .otherwise(F.col("text")))
    return marked.select(docs.columns)


def secrets_in_documents(spark, root: str) -> DataFrame:
    """Number and places of the secrets of every document."""
    found = scan(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    kinds = F.array(*[F.lit(r.kind) for r in RULES])
    ordered = F.array_sort(F.transform("found", lambda x: F.struct(
        x["start"].alias("start"),
        F.array_position(kinds, F.substring_index(x["rule"], "@", 1)).alias("kind"),
        x["end"].alias("end"))))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", F.element_at(kinds, x["kind"].cast("int")), x["start"], x["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("ordered", lambda x: x["kind"] == kind)).cast("long")

    base = F.filter("ordered", lambda x: x["kind"] <= len(BASE_RULES))
    return found.select("doc_id", ordered.alias("ordered")).select(
        "doc_id", *[count(i).alias(f"n_{r.kind}") for i, r in enumerate(BASE_RULES, 1)],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("ordered")).alias("spans"))
