"""Quality rules whose cutoffs limit how many good texts they reject.

A rule rejects a text whose measure is above a cutoff.  Cutoffs are chosen on
labelled texts, per language: if ``k`` of the ``n`` good ones lie above the
cutoff, the share of good texts above it is at most ``risk`` with the chosen
confidence as long as the binomial chance of ``k`` or fewer among ``n`` is small
enough at that share.  The confidence holds for all rules and languages
together: each has an equal part of the allowed error.  A language with too few
labelled texts for any such cutoff gets none, and a warning names it.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.texts import SPACE, word_array
from barlake.session import stored

#: Words in a window that counts as repeated within a text.
WINDOW = 5

#: Share of good texts that all rules together may reject.  Four rules in four languages then need
#: 459 good labels a language; one hundredth would need 2,305.
RISK = 0.05

#: Measures that grow with junk, in thousandths.
MEASURES = {
    "symbols": "1000 * n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "1000 * n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "1000 * n_repeat_words / greatest(n_words, 1)",
    "word_length": "10 * word_chars / greatest(n_words, 1)",
}


def _repeated_words(words: Column, hashes: Column, windows: Column, ordered: Column) -> dict:
    """The steps to the number of words in windows that are found twice or more."""
    return {
        "_hashes": F.transform(words, lambda w: F.xxhash64(w)),
        "_windows": F.when(F.size(words) >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size(words) - WINDOW),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))),
        "_ordered": F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(
            F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))),
        "_repeated": F.sort_array(F.transform(F.filter(ordered, lambda x, i: (
            x["hash"] == F.get(ordered, i + 1)["hash"])
            | (x["hash"] == F.get(ordered, i - 1)["hash"])), lambda x: x["at"])),
        "n_repeat_words": F.coalesce(F.aggregate(
            "_repeated", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda a, at: F.struct((at + WINDOW).alias("end"), (
                a["n"] + WINDOW - F.greatest(a["end"] - at, F.lit(0))).alias("n")),
            lambda a: a["n"]), F.lit(0)).cast("long"),
    }


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            group_col: str = "lang") -> DataFrame:
    """Counts of every text, with the group whose cutoffs apply to it; null texts have no words."""
    text = F.col("_text")
    found = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(group_col).cast("string"), F.lit("")).alias("stratum"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    found = found.withColumn("_words", word_array(text)).withColumn(
        "_lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]")))
    steps = _repeated_words(*map(F.col, ("_words", "_hashes", "_windows", "_ordered")))
    for name, step in steps.items():
        found = found.withColumn(name, step)
    return found.select(
        "doc_id", "stratum", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long")
        .alias("n_symbols"), F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words")


def allowed_rejections(n: Column, share: float, error: Column) -> Column:
    """The most ``k`` for which ``k`` or fewer of ``n`` have a chance of at most ``error``.

    Each text is above the cutoff with probability ``share``; null if even
    ``k = 0`` is likelier than ``error``.
    """
    odds = share / (1 - share)
    start = F.struct((n * F.log1p(F.lit(-share))).alias("log"), F.lit(0.0).alias("chance"),
                     F.lit(-1).cast("long").alias("k"))

    def step(a: Column, i: Column) -> Column:
        chance = a["chance"] + F.exp(a["log"])
        return F.struct((a["log"] + F.log((n - i) / (i + 1) * odds)).alias("log"),
                        chance.alias("chance"),
                        F.when(chance <= error, i).otherwise(a["k"]).alias("k"))

    # The chance of k or fewer passes one half near n * share.
    most = F.least(n - 1, F.ceil(n * share)).cast("long")
    k = F.aggregate(F.sequence(F.lit(0).cast("long"), most), start, step, lambda a: a["k"])
    return F.when(k >= 0, k)


def cutoffs(good: DataFrame, risk: float = RISK, error: float = 0.05) -> DataFrame:
    """Rows (stratum, cutoffs): a map from measure to cutoff, from measured good texts.

    In every stratum all rules together reject more than ``risk`` of good texts
    only with probability ``error``, over all strata.
    """
    values = F.explode(F.create_map(*[x for name, how in MEASURES.items() for x in (
        F.lit(name), F.floor(F.expr(how)))]))
    levels = good.select("stratum", values.alias("rule", "value")) \
        .groupBy("stratum", "rule", "value").agg(F.count("*").alias("n"))
    own = Window.partitionBy("stratum", "rule")
    levels = levels.withColumn("total", F.sum("n").over(own)).withColumn(
        "above", F.coalesce(F.sum("n").over(own.orderBy(F.desc("value")).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    groups = good.agg(F.countDistinct("stratum").alias("groups"))
    part = F.lit(error) / (F.col("groups") * len(MEASURES))
    sizes = levels.select("stratum", "rule", "total").distinct().crossJoin(F.broadcast(groups)) \
        .select("stratum", "rule", allowed_rejections(
            F.col("total"), risk / len(MEASURES), part).alias("allowed"))
    return (levels.join(sizes, ["stratum", "rule"]).where("above <= allowed")
            .groupBy("stratum", "rule").agg(F.min("value").alias("cutoff"))
            .groupBy("stratum").agg(F.map_from_entries(F.collect_list(
                F.struct("rule", "cutoff"))).alias("cutoffs")))


def without_cutoffs(measured: DataFrame, found: DataFrame) -> list[str]:
    """The strata of measured texts that have no cutoff, so that only the base rules hold there."""
    return sorted(r.stratum for r in measured.select("stratum").distinct()
                  .join(found, "stratum", "left_anti").collect())


def judge(docs: DataFrame, labels: DataFrame, risk: float = RISK, error: float = 0.05,
          **columns: str) -> DataFrame:
    """The measures of every document with ``base_failed`` and ``kept``.

    ``labels`` has doc_id and quality, 1 for a good text.  Texts of fewer than
    ten words, or with over a fifth of their words repeated, fail in any case
    and take no part in choosing cutoffs.
    """
    failed = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
    measured = stored(measure(docs, **columns).withColumn("base_failed", F.expr(failed)),
                      "text-measures")
    good = labels.where("quality = 1").select("doc_id").distinct()
    found = stored(cutoffs(measured.where("NOT base_failed").join(good, "doc_id"), risk, error),
                   "quality-cutoffs")
    if missing := without_cutoffs(measured, found):
        logging.getLogger(__name__).warning(
            "too few good labels for quality cutoffs in: %s", ", ".join(map(repr, missing)))
    within = [F.coalesce(F.floor(F.expr(how)) <= F.col("cutoffs")[name], F.lit(True))
              for name, how in MEASURES.items()]
    kept = ~F.col("base_failed")
    for one in within:
        kept = kept & one
    return measured.join(found, "stratum", "left").withColumn("kept", kept).drop("cutoffs")


def judged_documents(spark, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(spark.read.parquet(f"{root}/documents.parquet"),
                 spark.read.parquet(f"{root}/labels.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
