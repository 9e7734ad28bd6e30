"""Toxicity scores from a factorization machine over hashed terms.

Terms are the words of a text and the beginnings of longer words, which inflected
forms and compounds share.  A term found often is several terms: one for each
doubling of its number.  The machine adds up a weight for every term and, for every
pair of terms, the product of their factors.  So it can learn that an insult counts
beside a mention of a group and not alone, which no sum of weights can say.

Only terms that labelled texts tie to toxicity beyond chance take part.  The machine
is therefore small, and long texts don't gather noise from thousands of others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.texts import map_slices, texts_of
from barlake.session import stored

WORD = re.compile(r"[^\W\d_]+")
#: Beginnings of words that are terms too, in characters.
BEGINNINGS = (4, 6)
#: Stands for any word, so that the length of a text is a term as well.
LENGTH = 0
#: Bits of a term's hash, and those for the doublings of its number.
HASH_BITS, LEVEL_BITS = 26, 5
#: Labelled texts, and terms, that the machine is fitted on at most.
MOST_TEXTS, MOST_TERMS = 20_000, 20_000


@lru_cache(maxsize=200_000)
def hashes(word: str) -> tuple[int, ...]:
    """The hashes of a word and of its beginnings."""
    from xxhash import xxh32_intdigest

    forms = [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n)]
    return tuple(xxh32_intdigest(f) >> 32 - HASH_BITS for f in forms)


def terms_of(text: str, known: set[int] | None = None) -> list[int]:
    """The terms of a text, those with a hash in ``known`` alone if it is given."""
    words = WORD.findall(text.lower())
    found = Counter({LENGTH: len(words)})
    for word, n in Counter(words).items():
        for value in hashes(word):
            if known is None or value in known:
                found[value] += n
    return [value << LEVEL_BITS | level for value, n in found.items() for level in range(n.bit_length())]


@dataclass
class Machine:
    """A factorization machine; ``terms`` gives each term its row in the arrays."""

    terms: dict[int, int]
    bias: float
    weights: object
    factors: object

    def logits(self, rows, owners, count: int):
        """Log odds of ``count`` texts, whose terms are in ``rows``, and the texts' sums of factors."""
        import numpy as np

        sums = np.zeros((count, self.factors.shape[1]))
        np.add.at(sums, owners, self.factors[rows])
        squares = np.bincount(owners, (self.factors[rows] ** 2).sum(axis=1), count)
        return (self.bias + np.bincount(owners, self.weights[rows], count)
                + ((sums ** 2).sum(axis=1) - squares) / 2), sums

    def rows_of(self, text: list[int]):
        """The rows of a text's known terms."""
        import numpy as np

        return np.array([self.terms[t] for t in text if t in self.terms], dtype=np.int64)

    def scores(self, texts: list[list[int]]):
        """The chance of each text, given by its terms, to be toxic."""
        import numpy as np

        logits, _ = self.logits(*joined([self.rows_of(t) for t in texts]), len(texts))
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def joined(texts: list):
    """The rows of several texts in one array, and the text that each comes from."""
    import numpy as np

    return (np.concatenate([np.zeros(0, np.int64), *texts]),
            np.repeat(np.arange(len(texts)), [len(t) for t in texts]))


def fit_machine(texts: list[list[int]], toxic: list[int], factors: int = 8, passes: int = 20,
                rate: float = 0.05, decay: float = 1e-4, batch: int = 128) -> Machine:
    """Fit a machine to texts, given by their terms, by adaptive gradient steps (AdaGrad)."""
    import numpy as np

    rng = np.random.default_rng(1)
    terms = {t: i for i, t in enumerate(sorted({t for own in texts for t in own}))}
    share = (sum(toxic) + 0.5) / (len(toxic) + 1)
    machine = Machine(terms, float(np.log(share / (1 - share))), np.zeros(len(terms)),
                      rng.normal(0, 0.05, (len(terms), factors)))
    labels, past = np.array(toxic, dtype=float), [np.full(1, 1e-6), np.full(len(terms), 1e-6),
                                                  np.full((len(terms), factors), 1e-6)]
    found = [machine.rows_of(t) for t in texts]
    for _ in range(passes):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at: at + batch]
            rows, owners = joined([found[i] for i in chosen])
            logits, sums = machine.logits(rows, owners, len(chosen))
            error = 1 / (1 + np.exp(-np.clip(logits, -500, 500))) - labels[chosen]
            used, place = np.unique(rows, return_inverse=True)
            slopes = [error.sum(keepdims=True), np.bincount(place, error[owners], len(used)),
                      np.zeros((len(used), factors))]
            np.add.at(slopes[2], place, error[owners, None] * (sums[owners] - machine.factors[rows]))
            bias = np.array([machine.bias])
            for value, slope, seen, own in zip((bias, machine.weights, machine.factors), slopes, past,
                                               (slice(None), used, used)):
                slope = slope / len(chosen) + decay * value[own]
                seen[own] += slope ** 2
                value[own] -= rate * slope / np.sqrt(seen[own])
            machine.bias = float(bias[0])
    return machine


def tied_terms(found: DataFrame, most: int = MOST_TERMS) -> DataFrame:
    """The terms that toxic texts have more, or less, often than others beyond chance.

    ``found`` has the ``terms`` of every text and whether it is ``toxic``, 1 or 0.
    The likelihood-ratio statistic compares the numbers of toxic and other texts,
    with the term and without it, with those expected if the two had nothing to do
    with each other.  It must be so high that of all terms less than one would
    reach it by chance.  The terms for a text's length always take part.
    """
    texts, toxic = found.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = stored(found.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("k")), "term-counts")
    cells = [("k", f"n * {toxic}"), ("n - k", f"n * ({texts} - {toxic})"),
             (f"{toxic} - k", f"({texts} - n) * {toxic}"),
             (f"{texts} - n - {toxic} + k", f"({texts} - n) * ({texts} - {toxic})")]
    tie = " + ".join(f"CASE WHEN {a} > 0 THEN 2 * ({a}) * ln(({a}) * {texts} / ({b})) ELSE 0 END"
                     for a, b in cells)
    least = 2 * math.log(max(2, counts.count()))
    is_length = F.col("term") < 1 << LEVEL_BITS
    return counts.withColumn("tie", F.when(is_length, float("inf")).otherwise(F.expr(tie))) \
        .where(F.col("tie") >= least).orderBy(F.desc("tie"), "term").limit(most).select("term")


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_TEXTS, id_col: str = "doc_id",
                 text_col: str = "text") -> Machine:
    """Fit a machine to the texts whose ids ``labels`` has, with ``toxic`` 1 or 0.

    Of more than ``most`` labelled ids those with the smallest hashes are taken.
    Null labels and null ids don't count; of several labels of a text the highest
    one does.  Without labelled texts all scores are one half.
    """
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # At most ``most`` rows of an id and a label are broadcast.
    texts = texts_of(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id").select("toxic", "text")

    def make():
        return lambda batch: {"toxic": batch["toxic"],
                              "terms": [terms_of(t) for t in batch["text"].to_pylist()]}

    found = stored(map_slices(texts, make, "toxic int, terms array<int>"), "labelled-terms")
    tied = {r.term for r in tied_terms(found).collect()}
    wanted = found.sparkSession.sparkContext.broadcast(tied)

    def keep():
        return lambda batch: {"toxic": batch["toxic"], "terms": [
            [t for t in own if t in wanted.value] for own in batch["terms"].to_pylist()]}

    # The bounded sample, with the terms that take part alone, in a fixed order.
    rows = sorted((r.terms, r.toxic) for r in map_slices(
        found, keep, "toxic int, terms array<int>").collect())
    return fit_machine([terms for terms, _ in rows], [toxic for _, toxic in rows])


def score_toxicity(docs: DataFrame, machine: Machine, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row (doc_id, score) per row of ``docs``: the chance that its whole text is toxic.

    A null text counts as empty, and an empty one has the score of a text
    without any of the machine's terms.
    """
    sent = docs.sparkSession.sparkContext.broadcast(machine)

    def make():
        known = {t >> LEVEL_BITS for t in sent.value.terms}
        return lambda batch: {"doc_id": batch["doc_id"], "score": sent.value.scores(
            [terms_of(t, known) for t in batch["text"].to_pylist()])}

    return map_slices(texts_of(docs, id_col, text_col), make, "doc_id long, score double")


def scored_documents(spark, root: str) -> DataFrame:
    """Toxicity of every document, by a machine that has not seen the labels of a fifth of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
