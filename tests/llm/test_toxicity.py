"""Toxicity scores on made-up texts, and what a factorization machine learns beyond weights."""

import numpy as np

from barlake.llm import toxicity


def made_up(count, seed):
    """Texts made up for the test; those with the word "grobble" or a compound of it are toxic."""
    rng = np.random.default_rng(seed)
    for i in range(count):
        words = [f"plain{chr(97 + a)}{chr(97 + b)}" for a, b in rng.integers(0, 26, (rng.integers(5, 60), 2))]
        toxic = i % 4 == 0
        if toxic:
            words.insert(len(words) // 2, ["GROBBLE,", "grobblehead", "grobblish!"][i // 4 % 3])
        yield " ".join(words), int(toxic)


def test_held_out_texts(spark):
    texts = list(made_up(800, 3))
    rows = [(i, t, None, 1.0) for i, (t, _) in enumerate(texts)]
    rows += [(None, "grobble", None, 1.0), (None, None, None, 1.0), (1000, "", None, 1.0),
             (1001, "quiet " * 200000 + "grobble", None, 1.0), (1, "grobble", None, 1.0)]
    # columns named like those that the operator adds
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    labels = [(i, y) for i, (_, y) in enumerate(texts) if i % 5]
    labels = spark.createDataFrame(labels + [(None, 1), (5, None), (7, 0), (7, 0)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    seen = [(r.doc_id, r.score >= 0.5) for r in found if r.doc_id is not None]
    assert all(high == bool(texts[i][1]) for i, high in seen if i % 5 == 0 and i < 1000)
    assert sorted(r.score >= 0.5 for r in found if r.doc_id is None) == [False, True]
    assert (1000, False) in seen and (1001, True) in seen and (1, True) in seen


def test_pairs_count_where_weights_cannot_tell():
    # toxic if and only if both or neither of the first two terms are there: no sum of weights fits
    texts = [[t for t in (1, 2) if i >> t & 1] + [3 + i % 5] for i in range(400)]
    toxic = [int((1 in t) == (2 in t)) for t in texts]
    machine = toxicity.fit_machine(texts, toxic, passes=60)
    assert (np.round(machine.scores(texts)) == toxic).all()
    weights = toxicity.fit_machine(texts, toxic, factors=0, passes=60)
    assert (np.round(weights.scores(texts)) == toxic).mean() < 0.8


def test_ties_are_likelihood_ratios(spark):
    texts = [([32, 64], 1)] * 30 + [([64], 0)] * 50 + [([96, 0], 0)] * 20 + [([96], 1)] * 1
    found = spark.createDataFrame(texts, "terms array<int>, toxic int")
    assert {r.term for r in toxicity.tied_terms(found).collect()} == {0, 32, 64, 96}
    # a term that a third of each kind has tells nothing
    even = spark.createDataFrame([([32] * (i % 3 == 0), i % 2) for i in range(60)], found.schema)
    assert toxicity.tied_terms(even).count() == 0


def test_without_texts_or_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    machine = toxicity.fit_toxicity(docs, labels)
    assert toxicity.score_toxicity(docs, machine).first().score == 0.5
    assert toxicity.score_toxicity(docs.where("false"), machine).count() == 0
