"""Removal of passages that an earlier document already has.

A passage is a window of consecutive words.  Windows are compared by hashes at
growing lengths, each twice the one before: only windows that are repeated at
one length are looked at again at the next, and the last length is that of the
whole window.

At the shorter lengths a window is known by its least hash of that length.  Two
equal windows have the same one, and neighbouring windows mostly share it, so
few hashes stand for all windows of a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.texts import WORD, map_slices, texts_of
from barlake.session import stored

#: Below this length windows of unrelated texts are often equal.
SHORTEST = 20


def lengths_to(window: int) -> list[int]:
    """The lengths to compare, ascending, each at most twice the one before."""
    lengths = [window]
    while lengths[0] >= 2 * SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


class WindowHashes:
    """Hashes of the windows of texts; those of single words are remembered."""

    def __init__(self):
        import numpy as np
        from xxhash import xxh64_intdigest

        class Words(dict):
            def __missing__(self, word):
                self[word] = value = xxh64_intdigest(word.encode())
                return value

        self.np, self.words = np, Words()

    def of_words(self, text: str):
        if len(self.words) > 1_000_000:
            self.words.clear()
        return self.np.array([*map(self.words.__getitem__, WORD.findall(text))],
                             dtype=self.np.uint64)

    def of_length(self, words, length: int, seed: int = 0):
        """The hash of every run of ``length`` words, from those of its two halves."""
        np, size = self.np, 1
        found = words ^ np.uint64(seed)
        while size < length:
            step = min(size, length - size)
            found = (found[:-step] * np.uint64(0x9E3779B97F4A7C15)
                     + (found[step:] ^ found[step:] >> np.uint64(29))
                     * np.uint64(0xBF58476D1CE4E5B9))
            found ^= found >> np.uint64(32)
            size += step
        return found

    def least(self, words, length: int, window: int):
        """For every window the least hash of ``length`` words inside it."""
        np = self.np
        found, span, size = self.of_length(words, length), window - length + 1, 1
        while size < span:
            step = min(size, span - size)
            found = np.minimum(found[:-step], found[step:])
            size += step
        return found


def _repeated(rows: DataFrame, *keys: str) -> DataFrame:
    """The keys that occur in several documents, with the first of these."""
    return rows.groupBy(*keys).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")) \
        .where("first < last").select(*keys, "first")


def repeated_windows(texts: DataFrame, window: int) -> DataFrame | None:
    """Rows (doc_id, at): the windows that also start in a document with a smaller doc_id.

    None if no window is left over at some length.
    """
    *shorter, _ = lengths_to(window)
    rows, before = texts.withColumn("alive", F.lit(None).cast("array<long>")), None
    for length in shorter:
        def make(length=length, before=before):
            hashes = WindowHashes()
            np = hashes.np

            def apply(batch):
                ids, found = [], []
                for doc_id, text, alive in zip(*(batch[n].to_pylist()
                                                 for n in ("doc_id", "text", "alive"))):
                    words = hashes.of_words(text)
                    if len(words) < window:
                        continue
                    least = hashes.least(words, length, window)
                    if alive is not None:
                        held = np.array(alive, dtype=np.int64).view(np.uint64)
                        least = least[np.isin(hashes.least(words, before, window), held)]
                    own = np.unique(least)
                    ids.append(np.full(len(own), doc_id))
                    found.append(own.view(np.int64))
                return {"doc_id": np.concatenate(ids or [np.empty(0, np.int64)]),
                        "hash": np.concatenate(found or [np.empty(0, np.int64)])}

            return apply

        hashed = stored(map_slices(rows, make, "doc_id long, hash long"), "window-hashes")
        repeated = stored(_repeated(hashed, "hash"), "repeated-hashes")
        if repeated.isEmpty():
            return None
        alive = hashed.join(repeated, "hash").groupBy("doc_id").agg(
            F.collect_set("hash").alias("alive"))
        rows, before = texts.join(alive, "doc_id"), length

    def make_last():
        hashes = WindowHashes()
        np = hashes.np

        def apply(batch):
            columns = {n: [np.empty(0, np.int64)] for n in ("doc_id", "at", "hash", "check")}
            for doc_id, text, alive in zip(*(batch[n].to_pylist()
                                             for n in ("doc_id", "text", "alive"))):
                words = hashes.of_words(text)
                if len(words) < window:
                    continue
                full = hashes.of_length(words, window)
                at = np.arange(len(full))
                if alive is not None:
                    held = np.array(alive, dtype=np.int64).view(np.uint64)
                    at = np.flatnonzero(np.isin(hashes.least(words, before, window), held))
                check = hashes.of_length(words, window, seed=0x5DEECE66D) >> np.uint64(33)
                columns["doc_id"].append(np.full(len(at), doc_id))
                columns["at"].append(at)
                columns["hash"].append(full[at].view(np.int64))
                columns["check"].append(check[at].view(np.int64))
            return {n: np.concatenate(x) for n, x in columns.items()}

        return apply

    # A hash of 64 bits and a second of 31 stand for the words of a whole window.
    found = stored(map_slices(rows, make_last, "doc_id long, at int, hash long, check int"),
                   "whole-windows")
    first = stored(_repeated(found, "hash", "check"), "repeated-windows")
    return found.join(first, ["hash", "check"]).where("first < doc_id").select("doc_id", "at")


def drop_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One row (doc_id, n_words, n_removed, kept) per row of ``docs``.

    A word goes if a window over it also starts in a document with a smaller
    doc_id; ``kept`` joins the other words by one space.  Texts shorter than a
    window, empty and null ones stay.  Rows that share a doc_id are versions of
    one document: they don't count as repeats of each other, and a place that
    is repeated in one is removed in all.
    """
    texts = texts_of(docs, id_col, text_col)
    windows = repeated_windows(texts, window)
    if windows is None:
        marked = texts.withColumn("starts", F.lit(None).cast("array<int>"))
    else:
        marked = texts.join(windows.groupBy("doc_id").agg(F.collect_set("at").alias("starts")),
                            "doc_id", "left")

    def make():
        import numpy as np

        def apply(batch):
            counts, removed, kept = [], [], []
            for text, starts in zip(batch["text"].to_pylist(), batch["starts"]):
                words = WORD.findall(text)
                counts.append(len(words))
                if starts.is_valid:
                    edges = np.zeros(len(words) + window + 1, dtype=np.int64)
                    at = starts.values.to_numpy()
                    edges[at[at < len(words)]] += 1
                    edges[at[at < len(words)] + window] -= 1
                    stays = np.cumsum(edges)[: len(words)] == 0
                    words = [words[i] for i in np.flatnonzero(stays)]
                removed.append(counts[-1] - len(words))
                kept.append(" ".join(words))
            return {"doc_id": batch["doc_id"], "n_words": counts, "n_removed": removed,
                    "kept": kept}

        return apply

    return map_slices(marked, make, "doc_id long, n_words long, n_removed long, kept string")


def deduplicated_documents(spark, root: str) -> DataFrame:
    """Every document without its passages of 50 words that an earlier one has, as a digest."""
    found = drop_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
