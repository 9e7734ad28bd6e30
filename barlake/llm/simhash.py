"""Near-duplicate texts by SimHash fingerprints within a number of differing bits.

Two fingerprints that differ in at most 2r bits have a value in common that is
within r bits of both.  So every fingerprint stands for all its variants within
half the radius, and fingerprints that share a variant are candidates; their
distance is then checked.

A fingerprint has thousands of variants, so they aren't shuffled one by one.
The leading bits of a variant say where it goes.  Each fingerprint is sent once
to every value that its leading bits take in a variant, with the variants of
the other bits spelled out there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.components import components
from barlake.llm.texts import map_slices, texts_of
from barlake.session import stored

LOWER = {i: i + 32 for i in range(65, 91)}

#: Variants spelled out at a time in a task, and those of a row on average.
VARIANTS = 1_500_000
PER_ROW = 20


def fingerprint(text: str, shingle: int = 4) -> int:
    """The SimHash of a text over its word shingles, repeats counted; 0 without words."""
    import numpy as np
    from xxhash import xxh64_intdigest

    words = text.translate(LOWER).encode().split()  # of bytes, this splits at ASCII space alone
    count = len(words) - shingle + 1
    if count < 1:
        return xxh64_intdigest(b" ".join(words), 42) if words else 0
    joined = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    ones = np.zeros(64, dtype=np.int64)
    hashes = np.fromiter((xxh64_intdigest(s, 42) for s in joined), dtype=">u8", count=count)
    for at in range(0, count, 1 << 16):
        part = hashes[at: at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0,
                                                                             dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row (doc_id, bits) per row; ``bits`` is the fingerprint as a signed long."""

    def make():
        return lambda batch: {"doc_id": batch["doc_id"], "bits": [
            f - (f >> 63 << 64) for f in (fingerprint(t, shingle)
                                          for t in batch["text"].to_pylist())]}

    return map_slices(texts_of(docs, id_col, text_col), make, "doc_id long, bits long")


def flips(width: int, most: int) -> list[int]:
    """All numbers of ``width`` bits with at most ``most`` ones."""
    return [sum(1 << b for b in chosen) for n in range(most + 1)
            for chosen in combinations(range(width), n)]


def close_pairs(found: DataFrame, distance: int, leading: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``bits`` at most ``distance`` bits apart.

    Of the fingerprints with one common variant each is linked to the smallest.
    These are close to each other too, so every close pair is linked, directly
    or through others.
    """
    radius = (distance + 1) // 2
    prefix = F.shiftrightunsigned("bits", 64 - leading)
    masks = F.array(*[F.lit(m).cast("long") for m in flips(leading, radius)])
    sent = found.select("bits", F.explode(F.transform(masks, prefix.bitwiseXOR)).alias("prefix"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        rest = 64 - leading
        masks = [np.array(flips(rest, n), dtype=np.uint64) for n in range(radius + 1)]
        ones = np.array([bin(i).count("1") for i in range(1 << 16)], dtype=np.uint8)

        def count(x):
            return ones[x.view(np.uint16).reshape(-1, 4)].sum(axis=1)

        def pairs(bits, prefix):
            used = count((bits >> np.uint64(rest)) ^ prefix)
            values, owners = [], []
            for n in range(radius + 1):
                own = np.flatnonzero(used == n)
                base = prefix[own] << np.uint64(rest) | bits[own] & np.uint64((1 << rest) - 1)
                values.append((base[:, None] ^ masks[radius - n]).ravel())
                owners.append(np.repeat(own, len(masks[radius - n])))
            values, owners = np.concatenate(values), np.concatenate(owners)
            by_value = np.lexsort((bits[owners], values))
            values, owners = values[by_value], owners[by_value]
            first = np.flatnonzero(np.diff(values, prepend=~values[:1]) != 0)
            center = np.repeat(owners[first], np.diff(first, append=len(values)))
            apart = (center != owners) & (count(bits[center] ^ bits[owners]) <= distance)
            links = np.unique(center[apart].astype(np.int64) * len(bits) + owners[apart])
            ends = [bits[x].view(np.int64) for x in np.divmod(links, len(bits))]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["a", "b"])

        # Rows come in order of their prefix; whole prefixes are handled together.
        held, rows, most = [], 0, VARIANTS // PER_ROW
        for batch in batches:
            held.append([batch[n].to_numpy(zero_copy_only=False).view(np.uint64)
                         for n in ("bits", "prefix")])
            rows += batch.num_rows
            if rows < most:
                continue
            bits, prefix = (np.concatenate(x) for x in zip(*held))
            cut = int(np.searchsorted(prefix, prefix[-1]))
            if cut:
                yield pairs(bits[:cut], prefix[:cut])
            held, rows = [[bits[cut:], prefix[cut:]]], rows - cut
            most = max(VARIANTS // PER_ROW, 2 * rows)
        if rows:
            yield pairs(*(np.concatenate(x) for x in zip(*held)))

    return (sent.repartition("prefix").sortWithinPartitions("prefix")
            .mapInArrow(match, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every document: rows (doc_id, bits, component_id).

    The group of a document is named by the smallest doc_id that it reaches
    over links between fingerprints.  Equal texts, texts without words among
    them, are linked like any others.  A null text counts as empty; a repeated
    doc_id has a row for each of its rows.
    """
    found = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    nodes = stored(found.groupBy("bits").agg(F.min("doc_id").alias("first")), "fingerprint-nodes")
    # More fingerprints need more leading bits to spread their variants; the result is the same.
    leading = min(40, max(12, nodes.count().bit_length() - 2))
    linked = components(close_pairs(nodes.select("bits"), distance, leading))
    grouped = nodes.join(linked.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(names, "component").select("bits", "component_id"),
                   "fingerprint-groups")
    return found.join(named, "bits").select("doc_id", "bits", "component_id")


def document_groups(spark, root: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        "component_id")
