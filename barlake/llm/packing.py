"""Packing of documents into sequences of one length with little padding.

Documents are cut into pieces of at most a sequence's length.  Pieces are dealt
at random into groups of bounded size, and each group is packed on its own by
first-fit decreasing: the longest piece first, into the first sequence that has
room.  A tournament tree over the sequences' free room finds that sequence in
logarithmic time.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.tokens import token_ids

#: Bytes of text in a group, on average; no tokenizer makes more ids than a text has bytes.
GROUP_BYTES = 12_000_000

PACKED = ("doc_id long, start long, length long, tokens binary, doc_tokens long, "
          "sequence_id long, offset long")


class FreeRoom:
    """A tournament tree: every node holds the most free room of the bins below it."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin with room for it: its number and free room before."""
        most, node = self.most, 1
        while node < self.leaves:
            node = 2 * node if most[2 * node] >= size else 2 * node + 1
        free = most[node]
        most[node] = free - size
        place = node - self.leaves
        node >>= 1
        while node:
            most[node] = max(most[2 * node], most[2 * node + 1])
            node >>= 1
        return place, free


def first_fit_decreasing(sizes: list[int], room: int) -> list[tuple[int, int]]:
    """The bin and the offset in it of every piece; ties go by position."""
    tree, placed = FreeRoom(len(sizes), room), [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at, free = tree.place(sizes[i])
        placed[i] = at, room - free
    return placed


def pack(tokens: DataFrame, groups: int, length: int = 2048) -> DataFrame:
    """Pack rows (doc_id, tokens) into sequences of ``length`` ids.

    Returns a row per piece: its document, ``start`` in it, ``length``, its
    ids as binary, the document's number of ids, and its place.  A sequence's
    number is unique over all groups.  Rows without ids have no piece; repeated
    rows are packed as often as they come.
    """
    total = F.coalesce(F.length("tokens") / 4, F.lit(0)).cast("long")
    starts = F.when(total > 0, F.sequence(F.lit(0).cast("long"), total - 1,
                                          F.lit(length).cast("long")))
    cut = F.transform(starts, lambda at: F.struct(
        at.alias("start"), F.substring("tokens", (4 * at + 1).cast("int"), F.lit(4 * length))
        .alias("tokens")))
    pieces = (tokens.select("doc_id", total.alias("doc_tokens"), F.explode(cut).alias("piece"))
              .select("doc_id", "doc_tokens", "piece.start", "piece.tokens",
                      F.pmod(F.xxhash64("doc_id", "piece.start"), F.lit(groups)).alias("group")))

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        sizes = [len(x) // 4 for x in group["tokens"].to_pylist()]
        placed = first_fit_decreasing(sizes, length)
        first = group["group"][0].as_py() << 32
        return pa.table({"doc_id": group["doc_id"], "start": group["start"],
                         "length": pa.array(sizes, pa.int64()), "tokens": group["tokens"],
                         "doc_tokens": group["doc_tokens"],
                         "sequence_id": pa.array([first + b for b, _ in placed], pa.int64()),
                         "offset": pa.array([o for _, o in placed], pa.int64())})

    return pieces.groupBy("group").applyInArrow(place, PACKED)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and pack them; null texts count as empty."""
    size = docs.agg(F.sum(F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) + 1)).first()[0]
    groups = 1 + (size or 0) // GROUP_BYTES
    return pack(token_ids(docs, tokenizer_path, end_id, id_col, text_col), groups, length)


def packed_documents(spark, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), path)
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
