"""Token files: ids in canonical length-limited Huffman code, in document order.

A token file is a Parquet folder.  Each of its rows is a block that can be
decoded alone: the ids of consecutive documents as one string of bits, and the
bit offset of every 256th id.  Decoding starts at all these checkpoints of a
block at once and looks up one id for each of them per step.  The folder
``codebook`` beside the blocks holds the code length of every id; a canonical
code follows from its lengths.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.texts import map_slices, texts_of
from barlake.llm.tokens import Pieces, per_worker, read_tokenizer
from barlake.session import checkpoint_dir, stored

#: Longest code in bits; up to 2 ** LIMIT different ids can be coded.
LIMIT = 18
#: Ids between two checkpoints, and ids after which a block ends with its document.
STEP = 256
BLOCK_IDS = 1 << 19

PLAIN = "part int, block int, start long, doc_ids array<long>, sizes array<long>, tokens binary"
CODED = ("part int, block int, start long, doc_ids array<long>, sizes array<long>, "
         "checkpoints array<long>, bits binary")


def code_lengths(counts: list[int], limit: int = LIMIT) -> list[int]:
    """Best code lengths of at most ``limit`` bits for these counts, by package-merge.

    Each round pairs up the cheapest items into packages and merges them with
    the symbols; going back, the symbols among the items taken in a round gain
    one bit.
    """
    import numpy as np

    if len(counts) < 2:
        return [1] * len(counts)
    if len(counts) > 1 << limit:
        raise ValueError(f"{len(counts)} ids don't fit into codes of {limit} bits")
    order = np.argsort(counts, kind="stable")
    symbols = np.asarray(counts, dtype=np.float64)[order]
    rounds, items, merged = [], symbols, np.ones(len(symbols), dtype=bool)
    for _ in range(limit):
        rounds.append(merged)
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([symbols, pairs])
        by_cost = np.argsort(both, kind="stable")
        merged, items = by_cost < len(symbols), both[by_cost]
    lengths, taken = np.zeros(len(symbols), dtype=int), 2 * len(symbols) - 2
    for from_symbols in reversed(rounds):
        own = int(from_symbols[:taken].sum())
        lengths[:own] += 1
        taken = 2 * (taken - own)
    result = np.empty_like(lengths)
    result[order] = lengths
    return result.tolist()


class Code:
    """A canonical code: ids in order of (length, id) have ascending codes."""

    def __init__(self, lengths: dict[int, int]):
        import numpy as np

        self.np = np
        ids = np.array(sorted(lengths, key=lambda i: (lengths[i], i)), dtype=np.int64)
        sizes = np.array([lengths[i] for i in ids.tolist()], dtype=np.int64)
        spans = np.left_shift(1, LIMIT - sizes)  # table entries that begin with each code
        first = np.cumsum(spans) - spans
        top = int(ids.max(initial=0)) + 1
        self.codes, self.sizes = np.zeros(top, dtype=np.uint64), np.zeros(top, dtype=np.int64)
        self.codes[ids], self.sizes[ids] = first >> (LIMIT - sizes), sizes
        self.table_ids = np.zeros(1 << LIMIT, dtype="<u4")
        self.table_sizes = np.ones(1 << LIMIT, dtype=np.int64)
        filled = int(spans.sum())
        self.table_ids[:filled] = np.repeat(ids, spans)
        self.table_sizes[:filled] = np.repeat(sizes, spans)

    def encode(self, tokens: bytes) -> tuple[bytes, list[int]]:
        """The bits of these ids, and the bit offset of every STEP-th id."""
        np = self.np
        ids = np.frombuffer(tokens, dtype="<u4")
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        at = ends - sizes
        # A code starts in one 32-bit word and may reach into the next; codes
        # don't overlap, so the sum of those in a word is its value.
        shifted = self.codes[ids] << (64 - (at & 31) - sizes).astype(np.uint64)
        word = at >> 5
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words = np.zeros(int(ends[-1] >> 5) + 2 if len(ids) else 0, dtype=np.uint64)
        if len(ids):
            words[word[first]] += np.add.reduceat(shifted >> np.uint64(32), first)
            words[word[first] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
        return words.astype(">u4").tobytes(), at[::STEP].tolist()

    def decode(self, bits: bytes, checkpoints: list[int], count: int) -> bytes:
        """The first ``count`` ids, from all checkpoints at once."""
        np = self.np
        data = np.frombuffer(bits + bytes(STEP * LIMIT // 8 + 8), dtype=np.uint8).astype(np.int64)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at = np.array(checkpoints, dtype=np.int64)
        found = np.empty((len(at), STEP), dtype="<u4")
        for step in range(min(STEP, count)):
            code = window[at >> 3] >> (32 - LIMIT - (at & 7)) & ((1 << LIMIT) - 1)
            found[:, step] = self.table_ids[code]
            at += self.table_sizes[code]
        return found.tobytes()[: 4 * count]


def _plain_blocks(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """The ids of all documents in ascending order of doc_id, in blocks.

    ``start`` counts the ids before a block in its part.
    """
    content, end = read_tokenizer(docs, tokenizer_path), end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, block = TaskContext.get().partitionId(), 0
        pieces = per_worker(content, Pieces)
        ids, found, size, start = [], [], 0, 0

        def rows():
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()),
                 pa.array([start], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([[len(x) // 4 for x in found]], pa.list_(pa.int64())),
                 pa.array([b"".join(found)], pa.binary())],
                names=["part", "block", "start", "doc_ids", "sizes", "tokens"])

        for batch in batches:
            for doc_id, tokens in zip(batch["doc_id"].to_pylist(), pieces.encode(batch["text"])):
                ids.append(doc_id)
                found.append(tokens.as_py() + end)
                size += len(found[-1])
                if size >= 4 * BLOCK_IDS:
                    yield rows()
                    start += size // 4
                    ids, found, size, block = [], [], 0, block + 1
        if ids:
            yield rows()

    in_order = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return in_order.mapInArrow(run, PLAIN)


def _id_counts(blocks: DataFrame) -> dict[int, int]:
    """How often each id occurs: one row per id at most, whatever the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for tokens in batch["tokens"]:
                own = np.bincount(np.frombuffer(tokens.as_py(), dtype="<u4"))
                total = np.pad(total, (0, max(0, len(own) - len(total))))
                total[: len(own)] += own
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids])],
                                         names=["id", "n"])

    counted = blocks.select("tokens").mapInArrow(count, "id long, n long")
    return {r["id"]: r["n"] for r in counted.groupBy("id").agg(F.sum("n").alias("n")).collect()}


def write_token_file(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode all documents and write their ids to the new folder ``path``.

    Each document's ids end with ``end_id``; a null text counts as empty.
    Repeated doc_ids stand side by side, in order of their texts.
    """
    spark = docs.sparkSession
    blocks = stored(_plain_blocks(docs, tokenizer_path, end_id), "token-blocks")
    counts = _id_counts(blocks)
    lengths = dict(zip(counts, code_lengths(list(counts.values())), strict=True))
    spark.createDataFrame(list(lengths.items()), "id long, bits int").coalesce(1) \
        .write.parquet(f"{path}/codebook")

    # Ids before each part; there is one row per shuffle partition, whatever the data's size.
    before, total = {}, 0
    for row in blocks.groupBy("part").agg(
            F.max(F.col("start") + F.expr("aggregate(sizes, 0L, (a, b) -> a + b)")).alias("n")
            ).orderBy("part").collect():
        before[row["part"]] = total
        total += row["n"]
    sent = spark.sparkContext.broadcast((lengths, before))

    def make():
        lengths, before = sent.value
        code = Code(lengths)

        def apply(batch):
            coded = [code.encode(t.as_py()) for t in batch["tokens"]]
            starts = [before[part] + start for part, start in
                      zip(batch["part"].to_pylist(), batch["start"].to_pylist())]
            return {n: batch[n] for n in ("part", "block", "doc_ids", "sizes")} | {
                "start": starts, "bits": [b for b, _ in coded], "checkpoints": [c for _, c in coded]}

        return apply

    map_slices(blocks, make, CODED, rows=4) \
        .write.partitionBy("part").parquet(f"{path}/blocks")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row (doc_id, start, tokens) per document; ``start`` counts the ids before it."""
    lengths = {r["id"]: r["bits"] for r in spark.read.parquet(f"{path}/codebook").collect()}
    sent = spark.sparkContext.broadcast(lengths)

    def make():
        code = Code(sent.value)

        def apply(batch):
            found = {"doc_id": [], "start": [], "tokens": []}
            for row in batch.to_pylist():
                tokens = code.decode(row["bits"], row["checkpoints"], sum(row["sizes"]))
                at = 0
                for doc_id, size in zip(row["doc_ids"], row["sizes"]):
                    found["doc_id"].append(doc_id)
                    found["start"].append(row["start"] + at)
                    found["tokens"].append(tokens[4 * at: 4 * (at + size)])
                    at += size
            return found

        return apply

    blocks = spark.read.schema(CODED).parquet(f"{path}/blocks")
    return map_slices(blocks, make, "doc_id long, start long, tokens binary", rows=1)


def coded_documents(spark: SparkSession, root: str, tokenizer: str | None = None,
                    path: str | None = None) -> DataFrame:
    """Write all documents to a token file and read it back: each one's place and checksum."""
    source = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = path or f"{checkpoint_dir(spark)}/token-file-{os.urandom(8).hex()}"
    write_token_file(spark.read.parquet(f"{root}/documents.parquet"), target, source)
    return read_token_file(spark, target).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))
