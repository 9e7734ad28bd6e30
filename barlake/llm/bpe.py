"""Byte-pair encoding and decoding by a deterministic tokenization automaton.

The automaton reads tokens, and accepts exactly the token sequences that the
merges produce.  It starts with one state and an arc to it for every base
symbol.  Each merge (u, v) -> w, in order, adds one gadget: every arc u now
leads to a copy of its old target without the arc v, and every state with an
arc u gains an arc w to where v led.  So u is never followed by v again, and w
stands in their place.

All arcs of one token lead to one state, so a state is known by its token and
the number of merges made when it was current, and a gadget is stored by the
one arc that it removes.  That keeps the table as small as the list of merges.

A word has one accepted path.  Encoding finds it from left to right by looking
up arcs; decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.texts import map_slices, texts_of
from barlake.llm.tokens import BATCH_ROWS, Pieces, byte_symbols, per_worker, read_tokenizer

SHIFT = 21  # token ids are below 2 ** SHIFT


class TokenAutomaton:
    """Arcs of the tokenization automaton of a vocabulary and its merges."""

    def __init__(self, vocab: dict[str, int], merges: list, word_end: str = ""):
        self.vocab, self.word_end = dict(vocab), word_end
        size = max(vocab.values(), default=0) + 1
        self.made = [0] * size      # the merge that made a token; 0 for a base symbol
        self.parts = [(0, 0)] * size
        self.removed: dict[int, int] = {}
        self.known: dict[int, bool] = {}
        for at, merge in enumerate(merges, 1):
            u, v = merge if isinstance(merge, (list, tuple)) else merge.split(" ")
            self._add_gadget(at, vocab[u], vocab[v], vocab[u + v], u + v)
        #: The length of the longest token with the same first three symbols.
        self.reach: dict[str, int] = {}
        for label in self.vocab:
            self.reach[label[:3]] = max(len(label), self.reach.get(label[:3], 3))

    def _add_gadget(self, at: int, u: int, v: int, w: int, label: str) -> None:
        if self.made[w]:
            raise ValueError(f"two merges make the token {label!r}")
        self.made[w], self.parts[w] = at, (u, v)
        if not self._arc_at(u, v, at):  # v never follows u, so the merge never happens
            del self.vocab[label]
        self.removed[u << SHIFT | v] = at

    def _arc_at(self, state: int, label: int, now: int) -> bool:
        """Whether the state after token ``state`` had an arc ``label`` before merge ``now``."""
        made, parts = self.made, self.parts
        while True:
            if self.removed.get(state << SHIFT | label, now) < now:
                return False
            if made[state] > made[label]:    # the state began as that after its right part
                now, state = made[state], parts[state][1]
            elif made[label]:                # the arc came to states that had its left part
                now, label = made[label] + 1, parts[label][0]
            else:
                return True

    def has_arc(self, state: int, label: int) -> bool:
        key = state << SHIFT | label
        found = self.known.get(key)
        if found is None:
            found = self.known[key] = self._arc_at(state, label, len(self.made) + 1)
        return found

    def encode(self, word: str) -> list[int]:
        """The ids of one pre-split word.

        The longest arc is tried first.  There is one path to each place of a
        word, so a place that leads nowhere is never tried again.
        """
        vocab, reach, size = self.vocab, self.reach, len(word)
        path, begins, dead = [], [], set()
        begin, end = 0, min(size, reach.get(word[:3], 3))
        while begin < size:
            while end > begin:
                if end not in dead:
                    token = vocab.get(word[begin:end] if end < size else
                                      word[begin:] + self.word_end)
                    if token is not None and (not path or self.has_arc(path[-1], token)):
                        break
                end -= 1
            if end > begin:
                path.append(token)
                begins.append(begin)
                begin, end = end, min(size, end + reach.get(word[end:end + 3], 3))
            elif path:
                dead.add(begin)
                path.pop()
                begin, end = begins.pop(), begin - 1
            else:
                raise ValueError(f"a symbol of {word!r} isn't in the vocabulary")
        return path


class TextEncoder(Pieces):
    """Ids of whole texts, by the automaton.

    The tokenizer file's own rules normalize and split a text into words.
    """

    def __init__(self, content: str):
        super().__init__(content)
        spec = json.loads(content)
        model = spec["model"]
        self.automaton = TokenAutomaton(model["vocab"], model["merges"],
                                        model.get("end_of_word_suffix") or "")
        self.word_ids = self.automaton.encode
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def text_ids(self, text: str) -> list[int]:
        ids: list[int] = []
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        for part in self.special_pattern.split(text):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                plain = normalizer.normalize_str(part) if normalizer else part
                for word, _ in splitter.pre_tokenize_str(plain):
                    ids += self.automaton.encode(word)
        return ids


class TextDecoder:
    """Texts of id sequences: the labels of their arcs, put together as the file says."""

    def __init__(self, content: str):
        spec = json.loads(content)
        self.labels = {i: t for t, i in spec["model"]["vocab"].items()}
        self.labels |= {t["id"]: t["content"] for t in spec["added_tokens"]}
        decoder = spec.get("decoder")
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"no rule for a decoder of type {decoder['type']}")
        self.bytes = None
        if decoder:
            symbols = byte_symbols()
            self.bytes = {i: bytes(map(symbols.__getitem__, t)) if set(t) <= symbols.keys()
                          else t.encode() for i, t in self.labels.items()}

    def decode(self, ids: list[int]) -> str:
        if self.bytes is None:
            return " ".join(map(self.labels.__getitem__, ids))
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row (doc_id, token_ids) per row of ``docs``.

    Null and empty texts have no ids; repeated rows stay repeated.
    """
    content = read_tokenizer(docs, tokenizer_path)

    def make():
        import numpy as np

        encoder = per_worker(content, TextEncoder)

        def apply(batch):
            found = encoder.encode(batch["text"]).to_pylist()
            ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), dtype="<i4"))
            return {"doc_id": batch["doc_id"], "token_ids": ids}

        return apply

    return map_slices(texts_of(docs, id_col, text_col), make, "doc_id long, token_ids array<int>",
                      rows=BATCH_ROWS)


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``, to rows (doc_id, token_ids).

    Null ids count as none and give an empty text.
    """
    content = read_tokenizer(encoded, tokenizer_path)

    def make():
        decoder = per_worker(content, TextDecoder)
        return lambda batch: {"doc_id": batch["doc_id"], "token_ids": batch["token_ids"],
                              "decoded": [decoder.decode(ids.values.to_numpy().tolist())
                                          for ids in batch["token_ids"]]}

    rows = encoded.select("doc_id", F.coalesce("token_ids", F.array().cast("array<int>"))
                          .alias("token_ids"))
    return map_slices(rows, make, "doc_id long, token_ids array<int>, decoded string")


def round_trip(spark, root: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of the ids of every document and of the text decoded from them."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    decoded = decode_ids(encode_texts(docs, path), path)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256)
        .alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
