"""Token ids of whole texts, from a tokenizer file.

Most pieces of text recur, so a Python worker encodes a piece once and reuses its
ids.  A text is cut only before ASCII white space that follows another character,
and between an ASCII letter and a mark that no added token contains: no tokenizer
used here lets a token reach across such a place.
"""

from __future__ import annotations

import os
import re
import string
import sys
from array import array

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barlake.llm.texts import map_slices, texts_of

ASCII_SPACE = "\t\n\x0b\x0c\r "

#: Kinds of bytes, by which texts are cut.
SPACE, LETTER, MARK = 1, 2, 3

#: Words, and pieces around them, that a worker remembers before it starts afresh, and the longest
#: of them in characters: about 130 MB of common text.
WORDS_KEPT, PIECES_KEPT, LONGEST_KEPT = 300_000, 250_000, 64

#: Bytes of text whose pieces are looked up together.
SLICE_BYTES = 4_000_000
BATCH_ROWS = 4096

#: A word of plain letters, perhaps after white space and before marks other than an apostrophe.
SIMPLE = re.compile("([\t-\r ]*)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")


def byte_symbols() -> dict[str, int]:
    """The byte behind each printable symbol of a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Pieces(dict):
    """The ids of each piece of text met so far, as little-endian unsigned 32-bit integers.

    The value is None for a piece that ends in white space beyond ASCII: a
    tokenizer may join it with the white space that follows.

    A piece made of a plain word and marks is put together from the two, so a
    word is encoded once whatever stands around it.
    """

    def __init__(self, content: str):
        super().__init__()
        self.tokenizer = load_tokenizer(content)
        self.model = self.tokenizer.model
        #: With a normalizer, words are in lower case and without the space before them.
        self.plain = self.tokenizer.normalizer is not None
        self.words: dict[str, bytes] = {}
        symbol = {b: s for s, b in byte_symbols().items()}
        self.symbols = {c: "".join(symbol[b] for b in chr(c).encode()) for c in range(256)}
        added = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.kinds = bytes(
            SPACE if chr(b) in ASCII_SPACE else LETTER if chr(b) in string.ascii_letters else
            MARK if chr(b) in string.punctuation and chr(b) not in added else 0
            for b in range(256))

    def word_ids(self, symbols: str) -> list[int]:
        """The ids of one word, given as the symbols of its bytes."""
        return [t.id for t in self.model.tokenize(symbols)]

    def text_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, piece: str) -> bytes | None:
        simple = SIMPLE.fullmatch(piece)
        if simple and (self.plain or len(simple[1]) < 2):
            space, word, marks = simple.groups()
            before = b""
            if self.plain:
                word = word.lower()
            elif space == " ":
                word = space + word
            elif space:  # other white space is a word of its own
                before = self[space]
            ids = self.words.get(word)
            if ids is None:
                symbols = word if word.isascii() and word[0] != " " else word.translate(self.symbols)
                ids = packed(self.word_ids(symbols))
                if len(word) <= LONGEST_KEPT:
                    self.words[word] = ids
            ids = before + ids + (self[marks] if marks else b"")
        elif piece[-1].isspace() and piece[-1] not in ASCII_SPACE:
            ids = None
        else:
            ids = packed(self.text_ids(piece))
        if len(piece) <= LONGEST_KEPT:
            self[piece] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as binary; the texts are handled a few megabytes at a time."""
        texts = texts.cast(pa.string())
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy().cumsum()
        parts, at = [], 0
        while at < len(texts):
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(sizes.searchsorted(before + SLICE_BYTES, "right")))
            parts.append(self._encode_slice(texts.slice(at, end - at)))
            at = end
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        """Cut all texts into pieces, look up each different piece once, and join the ids."""
        import numpy as np

        if len(self) > PIECES_KEPT:
            self.clear()
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        offsets = np.frombuffer(texts.buffers()[1], "<i4")[texts.offset:][: len(texts) + 1]
        ends = offsets - offsets[0]
        if not ends[-1]:
            return pa.array([b""] * len(texts), pa.binary())
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
        kinds = np.frombuffer(self.kinds, np.uint8)[data]
        cut = np.ones(len(data) + 1, dtype=bool)
        cut[1:-1] = ((kinds[1:] == SPACE) & (kinds[:-1] != SPACE)
                     | (kinds[1:] == MARK) & (kinds[:-1] == LETTER))
        cut[ends] = True
        cuts = np.flatnonzero(cut).astype("<i4")
        pieces = pa.StringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        known = [self[p] for p in pieces.dictionary.to_numpy(zero_copy_only=False)]
        ids = pa.array([x or b"" for x in known], pa.binary()).take(pieces.indices)
        first = cuts.searchsorted(ends)  # the first piece of every text
        joined = pa.Array.from_buffers(pa.binary(), len(texts), [
            None, pa.py_buffer(np.frombuffer(ids.buffers()[1], "<i4")[first]), ids.buffers()[2]])
        if None not in known:
            return joined
        # Texts with an open piece are encoded whole.
        is_open = np.array([x is None for x in known])[pieces.indices.to_numpy()]
        count = np.concatenate([[0], is_open.cumsum()])[first]
        return pa.array([packed(self.text_ids(texts[i].as_py())) if count[i + 1] > count[i]
                         else x.as_py() for i, x in enumerate(joined)], pa.binary())


def packed(ids: list[int]) -> bytes:
    found = array("I", ids)
    if sys.byteorder == "big":
        found.byteswap()
    return found.tobytes()


def load_tokenizer(content: str):
    """A tokenizer from the text of its file, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_tokenizer(df: DataFrame, path: str):
    """The text of a tokenizer file, sent once to every executor.

    Only the driver needs the file.  Its size is that of one vocabulary, a few
    megabytes, whatever the size of the data.
    """
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast({"file": file.read()})


def per_worker(sent, build):
    """What ``build`` makes of a broadcast tokenizer file, once per Python worker.

    A worker keeps the value of a broadcast between its tasks, and with it the
    pieces remembered so far.
    """
    kept = sent.value
    if "built" not in kept:
        kept["built"] = build(kept["file"])
    return kept["built"]


def token_ids(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """One row (doc_id, tokens) per row of ``docs``: its ids, then ``end_id``.

    ``tokens`` is binary, four little-endian bytes an id.  A null or empty text
    has the end id alone; repeated rows stay repeated.
    """
    content = read_tokenizer(docs, tokenizer_path)
    end = pa.scalar(end_id.to_bytes(4, "little"))

    def make():
        pieces = per_worker(content, Pieces)
        return lambda batch: {"doc_id": batch["doc_id"], "tokens": pc.binary_join_element_wise(
            pieces.encode(batch["text"]), end, b"")}

    return map_slices(texts_of(docs, id_col, text_col), make, "doc_id long, tokens binary",
                      rows=BATCH_ROWS)
