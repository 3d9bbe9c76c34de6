"""Byte-level byte-pair encoding and decoding of whole texts.

Encoding splits at forced boundaries.  A merge can only join two neighbouring bytes if some
vocabulary entry holds these two bytes side by side; every other pair of neighbours is a cut that
no merge crosses.  Fragments between cuts are encoded on their own and their ids concatenated,
which gives exactly the ids of the undivided text and keeps the merge loops short.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from yearcast.llm.batches import small
from yearcast.llm.merges import WHITE, Memo, load_merges
from yearcast.llm.shipping import on_workers

#: The pretokenizer of byte-level vocabularies: contractions, then words, numbers and other runs
#: with at most one space before them, then white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteEncoder:
    """``encode`` returns ids as little-endian int32 bytes, ``decode`` takes an array of ids."""

    def __init__(self, path: str):
        self.merges = load_merges(path)
        self.pieces = regex.compile(PIECES).findall
        # A run of white space belongs to what follows it, and no piece reaches beyond that.
        self.units = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+").findall
        self.joined = {pair for token in self.merges.vocab for pair in zip(token, token[1:])}
        self.memo, self.piece_memo = Memo(self._encode_unit), Memo(self._encode_piece)
        back = {letter: b for b, letter in enumerate(self.merges.letters)}
        self.bytes_of: dict[int, bytes] = {i: bytes(back[c] for c in token) for token, i in self.merges.vocab.items()}
        self.bytes_of |= {i: content.encode() for content, i in self.merges.special.items()}

    def fragments(self, piece: str) -> Iterator[list[str]]:
        """The letters of ``piece``, cut between neighbours that no vocabulary entry holds."""
        letters, start = self.merges.spell(piece), 0
        for k, pair in enumerate(zip(letters, letters[1:]), 1):
            if pair not in self.joined:
                yield letters[start:k]
                start = k
        yield letters[start:]

    def _encode_unit(self, unit: str) -> bytes:
        return b"".join(map(self.piece_memo.__getitem__, self.pieces(unit)))

    def shrink(self) -> None:
        """Forget most of what is remembered, between tasks."""
        self.memo.shrink()
        self.piece_memo.shrink()

    def _encode_piece(self, piece: str) -> bytes:
        vocab, merge = self.merges.vocab, self.merges.merge
        return np.array([vocab[token] for part in self.fragments(piece) for token in merge(part)], "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        special = self.merges.special
        if not any(s in text for s in special):
            return b"".join(map(self.memo.__getitem__, self.units(text)))
        out = []
        for part in self.merges.special_pattern.split(text):
            out += [np.array([special[part]], "<i4").tobytes()] if part in special else map(self.memo.__getitem__, self.units(part))
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids array<int>)`` for every row: the token ids of its whole text.

    Special tokens spelled out in a text become their ids, none is added.  A null text has no ids.
    Other columns are ignored; repeated rows and null ids are kept as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in small(batches, after=encoder.shrink):
            ids = [encoder.encode(text or "") for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], names=["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return on_workers(docs).select(docs[id_col], docs[text_col]).mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", out_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its ids in ``out_col``; null ids give an empty text.

    Bytes that form no valid UTF-8 become U+FFFD.  An id outside the vocabulary is an error.
    """
    names = encoded.columns
    at = names.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _encoder(tokenizer).decode
        for batch in small(batches):
            ids = batch.column(at)
            flat = ids.values.to_numpy(zero_copy_only=False)
            ends = ids.offsets.to_numpy()
            texts = pa.array([decode(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*names, out_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return on_workers(encoded).mapInArrow(run, f"{schema}, `{out_col}` string")
