"""Exact token counts of every prefix of a text, by dynamic programming over prefixes.

Byte-pair encodings have a local test: a row of tokens is the encoding of its text exactly if every
two neighbours, joined and encoded again, come out as the same two.  So the encoding of a prefix
ends in the one token whose neighbour, the last token of a shorter prefix, passes the test with it,
and its count is that shorter prefix's count plus one.  One sweep over a word thereby gives the
count at every character, and "how many tokens has this prefix" or "how much text fits into this
budget" are look-ups, without encoding anything again.

Vocabularies here mark the end of a word in its last token, so each prefix has two states: open
(more letters follow) and closed (the text ends here).
"""

from __future__ import annotations

import functools
import re
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.llm.batches import small
from yearcast.llm.merges import WHITE, Memo, load_merges
from yearcast.llm.shipping import on_workers

#: The pretokenizer of lower-case vocabularies with word ends: contractions, words, single digits,
#: runs of other characters; white space is dropped.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Beginnings of words up to this length, in bytes, are remembered.
SHARED = 16

#: For each code point up to the last white one and one more, which stands for all above, whether it is white space.
IS_WHITE = np.array([re.match(f"[{WHITE}]", chr(c)) is not None for c in range(0x3002)])


def normalise(text: str) -> str:
    """Composed and lower-cased character by character, as the vocabulary expects its input.

    ``str.lower`` alone would give a capital sigma at the end of a word its final form.
    """
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


class PrefixCounter:
    """``prefix_counts(text)[i]`` is the token count of the first ``i`` characters."""

    def __init__(self, path: str):
        self.merges = load_merges(path)
        self.pieces = regex.compile(PIECES).finditer
        self.units = re.compile(f"[^{WHITE}]+")
        self.longest = max(len(t.removesuffix(self.merges.suffix)) for t in self.merges.vocab)
        self.fits: dict[tuple[str, str], bool] = {}
        self.beginnings: dict[str, tuple[str, int, int]] = {}
        self.piece_steps = Memo(self._piece_steps, 300_000)
        self.steps = Memo(lambda unit: b"".join(self.piece_steps[m[0]] for m in self.pieces(unit)), 300_000)

    def _letters(self, token: str) -> list[str]:
        """The symbols merging starts from; a word's last letter carries the end mark."""
        end = self.merges.suffix
        if end and token.endswith(end) and token != end:
            body = token[: -len(end)]
            return [*body[:-1], body[-1] + end]
        return list(token)

    def _adjacent(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay two tokens when their text is encoded; with no
        ``left``, whether ``right`` stays whole."""
        want = [left, right] if left else [right]
        stay = self.merges.merge([*(self._letters(left) if left else ()), *self._letters(right)]) == want
        if len(self.fits) < 500_000:
            self.fits[left, right] = stay
        return stay

    def _last(self, word: str, i: int, end: str, last: list[str], count: list[int]) -> tuple[str, int]:
        """Last token and count of the first ``i`` letters, followed by ``end``."""
        vocab, fits = self.merges.vocab, self.fits
        for start in range(i - 1, max(-1, i - self.longest - 1), -1):  # most tokens are short
            token = word[start:i] + end
            if token in vocab:
                known = fits.get((last[start], token))
                if known or known is None and self._adjacent(last[start], token):
                    return token, count[start] + 1
        raise ValueError(f"no token ends at letter {i} of {word!r}")

    def _piece_counts(self, piece: str) -> list[int]:
        """Counts of the prefixes of one piece at each of its characters.

        What is known of a word's beginning holds for every word that begins alike.
        """
        word, known = "".join(self.merges.spell(piece)), self.beginnings
        last, count, closed = [""], [0], []
        for i in range(1, len(word) + 1):
            state = known.get(word[:i]) if i <= SHARED else None
            if state is None:
                whole = self._last(word, i, self.merges.suffix, last, count)[1]
                state = (*self._last(word, i, "", last, count), whole)
                if i <= SHARED and len(known) < 600_000:
                    known[word[:i]] = state
            last.append(state[0])
            count.append(state[1])
            closed.append(state[2])
        if len(word) == len(piece):
            return closed
        ends = accumulate(len(c.encode()) for c in piece)
        return [closed[e - 1] for e in ends]

    def _piece_steps(self, piece: str) -> bytes:
        """What each character of a piece adds to the count, as 32-bit numbers.

        A prefix is a text of its own, so it is split into pieces by itself.  Only a contraction
        makes that differ from splitting the whole text: before its last letter has come, its
        letters are ordinary ones.
        """
        counts = self._piece_counts(piece)
        if piece in ("'re", "'ve", "'ll"):
            counts[1] = 1 + self._piece_counts(piece[1])[0]
        return array("i", map(sub, counts, [0, *counts])).tobytes()

    def _parts(self, text: str) -> Iterator[tuple[str, bool]]:
        special = self.merges.special
        if any(s in text for s in special):
            yield from ((part, part in special) for part in self.merges.special_pattern.split(text) if part)
        elif text:
            yield text, False

    def prefix_counts(self, text: str) -> np.ndarray:
        """Counts of all prefixes of the normalised text, from the empty one to the whole."""
        out, before = [np.zeros(1, np.int64)], 0
        for part, whole in self._parts(text):
            if whole:  # a special token counts once it is complete; until then its letters do
                counts = self._plain_counts(part)
                counts[-1] = 1
            else:
                counts = self._plain_counts(normalise(part))
            out.append(counts + before)
            before = int(out[-1][-1])
        return np.concatenate(out)

    def _plain_counts(self, text: str) -> np.ndarray:
        """Counts after each character: the running sum of the runs' steps, white space adding nothing."""
        steps = np.zeros(len(text), np.int32)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        steps[~IS_WHITE[np.minimum(codes, len(IS_WHITE) - 1)]] = np.frombuffer(b"".join(map(self.steps.__getitem__, self.units.findall(text))), np.int32)
        return np.cumsum(steps)


@functools.lru_cache(maxsize=2)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_bytes, n_tokens, prefix_tokens)`` of every row's whole text; a null text counts as empty.

    Element ``i`` (from 0) of ``prefix_tokens`` is the token count of the first ``i`` characters of the composed,
    lower-cased text; see ``tokens_of_prefix`` and ``longest_prefix``.  Special tokens spelled out in a text count as
    one, none is added.  Repeated rows and null ids are kept; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in small(batches, 100):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            counts = [counter.prefix_counts(t) for t in texts]
            ends = np.cumsum([0, *map(len, counts)], dtype=np.int32)
            columns = [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array([int(c[-1]) for c in counts], pa.int64()),
                       pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(counts).astype(np.int32)))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_bytes", "n_tokens", "prefix_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_bytes long, n_tokens long, prefix_tokens array<int>"
    return on_workers(docs).select(docs[id_col], docs[text_col]).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def tokens_of_prefix(n_chars: int | Column, prefix_tokens: str = "prefix_tokens") -> Column:
    """Token count of the first ``n_chars`` characters, of the whole text if it is shorter."""
    n = n_chars if isinstance(n_chars, Column) else F.lit(n_chars)
    return F.get(F.col(prefix_tokens), F.least(n, F.size(prefix_tokens) - 1))


def longest_prefix(budget: int | Column, prefix_tokens: str = "prefix_tokens") -> Column:
    """Number of characters of the longest prefix with at most ``budget`` tokens."""
    limit = budget if isinstance(budget, Column) else F.lit(budget)
    fits = F.transform(F.col(prefix_tokens), lambda n, i: F.when(n <= limit, i))
    return F.array_max(fits)
