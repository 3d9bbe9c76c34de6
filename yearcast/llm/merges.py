"""Byte-pair merge tables read from a tokenizer file, shared by the encoder and the token counter.

The file is the JSON of the ``tokenizers`` library.  It must be readable under the same path on
every machine (a mounted folder, or shipped with ``--files``).
"""

from __future__ import annotations

import functools
import heapq
import json
from itertools import islice

import regex

#: White space as the tokenizer's own pattern engine defines it (Unicode's White_Space property).
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    stands for itself, every other byte gets the next code point from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Merges:
    """Vocabulary and ranked merges; ``merge`` is plain byte-pair encoding of a list of symbols."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        pairs = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"])
        self.rank: dict[tuple[str, str], int] = {pair: k for k, pair in enumerate(pairs)}
        self.special: dict[str, int] = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.letters = byte_letters()

    def spell(self, piece: str) -> list[str]:
        """One vocabulary letter for each UTF-8 byte of ``piece``."""
        letters = self.letters
        return [letters[b] for b in piece.encode()]

    def merge(self, parts: list[str]) -> list[str]:
        """Join the adjacent pair of lowest rank, leftmost first, until no pair has a rank."""
        if len(parts) > 48:
            return self._merge_long(parts)
        rank, none = self.rank.get, 1 << 60
        ranks = [rank(pair, none) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), none)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), none)
        return parts

    def _merge_long(self, parts: list[str]) -> list[str]:
        """The same result in n log n steps: a heap of pairs over a doubly linked list."""
        rank, n = self.rank, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank[pair], i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in rank]
        heapq.heapify(heap)
        alive = list(parts)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or alive[i] != pair[0] or alive[j] != pair[1]:
                continue
            alive[i], alive[j] = pair[0] + pair[1], None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (right := (alive[i], alive[k])) in rank:
                    heapq.heappush(heap, (rank[right], i, right))
            if (h := before[i]) >= 0 and (left := (alive[h], alive[i])) in rank:
                heapq.heappush(heap, (rank[left], h, left))
        return [p for p in alive if p is not None]


class Memo(dict):
    """Results of ``make`` by key.  Once full it keeps what it has and works out the rest anew,
    so memory stays bounded and results never change."""

    def __init__(self, make, size: int = 300_000, longest: int = 64):
        super().__init__()
        self.make, self.size, self.longest = make, size, longest

    def __missing__(self, key: str):
        value = self.make(key)
        if len(self) < self.size and len(key) <= self.longest:
            self[key] = value
        return value

    def shrink(self, size: int = 50_000) -> None:
        """Forget all but the oldest results, which are those of frequent keys."""
        if len(self) > size:
            oldest = dict(islice(self.items(), size))
            self.clear()
            self.update(oldest)


@functools.lru_cache(maxsize=4)
def load_merges(path: str) -> Merges:
    return Merges(path)
