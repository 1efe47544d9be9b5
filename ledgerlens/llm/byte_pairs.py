"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

For every prefix of a byte string exactly one token can end its encoding: the
one that fits the last token of the prefix before it. Storing that token per
prefix gives the encoding of every prefix at once, so a string can be extended
without starting over, and after an edit only the prefixes around it change.

The vocabulary is a file of base64 tokens with their ranks. Texts are split by
a pattern first and every match is encoded on its own, without special tokens.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ship_library

CACHED_PIECES = 1_000_000
BLOCK_CHARS = 4_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in f if line.strip())}


@lru_cache(3)
def _split_pattern(limit: int) -> re.Pattern:
    """The pattern for texts whose characters are all below ``limit``."""
    every = "".join(map(chr, (c for c in range(limit) if not 0xD800 <= c < 0xE000)))

    def ranges(prop: str) -> str:
        return "".join(f"\\U{ord(m[0][0]):08x}-\\U{ord(m[0][-1]):08x}"
                       for m in regex.finditer(rf"\p{{{prop}}}+", every))

    letters, numbers, space = ranges("L"), ranges("N"), ranges("White_Space")
    return re.compile(
        rf" ?[{letters}]+|'(?:[stmd]|re|ve|ll)| ?[{numbers}]+| ?[^{space}{letters}{numbers}]+"
        rf"|[{space}]+(?![^{space}])|[{space}]+")


def split_text(text: str) -> list[str]:
    """Split into runs of letters, of numbers and of other signs, each with one
    leading blank, English contractions, and white space without the blank that
    belongs to the next run. Character classes are spelled out as ranges, and
    short ones serve texts that need no more: that is several times faster than
    testing properties."""
    limit = 0x80 if text.isascii() else 0x10000 if max(text) < "\U00010000" else 0x110000
    return _split_pattern(limit).findall(text)


class BytePairs:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        # Lengths of the tokens with a given ending of three bytes, longest first.
        self._lengths: dict[bytes, list[int]] = {}
        for token in sorted(ranks, key=len, reverse=True):
            if len(token) > 2 and len(token) not in (found := self._lengths.setdefault(token[-3:], [])):
                found.append(len(token))
        self._fits: dict[tuple[int, int], bool] = {}
        self._whole: dict[int, bool] = {}
        self._pieces: dict[str, tuple[int, ...]] = {}

    def merged(self, data: bytes) -> list[int]:
        """Encoding by definition: join the neighbours of lowest rank until
        none can be joined. Used on pairs of tokens, which are short."""
        parts = [data[i:i + 1] for i in range(len(data))]
        rank, none = self.ranks.get, len(self.ranks) + 256
        costs = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        while costs and (low := min(costs)) != none:
            i = costs.index(low)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            if i:
                costs[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(costs):
                costs[i] = rank(parts[i] + parts[i + 1], none)
        return [self.ranks[p] for p in parts]

    def _stays_whole(self, token: int) -> bool:
        if token not in self._whole:
            self._whole[token] = self.merged(self.tokens[token]) == [token]
        return self._whole[token]

    def _follows(self, left: int, right: int) -> bool:
        pair = left, right
        if len(self._fits) >= CACHED_PIECES:
            self._fits.clear()
        self._fits[pair] = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
        return self._fits[pair]

    def last_token(self, data: bytes, end: int, last: list[int]) -> int:
        """The token that ends the encoding of ``data[:end]``, given those of
        all shorter prefixes in ``last`` (``last[0]`` is unused)."""
        rank, fits = self.ranks.get, self._fits.get
        for length in (*self._lengths.get(data[max(0, end - 3):end], ()), 2, 1):
            start = end - length
            if start >= 0 and (token := rank(data[start:end])) is not None:
                if not start:
                    good = self._stays_whole(token)
                elif (good := fits((last[start], token))) is None:
                    good = self._follows(last[start], token)
                if good:
                    return token
        raise ValueError(f"no token ends at byte {end}")

    def prefixes(self, data: bytes) -> Prefixes:
        return Prefixes(self, data)

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces in sorted order, where each one shares most of its
        prefixes with the one before."""
        state = self.prefixes(b"")
        for data in sorted(p.encode() for p in pieces):
            token = self.ranks.get(data)
            if token is None:
                state.become(data)
            self._pieces[data.decode()] = tuple(state.ids()) if token is None else (token,)

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """The encoding of each text, in blocks of some million characters."""
        block, size = [], 0
        for text in chain(texts, [None]):
            if text is not None:
                block.append(split_text(text))
                size += len(text)
            if block and (text is None or size >= BLOCK_CHARS):
                if len(self._pieces) >= CACHED_PIECES:
                    self._pieces.clear()
                self._learn(set().union(*block).difference(self._pieces))
                for parts in block:
                    yield list(chain.from_iterable(map(self._pieces.__getitem__, parts)))
                block, size = [], 0

    def encode(self, text: str) -> list[int]:
        return next(self.encode_all([text]))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Prefixes:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, pairs: BytePairs, data: bytes = b""):
        self.pairs, self.data, self.last = pairs, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Extend the string; what is stored stays valid."""
        start = len(self.data)
        self.data += more
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self.pairs.last_token(self.data, end, self.last))

    def become(self, data: bytes) -> None:
        """Change to ``data``, keeping what the common start has stored."""
        n = min(len(data), len(self.data))
        differ = int.from_bytes(data[:n]) ^ int.from_bytes(self.data[:n])
        keep = n - (differ.bit_length() + 7) // 8
        self.data = data[:keep]
        del self.last[keep + 1:]
        self.append(data[keep:])

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Replace ``data[start:end]`` and return how many prefixes were worked
        out anew. Once as many prefixes in a row as the longest token has bytes
        end as before, all later ones do too."""
        tail, shift = self.last[end + 1:], start + len(new)
        self.data = self.data[:start] + new + self.data[end:]
        self.last, same, done = self.last[:start + 1], 0, 0
        while len(self.last) <= len(self.data):
            at = len(self.last)
            self.last.append(self.pairs.last_token(self.data, at, self.last))
            done += 1
            if at > shift:
                same = same + 1 if self.last[at] == tail[at - shift - 1] else 0
                if same >= self.pairs.longest:
                    self.last += tail[at - shift:]
                    break
        return done

    def ids(self) -> list[int]:
        """The encoding of the whole string."""
        found, at = [], len(self.data)
        while at:
            found.append(self.last[at])
            at -= len(self.pairs.tokens[self.last[at]])
        return found[::-1]


_LOADED: dict[int, BytePairs] = {}


def loaded_pairs(shared: Broadcast) -> BytePairs:
    """The encoder for a broadcast vocabulary, built once per Python worker, so
    that its stored pieces serve all tasks that the worker runs."""
    key = id(shared.value)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = BytePairs(shared.value)
    return _LOADED[key]


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text",
                 doc_id: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: doc_id, the number of tokens, a SHA-256 of the ids
    (decimal, joined by commas) and of the bytes decoded from them.

    A null or empty text has no tokens. The vocabulary file is read where the
    job is started and sent to the tasks; its size doesn't depend on the data.
    Texts are encoded in place, one Arrow batch at a time, without a shuffle."""
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = loaded_pairs(shared)
        names = {i: str(i) for i in pairs.tokens}
        for texts in batches:
            rows = []
            for ids in pairs.encode_all(texts.fillna("")):
                rows.append((len(ids), hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(pairs.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(doc_id).alias("doc_id"), encoded(F.col(text)).alias("e")).select("doc_id", "e.*")
