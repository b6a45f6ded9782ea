"""Byte-level BPE encoding and decoding as a monoid over pieces of text.

A text is halved until the parts are short, the parts are encoded on their
own, and neighbours are joined on the way up. Only a window around the seam
is encoded again. The window grows on both sides until it ends where a
non-space is followed by a space: no match of the split pattern reaches over
such a place, so all tokens outside the window are those of the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Characters that are encoded in one go at the leaves of the tree.
LEAF_CHARS = 2048
FIRST_WINDOW = 32
#: White space of the split pattern in a run too long for its search.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
_STABLE = re.compile(r"(?<=\S)[ \n]")


class BytePairs:
    """Encoder and decoder for one rank table."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS):
        self._bpe = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self._token = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._token[rank] = token
        self._leaf_chars = leaf_chars

    def encode(self, text: str) -> list[int]:
        if len(text) <= max(1, self._leaf_chars):
            return self._encode_part(text)
        seam = len(text) // 2
        return self._join(text, seam, self.encode(text[:seam]), self.encode(text[seam:]))

    def _encode_part(self, text: str) -> list[int]:
        """The ids of a text; of a long white run, all but the character before a word is one match."""
        ids, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self._bpe.encode_ordinary(text[at : run.start()])
            ids += self._spaces.encode_ordinary(text[run.start() : end])
            at = end
        return ids + self._bpe.encode_ordinary(text[at:])

    def _join(self, text: str, seam: int, left: list[int], right: list[int]) -> list[int]:
        start, end = self._window(text, seam)
        if start == end:
            return left + right
        keep = len(left) - self._count(reversed(left), text[start:seam])
        skip = self._count(right, text[seam:end])
        return left[:keep] + self._encode_part(text[start:end]) + right[skip:]

    @staticmethod
    def _window(text: str, seam: int) -> tuple[int, int]:
        """The smallest grown window around ``seam`` with stable ends."""
        if _STABLE.match(text, seam):
            return seam, seam
        start = end = None
        reach = FIRST_WINDOW
        while start is None or end is None:
            low, high = max(0, seam - reach), min(len(text), seam + reach)
            if start is None:
                places = [m.start() for m in _STABLE.finditer(text, low, seam)]
                start = places[-1] if places else (0 if low == 0 else None)
            if end is None:
                place = _STABLE.search(text, seam, high)
                end = place.start() if place else (high if high == len(text) else None)
            reach *= 2
        return start, end

    def _count(self, tokens, part: str) -> int:
        """How many of ``tokens`` make up ``part``."""
        left, n = len(part.encode()), 0
        for token in tokens:
            if left <= 0:
                break
            left -= len(self._token[token])
            n += 1
        return n

    def decode(self, ids) -> bytes:
        """The bytes of ``ids``: halves are decoded and concatenated."""
        if len(ids) <= self._leaf_chars:
            return b"".join(map(self._token.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def parse_ranks(lines: list[str]) -> dict[bytes, int]:
    """The rank table in lines of base64 token and rank."""
    pairs = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@lru_cache(maxsize=2)
def load_byte_pairs(path: str) -> BytePairs:
    """The encoder of a ``.tiktoken`` file, loaded once in each Python worker."""
    with open(path) as file:
        return BytePairs(parse_ranks(file.readlines()))


def encode_text(ranks_path: str) -> Callable[[Column | str], Column]:
    """A function of a text column giving its token ids; NULL counts as empty.

    ``ranks_path`` must exist on every worker, like an installed library.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = load_byte_pairs(ranks_path)
        ids = [np.array(bpe.encode(t.as_py() or ""), "int32") for t in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype="int32")
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, "int32"), *ids]))

    return encode


def decode_ids(ranks_path: str) -> Callable[[Column | str], Column]:
    """A function of an id-array column giving the decoded bytes; NULL counts as empty."""

    @F.arrow_udf("binary")
    def decode(arrays: pa.Array) -> pa.Array:
        bpe, ids = load_byte_pairs(ranks_path), arrays.values.to_numpy(zero_copy_only=False)
        ends = pairwise(arrays.offsets.to_pylist())
        return pa.array((bpe.decode(ids[a:b].tolist()) for a, b in ends), pa.binary())

    return decode
