"""Which tokens of two tokenizers cover the same bytes of a text.

Both token lists of a text end at ascending byte offsets. Where a token of each
list ends at the same offset, both texts are cut, so the tokens between two cuts
cover the same bytes. The common offsets come from a galloping intersection:
the ends in the shorter list are looked for in the longer one by steps that
double until they pass them, then by halving what was passed. The ranks of the
common offsets in both lists give the tokens of each group.

Tokens do not reach from one word into the white space before the next, nor from
letters into the marks after them. So each such part of a text is aligned once
and looked up wherever it stands.

Two tokens that end together are linked. The shorter of them ends the longer, so
there are at most as many different links as both vocabularies have bytes,
however large the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from gaugeflow.llm.scratch import stored, unused_name

_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>").fullmatch
#: White space by the Unicode property, Latin letters, and ASCII marks.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTER = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f"
_MARK = r"!-/:-@\[-`{-~"
#: Words with the white space before them, and marks after letters. No part starts with a
#: carriage return after a mark, as there are tokens of these two.
_OTHER = rf"(?:[^{_SPACE}{_LETTER}]|(?<![{_LETTER}])\r[{_SPACE}]*+)"
_parts = re.compile(
    rf"(?=.)[{_SPACE}]*+{_OTHER}*+(?:[{_LETTER}]++(?=[^{_SPACE}{_LETTER}{_MARK}]){_OTHER}++)*+[{_LETTER}]*+", re.DOTALL
).findall
_over_parts = re.compile(rf"[{_LETTER}][{_SPACE}{_MARK}]|[^{_SPACE}](?!\r)[{_SPACE}]").search
_CACHED_PARTS = 300_000
_CHARACTERS_AT_ONCE = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary of a byte-level BPE.

    Printable bytes stand for themselves, the others for the letters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenEnds:
    """Token ids of texts and the byte offsets at which they end."""

    def __init__(
        self, encode: Callable[[str], list[int]], token_bytes: list[bytes], lossless: bool = False, by_part: bool = False
    ):
        """``lossless``: the tokens spell every text, so their length is proof enough.

        ``by_part``: no token reaches from one of a text's ``_parts`` into the next.
        """
        self._encode = encode
        self._lossless = lossless
        self.by_part = by_part
        self._bytes = token_bytes
        self._length = np.fromiter(map(len, token_bytes), "int64", len(token_bytes))

    def __call__(self, text: str, covered: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """``(ids, ends)``, or nothing if the tokens do not spell ``covered``."""
        ids = self._encode(text)
        if not self._lossless and b"".join(map(self._bytes.__getitem__, ids)) != covered:
            return None
        ids = np.array(ids, "int32")
        ends = np.cumsum(self._length[ids])
        return (ids, ends) if len(ids) and ends[-1] == len(covered) else None

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """The byte offsets at which these tokens end."""
        return np.cumsum(self._length[ids])


@lru_cache(maxsize=2)
def load_byte_level(path: str) -> TokenEnds:
    """A byte-level BPE from a ``tokenizers`` file, loaded once in each Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task on each core.
    tokenizer, byte_of = Tokenizer.from_file(path), byte_letters()
    tokenizer.encode_special_tokens = True
    size = tokenizer.get_vocab_size()
    entries = [tokenizer.id_to_token(i) or "" for i in range(size)]
    token_bytes = [bytes(byte_of[c] for c in entry) for entry in entries]
    split = tokenizer.pre_tokenizer
    own_words = isinstance(split, pre_tokenizers.ByteLevel) and split.use_regex and not split.add_prefix_space
    plain_texts = all(token.special for token in tokenizer.get_added_tokens_decoder().values())
    return TokenEnds(
        lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        token_bytes,
        lossless=tokenizer.normalizer is None,
        by_part=tokenizer.normalizer is None and own_words and plain_texts,
    )


@lru_cache(maxsize=2)
def load_pieces(path: str) -> TokenEnds:
    """A ``sentencepiece`` model, loaded once in each Python worker."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    token_bytes = [
        bytes([int(byte[1], 16)]) if (byte := _BYTE_PIECE(piece)) else piece.replace("▁", " ").encode()
        for piece in pieces
    ]
    in_texts = [p for i, p in enumerate(pieces) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    over_parts = any(_over_parts(piece.replace("▁", " ")) for piece in in_texts)
    return TokenEnds(model.encode, token_bytes, by_part=not over_parts)


def gallop(wanted: np.ndarray, ends: np.ndarray, block: int = 64) -> np.ndarray:
    """For each of ``wanted``, the first place in ``ends`` with a value not below it; both ascend and end alike.

    ``wanted`` is taken in blocks. From where the last one ended, steps double
    until they pass the block, and a binary search of that stretch places it.
    """
    place, low = np.empty(len(wanted), "int64"), 0
    for start in range(0, len(wanted), block):
        part = wanted[start : start + block]
        high, step = low, block
        while high < len(ends) and ends[high] < part[-1]:
            high, step = high + step, 2 * step
        found = low + np.searchsorted(ends[low : high + 1], part)
        place[start : start + block], low = found, found[-1]
    return place


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and in ``b`` of the values that both have; both ascend and end alike."""
    if len(a) > len(b):
        in_b, in_a = common_ends(b, a)
        return in_a, in_b
    place = gallop(a, b)
    met = b[place] == a
    return np.flatnonzero(met), place[met]


@lru_cache
def numerals(mark: str, count: int) -> np.ndarray:
    """The numbers below ``count`` as text with a mark after each."""
    return np.array([f"{i}{mark}" for i in range(count)], object)


class Alignment(NamedTuple):
    """The ids of two tokenizers; group ``i`` ends after ``a_ends[i]`` and ``b_ends[i]`` of them."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray

    def written(self) -> np.ndarray:
        """All ids as text, each with the mark behind it: ``a1,`` ``a2|`` ``b1;`` ``a3|`` ``b2,`` ``b3;``."""
        # A token follows all tokens of earlier groups, and those of B follow A's in their own.
        a_counts, b_counts = np.diff(self.a_ends, prepend=0), np.diff(self.b_ends, prepend=0)
        a_place = np.repeat(self.b_ends - b_counts, a_counts) + np.arange(len(self.a_ids))
        b_place = np.repeat(self.a_ends, b_counts) + np.arange(len(self.b_ids))
        ids = np.empty(len(self.a_ids) + len(self.b_ids), "int64")
        ids[a_place], ids[b_place] = self.a_ids, self.b_ids
        count = 1 << int(ids.max(initial=0)).bit_length()
        text = numerals(",", count)[ids]
        for mark, places in (("|", a_place[self.a_ends - 1]), (";", b_place[self.b_ends - 1])):
            text[places] = numerals(mark, count)[ids[places]]
        return text

    def links(self) -> np.ndarray:
        """The pairs of ids that end together, as ``a << 32 | b``, one for each group."""
        return self.a_ids[self.a_ends - 1].astype("int64") << 32 | self.b_ids[self.b_ends - 1]


def align_text(text: str | None, byte_level: TokenEnds, pieces: TokenEnds) -> Alignment:
    """The tokens of a text by two tokenizers, cut into groups that cover the same bytes.

    The first encodes a space and the text; the second adds the space itself.
    NULL, an empty text, and one that the tokens of either do not spell byte for
    byte have no ids and no groups.
    """
    covered = f" {text}".encode()
    a = byte_level(f" {text}", covered) if text else None
    b = pieces(text, covered) if a else None
    if not b:
        return Alignment(*[np.empty(0, "int32")] * 4)
    return Alignment(a[0], b[0], *((place + 1).astype("int32") for place in common_ends(a[1], b[1])))


def align_tokens(byte_level_path: str, pieces_path: str) -> Callable[[Column | str], Column]:
    """A function of a text column giving the fields of ``Alignment``.

    Both files must exist on every worker, like an installed library.
    """

    @F.arrow_udf("struct<a_ids:array<int>,b_ids:array<int>,a_ends:array<int>,b_ends:array<int>>")
    def aligned(texts: pa.Array) -> pa.Array:
        tokenizers = load_byte_level(byte_level_path), load_pieces(pieces_path)
        fields = zip(*(align_text(text.as_py(), *tokenizers) for text in texts), strict=True)
        lists = [pa.ListArray.from_arrays(_offsets(parts), np.concatenate(parts)) for parts in fields]
        return pa.StructArray.from_arrays(lists, Alignment._fields)

    return aligned


class Summary(NamedTuple):
    """What is told of an aligned text: its numbers of tokens, its groups as text and the link of each group."""

    n_a: int
    n_b: int
    groups: str
    links: np.ndarray


def summary_of(aligned: Alignment) -> Summary:
    """The summary of a text that was aligned whole."""
    return Summary(len(aligned.a_ids), len(aligned.b_ids), "".join(aligned.written())[:-1], aligned.links())


class AlignedParts:
    """Summaries of texts by two tokenizers, put together from those of their parts.

    Each distinct part is aligned once. The cache is emptied when it is full,
    which changes nothing but the time.
    """

    def __init__(self, byte_level: TokenEnds, pieces: TokenEnds):
        self._tokenizers = byte_level, pieces
        self._by_part = byte_level.by_part and pieces.by_part
        self._forget()

    def _forget(self) -> None:
        self._row: dict[str, int] = {}
        #: By row: the groups as text, and the numbers of tokens by each tokenizer and of groups.
        self._groups: list[str] = []
        self._sizes = np.empty((0, 3), "int32")
        #: The links of all rows, one after the other.
        self._links = np.empty(0, "int64")

    def summaries(self, texts: Sequence[str | None]) -> Iterable[Summary]:
        """The summary of each text, as if it was aligned whole."""
        if not self._by_part:
            return [summary_of(align_text(text, *self._tokenizers)) for text in texts]
        parts = [_parts(f" {text}") if text else [] for text in texts]
        if len(self._row) > _CACHED_PARTS:
            self._forget()
        every = list(chain.from_iterable(parts))
        self._learn(list(set(every).difference(self._row)))
        rows = np.fromiter(map(self._row.__getitem__, every), "int64", len(every))
        first = np.cumsum(self._sizes[:, 2], dtype="int64") - self._sizes[:, 2]
        sizes, cuts = self._sizes[rows], np.cumsum([0, *map(len, parts)])
        after = np.cumsum(sizes[:, 2], dtype="int64")
        places = np.repeat(first[rows] - after + sizes[:, 2], sizes[:, 2]) + np.arange(sizes[:, 2].sum())
        links, ends = self._links[places], np.append(0, after)[cuts]
        return [self._joined(rows[a:b], sizes[a:b], links[i:j]) for (a, b), (i, j) in zip(pairwise(cuts), pairwise(ends), strict=True)]

    def _joined(self, rows: np.ndarray, sizes: np.ndarray, links: np.ndarray) -> Summary:
        # A part without groups is not spelled by its tokens, and so the text is not.
        if not len(rows) or not sizes[:, 2].all():
            return Summary(0, 0, "", links[:0])
        n_a, n_b, _ = sizes.sum(0).tolist()
        return Summary(n_a, n_b, ";".join(map(self._groups.__getitem__, rows.tolist())), links)

    def _learn(self, parts: list[str]) -> None:
        # White space at the end of a text would run into what follows it.
        inner, last = [p for p in parts if not p[-1].isspace()], [[p] for p in parts if p[-1].isspace()]
        together = [inner[i : i + 1024] for i in range(0, len(inner), 1024)]
        learnt = list(chain.from_iterable(map(self._align, together + last)))
        self._sizes = np.concatenate([self._sizes, *(sizes for sizes, _ in learnt)])
        self._links = np.concatenate([self._links, *(links for _, links in learnt)])

    def _align(self, parts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The sizes and the links of the parts, aligned as one text with `` a`` before each."""
        aligned = align_text("a" + " a".join(parts), *self._tokenizers)
        if not len(aligned.a_ends) and len(parts) > 1:
            # One part that its tokens do not spell spoils the whole; halving finds it.
            half = len(parts) // 2
            return self._align(parts[:half]) + self._align(parts[half:])
        self._row.update(zip(parts, range(len(self._row), len(self._row) + len(parts)), strict=True))
        if not len(aligned.a_ends):
            self._groups.append("")
            return [(np.zeros((1, 3), "int32"), np.empty(0, "int64"))]
        length = np.fromiter((len(part.encode()) for part in parts), "int64", len(parts))
        end = np.cumsum(length + len(" a"))
        group_end = self._tokenizers[0].ends(aligned.a_ids)[aligned.a_ends - 1]
        first, after = (np.searchsorted(group_end, at) + 1 for at in (end - length, end))
        (a, a_after), (b, b_after) = ((ends[first - 1], ends[after - 1]) for ends in aligned[2:])
        written = aligned.written().tolist()
        self._groups += ["".join(written[i:j])[:-1] for i, j in zip((a + b).tolist(), (a_after + b_after).tolist(), strict=True)]
        own = np.zeros(len(group_end) + 1, "int8")
        own[first], own[after] = 1, -1
        links = aligned.links()[np.cumsum(own[:-1], dtype="int8") > 0]
        return [(np.stack([a_after - a, b_after - b, after - first], 1).astype("int32"), links)]


@lru_cache(maxsize=2)
def load_parts(byte_level_path: str, pieces_path: str) -> AlignedParts:
    """The parts that a Python worker has aligned by these two tokenizers."""
    return AlignedParts(load_byte_level(byte_level_path), load_pieces(pieces_path))


def summarise_tokens(byte_level_path: str, pieces_path: str) -> Callable[[Column | str], Column]:
    """A function of a text column giving the size of its alignment, a digest of its groups, and its links.

    The digest is empty for a text without groups. ``links`` has each pair of
    ids that end together, and how often they do. Only this leaves the worker.
    """

    @F.arrow_udf("struct<n_a:long,n_b:long,n_groups:long,groups_sha256:string,links:array<struct<a:int,b:int,n:int>>>")
    def summary(texts: pa.Array) -> pa.Array:
        parts = load_parts(byte_level_path, pieces_path)
        sizes, digests, pairs, counts = [], [], [], []
        for found in chain.from_iterable(map(parts.summaries, _portions(texts))):
            sizes.append((found.n_a, found.n_b, len(found.links)))
            digests.append(sha256(found.groups.encode()).hexdigest() if found.groups else "")
            pair, count = np.unique(found.links, return_counts=True)
            pairs.append(pair)
            counts.append(count)
        pair, count = np.concatenate(pairs), np.concatenate(counts)
        links = pa.StructArray.from_arrays(
            [pa.array(part.astype("int32")) for part in (pair >> 32, pair & 0xFFFFFFFF, count)], ["a", "b", "n"]
        )
        columns = [*map(pa.array, zip(*sizes, strict=True)), pa.array(digests), pa.ListArray.from_arrays(_offsets(pairs), links)]
        return pa.StructArray.from_arrays(columns, ["n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return summary


def _portions(texts: pa.Array) -> Iterable[list[str | None]]:
    """Lists of texts with some hundred thousand characters each."""
    portion, size = [], 0
    for text in texts:
        portion.append(text.as_py())
        size += len(portion[-1] or "")
        if size >= _CHARACTERS_AT_ONCE:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def _offsets(parts: Sequence[np.ndarray]) -> np.ndarray:
    return np.cumsum([0, *map(len, parts)], dtype="int32")


def weigh_links(rows: DataFrame, links: str = "links") -> DataFrame:
    """``rows`` with a struct column ``weights``: how common its links are in all rows.

    A link's count is how often its pair of ids is linked in all rows.
    ``n_links`` are the row's links, ``n_best`` those whose count is the highest
    that their second id has, ties included, and ``count_sum`` adds up their
    counts. ``links`` is as in ``summarise_tokens`` and is left out of the result.
    """
    others = [c for c in rows.columns if c.lower() != links.lower()]
    place = F.monotonically_increasing_id().alias("place")
    kept = stored(rows.select(place, F.struct(*others).alias("row"), F.col(links).alias("links")), "links")
    each = kept.select("place", F.explode("links").alias("link")).select("place", "link.*")
    counts = stored(each.groupBy("a", "b").agg(F.sum("n").alias("count")), "link-counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    known = counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    # At most as many rows as the vocabularies have bytes.
    weighed = each.join(F.broadcast(known), ["a", "b"]).groupBy("place").agg(
        F.sum("n").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"),
    )
    sums = F.struct(*(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")))
    name = unused_name(rows.select(*others), "weights")
    return kept.drop("links").join(weighed, "place", "left").select("row.*", sums.alias(name))
