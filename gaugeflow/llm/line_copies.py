"""Repeated and nearly repeated lines, found by a deletion-neighbourhood join.

Lines with the same words are repeats. Lines of at least five words are also
near if one word is replaced, added or left out. Each of these emits the hash
of itself with each of its words deleted. Two lines with equal hashes at the
same place differ in that word; one whose whole hash equals a variant of
another lacks one of its words. So equal keys prove the distance, and only the
earliest position of each key travels. One edit leaves half of a line as it
was, so lines whose halves occur nowhere else need not emit anything.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.scratch import stored, unused_name

MIN_WORDS = 5
_BASE = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], "uint64")
#: Keys of the two hashes of a word.
_WORD_KEYS = ("gaugeflow word 1", "gaugeflow word 2")
_INVERSE = np.array([pow(int(b), -1, 2**64) for b in _BASE], "uint64")


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the two bases and of their inverses, modulo 2**64."""
    table = np.ones((2, size, 2), "uint64")
    table[0, 1:], table[1, 1:] = _BASE, _INVERSE
    table = np.multiply.accumulate(table, axis=1)
    return table[0], table[1]


class LineHashes:
    """Two 64-bit hashes of any run of words in the lines given."""

    def __init__(self, lines: pa.Array):
        lines = pc.utf8_trim_whitespace(lines)
        split = pc.utf8_split_whitespace(lines)
        # A line without words is split into one empty word.
        sizes = np.where(pc.binary_length(lines).to_numpy() > 0, np.diff(split.offsets.to_numpy()), 0)
        words = split.flatten()
        words = words.filter(pc.not_equal(words, "")).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.stack([hash_array(distinct, hash_key=key, categorize=False) for key in _WORD_KEYS], 1)
        hashes = hashes[words.indices.to_numpy()]
        self._power, self._inverse = _powers(1 << len(words).bit_length())
        self._sums = np.zeros((len(words) + 1, 2), "uint64")
        np.cumsum(hashes * self._power[: len(words)], axis=0, out=self._sums[1:])
        self.ends = np.append(0, np.cumsum(sizes))

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the words from ``start`` up to ``end``."""
        return (self._sums[end] - self._sums[start]) * self._inverse[start]

    def without_each(self) -> np.ndarray:
        """For each word the hashes of its line without it."""
        at, size = np.arange(self.ends[-1]), np.diff(self.ends)
        start, end = np.repeat(self.ends[:-1], size), np.repeat(self.ends[1:], size)
        return self.runs(start, at) + self.runs(at + 1, end) * self._power[at - start]


def _signed(hashes: np.ndarray) -> np.ndarray:
    """Well-mixed keys as signed integers, the type of Spark's long."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))).view("int64")


def _slices(texts: pa.Array, size: int = 1_000_000):
    """Starts and ends of runs of texts with about ``size`` bytes each."""
    group = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // size
    return pairwise([0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)])


def _lists(sizes: np.ndarray, values: pa.Array) -> pa.Array:
    """``values`` cut into lists of these sizes."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


def _line_keys(texts: pa.Array) -> pa.Array:
    """For each text its lines with words: number, two whole hashes and, of long lines, keys of the halves."""
    out = []
    for a, b in _slices(texts):
        split = pc.split_pattern(pc.fill_null(texts[a:b], ""), "\n")
        hashes, lines = LineHashes(split.flatten()), np.diff(split.offsets.to_numpy())
        number = np.arange(lines.sum()) - np.repeat(np.cumsum(lines) - lines, lines)
        filled = np.diff(hashes.ends) > 0
        start, end = hashes.ends[:-1][filled], hashes.ends[1:][filled]
        size, whole, halves = end - start, _signed(hashes.runs(start, end)), []
        for half in (size // 2, (size - 1) // 2):
            for side, run in enumerate((hashes.runs(start, start + half), hashes.runs(end - half, end))):
                halves.append(_signed(run[:, 0] + (2 * half + side).astype("uint64")))
        # Both ways to halve an odd line are the same.
        long = size >= MIN_WORDS
        own = np.stack([long, long, long & (size % 2 == 0), long & (size % 2 == 0)], 1)
        columns = {
            "line": pa.array(number[filled], pa.int32()), "key": pa.array(whole[:, 0]), "check": pa.array(whole[:, 1]),
            "halves": _lists(own.sum(1), pa.array(np.stack(halves, 1)[own])),
        }
        kept = np.bincount(np.repeat(np.arange(len(lines)), lines)[filled], minlength=len(lines))
        out.append(_lists(kept, pa.StructArray.from_arrays(list(columns.values()), list(columns))))
    return pa.concat_arrays(out)


def _line_variants(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """For each wanted line of each text the hashes of its variants, and at -1 its own."""
    out = []
    for a, b in _slices(texts):
        numbers, lines = wanted[a:b].to_pylist(), []
        for text, chosen in zip(texts[a:b].to_pylist(), numbers, strict=True):
            split = text.split("\n")
            lines.append([split[i] for i in chosen])
        hashes = LineHashes(pa.array(chain.from_iterable(lines), pa.string()))
        start, end = hashes.ends[:-1], hashes.ends[1:]
        first = start + np.arange(len(start))
        rows = np.insert(hashes.without_each(), start, hashes.runs(start, end), axis=0)
        keys, size = _signed(rows), end - start + 1
        columns = {
            "line": pa.array(np.repeat(np.array(list(chain.from_iterable(numbers)), "int32"), size)),
            "at": pa.array(np.arange(len(rows)) - np.repeat(first, size) - 1, pa.int32()),
            "key": pa.array(keys[:, 0]), "check": pa.array(keys[:, 1]),
        }
        owner = np.repeat(np.arange(len(lines)), np.array([len(x) for x in lines], int))
        of_text = np.bincount(np.repeat(owner, size), minlength=len(lines))
        out.append(_lists(of_text, pa.StructArray.from_arrays(list(columns.values()), list(columns))))
    return pa.concat_arrays(out)


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc, row, lines)``: numbers of the lines that repeat an earlier one, for rows that have any.

    A line repeats another if it has the same words or, from five words on, is
    one word away from it, and stands later by id (NULL first) and line. ``row`` is
    ``xxhash64(id, text)``. Rows with the same id and text count as one.
    """
    key_type = "key:long,check:long"
    line_keys = F.arrow_udf(_line_keys, f"array<struct<line:int,{key_type},halves:array<long>>>")
    variants_of = F.arrow_udf(_line_variants, f"array<struct<line:int,at:int,{key_type}>>")
    rows = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(doc_id, text).alias("row"), F.col(text).alias("text"))

    lines = stored(
        rows.select("doc", "row", F.explode(line_keys("text")).alias("l")).select(
            F.struct("doc", "row", "l.line").alias("place"), "l.key", "l.check", "l.halves"
        ),
        "lines",
    )
    distinct = lines.groupBy("key", "check").agg(
        F.min("place").alias("first"), F.count("*").alias("n"), F.first("halves").alias("halves")
    )
    distinct = stored(distinct, "distinct-lines")
    copies = (
        lines.select("place", "key", "check")
        .join(distinct.where("n > 1").select("key", "check", "first"), ["key", "check"])
        .where("place > first").select("place")
    )

    halves = distinct.select("key", "first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a < b").select("half")
    wanted = (
        halves.join(shared, "half").select("first").distinct()
        .groupBy("first.doc", "first.row").agg(F.collect_set("first.line").alias("wanted"))
    )
    same = (F.col("r.row") == F.col("w.row")) & F.col("r.doc").eqNullSafe(F.col("w.doc"))
    variants = stored(
        rows.alias("r").join(wanted.alias("w"), same)
        .select("r.doc", "r.row", F.explode(variants_of("text", "wanted")).alias("v"))
        .select(F.struct("doc", "row", "v.line").alias("place"), "v.at", "v.key", "v.check"),
        "line-variants",
    )
    parts = variants.where("at >= 0")
    replaced = (
        parts.join(
            parts.groupBy("key", "check", "at").agg(F.min("place").alias("low"), F.count("*").alias("n"))
            .where("n > 1").drop("n"),
            ["key", "check", "at"],
        ).where("place > low").select("place")
    )
    shorter = variants.where("at < 0").select("key", "check", F.col("place").alias("short"))
    left_out = parts.join(shorter, ["key", "check"]).select(F.greatest("place", "short").alias("place"))
    return (
        copies.union(replaced).union(left_out)
        .groupBy("place.doc", "place.row").agg(F.sort_array(F.collect_set("place.line")).alias("lines"))
    )


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", removed: str | None = None
) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; all rows and columns stay.

    Lines without words always stay, and a NULL text stays NULL.
    ``removed`` names an added column with the number of lines taken out.
    """
    @F.arrow_udf("string")
    def without(texts: pa.Array, lines: pa.Array) -> pa.Array:
        out = []
        for t, gone in zip(texts.to_pylist(), lines.to_pylist(), strict=True):
            drop = set(gone or ())
            out.append("\n".join(x for i, x in enumerate(t.split("\n")) if i not in drop) if drop else t)
        return pa.array(out, pa.string())

    # Else a later filter on the text would run the function a second time.
    without = without.asNondeterministic()
    names = {n: unused_name(docs, n) for n in ("doc", "row", "lines")}
    own, lines = unused_name(docs, "own_row"), names["lines"]
    repeated = repeated_lines(docs, doc_id, text).withColumnsRenamed(names)
    same = (F.col(own) == F.col(names["row"])) & F.col(doc_id).eqNullSafe(F.col(names["doc"]))
    joined = docs.withColumn(own, F.xxhash64(doc_id, text)).join(repeated, same, "left")
    counted = {removed: F.coalesce(F.size(lines), F.lit(0)).cast("long")} if removed else {}
    return joined.withColumns({text: without(text, lines), **counted}).select(*docs.columns, *counted)
