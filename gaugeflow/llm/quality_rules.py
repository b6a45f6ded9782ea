"""Text quality rules run as a short-circuit cascade.

A sample tells how long each rule takes and how many texts it rejects; the
rules then run in order of rejections per second, and a text leaves at the
first rule that it fails. The order changes only the cost: a text is kept
exactly if it passes all rules.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NO_LETTERS = b"0123456789.,;:!?'\"()[]{}+-/=_~^@\\`" + _SYMBOLS
WINDOW = 5


class Facts:
    """Counts of one text, each taken when a rule first asks for it."""

    def __init__(self, text: str):
        self.text = text
        self.bytes = text.encode()

    def _bytes_in(self, chars: bytes) -> int:
        return len(self.bytes) - len(self.bytes.translate(None, chars))

    @cached_property
    def words(self) -> list[bytes]:
        return self.bytes.split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - self._bytes_in(_SPACES)

    @cached_property
    def symbols(self) -> int:
        return self._bytes_in(_SYMBOLS)

    @cached_property
    def capitals(self) -> int:
        return self._bytes_in(_CAPITALS)

    @cached_property
    def letters(self) -> int:
        return self.capitals + self._bytes_in(_CAPITALS.lower())

    @cached_property
    def stutters(self) -> int:
        """Words equal to the word before."""
        return sum(map(eq, self.words, islice(self.words, 1, None)))

    @cached_property
    def full_lines(self) -> list[bytes]:
        return [line for line in self.bytes.split(b"\n") if line.strip()]

    @cached_property
    def repeated_lines(self) -> int:
        return len(self.full_lines) - len(set(self.full_lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words inside five-word windows that the text holds at least twice."""
        words = self.words
        if len(words) <= WINDOW:
            return 0
        number = {w: i for i, w in enumerate(dict.fromkeys(words))}
        ids = np.fromiter(map(number.__getitem__, words), "uint64", len(words))
        windows = len(ids) - WINDOW + 1
        hashes = np.zeros(windows, "uint64")
        for k in range(WINDOW):
            hashes = (hashes ^ ids[k : k + windows]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        order = np.argsort(hashes)
        same = hashes[order[1:]] == hashes[order[:-1]]
        if not same.any():
            return 0
        starts = order[np.append(same, False) | np.insert(same, 0, False)]
        found = Counter(key := [ids[i : i + WINDOW].tobytes() for i in starts])
        edge = np.zeros(len(ids) + 1, int)
        again = np.array([i for i, k in zip(starts, key, strict=True) if found[k] > 1], int)
        np.add.at(edge, again, 1)
        np.add.at(edge, again + WINDOW, -1)
        return int((edge.cumsum() > 0).sum())


#: Each rule says whether a text fails it.
RULES: dict[str, Callable[[Facts], bool]] = {
    "few_words": lambda f: len(f.words) < 10,
    "symbols": lambda f: f.symbols > 0.1 * len(f.words),
    "capitals": lambda f: f.capitals > 0.5 * f.letters,
    "word_length": lambda f: not 2 <= f.word_chars / max(1, len(f.words)) <= 25,
    "repeated_lines": lambda f: f.repeated_lines > 0.6 * len(f.full_lines),
    "stutter": lambda f: f.stutters > 0.3 * len(f.words),
    "repeated_words": lambda f: 5 * f.repeated_words > len(f.words),
    "few_letters": lambda f: sum(not w.translate(None, _NO_LETTERS) for w in f.words) > 0.5 * len(f.words),
}


def passes_all(facts: Facts, rules: tuple[str, ...]) -> bool:
    """Whether a text passes ``rules``, run in this order up to the first that it fails."""
    return not any(RULES[rule](facts) for rule in rules)


def cascade_order(
    docs: DataFrame, text: str = "text", sample_rows: int = 400, rules: tuple[str, ...] = tuple(RULES)
) -> tuple[str, ...]:
    """The rules by rejections per second on up to ``sample_rows`` texts."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spent, failed = Counter(), Counter()
            for t in batch[batch.columns[0]]:
                for rule in rules:
                    facts, start = Facts(t), time.perf_counter()
                    failed[rule] += RULES[rule](facts)
                    spent[rule] += time.perf_counter() - start
            yield pd.DataFrame([(r, spent[r], failed[r]) for r in rules], columns=["rule", "s", "n"])

    texts = docs.select(text).where(F.col(text).isNotNull()).limit(sample_rows)
    cost = texts.mapInPandas(measure, "rule string, s double, n long").groupBy("rule")
    rate = {r.rule: r.n / max(r.s, 1e-9) for r in cost.agg(F.sum("s").alias("s"), F.sum("n").alias("n")).collect()}
    return tuple(sorted(rules, key=lambda r: -rate.get(r, 0.0)))


def judge_quality(docs: DataFrame, text: str = "text", out: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``out`` of all counts and the verdict ``kept``.

    A column of ``docs`` with the name ``out`` is replaced. ``base_failed`` tells texts of under ten words, and those where over a
    fifth of the words repeat in five-word windows. A NULL text counts as one
    without words and is not kept.
    """
    order = cascade_order(docs, text)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    @F.arrow_udf(f"struct<{','.join(f'{c}:long' for c in counts)},base_failed:boolean,kept:boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts.to_pylist():
            f = Facts(t or "")
            kept = passes_all(f, order)
            failed = not kept and not passes_all(f, ("few_words", "repeated_words"))
            rows.append((len(f.words), f.word_chars, f.symbols, f.repeated_lines, f.repeated_words, failed, kept))
        columns = list(zip(*rows, strict=True)) or [()] * 7
        kinds = [pa.int64()] * len(counts) + [pa.bool_()] * 2
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*counts, "base_failed", "kept"]
        )

    return docs.withColumn(out, judge(text))


def keep_good_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, unchanged.

    Takes only the counts that the rules need until a text fails one. A NULL
    text is not kept.
    """
    order = cascade_order(docs, text)

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        return pa.array([passes_all(Facts(t or ""), order) for t in texts.to_pylist()], pa.bool_())

    return docs.where(good(text))
