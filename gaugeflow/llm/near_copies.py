"""Near-copies of texts: Jaccard similarity of word n-grams by a MinHash LSH forest.

Each text gets a label in each of several prefix tries: a row of minimal
hashes. Texts that share a long prefix in any trie are candidates. Prefixes
start at full length and are shortened until a pair at the similarity bound
shares one with the wanted probability. Candidates that hang together are then
compared exactly, all with all, so a link needs only a chain of shared
prefixes to be found.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.groups import compare_in_groups, connected_groups
from gaugeflow.llm.scratch import stored, unused_name

WORDS = 5
SIMILARITY = 0.8
TRIES = 24
LONGEST_PREFIX = 10
RECALL = 0.999
_MIX = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL, tries: int = TRIES) -> int:
    """The longest prefix that a pair at ``similarity`` shares in some trie with probability ``recall``."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity**length) ** tries < recall:
        length -= 1
    return length


class Shingles:
    """Hashes of the distinct word n-grams of texts, in lower case."""

    def __init__(self, words: int = WORDS):
        self._words = words
        self._hashes: dict[str, int] = {}

    def of(self, text: str) -> np.ndarray:
        """Sorted 64-bit hashes; a shorter text is one n-gram, one without words none."""
        words = text.lower().split()
        if not words:
            return np.empty(0, "uint64")
        if len(self._hashes) > 500_000:
            self._hashes = {}
        known = self._hashes
        for word in words:
            if word not in known:
                known[word] = _word_hash(word)
        ids = np.fromiter(map(known.__getitem__, words), "uint64", len(words))
        size = min(self._words, len(ids))
        count = len(ids) - size + 1
        hashes = np.zeros(count, "uint64")
        for k in range(size):
            hashes = (hashes ^ ids[k : k + count]) * _MIX
            hashes ^= hashes >> np.uint64(31)
        return np.unique(hashes)


def _word_hash(word: str) -> int:
    """A hash that is the same in every process."""
    return int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little")


def trie_keys(hashes: np.ndarray, length: int, tries: int = TRIES) -> np.ndarray:
    """One key for each trie: its number and the prefix of minimal hashes."""
    rng = np.random.default_rng(20)
    factor = rng.integers(1, 2**31, tries * length, "uint32") * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 2**32, tries * length, "uint32")
    low = np.full(tries * length, 2**32 - 1, "uint32")
    small = (hashes >> np.uint64(32)).astype("uint32")
    for start in range(0, len(small), 2048):
        part = small[start : start + 2048, None] * factor
        part += shift
        np.minimum(low, part.min(0), out=low)
    keys = np.arange(tries, dtype="uint64")
    for level in low.reshape(tries, length).T.astype("uint64"):
        keys = (keys ^ level) * _MIX
        keys ^= keys >> np.uint64(31)
    return keys.view("int64")


def jaccard_matches(similarity: float = SIMILARITY):
    """A function giving the pairs of two lists of n-gram sets that are at least so similar."""

    def matches(a: list[bytes], b: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(s, "uint64") for s in a + b]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        shared = np.zeros((len(a), len(b)), "float32")
        step = 4096
        edges = np.searchsorted(column, np.arange(0, column[-1] + step + 1, step))
        for k, (start, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            has = np.zeros((len(sets), step), "float32")
            has[owner[start:end], column[start:end] - k * step] = 1
            shared += has[: len(a)] @ has[len(a) :].T
        either = sizes[: len(a), None] + sizes[len(a) :] - shared
        return shared >= similarity * either - 1e-6

    return matches


def _identity(docs: DataFrame, doc_id: str, text: str) -> tuple[Column, Column]:
    """Digests of the text, and of the text with its id."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("body_key"), F.xxhash64(doc_id, text).alias("row_key")


def near_copy_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """One row for each row of ``docs``: its id, ``class_id``, ``n_links`` and ``kept``.

    ``n_links`` counts the other rows at least so similar, copies of the same
    text included. ``class_id`` is the smallest id that links lead to, its own
    included; ``kept`` marks one distinct (id, text) of each class. A text
    without words (or NULL) links with nothing. ``row_key`` and ``body_key``
    find the row again.
    """
    length = prefix_length(similarity)

    @F.arrow_udf("array<long>")
    def keys(texts: pa.Array) -> pa.Array:
        shingles, out = Shingles(words), []
        for t in texts.to_pylist():
            hashes = shingles.of(t or "")
            out.append(trie_keys(hashes, length) if len(hashes) else None)
        return pa.array(out, pa.list_(pa.int64()))

    body_key, row_key = _identity(docs, doc_id, text)
    rows = stored(
        docs.select(F.col(doc_id).alias("id"), body_key, row_key, keys(text).alias("keys"))
        .withColumn("row", F.monotonically_increasing_id()),
        "signatures",
    )
    bodies = stored(
        rows.where("keys is not null").groupBy("body_key").agg(
            F.min_by(F.struct("row", "row_key", "keys"), F.struct(F.isnull("id"), "id", "row")).alias("first"),
            F.count("*").alias("copies"), F.min("id").alias("low_id"),
        ).select("body_key", F.col("first.row").alias("member"), "first.row_key", "first.keys", "copies", "low_id"),
        "bodies",
    )
    keyed = bodies.select("member", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("member").alias("low"), F.max("member").alias("high")).where("low < high")
    near = keyed.join(shared, "key").select(F.col("member").alias("a"), F.col("low").alias("b"))
    candidates = _with_roots(connected_groups(near))

    @F.arrow_udf("binary")
    def sets(texts: pa.Array) -> pa.Array:
        shingles = Shingles(words)
        return pa.array([shingles.of(t or "").tobytes() for t in texts.to_pylist()], pa.binary())

    wanted = bodies.select("row_key", "body_key", "member", "copies").join(
        candidates.select(F.col("node").alias("member"), F.col("root").alias("group")), "member"
    )
    texts = docs.select(body_key, row_key, F.col(text).alias("text"))
    first = F.row_number().over(Window.partitionBy("row_key", "body_key").orderBy("member"))
    members = (
        texts.join(wanted, ["row_key", "body_key"])
        .withColumn("n", first).where("n = 1")
        .select("member", "group", "copies", sets("text").alias("body"))
    )
    links = stored(compare_in_groups(stored(members, "shingles"), jaccard_matches(similarity)), "links")
    roots = _with_roots(connected_groups(links.select(F.col("member").alias("a"), F.col("root").alias("b"))))
    counts = links.groupBy("member").agg(F.sum("n_links").alias("others"))
    classes = (
        bodies.select("body_key", "member", "copies", "low_id")
        .join(roots.withColumnRenamed("node", "member"), "member", "left")
        .join(counts, "member", "left")
        .withColumn("root", F.coalesce("root", "member"))
    )
    lowest = classes.groupBy("root").agg(
        F.min("low_id").alias("class_id"),
        F.min_by("member", F.struct(F.isnull("low_id"), "low_id", "member")).alias("best"),
    )
    classes = classes.join(lowest, "root").select(
        "body_key", "class_id", "best", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")
    )
    return rows.join(classes, "body_key", "left").select(
        F.col("id").alias(doc_id),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col("best") == F.col("row"), F.lit(True)).alias("kept"),
        "row_key",
        "body_key",
    )


def _with_roots(groups: DataFrame) -> DataFrame:
    """The groups with a row for each root itself."""
    return groups.union(groups.select("root", "root").distinct())


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near-copies, unchanged; texts without words all stay."""
    groups = near_copy_groups(docs, doc_id, text)
    gone = groups.where("not kept").groupBy("row_key", "body_key").count()
    kept = groups.where("kept").groupBy("row_key", "body_key").agg(F.count("*").alias("stay"))
    repeated = gone.join(kept, ["row_key", "body_key"], "left").select(
        "row_key", "body_key", F.coalesce("stay", F.lit(0)).alias("stay")
    )
    names = {n: unused_name(docs, n) for n in ("row_key", "body_key", "stay", "place")}
    body_key, row_key = _identity(docs, doc_id, text)
    marked = docs.withColumns({names["row_key"]: row_key, names["body_key"]: body_key}).join(
        repeated.withColumnsRenamed(names), [names["row_key"], names["body_key"]], "left"
    )
    place = F.row_number().over(Window.partitionBy(names["row_key"], names["body_key"]).orderBy(names["stay"]))
    stay = F.col(names["stay"])
    one = marked.withColumn(names["place"], place).where(stay.isNull() | (stay > 0) & (F.col(names["place"]) == 1))
    return one.select(*docs.columns)
