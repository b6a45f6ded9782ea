"""Near-equal vectors by an inverted multi-index.

Two codebooks, one for each half of the vectors, make a grid of cells. A
vector lies in the cell of its nearest codes and visits further cells in order
of distance, by the multi-sequence traversal of the two sorted code lists. How
many it visits follows from a sample that the codebooks have not seen: its
vectors are turned by the largest angle that still counts, and enough cells are
visited for the wanted share of them to meet their turned copies. The vectors
met there are compared exactly.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.groups import block_roots, connected_groups
from gaugeflow.llm.scratch import stored

COSINE = 0.9
RECALL = 0.98
#: Vectors that the codebooks are fitted on, and others that the number of visits is fitted on.
SAMPLE = 4096
HELD_OUT = 1024
#: Vectors that a cell holds on average, while no codebook has over ``MOST_CODES``.
CELL_VECTORS = 64
MOST_CODES = 1024
BLOCK = 1024


def _codebook(points: np.ndarray, codes: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of k-means after a fixed number of rounds."""
    centres = points[rng.choice(len(points), codes, replace=False)]
    for _ in range(12):
        nearest = _distances(points, centres).argmin(1)
        for k in range(codes):
            if (own := points[nearest == k]).size:
                centres[k] = own.mean(0)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T


@dataclass
class MultiIndex:
    """Codebooks of the two halves and the number of cells that a vector visits."""

    left: np.ndarray
    right: np.ndarray
    visits: int = 1

    @classmethod
    def fit(cls, sample: np.ndarray, codes: int, cosine: float, recall: float) -> MultiIndex:
        rng = np.random.default_rng(11)
        half = sample.shape[1] // 2
        # Codes lie closer to the vectors they are fitted on than to all others.
        apart = min(HELD_OUT, len(sample) // 5)
        some, rest = sample[:apart], sample[apart:]
        codes = max(1, min(codes, apart))
        index = cls(_codebook(rest[:, :half], codes, rng), _codebook(rest[:, half:], codes, rng))
        if codes == 1:
            return index
        some = np.repeat(some, -(-HELD_OUT // len(some)), axis=0)
        turn = rng.normal(size=some.shape)
        turn -= (turn * some).sum(1, keepdims=True) * some
        turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-12)
        other = cosine * some + math.sqrt(1 - cosine**2) * turn
        # A pair is met if either of the two visits the other's cell.
        needed = np.minimum(index._visits_to_meet(some, other), index._visits_to_meet(other, some))
        index.visits = int(np.quantile(needed, recall, method="higher"))
        return index

    def _visits_to_meet(self, vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How many cells each vector visits until it comes to that of its other."""
        a, b = self._sides(vectors)
        x, y = (side.argmin(1) for side in self._sides(others))
        at = np.arange(len(vectors))
        # The margin keeps rounding from leaving out the goal itself.
        rest = (a[at, x] + b[at, y] + 1e-12)[:, None] - a
        return np.array([np.searchsorted(np.sort(d), r, "right").sum() for d, r in zip(b, rest, strict=True)])

    def _sides(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return _distances(vectors[:, :half], self.left), _distances(vectors[:, half:], self.right)

    def cells(self, vectors: np.ndarray, visits: int | None = None) -> np.ndarray:
        """For each vector its nearest cells, the own one first."""
        count = min(visits or self.visits, len(self.left) * len(self.right))
        a, b = self._sides(vectors)
        return np.array([self._traverse(x, y, count) for x, y in zip(a, b, strict=True)], "int64").reshape(-1, count)

    def _traverse(self, a: np.ndarray, b: np.ndarray, count: int) -> list[int]:
        """The ``count`` cells with the smallest sums of two distances, in order."""
        first, second = a.argsort(), b.argsort()
        x, y, width = a[first].tolist(), b[second].tolist(), len(b)
        heap, out = [(x[0] + y[0], 0, 0)], []
        while len(out) < count:
            _, i, j = heapq.heappop(heap)
            out.append(int(first[i]) * width + int(second[j]))
            if j + 1 < len(y):
                heapq.heappush(heap, (x[i] + y[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(x):
                heapq.heappush(heap, (x[i + 1] + y[0], i + 1, 0))
        return out


def _unit(vector: list | None) -> bytes | None:
    """The vector at length one in double precision; None if it has no direction."""
    if not vector or None in vector:
        return None
    v = np.array(vector, "float64")
    if not np.isfinite(v).all() or not (top := np.abs(v).max()):
        return None
    v /= top
    return (v / np.linalg.norm(v)).tobytes()


def near_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE, recall: float = RECALL
) -> DataFrame:
    """One row for each vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows met with at least ``cosine``;
    ``component_id`` is the smallest key that links lead to, and ``kept`` tells
    whether it is the own key. A vector that is NULL, zero, or has NULL or
    non-finite parts links with nothing; nor do vectors of different lengths.
    """

    @F.arrow_udf("binary")
    def unit(arrays: pa.Array) -> pa.Array:
        return pa.array([_unit(v) for v in arrays.to_pylist()], pa.binary())

    rows = stored(
        vectors.select(F.col(key).alias("id"), unit(vector).alias("body")).withColumn("row", F.monotonically_increasing_id()),
        "unit-vectors",
    )
    bodies = stored(
        rows.where("body is not null").groupBy("body").agg(
            F.min("row").alias("member"), F.count("*").alias("copies"), F.min("id").alias("low_id")
        ),
        "distinct-vectors",
    )
    links = None
    for size in [r.size for r in bodies.select(F.octet_length("body").alias("size")).distinct().collect()]:
        same = _links_of_size(bodies.where(F.octet_length("body") == size), cosine, recall)
        links = same if links is None else links.union(same)
    if links is None:
        links = rows.sparkSession.createDataFrame([], "member long, n_links long, root long")
    links = stored(links, "vector-links")
    groups = connected_groups(links.select(F.col("member").alias("a"), F.col("root").alias("b")))
    classes = (
        bodies.select("body", "member", "copies", "low_id")
        .join(groups.withColumnRenamed("node", "member"), "member", "left")
        .join(links.groupBy("member").agg(F.sum("n_links").alias("others")), "member", "left")
        .withColumn("root", F.coalesce("root", "member"))
    )
    lowest = classes.groupBy("root").agg(F.min("low_id").alias("component_id"))
    classes = classes.join(lowest, "root").select(
        "body", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")
    )
    component = F.coalesce("component_id", "id")
    return rows.join(classes, "body", "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def _meetings(placed: DataFrame, size: int = BLOCK) -> DataFrame:
    """Each cell's residents (``lives``) and guests, in blocks of about ``size`` of each.

    A resident is a guest of its own cell too. Each block of residents meets
    each block of guests in a group of its own: ``cell``, ``block``, ``guest_block``.
    """
    def numbers(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("member"), count).cast("int")

    home = F.col("visited")[0]
    inside = placed.select(home.alias("cell"), "member", "copies", "body", "visited", F.lit(True).alias("lives"))
    guests = placed.select(
        F.explode("visited").alias("cell"), "member", "copies", "body",
        F.slice("visited", 1, 1).alias("visited"), F.lit(False).alias("lives"),
    )
    blocks = placed.select(F.posexplode("visited").alias("at", "cell")).groupBy("cell").agg(
        F.ceil(F.count_if(F.col("at") == 0) / size).cast("int").alias("blocks"),
        F.ceil(F.count("*") / size).cast("int").alias("guest_blocks"),
    ).where("blocks > 0")
    inside = inside.join(blocks, "cell").withColumns({"block": own("blocks"), "guest_block": numbers("guest_blocks")})
    guests = guests.join(blocks, "cell").withColumns({"block": numbers("blocks"), "guest_block": own("guest_blocks")})
    # Without this, the joins' partitioning would leave all blocks of a cell in one task.
    return inside.union(guests).drop("blocks", "guest_blocks").repartition("cell", "block", "guest_block")


def _links_of_size(bodies: DataFrame, cosine: float, recall: float) -> DataFrame:
    """Links among distinct unit vectors of one length, summed for each vector and task."""
    sample = bodies.select("body").orderBy(F.xxhash64("body")).limit(SAMPLE + HELD_OUT).collect()
    points = np.array([np.frombuffer(r.body) for r in sample])
    codes = min(MOST_CODES, math.isqrt(max(1, bodies.count() // CELL_VECTORS)))
    index = MultiIndex.fit(points, codes, cosine, recall)

    @F.arrow_udf("array<long>")
    def cells(found: pa.Array) -> pa.Array:
        return pa.array(list(index.cells(np.array([np.frombuffer(b) for b in found.to_pylist()]))), pa.list_(pa.int64()))

    placed = stored(bodies.select("member", "copies", "body", cells("body").alias("visited")), "vector-cells")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own, guests = rows[rows.lives], rows[~rows.lives]
        out = [pd.DataFrame({"member": [], "n_links": [], "root": []})]
        if own.empty:
            return out[0]
        ids, body = own.member.to_numpy(), np.array([np.frombuffer(b) for b in own.body])
        visited, back = np.array(own.visited.tolist()), np.zeros(len(own), "int64")
        for start in range(0, len(guests), BLOCK):
            guest = guests.iloc[start : start + BLOCK]
            names = guest.member.to_numpy()
            match = np.array([np.frombuffer(b) for b in guest.body]) @ body.T >= cosine
            match &= names[:, None] != ids
            homes = np.array([v[0] for v in guest.visited])
            # The other side counts a pair itself where it visits the guest's cell.
            unseen = match.copy()
            for cell in np.unique(homes[match.any(1)]):
                unseen[np.ix_(homes == cell, (visited == cell).any(1))] = False
            back += guest.copies.to_numpy() @ unseen
            roots, low = block_roots(match, names, ids)
            out.append(pd.DataFrame({"member": names, "n_links": match @ own.copies.to_numpy(), "root": roots}))
            out.append(pd.DataFrame({"member": ids, "n_links": 0, "root": low}))
        out.append(pd.DataFrame({"member": ids, "n_links": back, "root": ids}))
        found = pd.concat(out)
        return found[(found.n_links > 0) | (found.root != found.member)]

    return _meetings(placed).groupBy("cell", "block", "guest_block").applyInPandas(
        compare, "member long, n_links long, root long"
    )
