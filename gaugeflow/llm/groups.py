"""Connected groups of a link table, and all comparisons inside groups by blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.scratch import stored

#: Members of a group that one task compares with as many others at a time.
BLOCK = 512


def connected_groups(links: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of ``links`` (columns ``a``, ``b``), with the smallest node as root.

    Large-star and small-star steps alternate until nothing changes; each
    step holds at most as many rows as there are links and nodes. A node that
    links only to itself is left out.
    """
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    pairs, before = stored(pairs.where("u <> v").distinct(), "links"), None
    while True:
        state = tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == before or not state[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs = stored(small.union(lowest).distinct(), "links")


def block_roots(match: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a match matrix, the smallest id that it reaches by matches."""
    top = np.iinfo("int64").max
    while True:
        low_rows = np.minimum(rows, np.where(match, columns, top).min(1, initial=top))
        low_columns = np.minimum(columns, np.where(match, low_rows[:, None], top).min(0, initial=top))
        if (low_rows == rows).all() and (low_columns == columns).all():
            return rows, columns
        rows, columns = low_rows, low_columns


def compare_in_groups(
    members: DataFrame, matches: Callable[[list[bytes], list[bytes]], np.ndarray], block: int = BLOCK
) -> DataFrame:
    """Compare all members of each group with each other.

    ``members`` has ``member`` (unique), ``group``, ``copies`` and ``body``
    (binary); ``matches`` gives the match matrix of two lists of bodies. A
    large group is cut into blocks, and pairs of blocks go to different
    tasks. Only sums leave a task, never pairs: ``member``, ``n_links`` (copies
    of the members that match it) and ``root``, one it is linked to.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("member"), "blocks").cast("int")
    placed = (
        members.join(sizes, "group")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .select("group", "low", "high", "own", "member", "copies", "body")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows.low.iat[0], rows.high.iat[0]
        a, b = rows[rows.own == low], rows[rows.own == high]
        if a.empty or b.empty:
            return pd.DataFrame({"member": [], "n_links": [], "root": []})
        match = matches(a.body.tolist(), b.body.tolist())
        ids_a, ids_b = a.member.to_numpy(), b.member.to_numpy()
        match &= ids_a[:, None] != ids_b
        roots_a, roots_b = block_roots(match, ids_a, ids_b)
        found = [(ids_a, match @ b.copies.to_numpy(), roots_a)]
        if low != high:
            found.append((ids_b, match.T @ a.copies.to_numpy(), roots_b))
        out = pd.concat(pd.DataFrame({"member": m, "n_links": n, "root": r}) for m, n, r in found)
        return out[out.n_links > 0]

    # Without this, the join's partitioning would leave all blocks of a group in one task.
    spread = placed.repartition("group", "low", "high")
    return spread.groupBy("group", "low", "high").applyInPandas(compare, "member long, n_links long, root long")
