"""Running sums inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.scratch import stored


def running_sums(rows: DataFrame, group: str, order: Sequence[str], amounts: dict[str, str]) -> DataFrame:
    """``rows`` with sums over the earlier rows of the same group, and over the whole group.

    ``amounts`` maps each column to sum to a name: the column of that name holds
    the sum before the row, the one with ``_total`` after it the group's sum.
    ``order`` sorts a group and should leave no ties between different rows;
    NULL is a group of its own.

    Rows are dealt to tasks by ranges of group and order, so no task holds more
    than its range, however large the group. Sums run inside the ranges, and
    each range starts from the total of those before it.
    """
    ranged = stored(rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    inside = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(group, "_range").agg(*(F.sum(c).alias(f"_{name}") for c, name in amounts.items()))
    # These windows hold one row for each range with a part of the group.
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col(group).alias("_group"),
        F.col("_range").alias("_part"),
        *(F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in amounts.values()),
        *(F.sum(f"_{name}").over(whole).alias(f"{name}_total") for name in amounts.values()),
    )
    summed = ranged.select(
        "*", *(F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(name) for c, name in amounts.items())
    )
    same = (F.col("_range") == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group"))
    return summed.join(starts, same).select(
        *rows.columns,
        *((F.col(name) + F.col(f"_{name}")).alias(name) for name in amounts.values()),
        *(f"{name}_total" for name in amounts.values()),
    )
