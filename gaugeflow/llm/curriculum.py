"""A training mix whose sources come in and out as training goes on.

Each source has a target, the words that the whole mix takes from it, and a
schedule, how fast it is drawn on at each time of training. The integral of the
schedule is the source's cumulative demand. A document has its place in the
source's stream of words, and the time at which the demand reaches that place is
the document's position in training. Sorted by position, the documents of all
sources make up the mix. A source that has to give more than it holds is read
again from the start, and the document at which the last pass meets the target
is cut there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.running import running_sums
from gaugeflow.llm.scratch import stored, unused_name

#: How often a source may be read at most.
MOST_PASSES = 3


def count_words(text: str) -> Column:
    """How many runs of characters other than white space a text has; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_passes: int = MOST_PASSES) -> DataFrame:
    """The words to take from each source: ``source``, ``number``, ``total`` and ``target``.

    ``sizes`` has ``source`` and ``size``. Sources ascend by name, NULL last, and
    get the ``weights`` in turn. The targets add up to all words there are. None
    exceeds ``most_passes`` times its source: what is cut off goes to the others
    by weight. So each target is either that limit or the source's weight times
    one common rate. In rising order of limit per weight, the limits come first,
    and the rate is the highest that any source would give as the first without.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("total"))
    named = totals.select("*", F.lit(0).alias("all"), F.col("source").isNull().alias("unnamed"), F.lit(1).alias("one"))
    numbered = running_sums(named, "all", ["unnamed", "source"], {"one": "number"})
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    weighed = numbered.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("total") * most_passes)
    ranked = weighed.withColumn("ratio", F.col("limit") / F.col("weight"))
    before = running_sums(ranked, "all", ["ratio", "number"], {"limit": "limits", "weight": "weights", "total": "sum"})
    rates = (F.col("sum_total") - F.col("limits")) / (F.col("weights_total") - F.col("weights"))
    rate = stored(before.select("source", "number", "total", "limit", "weight", rates.alias("rate")), "sources")
    common = rate.select(F.max("rate")).scalar()
    target = F.least(F.col("limit").cast("double"), F.col("weight") * common)
    return rate.select("source", "number", "total", target.alias("target"))


def training_time(share: Column, pace: Sequence[float]) -> Column:
    """The time from 0 to 1 at which a share of the demand is met.

    ``pace`` is the schedule at equal steps of time, with straight lines
    between them; all values are above 0.
    """
    steps = len(pace) - 1
    areas = [(a + b) / 2 for a, b in zip(pace, pace[1:])]
    time, before = F.lit(1.0), sum(areas)
    for i in reversed(range(steps)):
        before -= areas[i]
        # The root of slope / 2 * x^2 + pace * x = rest, in a form that also holds for no slope.
        rest = F.greatest(share * sum(areas) - before, F.lit(0.0))
        root = F.sqrt(F.greatest(pace[i] ** 2 + 2 * (pace[i + 1] - pace[i]) * rest, F.lit(0.0)))
        inside = (i + F.least(2 * rest / (pace[i] + root), F.lit(1.0))) / steps
        time = inside if i == steps - 1 else F.when(share * sum(areas) < before + areas[i], inside).otherwise(time)
    return time


def mix_sources(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    weights: Sequence[float] = (5, 2, 1),
    paces: Sequence[Sequence[float]] = ((3, 2, 1), (1, 1, 1), (1, 2, 3)),
    most_passes: int = MOST_PASSES,
) -> DataFrame:
    """One row for each document, with a struct column ``mix`` in place of its text.

    ``mix`` has the ``size`` in words, the ``source_size`` and the ``target`` of
    the source, the words ``taken`` and ``draws``: for each pass that takes some,
    its ``words`` and its ``position`` in training. ``weights`` and ``paces`` go
    to the sources in turn, by name.

    A hash of ``key`` puts the documents of a source in order, so a second run
    gives the same mix. A document without words has no draws. Rows with equal
    keys are separate documents. All other columns are kept; ``mix`` gets
    underscores if it is taken.
    """
    others = [c for c in docs.columns if c.lower() != text.lower()]
    name = unused_name(docs.select(*others), "mix")
    sized = stored(
        docs.select(
            F.col(source).cast("string").alias("source"),
            F.xxhash64(F.col(key)).alias("order"),
            F.xxhash64(text).alias("content"),
            count_words(text).alias("size"),
            F.struct(*others).alias("row"),
        ),
        "sizes",
    )
    placed = running_sums(sized, "source", ["order", "content"], {"size": "before"}).drop("before_total")
    targets = source_targets(sized, weights, most_passes).withColumnRenamed("source", "of")
    # The targets have one row for each source.
    drawn = placed.join(targets, F.col("source").eqNullSafe(F.col("of")))
    wanted = F.round("target").cast("long")

    def draw(turn: Column) -> Column:
        start = turn * F.col("total") + F.col("before")
        words = F.least(F.greatest(wanted - start, F.lit(0)), "size")
        times = [training_time(F.try_divide(start, "target"), pace) for pace in paces]
        time = F.element_at(F.array(*times), (F.col("number") % len(paces) + 1).cast("int"))
        return F.struct(words.alias("words"), time.alias("position"))

    turns = F.transform(F.sequence(F.lit(0), F.lit(most_passes - 1)), draw)
    draws = F.filter(turns, lambda d: d["words"] > 0)
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda n, d: n + d["words"])
    mix = F.struct("size", F.col("total").alias("source_size"), "target", taken.alias("taken"), "draws")
    return drawn.withColumn("draws", draws).select("row.*", mix.alias(name))


def in_training_order(mixed: DataFrame, mix: str = "mix") -> DataFrame:
    """One row for each draw, sorted by ``position`` over all partitions; the draw replaces the mix."""
    others = [c for c in mixed.columns if c.lower() != mix.lower()]
    draws = mixed.select(*others, F.explode(F.col(mix)["draws"]).alias(mix))
    return draws.orderBy(F.col(mix)["position"])
