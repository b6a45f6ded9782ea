"""The training mix: targets against repeated resharing, positions against the integral of the schedule."""

import re

import pytest
from pyspark.sql import functions as F

from gaugeflow.llm import curriculum

WEIGHTS = (5, 2, 1)


def reshared(totals: dict, weights=WEIGHTS, most=3) -> dict:
    """Targets by the rule itself: share by weight, cap, and share what is over again."""
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped, open_ = {}, set(names)
    while open_:
        rest = sum(totals.values()) - sum(capped.values())
        share = {s: rest * weight[s] / sum(weight[t] for t in open_) for s in open_}
        over = {s for s in open_ if share[s] > most * totals[s]}
        if not over:
            return capped | share
        capped |= {s: most * totals[s] for s in over}
        open_ -= over
    return capped


def documents(spark, sizes: dict):
    """Made-up documents: ``sizes`` has the number of words of each document by source."""
    rows = [(s, " w" * n) for s, lengths in sizes.items() for n in lengths]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, text string")


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": [3, 1], "b": [500, 20], None: [40], "c": [7] * 30, "é": [1]},
        {"a": [1], "b": [2], "c": [900]},
        {"only": [5, 0, 9]},
        {"a": [0], "b": [10]},
        {f"s{i}": [i] for i in range(20)},
    ],
)
def test_sources_give_their_targets(spark, sizes):
    totals = {s: sum(n) for s, n in sizes.items()}
    rows = curriculum.mix_sources(documents(spark, sizes)).select("source", "mix.*").collect()
    want, taken = reshared(totals), dict.fromkeys(totals, 0)
    for r in rows:
        assert r.source_size == totals[r.source] and r.target == pytest.approx(want[r.source])
        assert r.taken == sum(d.words for d in r.draws) <= 3 * r["size"]
        assert all(0 < d.words <= r["size"] and 0 <= d.position <= 1 for d in r.draws)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in totals)


@pytest.mark.parametrize("pace", [(1, 1), (3, 2, 1), (1, 5, 2, 8), (1, 1, 4)])
def test_times_invert_the_integral(spark, pace):
    def demand(time: float, parts: int = 20000) -> float:
        steps = [(i + 0.5) * time / parts * (len(pace) - 1) for i in range(parts)]
        rates = [pace[int(x)] + (pace[int(x) + 1] - pace[int(x)]) * (x % 1) for x in steps]
        return sum(rates) * time / parts

    shares = [i / 16 for i in range(17)]
    df = spark.createDataFrame([(s,) for s in shares], "share double")
    times = [r[0] for r in df.select(curriculum.training_time(F.col("share"), pace)).collect()]
    assert times[0] == 0 and times[-1] == pytest.approx(1)
    assert [demand(t) / demand(1) for t in times] == pytest.approx(shares, abs=1e-4)


def test_early_sources_come_first_and_reruns_agree(spark):
    docs = documents(spark, {"a": [5] * 200, "b": [5] * 200, "c": [5] * 200})
    first, again = (
        [(r.doc_id, r.mix.words) for r in curriculum.in_training_order(curriculum.mix_sources(d)).collect()]
        for d in (docs, docs.orderBy(F.desc("doc_id")).repartition(5))
    )
    assert sorted(first) == sorted(again)
    draws = curriculum.in_training_order(curriculum.mix_sources(docs)).groupBy("source")
    early = draws.agg(F.avg((F.col("mix.position") < 0.5).cast("double"))).collect()
    assert dict(map(tuple, early)) == pytest.approx({"a": 5 / 8, "b": 1 / 2, "c": 3 / 8}, abs=0.02)


def test_odd_rows(spark):
    text = "a\tb\x0bc d \n"
    rows = [(1, None, None, 7), (1, None, text, 8), (1, None, text, 8), (None, "s", "", 9), (2, "s", "x " * 300_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, MIX int").withColumn("size", F.lit(1))
    got = curriculum.mix_sources(docs)
    assert got.columns == ["doc_id", "source", "MIX", "size", "mix_"]
    sizes = sorted(r.mix_["size"] for r in got.collect())
    assert sizes == sorted(len(re.findall(r"[^\x20\x09-\x0D]+", r[2] or "")) for r in rows)
    assert curriculum.mix_sources(docs.limit(0)).count() == 0
