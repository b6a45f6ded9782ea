import re
from collections import Counter

from gaugeflow.llm import jobs
from gaugeflow.llm.quality_rules import RULES, Facts, cascade_order, judge_quality, keep_good_texts, passes_all

GOOD = "the river rose over night and the gauge at the bridge sent its readings until noon"


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    found = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(inside),
    )


def test_counts_equal_plain_rules(spark, odd):
    rows = jobs.quality_verdicts(spark, odd).collect()
    want = Counter((r.doc_id, *plain_counts(r.text or "")) for r in spark.read.parquet(f"{odd}/documents.parquet").collect())
    assert Counter(tuple(r)[:6] for r in rows) == want
    for r in rows:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_junk_goes_and_prose_stays(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").join(
        spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id"
    )
    judged = judge_quality(docs, out="verdict").select("quality", "verdict.*").collect()
    assert not any(r.kept for r in judged if r["quality"] == 0)
    assert all(r.kept for r in judged if r["quality"] == 1 and not r.base_failed)


def test_rules_on_odd_texts_and_columns(spark):
    rows = [(1, None, 0), (1, "", 0), (2, GOOD, 5), (2, GOOD, 5), (None, "w " * 300_000, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, Quality int")
    got = keep_good_texts(df)
    assert got.columns == df.columns
    assert [tuple(r) for r in got.collect()] == [(2, GOOD, 5)] * 2
    assert keep_good_texts(df.limit(0)).collect() == []
    assert sorted(cascade_order(df)) == sorted(RULES)
    assert Facts("a b c d e f " * 2).repeated_words == 12


def test_no_rule_runs_after_the_first_failure():
    counted = lambda facts: {name for name in ("words", "symbols", "repeated_words") if name in vars(facts)}
    short, noisy, good = Facts("too short"), Facts("# " * 20), Facts(GOOD)
    order = ("few_words", "symbols", "repeated_words")
    assert [passes_all(f, order) for f in (short, noisy, good)] == [False, False, True]
    assert [counted(f) for f in (short, noisy, good)] == [{"words"}, {"words", "symbols"}, {"words", "symbols", "repeated_words"}]


def test_filter_and_verdict_agree(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = Counter(r.doc_id for r in keep_good_texts(docs).collect())
    assert kept == Counter(r.doc_id for r in judge_quality(docs).where("quality.kept").collect())
