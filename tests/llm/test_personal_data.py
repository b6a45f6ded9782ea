import random
import re

from gaugeflow.llm import jobs
from gaugeflow.llm.personal_data import (
    EntityField, document_nodes, find_personal_data, fit_entity_field, luhn, mask_personal_data,
    pattern_spans,
)

# All addresses and numbers here are made up for the tests.
PHONE = "call +1 (555) 010-4477 now"


def plain_spans(text):
    """The four patterns written out plainly."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    )
    return [
        (k, *m.span()) for k, (rule, good) in enumerate(rules)
        for m in re.finditer(rule, text) if good(m[0])
    ]


def test_patterns_equal_plain_rules():
    rng = random.Random(5)
    parts = ["a", "b.c", "@", "x-1", ".", "-", " ", "+", "1", "25", "300", "4539578763621486", "(", ")",
             "0", "é", "1.2.3.4", "@d.e", "+49 30 123456", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        assert pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "a@" * 100_000, "+1" * 100_000, "1." * 100_000):
        document_nodes(text, pattern_spans(text))


def test_repeat_takes_the_label_of_the_distant_match(spark):
    corpus = [(i, f"{PHONE} and once more {PHONE}") for i in range(40)]
    model = fit_entity_field(spark.createDataFrame(corpus, "doc_id long, text string"))
    text = PHONE + " " + "word " * 50 + "or 010-4477 again"
    nodes = document_nodes(text, pattern_spans(text))
    start = text.index("010-4477 again")
    assert model.added_spans(nodes) == [(3, start, start + 8)]
    alone = "order 010-4477 again"
    assert model.added_spans(document_nodes(alone, pattern_spans(alone))) == []


def test_odd_rows_keep_columns_and_rows(spark):
    rows = [(1, None, "a"), (1, "", "a"), (None, "mail jo.9@ex.org, not jo.9", "b"), (2, PHONE, "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, FOUND string")
    got = mask_personal_data(df)
    assert got.columns == df.columns
    out = {r.text for r in got.collect()}
    assert {None, "", "call [PHONE] now"} <= out and got.count() == 4
    assert find_personal_data(df.limit(0), EntityField(), out="x").collect() == []


def test_job_keeps_pattern_matches(spark, odd):
    docs = {}
    for r in spark.read.parquet(f"{odd}/documents.parquet").collect():
        docs.setdefault(r.doc_id, []).append(r.text or "")
    names = ("email", "ip", "card", "phone")
    rows = jobs.personal_data_spans(spark, odd).collect()
    assert len(rows) == sum(map(len, docs.values()))
    for r in rows:
        wants = [[f"{names[k]}:{s}:{e}" for k, s, e in plain_spans(t)] for t in docs[r.doc_id]]
        have = r.spans.split(",") if r.spans else []
        assert any(set(w) <= set(have) for w in wants)
        assert r.n_email + r.n_ip + r.n_card + r.n_phone in map(len, wants)
