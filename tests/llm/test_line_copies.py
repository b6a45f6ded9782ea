from collections import Counter

from gaugeflow.llm import jobs
from gaugeflow.llm.line_copies import drop_repeated_lines


def one_edit(a, b):
    """Whether word lists are equal or one replaced, added or missing word apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_result(rows):
    """(id, text) rows without repeated lines, each line compared with all earlier ones."""
    seen, out = {}, {}
    for doc, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        kept = []
        for line in text.split("\n") if text is not None else []:
            words = line.split()
            if len(words) < 5:
                repeats = words in seen.get(len(words), [])
            else:
                near = [w for n in range(max(5, len(words) - 1), len(words) + 2) for w in seen.get(n, [])]
                repeats = any(one_edit(words, w) for w in near)
            if not words or not repeats:
                kept.append(line)
            if words:
                seen.setdefault(len(words), []).append(words)
        out[doc, text] = None if text is None else "\n".join(kept)
    return Counter((doc, out[doc, text]) for doc, text in rows)


def test_job_equals_comparing_with_all_earlier_lines(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    got = Counter((r.doc_id, r.text) for r in jobs.deduplicated_lines(spark, sf0001).collect())
    assert got == plain_result([tuple(r) for r in docs.collect()])


def test_short_lines_repeat_only_exactly(spark):
    rows = [(1, "Les.\n\nAll rights reserved."), (2, "Les.\n\nall rights reserved.\nAll  rights reserved."), (3, "Les")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), removed="gone").collect()
    assert sorted(map(tuple, got)) == [(1, rows[0][1], 0), (2, "\nall rights reserved.", 2), (3, "Les", 0)]


def test_edits_and_odd_rows(spark):
    base = "one two three four five six seven"
    rows = [
        (5, base, 1), (6, base.replace("four", "4"), 1), (7, base.replace("three ", ""), 1),
        (8, base + " eight\nshort line\nshort line", 1), (9, base.replace("one", "1").replace("seven", "7"), 1),
        (10, None, 1), (10, None, 1), (11, "", 1), (None, "a b c d e\na b c d e", 2), (12, "a b c d", 2),
        (13, " one  two three four five six seven ", 3), (14, "x " * 50_000, 3),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, ROW int")
    got = drop_repeated_lines(df)
    assert got.columns == df.columns
    assert Counter((r.doc_id, r.text) for r in got.collect()) == plain_result([r[:2] for r in rows])
    assert drop_repeated_lines(df.limit(0)).collect() == []
