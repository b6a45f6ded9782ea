from collections import Counter
from itertools import combinations

import numpy as np

from gaugeflow.llm import jobs
from gaugeflow.llm.groups import compare_in_groups, connected_groups
from gaugeflow.llm.near_copies import (
    drop_near_copies, jaccard_matches, near_copy_groups, prefix_length,
)


def grams(text):
    words = (text or "").lower().split()
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def plain_groups(rows):
    """Links and classes of (id, text) rows by comparing all with all."""
    sets, near = [grams(t) for _, t in rows], [0] * len(rows)
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        a, b = sets[i], sets[j]
        if a and b and min(len(a), len(b)) >= 0.8 * max(len(a), len(b)) and len(a & b) >= 0.8 * len(a | b):
            near[i] += 1
            near[j] += 1
            root[find(j)] = find(i)
    low = {}
    for i, (doc, _) in enumerate(rows):
        low[find(i)] = min([x for x in (low.get(find(i)), doc) if x is not None], default=None)
    return Counter((doc, low[find(i)], near[i]) for i, (doc, _) in enumerate(rows))


def test_job_equals_comparing_all_with_all(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    got = jobs.near_copies(spark, odd).collect()
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in got) == plain_groups([tuple(r) for r in docs])


def test_one_row_of_each_class_stays(spark):
    words = [f"w{i}" for i in range(60)]
    text = " ".join(words)
    near = " ".join([*words[:59], "other"])
    rows = [(3, text, "a"), (1, near, "b"), (1, near, "b"), (2, text, "c"), (None, text, "d"), (7, None, "e"),
            (7, None, "e"), (8, "", "f"), (9, "short one", "g"), (10, "Short ONE", "h"), (11, "far away", "i")]
    df = spark.createDataFrame(rows, "doc_id long, text string, STAY string")
    got = drop_near_copies(df)
    assert got.columns == df.columns
    assert Counter(r.doc_id for r in got.collect()) == Counter([1, 7, 7, 8, 9, 11])
    assert drop_near_copies(df.limit(0)).collect() == []
    assert near_copy_groups(df).count() == len(rows)


def test_prefixes_shorten_to_the_wanted_recall():
    assert prefix_length(0.8, 0.5) > prefix_length(0.8, 0.999) >= 1
    assert 1 - (1 - 0.8 ** prefix_length()) ** 24 >= 0.999


def test_chains_and_stars_find_their_smallest_node(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(50)] + [(500, 500)]
    got = dict(map(tuple, connected_groups(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 50)}}
    assert connected_groups(spark.createDataFrame([], "a long, b long")).collect() == []


def test_blocks_count_each_link_once(spark):
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 12, 9)).astype("uint64") for _ in range(40)]
    df = spark.createDataFrame(
        [(i, 0, 1 + i % 2, bytearray(s.tobytes())) for i, s in enumerate(sets)],
        "member long, group long, copies long, body binary",
    )
    match = jaccard_matches()([s.tobytes() for s in sets], [s.tobytes() for s in sets])
    want = {i: sum(1 + j % 2 for j in range(40) if j != i and match[i, j]) for i in range(40)}
    for block in (3, 100):
        got = Counter()
        for r in compare_in_groups(df, jaccard_matches(), block).collect():
            got[r.member] += r.n_links
        assert got == Counter({i: n for i, n in want.items() if n})
