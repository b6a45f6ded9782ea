import math

import numpy as np

from gaugeflow.llm import jobs
from gaugeflow.llm.vector_copies import MultiIndex, _meetings, near_vectors


def plain_links(vectors):
    """For each vector the numbers of the others with a cosine of at least 0.9."""
    good = [i for i, v in enumerate(vectors) if v and None not in v and all(map(math.isfinite, v)) and any(v)]
    links = [set() for _ in vectors]
    unit = {i: np.array(vectors[i], float) / np.linalg.norm(np.array(vectors[i], float)) for i in good}
    for i in good:
        for j in good:
            if i != j and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9:
                links[i].add(j)
    return links


def test_job_finds_nine_of_ten_links(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    want = {}
    for r, links in zip(rows, plain_links([r.embedding for r in rows])):
        want.setdefault(r.vec_id, []).append(len(links))
    got = jobs.vector_copies(spark, odd).collect()
    assert len(got) == len(rows)
    assert all(r.n_links <= max(want[r.vec_id]) for r in got)
    assert sum(r.n_links for r in got) >= 0.9 * sum(map(sum, want.values()))


def test_groups_with_many_cells(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(300, 16))
    data = [(1000 + i, (centres[i % 300] + 0.1 * rng.normal(size=16)).tolist()) for i in range(3000)]
    data += [(5000 + i, data[0][1]) for i in range(50)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    links = plain_links([v for _, v in data])
    found, there = sum(r.n_links for r in got.values()), sum(map(len, links))
    assert 0.95 * there <= found <= there
    same = sum(got[k].component_id == got[1000 + (k - 1000) % 300].component_id for k in range(1000, 4000))
    assert same > 0.98 * 3000 and got[5049].component_id == got[1000].component_id


def test_new_pairs_meet_under_many_codes():
    rng = np.random.default_rng(6)

    def unit(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    index = MultiIndex.fit(unit(rng.normal(size=(5120, 64))), 128, 0.9, 0.98)
    one = unit(rng.normal(size=(1500, 64)))
    aside = rng.normal(size=one.shape)
    aside = unit(aside - (aside * one).sum(1, keepdims=True) * one)
    a, b = index.cells(one), index.cells(0.9 * one + math.sqrt(1 - 0.9**2) * aside)
    met = (a == b[:, :1]).any(1) | (b == a[:, :1]).any(1)
    assert met.mean() > 0.96


def test_a_full_cell_is_met_in_small_groups(spark):
    placed = spark.range(3000).selectExpr(
        "id as member", "1L as copies", "binary('') as body", "if(id < 1000, array(7L, 8L), array(8L, 7L)) as visited"
    )
    rows = _meetings(placed, 100).select("cell", "block", "guest_block", "lives", "member").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.cell, r.block, r.guest_block), ([], []))[r.lives].append(r.member)
    assert max(len(a) + len(b) for a, b in groups.values()) < 400
    met = [(cell, own, guest) for (cell, *_), (guests, owns) in groups.items() for own in owns for guest in guests]
    assert len(met) == len(set(met)) == 3000 * 3000


def test_odd_vectors(spark):
    nan = float("nan")
    data = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [1.0, 0.0]), (6, [1.0, 0.0]),
            (None, [1e300, 1e299]), (8, [1.0, 0.0, 0.0]), (9, [float("inf"), 1.0]), (10, [1e-300, 0.0])]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in near_vectors(df).collect())
    assert got == [(0, 3, 6), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 0, 4), (5, 0, 5), (6, 3, 6), (6, 3, 6), (8, 0, 8),
                   (9, 0, 9), (10, 3, 6)]
    assert near_vectors(df.limit(0)).collect() == []


def test_traversal_is_in_order_of_distance():
    rng = np.random.default_rng(2)
    index = MultiIndex(rng.normal(size=(7, 3)), rng.normal(size=(7, 3)))
    vectors = rng.normal(size=(20, 6))
    a, b = index._sides(vectors)
    want = (a[:, :, None] + b[:, None, :]).reshape(20, -1).argsort(1)[:, :12]
    assert (index.cells(vectors, 12) == want).all()
