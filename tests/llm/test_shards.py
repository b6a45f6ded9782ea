from collections import Counter, defaultdict

from gaugeflow.llm import jobs
from gaugeflow.llm.shards import assign_shards


def check_slots(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_groups_stay_together_under_equal_sizes(spark):
    rows = [(i, f"g{i // 4}" if i < 800 else None if i < 1000 else f"s{i}") for i in range(2003)]
    rows += [(5000 + i, "hot") for i in range(1000)]
    got = assign_shards(spark.createDataFrame(rows, "SHARD_ long, link string"), "link", shards=10).collect()
    check_slots(got, 10)
    homes = defaultdict(Counter)
    for r in got:
        if r.link and r.link[0] in "gh":
            homes[r.link][r.shard] += 1
    small = [h for link, h in homes.items() if link != "hot"]
    assert sum(len(h) == 1 for h in small) > 0.9 * len(small)
    assert Counter(r.SHARD_ for r in got) == Counter(r[0] for r in rows)


def test_only_groups_over_a_shard_are_cut(spark):
    links = ["huge"] * 1350 + ["large"] * 300 + ["half"] * 200 + [f"pair{i // 2}" for i in range(600)]
    rows = [(i, link) for i, link in enumerate(links + [None] * 1550)]
    got = assign_shards(spark.createDataFrame(rows, "id long, link string"), "link", shards=10).collect()
    check_slots(got, 10)
    homes = defaultdict(set)
    for r in got:
        homes[r.link].add(r.shard)
    assert (len(homes["huge"]), len(homes["large"]), len(homes["half"])) == (4, 1, 1)
    assert sum(len(h) == 1 for link, h in homes.items() if link and link.startswith("pair")) > 290


def test_small_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "id long, link string")
    check_slots(assign_shards(df, "link", shards=5).collect(), 5)
    assert assign_shards(df.limit(0), "link").collect() == []


def test_job_places_every_document(spark, odd):
    rows = jobs.balanced_shards(spark, odd).collect()
    check_slots(rows, 40)
    docs = spark.read.parquet(f"{odd}/documents.parquet").collect()
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter(
        (r.doc_id, len((r.text or "").encode()) + 16) for r in docs
    )
