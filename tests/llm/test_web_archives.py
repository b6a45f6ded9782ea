import glob
import hashlib
from collections import Counter, defaultdict

import zstandard

from gaugeflow.llm import jobs
from gaugeflow.llm.web_archives import DICTIONARY_FRAME, frames, read_archives, write_archives


def test_job_reads_back_every_page(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").collect()
    groups = defaultdict(list)
    for p in pages:
        groups[p.html or ""].append(p.page_id)
    want = Counter()
    for html, ids in groups.items():
        data = html.encode()
        known = [i for i in ids if i is not None]
        best = max(known) if len(ids) > 1 and known and len(data) >= 1000 else None
        for i in ids:
            again = best is not None and i != best
            want[i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", best if again else None] += 1
    assert Counter(map(tuple, jobs.archived_pages(spark, odd).collect())) == want


def test_archive_is_plain_zstandard_with_its_dictionary_first(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/archives"
    write_archives(spark.read.parquet(f"{sf001}/pages.parquet"), path)
    for file in glob.glob(f"{path}/part-*"):
        with open(file, "rb") as f:
            data = f.read()
        parts = list(frames(data))
        assert parts[0][0] == DICTIONARY_FRAME and parts[0][1]
        shared = zstandard.ZstdCompressionDict(parts[0][1])
        reader = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(data, read_across_frames=True)
        assert reader.read().count(b"WARC/1.1\r\n") == sum(magic is None for magic, _ in parts)


def test_payload_round_trip_and_odd_rows(spark, scratch_dir):
    html = "P*M\x18\0\0\0\0 é\r\n\r\nWARC/1.1 " * 200
    rows = [(1, "http://a/ü \r\nx", html), (2, None, html), (None, "u", html), (3, "u", None), (3, "u", ""), (3, "u", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(df, f"{scratch_dir}/a")
    got = read_archives(spark, f"{scratch_dir}/a").collect()
    assert Counter((r.page_id, r.record_type, r.refers_to) for r in got) == Counter(
        {(1, "revisit", 2): 1, (2, "response", None): 1, (None, "revisit", 2): 1, (3, "response", None): 3}
    )
    assert {bytes(r.payload).decode() for r in got if r.payload is not None} == {html, ""}
    write_archives(df.limit(0), f"{scratch_dir}/b")
    assert read_archives(spark, f"{scratch_dir}/b").collect() == []
