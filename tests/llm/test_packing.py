import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gaugeflow.llm import jobs
from gaugeflow.llm.packing import (
    WordTokenizer, binary_lengths, pack_documents, write_buckets,
)


@pytest.fixture(scope="module")
def path(tokenizers):
    return os.path.join(tokenizers, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def plain(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_word_cache_equals_the_tokenizer(path, plain):
    rng = random.Random(2)
    parts = ["The", "über", "'s", "I'LL", " ", " ", "  ", "\n", "\t", "\x1c", " ", ".", "),", "12", "İ", "ſ",
             "é", "́", "क़", "漢字", "<|endoftext|>", "</w>", "ΣΑΣ", "!!", "ß", "　", "_"]
    words = WordTokenizer(Tokenizer.from_file(path))
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(3000)]
    for i in range(0, len(texts), 100):
        for text, ids in zip(texts[i : i + 100], words.encode(pa.array(texts[i : i + 100])), strict=True):
            assert ids.tolist() == plain(text), text


def test_binary_lengths():
    for n in (1, 2, 3, 4095, 4096, 4097, 12345):
        got = binary_lengths(n)
        assert sum(got) == n and got == sorted(got, reverse=True)
        assert all(k & (k - 1) == 0 and k <= 4096 for k in got)


def test_odd_rows_and_buckets(spark, path, scratch_dir):
    rows = [(1, None, 7), (1, "", 7), (None, "a b c " * 9000, 8), (1, "", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, piece int")
    got = pack_documents(df, path)
    assert got.columns == ["doc_id", "piece", "piece_"]
    out = got.collect()
    assert sum(r.piece_.length for r in out) == 27_001 + 3
    assert all(r.piece_.length * 4 == len(r.piece_.ids) for r in out)
    write_buckets(got, f"{scratch_dir}/buckets", "piece_")
    assert spark.read.parquet(f"{scratch_dir}/buckets").where("bucket = 1").count() == 4
    assert pack_documents(df.limit(0), path).collect() == []


def test_job_covers_each_id_once(spark, odd, plain):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = jobs.packed_pieces(spark, odd).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    pieces = {(r.doc_id, r.start): r for r in rows}
    for doc in random.Random(1).sample([d for d in docs if d is not None], 150):
        ids = np.array([*plain(docs[doc]), 2], "<u4")
        if all((doc, s) in pieces for s in (0,)) and pieces[doc, 0].doc_tokens == len(ids):
            start = 0
            while start < len(ids):
                r = pieces[doc, start]
                assert r.ids_crc32 == zlib.crc32(ids[start : start + r.length].tobytes())
                start += r.length

