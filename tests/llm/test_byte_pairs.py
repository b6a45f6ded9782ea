import hashlib
import os
import random

import pytest
import tiktoken

from gaugeflow.llm import jobs
from gaugeflow.llm.byte_pairs import (
    SPLIT_PATTERN, BytePairs, decode_ids, encode_text, parse_ranks,
)


@pytest.fixture(scope="module")
def ranks(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")) as file:
        return parse_ranks(file.readlines())


def test_tree_equals_direct_encoding_for_any_leaf(ranks):
    direct = tiktoken.Encoding(
        "d", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(3)
    parts = ["a", "the", "I'll", "'s", " ", "  ", "\n", "\t", "\x1c", " ", "12", "?!", "é", "漢字",
             "🙂", "é", "<|endoftext|>", "zz" * 40]
    for leaf in (1, 2, 7, 50):
        bpe = BytePairs(ranks, leaf)
        for _ in range(250):
            text = "".join(rng.choice(parts) for _ in range(rng.randrange(60)))
            ids = bpe.encode(text)
            assert ids == direct.encode_ordinary(text)
            assert bpe.decode(ids) == text.encode()


def test_null_empty_and_long_texts(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    rows = [(1, None), (1, ""), (None, "x " * 90_000), (2, "y" * 50_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = df.select("text", encode_text(path)("text").alias("ids")).select(
        "text", "ids", decode_ids(path)("ids").alias("back")
    ).collect()
    assert [bytes(r.back).decode() for r in got] == [r.text or "" for r in got]
    assert df.limit(0).select(encode_text(path)("text")).collect() == []


def test_job_returns_every_document(spark, odd):
    got = jobs.byte_pair_digests(spark, odd)
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    want = sorted(hashlib.sha256((r.text or "").encode()).hexdigest() for r in docs.collect())
    assert sorted(r.decoded_sha256 for r in got.collect()) == want


def test_white_space_of_any_length(ranks):
    bpe, direct = BytePairs(ranks), tiktoken.Encoding(
        "d", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for space in (" ", "\n", "\t  "):
        for text in (f"a{space * 30_000}word", space * 20_000, f"\x1c{space * 9_999}.{space * 10_001}12 "):
            assert bpe.encode(text) == direct.encode_ordinary(text)
    long = f"a{' ' * 1_500_000}b"
    assert bpe.decode(bpe.encode(long)) == long.encode()
