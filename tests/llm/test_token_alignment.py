"""Aligned tokens against sets of byte offsets, with tokens decoded one by one."""

import hashlib
import os
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gaugeflow.llm import jobs, token_alignment


@given(st.sets(st.integers(1, 400)), st.sets(st.integers(1, 400)), st.integers(401, 410))
def test_common_ends_equal_an_intersection(a, b, end):
    a, b = sorted(a | {end}), sorted(b | {end})
    in_a, in_b = token_alignment.common_ends(np.array(a), np.array(b))
    both = sorted(set(a) & set(b))
    assert [a[i] for i in in_a] == both and [b[i] for i in in_b] == both


def plain_alignment(folder: str, text: str | None):
    """Both id lists and the groups, or nothing where the tokens do not spell the text."""
    if not text:
        return [], [], []
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    letters = token_alignment.byte_letters()
    a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], []
    groups, left, right = [], [], []
    i = j = covered_a = covered_b = 0
    while i < len(a) or j < len(b):
        if covered_a <= covered_b:
            left, covered_a, i = [*left, a[i]], covered_a + len(a_bytes[i]), i + 1
        else:
            right, covered_b, j = [*right, b[j]], covered_b + len(b_bytes[j]), j + 1
        if covered_a == covered_b:
            groups.append((left, right))
            left, right = [], []
    return a, b, groups


TEXTS = [
    "The river rose by 3 metres; nobody was hurt.",
    "Größere Städte, żółty, 河の水位 😀 <|endoftext|> <s> </s>",
    None,
    "",
    " ",
    "a▁b",
    "  two  spaces\n\n\tand lines \r\n",
    "é   \x00",
    "The river rose by 3 metres; nobody was hurt.",
    "word " * 20_000,
]


def test_documents_equal_plain_alignment(spark, tokenizers, scratch_dir):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    want = [plain_alignment(tokenizers, text) for text in TEXTS]
    links = [[(left[-1], right[-1]) for left, right in groups] for _, _, groups in want]
    counts = Counter(link for some in links for link in some)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    got = {r.doc_id: r for r in jobs.aligned_tokens(spark, scratch_dir).collect()}
    assert len(got) == len(TEXTS)
    for i, (a, b, groups) in enumerate(want):
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        row = got[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(groups))
        assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if groups else "")
        assert row.n_best == sum(counts[link] == best[link[1]] for link in links[i])
        assert row.count_sum == sum(counts[link] for link in links[i])
    assert got[0].n_groups > 5 and got[9].n_groups > 10_000


def _tokenizers(folder):
    return (
        token_alignment.load_byte_level(os.path.join(folder, "byte_bpe_50k.json")),
        token_alignment.load_pieces(os.path.join(folder, "piece_bpe_32k.model")),
    )


def test_summaries_from_parts_equal_those_of_whole_texts(tokenizers):
    loaded = _tokenizers(tokenizers)
    parts = token_alignment.AlignedParts(*loaded)
    bits = ["a", "It's", "żółty", "É", "河", "7", ".", "'", "};", "_", "▁", " ", "  ", "\n", "\r", "\t", "\x1c", "\x85", "\u180e", "\u3000", "\u0301", "\x00", "<s>"]

    @given(st.lists(st.lists(st.sampled_from(bits), max_size=12).map("".join), max_size=4))
    def check(texts):
        for got, text in zip(parts.summaries(texts), texts, strict=True):
            want = token_alignment.summary_of(token_alignment.align_text(text, *loaded))
            assert got[:3] == want[:3] and got.links.tolist() == want.links.tolist()

    check()


def test_a_part_that_stands_often_is_aligned_once(tokenizers, monkeypatch):
    read = []
    align = token_alignment.align_text
    monkeypatch.setattr(token_alignment, "align_text", lambda text, *loaded: read.append(text) or align(text, *loaded))
    parts = token_alignment.AlignedParts(*_tokenizers(tokenizers))
    texts = ["The river rose.\nThe river fell. " * 1000] * 3
    first, *others = [*parts.summaries(texts), *parts.summaries(texts)]
    assert first.n_a > 8000 and {other.groups for other in others} == {first.groups}
    assert sum(map(len, read)) < 100


def test_all_fields_and_other_columns(spark, tokenizers):
    align = token_alignment.align_tokens(*(os.path.join(tokenizers, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    text = "The river rose."
    row = spark.createDataFrame([(text,)], "text string").select(align("text").alias("t")).first().t
    a, b, groups = plain_alignment(tokenizers, text)
    assert (row.a_ids, row.b_ids, len(row.a_ends)) == (a, b, len(groups))
    assert [row.a_ids[i:j] for i, j in zip([0, *row.a_ends], row.a_ends)] == [g[0] for g in groups]
    rows = spark.createDataFrame([(5, 6, [(1, 2, 3)]), (7, 8, None)], "place int, WEIGHTS int, links array<struct<a:int,b:int,n:int>>")
    weighed = token_alignment.weigh_links(rows)
    assert weighed.columns == ["place", "WEIGHTS", "weights_"]
    assert sorted((r[0], tuple(r[2])) for r in weighed.collect()) == [(5, (3, 3, 9)), (7, (0, 0, 0))]
    assert token_alignment.weigh_links(rows.limit(0)).count() == 0
