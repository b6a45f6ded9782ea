import re

import corpus_pipeline


def test_stages_hand_over_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = docs.count()
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, odd)
        assert kept.columns == docs.columns
    rows = kept.collect()
    assert 0 < len(rows) < before
    assert len({r.text for r in rows}) == len(rows)
    assert not any(re.search(r"[\w.]+@\w+\.\w+", r.text) for r in rows)
    sequences = corpus_pipeline.run(spark, odd).collect()
    assert {r.doc_id for r in sequences} == {r.doc_id for r in rows}
    assert all(len(r.piece.ids) == 4 * r.piece.length and r.bucket == r.piece.length for r in sequences)
    ends = [r for r in sequences if r.piece.start + r.piece.length == r.piece.doc_tokens]
    assert len(ends) == len(rows)
    assert sum(r.piece.length for r in sequences) == sum(r.piece.doc_tokens for r in ends)
