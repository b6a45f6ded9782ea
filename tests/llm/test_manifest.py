"""Proofs of a Merkle tree against one built with plain Python."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from gaugeflow.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``leaves``, and the siblings of each from the leaf up."""
    paths, place = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        runs = [leaves[i : i + 8] for i in range(0, len(leaves), 8)]
        for path, at in zip(paths, place, strict=True):
            run = runs[at // 8]
            path += run[: at % 8] + run[at % 8 + 1 :]
        place = [at // 8 for at in place]
        leaves = [sha("".join(run)) for run in runs]
    return leaves[0], paths


def plain_proofs(rows):
    """``{id: (subroot, root, digest of all siblings)}`` of rows of id, group and leaf."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    trees = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    built = [plain_tree([r[2] for r in tree]) for tree in trees]
    root, above = plain_tree([b[0] for b in built])
    return {
        row[0]: (subroot, root, sha("".join(path + over)))
        for tree, (subroot, paths), over in zip(trees, built, above, strict=True)
        for row, path in zip(tree, paths, strict=True)
    }


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8}, {None: 1, "de": 65, "en": 9, "é": 600, "": 2}, {str(i): 1 for i in range(20)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    groups = [g for g, n in sizes.items() for _ in range(n)]
    rows = [(i * 7 % 10007, g, sha(str(i))) for i, g in enumerate(groups)]
    # Extra columns with the names that the operator itself uses.
    df = spark.createDataFrame(rows, "id long, kind string, leaf string").selectExpr("*", "id AS place", "'x' AS Proof", "1 AS tree")
    got = manifest.prove_rows(df, leaf="leaf", group="kind", order="id")
    assert got.columns[:-1] == df.columns
    proof = F.col(got.columns[-1])
    found = got.select(
        "id", proof["subroot"], proof["root"], manifest.path_digest(proof["path"]), manifest.fold(F.col("leaf"), proof["path"])
    ).collect()
    assert {r[0]: tuple(r[1:4]) for r in found} == plain_proofs(rows)
    assert all(r[4] == r[2] for r in found)


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    df = spark.createDataFrame([(i, "en", f"Text {i}") for i in range(30)], "id long, kind string, text string")
    rows = df.withColumn("leaf", manifest.row_digest("id", "text"))
    proved = manifest.prove_rows(rows, leaf="leaf", group="kind", order="id")
    other = manifest.row_digest("id", F.upper("text"))
    assert proved.where(manifest.fold(other, F.col("proof.path")) == F.col("proof.root")).count() == 0


def test_lengths_tell_rows_apart(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("é", "")], "a string, b string")
    got = [r[0] for r in df.select(manifest.row_digest("a", "b")).collect()]
    assert got == [sha(t) for t in ("2:ab1:c", "1:a2:bc", "-1:-", "1:--", "2:é0:")]


def test_empty_table_and_equal_rows(spark):
    df = spark.createDataFrame([], "id long, kind string, leaf string")
    assert manifest.prove_rows(df, leaf="leaf", group="kind", order="id").count() == 0
    df = spark.createDataFrame([(None, None, sha("x"))] * 3, "id long, kind string, leaf string")
    got = manifest.prove_rows(df, leaf="leaf", group="kind", order="id").select("proof.root").distinct().collect()
    assert [r[0] for r in got] == [sha(sha("x") * 3)]
