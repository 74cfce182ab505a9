"""The hash tree and its proofs against a tree built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from connlens.llm.merkle_manifest import dataset_proofs, leaf_digest, proof_digest, root_of

SCHEMA = "doc_id long, lang string, text string, tree string, position int, root string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(nodes):
    """The root, and for every node the siblings above it."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
    root, above = tree([digest("".join(r)) for r in runs])
    return root, [[*runs[i // 2][: i % 2], *runs[i // 2][i % 2 + 1 :], *above[i // 2]] for i in range(len(nodes))]


def proofs(rows):
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: tree([leaf(r) for r in sorted((r for r in rows if r[1] == x), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]) for x in langs}
    root, above = tree([trees[x][0] for x in langs])
    return root, sorted(digest("".join(p + above[i])) for i, x in enumerate(langs) for p in trees[x][1])


@pytest.mark.parametrize("stride", [1, 2, 3, 10])
def test_proofs_match_a_plain_tree(spark, stride):
    sizes = {"en": 37, "é": 8, "zz": 1, None: 5, "": 2}
    rows = [(i * 3 % 101, lang, f"text {i} ü", "x", 1, "y") for lang, n in sizes.items() for i in range(n)]
    rows += [(4, "en", None, None, None, None), (None, "en", "", "x", 1, "y"), (None, None, None, None, None, None), rows[5], rows[5]]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", leaf_digest(["doc_id", "lang", "text"]))
    found = dataset_proofs(df, stride=stride).withColumns({"folded": root_of("leaf", "proof"), "hashed": proof_digest("proof")}).collect()
    root, expected = proofs(rows)
    assert {r.root for r in found} == {r.folded for r in found} == {root}
    assert sorted(r.hashed for r in found) == expected
    assert sorted(r.leaf for r in found) == sorted(map(leaf, rows))
    assert {"tree", "position"} < set(found[0].asDict())


def test_changed_rows_do_not_verify(spark):
    df = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"))
    df = df.withColumns({"leaf": leaf_digest(["doc_id"]), "now": leaf_digest([F.when(F.col("doc_id") == 7, 8).otherwise(F.col("doc_id"))])})
    wrong = dataset_proofs(df, stride=2).where(root_of("now", "proof") != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [7]


def test_one_row_and_none(spark):
    df = spark.createDataFrame([(1, "en", "x", "", 0, "")], SCHEMA).withColumn("leaf", leaf_digest(["text"]))
    row = dataset_proofs(df).first()
    assert row.leaf == row.subroot == row.root == digest("1:x") and row.proof == []
    assert dataset_proofs(df.limit(0)).count() == 0
