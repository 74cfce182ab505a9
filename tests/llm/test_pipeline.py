"""The stages together, from a documents table to packed sequences."""

import os
import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(n))


@pytest.fixture
def run(spark, tmp_path, tokenizer_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(tokenizer_path))

    def pack(rows):
        folder = tmp_path / str(len(rows))
        spark.createDataFrame([(i, t, None, s, len(t or "")) for i, t, s in rows], SCHEMA).write.parquet(str(folder / "documents.parquet"))
        return corpus_pipeline.run(spark, str(folder)).collect()

    return pack


def test_pipeline(run):
    good = [(i, prose(i, 80), "ab"[i % 2]) for i in range(12)]
    copy = good[3][1].replace(good[3][1].split()[40], "other")
    rows = [*good, good[5], (20, copy, "a"), (21, good[7][1], None), (30, None, "a"), (31, "", None), (32, "too short", "b"), (None, prose(99, 80), "a")]
    packed = run(rows)
    # One of each group of copies stays; every source is repeated or thinned out towards its target.
    assert {r.doc_id for r in packed} <= {None, *range(12)}
    assert len({r.doc_id for r in packed}) >= 8
    assert all(r.length == len(r.ids) <= 4096 and r.ids[-1] == 1 for r in packed)


def test_no_documents(run):
    assert run([]) == []
