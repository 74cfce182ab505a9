"""Encoding, packing and the token store give back exactly the tokenizer's ids."""

import os
import random
import unicodedata
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from connlens.llm.encoding import WordEncoder
from connlens.llm.packing import OpenRows, pack_documents, packed_documents, token_pieces
from connlens.llm.token_store import pack_block, read_tokens, unpack_block, write_tokens

TEXTS = [
    None, "", " \n", "Hello, WORLD!  it's 42%...", "naïve Ångström café́ İstanbul ΣΑΣ", "a<|endoftext|>b <|ENDOFTEXT|>", "don't!? x's.",
    "é.́ nb sp 日本語。ok", "word " * 9000,
]


@pytest.fixture(scope="module")
def docs(make_docs):
    return make_docs([(i, t, "s") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "s"), (None, "no id", "s")])


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text, end: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], dtype="<u4")


def test_every_letter_before_punctuation(tokenizer_path):
    letters = [chr(c) for c in range(0x30000) if unicodedata.category(chr(c))[0] == "L"]
    texts = [f"{c}. yen{c}! {c}a," for c in letters]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    found, counts = WordEncoder(tokenizer_path).encode(pa.array(texts))
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    wrong = [c for c, ids, want in zip(letters, np.split(found, np.cumsum(counts)[:-1]), expected) if ids.tolist() != want]
    assert not wrong


def test_new_words_are_encoded_in_small_groups(tokenizer_path):
    encoder, sizes = WordEncoder(tokenizer_path), []
    tokenizer = encoder._tokenizer

    class Counted:
        def encode_batch_fast(self, words, **options):
            sizes.append(len(words))
            return tokenizer.encode_batch_fast(words, **options)

    encoder._tokenizer = Counted()
    # Words made up for the test.
    words = [f"w{i:x}q" for i in range(9000)]
    ids, counts = encoder.encode(pa.array([" ".join(words)]))
    assert ids.tolist() == tokenizer.encode(" ".join(words), add_special_tokens=False).ids and counts.tolist() == [len(ids)]
    assert sum(sizes) == 9000 and max(sizes) <= 2000


def test_packing(docs, tokenizer_path, ids_of):
    rows = pack_documents(docs, tokenizer_path).collect()
    found = sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows)
    expected = []
    for d in docs.collect():
        ids = ids_of(d.text, 1)
        expected += [(str(d.doc_id), k, a, len(ids[a : a + 4096]), zlib.crc32(ids[a : a + 4096])) for k, a in enumerate(range(0, len(ids), 4096))]
    assert found == sorted(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(sequences) == -(-sum(r.length for r in rows) // 4096)


def test_sequences_hold_their_tokens(spark, docs, tokenizer_path, ids_of, tmp_path, monkeypatch):
    rows = pack_documents(docs, tokenizer_path).collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        assert len(r.ids) == r.length
        found[r.doc_id] += r.ids
    expected = {d.doc_id: ids_of(d.text, 1).tolist() for d in docs.collect()}
    expected[3] *= 2
    assert found == expected
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(tokenizer_path))
    place = lambda r: (str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32, r.sequence_id, r.offset)
    assert sorted(map(place, packed_documents(spark, str(tmp_path)).collect())) == sorted(map(place, rows))


def test_pieces_can_carry_ids(docs, tokenizer_path, ids_of):
    row = token_pieces(docs.where("doc_id = 5"), tokenizer_path, with_ids=True).first()
    assert row.ids == ids_of(TEXTS[5], 1).tolist()


def test_best_fit_against_search():
    draw, rows, free = random.Random(4), OpenRows(100, 8), {}
    for _ in range(3000):
        n = draw.randint(1, 100)
        fitting = [f for f in free.values() if f >= n]
        if not fitting and len(free) == 8:
            del free[min(free, key=free.get)]
        row, offset = rows.place(n)
        assert 100 - offset == (min(fitting) if fitting else 100)
        free.pop(row, None)
        if 100 - offset - n:
            free[row] = 100 - offset - n
        # Of equally full rows either may be closed.
        if sorted(free.values()) == sorted(f for f, r in enumerate(rows.by_free) for _ in r):
            free = {r: f for f, rs in enumerate(rows.by_free) for r in rs}


@pytest.mark.parametrize("planes", ["bit", "byte"])
def test_store_round_trip(spark, docs, tokenizer_path, ids_of, tmp_path, planes):
    path = str(tmp_path / "store")
    write_tokens(docs, path, tokenizer_path, planes=planes)
    start = 0
    for found, doc in zip(read_tokens(spark, path, planes).orderBy("start").collect(), docs.orderBy("doc_id", "text").collect(), strict=True):
        ids = ids_of(doc.text, 2)
        assert (found.doc_id, found.start, found.n_tokens, bytes(found.ids)) == (doc.doc_id, start, len(ids), ids.tobytes())
        start += len(ids)


def test_blocks():
    for ids in ([], [0, 0, 0], [1], [2**32 - 1, 5, 70000], list(range(1000))):
        for planes in ("bit", "byte"):
            assert unpack_block(pack_block(np.array(ids, dtype=np.uint32), planes), len(ids), planes).tolist() == ids


def test_empty_tables(spark, make_docs, tokenizer_path, tmp_path):
    assert pack_documents(make_docs([]), tokenizer_path).count() == 0
    write_tokens(make_docs([]), str(tmp_path / "none"), tokenizer_path)
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0
