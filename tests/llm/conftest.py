import os

import pytest

SCHEMA = "doc_id long, text string, source string, lang string, _doc string, place int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, source) rows, with further columns whose names operators also use."""

    def make(rows):
        return spark.createDataFrame([(i, t, s, None, "x", 1) for i, t, s in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")
