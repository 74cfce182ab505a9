"""Substring deduplication by sliding spans of sentences.

Every run of consecutive sentences with ``MIN_WORDS`` words or more is hashed, in all
documents.  Of equal runs the first one in the corpus (by document id, then by place)
stays; sentences covered by any other are removed.

A passage often begins and ends inside longer sentences, so long sentences are cut
further and short ones are joined.  A place is cut if it comes first among its
neighbours within ``NEAR`` words: ends of sentences before other places, then by a hash
of the word.  Cuts depend only on nearby words, so a repeated passage is cut alike
wherever it stands, except within ``NEAR`` words of its two ends; the part-sentences
there stay.  Only hashes travel; texts move once, to lose their repeated sentences.
"""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructType

from connlens.llm.text import whole_text
from connlens.session import reliable_checkpoint
from connlens.sources.tables import read_table

# Passages that repeat with fewer words are mostly common phrases.
MIN_WORDS = 25
NEAR = 4

# Thai, Lao, Burmese, Khmer, kana and ideographs are written without spaces; each character counts as a word.
_UNSPACED = r"฀-໿က-႟ក-៿぀-ヿ㐀-䶿一-鿿"
_WORD = re.compile(rf"[{_UNSPACED}]\s*|[^\s{_UNSPACED}]+\s*")
_SENTENCE_END = re.compile(r"""[.!?。!?]["'”’)\]]*\s*$|\n""")


def sentence_bounds(words: list[str]) -> np.ndarray:
    """Where the sentences of a text begin, and its number of words.  Words hold the white space after them."""
    if not words:
        return np.zeros(1, dtype=np.int64)
    inside = np.array([_SENTENCE_END.search(w) is None for w in words], dtype=np.int64)
    order = np.array([zlib.crc32(w.rstrip().encode()) for w in words], dtype=np.int64) + (inside << 32)
    around = np.pad(order, NEAR, constant_values=1 << 40)
    lowest = np.lib.stride_tricks.sliding_window_view(around, 2 * NEAR + 1).min(axis=1)
    cuts = np.flatnonzero(order == lowest) + 1
    return np.unique(np.concatenate([[0], cuts, [len(words)]]))


def run_ends(bounds: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """For each sentence that begins a run, the number of the first sentence after the run."""
    ends = np.searchsorted(bounds, bounds[:-1] + min_words)
    ends = np.maximum(ends, np.arange(len(ends)) + 2)
    return ends[ends < len(bounds)]


def run_hashes(text: str | None) -> list[bytes]:
    """A 96-bit hash for the run that begins at each sentence, white space aside."""
    words = _WORD.findall(text or "")
    bounds = sentence_bounds(words)
    plain = [w.rstrip() for w in words]
    return [
        hashlib.blake2b(" ".join(plain[bounds[i] : bounds[end]]).encode(), digest_size=12).digest()
        for i, end in enumerate(run_ends(bounds))
    ]


def without_runs(text: str | None, starts: list[int] | None) -> tuple[str | None, int, int]:
    """The text without the runs that begin at these sentences, its number of sentences and of removed ones."""
    words = _WORD.findall(text or "")
    bounds = sentence_bounds(words)
    if not starts:
        return None, len(bounds) - 1, 0
    ends = run_ends(bounds)
    removed = np.zeros(len(bounds) - 1, dtype=bool)
    for i in starts:
        removed[i : ends[i]] = True
    kept = ["".join(words[bounds[i] : bounds[i + 1]]) for i in np.flatnonzero(~removed)]
    return "".join(kept), len(removed), int(removed.sum())


@F.arrow_udf(ArrayType(BinaryType()))
def _run_hashes(texts: pa.Array) -> pa.Array:
    return pa.array([run_hashes(t.as_py()) for t in texts], pa.list_(pa.binary()))


@F.arrow_udf(StructType().add("text", StringType()).add("n_sentences", IntegerType()).add("n_removed", IntegerType()))
def _without_runs(texts: pa.Array, starts: pa.Array) -> pa.Array:
    fields = zip(*[without_runs(t.as_py(), s.as_py()) for t, s in zip(texts, starts)])
    types = {"text": pa.string(), "n_sentences": pa.int32(), "n_removed": pa.int32()}
    columns = list(fields) or [[], [], []]
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def _key(text: str, doc_id: str) -> list[Column]:
    """A document's id and text hash; rows that agree in both are one document."""
    return [F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash")]


def repeated_runs(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, text_hash, starts``: the sentences (from 0) where a run begins that isn't the first of its kind."""
    hashed = reliable_checkpoint(docs.select(*_key(text, doc_id), _run_hashes(whole_text(text)).alias("runs")))
    runs = hashed.select("doc_id", "text_hash", F.posexplode("runs").alias("place", "run")).select(
        "run", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "place").alias("at")
    )
    repeated = runs.groupBy("run").agg(F.min("at").alias("first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    later = runs.join(repeated, "run").where("at > first")
    return later.groupBy("at.doc_id", "at.text_hash").agg(F.collect_set("at.place").alias("starts"))


def remove_repeated_spans(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents without repeated spans, plus ``n_sentences`` and ``n_removed`` (replaced if present).

    Every row stays, with an empty text if all of it repeats earlier text.  Texts that lose nothing stay as
    they are, NULL and empty ones too; texts with fewer than ``MIN_WORDS`` words lose nothing.  A NULL id comes
    last in the order of documents.  Rows that agree in id and text are one document and lose the same
    sentences.  An empty table gives no rows.
    """
    columns = [c for c in docs.columns if c not in ("n_sentences", "n_removed")]
    lost = repeated_runs(docs, text, doc_id).toDF("_id", "_hash", "_starts")
    own = docs.select(F.struct(*columns).alias("_doc"), *[c.alias(n) for c, n in zip(_key(text, doc_id), ["_of", "_text"])])
    joined = own.join(lost, own["_of"].eqNullSafe(lost["_id"]) & (own["_text"] == lost["_hash"]), "left")
    old = F.col("_doc").getField(text)
    cleaned = joined.select("_doc", "_starts", _without_runs(whole_text(old), "_starts").alias("_new"))
    return cleaned.select(
        *[(F.when(F.col("_starts").isNull(), old).otherwise(F.col("_new.text")) if c == text else F.col("_doc").getField(c)).alias(c) for c in columns],
        "_new.n_sentences",
        "_new.n_removed",
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without the passages that an earlier document (or place) already has."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_spans(docs).select("doc_id", "text", "n_sentences", "n_removed")
