"""A compressed store of token ids, written and read in document order.

Ids of consecutive documents form chunks of about ``CHUNK_IDS`` ids; a document is
never split between chunks.  A chunk holds blocks of ``BLOCK_IDS`` ids.  Each block
is transposed into bit planes (all lowest bits, then all second bits, ...) or byte
planes, planes above its highest id are left out, and every plane is compressed by
itself with zstandard: the upper planes of frequent ids are nearly constant.

The store is a folder with two Parquet tables, so any storage that Spark can write
will do, and a lost task leaves nothing behind:

* ``chunks``: ``part, first`` (ids before the chunk in its part), ``n_ids``, the
  documents' ids and lengths, and the compressed planes of every block
* ``index``: ``part, start, n_ids``, one row per writing task, which turns a place
  in a part into a place in the whole store
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connlens.llm.encoding import bounded, default_tokenizer, word_encoder
from connlens.session import fresh_work_dir
from connlens.sources.tables import read_table

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
END_ID = 2
ZSTD_LEVEL = 3


def pack_block(ids: np.ndarray, planes: str = "bit", level: int = ZSTD_LEVEL) -> list[bytes]:
    """The compressed planes of one block, lowest first."""
    octets = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    top = int(ids.max()).bit_length() if len(ids) else 0
    octets = octets[:, : (top + 7) // 8]
    if planes == "bit":
        bits = np.unpackbits(octets, axis=1, bitorder="little")[:, :top]
        rows = np.packbits(bits.T, axis=1, bitorder="little")
    else:
        rows = np.ascontiguousarray(octets.T)
    pack = zstandard.ZstdCompressor(level=level).compress
    return [pack(r.tobytes()) for r in rows]


def unpack_block(packed: list[bytes], n_ids: int, planes: str = "bit") -> np.ndarray:
    """The ids of one block."""
    unpack = zstandard.ZstdDecompressor().decompress
    octets = np.zeros((n_ids, 4), dtype=np.uint8)
    if packed:
        rows = np.stack([np.frombuffer(unpack(p), dtype=np.uint8) for p in packed])
        if planes == "bit":
            bits = np.unpackbits(rows, axis=1, count=n_ids, bitorder="little")
            rows = np.packbits(bits, axis=0, bitorder="little")
        octets[:, : len(rows)] = rows.T
    return octets.view("<u4").ravel()


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    text: str = "text",
    doc_id: str = "doc_id",
    end_id: int = END_ID,
    planes: str = "bit",
) -> None:
    """Encode whole texts and write their ids, each document ended by ``end_id``, in ascending id order.

    A NULL or empty text has the end id alone.  A NULL document id comes first; rows that share an id
    follow one another in the order of their texts.  An empty table makes an empty store.  ``path`` must
    not exist, and ``tokenizer`` must be readable by every executor.
    """
    vocabulary = tokenizer or default_tokenizer()
    ordered = (
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
    )
    id_type = ordered.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first, part = word_encoder(vocabulary), 0, 0
        names: list[pa.Array] = []
        runs: list[np.ndarray] = []
        waiting = 0

        def chunk() -> pa.RecordBatch:
            ids = np.concatenate(runs)
            blocks = [pack_block(ids[a : a + BLOCK_IDS], planes) for a in range(0, len(ids), BLOCK_IDS)]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([len(ids)], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(runs)], pa.int32()), pa.concat_arrays(names)),
                    pa.array([[len(r) for r in runs]], pa.list_(pa.int64())),
                    pa.array([blocks], pa.list_(pa.list_(pa.binary()))),
                ],
                ["part", "first", "n_ids", "doc_ids", "lengths", "blocks"],
            )

        for whole in batches:
            for batch in bounded(whole):
                ids, counts = encoder.encode(batch.column(1))
                part, at = batch.column(2)[0].as_py(), 0
                for k, n in enumerate(counts.tolist()):
                    runs.append(np.append(ids[at : at + n], np.uint32(end_id)))
                    names.append(batch.column(0).slice(k, 1))
                    at, waiting = at + n, waiting + n + 1
                    if waiting >= CHUNK_IDS:
                        yield chunk()
                        first, waiting, runs, names = first + waiting, 0, [], []
        if runs:
            yield chunk()

    schema = (
        f"part int, first long, n_ids long, doc_ids array<{id_type}>, lengths array<long>, blocks array<array<binary>>"
    )
    ordered.mapInArrow(encode, schema).write.option("compression", "none").parquet(f"{path}/chunks")
    parts = docs.sparkSession.read.parquet(f"{path}/chunks").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids").write.parquet(
        f"{path}/index"
    )


def read_tokens(spark: SparkSession, path: str, planes: str = "bit") -> DataFrame:
    """Every document of a store: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit integers.
    The index has one row per writing task, so it is small enough to send to every reader.
    """
    chunks = spark.read.parquet(f"{path}/chunks")
    index = spark.read.parquet(f"{path}/index").select("part", "start")
    placed = chunks.join(F.broadcast(index), "part").select(
        (F.col("start") + F.col("first")).alias("start"), "n_ids", "doc_ids", "lengths", "blocks"
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                start, n_ids, _, lengths, blocks = (batch.column(c)[k] for c in range(5))
                n = n_ids.as_py()
                ids = np.concatenate(
                    [unpack_block(b, min(BLOCK_IDS, n - i * BLOCK_IDS), planes) for i, b in enumerate(blocks.as_py())]
                )
                sizes = np.array(lengths.as_py(), dtype=np.int64)
                ends = np.cumsum(sizes)
                offsets = pa.array(np.concatenate([[0], ends]) * 4, pa.int64())
                runs = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(sizes), [None, offsets.buffers()[1], pa.py_buffer(ids.tobytes())]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2)[k].values, pa.array(start.as_py() + ends - sizes), pa.array(sizes), runs.cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    id_type = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.mapInArrow(decode, f"doc_id {id_type}, start long, n_tokens long, ids binary")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all ``documents`` to a store and report every document as read back from it."""
    path = fresh_work_dir(spark, "token_store")
    write_tokens(read_table(spark, data_dir, "documents"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
