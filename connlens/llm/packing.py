"""Packing token sequences into fixed-length rows by bounded-space best fit.

Documents are encoded, ended by an end-of-document id and cut into pieces of at
most the row length.  Pieces then arrive one by one at a packer with a fixed
number of open rows.  Each piece goes to the open row in which it leaves the
least space.  If it fits in none, a new row is opened; when all are open, the
fullest one is closed first.  Free space is an integer up to the row length, so
a bitset with one bit per amount of free space finds the best row in one step.

Only lengths take part in the packing; the token ids join their places afterwards, in
parallel.  Pieces are dealt by hash over tasks, each with about a hundred thousand rows
to fill, and every task works with bounded memory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StructField, StructType, VariantType

from connlens.llm.encoding import bounded, default_tokenizer, word_encoder
from connlens.session import fresh_work_dir
from connlens.sources.tables import read_table

CAPACITY = 4096
OPEN_ROWS = 2048
END_ID = 1
# Tokens that one packing task places.
TOKENS_PER_TASK = 400_000_000
# Text encoded at once; its ids leave the Python worker in one batch.
BATCH_BYTES = 4_000_000

# Types that Spark neither hashes nor sorts.
_UNHASHED = (MapType, VariantType)


class OpenRows:
    """A fixed number of partly filled rows, found by their free space."""

    def __init__(self, capacity: int, max_open: int):
        self.capacity, self.max_open, self.open, self.next_row = capacity, max_open, 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.bits = 0

    def _take(self, free: int) -> int:
        row = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits &= ~(1 << free)
        self.open -= 1
        return row

    def place(self, length: int) -> tuple[int, int]:
        """The row and offset for a piece of 1 to ``capacity`` tokens."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            row = self._take(free)
        else:
            if self.open == self.max_open:
                self._take((self.bits & -self.bits).bit_length() - 1)
            row, free = self.next_row, self.capacity
            self.next_row += 1
        left = free - length
        if left:
            self.by_free[left].append(row)
            self.bits |= 1 << left
            self.open += 1
        return row, self.capacity - free


def pack_pieces(
    pieces: DataFrame,
    length: str = "length",
    capacity: int = CAPACITY,
    max_open: int = OPEN_ROWS,
    tokens_per_task: int = TOKENS_PER_TASK,
    key: str | None = None,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    The pieces of a sequence fill it from offset 0 without gaps.  Pieces are taken in the order of a
    hash of their columns, so a retried task packs them the same way.  Input columns of these two names
    are replaced.  ``key`` names a column that only tells equal pieces apart and has no other say in the
    order.  An empty table gives no rows.  ``pieces`` is read twice; pass a saved table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    total = pieces.agg(F.sum(length)).first()[0] or 0
    tasks = int(total // tokens_per_task) + 1
    columns = [F.col(c) for c in pieces.columns if c != key and not isinstance(pieces.schema[c].dataType, _UNHASHED)]
    dealt = (
        pieces.withColumn("_deal", F.xxhash64(*columns))
        .repartition(tasks, "_deal")
        .withColumn("_task", F.spark_partition_id())
        .sortWithinPartitions("_deal", *columns, *([key] if key else []))
    )

    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = OpenRows(capacity, max_open)
        for batch in batches:
            placed = np.array([rows.place(n) for n in batch.column(length).to_pylist()], dtype=np.int64).reshape(-1, 2)
            task = batch.column("_task").to_numpy().astype(np.int64)
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array((task << 40) + placed[:, 0]), pa.array(placed[:, 1])],
                [*names, "sequence_id", "offset"],
            )

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return dealt.mapInArrow(place, schema)


def token_pieces(
    docs: DataFrame,
    tokenizer: str | None = None,
    text: str = "text",
    doc_id: str = "doc_id",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Cut encoded documents into pieces: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``.

    Every document ends in ``end_id``, so an empty or NULL text is one piece of one token.  Rows that
    share an id are encoded apart.  ``tokenizer`` is a path that every executor can read.
    """
    path = tokenizer or default_tokenizer()
    id_type = docs.schema[doc_id].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for whole in batches:
            for batch in bounded(whole, max_bytes=BATCH_BYTES):
                ids, counts = encoder.encode(batch.column(1))
                which, piece, start, length, crc, runs = [], [], [], [], [], []
                at = 0
                for k, n in enumerate(counts.tolist()):
                    own = np.append(ids[at : at + n], np.uint32(end_id)).astype("<u4")
                    at += n
                    for p, a in enumerate(range(0, n + 1, capacity)):
                        run = own[a : a + capacity]
                        which.append(k), piece.append(p), start.append(a), length.append(len(run))
                        crc.append(zlib.crc32(run))
                        if with_ids:
                            runs.append(run.view(np.int32))
                out = [
                    batch.column(0).take(pa.array(which, pa.int64())), pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                ]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    out.append(pa.array(runs, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(out, names)

    schema = f"doc_id {id_type.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        cut, schema + (", ids array<int>" if with_ids else "")
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Encode and pack whole documents; one row per piece with its token ids and its place in a sequence.

    The ``ids`` of a sequence's pieces, in the order of ``offset``, are the sequence.
    """
    pieces = token_pieces(docs, tokenizer, text, doc_id, with_ids=True).withColumn("_piece", F.monotonically_increasing_id())
    # Parquet keeps ids in about half the space of a checkpoint.
    path = fresh_work_dir(docs.sparkSession, "packing")
    pieces.write.parquet(path)
    pieces = docs.sparkSession.read.schema(pieces.schema).parquet(path)
    places = pack_pieces(pieces.drop("ids"), key="_piece").select("_piece", "sequence_id", "offset")
    return pieces.join(places, "_piece").drop("_piece")


def _checksums(ids: pa.Array) -> pa.Array:
    """The CRC-32 of every list of ids as little-endian 32-bit numbers."""
    values, ends = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` packed into sequences of at most 4096 tokens, with a checksum in place of the ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"))

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        return _checksums(ids)

    return packed.withColumn("ids_crc32", checksum("ids")).drop("ids")
