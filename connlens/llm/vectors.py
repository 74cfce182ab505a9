"""Vectors as numpy blocks, shared by the operators that compare embeddings.

A block is one row that holds up to ``BLOCK_ROWS`` vectors: their ids and one or more
matrices as bytes.  Two tables of blocks are joined instead of two tables of vectors, so
a set of queries meets all rows with few joined rows and numpy does the arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def is_finite(vector: str | Column) -> Column:
    """Whether a vector has components and all of them are numbers; false for NULL."""
    column = F.col(vector) if isinstance(vector, str) else vector
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce((F.size(column) > 0) & F.forall(column, number), F.lit(False))


def usual_size(vectors: DataFrame, vector: str) -> int:
    """The most frequent number of components, the larger one on a tie; 0 for an empty table."""
    sizes = vectors.groupBy(F.size(vector).alias("size")).count()
    first = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return first["size"] if first else 0


def as_matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix with one row each."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def runs(key: np.ndarray, most: int) -> Iterator[slice]:
    """Slices of at most ``most`` neighbours with equal keys."""
    ends = [*(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
    start = 0
    for end in ends:
        for at in range(start, end, most):
            yield slice(at, min(at + most, end))
        start = end


def in_blocks(
    rows: DataFrame, pack: Callable[[np.ndarray, np.ndarray], dict], schema: str, most: int = BLOCK_ROWS
) -> DataFrame:
    """One row per block of ``rows``, whose columns are ``key, vec_id, vector``.

    A block holds neighbouring rows with the same key.  ``pack(ids, matrix)`` returns the block's
    columns after ``key``, as ``schema`` names them.
    """
    names = [c.split()[0] for c in schema.split(", ")]
    types = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<binary>": pa.list_(pa.binary())}
    fields = [types[c.split()[1]] for c in schema.split(", ")]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                matrix = as_matrix(batch.column(2))
                for part in runs(keys, most):
                    block = {"key": int(keys[part.start])} | pack(ids[part], matrix[part])
                    yield pa.RecordBatch.from_arrays([pa.array([block[n]], t) for n, t in zip(names, fields)], names)

    return rows.select("key", "vec_id", "vector").mapInArrow(blocks, schema)
