"""Approximate nearest neighbours by an adaptive scan over rotated dimensions.

Vectors are dealt to lists by their nearest centre, and a query visits the lists whose
centres are nearest to it.  All vectors are turned by one random rotation, which spreads
every difference evenly over the dimensions, and stored in blocks of columns.  After each
block of columns a distance over these few dimensions already says, by a hypothesis test,
whether the whole distance can still be among the nearest; most candidates are given up
early.  Those that remain are measured exactly, on the original vectors.

How many lists a query visits is measured when the index is built: as many as hold the
wanted share of the true neighbours within the sample on which the centres are fitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connlens.llm.text import unit_hash
from connlens.llm.vectors import as_matrix, in_blocks, is_finite, usual_size
from connlens.session import reliable_checkpoint
from connlens.sources.tables import read_table

# About this many vectors, drawn by a hash of their ids, fit the centres and the number of visited lists.
SAMPLE_ROWS = 20_000
MAX_LISTS = 1024
# Sample vectors that look for their neighbours among the sample, and the share of neighbours to reach.
TRIALS = 300
TARGET_RECALL = 0.99
# Rotated dimensions read between two tests, and how far a partial distance may exceed its expectation.
COLUMNS = 16
TOLERANCE = 2.1
QUERY_BLOCK = 256
NEIGHBOURS = 10
SEED = 20240301


@dataclass
class VectorIndex:
    """``blocks`` has one row per block of vectors of a list; the rest is small and goes to the tasks."""

    blocks: DataFrame
    centres: np.ndarray
    rotation: np.ndarray
    visited: int


def _nearest_centres(matrix: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest centres of every row, nearest first."""
    away = (centres**2).sum(axis=1) - 2 * matrix @ centres.T
    return np.argsort(away, axis=1, kind="stable")[:, :n]


def _lists_to_visit(sample: np.ndarray, centres: np.ndarray, k: int, target: float) -> int:
    """How many lists hold the share ``target`` of the ``k`` nearest sample vectors of the first sample vectors."""
    queries = sample[:TRIALS]
    away = (sample**2).sum(axis=1) - 2 * queries @ sample.T
    away[np.arange(len(queries)), np.arange(len(queries))] = np.inf
    near = np.argsort(away, axis=1)[:, : min(k, len(sample) - 1)]
    if not near.size:
        return len(centres)
    place = np.argsort(_nearest_centres(queries, centres, len(centres)), axis=1)
    home = _nearest_centres(sample, centres, 1)[:, 0]
    ranks = np.sort(np.take_along_axis(place, home[near], axis=1).ravel())
    return int(ranks[int(np.ceil(target * len(ranks))) - 1]) + 1


def usable_vectors(vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """``vec_id, vector`` (array of double) of the rows that can be compared.

    NULL vectors, vectors of zeros, vectors with NULL or non-finite components and vectors of another
    than the most frequent length take no part, nor do rows without an id.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(is_finite("vector") & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())
    return rows.where(F.size("vector") == usual_size(rows, "vector"))


def _with_lists(rows: DataFrame, centres: np.ndarray, n: int) -> DataFrame:
    """Every row once for each of its ``n`` nearest lists, as ``key``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = _nearest_centres(as_matrix(batch.column(1)), centres, n)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(lists), pa.list_(pa.int64()))], ["vec_id", "vector", "lists"])

    found = rows.select("vec_id", "vector").mapInArrow(assign, "vec_id long, vector array<double>, lists array<long>")
    return found.select(F.explode("lists").alias("key"), "vec_id", "vector")


def _list_blocks(rows: DataFrame, rotation: np.ndarray, most: int) -> DataFrame:
    """Blocks of one list each.  The range partitions also divide a list that holds much of the table."""

    def pack(ids: np.ndarray, matrix: np.ndarray) -> dict:
        turned = (matrix @ rotation).astype(np.float32)
        columns = [turned[:, a : a + COLUMNS].T.tobytes() for a in range(0, turned.shape[1], COLUMNS)]
        return {"ids": ids, "vectors": matrix.tobytes(), "columns": columns}

    dealt = rows.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id")
    return in_blocks(dealt, pack, "key long, ids array<long>, vectors binary, columns array<binary>", most)


def build_index(rows: DataFrame, k: int = NEIGHBOURS, target_recall: float = TARGET_RECALL, seed: int = SEED) -> VectorIndex | None:
    """Index all ``rows`` (as ``usable_vectors`` returns them); None if there are none.

    Only the centres and the number of visited lists come from a sample of about ``SAMPLE_ROWS`` rows.
    There are about half as many lists as the square root of the number of rows, ``MAX_LISTS`` at most.
    """
    n_rows = rows.count()
    if not n_rows:
        return None
    drawn = rows.where(unit_hash(F.lit(seed), "vec_id") < SAMPLE_ROWS / n_rows)
    sample = reliable_checkpoint((rows if n_rows <= SAMPLE_ROWS else drawn).select(array_to_vector("vector").alias("features")))
    n_lists = max(2, min(MAX_LISTS, round(n_rows**0.5 / 2)))
    matrix = np.array([r.features.toArray() for r in sample.collect()])
    centres = np.unique(matrix, axis=0)
    if len(centres) > n_lists:
        centres = np.array(KMeans(k=n_lists, seed=seed, maxIter=10).fit(sample).clusterCenters())
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((matrix.shape[1],) * 2))
    blocks = _list_blocks(_with_lists(rows, centres, 1), rotation, 4096)
    return VectorIndex(blocks, centres, rotation, _lists_to_visit(matrix, centres, k, target_recall))


def scan_block(
    query: np.ndarray, turned: np.ndarray, vectors: np.ndarray, columns: list[np.ndarray], k: int, tolerance: float = TOLERANCE
) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a block that can be among the ``k`` nearest to ``query``, and their exact distances.

    The first rows are measured in full and set the radius.  The others are read by blocks of rotated
    columns: over d of D dimensions, a squared distance within the radius r is expected to be below
    r^2 d / D, times (1 + tolerance / sqrt(d))^2 for chance.
    """
    dims = vectors.shape[1]
    measure = lambda rows: np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
    first = np.arange(min(len(vectors), max(4 * k, 64)))
    near = measure(first)
    if len(first) == len(vectors):
        return first, near
    limit = np.partition(near, k - 1)[k - 1] ** 2
    alive, partial, read = np.arange(len(first), len(vectors)), 0.0, 0
    for column in columns:
        part = turned[read : read + len(column), None]
        partial = partial + ((column[:, alive] - part) ** 2).sum(axis=0)
        read += len(column)
        slack = (1 + tolerance / read**0.5) ** 2 * read / dims if read < dims else 1.0
        stay = partial <= limit * slack + 1e-5 * (limit + 1e-5)
        alive, partial = alive[stay], partial[stay]
    return np.concatenate([first, alive]), np.concatenate([near, measure(alive)])


def nearest_vectors(queries: DataFrame, index: VectorIndex, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest indexed vectors found for every query: ``query_id, rank, vec_id, score``.

    ``queries`` has the columns and the vector length of ``usable_vectors``.  ``score`` is the Euclidean
    distance; ties go to the smaller id.  An indexed row with the query's own id is left out.
    """
    asked = _list_blocks(_with_lists(queries, index.centres, index.visited), index.rotation, QUERY_BLOCK)
    pairs = index.blocks.join(
        asked.select("key", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("columns").alias("turned")), "key"
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                _, ids, vectors, columns, query_ids, queries, turned = (c[row] for c in batch.columns)
                ids, query_ids = ids.values.to_numpy(), query_ids.values.to_numpy()
                vectors = np.frombuffer(vectors.as_buffer()).reshape(len(ids), -1)
                queries = np.frombuffer(queries.as_buffer()).reshape(len(query_ids), -1)
                columns = [np.frombuffer(c.as_buffer(), np.float32).reshape(-1, len(ids)) for c in columns]
                turned = np.vstack([np.frombuffer(c.as_buffer(), np.float32).reshape(-1, len(query_ids)) for c in turned])
                found = []
                for q, own in enumerate(query_ids):
                    # One more than wanted, since the query itself may be among them.
                    rows, away = scan_block(queries[q], turned[:, q], vectors, columns, k + 1)
                    other = ids[rows] != own
                    rows, away = rows[other], away[other]
                    best = np.lexsort((ids[rows], away))[:k]
                    found.append((np.full(len(best), own), ids[rows[best]], away[best]))
                parts = [np.concatenate(x) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array(p) for p in parts], ["query_id", "vec_id", "score"])

    found = pairs.select("key", "ids", "vectors", "columns", "query_ids", "queries", "turned").mapInArrow(
        scan, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest ``embeddings`` of every row whose id is divisible by 100, among all other rows."""
    rows = usable_vectors(read_table(spark, data_dir, "embeddings"))
    index = build_index(rows)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return nearest_vectors(rows.where(F.col("vec_id") % 100 == 0), index)
