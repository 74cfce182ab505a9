"""Hard negatives for contrastive training, found by branch and bound over dimensions.

An anchor's positives are the rows of its own label that score highest with it; its hard
negatives are the rows of other labels that score almost as high as a positive: between
two shares of that positive's score.  A score is an inner product of integer vectors.

Blocks hold their vectors by dimension, with the lowest and highest value of each.  An
anchor reads the dimensions in the order of its own largest magnitudes, so a few of them
decide most of a score.  What the unread ones can still add at least and at most bounds
every candidate's score, and a candidate leaves as soon as these bounds rule it out.  No
bound is a guess: the results are exactly those of scoring every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connlens.llm.vectors import as_matrix, in_blocks, is_finite, usual_size
from connlens.session import reliable_checkpoint

POSITIVES = 5
NEGATIVES = 3
# A negative scores between these percentages of its positive.
LOWEST, HIGHEST = 50, 95
# Vectors are scaled by this and rounded down to integers, which must stay below LARGEST.
SCALE = 256
LARGEST = 1 << 24
ANCHOR_BLOCK = 256
# Dimensions read between two prunings.
STEP = 8


def integer_vectors(rows: DataFrame, vector: str = "embedding", label: str = "label", vec_id: str = "vec_id") -> DataFrame:
    """``vec_id, label, vector`` with integer components.

    Rows with a NULL label, a NULL vector or a NULL or non-finite component take no part, nor do rows
    without an id, vectors of another than the most frequent length and scaled components of ``LARGEST``
    or more, whose scores would not fit a long.
    """
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * SCALE))
    rows = rows.where(is_finite(vector) & F.col(label).isNotNull() & F.col(vec_id).isNotNull())
    rows = rows.where(F.forall(vector, lambda x: F.abs(x) < LARGEST / SCALE))
    rows = rows.where(F.size(vector) == usual_size(rows, vector))
    return rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), scaled.alias("vector"))


class Block:
    """Candidates by dimension, as float64: whole numbers below 2^53 are exact there."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, columns: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, columns
        self.low, self.high = columns.min(axis=1), columns.max(axis=1)

    def scores(self, anchor: np.ndarray, alive: np.ndarray, ruled_out: Callable[[np.ndarray, np.ndarray], np.ndarray]):
        """The candidates among ``alive`` that ``ruled_out(least, most)`` never removes, and their scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.low, anchor * self.high]), axis=0)[:, order]
        # What all dimensions from a place on add at least and at most.
        rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
        score = np.zeros(len(alive))
        for at in range(0, len(order), STEP):
            read = order[at : at + STEP]
            score = score + anchor[read] @ self.columns[np.ix_(read, alive)]
            least, most = rest[:, min(at + STEP, len(order))]
            stay = ~ruled_out(score + least, score + most)
            alive, score = alive[stay], score[stay]
        return alive, score

    def best(self, rows: np.ndarray, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first ``n``: higher scores first, then smaller ids."""
        first = np.lexsort((self.ids[rows], -scores))[:n]
        return self.ids[rows[first]], scores[first].astype(np.int64)

    def positives(self, anchor: np.ndarray, own_id: int, own_label: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        def ruled_out(least: np.ndarray, most: np.ndarray) -> np.ndarray:
            return most < np.partition(least, -n)[-n] if len(least) > n else np.zeros(len(least), bool)

        return self.best(*self.scores(anchor, np.flatnonzero((self.labels == own_label) & (self.ids != own_id)), ruled_out), n)

    def negatives(self, anchor: np.ndarray, own_label: int, windows: list[tuple[int, int]], n: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, the first ``n`` candidates of other labels within it."""

        def ruled_out(least: np.ndarray, most: np.ndarray) -> np.ndarray:
            useless = np.ones(len(least), bool)
            for low, high in windows:
                sure = least[(least >= low) & (most <= high)]
                # With n candidates surely inside, only those that can score as high as the last of them matter.
                floor = max(low, np.partition(sure, -n)[-n]) if len(sure) >= n else low
                useless &= (most < floor) | (least > high)
            return useless

        rows, scores = self.scores(anchor, np.flatnonzero(self.labels != own_label), ruled_out)
        inside = [(scores >= low) & (scores <= high) for low, high in windows]
        return [self.best(rows[i], scores[i], n) for i in inside]


def _by_dimension(ids: np.ndarray, matrix: np.ndarray) -> dict:
    """A block whose first matrix column is the label."""
    return {"ids": ids, "labels": matrix[:, 0], "columns": np.ascontiguousarray(matrix[:, 1:].T, dtype=np.int32).tobytes()}


BLOCK = "key long, ids array<long>, labels array<long>, columns binary"


def _blocks(rows: DataFrame, key: str, most: int) -> DataFrame:
    labelled = rows.select(F.col(key).cast("long").alias("key"), "vec_id", F.concat(F.array("label"), "vector").alias("vector"))
    return in_blocks(labelled, _by_dimension, BLOCK, most)


def _unpack(ids: pa.Scalar, labels: pa.Scalar, columns: pa.Scalar) -> Block:
    ids = ids.values.to_numpy()
    return Block(ids, labels.values.to_numpy(), np.frombuffer(columns.as_buffer(), np.int32).reshape(-1, len(ids)).astype(float))


def best_positives(rows: DataFrame, anchors: DataFrame, n: int = POSITIVES) -> DataFrame:
    """The ``n`` highest-scoring other rows of each anchor's label: ``anchor_id, positive_id, positive_score``.

    Both tables have the columns of ``integer_vectors``.  They meet by label, in blocks; range partitions
    divide a label that holds much of the table.
    """
    dealt = lambda df: df.repartitionByRange("label", "vec_id").sortWithinPartitions("label", "vec_id")
    asked = _blocks(dealt(anchors), "label", ANCHOR_BLOCK).select("key", *[F.col(c).alias(f"a_{c}") for c in ("ids", "labels", "columns")])
    pairs = _blocks(dealt(rows), "label", 4096).join(asked, "key").drop("key")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                cells = [c[r] for c in batch.columns]
                block, anchor = _unpack(*cells[:3]), _unpack(*cells[3:])
                for a, own in enumerate(anchor.ids):
                    ids, scores = block.positives(anchor.columns[:, a], own, anchor.labels[a], n)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ids), own)), pa.array(ids), pa.array(scores)], ["anchor_id", "positive_id", "positive_score"]
                    )

    found = pairs.mapInArrow(search, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= n).drop("_rank")


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST
) -> DataFrame:
    """The first ``negatives`` rows of other labels that score between ``lowest`` and ``highest`` percent of
    each positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` and ``anchors`` have the columns of ``integer_vectors``; the anchors' ids are unique.  Higher
    scores come first, then smaller ids.  A positive with a negative score has no such rows.  Every anchor
    is scored against all rows: blocks of anchors are copied to every partition of the blocks of rows.
    """
    found = reliable_checkpoint(best_positives(rows, anchors, positives))
    wanted = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("_wanted")
    )
    # In front of an anchor's components: its label, its number of positives, their ids and their scores.
    padded = lambda field: F.concat(F.col("_wanted")[field], F.array_repeat(F.lit(0).cast("long"), positives - F.size("_wanted")))
    head = [F.array("label", F.size("_wanted").cast("long")), padded("positive_id"), padded("positive_score")]
    asked = anchors.join(wanted, "vec_id").select(F.lit(0).cast("long").alias("key"), "vec_id", F.concat(*head, "vector").alias("vector"))
    asked = in_blocks(
        asked, lambda ids, m: {"anchor_ids": ids, "anchors": m.tobytes()}, "key long, anchor_ids array<long>, anchors binary", ANCHOR_BLOCK
    )
    cells = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = asked.select("anchor_ids", "anchors", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell"))
    held = _blocks(rows.withColumn("_all", F.lit(0)), "_all", 4096).withColumn("cell", F.pmod(F.hash(F.col("ids")[0]), F.lit(cells)))
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                ids, labels, columns, anchor_ids, anchor_rows = (c[r] for c in batch.columns)
                block = _unpack(ids, labels, columns)
                matrix = np.frombuffer(anchor_rows.as_buffer(), np.int64).reshape(len(anchor_ids), -1)
                found = [np.empty((5, 0), np.int64)]
                for own, (label, n, *_), row in zip(anchor_ids.values.to_numpy(), matrix, matrix):
                    positive_ids, scores = row[2 : 2 + n], row[2 + positives : 2 + positives + n]
                    windows = [(-(-lowest * int(s) // 100), highest * int(s) // 100) for s in scores]
                    results = block.negatives(row[2 + 2 * positives :].astype(float), label, windows, negatives)
                    for positive, score, (negative, reached) in zip(positive_ids, scores, results):
                        same = lambda value: np.full(len(negative), value)
                        found.append(np.stack([same(own), same(positive), negative, same(score), reached]))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], [c.split()[0] for c in schema.split(", ")])

    pairs = held.join(copies, "cell").select("ids", "labels", "columns", "anchor_ids", "anchors")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = pairs.mapInArrow(search, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
