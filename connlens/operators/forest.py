"""Isolation forest (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008) on Spark.

Fitting
    Each tree is grown on ``psi = min(n, sample_size)`` rows.  Rows are drawn
    without ``rand()``: a row's draw for tree ``t`` is a 64-bit hash of
    ``(seed, t, row key)``, so the samples do not depend on partitioning.  A
    tree takes each row with a probability a little above ``psi / n``.  A row
    draws the first tree that takes it and then, again and again, the gap to
    the next one (geometric draws), so it costs one hash for each tree that
    takes it, not one for each tree, and every row can reach every tree.
    Each tree then keeps its ``psi`` smallest draws (a window over at most
    ``psi`` plus a small margin of rows), the sample is reduced in Spark to distinct feature
    vectors with their counts, and each tree is grown in one task with numpy
    (``applyInPandas``); a task holds at most ``psi`` rows.

Growing a tree
    At each node a feature is picked at random among those that are not
    constant on the node's rows, and a split point uniformly between their
    minimum and maximum; rows ``<=`` the split go left.  A node becomes a leaf
    at one row, when all its rows are equal, or at depth ``ceil(log2 psi)``.
    Missing values are ignored when choosing a split and follow the larger
    child (the left one on a tie).  Random choices come from a generator
    seeded with ``(seed, tree)``; the tree does not depend on the order of
    its rows.

Scoring
    A row's path length in a tree is its leaf's depth plus ``c(leaf size)``,
    with ``c(n) = 2 H(n - 1) - 2 (n - 1) / n``, ``c(2) = 1`` and ``c(n <= 1) =
    0``.  The score is ``2 ** (-mean path length / c(psi))`` in (0, 1]; higher
    is more anomalous, and 0.5 when ``psi`` is 1.  The model is a node table
    of at most ``num_trees * (2 psi - 1)`` rows -- its size is fixed by the
    parameters, not by the data -- broadcast to an Arrow-batched pandas UDF
    that walks all trees for all distinct feature vectors of a batch at once.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

# The tree growing and scoring code runs in Python workers; ship this module
# with the tasks so that executors need only numpy and pandas installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649015329
NODE_SCHEMA = (
    "tree_id int, node_id int, feature int, threshold double, left_child int, right_child int, "
    "null_left boolean, size long, depth int"
)
# Expected rows kept per tree before the exact cut: psi plus a margin of
# eight standard deviations, so a second pass is practically never needed.
_MARGIN_SD = 8.0


def average_path_length(n) -> np.ndarray:
    """``c(n)``: the average path length of an unsuccessful search in a BST of n nodes."""
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    m = n[big]
    out[big] = 2.0 * (np.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m
    return out


def _max_depth(psi: int) -> int:
    return int(math.ceil(math.log2(psi))) if psi > 1 else 0


def unit_draws(rows: np.ndarray, seed: int, turn: int) -> np.ndarray:
    """A number in [0, 1) for each 64-bit row hash, mixed (splitmix64) with the seed and the number of the draw."""
    with np.errstate(over="ignore"):
        x = rows + np.uint64(0x9E3779B97F4A7C15) * np.uint64((seed * 1_000_003 + turn) % (1 << 63))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) / float(1 << 53)


def grow_tree(
    x: np.ndarray, tree_id: int, seed: int, max_depth: int, weight: np.ndarray | None = None
) -> pd.DataFrame:
    """Grow one isolation tree on the sample rows ``x`` (NaN = missing).

    Splits depend only on the minimum and maximum of each feature, so the
    tree is grown on the distinct rows with their multiplicities (``weight``,
    or counted here): a node's size is the number of sample rows in it, and a
    node whose rows are all equal is a leaf.  This gives the same tree as
    growing on every row, and the tree does not depend on the row order.
    """
    rng = np.random.default_rng([seed, tree_id])
    if weight is None:
        key = np.where(np.isnan(x), -np.inf, x)
        if len(key):
            _, first, weight = np.unique(key, axis=0, return_index=True, return_counts=True)
            ux = x[first]
        else:
            ux, weight = x, np.zeros(0, dtype=np.int64)
    else:
        ux, weight = x, np.asarray(weight, dtype=np.int64)
    rows = []
    # Work list of (node_id, distinct-row indices, depth); ids follow creation order.
    stack = [(0, np.arange(ux.shape[0]), 0)]
    next_id = 1
    while stack:
        node_id, idx, depth = stack.pop()
        size = int(weight[idx].sum())
        leaf = (node_id, -1, float("nan"), -1, -1, False, size, depth)
        if size <= 1 or len(idx) <= 1 or depth >= max_depth:
            rows.append(leaf)
            continue
        sub = ux[idx]
        missing_all = np.isnan(sub)
        lo = np.where(missing_all, np.inf, sub).min(axis=0)
        hi = np.where(missing_all, -np.inf, sub).max(axis=0)
        candidates = np.flatnonzero(np.isfinite(lo) & np.isfinite(hi) & (lo < hi))
        if len(candidates) == 0:
            rows.append(leaf)
            continue
        feature = int(candidates[rng.integers(len(candidates))])
        threshold = float(rng.uniform(lo[feature], hi[feature]))
        if threshold >= hi[feature]:
            threshold = float(np.nextafter(hi[feature], -np.inf))
        col = sub[:, feature]
        missing = missing_all[:, feature]
        go_left = (col <= threshold) & ~missing
        go_right = (col > threshold) & ~missing
        w = weight[idx]
        null_left = bool(w[go_left].sum() >= w[go_right].sum())
        if null_left:
            go_left |= missing
        else:
            go_right |= missing
        left_id, right_id = next_id, next_id + 1
        next_id += 2
        rows.append((node_id, feature, threshold, left_id, right_id, null_left, size, depth))
        stack.append((right_id, idx[go_right], depth + 1))
        stack.append((left_id, idx[go_left], depth + 1))
    nodes = pd.DataFrame(
        rows,
        columns=["node_id", "feature", "threshold", "left_child", "right_child", "null_left", "size", "depth"],
    )
    nodes.insert(0, "tree_id", tree_id)
    return nodes.sort_values("node_id").reset_index(drop=True)


@dataclass
class _Arrays:
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    null_left: np.ndarray
    leaf_path: np.ndarray
    max_depth: int


def _arrays(nodes: pd.DataFrame) -> _Arrays:
    nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    # Node ids run from 0 within each tree, so a child's global index is its
    # id plus the global index of its tree's root.
    base = np.arange(len(nodes)) - nodes["node_id"].to_numpy()
    left = np.where(nodes["left_child"].to_numpy() >= 0, nodes["left_child"].to_numpy() + base, -1)
    right = np.where(nodes["right_child"].to_numpy() >= 0, nodes["right_child"].to_numpy() + base, -1)
    roots = np.flatnonzero(nodes["node_id"].to_numpy() == 0)
    leaf_path = nodes["depth"].to_numpy(dtype=np.float64) + average_path_length(nodes["size"].to_numpy())
    return _Arrays(
        roots=roots.astype(np.int64),
        feature=nodes["feature"].to_numpy(dtype=np.int64),
        threshold=nodes["threshold"].to_numpy(dtype=np.float64),
        left=left.astype(np.int64),
        right=right.astype(np.int64),
        null_left=nodes["null_left"].to_numpy(dtype=bool),
        leaf_path=leaf_path,
        max_depth=int(nodes["depth"].max()) if len(nodes) else 0,
    )


def path_lengths(arrays: _Arrays, x: np.ndarray) -> np.ndarray:
    """Mean path length of each row of ``x`` over all trees."""
    m = x.shape[0]
    node = np.broadcast_to(arrays.roots, (m, len(arrays.roots))).copy()
    rows = np.arange(m)[:, None]
    for _ in range(arrays.max_depth):
        feat = arrays.feature[node]
        inner = feat >= 0
        if not inner.any():
            break
        value = x[rows, np.where(inner, feat, 0)]
        missing = np.isnan(value)
        go_left = np.where(missing, arrays.null_left[node], value <= arrays.threshold[node])
        nxt = np.where(go_left, arrays.left[node], arrays.right[node])
        node = np.where(inner, nxt, node)
    return arrays.leaf_path[node].mean(axis=1)


def scores_of(arrays: _Arrays, psi: int, x: np.ndarray) -> np.ndarray:
    """Anomaly scores of the rows of ``x``; each distinct row is walked once."""
    if psi <= 1:
        return np.full(x.shape[0], 0.5)
    key = np.where(np.isnan(x), -np.inf, x)
    unique, inverse = np.unique(key, axis=0, return_inverse=True)
    unique = np.where(np.isneginf(unique), np.nan, unique)
    mean_path = path_lengths(arrays, unique)
    scores = np.power(2.0, -mean_path / float(average_path_length([psi])[0]))
    return scores[np.asarray(inverse).reshape(-1)]


class IsolationForest(Estimator):
    """Estimator: ``IsolationForest(...).fit(df)`` returns an ``IsolationForestModel``.

    It is a ``pyspark.ml`` estimator, so it can stand in a ``Pipeline``.

    ``key_cols`` identify a row for sampling (exact copies of a row may share
    a key; they have equal features, so which of them is drawn does not
    matter).
    """

    def __init__(
        self,
        feature_cols: Sequence[str],
        key_cols: Sequence[str] = ("uid",),
        num_trees: int = 100,
        sample_size: int = 10000,
        seed: int = 42,
    ):
        super().__init__()
        if num_trees < 1 or sample_size < 1:
            raise ValueError("num_trees and sample_size must be positive")
        self.feature_cols = list(feature_cols)
        self.key_cols = list(key_cols)
        self.num_trees = num_trees
        self.sample_size = sample_size
        self.seed = seed

    def _row_hash(self) -> F.Column:
        # One 64-bit hash of the row key and features, computed once per row.
        return F.xxhash64(*[F.col(c) for c in self.key_cols], *[F.col(c) for c in self.feature_cols])

    def _draw(self, tree: F.Column | int, salt: str) -> F.Column:
        # Uniform in [0, 1) from a 64-bit hash of (seed, salt, tree, row hash).
        h = F.xxhash64(F.lit(self.seed), F.lit(salt), F.lit(tree) if isinstance(tree, int) else tree, F.col("_row"))
        return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)

    def _prepare(self, data: DataFrame) -> tuple[DataFrame, int, float]:
        """The rows with their hash, ``psi``, and the share of rows to try per
        tree (psi plus a margin)."""
        n = data.count()
        if n == 0:
            raise ValueError("cannot fit an isolation forest on no rows")
        psi = min(n, self.sample_size)
        keep = min(1.0, (psi + _MARGIN_SD * math.sqrt(psi) + 16) / n)
        return data.withColumn("_row", self._row_hash()), psi, keep

    def _trees(self, rows: DataFrame, keep: float) -> DataFrame:
        """Add ``trees``, all trees that take a row with probability ``keep`` each; rows without any go."""
        if keep >= 1.0:
            return rows.withColumn("trees", F.sequence(F.lit(0), F.lit(self.num_trees - 1)))
        seed, num_trees, scale = self.seed, self.num_trees, math.log1p(-keep)
        # log1p(-u) is 0 at u = 0, which is the first tree.
        first = F.floor(F.log1p(-self._draw(-1, "first")) / F.lit(scale))
        rows = rows.withColumn("_first", first).where(F.col("_first") < num_trees)

        def draw_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, tree = batch.column("_row").to_numpy().view(np.uint64), batch.column("_first").to_numpy()
                at, taken, trees, turn = np.arange(len(row)), [np.arange(len(row))], [tree], 0
                while len(at):
                    turn += 1
                    gap = np.floor(np.log1p(-unit_draws(row[at], seed, turn)) / scale)
                    tree = tree + 1 + np.minimum(gap, num_trees).astype(np.int64)
                    at, tree = at[tree < num_trees], tree[tree < num_trees]
                    taken.append(at)
                    trees.append(tree)
                order = np.argsort(np.concatenate(taken), kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(np.concatenate(taken), minlength=len(row)))])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(trees)[order], pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "trees"])

        schema = StructType([*rows.schema.fields]).add("trees", ArrayType(IntegerType()))
        return rows.mapInArrow(draw_gaps, schema)

    def _sample(self, rows: DataFrame, psi: int, keep: float) -> DataFrame:
        """``psi`` rows for each tree, out of those it takes with probability ``keep``."""
        rows = self._trees(rows.select("_row", *self.feature_cols), keep)
        taken = rows.withColumn("tree_id", F.explode("trees")).withColumn("draw", self._draw(F.col("tree_id"), "tree"))
        # The window sees one tree's rows: psi plus a margin.
        order = Window.partitionBy("tree_id").orderBy("draw", *self.feature_cols)
        ranked = taken.select("tree_id", "draw", *self.feature_cols).withColumn("_rank", F.row_number().over(order))
        return ranked.where(F.col("_rank") <= psi).drop("_rank")

    def samples(self, df: DataFrame) -> tuple[DataFrame, int]:
        """The per-tree samples ``(tree_id, draw, features...)`` and ``psi``."""
        data = df.select(*self.key_cols, *[F.col(c).cast("double").alias(c) for c in self.feature_cols])
        rows, psi, keep = self._prepare(data)
        while True:
            sample = self._sample(rows, psi, keep)
            full = sample.groupBy("tree_id").count().where(F.col("count") == psi).count()
            if full == self.num_trees or keep >= 1.0:
                return sample, psi
            keep = min(1.0, keep * 2)

    def _fit(self, df: DataFrame) -> "IsolationForestModel":
        """Fit on every row of ``df``, which is read twice (more often in rare cases): save it first if it is costly."""
        data = df.select(*self.key_cols, *[F.col(c).cast("double").alias(c) for c in self.feature_cols])
        rows, psi, keep = self._prepare(data)
        seed, features, max_depth = self.seed, list(self.feature_cols), _max_depth(psi)

        def grow(pdf: pd.DataFrame) -> pd.DataFrame:
            # A group holds the distinct feature vectors of one tree's
            # sample with their counts: at most psi rows.
            x = pdf[features].to_numpy(dtype=np.float64)
            return grow_tree(x, int(pdf["tree_id"].iloc[0]), seed, max_depth, pdf["weight"].to_numpy())

        while True:
            # Only the distinct vectors with their counts travel to Python.
            sample = self._sample(rows, psi, keep)
            vectors = sample.groupBy("tree_id", *features).agg(F.count("*").alias("weight"))
            # The node table is bounded by num_trees * (2 psi - 1) rows.
            table = vectors.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA).toPandas()
            roots = table[table["node_id"] == 0]
            # A tree whose cut held fewer than psi rows is grown again
            # with a wider cut, so every tree has exactly psi rows.
            if keep >= 1.0 or (len(roots) == self.num_trees and bool((roots["size"] == psi).all())):
                break
            keep = min(1.0, keep * 2)
        return IsolationForestModel(table, psi, features)


class IsolationForestModel(Model):
    """A fitted forest: its node table, the sample size and the feature columns.

    ``transform`` adds ``output_col`` (``anomaly_score`` by default).
    """

    def __init__(
        self, nodes: pd.DataFrame, psi: int, feature_cols: Sequence[str], output_col: str = "anomaly_score"
    ):
        super().__init__()
        self.output_col = output_col
        self.nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
        self.psi = int(psi)
        self.feature_cols = list(feature_cols)
        self._arrays = _arrays(self.nodes)

    @property
    def num_trees(self) -> int:
        return int(self.nodes["tree_id"].nunique())

    def node_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.nodes, NODE_SCHEMA)

    def score_numpy(self, x: np.ndarray) -> np.ndarray:
        return scores_of(self._arrays, self.psi, np.asarray(x, dtype=np.float64))

    def _transform(self, df: DataFrame) -> DataFrame:
        """Add the anomaly score of every row, computed from the row's own features."""
        score = self._scorer(df.sparkSession)
        return df.withColumn(self.output_col, score({c: F.col(c) for c in self.feature_cols}))

    def _scorer(self, spark: SparkSession) -> Callable[[dict[str, F.Column]], F.Column]:
        """A function from a column per feature to the score of their values."""
        # Broadcast plain arrays: the node table's size is bounded by the
        # parameters (num_trees * (2 psi - 1) nodes), not by the data.
        shared = spark.sparkContext.broadcast((dict(vars(self._arrays)), self.psi))

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            fields, psi = shared.value
            arrays = _Arrays(**fields)
            for batch in batches:
                x = batch.astype("float64").to_numpy()
                yield pd.Series(scores_of(arrays, psi, x))

        return lambda values: score(F.struct(*[values[c].cast("double").alias(c) for c in self.feature_cols]))

    def explain(self, scored: DataFrame, usual: dict[str, float | None]) -> DataFrame:
        """Add the feature that raised the score of each row most, as ``main_feature``.

        A feature's ``effect`` is the row's score minus its score with the feature's
        ``usual`` value instead; on a tie the first feature counts.  ``value`` and
        ``usual_value`` are those of the main feature.
        """
        score = self._scorer(scored.sparkSession)
        own = {c: F.col(c).cast("double") for c in self.feature_cols}
        normal = {c: F.lit(usual[c]).cast("double") for c in self.feature_cols}
        changed = scored.withColumns({f"_without_{i}": score(own | {c: normal[c]}) for i, c in enumerate(self.feature_cols)})
        reasons = [
            F.struct(
                F.when(own[c].eqNullSafe(normal[c]), 0.0).otherwise(F.col(self.output_col) - F.col(f"_without_{i}")).alias("effect"),
                F.lit(-i).alias("_order"),
                F.lit(c).alias("main_feature"),
                own[c].alias("value"),
                normal[c].alias("usual_value"),
            )
            for i, c in enumerate(self.feature_cols)
        ]
        main = changed.withColumn("_main", F.greatest(*reasons))
        names = ["main_feature", "effect", "value", "usual_value"]
        return main.select(*scored.columns, *[f"_main.{n}" for n in names])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the node table and parameters as Parquet."""
        table = self.nodes.assign(psi=self.psi, features=",".join(self.feature_cols))
        spark.createDataFrame(table, NODE_SCHEMA + ", psi long, features string").coalesce(1).write.mode(
            "errorifexists"
        ).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForestModel":
        table = spark.read.parquet(path).toPandas()
        psi = int(table["psi"].iloc[0])
        features = str(table["features"].iloc[0]).split(",")
        return cls(table.drop(columns=["psi", "features"]), psi, features)
