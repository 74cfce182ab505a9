"""Isolation forest: exact tree arithmetic, ranking, determinism, persistence."""

import math

import numpy as np
import pandas as pd
import pytest

from connlens.operators.forest import (
    IsolationForest,
    IsolationForestModel,
    average_path_length,
    grow_tree,
)

FEATURES = ["a", "b"]


def test_average_path_length():
    assert average_path_length([0, 1, 2]).tolist() == [0.0, 0.0, 1.0]
    h = math.log(9) + 0.5772156649015329
    assert average_path_length([10])[0] == pytest.approx(2 * h - 2 * 9 / 10)


def test_hand_built_tree_scores_exactly():
    # One tree: the root splits feature 0 at 0.5; the left leaf holds 3 rows
    # at depth 1, the right leaf 1 row at depth 1.
    nodes = pd.DataFrame(
        [
            (0, 0, 0, 0.5, 1, 2, True, 4, 0),
            (0, 1, -1, float("nan"), -1, -1, False, 3, 1),
            (0, 2, -1, float("nan"), -1, -1, False, 1, 1),
        ],
        columns=["tree_id", "node_id", "feature", "threshold", "left_child", "right_child", "null_left", "size", "depth"],
    )
    model = IsolationForestModel(nodes, psi=4, feature_cols=FEATURES)
    c4 = average_path_length([4])[0]
    c3 = average_path_length([3])[0]
    got = model.score_numpy(np.array([[0.0, 0.0], [1.0, 0.0], [np.nan, 0.0]]))
    assert got[0] == pytest.approx(2 ** (-(1 + c3) / c4))
    assert got[1] == pytest.approx(2 ** (-1 / c4))
    assert got[2] == pytest.approx(got[0])  # missing follows the larger child


def test_grow_tree_on_weights_equals_rows():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 4, size=(200, 3)).astype(float)
    x[::17, 1] = np.nan
    a = grow_tree(x, 3, 42, 8)
    key = np.where(np.isnan(x), -np.inf, x)
    _, first, counts = np.unique(key, axis=0, return_index=True, return_counts=True)
    b = grow_tree(x[first[::-1]], 3, 42, 8, counts[::-1])
    pd.testing.assert_frame_equal(a, b)


def _frame(spark, rows):
    return spark.createDataFrame(rows, "uid string, a double, b double")


def test_outlier_ranks_first_and_equal_rows_score_equal(spark):
    rows = [(f"u{i}", float(i % 5), float(i % 3)) for i in range(400)]
    rows.append(("far", 1000.0, -1000.0))
    df = _frame(spark, rows)
    model = IsolationForest(FEATURES, key_cols=("uid",), num_trees=50, sample_size=128, seed=7).fit(df)
    scored = {r.uid: r.anomaly_score for r in model.transform(df).collect()}
    assert max(scored, key=scored.get) == "far"
    assert scored["u0"] == scored["u15"]
    assert all(0 < s <= 1 for s in scored.values())


def test_constant_data_scores_half(spark):
    df = _frame(spark, [(f"u{i}", 1.0, 2.0) for i in range(50)])
    model = IsolationForest(FEATURES, key_cols=("uid",), num_trees=10, sample_size=16).fit(df)
    assert {round(r.anomaly_score, 12) for r in model.transform(df).collect()} == {0.5}


def test_single_row_scores_half(spark):
    df = _frame(spark, [("only", 3.0, 4.0)])
    model = IsolationForest(FEATURES, key_cols=("uid",), num_trees=5).fit(df)
    assert model.transform(df).first().anomaly_score == 0.5


def test_empty_input_is_rejected(spark):
    with pytest.raises(ValueError):
        IsolationForest(FEATURES).fit(_frame(spark, []))


def test_partitioning_does_not_change_scores(spark):
    rows = [(f"u{i}", float(i % 11), float((i * 7) % 13) if i % 9 else None) for i in range(3000)]
    df = _frame(spark, rows)
    est = IsolationForest(FEATURES, key_cols=("uid",), num_trees=20, sample_size=256, seed=42)
    one = {r.uid: r.anomaly_score for r in est.fit(df.repartition(1)).transform(df).collect()}
    many = {r.uid: r.anomaly_score for r in est.fit(df.repartition(7)).transform(df.repartition(3)).collect()}
    assert one == many


def test_samples_take_exactly_psi_rows_per_tree(spark):
    df = _frame(spark, [(f"u{i}", float(i), float(i % 2)) for i in range(5000)])
    est = IsolationForest(FEATURES, key_cols=("uid",), num_trees=8, sample_size=100)
    sample, psi = est.samples(df)
    counts = {r.tree_id: r["count"] for r in sample.groupBy("tree_id").count().collect()}
    assert psi == 100 and counts == {t: 100 for t in range(8)}


def test_saved_model_scores_the_same(spark, tmp_path):
    df = _frame(spark, [(f"u{i}", float(i % 7), float(i % 4)) for i in range(500)])
    model = IsolationForest(FEATURES, key_cols=("uid",), num_trees=15, sample_size=64).fit(df)
    path = str(tmp_path / "forest")
    model.save(spark, path)
    again = IsolationForestModel.load(spark, path)
    a = sorted((r.uid, r.anomaly_score) for r in model.transform(df).collect())
    b = sorted((r.uid, r.anomaly_score) for r in again.transform(df).collect())
    assert a == b


def test_forest_stands_in_a_pipeline(spark):
    from pyspark.ml import Pipeline

    df = _frame(spark, [(f"u{i}", float(i % 6), float(i % 5)) for i in range(300)])
    forest = IsolationForest(FEATURES, key_cols=("uid",), num_trees=10, sample_size=64)
    fitted = Pipeline(stages=[forest]).fit(df)
    direct = forest.fit(df)
    a = sorted((r.uid, r.anomaly_score) for r in fitted.transform(df).collect())
    b = sorted((r.uid, r.anomaly_score) for r in direct.transform(df).collect())
    assert a == b


def test_samples_reach_all_rows(spark):
    # 40 trees of 50 rows out of 4000: without a common pool, distinct rows are 4000 * (1 - (1 - 1/80)^40).
    df = spark.range(4000).selectExpr("concat('u', id) uid", "double(id) f0").repartition(3)
    sample, psi = IsolationForest(["f0"], key_cols=("uid",), num_trees=40, sample_size=50, seed=5).samples(df)
    rows = sample.collect()
    assert psi == 50 and len(rows) == 2000 and len({(r.tree_id, r.f0) for r in rows}) == 2000
    assert abs(len({r.f0 for r in rows}) - 1581) < 80


def test_large_fit_is_exact_and_partition_free(spark):
    # More rows than all trees take together.
    rows = [(f"u{i}", float(i % 17), float((i * 3) % 7)) for i in range(4000)]
    df = _frame(spark, rows)
    est = IsolationForest(FEATURES, key_cols=("uid",), num_trees=5, sample_size=64, seed=3)
    model = est.fit(df.repartition(2))
    assert model.psi == 64
    roots = model.nodes[model.nodes["node_id"] == 0]
    assert len(roots) == 5 and (roots["size"] == 64).all()
    again = est.fit(df.repartition(9))
    a = sorted((r.uid, r.anomaly_score) for r in model.transform(df).collect())
    b = sorted((r.uid, r.anomaly_score) for r in again.transform(df).collect())
    assert a == b
