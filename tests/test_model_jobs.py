"""Jobs without a SQL statement, checked against brute force on small tables."""

import os

import numpy as np
import pandas as pd
import pytest

from connlens.operators import distributions
from connlens.operators import report as report_ops
from connlens.plans import ingest, model, report, traffic
from connlens.plans.inputs import records, reputation
from connlens.schemas import CONNECTION_COLUMNS, FEATURE_COLUMNS


@pytest.fixture(scope="module")
def scored(spark, sf0001):
    return model.scored_connections(spark, sf0001).toPandas()


def test_scores_per_row_and_refit_is_stable(spark, sf0001, scored):
    assert len(scored) == records(spark, sf0001).count()
    assert scored["anomaly_score"].between(0, 1, inclusive="right").all()
    again = model.score_connections(spark, sf0001).toPandas()
    a = scored.groupby("uid")["anomaly_score"].apply(lambda s: sorted(s)).to_dict()
    b = again.groupby("uid")["anomaly_score"].apply(lambda s: sorted(s)).to_dict()
    assert a == b
    labels = scored["anomaly_score"].gt(0.6).map({True: "ANOMALY", False: "NORMAL"})
    assert (labels == scored["is_anomaly"]).all()


def test_retrain_writes_and_rescored_rows_match(spark, sf0001, scored):
    table = model.retrain_and_score(spark, sf0001).toPandas()
    assert list(table.columns) == CONNECTION_COLUMNS + ["anomaly_score", "is_anomaly"]
    key = ["uid", "anomaly_score"]
    assert sorted(map(tuple, table[key].values.tolist())) == sorted(map(tuple, scored[key].values.tolist()))


def test_views_of_scores(spark, sf0001, scored):
    table = report.connection_table(spark, sf0001).toPandas()
    assert len(table.columns) == 19 and "uid" not in table.columns
    assert sorted(table["anomaly_score"]) == sorted(scored["anomaly_score"].round(3))
    timeline = report.anomaly_timeline(spark, sf0001).toPandas()
    assert (timeline["score_rounded"] == timeline["anomaly_score"].round(2)).all()
    by_source = report.anomalies_by_source(spark, sf0001).toPandas().set_index("src").sort_index()
    expected = scored.groupby("src").agg(
        connections=("uid", "size"),
        anomalies=("is_anomaly", lambda s: int((s == "ANOMALY").sum())),
        max_score=("anomaly_score", "max"),
    )
    pd.testing.assert_frame_equal(by_source, expected.sort_index(), check_dtype=False)


def test_raising_the_threshold_never_adds_anomalies(spark, sf0001):
    scores = model.score_connections(spark, sf0001)
    counts = [
        report_ops.label_anomalies(scores, t).where("is_anomaly = 'ANOMALY'").count() for t in (0.1, 0.4, 0.6, 0.9, 1.0)
    ]
    assert counts == sorted(counts, reverse=True)
    with pytest.raises(ValueError):
        report_ops.label_anomalies(scores, 1.5)


def test_approximate_counts_are_close(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    exact = traffic.distinct_endpoints(spark, sf).first()
    approx = traffic.approx_distinct_endpoints(spark, sf).first()
    for col in ("unique_src", "unique_dst"):
        assert abs(approx[col] - exact[col]) <= 0.02 * exact[col]
    conn = records(spark, sf)
    n = conn.count()
    for col, job in (("dst", traffic.approx_top_destinations), ("src", traffic.approx_top_sources)):
        truth = {r[col]: r["count"] for r in conn.groupBy(col).count().collect()}
        tenth = sorted(truth.values(), reverse=True)[9]
        got = job(spark, sf).toPandas()
        assert len(got) <= 10 and list(got["rank"]) == list(range(1, len(got) + 1))
        for _, row in got.iterrows():
            assert abs(row["count"] - truth[row[col]]) <= 0.001 * n
        must = {a for a, c in truth.items() if c > tenth + 0.002 * n}
        assert must <= set(got[col])
    per = traffic.approx_endpoint_sources(spark, sf).toPandas().set_index(["dst", "dst_port"])
    brute = conn.groupBy("dst", "dst_port").agg({"*": "count"}).toPandas()
    distinct = conn.select("dst", "dst_port", "src").distinct().groupBy("dst", "dst_port").count().toPandas()
    distinct = distinct.set_index(["dst", "dst_port"])["count"]
    assert len(per) == len(brute)
    for key, row in per.iterrows():
        true = distinct[key]
        assert abs(row["unique_src"] - true) <= (1 if true < 100 else 0.03 * true)


def test_upload_job_reports_ten_sections(spark, sf0001):
    manifest = {r.section: r.row_count for r in report.analyse_log_upload(spark, sf0001).collect()}
    assert len(manifest) == 10
    assert manifest["connection_table"] == manifest["traffic_series"] > 0


def test_saved_model_scores_new_rows_and_its_own_alike(spark, sf0001, scored, tmp_path):
    new = model.score_new_logs(spark, sf0001)
    assert new.count() == ingest.ingest_zeek_logs(spark, sf0001).count()
    assert new.where("anomaly_score > 0 AND anomaly_score <= 1").count() == new.count()
    model.forest().fit(model.featured_connections(spark, sf0001)).save(spark, f"{tmp_path}/model")
    own = model.score_with_saved_model(
        records(spark, sf0001), reputation(spark, sf0001), f"{tmp_path}/model", f"{tmp_path}/scored"
    ).toPandas()
    key = ["uid", "anomaly_score"]
    assert sorted(map(tuple, own[key].values.tolist())) == sorted(map(tuple, scored[key].values.tolist()))


def test_reasons_follow_from_the_scores(spark, sf0001, scored):
    featured = model.featured_connections(spark, sf0001).select("uid", "ts", *FEATURE_COLUMNS)
    fitted = model.forest().fit(featured)
    rows = fitted.transform(featured).toPandas()
    values = rows[FEATURE_COLUMNS].astype("float64")
    usual = values.median()
    effects = pd.DataFrame({c: rows["anomaly_score"] - fitted.score_numpy(values.assign(**{c: usual[c]}).to_numpy()) for c in FEATURE_COLUMNS})
    main = effects.idxmax(axis=1)
    expected = {
        (r.uid, main[i], round(effects[main[i]][i], 9), str(values[main[i]][i]), usual[main[i]])
        for i, r in rows.iterrows() if r.anomaly_score > 0.6
    }
    found = model.anomaly_reasons(spark, sf0001)
    assert found.columns == ["uid", "anomaly_score", "main_feature", "effect", "value", "usual_value"]
    found = found.collect()
    assert len(found) == (scored["anomaly_score"] > 0.6).sum() > 0
    assert {(r.uid, r.main_feature, round(r.effect, 9), str(float("nan") if r.value is None else r.value), r.usual_value) for r in found} == expected


def test_distributions_over_many_ranges(spark):
    draw = np.random.default_rng(1)
    old, new = (pd.DataFrame({"a": draw.integers(0, high, 3000), "b": draw.normal(size=3000), "c": None}) for high in (50, 60))
    old.loc[:99, "b"] = None
    schema = "a int, b double, c double"
    left, right = (spark.createDataFrame(df.astype(object).where(df.notna(), None), schema) for df in (old, new))
    assert distributions.medians(left, ["a", "b", "c"]) == {"a": old["a"].median(), "b": old["b"].astype(float).median(), "c": None}
    found = {r.feature: r for r in distributions.feature_drift(left, right, ["a", "b", "c"]).collect()}
    for c in "ab":
        x, y = (np.sort(df[c].dropna().astype(float)) for df in (old, new))
        at = np.concatenate([x, y])
        gaps = np.searchsorted(x, at, side="right") / len(x) - np.searchsorted(y, at, side="right") / len(y)
        assert found[c].distance == pytest.approx(np.abs(gaps).max())
    assert (found["b"].fitted_nulls, found["b"].new_nulls, found["c"].distance, found["c"].new_nulls) == (100 / 3000, 0.0, None, 1.0)
    swapped = {r.feature: r.distance for r in distributions.feature_drift(right, left, ["a", "b", "c"]).collect()}
    assert swapped == {f: r.distance for f, r in found.items()}
    empty = distributions.feature_drift(left.limit(0), left.limit(0), ["a"]).collect()
    assert [tuple(r) for r in empty] == [("a", None, None, None)]
