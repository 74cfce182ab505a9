"""Model jobs: features, the isolation forest, scores and labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.operators import distributions
from connlens.operators import features as feat
from connlens.operators.forest import IsolationForest, IsolationForestModel
from connlens.operators.report import DEFAULT_THRESHOLD, label_anomalies
from connlens.plans import sql_fragments as F_
from connlens.plans.ingest import ingest_zeek_logs
from connlens.plans.inputs import records, reputation
from connlens.schemas import CONNECTION_COLUMNS, FEATURE_COLUMNS
from connlens.session import fresh_work_dir, reliable_checkpoint

NUM_TREES = 100
SAMPLE_SIZE = 10000
SEED = 42


def forest(num_trees: int = NUM_TREES, sample_size: int = SAMPLE_SIZE, seed: int = SEED) -> IsolationForest:
    """The estimator: trees grown on the six connection features."""
    return IsolationForest(FEATURE_COLUMNS, key_cols=("uid", "ts"), num_trees=num_trees, sample_size=sample_size, seed=seed)


def featured_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched connections (with ``ts``) carrying the six features."""
    return feat.connection_features(records(spark, data_dir), reputation(spark, data_dir))


@dataclass
class ScoredRun:
    scored: DataFrame
    model: IsolationForestModel


def fit_and_score(featured: DataFrame, threshold: float = DEFAULT_THRESHOLD, **params) -> ScoredRun:
    """Fit a forest on every row's features, then score and label every row.

    The featured table is read twice (fit and score), so it is checkpointed
    to the shared folder once.
    """
    featured = reliable_checkpoint(featured)
    model = forest(**params).fit(featured)
    scored = label_anomalies(model.transform(featured), threshold)
    return ScoredRun(scored=scored, model=model)


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted forest as its node table (one row per node)."""
    model = forest().fit(reliable_checkpoint(_narrow(featured_connections(spark, data_dir))))
    return model.node_table(spark)


def _narrow(featured: DataFrame) -> DataFrame:
    # Only the row key and the features: what fitting and scoring read.
    return featured.select("uid", "ts", *FEATURE_COLUMNS)


def score_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly score of every connection from a forest fitted on all of them."""
    run = fit_and_score(_narrow(featured_connections(spark, data_dir)))
    return run.scored.select("uid", "anomaly_score")


def label_anomalies_job(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Scores with their ANOMALY / NORMAL label at a threshold."""
    run = fit_and_score(_narrow(featured_connections(spark, data_dir)), threshold)
    return run.scored.select("uid", "anomaly_score", "is_anomaly")


def scored_connections(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD, columns: Sequence[str] = CONNECTION_COLUMNS
) -> DataFrame:
    """Enriched connections with ``ts``, the score and the label (not written).

    Only ``columns`` and what the model reads are saved between fitting and scoring.
    """
    needed = dict.fromkeys(["uid", "ts", *columns, *FEATURE_COLUMNS])
    run = fit_and_score(featured_connections(spark, data_dir).select(*needed), threshold)
    return run.scored.select(*columns, "ts", "anomaly_score", "is_anomaly")


def retrain_and_score(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Whole job: rebuild features, refit, save the model, rescore every row
    with the reloaded model, label, write the scored table and return it."""
    work = fresh_work_dir(spark, "scoring")
    featured = reliable_checkpoint(featured_connections(spark, data_dir))
    model = forest().fit(featured)
    model.save(spark, f"{work}/model")
    reloaded = IsolationForestModel.load(spark, f"{work}/model")
    scored = label_anomalies(reloaded.transform(featured), threshold)
    out = f"{work}/scored"
    scored.select(*CONNECTION_COLUMNS, "anomaly_score", "is_anomaly").hint("rebalance", "date").write.partitionBy("date").parquet(out)
    table = spark.read.parquet(out)
    return table.select(*CONNECTION_COLUMNS, "anomaly_score", "is_anomaly")


def score_new_logs(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Whole job: score the connections of newly arrived log files with a saved model.

    The model is fitted on ``conn_log`` and saved; the new connections are
    ingested, given features of their own and scored with the loaded model,
    without a refit.  The scored connections are written and returned.
    """
    work = fresh_work_dir(spark, "new-logs")
    forest().fit(reliable_checkpoint(_narrow(featured_connections(spark, data_dir)))).save(spark, f"{work}/model")
    return score_with_saved_model(
        ingest_zeek_logs(spark, data_dir), reputation(spark, data_dir), f"{work}/model", f"{work}/scored", threshold
    )


def score_with_saved_model(
    conn: DataFrame, rep: DataFrame, model_dir: str, out_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score connections with the model saved at ``model_dir`` and write them to ``out_dir``."""
    spark = conn.sparkSession
    model = IsolationForestModel.load(spark, model_dir)
    scored = label_anomalies(model.transform(feat.connection_features(conn, rep)), threshold)
    scored.select("uid", "src", "dst", *FEATURE_COLUMNS, "anomaly_score", "is_anomaly").write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def anomaly_reasons(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The feature that raised the score of every anomalous connection most, with its value and the usual one."""
    featured = reliable_checkpoint(_narrow(featured_connections(spark, data_dir)))
    model = forest().fit(featured)
    anomalous = model.transform(featured).where(F.col("anomaly_score") > threshold)
    reasons = model.explain(anomalous, distributions.medians(featured, FEATURE_COLUMNS))
    return reasons.select("uid", "anomaly_score", "main_feature", "effect", "value", "usual_value")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features of newly arrived log files are from those the saved model was fitted on."""
    new = feat.connection_features(ingest_zeek_logs(spark, data_dir), reputation(spark, data_dir))
    return distributions.feature_drift(featured_connections(spark, data_dir), new, FEATURE_COLUMNS)


def _features_sql(side: str, source: str) -> str:
    """Every row's features, as ``(side, feature, value)``."""
    enriched = F_.enriched_cte(source).replace("enriched AS", f"enriched_{side} AS")
    pairs = F_.PAIRS_CTE.replace("FROM conn_log", f"FROM {source}").replace("FROM pairs", f"FROM pairs_{side}")
    pairs = pairs.replace("pairs AS", f"pairs_{side} AS").replace("pair_totals AS", f"pair_totals_{side} AS")
    flags = {"suspicious_ip": "CAST(source_rating <> 'harmless' AS INTEGER)", "unfound_country": "CAST(country_src = 'unfound' AS INTEGER)"}
    values = ", ".join(f"CAST({flags.get(c, f'p.{c}')} AS DOUBLE)" for c in FEATURE_COLUMNS)
    return f"""{enriched}, {pairs},
features_{side} AS (
  SELECT '{side}' AS side, unnest({FEATURE_COLUMNS}) AS feature, unnest([{values}]) AS value
  FROM enriched_{side} e JOIN pair_totals_{side} p ON p.src IS NOT DISTINCT FROM e.src AND p.dst IS NOT DISTINCT FROM e.dst)"""


FEATURE_DRIFT_SQL = f"""
WITH {F_.REPUTATION_CTES}, {F_.LOG_PARSE_CTES}, {_features_sql("fitted", "conn_log")}, {_features_sql("new", "parsed_logs")},
features AS (SELECT * FROM features_fitted UNION ALL SELECT * FROM features_new),
counts AS (
  SELECT feature, value, count(*) FILTER (WHERE side = 'fitted') AS f, count(*) FILTER (WHERE side = 'new') AS n
  FROM features WHERE value IS NOT NULL GROUP BY feature, value),
upto AS (
  SELECT feature, sum(f) OVER w / nullif(sum(f) OVER (PARTITION BY feature), 0)
         - sum(n) OVER w / nullif(sum(n) OVER (PARTITION BY feature), 0) AS gap
  FROM counts WINDOW w AS (PARTITION BY feature ORDER BY value)),
nulls AS (
  SELECT feature, avg(CAST(value IS NULL AS INTEGER)) FILTER (WHERE side = 'fitted') AS fitted_nulls,
         avg(CAST(value IS NULL AS INTEGER)) FILTER (WHERE side = 'new') AS new_nulls
  FROM features GROUP BY feature)
SELECT s.feature, fitted_nulls, new_nulls, (SELECT max(abs(gap)) FROM upto u WHERE u.feature = s.feature) AS distance
FROM (SELECT unnest({FEATURE_COLUMNS}) AS feature) s LEFT JOIN nulls USING (feature)"""
