"""Report jobs over scored connections, and the whole upload-to-report job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.operators import geo as geo_ops
from connlens.operators import handshake as hs_ops
from connlens.operators import report as ops
from connlens.operators import traffic as tr_ops
from connlens.operators.connections import with_start_time
from connlens.operators.features import pair_features
from connlens.operators.reputation import enrich_connections, risk_flags
from connlens.plans import handshake as hs_plan
from connlens.plans import sql_fragments as F_
from connlens.plans import traffic as tr_plan
from connlens.plans.inputs import enriched, records, reputation, table
from connlens.plans.model import forest, scored_connections
from connlens.schemas import CONNECTION_COLUMNS, FEATURE_COLUMNS
from connlens.session import fresh_work_dir, reliable_checkpoint, use_utc

SEARCH_TEXT = "10.20.0.5 s0"


def connection_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled connections without uid, the score rounded to three places."""
    return ops.connection_table(scored_connections(spark, data_dir))


def anomaly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One point per connection by time of day, with score and label."""
    return ops.anomaly_timeline(scored_connections(spark, data_dir, columns=["src"]))


def anomalies_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: connections, anomalous ones and the largest score."""
    return ops.anomalies_by_source(scored_connections(spark, data_dir, columns=["src"]))


def search_connections(spark: SparkSession, data_dir: str, text: str = SEARCH_TEXT) -> DataFrame:
    """Enriched connections containing every word of the search text."""
    return ops.search_connections(enriched(spark, data_dir).select(*CONNECTION_COLUMNS), text)


def page_connections(spark: SparkSession, data_dir: str, page: int = 2, size: int = 20) -> DataFrame:
    """One page of enriched connections, busiest responders first."""
    # Only the rows of the page are enriched; what that adds follows from columns already sorted by.
    chosen = ops.page_connections(records(spark, data_dir), "resp_ip_bytes", True, page, size)
    return enrich_connections(chosen, reputation(spark, data_dir)).orderBy("row_number")


def report_sections(
    scored: DataFrame,
    gazetteer: DataFrame,
    watched_ip: str = tr_plan.WATCHED_IP,
    watched_date: str = hs_plan.WATCHED_DATE,
    watched_dsts: tuple[str, ...] = hs_plan.WATCHED_DSTS,
    watched_ports: tuple[int, ...] = hs_plan.WATCHED_PORTS,
) -> dict[str, DataFrame]:
    """The ten report sections computed from one scored table."""
    tiers = geo_ops.country_tiers(geo_ops.country_counts(scored))
    return {
        "map_points": geo_ops.map_points(tiers, gazetteer),
        "connection_table": ops.connection_table(scored),
        "protocol_distribution": tr_ops.protocol_distribution(scored),
        "src_distribution": tr_ops.src_distribution(scored),
        "dst_distribution": tr_ops.dst_distribution(scored),
        "src_port_distribution": tr_ops.src_port_distribution(scored),
        "dst_port_distribution": tr_ops.dst_port_distribution(scored),
        "ip_activity": tr_ops.ip_activity(scored, watched_ip, "dst", "min"),
        "handshake_timeline": hs_ops.handshake_timeline(scored, watched_date, watched_dsts, watched_ports, "minute"),
        "traffic_series": tr_ops.traffic_series(scored),
    }


def write_report(spark: SparkSession, sections: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each section as a Parquet table and a manifest of row counts.

    Counts are read back from what was written (Parquet footers), so the
    manifest describes the files, not a second computation.
    """
    counts = []
    for name, df in sections.items():
        path = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    manifest = spark.createDataFrame(counts, "section string, row_count bigint")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/_manifest")
    return spark.read.parquet(f"{out_dir}/_manifest")


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: write the ten sections and return the manifest ``(section, row_count)``.

    The enriched connections are saved once, before the model is fitted.  Only the connection table
    shows scores, so only that section computes them.
    """
    scored = scored_connections(spark, data_dir)
    gazetteer = geo_ops.country_gazetteer(
        table(spark, data_dir, "country_codes"), table(spark, data_dir, "cities")
    )
    manifest = write_report(spark, report_sections(scored, gazetteer), fresh_work_dir(spark, "report"))
    return manifest


def analyse_log_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job from uploads to report: route and read the uploaded log files
    and CSV exports (quarantining refused files and lines), rebuild features
    on the enriched rows, fit and score the forest, label, write the scored
    connections and the report; returns the report's manifest."""
    from connlens.plans.ingest import store_uploads

    use_utc(spark)
    work = fresh_work_dir(spark, "upload")
    rep = reputation(spark, data_dir)
    rows, _ = store_uploads(
        table(spark, data_dir, "log_lines"), table(spark, data_dir, "processed_exports"), rep, f"{work}/uploads"
    )
    conn = with_start_time(rows)
    # Source flags: the source's reputation rating, regardless of locality.
    src_rep = rep.select(F.col("ip").alias("_ip"), F.col("rating").alias("source_rating"))
    flagged = risk_flags(conn.join(src_rep, conn["src"] == src_rep["_ip"], "left").drop("_ip"))
    featured = pair_features(flagged.drop("source_rating"))
    model = forest().fit(reliable_checkpoint(featured.select("uid", "ts", *FEATURE_COLUMNS)))
    labelled = ops.label_anomalies(model.transform(featured))
    columns = ["source_file", *CONNECTION_COLUMNS, "ts", "anomaly_score", "is_anomaly"]
    labelled.select(*columns).hint("rebalance", "date").write.partitionBy("date").parquet(f"{work}/scored")
    scored = spark.read.parquet(f"{work}/scored")
    gazetteer = geo_ops.country_gazetteer(
        table(spark, data_dir, "country_codes"), table(spark, data_dir, "cities")
    )
    return write_report(spark, report_sections(scored, gazetteer), f"{work}/report")


# DuckDB statements stating the same results over the raw tables.
_SEARCH_COLUMNS = [c for c in CONNECTION_COLUMNS if c != "uid"]


def _search_sql(text: str) -> str:
    words = [w.lower() for w in text.split()]
    conds = []
    for w in words:
        literal = w.replace("'", "''")
        hits = " OR ".join(
            f"coalesce(contains(lower(CAST({c} AS VARCHAR)), '{literal}'), false)" for c in _SEARCH_COLUMNS
        )
        conds.append(f"({hits})")
    where = " AND ".join(conds) if conds else "true"
    return f"""
WITH {F_.REPUTATION_CTES}, {F_.ENRICHED_CTE}
SELECT {F_.CONNECTION_COLUMNS_SQL} FROM enriched WHERE {where}"""


SEARCH_CONNECTIONS_SQL = _search_sql(SEARCH_TEXT)

_PAGE_ORDER = "resp_ip_bytes DESC NULLS LAST, uid ASC NULLS LAST, " + ", ".join(
    f"{c} ASC NULLS LAST" for c in CONNECTION_COLUMNS if c not in ("uid", "resp_ip_bytes")
)

PAGE_CONNECTIONS_SQL = f"""
WITH {F_.REPUTATION_CTES}, {F_.ENRICHED_CTE}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {_PAGE_ORDER}) AS BIGINT) AS row_number, {F_.CONNECTION_COLUMNS_SQL}
  FROM enriched) AS t
WHERE row_number BETWEEN 41 AND 60"""


def _count_of(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}) AS s)"


def _export_report_sql() -> str:
    from connlens.plans import geo as geo_jobs
    from connlens.plans import handshake as hs_jobs
    from connlens.plans import traffic as tr_jobs

    sections = {
        "map_points": geo_jobs.MAP_POINTS_SQL,
        "connection_table": "SELECT * FROM conn_log",
        "protocol_distribution": tr_jobs.PROTOCOL_DISTRIBUTION_SQL,
        "src_distribution": tr_jobs.SRC_DISTRIBUTION_SQL,
        "dst_distribution": tr_jobs.DST_DISTRIBUTION_SQL,
        "src_port_distribution": tr_jobs.SRC_PORT_DISTRIBUTION_SQL,
        "dst_port_distribution": tr_jobs.DST_PORT_DISTRIBUTION_SQL,
        "ip_activity": tr_jobs.IP_ACTIVITY_SQL,
        "handshake_timeline": hs_jobs.HANDSHAKE_TIMELINE_SQL,
        "traffic_series": tr_jobs.TRAFFIC_SERIES_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS section, CAST({_count_of(sql)} AS BIGINT) AS row_count" for name, sql in sections.items()
    )


EXPORT_REPORT_SQL = _export_report_sql()
