"""Spark session settings and the shared work folder.

The operators never need special settings, but a few choices matter for the
results and the plans:

* ANSI mode stays on; every division that can meet a zero uses ``try_divide``.
* Time labels are computed from epoch seconds with integer arithmetic, so they
  are UTC whatever the session time zone.  Timestamps shown to users are
  formatted in the session zone, so jobs run with ``spark.sql.session.timeZone``
  set to ``UTC``.
* Adaptive execution re-plans joins at run time: it broadcasts a side only
  when its measured size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``
  and splits skewed partitions of sort-merge joins.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every connlens job relies on.  They are safe on a cluster: none of
# them fixes a partition count or a memory size.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "connlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``conf`` entries override the defaults; pass ``spark.sql.shuffle.partitions``
    sized for the cluster (about two to three times the executor cores, or more
    when a shuffle partition would exceed a few hundred megabytes).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.setdefault("spark.ui.showConsoleProgress", "false")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Make timestamps display in UTC, as the connection tables expect."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  On a cluster it must be set to shared storage; in local mode an
    unset value is replaced by a fresh temporary folder for this session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, ...) "
            "so that checkpoints and stream state survive the loss of an executor"
        )
    root = tempfile.mkdtemp(prefix="connlens-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/connlens/{purpose}/{uuid.uuid4().hex}"


def reliable_checkpoint(df):
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    Later steps read the saved files, so the loss of an executor costs a
    re-read rather than a recomputation of everything before this point.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
