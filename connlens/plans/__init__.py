"""Whole jobs over a folder of Parquet tables.

Each public function takes ``(spark, data_dir)`` and returns a lazy DataFrame;
``data_dir`` holds ``conn_log.parquet``, ``log_lines.parquet``,
``processed_exports.parquet``, ``reputation_cache.parquet``,
``reputation_responses.parquet``, ``country_codes.parquet`` and
``cities.parquet``.

Where a job's result can be stated exactly in SQL, its module also holds a
DuckDB statement ``<JOB>_SQL`` over the same tables, registered as views
under their names; ``reference_sql(name)`` returns it.
"""

from __future__ import annotations

import importlib

# Modules holding jobs, in the order they are searched.
JOB_MODULES = (
    "connlens.plans.traffic",
    "connlens.plans.handshake",
    "connlens.plans.geo",
    "connlens.plans.ingest",
    "connlens.plans.model",
    "connlens.plans.report",
    "connlens.plans.incidents",
    "connlens.plans.history",
    "connlens.streaming.plans",
)


def _modules():
    for name in JOB_MODULES:
        try:
            yield importlib.import_module(name)
        except ModuleNotFoundError as exc:
            if exc.name != name:
                raise


def job(name: str):
    """The job function ``name(spark, data_dir)``."""
    for module in _modules():
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def reference_sql(name: str) -> str:
    """The DuckDB statement that states a job's result over the same tables."""
    constant = f"{name.upper()}_SQL"
    for module in _modules():
        if hasattr(module, constant):
            return getattr(module, constant)
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    """Jobs that have a DuckDB statement."""
    names = []
    for module in _modules():
        names += [k[: -len("_SQL")].lower() for k in vars(module) if k.endswith("_SQL") and not k.startswith("_")]
    return sorted(names)
