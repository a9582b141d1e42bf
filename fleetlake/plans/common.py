"""Defaults and table access shared by the jobs.

Every job takes the SparkSession and the folder that holds the input tables
(``<tables_dir>/<name>.parquet``); jobs that store tables take ``out_dir``
and otherwise write to a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from fleetlake.sources.tables import read_table, table_path, workspace

log = logging.getLogger("fleetlake")
log.setLevel(logging.INFO)
if not log.hasHandlers():
    log.addHandler(logging.StreamHandler())

# Replay settings of the landed history: the day the gold jobs summarise and
# the clock the freshness rule uses. Pass ``day`` / ``as_of`` to run live.
DEFAULT_DAY = "2025-11-20"
DEFAULT_AS_OF = "2025-11-21 06:00:00"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Snapshot of one input table."""
    return read_table(spark, table_path(tables_dir, name))


def output_dir(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    """``out_dir`` when given, else a fresh run folder under the checkpoint root."""
    return out_dir.rstrip("/") if out_dir else workspace(spark, purpose)


def run_clock() -> dt.datetime:
    """The current time in UTC, as one value shared by a whole run."""
    return dt.datetime.now(dt.timezone.utc)


def log_preview(df: DataFrame, title: str, n: int = 10) -> None:
    """Log the first rows of a stored result, as shown after each run."""
    for row in df.take(n):
        log.info("%s: %s", title, row)
