"""Ingest jobs: split landed responses, parse bronze, rebuild silver, quarantine
rejected rows and summarise data quality.

``raw_pings`` is the bronze history and ``feed_polls`` the landed feed
answers. Silver rules: a payload must parse with both coordinates and a
strict ``yyyy-MM-dd HH:mm:ss`` UTC time between midnight ``as_of``'s date
minus three days and ``as_of``; one ping survives per vehicle and signal
time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import schemas
from fleetlake.operators import aggregates, cleanse, feed, fields
from fleetlake.operators import bronze as bronze_ops
from fleetlake.plans.common import DEFAULT_AS_OF, load, output_dir, run_clock
from fleetlake.sources import responses, tables
from fleetlake.sources.versions import read_with_rewrites

BRONZE_TABLE = "raw_pings"
POLLS_TABLE = "feed_polls"


def split_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response split into one row per result element, any status."""
    polls = load(spark, tables_dir, POLLS_TABLE)
    return responses.split_responses(polls, keep=["poll_id"])


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.spread(load(spark, tables_dir, BRONZE_TABLE))


def parse_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ping fields for every bronze row, with no filtering."""
    return cleanse.parse_pings(_bronze(spark, tables_dir))


def rebuild_silver(bronze: DataFrame, as_of=DEFAULT_AS_OF, feed_tz: str = "UTC") -> DataFrame:
    """Silver from a bronze snapshot with a repeatable survivor per key."""
    return cleanse.dedupe_pings(cleanse.valid_pings(bronze, as_of, feed_tz=feed_tz))


def silver_rebuild(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Replace the silver table with a batch rebuild from all of bronze.

    That is the history and, in a lake with bronze of its own, what jobs landed there.
    """
    lake = output_dir(spark, out_dir, "silver")
    path, bronze = f"{lake}/silver", _bronze(spark, tables_dir)
    for landed in ("bronze", "bronze_polls") if out_dir else ():
        bronze = bronze.unionByName(tables.read_table(spark, f"{lake}/{landed}", schema=schemas.BRONZE))
    cleanse.write_silver(rebuild_silver(bronze, as_of), path)
    return read_silver(spark, path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Stored silver in its own columns, without the date partition column."""
    return read_with_rewrites(spark, path, schemas.STORED_SILVER, schemas.SILVER_DATE).select(*schemas.SILVER_COLUMNS)


def bronze_rejects(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Write every bronze row silver does not keep, with its reason, to a quarantine table."""
    path = f"{output_dir(spark, out_dir, 'quarantine')}/bronze_rejects"
    classified = cleanse.classify_bronze(_bronze(spark, tables_dir), as_of)
    tables.replace_table(cleanse.bronze_rejects(classified), path)
    return tables.read_table(spark, path)


def bronze_reject_counts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows per validation outcome of one silver run: each reject reason and ``kept``."""
    return cleanse.outcome_counts(_bronze(spark, tables_dir), as_of)


def polls_to_silver(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Landed responses through split, bronze and silver in one batch run.

    Every element of a 2xx response becomes a bronze message stamped with the
    run's time and lands in a bronze table of its own; then the silver rules run
    on that run's messages, and silver gets the pings it lacks. Returns all clean
    pings of the run.
    """
    lake = output_dir(spark, out_dir, "lake")
    bronze_path, silver_path = f"{lake}/bronze_polls", f"{lake}/silver"
    stamp = run_clock()
    messages = responses.split_successful(load(spark, tables_dir, POLLS_TABLE))
    tables.append_table(bronze_ops.messages_to_bronze(messages, stamp), bronze_path)
    this_run = tables.read_table(spark, bronze_path).filter(F.col("ingestion_time") == F.lit(stamp))
    cleanse.append_new_pings(cleanse.valid_pings(this_run, as_of), silver_path)
    return rebuild_silver(this_run, as_of).select(*schemas.SILVER_COLUMNS)


def feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed polls per UTC date, hour and feed: outcomes, stalled snapshots and pings.

    Watches the poller that fills ``feed_polls``: answers with pings, empty
    answers, 2xx answers without a result array, failed polls, and 2xx bodies
    that repeat the feed's previous snapshot.
    """
    return feed.feed_health(load(spark, tables_dir, POLLS_TABLE))


def payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and value type in the bronze history, to notice when the feed departs from its schema."""
    return fields.payload_fields(_bronze(spark, tables_dir))


def local_day_refresh(
    spark: SparkSession,
    tables_dir: str,
    feed_zone: str = "Europe/Berlin",
    as_of: str = DEFAULT_AS_OF,
    out_dir: str | None = None,
    fmt: str = tables.DEFAULT_FORMAT,
) -> DataFrame:
    """Rebuild silver and the line-hour statistics with times, days and hours of the feed's own zone.

    Both tables are replaced, in the storage format ``fmt``; returns the statistics.
    """
    lake = output_dir(spark, out_dir, "local")
    silver, stats = f"{lake}/silver", f"{lake}/line_hour_stats"
    cleanse.write_silver(rebuild_silver(_bronze(spark, tables_dir), as_of, feed_zone), silver, fmt=fmt)
    local = aggregates.line_hour_stats(tables.read_table(spark, silver, fmt, schemas.STORED_SILVER), exact=True, zone=feed_zone)
    tables.replace_table(local, stats, fmt)
    return tables.read_table(spark, stats, fmt, schemas.LINE_HOUR_STATS)
