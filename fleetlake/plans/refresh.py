"""The scheduled end-to-end refresh of the lake.

1. topic -> bronze: new topic messages land in the lake's bronze folder
2. bronze -> silver: the bronze history and the new messages stream into
   silver, deduplicated across runs through the stage's checkpoint
3. gold: both gold tables of ``day`` are rebuilt from silver
4. catalog: the gold tables are registered under their fixed names
5. model: the density model is retrained on the day's heatmap, the run is
   logged and the model saved

Rerunning with the same ``out_dir`` resumes both streams from their
checkpoints, so only input that arrived since the last run is ingested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import schemas
from fleetlake.plans import gold, training
from fleetlake.plans.common import DEFAULT_AS_OF, DEFAULT_DAY, output_dir
from fleetlake.sources import tables
from fleetlake.sources.tables import table_path
from fleetlake.streaming import stages


def refresh_lake(
    spark: SparkSession,
    topic_landing: str,
    bronze_history: str | None,
    lake: str,
    day: str = DEFAULT_DAY,
    as_of: str | None = DEFAULT_AS_OF,
    kafka: dict[str, str] | None = None,
) -> DataFrame:
    """Run every stage once over the lake folder ``lake``; returns rows per step.

    A day without pings trains no model: the last one stays.
    """
    bronze, silver = f"{lake}/bronze", f"{lake}/silver"
    stages.topic_to_bronze(
        spark, bronze, f"{lake}/_checkpoints/bronze", topic_landing=None if kafka else topic_landing, kafka=kafka
    )
    sources = [bronze_history, bronze] if bronze_history else [bronze]
    stages.bronze_to_silver(spark, sources, silver, f"{lake}/_checkpoints/silver", as_of=as_of)
    silver_df = tables.read_table(spark, silver, schema=schemas.STORED_SILVER)
    paths = gold.build_gold_tables(silver_df, day, f"{lake}/gold")
    registered = gold.register_gold_tables(spark, paths)
    training_rows = training.training_set(silver_df, day)
    if not training_rows.isEmpty():
        run = training.record_run(spark, training.train_on_silver(spark, silver_df, day), f"{lake}/models")
        training_rows = run.tagged

    def step(name: str, df: DataFrame) -> DataFrame:
        """One summary row: the step's name and the rows of ``df``."""
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("step"), "row_count")

    summary = step("bronze", tables.read_table(spark, bronze, schema=schemas.BRONZE)).unionByName(step("silver", silver_df))
    summary = summary.unionByName(registered.select(F.col("table_name").alias("step"), "row_count"))
    return summary.unionByName(step("model_training_rows", training_rows))


def daily_refresh(
    spark: SparkSession,
    tables_dir: str,
    day: str = DEFAULT_DAY,
    as_of: str = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh a lake from the landed topic with ``raw_pings`` as the bronze history.

    Returns one row per step with the rows it holds afterwards: new bronze
    messages, silver pings, both registered gold tables and the model's
    training rows.
    """
    lake = output_dir(spark, out_dir, "lake")
    return refresh_lake(
        spark,
        table_path(tables_dir, "topic_records"),
        table_path(tables_dir, "raw_pings"),
        lake,
        day,
        as_of,
    )
