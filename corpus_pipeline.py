"""From raw documents to a clean, encoded training corpus.

Each stage takes ``(spark, docs, sf_dir)``, works on every document the stage
before kept, and returns a DataFrame. :func:`run` stores each result as Parquet
before the next stage reads it, so a lost executor or a rerun never goes back
further than one stage. All stages but the last return the columns of
``documents``.

Every stage decides on rows, not on values of ``doc_id``: rows without one go
through like others, and rows that repeat one stay single rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import load, stored
from fleetlake.llm.decontaminate import find_passages
from fleetlake.llm.line_dedup import dedupe_lines
from fleetlake.llm.near_dedup import near_duplicate_classes
from fleetlake.llm.piece_encoding import encode_texts, read_model
from fleetlake.llm.quality import judge


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return judge(docs, F.struct(*docs.columns)).filter("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents repeat out of all but the newest of them."""
    carried = tuple(name for name in docs.columns if name not in ("doc_id", "text", "n_chars"))
    cleaned = dedupe_lines(docs, carried=carried)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the smallest ``doc_id``, of every group of near duplicates."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    classes = near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "text")).toDF("_row", "_class")
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")
    first = rows.select("_row", "doc_id").join(classes, "_row").groupBy("_class").agg(F.min(order).alias("first")).select("first._row")
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    found = find_passages(docs, load(spark, sf_dir, "benchmark"))
    return found.filter(~F.col("_hits.contaminated")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document left."""
    return encode_texts(docs, read_model())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_class),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; returns the encoded corpus."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
