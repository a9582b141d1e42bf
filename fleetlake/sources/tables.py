"""Table reads and writes: snapshots, incremental streams, replacement,
date-partitioned upkeep and the session catalog.

Tables are folders (or single files) in a storage format, Parquet by default.
A table folder ``<tables_dir>/<name>.parquet`` is the layout of a landing zone.
"""

from __future__ import annotations

import os
import posixpath
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

DEFAULT_FORMAT = "parquet"


def table_path(tables_dir: str, name: str, suffix: str = ".parquet") -> str:
    """Location of table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}{suffix}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a folder of its own. The
    folder also becomes the context's checkpoint directory, which
    ``DataFrame.checkpoint`` writes to.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="fleetlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's tables, checkpoints and models, under :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark)}/fleetlake/{purpose}-{uuid.uuid4().hex[:12]}"


def with_row_id(df: DataFrame, name: str = "_row_id") -> DataFrame:
    """Add a row identity that stays the same when a task is retried.

    For a file-backed DataFrame it is the row's source file (a 64-bit hash of
    its path) and position in that file. Other inputs get a generated id and
    are checkpointed, so that every later read sees the same ids.
    """
    try:
        source = F.struct(
            F.xxhash64(F.col("_metadata.file_path")).alias("file"),
            F.col("_metadata.row_index").alias("row"),
        )
        return df.withColumn(name, source)
    except AnalysisException:
        checkpoint_root(df.sparkSession)
        return df.withColumn(name, F.monotonically_increasing_id()).checkpoint(eager=True)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a batch input over at least ``min_partitions`` tasks.

    Parquet cannot split a row group, so a few large row groups would leave
    CPU-heavy parsing to a few tasks. An input that already has enough
    partitions (any large table) is returned unchanged, with no shuffle.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except (AttributeError, NotImplementedError):
        return df
    return df if partitions >= target else df.repartition(target)


def _hadoop_fs(spark: SparkSession, path: str):
    """Hadoop file system and path object for ``path``, or None without a JVM handle."""
    try:
        jvm = spark.sparkContext._jvm
    except (AttributeError, NotImplementedError):
        return None
    if jvm is None:
        return None
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    handle = _hadoop_fs(spark, path)
    if handle is None:
        return os.path.exists(_local(path))
    fs, hadoop_path = handle
    return bool(fs.exists(hadoop_path))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, or none if it does not exist."""
    handle = _hadoop_fs(spark, path)
    if handle is None:
        return os.listdir(_local(path)) if os.path.isdir(_local(path)) else []
    fs, hadoop_path = handle
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def data_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Names and sizes of the data files in a folder."""
    handle = _hadoop_fs(spark, path)
    if handle is None:
        found = {name: os.path.getsize(f"{_local(path)}/{name}") for name in list_folder(spark, path)}
    else:
        fs, hadoop_path = handle
        found = {status.getPath().getName(): status.getLen() for status in fs.listStatus(hadoop_path)}
    return {name: size for name, size in found.items() if name[0] not in "_."}


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running job made itself."""
    handle = _hadoop_fs(spark, path)
    if handle is None:
        shutil.rmtree(_local(path))
    else:
        handle[0].delete(handle[1], True)


def mark_generation(spark: SparkSession, path: str) -> None:
    """Mark a table as written anew, so that streams that follow it can tell (see :func:`generation`)."""
    spark.range(0).coalesce(1).write.mode("overwrite").parquet(f"{path}/_generation/{uuid.uuid4().hex[:12]}")


def generation(spark: SparkSession, path: str) -> str:
    """Name that a table keeps while rows are appended and loses when it is written anew."""
    return max(list_folder(spark, f"{path}/_generation"), default="first")


def read_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT, schema: StructType | None = None) -> DataFrame:
    """Snapshot scan of a table.

    With ``schema`` nothing is inferred, and a table that was never written
    or holds no rows yet (a stream that has not seen input) reads as empty
    instead of failing.
    """
    if schema is None:
        return spark.read.format(fmt).load(path)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = DEFAULT_FORMAT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Incremental scan: each run sees only files added since the last checkpoint.

    A file stream watches a folder; a path that names a single file is
    watched through its parent folder with a file-name filter.

    Files count however old their modification time is, so the checkpoint
    remembers every file name: move fully read files out of a landing folder
    once it holds millions.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_single_file(spark, path, fmt):
        parent, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).load(parent)
    return reader.load(path)


def _is_single_file(spark: SparkSession, path: str, fmt: str) -> bool:
    """Whether ``path`` names one file rather than a folder: a single status call."""
    handle = _hadoop_fs(spark, path)
    if handle is None:
        return os.path.isfile(_local(path))
    fs, hadoop_path = handle
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())


def replace_table(
    df: DataFrame,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    sort_by: list[str] | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Replace a table's data and schema with ``df``.

    ``sort_by`` stores rows in that order (a range shuffle, then a sort);
    readers of plain files get no order guarantee beyond that.
    ``partition_by`` stores one folder per value of those columns.
    """
    if sort_by:
        df = df.orderBy(*sort_by)
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    writer.save(path)


def write_by_date(
    df: DataFrame,
    path: str,
    partition_col: str = "date",
    fmt: str = DEFAULT_FORMAT,
    spread_by: list[str] | None = None,
) -> None:
    """Store a table partitioned by date; a rerun replaces only the dates it writes.

    Rows are first rebalanced on the date (and ``spread_by``, such as the
    hour), so each task writes few date folders: the file count follows the
    number of (date, spread) groups instead of tasks times dates.
    """
    (
        rebalance(df, [partition_col, *(spread_by or [])])
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .save(path)
    )


def rebalance(df: DataFrame, cols: list[str]) -> DataFrame:
    """Shuffle rows by ``cols`` into partitions that adaptive execution sizes.

    The rebalance hint splits skewed partitions and coalesces small ones to
    the advisory size, which keeps the files of a partitioned write few and
    even.
    """
    return df.hint("rebalance", *cols)


def append_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, partition_by: list[str] | None = None) -> None:
    """Append a batch to a table."""
    writer = df.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = DEFAULT_FORMAT,
    query_name: str | None = None,
    partition_by: list[str] | None = None,
) -> DataStreamWriter:
    """Writer that appends a stream to a table exactly once.

    The file sink records committed batches in its own log and the checkpoint
    keeps source offsets and state, so a rerun resumes where the last stopped.
    Start it with :func:`fleetlake.streaming.run_available`.
    """
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove a catalog entry if present; an external table's files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def register_table(spark: SparkSession, name: str, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Expose a stored table to SQL under ``name``, taking the stored schema.

    A table stored in partition folders (such as one partitioned by date) has
    its partitions recovered, or it would read as empty.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} USING {fmt} LOCATION '{_escape(path)}'")
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)


def _quote(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")

