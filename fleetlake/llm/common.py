"""Table access and Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.tables import read_table, table_path, workspace


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Snapshot of one input table."""
    return read_table(spark, table_path(tables_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared run folder and read it back.

    Later steps then read files that every executor reaches instead of
    recomputing ``df``, so a lost executor costs only its own tasks.
    """
    path = workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def map_batches(df: DataFrame, rows: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``rows`` to every Arrow batch of ``df``; batches it returns nothing for are skipped."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One task's batches."""
        for batch in batches:
            result = rows(batch)
            if result is not None:
                yield result

    return df.mapInArrow(run, schema)


def text_slices(batch: pa.RecordBatch, column: int, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Rows of ``batch`` in pieces with about ``size`` bytes of text, so long texts are worked on one by one."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], batch.num_rows)):
        yield batch.slice(start, end - start)
