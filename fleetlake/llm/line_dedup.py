"""Remove lines that many documents repeat, keeping each in its newest document.

What is known about lines lives in a :class:`LineStore`: runs of line digests
sorted by digest, each row holding how many documents have the line and the
largest ``doc_id`` among them. A new batch of documents adds one small run;
whenever a level holds ``fanout`` runs they are merged into one run of the next
level, so a batch never rewrites the whole history and a lookup reads few runs.
Documents are then cleaned by a merge join against the runs.

A line's key is the line without surrounding ASCII white space, A-Z lower-cased.
Null and empty texts hold one empty line. Keys under ``min_chars`` code points
never count. Rows that repeat a ``doc_id`` count as documents of their own, and
rows without one neither count nor lose lines.
"""

from __future__ import annotations

import hashlib
import struct
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import load, map_batches
from fleetlake.sources.tables import path_exists, workspace

MIN_CHARS = 40
MIN_DOCS = 5
BATCHES = 4
FANOUT = 4

_BLANKS = b" \t\n\x0b\x0c\r"
_KEY = ["key_high", "key_low"]


def _line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit digest of a line's key, or None for a line too short to count."""
    key = line.strip(_BLANKS).lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode()) < min_chars):
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(key_high, key_low, doc_id)``, one row for each different long line of a document."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Keys of one batch."""
        ids, high, low = [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            keys = {_line_key(line, min_chars) for line in (text or "").encode().split(b"\n")}
            for key in keys - {None}:
                ids.append(doc_id)
                high.append(int.from_bytes(key[:8], "big", signed=True))
                low.append(int.from_bytes(key[8:], "big", signed=True))
        return pa.record_batch([pa.array(c, pa.int64()) for c in (high, low, ids)], [*_KEY, "doc_id"])

    named = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").filter("doc_id is not null")
    return map_batches(named, rows, "key_high bigint, key_low bigint, doc_id bigint")


class LineStore:
    """Levelled sorted runs of line digests in the folder ``path``.

    The manifest is a small table with one version per change; a run counts
    only once a version names it, so a failed write leaves the store as it was.
    """

    def __init__(self, spark: SparkSession, path: str, fanout: int = FANOUT, min_chars: int = MIN_CHARS):
        self.spark, self.path, self.fanout, self.min_chars = spark, path.rstrip("/"), fanout, min_chars

    def _manifest(self) -> tuple[int, list[tuple[int, str]]]:
        """Newest version and its ``(level, folder)`` runs; version 0 of a new store has none."""
        manifest = f"{self.path}/manifest"
        if not path_exists(self.spark, manifest):
            return 0, []
        versions = self.spark.read.schema("level int, run string, version int").parquet(manifest)
        newest = versions.agg(F.max("version")).first()[0]
        return newest, [(r.level, r.run) for r in versions.filter(F.col("version") == newest).collect()]

    def _write_run(self, counts: DataFrame, level: int) -> tuple[int, str]:
        run = f"level{level}-{uuid.uuid4().hex[:12]}"
        counts.sortWithinPartitions(*_KEY).write.parquet(f"{self.path}/{run}")
        return level, run

    def _merged(self, runs: list[tuple[int, str]]) -> DataFrame:
        schema = "key_high bigint, key_low bigint, n_docs bigint, last_doc bigint"
        rows = self.spark.read.schema(schema).parquet(*[f"{self.path}/{run}" for _, run in runs])
        return rows.groupBy(*_KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def levels(self) -> list[int]:
        """Level of each run in force, sorted."""
        return sorted(level for level, _ in self._manifest()[1])

    def add(self, docs: DataFrame) -> None:
        """Add a batch's lines as a run of level 0, then merge every full level."""
        version, runs = self._manifest()
        keys = line_keys(docs, self.min_chars)
        counts = keys.groupBy(*_KEY).agg(F.count("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        runs.append(self._write_run(counts, 0))
        level = 0
        while len(full := [run for run in runs if run[0] == level]) >= self.fanout:
            runs = [run for run in runs if run[0] != level] + [self._write_run(self._merged(full), level + 1)]
            level += 1
        rows = self.spark.createDataFrame([(*run, version + 1) for run in runs], "level int, run string, version int")
        rows.coalesce(1).write.mode("append").partitionBy("version").parquet(f"{self.path}/manifest")

    def repeated(self, min_docs: int = MIN_DOCS) -> DataFrame:
        """Keys found in at least ``min_docs`` documents, with their newest document."""
        return self._merged(self._manifest()[1]).filter(F.col("n_docs") >= min_docs)

    def clean(self, docs: DataFrame, min_docs: int = MIN_DOCS, carried: tuple[str, ...] = ()) -> DataFrame:
        """``(doc_id, text, n_lines, n_dropped)`` of documents already added, without repeated lines.

        Every row gives one row, which also holds its columns ``carried``.
        Only the digests of lines to drop travel to a document. A line in very
        many documents is a skewed join key; adaptive execution splits it.
        """
        stale = line_keys(docs, self.min_chars).join(self.repeated(min_docs).hint("merge"), _KEY)
        drops = (
            stale.filter("doc_id < last_doc")
            .groupBy("doc_id")
            .agg(F.collect_set(F.struct(*_KEY)).alias("drops"))
        )
        named = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", *carried)
        schema = "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in carried)
        min_chars = self.min_chars
        return map_batches(
            named.join(drops, "doc_id", "left").select("doc_id", "text", "drops", *carried),
            lambda batch: _without(batch, min_chars),
            "doc_id bigint, text string, n_lines bigint, n_dropped bigint" + schema,
        )


def _without(batch: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    """Texts of ``(doc_id, text, drops, ...)`` rows without the lines whose digests ``drops`` lists."""
    texts, n_lines, n_dropped = [], [], []
    for text, drops in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
        lines = (text or "").encode().split(b"\n")
        kept = lines
        if drops:
            gone = {struct.pack(">qq", d["key_high"], d["key_low"]) for d in drops}
            kept = [line for line in lines if _line_key(line, min_chars) not in gone]
        texts.append(b"\n".join(kept).decode())
        n_lines.append(len(lines))
        n_dropped.append(len(lines) - len(kept))
    columns = [batch.column(0), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
    return pa.record_batch(columns + batch.columns[3:], ["doc_id", "text", "n_lines", "n_dropped", *batch.schema.names[3:]])


def dedupe_lines(docs: DataFrame, min_docs: int = MIN_DOCS, batches: int = BATCHES, carried: tuple[str, ...] = ()) -> DataFrame:
    """Clean a whole table through a store of its own, added in ``batches`` ranges of ``doc_id``.

    A range filter reaches the scan, so each batch reads about its own part.
    """
    store = LineStore(docs.sparkSession, workspace(docs.sparkSession, "lines"))
    first, last = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    if first is None:
        store.add(docs)
    else:
        bounds = [first + (last - first + 1) * i // batches for i in range(batches)] + [last + 1]
        for low, high in zip(bounds, bounds[1:]):
            if low < high:
                store.add(docs.filter((F.col("doc_id") >= low) & (F.col("doc_id") < high)))
    return store.clean(docs, min_docs, carried)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per document of ``documents`` and the digest of the text left without repeated lines."""
    cleaned = dedupe_lines(load(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
