"""Scan documents for credentials through a ledger of texts already scanned.

A text is stored under the SHA-256 of its content, so versions of a document and
copies in many places are one blob. The ledger holds a row for each blob and
rule version with the spans found, empty when there are none. A run scans only
blobs that the ledger lacks under the current rules, appends them, and joins the
findings back to every document that has the text.

Rules match leftmost and without overlaps, each kind by itself. Spans are code
points, end exclusive. Null texts count as empty; rows that repeat are reported
once each.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import load
from fleetlake.sources.tables import append_table, read_table, workspace

# Kind, pattern, and the group whose length must reach the minimum.
RULES = [
    ("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
]
BASE_KINDS = ["assign", "access", "hex"]
RULE_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]

_SPANS = "array<struct<start: int, rank: int, end: int, kind: string>>"
_LEDGER = f"blob string, rule_version string, spans {_SPANS}"
_COMPILED = [(kind, re.compile(pattern), group, least) for kind, pattern, group, least in RULES]


def find_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, rank of the kind, end, kind)`` of every secret in a text, in order."""
    return sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, least) in enumerate(_COMPILED)
        for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= least
    )


def _scan(texts: pd.Series) -> pd.Series:
    """Secrets of each text as rows of ``_SPANS``."""
    return pd.Series([[dict(zip(("start", "rank", "end", "kind"), span)) for span in find_secrets(text)] for text in texts])


def scan_documents(docs: DataFrame, ledger_path: str) -> DataFrame:
    """``(doc_id, spans)`` of every row of ``docs``, scanning only texts new to the ledger."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    versions = docs.select("doc_id", F.sha2(text, 256).alias("blob"), text.alias("text"))
    ledger = read_table(spark, ledger_path, schema=spark.createDataFrame([], _LEDGER).schema)
    known = ledger.filter(F.col("rule_version") == RULE_VERSION)
    unseen = versions.join(known.select("blob"), "blob", "left_anti").groupBy("blob").agg(F.first("text").alias("text"))
    scanned = unseen.select("blob", F.lit(RULE_VERSION).alias("rule_version"), F.pandas_udf(_scan, _SPANS)("text").alias("spans"))
    append_table(scanned, ledger_path)
    found = read_table(spark, ledger_path, schema=ledger.schema).filter(F.col("rule_version") == RULE_VERSION)
    return versions.select("doc_id", "blob").join(found.select("blob", "spans"), "blob").select("doc_id", "spans")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by base kind, a digest of the base spans, and all spans."""
    found = scan_documents(load(spark, tables_dir, "documents"), f"{workspace(spark, 'secrets')}/ledger")
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))

    def listed(spans):
        """Spans as ``kind:start:end``, comma-joined."""
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        """Spans of one kind."""
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
