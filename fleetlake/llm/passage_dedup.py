"""Remove passages that other documents repeat, by hashing units of text.

Passages are copied into the middle of lines as well, so units are not lines but
short blocks of words that end where the text itself says so: a block starts at a
word pair whose hash is the smallest among its neighbours. Equal passages are cut
alike wherever they stand. Digests of the blocks, case and punctuation aside, are
grouped over all documents; the occurrence with the smallest ``doc_id`` and
position is kept and all others are repeats. Neighbouring repeats form a span,
and spans of ``min_words`` words or more are removed. Passages of over 50 words
lose their text but for a few words at either end.

Spans are code points of the original text, end exclusive. Null and empty texts
have no units. Rows that repeat a ``doc_id`` are read as one document; rows
without one are left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import load, map_batches
from fleetlake.llm.words import Words, mix, run_sums, sliced_words

REACH = 3
MIN_WORDS = 20

_OTHER_STEP = np.uint64(0xA0761D6478BD642F)
UNITS = "high bigint, low bigint, doc_id bigint, start int, end int, word int, n_words int"


def unit_starts(words: Words, reach: int = REACH) -> np.ndarray:
    """Positions of the words that start a unit: at each text's first word and at local minima."""
    n = len(words.hash)
    pairs = mix(words.hash + np.append(words.hash[1:], np.uint64(0)) * _OTHER_STEP)
    lowest = np.ones(n, bool)
    for step in range(1, reach + 1):
        lowest[step:] &= pairs[step:] < pairs[:-step]
        lowest[:-step] &= pairs[:-step] <= pairs[step:]
    lowest[np.flatnonzero(np.diff(words.text, prepend=-1))] = True
    return np.flatnonzero(lowest)


def _units(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Units of ``(doc_id, text)`` rows."""
    ids, parts = batch.column(0).to_numpy(zero_copy_only=False), []
    for low, _, words in sliced_words(batch.column(1)):
        if not len(words.hash):
            continue
        firsts = unit_starts(words)
        lasts = np.append(firsts[1:], len(words.hash)) - 1
        text_start = np.searchsorted(words.text, words.text[firsts])
        parts.append(
            (
                run_sums(words.hash, firsts).view(np.int64),
                run_sums(words.hash, firsts, _OTHER_STEP).view(np.int64),
                ids[low + words.text[firsts]],
                words.start[firsts],
                words.end[lasts],
                firsts - text_start,
                lasts - firsts + 1,
            )
        )
    kinds = [pa.int64()] * 3 + [pa.int32()] * 4
    columns = [np.concatenate(column) for column in zip(*parts)] if parts else [np.empty(0, np.int64)] * 7
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, kinds)], [field.split()[0] for field in UNITS.split(", ")])


def text_units(docs: DataFrame) -> DataFrame:
    """Digests and places of the units of every text."""
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").filter("doc_id is not null")
    return map_batches(rows, _units, UNITS)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Spans to remove: ``(doc_id, start, end, n_words, kept_doc_id)``.

    ``kept_doc_id`` is the first document that keeps a part of the passage.
    Grouping adds up per task first; a unit found in very many documents is a
    skewed join key, which adaptive execution splits.
    """
    units = text_units(docs)
    kept = (
        units.groupBy("high", "low")
        .agg(F.count("doc_id").alias("n"), F.min(F.struct("doc_id", "start")).alias("kept"))
        .filter("n > 1")
    )
    repeats = units.join(kept.select("high", "low", "kept"), ["high", "low"]).filter("doc_id != kept.doc_id or start != kept.start")
    in_order = Window.partitionBy("doc_id").orderBy("word", "start")
    breaks = F.when(F.col("word") == F.lag(F.col("word") + F.col("n_words")).over(in_order), 0).otherwise(1)
    spans = repeats.withColumn("new_span", breaks).withColumn("span", F.sum("new_span").over(in_order))
    return (
        spans.groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_words").alias("n_words"), F.min("kept.doc_id").alias("kept_doc_id"))
        .filter(F.col("n_words") >= min_words)
        .drop("span")
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``(doc_id, text)`` of every row of ``docs`` without its spans."""

    def cut(texts: pd.Series, gone: pd.Series) -> pd.Series:
        """Each text without the characters that its spans cover."""
        kept = []
        for text, removed in zip(texts, gone):
            at, parts = 0, []
            for span in sorted(() if removed is None else removed, key=lambda s: s["start"]):
                parts.append(text[at : span["start"]])
                at = max(at, span["end"])
            kept.append(text and "".join([*parts, text[at:]]))
        return pd.Series(kept)

    gone = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = docs.select("doc_id", "text").join(gone, "doc_id", "left")
    return joined.select("doc_id", F.pandas_udf(cut, "string")("text", "spans").alias("text"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of ``documents`` that an earlier document or place has already."""
    return repeated_passages(load(spark, tables_dir, "documents"))
