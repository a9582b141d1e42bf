"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. A binary classifier per bit weighs the
byte trigrams of a text for and against that bit; the weights are log ratios
of the trigram profiles of the languages on either side, counted over all
labelled training texts. A text gets the language whose codeword its bits fit
best, each bit counting by how clearly it separates that language, so a few
wrong bits are corrected. The closer the second-best codeword, the lower the
score; below ``AMBIGUOUS`` a prediction is flagged.

Texts without a letter, and null texts, are ``und`` with score 0. Without any
training text everything is ``und``. Rows without a label or ``doc_id`` are not
trained on. Rows that repeat a training document count again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import load

BUCKETS = 1 << 14
FOLDS = 5
AMBIGUOUS = 0.1
UNDETERMINED = "und"

_LETTERS_ONLY = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed byte trigram occurs in a text, case and punctuation aside."""
    data = np.frombuffer(f" {text.lower()} ".encode(errors="replace").translate(_LETTERS_ONLY), np.uint8).astype(np.uint32)
    grams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return np.bincount((grams * np.uint32(0x9E3779B1)) >> 18, minlength=BUCKETS)


def language_profiles(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``(lang, text)`` rows and their trigram counts, a row of ``BUCKETS`` each.

    Tasks add up counts per language before anything is shuffled; the driver gets
    one number per language and bucket.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Trigram counts of one task by language."""
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[lang] = totals.get(lang, 0) + trigram_counts(text)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(seen)), pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())], ["lang", "bucket", "n"])

    rows = labelled.select("lang", "text").filter("lang is not null and text is not null")
    summed = rows.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(summed["lang"].unique())
    profiles = np.zeros((len(languages), BUCKETS))
    profiles[np.searchsorted(languages, summed["lang"]) if languages else [], summed["bucket"].astype(int)] = summed["n"]
    return languages, profiles


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 for each of ``n`` languages: every split of few, seeded random splits of many."""
    if n < 2:
        return np.zeros((n, 0))
    if n <= 6:
        return np.array([[1] + [1 if k >> i & 1 else -1 for i in range(n - 1)] for k in range(2 ** (n - 1) - 1)], float).T
    rng, half = np.random.default_rng(0), np.where(np.arange(n) < n // 2, 1.0, -1.0)
    return np.array([rng.permutation(half) for _ in range(10 * int(np.ceil(np.log2(n))))]).T


class CodewordModel:
    """Binary trigram classifiers and the codewords they spell."""

    def __init__(self, languages: list[str], profiles: np.ndarray):
        self.languages, self.codes = languages, codewords(len(languages))
        shares = (profiles + 0.5) / (profiles + 0.5).sum(axis=1, keepdims=True)
        bits = self.codes.shape[1]
        self.weights = np.zeros((BUCKETS, bits))
        for bit in range(bits):
            side = self.codes[:, bit] > 0
            self.weights[:, bit] = np.log(shares[side].mean(axis=0) / shares[~side].mean(axis=0))
        clarity = np.maximum(self.codes * (shares @ self.weights), 1e-9)
        self.trust = clarity / clarity.sum(axis=1, keepdims=True) if bits else clarity
        self.scale = 4 / clarity.mean() if bits else 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language of a text and a score from 0 (two languages fit alike) to 1."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        counts = trigram_counts(text)
        margins = self.scale * (counts @ self.weights) / counts.sum()
        losses = (self.trust * np.logaddexp(0, -self.codes * margins)).sum(axis=1)
        best, second = np.argsort(losses, kind="stable")[:2]
        return self.languages[best], float(1 - losses[best] / losses[second])


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in ``FOLDS`` by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def identify_languages(docs: DataFrame, model: CodewordModel) -> DataFrame:
    """``docs`` with a struct ``_language``: ``lang``, ``score`` and ``ambiguous``."""

    def predict(texts: pd.Series) -> pd.DataFrame:
        """Prediction for each text."""
        found = pd.DataFrame([model.predict(text) for text in texts], columns=["lang", "score"])
        return found.assign(ambiguous=found["score"] < AMBIGUOUS)

    return docs.withColumn("_language", F.pandas_udf(predict, "lang string, score double, ambiguous boolean")("text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents that are not held out."""
    docs = load(spark, tables_dir, "documents")
    model = CodewordModel(*language_profiles(docs.filter(~held_out(F.col("doc_id")))))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("_language.lang").alias("lang_pred"), "_language.score", "_language.ambiguous")
