"""Group spelling variants: words one letter apart, led by the far more frequent form.

Comparing all words with each other is out of reach, and so is a shuffle of all
their possible misspellings. Instead each word's edits are generated where the
word is, and only those that a Bloom filter of the vocabulary may contain are
shuffled, to an exact join that removes false hits:

* the filter has a part for each word length, as an edit's length is known;
* it is blocked: all bits of a word lie in one 64-bit register;
* a broadcast holds at most ``FILTER_BYTES`` of it. A larger vocabulary is probed
  in several passes, each with the next registers.

Deleting a letter finds the shorter word of a pair, so insertions need no probes;
replacing one only probes letters that sort higher, so each pair is found once.

Words are runs of Latin letters with A-Z lower-cased. Null and empty texts have
none; rows without a ``doc_id`` and repeated rows count like all others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import map_batches, stored
from fleetlake.llm.words import mix, powers

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
LEAD = 10

FILTER_BYTES = 64 << 20
SEGMENT = 1 << 16
WORDS_PER_REGISTER = 2.5
KNOWN_WORDS = 1 << 18

_STEP = np.uint64(0xD6E8FEB86659FD93)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def lower_ascii(text: str) -> str:
    """``text`` with only A-Z lower-cased."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``(word, n)`` of every word of at least ``min_length`` letters."""
    find = re.compile(f"[{LETTERS}]{{{min_length},}}").findall

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of a task's words, handed on whenever many different ones have come up."""
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(find(lower_ascii(text.as_py() or "")))
                if len(found) > KNOWN_WORDS:
                    yield _counts(found)
                    found.clear()
        yield _counts(found)

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _counts(found: Counter[str]) -> pa.RecordBatch:
    """Words and their counts as a batch."""
    return pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and code points, a row per word, for the words of each length."""
    text = np.array(words.to_pylist(), dtype=object)
    lengths = np.array([len(word) for word in text], np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, text[rows].astype(f"U{length}").view(np.uint32).reshape(len(rows), length)


def _codes(letters: np.ndarray) -> np.ndarray:
    """A number for each letter, to sum up to a word's hash."""
    return mix(letters.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


class FilterLayout:
    """Where each word length has its registers within the whole filter."""

    def __init__(self, words_of_length: dict[int, int]):
        self.first, self.size, self.total = {}, {}, 0
        for length, words in sorted(words_of_length.items()):
            self.first[length], self.size[length] = self.total, int(words / WORDS_PER_REGISTER) + 1
            self.total += self.size[length]

    def place(self, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Register and bits of words of one length, from the sums over their letters."""
        h = mix(sums)
        one, low = np.uint64(1), np.uint64(63)
        bits = one << (h & low)
        for shift in (6, 12, 18):
            bits |= one << ((h >> np.uint64(shift)) & low)
        return self.first[length] + ((h >> np.uint64(24)) % np.uint64(self.size[length])).astype(np.int64), bits


def filter_segments(vocabulary: DataFrame, layout: FilterLayout) -> DataFrame:
    """``(segment, registers)``: the filter in dense pieces of ``SEGMENT`` registers."""

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Register and bits of each word."""
        found = []
        for _, letters in _by_length(batch.column(0)):
            length = letters.shape[1]
            found.append(layout.place((_codes(letters) * powers(length, _STEP)).sum(1, dtype=np.uint64), length))
        register, bits = [np.concatenate(column) for column in zip(*found)] if found else (np.empty(0, np.int64), np.empty(0, np.uint64))
        return pa.record_batch([pa.array(register // SEGMENT), pa.array(register % SEGMENT), pa.array(bits.view(np.int64))], ["segment", "register", "bits"])

    def gather(group: pa.Table) -> pa.Table:
        """All words' bits of one segment."""
        registers = np.zeros(SEGMENT, np.int64)
        np.bitwise_or.at(registers, group["register"].to_numpy(), group["bits"].to_numpy())
        return pa.table({"segment": group["segment"][:1], "registers": pa.array([registers.tobytes()], pa.binary())})

    places = map_batches(vocabulary.select("word"), place, "segment bigint, register bigint, bits bigint")
    return places.groupBy("segment").applyInArrow(gather, "segment bigint, registers binary")


def _edits(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sums of all edits of words of one length, a letter at a time, with what it takes to spell them.

    Yields ``(sums, row, letter)``; the letter is 0 where it is deleted.
    """
    length = letters.shape[1]
    places = powers(length, _STEP)
    codes, new = _codes(letters), _codes(alphabet)
    parts = codes * places
    total = parts.sum(1, dtype=np.uint64)
    before = np.zeros(len(letters), np.uint64)
    for i in range(length):
        # Of equal neighbours, deleting the first is enough.
        rows = np.flatnonzero(letters[:, i] != letters[:, i - 1]) if i else np.arange(len(letters))
        yield (before + (total - before - parts[:, i]) * _BACK)[rows], rows, np.zeros(len(rows), np.uint32)
        rows, chosen = np.nonzero(letters[:, i, None] < alphabet)
        yield total[rows] + (new[chosen] - codes[rows, i]) * places[i], rows, alphabet[chosen]
        before = before + parts[:, i]


def near_words(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``(word, n, near, near_n)`` for every two words of ``(word, n)`` that are one letter apart, both ways round."""
    spark = vocabulary.sparkSession
    sizes = {row[0]: row[1] for row in vocabulary.groupBy(F.length("word")).count().collect()}
    letter = F.explode(F.array_distinct(F.split("word", "")))
    alphabet = np.array(sorted(ord(row[0]) for row in vocabulary.select(letter.alias("letter")).distinct().collect() if row[0]), np.uint32)
    layout = FilterLayout(sizes)
    segments = stored(filter_segments(vocabulary, layout), "spelling")
    per_pass = max(filter_bytes // (8 * SEGMENT), 1)

    def probe(low: int, shared) -> DataFrame:
        """Edits that the registers from ``low`` on may contain."""

        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            """Likely neighbours of a batch of words."""
            registers, source, spelled = shared.value, [], []
            for row, letters in _by_length(batch.column(0)):
                length = letters.shape[1]
                for i, (sums, edited, new) in enumerate(_edits(letters, alphabet)):
                    new_length = length - (i % 2 == 0)
                    if new_length not in layout.size or not len(sums):
                        continue
                    register, bits = layout.place(sums, new_length)
                    register -= low
                    if low or layout.total > len(registers):
                        here = np.flatnonzero((register >= 0) & (register < len(registers)))
                        register, bits, edited, new = register[here], bits[here], edited[here], new[here]
                    hit = np.flatnonzero(registers[register] & bits == bits)
                    words = letters[edited[hit]]
                    if i % 2 == 0:
                        words = np.delete(words, i // 2, axis=1)
                    else:
                        words[:, i // 2] = new[hit]
                    source.append(row[edited[hit]])
                    spelled.extend(np.ascontiguousarray(words).view(f"U{new_length}").ravel().tolist())
            taken = batch.take(pa.array(np.concatenate(source) if source else [], pa.int64()))
            return pa.record_batch([taken.column(0), taken.column(1), pa.array(spelled, pa.string())], ["word", "n", "near"])

        return map_batches(vocabulary.select("word", "n"), rows, "word string, n bigint, near string")

    likely = None
    for first in range(0, -(-layout.total // SEGMENT), per_pass):
        found = segments.filter(F.col("segment").between(first, first + per_pass - 1)).collect()
        registers = np.zeros(min(per_pass * SEGMENT, layout.total - first * SEGMENT), np.uint64)
        for segment, part in found:
            start = (segment - first) * SEGMENT
            registers[start : start + SEGMENT] = np.frombuffer(part, np.uint64)[: len(registers) - start]
        probed = probe(first * SEGMENT, spark.sparkContext.broadcast(registers))
        likely = probed if likely is None else likely.union(probed)
    if likely is None:
        return vocabulary.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n"))
    exact = likely.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return exact.select(F.inline(F.array(there, back)))


def spelling_forms(vocabulary: DataFrame, lead: int = LEAD, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word of ``(word, n)``.

    A word's form is its most frequent near word, the first in code-point order
    among equals, if that has at least ``lead`` times its count. The root is where
    the forms lead to in the end, or the word itself.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best")
    near = near_words(vocabulary, filter_bytes).groupBy("word", "n").agg(F.count("near").alias("n_near"), best)
    form_n = -F.col("best.order")
    leads = form_n >= F.col("n") * lead
    near = stored(near.select("word", "n_near", F.when(leads, F.col("best.form")).alias("form"), F.when(leads, form_n).alias("form_n")), "spelling")

    # Counts grow at least tenfold along a chain of forms, so it is short; each round doubles the steps taken.
    most = near.agg(F.max("form_n")).first()[0] or 1
    links = near.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(math.log(most, lead), 1)))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    found = vocabulary.join(near, "word", "left").join(links, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, lead: int = LEAD, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Spelling forms of all words of ``docs`` with at least ``min_length`` letters and ``min_count`` occurrences."""
    vocabulary = stored(count_words(docs, min_length).filter(F.col("n") >= min_count), "spelling")
    return spelling_forms(vocabulary, lead, filter_bytes)
