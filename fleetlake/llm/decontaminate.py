"""Find benchmark passages in documents with a Wu-Manber multi-pattern search.

Texts are compared as words: letters A-Z in lower case, digits and non-ASCII
characters. Every 13 consecutive words of a benchmark item form a pattern; a
shorter item is one pattern. The search looks at the last words under a window:
a shift table says how far the window may move when no pattern has them so near
its end, which skips most of a text. Only where the shift is zero are the
patterns with that ending compared word by word.

Benchmark text is sent to the tasks, so its size is checked: items are searched
in blocks of about ``block_bytes``. Null texts have no words; items without
an id or without words are ignored; rows that repeat an ``item_id`` add windows
to one item.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import load, stored

WINDOW = 13
BLOCK_BYTES = 2_000_000  # each task's index takes about 125 bytes for a byte of benchmark text
MAX_HIT_SHARE = 20  # a document is contaminated when one word in 20, or more, is hit

_ENDING = 3
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8 bytes."""
    return (text or "").encode().translate(_TO_WORDS).split()


class PatternSearch:
    """Wu-Manber search for word patterns of one length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]], length: int):
        self.length = length
        self.ending = min(_ENDING, length)
        self.furthest = length - self.ending + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(self.ending, length + 1):
                block = pattern[end - self.ending : end]
                self.shifts[block] = min(self.shifts.get(block, self.furthest), length - end)
            self.buckets[pattern[-self.ending :]].append((pattern, items))

    def find(self, words: tuple[bytes, ...]):
        """``(start, items)`` of every occurrence."""
        end, length, ending, furthest, shifts = self.length, self.length, self.ending, self.furthest, self.shifts
        while end <= len(words):
            block = words[end - ending : end]
            shift = shifts.get(block, furthest)
            if shift:
                end += shift
                continue
            window = words[end - length : end]
            for pattern, items in self.buckets[block]:
                if pattern == window:
                    yield end - length, items
            end += 1


def searches(items: list[tuple[str, str]], window: int = WINDOW) -> list[PatternSearch]:
    """One search for each pattern length that ``(item_id, text)`` rows give."""
    patterns: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = tuple(split_words(text))
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            patterns[length][words[start : start + length]].add(item_id)
    return [PatternSearch(found, length) for length, found in sorted(patterns.items())]


def _block_hits(items: list[tuple[str, str]], window: int):
    """Column function: words, hit word positions and items found in each text."""
    ready: list = []

    @F.pandas_udf("n_words bigint, hits array<int>, items array<string>")
    def hits(texts: pd.Series) -> pd.DataFrame:
        if not ready:
            ready.append(searches(items, window))
        rows = []
        for text in texts:
            words, positions, found = tuple(split_words(text)), set(), set()
            for search in ready[0]:
                for start, item_ids in search.find(words):
                    positions.update(range(start, start + search.length))
                    found |= item_ids
            rows.append((len(words), sorted(positions), sorted(found)))
        return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return hits


def _merge(arrays: list[Column]) -> Column:
    return arrays[0] if len(arrays) == 1 else reduce(F.array_union, arrays)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct ``_hits``: ``n_words``, ``n_hit``, sorted ``items`` and ``contaminated``."""
    items = benchmark.filter("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // block_bytes + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    names = []
    for k in range(n_blocks):
        rows = [(r.item_id, r.text) for r in items.filter(block == k).collect()]
        names.append(f"_block{k}")
        docs = docs.withColumn(names[-1], _block_hits(rows, window)("text"))
        if n_blocks > 1:
            docs = stored(docs, "decontaminate")
    n_words, n_hit = F.col(f"{names[0]}.n_words"), F.size(_merge([F.col(f"{n}.hits") for n in names])).cast("bigint")
    found = F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.array_sort(_merge([F.col(f"{n}.items") for n in names])).alias("items"),
        ((n_hit > 0) & (MAX_HIT_SHARE * n_hit >= n_words)).alias("contaminated"),
    )
    return docs.withColumn("_hits", found).drop(*names)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of ``benchmark``, and the items they come from."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, load(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "_hits.n_words",
        "_hits.n_hit",
        F.size("_hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("_hits.items", ","), 256).alias("items_sha256"),
        "_hits.contaminated",
    )
