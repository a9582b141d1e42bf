"""Remove byte strings that occur more than once in a corpus, with suffix arrays.

A string of ``length`` bytes that starts at two places of the corpus is repeated,
and every byte it covers can go. One suffix array over all texts would not fit
any machine, so strings are first dealt into groups that hold all their copies:

1. The key of a string is the smallest hash among its shorter substrings. Equal
   strings have equal keys, and neighbouring strings mostly share theirs: such a
   run of strings is a fragment of its text.
2. Fragments with a key of their own hold nothing repeated, unless they are periodic. Equal fragments are
   counted, and only the first of them goes on.
3. Different fragments that share a key, and periodic ones, meet in a block of bounded size, where a
   suffix array is built. Previous and next smaller positions in suffix order give
   each string's longest earlier match (the longest previous factor). Strings
   that match over ``length`` bytes are later copies; what they point back to is
   the first copy.
4. A key with more fragments than a block holds is split over several. The first
   copies that its blocks find are then compared between blocks by their hash.

Positions are bytes of the UTF-8 text, end exclusive. Null texts are empty, and
texts below ``length`` bytes hold nothing repeated. Rows are told apart by their
place in the input, so rows without a ``doc_id`` or with the same one count as
documents of their own; "first" is the smallest ``doc_id``, then place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.llm.common import load, map_batches, stored
from fleetlake.llm.words import mix, powers
from fleetlake.sources.tables import with_row_id

LENGTH = 200
SLICE_BYTES = 1 << 20
BLOCK_BYTES = 4 << 20

_STEP = np.uint64(0xD6E8FEB86659FD93)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_CODES = mix(np.arange(256).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


class StringHashes:
    """Hashes of any substrings of ``data``, from sums over its prefixes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers(len(data), _STEP), out=self.sums[1:])
        self.back = powers(len(data) + 1, _BACK)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each substring from ``starts`` to ``ends``."""
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def of_length(self, size: int) -> np.ndarray:
        """Hash of the substring of ``size`` bytes at every position."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.back[: len(self.sums) - size])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - width + reach], values[width - reach :])


def _slices(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """``(first text, first byte, last byte)`` of slices of about a megabyte.

    A longer text is cut into slices that overlap by a string less one byte, so
    that each string lies in exactly one of them.
    """
    text, n_texts = 0, len(offsets) - 1
    while text < n_texts:
        after = int(np.searchsorted(offsets, offsets[text] + SLICE_BYTES, "right")) - 1
        if after > text:
            yield text, int(offsets[text]), int(offsets[after])
            text = after
            continue
        for start in range(int(offsets[text]), max(int(offsets[text + 1]) - length + 1, int(offsets[text]) + 1), SLICE_BYTES):
            yield text, start, min(start + SLICE_BYTES + length - 1, int(offsets[text + 1]))
        text += 1


def find_fragments(data: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """``text, start, strings, key, digest, periodic`` of the fragments of texts laid end to end.

    A fragment can hold equal strings only if the substring that gives the key stands
    in it more than once; ``periodic`` tells so.
    """
    parts = []
    shorter = max(length // 5, 1)
    for first, low, high in _slices(offsets, length):
        if high - low < length:
            continue
        hashes = StringHashes(data[low:high])
        inner = hashes.of_length(shorter)
        bits = np.uint64(len(inner).bit_length())
        # The position in the low bits finds the leftmost substring with the smallest hash.
        lowest = _lowest((inner >> bits << bits) | np.arange(len(inner), dtype=np.uint64), length - shorter + 1)
        chosen = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        keys = inner[chosen]
        at = np.arange(low, low + len(keys))
        text = first + np.searchsorted(offsets[first + 1 :], at, "right") if offsets[first + 1] < high else np.full(len(at), first)
        inside = at + length <= offsets[text + 1]
        changes = (np.diff(keys) != 0) | (np.diff(text) != 0) | (np.diff(inside) != 0)
        starts = np.append(0, np.flatnonzero(changes) + 1)
        sizes = np.diff(np.append(starts, len(keys)))
        whole = inside[starts]
        starts, sizes = starts[whole], sizes[whole]
        digests = hashes.between(starts, starts + sizes + length - 1)
        periodic = chosen[starts] != chosen[starts + sizes - 1]
        of_text = text[starts]
        parts.append((of_text, low + starts - offsets[of_text], sizes, keys[starts].view(np.int64), digests.view(np.int64), periodic))
    return [np.concatenate(column) for column in zip(*parts)] if parts else [np.empty(0, np.int64)] * 6


def _fragments(length: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Fragments of ``(row, doc_id, text)`` rows."""

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        """One batch's fragments, each with its text's row and id."""
        texts = batch.column(2).fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        text, *numbers = find_fragments(data, offsets - offsets[0], length)
        place = pa.array(text)
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()]
        columns = [pa.array(column, kind) for column, kind in zip(numbers, kinds)]
        return pa.record_batch([batch.column(0).take(place), batch.column(1).take(place), *columns], ["row", "doc_id", "start", "strings", "key", "digest", "periodic"])

    return find


def _ranked(values: np.ndarray) -> np.ndarray:
    """Each value's place among the different values."""
    order = np.argsort(values)
    ahead = values[order]
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(np.append(0, ahead[1:] != ahead[:-1]))
    return ranks


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value before each value, or -1."""
    found = np.arange(-1, len(values) - 1)
    unsure = np.flatnonzero((found >= 0) & (values[found] > values))
    while len(unsure):
        # All values skipped so far are larger, and so are those that the larger value skipped.
        found[unsure] = found[found[unsure]]
        unsure = unsure[(found[unsure] >= 0) & (values[found[unsure]] > values[unsure])]
    return found


class SuffixOrder:
    """Suffixes of ``data`` that start at ``at``, sorted by their first ``length`` bytes, then by position."""

    def __init__(self, data: np.ndarray, at: np.ndarray, length: int):
        padded = np.append(data, np.zeros(2 * length + 8, np.uint8))
        self.levels = [(1, padded.astype(np.uint64))]
        size = 1
        while size * 2 <= length:
            ranks = self.levels[-1][1]
            pairs = ranks[:-size] * ranks.dtype.type(int(ranks.max()) + 1) + ranks[size:]
            size *= 2
            # Up to four bytes, the bytes themselves are a small enough number.
            self.levels.append((size, pairs if size <= 4 else _ranked(pairs)))
        ranks = self.levels[-1][1]
        whole = ranks[at] * ranks.dtype.type(int(ranks.max()) + 1) + ranks[at + length - size]
        self.positions = at[np.argsort(whole, kind="stable")]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of the suffixes at ``a`` and ``b``, as far as it matters."""
        shared = np.zeros(len(a), np.int64)
        for size, ranks in reversed(self.levels):
            shared += size * (ranks[a + shared] == ranks[b + shared])
        return shared


def earlier_matches(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position of ``at`` (ascending): is the string there a later copy, and has it a later copy?"""
    suffixes = SuffixOrder(data, at, length)
    order = suffixes.positions
    longest, copied = np.zeros(len(at), np.int64), np.zeros(len(at), bool)
    before = previous_smaller(order)
    after = len(order) - 1 - previous_smaller(order[::-1])[::-1]
    for source in (before, np.where(after < len(order), after, -1)):
        known = np.flatnonzero(source >= 0)
        shared = suffixes.common(order[known], order[source[known]])
        longest[known] = np.maximum(longest[known], shared)
        copied[source[known[shared >= length]]] = True
    place = np.searchsorted(at, order)
    later, first = np.empty(len(at), bool), np.empty(len(at), bool)
    later[place], first[place] = longest >= length, copied
    return later, first


def _in_text_order(block: pa.Table) -> pa.Table:
    """Rows by ``doc_id``, place of the text and start."""
    row = block["row"].combine_chunks()
    keys = [block["doc_id"], *(row.flatten() if pa.types.is_struct(row.type) else [row]), block["start"]]
    order = pa.table(keys, [str(i) for i in range(len(keys))])
    return block.take(pc.sort_indices(order, [(name, "ascending") for name in order.column_names], null_placement="at_start"))


def _match_block(length: int, keep_first: bool) -> Callable[[pa.Table], pa.Table]:
    """Repeated strings among the fragments of one block."""

    def match(block: pa.Table) -> pa.Table:
        """Runs of strings to remove, and the first copies of keys that other blocks share."""
        block = _in_text_order(block)
        pieces = block["piece"].combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
        data = np.frombuffer(pieces.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        sizes = np.diff(offsets) - length + 1
        of_piece = np.repeat(np.arange(len(sizes)), sizes)
        within = np.arange(len(of_piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = offsets[of_piece] + within
        later, copied = earlier_matches(data, at, length)
        gone = later if keep_first else later | copied
        edges = np.diff(np.concatenate([[0], gone, [0]]).astype(np.int8))
        same_piece = np.flatnonzero(gone[1:] & gone[:-1] & (np.diff(of_piece) != 0)) + 1
        heads = np.sort(np.append(np.flatnonzero(edges == 1), same_piece))
        tails = np.sort(np.append(np.flatnonzero(edges == -1), same_piece)) - 1
        shared = np.flatnonzero(block["is_split"].to_numpy()[of_piece] & ~later)
        window = StringHashes(data).between(at[shared], at[shared] + length).view(np.int64)
        first, last = np.append(heads, shared), np.append(tails, shared)
        start = block["start"].to_numpy()[of_piece[first]] + within[first]
        found = block.select(["row", "doc_id", "key"]).take(pa.array(of_piece[first]))
        absent = np.arange(len(first)) < len(heads)
        found = found.append_column("start", pa.array(start, pa.int32()))
        found = found.append_column("end", pa.array(start + within[last] - within[first] + length, pa.int32()))
        return found.append_column("string", pa.array(np.append(np.zeros(len(heads), np.int64), window), pa.int64(), mask=absent))

    return match


def repeated_spans(rows: DataFrame, length: int = LENGTH, keep_first: bool = True, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(row, start, end)`` of the bytes to remove from ``(row, doc_id, text)`` rows; spans can overlap."""
    row = rows.schema["row"]
    place = [row, T.StructField("doc_id", T.LongType())]
    numbers = [T.StructField("start", T.IntegerType()), T.StructField("strings", T.IntegerType())]
    hashes = [T.StructField("key", T.LongType()), T.StructField("digest", T.LongType()), T.StructField("periodic", T.BooleanType())]
    fragments = map_batches(rows, _fragments(length), T.StructType([*place, *numbers, *hashes]))
    different = (F.min("digest") != F.max("digest")) | F.max("periodic")
    keys = fragments.groupBy("key").agg(F.count("start").alias("n"), different.alias("mixed")).filter("n > 1 or mixed")
    shared = stored(fragments.join(keys.select("key", "mixed"), "key"), "repeats")

    size = F.col("strings") + length - 1
    first = F.min(F.struct("doc_id", "row", "start")).alias("first")
    classes = stored(shared.groupBy("key", "digest", "strings", "mixed").agg(F.count("start").alias("copies"), first), "repeats")
    copies = shared.join(classes.filter("copies > 1").select("key", "digest", "strings", "first"), ["key", "digest", "strings"])
    if keep_first:
        copies = copies.filter(~F.col("first").eqNullSafe(F.struct("doc_id", "row", "start")))
    whole = copies.select("row", "start", (F.col("start") + size).alias("end"))

    mixed = classes.filter("mixed").select("key", "digest", "strings", "copies", "first.*")
    total = mixed.agg(F.sum(size.cast("bigint"))).first()[0] or 0
    blocks = int(2 * total // block_bytes) + 1
    # A key whose fragments would fill over half a block is split over several.
    parts = mixed.groupBy("key").agg(F.ceil(F.sum(size.cast("bigint")) * 2 / block_bytes).alias("parts"))
    block = F.pmod(F.xxhash64("key", F.pmod("digest", F.col("parts"))), F.lit(blocks)).alias("block")
    dealt = mixed.join(parts, "key").select("row", "start", size.alias("size"), "key", block, (F.col("parts") > 1).alias("is_split"))
    of_row = dealt.groupBy("row").agg(F.collect_list(F.struct("start", "size", "key", "block", "is_split")).alias("places"))
    piece = F.transform("places", lambda p: F.struct(p["start"].alias("start"), p["key"].alias("key"), p["block"].alias("block"), p["is_split"].alias("is_split"), F.substring(F.col("text").cast("binary"), p["start"] + 1, p["size"]).alias("piece")))
    pieces = rows.join(of_row, "row").select("row", "doc_id", F.inline(piece))
    found_columns = T.StructType([*place, T.StructField("key", T.LongType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("string", T.LongType())])
    found = stored(pieces.groupBy("block").applyInArrow(_match_block(length, keep_first), found_columns), "repeats")

    between = found.filter("string is not null")
    across = between.groupBy("key", "string").agg(F.count("start").alias("n"), first).filter("n > 1")
    across = between.join(across, ["key", "string"])
    if keep_first:
        across = across.filter(~F.col("first").eqNullSafe(F.struct("doc_id", "row", "start")))
    spans = found.filter("string is null").select("row", "start", "end")
    return whole.union(spans).union(across.select("row", "start", "end"))


def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    """What is left of ``(doc_id, text, spans)`` rows, with counts of what went."""
    kept, removed, runs = [], [], []
    for text, spans in zip(batch.column(1).cast(pa.large_binary()), batch.column(2)):
        data = text.as_py() or b""
        parts, at, gone, n_runs = [], 0, 0, 0
        if spans.is_valid:
            places = spans.values
            starts, ends = places.field("start").to_numpy(), places.field("end").to_numpy()
            order = np.argsort(starts)
            starts, ends = starts[order], np.maximum.accumulate(ends[order])
            heads = np.append(True, starts[1:] > ends[:-1])
            for start, end in zip(starts[heads].tolist(), ends[np.append(heads[1:], True)].tolist()):
                parts.append(data[at:start])
                at, gone, n_runs = end, gone + end - start, n_runs + 1
        kept.append(b"".join([*parts, data[at:]]))
        removed.append(gone)
        runs.append(n_runs)
    sizes = [len(data) + gone for data, gone in zip(kept, removed)]
    columns = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]
    return pa.record_batch([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` of every row of ``docs``.

    ``kept`` holds the remaining bytes; a cut can fall inside a character, so they
    need not be valid UTF-8. With ``keep_first`` the first copy of each repeated
    string stays, otherwise every copy goes.
    """
    rows = with_row_id(docs, "row").select("row", F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = repeated_spans(rows, length, keep_first, block_bytes)
    of_row = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    left = rows.join(of_row, "row", "left").select("doc_id", "text", "spans")
    return map_batches(left, _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once every string of 200 bytes found twice or more is gone."""
    left = remove_repeats(load(spark, tables_dir, "documents"), keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
