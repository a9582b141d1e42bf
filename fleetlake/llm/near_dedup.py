"""Group near-duplicate documents with ProbMinHash signatures.

A document is the set of its five-word shingles, weighted by how often they
occur (logarithmically). Each shingle is a Poisson process whose rate is its
weight and whose arrivals fall on random registers; a register keeps the shingle
that arrives first. Two documents agree on a register with the probability
Jaccard similarity of their weighted sets. A shingle stops once its next arrival
is later than every register's, so long texts cost about one draw a shingle.

Registers are banded: documents that agree on a whole band meet in a bucket. At
similarity 0.8 a pair misses all 32 bands with a probability of 3 in a million.
Buckets are not expanded into pairs. Every bucket elects a leader from its largest
class, the members of other classes are compared with it by the exact Jaccard
similarity of their shingle sets, and links join documents into classes. Rounds go
on, with other leaders, over the buckets that still mix classes, until one finds few
links for the members it compares. So a round costs at most one comparison for each member of a bucket,
however large it is, and none for those that its largest class has already.

Members of a crowded bucket need not have met by then, as with pages of one template
that are less similar than ``threshold``. A last, exact join finds every similar pair
that is left in mixed buckets. It sorts each shingle set in one common order, frequent
shingles last. Two similar sets share so much that their first common shingle stands
near the start of both, so only the start of each set is joined, and the places of the
shingle and the sizes of the sets rule out most pairs that meet.

Equal texts are one class from the start, empty and null texts among them. Texts
of one to four words have one shingle. Rows that repeat a ``doc_id`` are one
document; rows without one are classes of their own with a null class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import load, map_batches, stored
from fleetlake.llm.graph import connected_groups
from fleetlake.llm.words import mix, sliced_words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 32
BAND_ROWS = 5
SAMPLED = 20_000
FREQUENT = 5
FEW_LINKS = 100

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of every ``size`` neighbouring words; of all words where there are fewer."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for place in range(size):
        total = total * _GOLDEN + words[place : place + len(total)]
    return mix(total)


def signatures(elements: np.ndarray, weights: np.ndarray, text: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """ProbMinHash of weighted sets, a row per text: the element that arrives first at each register."""
    first, owner = np.full(n_texts * registers, np.inf), np.zeros(n_texts * registers, np.uint64)
    latest, time, draw = np.zeros(n_texts), np.zeros(len(elements)), np.zeros(1, np.uint64)
    while len(elements):
        draw = draw + _GOLDEN
        random = mix(elements + draw)
        time = time - np.log(((random >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weights
        register = text * registers + (mix(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = time == first[register]
        owner[register[won]] = elements[won]
        waiting = np.flatnonzero(np.bincount(text))
        latest[waiting] = first.reshape(n_texts, registers)[waiting].max(axis=1)
        active = time < latest[text]
        elements, weights, time, text = elements[active], weights[active], time[active], text[active]
    return owner.reshape(n_texts, registers)


def _sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Band hashes and sorted shingle set of each text of ``(doc_id, content, text)`` rows."""
    bands, sets = [], []
    for low, high, words in sliced_words(batch.column(2)):
        bounds = np.searchsorted(words.text, np.arange(high - low + 1))
        found = [np.unique(shingles(words.hash[i:j]), return_counts=True) for i, j in zip(bounds, bounds[1:])]
        sizes = [len(elements) for elements, _ in found]
        elements, counts = (np.concatenate(column) for column in zip(*found))
        text = np.repeat(np.arange(high - low), sizes)
        owners = signatures(elements, 1 + np.log(counts), text, high - low, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
        total = np.tile(np.arange(BANDS, dtype=np.uint64) * _GOLDEN, (high - low, 1))
        for row in range(BAND_ROWS):
            total = mix(total + owners[:, :, row])
        bands += [row if size else row[:0] for row, size in zip(total.view(np.int64), sizes)]
        # Sorted hashes have sorted upper halves, which are enough to tell the shingles of two texts apart.
        sets += [(one >> np.uint64(32)).astype(np.uint32).tobytes() for one, _ in found]
    return pa.record_batch([batch.column(0), batch.column(1), pa.array(bands, pa.list_(pa.int64())), pa.array(sets, pa.binary())], ["doc_id", "content", "bands", "shingles"])


def _similar(batch: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """The ``(a, b)`` pairs whose shingle sets are similar enough."""
    keep = []
    for one, two in zip(batch.column(2), batch.column(3)):
        x, y = np.frombuffer(one.as_buffer(), np.uint32), np.frombuffer(two.as_buffer(), np.uint32)
        both = len(x) + len(y)
        likely = min(len(x), len(y)) >= threshold * max(len(x), len(y))
        common = both - len(np.unique(np.concatenate([x, y]))) if likely else 0
        keep.append(common >= threshold * (both - common))
    return pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _mixed(members: DataFrame) -> DataFrame:
    """Members of the buckets that hold more than one class."""
    buckets = members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    return stored(members.join(buckets.select("bucket"), "bucket"), "buckets")


def _relabelled(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with each ``root`` replaced by the root of its group, if it has one."""
    found = groups.select(F.col("id").alias("root"), F.col("root").alias("new_root"))
    return rows.join(found, "root", "left").withColumn("root", F.coalesce("new_root", "root")).drop("new_root")


def _candidates(members: DataFrame, seed: int) -> DataFrame:
    """``(a, root_a, b, root_b)``: members and the leader of another class that they are to be compared with.

    The leader comes from the class with most members in the bucket, so that a large
    class is not compared again for every document that is not in it yet.
    """
    chosen = F.min(F.struct(F.xxhash64(F.lit(seed), "doc_id").alias("tie"), "doc_id")).alias("one")
    classes = members.groupBy("bucket", "root").agg(F.count("doc_id").alias("n"), chosen)
    leaders = classes.groupBy("bucket").agg(F.max(F.struct("n", "one.tie", "root", "one.doc_id")).alias("leader"))
    pairs = members.join(leaders, "bucket").filter("root != leader.root")
    return pairs.select(F.col("doc_id").alias("a"), F.col("root").alias("root_a"), F.col("leader.doc_id").alias("b"), F.col("leader.root").alias("root_b")).distinct()


def _links(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The ``(a, b)`` classes of those candidate pairs that are similar enough."""
    compared = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b").select("root_a", "root_b", "set_a", "set_b")
    return stored(map_batches(compared, lambda batch: _similar(batch, threshold), "a bigint, b bigint"), "links")


def _frequent_shingles(sets: DataFrame) -> np.ndarray:
    """Shingles that several texts of a sample have, rarest first. They steer the order only, never the result."""

    def elements(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Shingles of one batch with their number of texts."""
        found, counts = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), return_counts=True)
        return pa.record_batch([pa.array(found), pa.array(counts)], ["shingle", "n"])

    sample = sets.select("shingles").sample(min(1.0, SAMPLED / max(1, sets.count())), seed=1)
    counted = map_batches(sample, elements, "shingle int, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counted.filter(F.col("n") >= FREQUENT).toArrow().sort_by([("n", "ascending"), ("shingle", "ascending")])
    return found["shingle"].to_numpy().astype(np.int32)


def _set_starts(sets: DataFrame, threshold: float) -> DataFrame:
    """``(shingle, root, doc_id, at, size)`` of the shingles that may be the first common one of two similar sets."""
    frequent = _frequent_shingles(sets)
    by_value = np.argsort(frequent)
    values = frequent[by_value]

    def starts(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Starts of the sets of ``(doc_id, root, shingles)`` rows."""
        parts, places, sizes = [np.empty(0, np.int32)], [np.empty(0, np.int32)], []
        for one in batch.column(2):
            found = np.frombuffer(one.as_buffer(), np.int32)
            rank = np.full(len(found), -1)
            if len(values):
                at = np.minimum(np.searchsorted(values, found), len(values) - 1)
                rank = np.where(values[at] == found, by_value[at], -1)
            length = len(found) - int(np.ceil(threshold * len(found) - 1e-6)) + 1
            parts.append(found[np.lexsort((found, rank))[:length]])
            places.append(np.arange(len(parts[-1]), dtype=np.int32))
            sizes.append(len(found))
        rows = np.repeat(np.arange(len(sizes)), [len(part) for part in parts[1:]])
        columns = [pa.array(np.concatenate(parts)), batch.column(1).take(pa.array(rows)), batch.column(0).take(pa.array(rows))]
        columns += [pa.array(np.concatenate(places)), pa.array(np.array(sizes, np.int32)[rows])]
        return pa.record_batch(columns, ["shingle", "root", "doc_id", "at", "size"])

    return map_batches(sets, starts, "shingle int, root bigint, doc_id bigint, at int, size int")


def _remaining_pairs(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``(a, root_a, b, root_b)``: every pair of different classes that can be similar enough.

    Classes are matched first, by the bounds of their members, so members of one
    large class never meet each other.
    """
    left = stored(members.select("doc_id", "root").distinct().join(sets, "doc_id"), "left-sets")
    starts = stored(_set_starts(left, threshold), "set-starts")
    least_common = threshold / (1 + threshold)
    bounds = starts.groupBy("shingle", "root").agg(F.max(F.col("size") - F.col("at")).alias("rest"), F.min("size").alias("low"), F.max("size").alias("high"))
    one, two = bounds.toDF("shingle", "root_a", "rest_a", "low_a", "high_a"), bounds.toDF("shingle", "root_b", "rest_b", "low_b", "high_b")
    classes = one.join(two, "shingle").filter(
        (F.col("root_a") < F.col("root_b"))
        & (F.least("rest_a", "rest_b") + 1e-6 >= least_common * (F.col("low_a") + F.col("low_b")))
        & (F.col("high_a") + 1e-6 >= threshold * F.col("low_b"))
        & (F.col("high_b") + 1e-6 >= threshold * F.col("low_a"))
    )
    pairs = (
        stored(classes.select("shingle", "root_a", "root_b"), "class-pairs")
        .join(starts.toDF("shingle", "root_a", "a", "at_a", "size_a"), ["shingle", "root_a"])
        .join(starts.toDF("shingle", "root_b", "b", "at_b", "size_b"), ["shingle", "root_b"])
    )
    enough = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b")) + 1e-6 >= least_common * (F.col("size_a") + F.col("size_b"))
    return pairs.filter(enough).select("a", "root_a", "b", "root_b").distinct()


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id)`` of every row; a class is named after its smallest ``doc_id``."""
    text = F.coalesce("text", F.lit(""))
    named = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.md5(text.cast("binary")).alias("content"), text.alias("text"))
    sketches = stored(map_batches(named, _sketch, "doc_id bigint, content string, bands array<bigint>, shingles binary"), "sketches")
    copies = sketches.groupBy("content").agg(F.min("doc_id").alias("root"))
    firsts = copies.select(F.col("root").alias("doc_id")).distinct()
    banded = sketches.select("doc_id", "bands").join(firsts, "doc_id", "left_semi")
    members = _mixed(banded.select("doc_id", F.col("doc_id").alias("root"), F.explode("bands").alias("bucket")).distinct())

    sets = stored(sketches.select("doc_id", "shingles").join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "sets")

    seed, few = 0, False
    while not few and not members.isEmpty():
        links = _links(_candidates(members, seed), sets, threshold)
        few = links.count() * FEW_LINKS < members.count()
        if not links.isEmpty():
            groups = connected_groups(links.distinct())
            members, copies = _mixed(_relabelled(members, groups)), _relabelled(copies, groups)
        seed += 1
    if not members.isEmpty():
        links = _links(_remaining_pairs(members, sets, threshold), sets, threshold)
        if not links.isEmpty():
            copies = _relabelled(copies, connected_groups(links.distinct()))

    return sketches.select("doc_id", "content").join(copies, "content").select("doc_id", F.col("root").alias("class_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document of ``documents``."""
    return near_duplicate_classes(load(spark, tables_dir, "documents"))
