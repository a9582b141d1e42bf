"""Encode texts with the pieces of a SentencePiece model, relationally.

A text is cut into words where no piece could cross the cut: before spaces, and
between letters, digits and signs. The words that make up most of the text are
counted first, and each of them is encoded once:

1. its substrings up to the length of the longest piece are exploded,
2. an equi-join with the piece table leaves the edges of the word's lattice,
3. edges are grouped by word and folded into a path with Spark's ``aggregate``.

For unigram models, which score pieces by log probability, the fold goes from left
to right and keeps the best path to each position (Viterbi). BPE models number
their merges instead: edges are then taken in that order, and one that joins
exactly two neighbouring parts of the word merges them. Both give the model's own ids.

Characters that no piece covers become byte pieces. A word is frequent if it comes
at least once in ``FREQUENT_BYTES`` of text on average, so there is a limit to how
many there are, whatever the size of the corpus. Every task gets their ids and
looks its texts up where they are: texts are never shuffled. Rare words, and those
of over ``MAX_WORD`` characters, are merged beside their text, which gives the same ids.

Null texts are empty and have no ids. Rows that repeat a ``doc_id`` or have none are
encoded one by one.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import load, map_batches, text_slices

MAX_WORD = 62
FREQUENT_BYTES = 8 << 20
CACHE_CHARACTERS = 4 << 20

_LETTER, _DIGIT, _SIGN = r"[^\x00-@\[-`{-\x7F]", "[0-9]", r"[\x00-\x1F!-/:-@\[-`{-\x7F]"
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
_BYTE_SCORE = -30.0


class PieceTable:
    """Pieces of a model with ``▁`` written as the space it stands for."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        self.bytes = [b""] * len(names)
        self.byte_ids = [processor.unk_id()] * 256
        self.pieces: list[tuple[str, int, float]] = []
        for i, name in enumerate(names):
            if processor.is_control(i) or processor.is_unknown(i):
                continue
            if processor.is_byte(i):
                value = int(_BYTE.fullmatch(name)[1], 16)
                self.byte_ids[value], self.bytes[i] = i, bytes([value])
                continue
            text = name.replace("▁", " ")
            self.bytes[i] = text.encode()
            self.pieces.append((text, i, processor.get_score(i)))
        self.merges = all(score == int(score) for _, _, score in self.pieces)
        self.longest = max(len(text) for text, _, _ in self.pieces)
        self.known = {text: (-score, i) for text, i, score in self.pieces}
        self.word = self._word_pattern()

    def _word_pattern(self) -> str:
        """Pattern of the words of a text, none of which shares a piece with its neighbour."""
        kinds = [re.compile(kind).match for kind in (_LETTER, _DIGIT, _SIGN)]
        joints = set()
        for text in self.known:
            for a, b in zip(text.lstrip(" "), text.lstrip(" ")[1:]):
                if [bool(kind(a)) for kind in kinds] != [bool(kind(b)) for kind in kinds]:
                    joints |= {a, b}
        joints = {c for c in joints if not c.isascii()} or joints
        if any(c.isascii() for c in joints):
            return " *[^ ]+| +"
        # Quotation marks and the like stand beside letters and signs in one piece, so they join both.
        joint = f"[{re.escape(''.join(sorted(joints)))}]" if joints else "(?!)"
        after = f"(?:{joint}+|(?<={joint})(?:{_LETTER}+|{_SIGN}+))*" if joints else ""
        return f" *(?:{_DIGIT}+|(?:{_LETTER}+|{_SIGN}+){after})| +"

    def with_bytes(self, ids: np.ndarray) -> np.ndarray:
        """``ids`` with every negative code point replaced by the pieces of its bytes."""
        if len(ids) and ids.min() >= 0:
            return ids
        return np.array([j for i in ids for j in ([i] if i >= 0 else [self.byte_ids[b] for b in chr(-i).encode()])], np.int32)

    def encode_word(self, word: str) -> np.ndarray:
        """Ids of one word of any length, by merging its best neighbours until none are left."""
        if not self.merges:
            return self._best_split(word)
        ends, starts = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        queue: list[tuple[float, int, int, int]] = []

        def offer(start: int) -> None:
            """Queue the part at ``start`` with the one after it, if they make a piece."""
            middle = ends[start]
            if start >= 0 and middle < len(word) and (found := self.known.get(word[start : ends[middle]])):
                heapq.heappush(queue, (found[0], start, middle, ends[middle]))

        for start in range(len(word)):
            offer(start)
        gone = set()
        while queue:
            _, start, middle, end = heapq.heappop(queue)
            if start in gone or ends[start] != middle or ends[middle] != end:
                continue
            gone.add(middle)
            ends[start] = end
            if end < len(word):
                starts[end] = start
            offer(start)
            if start:
                offer(starts[start])
        ids, at = [], 0
        while at < len(word):
            found = self.known.get(word[at : ends[at]])
            ids.append(found[1] if found else -ord(word[at]))
            at = ends[at]
        return np.array(ids, np.int64)

    def _best_split(self, word: str) -> np.ndarray:
        """Ids of the pieces with the highest total score."""
        best = [(0.0, 0, 0)]
        for end in range(1, len(word) + 1):
            ways = [(best[end - 1][0] + _BYTE_SCORE, end - 1, -ord(word[end - 1]))]
            for start in range(max(0, end - self.longest), end):
                if found := self.known.get(word[start:end]):
                    ways.append((best[start][0] - found[0], start, found[1]))
            best.append(max(ways))
        ids, at = [], len(word)
        while at:
            ids.append(best[at][2])
            at = best[at][1]
        return np.array(ids[::-1], np.int64)

    def decode(self, ids) -> str:
        """Text of an id sequence, without the space put before its first word."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode(errors="replace")[1:]


def _best_path(edges: Column) -> Column:
    """Ids of the best path over edges sorted by end: the state holds the best way to each position so far."""
    start = F.array(F.struct(F.lit(0.0).alias("score"), F.array().cast("array<int>").alias("ids")))

    def step(best: Column, edge: Column) -> Column:
        """Keep the better way to the edge's end, which is the last position or the next."""
        before = best[edge["start"]]
        way = F.struct((before["score"] + edge["score"]).alias("score"), F.concat(before["ids"], F.array(edge["id"])).alias("ids"))
        new = F.size(best) == edge["end"]
        better = way["score"] > F.element_at(best, -1)["score"]
        return F.when(new, F.concat(best, F.array(way))).when(better, F.concat(F.slice(best, 1, edge["end"]), F.array(way))).otherwise(best)

    return F.aggregate(edges, start, step, lambda best: F.element_at(best, -1)["ids"])


def _merged(edges: Column, size: Column) -> Column:
    """Ids of a word after merging along its edges, in the order of the model's merges.

    The state has a bit for each place where two parts of the word meet. An edge
    merges if it runs from one such place to another with exactly one in between.
    """
    full = F.call_function("shiftleft", F.lit(1).cast("bigint"), size) - 1 + F.call_function("shiftleft", F.lit(1).cast("bigint"), size)

    def step(places: Column, edge: Column) -> Column:
        """Take the place between the two parts away."""
        between = places.bitwiseAND(edge["inside"])
        joins = (places.bitwiseAND(edge["ends"]) == edge["ends"]) & (between != 0) & (between.bitwiseAND(between - 1) == 0)
        return F.when(joins, places - between).otherwise(places)

    def parts(places: Column) -> Column:
        """Edges from each remaining place to the next."""
        left = F.filter(edges, lambda e: (places.bitwiseAND(e["ends"]) == e["ends"]) & (places.bitwiseAND(e["inside"]) == 0))
        return F.transform(F.array_sort(F.transform(left, lambda e: F.struct(e["start"], e["id"]))), lambda e: e["id"])

    return F.aggregate(edges, full, step, parts)


def encode_words(words: DataFrame, table: PieceTable) -> DataFrame:
    """``(word, ids)`` of each different word."""
    spark = words.sparkSession
    # One row per piece of the model: a fixed vocabulary of a few megabytes.
    pieces = F.broadcast(spark.createDataFrame(table.pieces, "piece string, id int, score double"))
    size = F.length("word")
    starts = words.select("word").distinct().select("word", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
    ends = F.explode(F.sequence(F.col("start") + 1, F.least(size, F.col("start") + table.longest))).alias("end")
    spans = starts.select("word", "start", ends).withColumn("piece", F.col("word").substr(F.col("start") + 1, F.col("end") - F.col("start")))
    # A character without a piece stands as its negative code point until it is looked up.
    unknown = -F.ascii("piece")
    edges = (
        spans.join(pieces, "piece", "left")
        .filter("id is not null or end = start + 1")
        .select("word", "end", "start", F.coalesce("id", unknown).alias("id"), F.coalesce("score", F.lit(_BYTE_SCORE)).alias("score"))
    )
    if table.merges:
        start, end = [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(name)) for name in ("start", "end")]
        edge = F.struct((-F.col("score")).alias("rank"), "start", (start + end).alias("ends"), (end - start * 2).alias("inside"), "id")
        lattice = edges.groupBy("word").agg(F.sort_array(F.collect_list(edge)).alias("edges"))
        return lattice.select("word", _merged(F.col("edges"), F.length("word")).alias("ids"))
    lattice = edges.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("end", "start", "score", "id"))).alias("edges"))
    return lattice.select("word", _best_path(F.col("edges")).alias("ids"))


def frequent_words(docs: DataFrame, pattern: str) -> DataFrame:
    """``(word, n)`` of the words that come at least once in ``FREQUENT_BYTES`` of text on average."""
    split = re.compile(pattern).findall

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Words of one batch of texts; a word found once in so much text is left to its text."""
        found: Counter[str] = Counter()
        for text in batch.column(0).to_pylist():
            found.update(split(f" {text}") if text else ())
        words = [word for word, n in found.items() if n > 1 and len(word) <= MAX_WORD]
        return pa.record_batch([pa.array(words, pa.string()), pa.array([found[word] for word in words], pa.int64())], ["word", "n"])

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counted = map_batches(docs.select("text"), count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.filter(F.col("n") * FREQUENT_BYTES >= size)


def encode_texts(docs: DataFrame, table: PieceTable) -> DataFrame:
    """``(doc_id, ids, n_tokens, decodes)`` of every row; ``decodes`` tells whether the ids give back the text."""
    # Few rows but much work each, so they are dealt to all cores.
    frequent = frequent_words(docs, table.word).repartition(docs.sparkSession.sparkContext.defaultParallelism, "word")
    encoded = encode_words(frequent, table).toArrow()
    split = re.compile(table.word).findall

    def packed(ids: np.ndarray) -> bytes:
        """Ids of one word as 32-bit integers."""
        return table.with_bytes(ids).astype(np.int32).tobytes()

    shared = {word: packed(np.array(ids)) for word, ids in zip(encoded["word"].to_pylist(), encoded["ids"].to_pylist())}

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ids of one task's texts, which keeps the rare words that it has met."""
        known, held = dict(shared), 0
        for batch in batches:
            for rows in text_slices(batch, 1):
                texts = rows.column(1).to_pylist()
                words = [split(f" {text}") if text else [] for text in texts]
                new = set().union(*words).difference(known)
                known.update((word, packed(table.encode_word(word))) for word in new)
                ids = [np.frombuffer(b"".join(map(known.__getitem__, one)), np.int32) for one in words]
                decodes = [not text or table.decode(one.tolist()) == text for one, text in zip(ids, texts)]
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.record_batch([rows.column(0), lists, pa.array(np.diff(ends)), pa.array(decodes)], ["doc_id", "ids", "n_tokens", "decodes"])
                held += sum(map(len, new))
                if held > CACHE_CHARACTERS:
                    known, held = dict(shared), 0

    schema = "doc_id bigint, ids array<int>, n_tokens bigint, decodes boolean"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(look_up, schema)


def read_model(path: str | None = None) -> PieceTable:
    """Piece table of a model file, by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return PieceTable(file.read())


def document_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document of ``documents``."""
    return encode_texts(load(spark, tables_dir, "documents"), read_model(model))
