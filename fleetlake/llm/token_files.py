"""Token id files: documents encoded to ids and stored as Re-Pair grammars.

Documents are laid out in ascending ``doc_id`` order and cut into shards of whole
documents. Within a shard the pairs of neighbouring ids found most often are
replaced by new symbols, again and again, until no pair is frequent. A shard is
one row of a Parquet table:

* ``part``, ``shard``: its place in the order
* ``doc_ids``, ``doc_ends``: its documents and where each ends, in ids
* ``symbols``: what is left of the sequence, little-endian unsigned 16- or 32-bit
* ``rules``: pairs of unsigned 32-bit symbols; rule k stands for symbol ``base + k``
* ``lengths``: how many ids each rule stands for (unsigned 32-bit)

With the lengths a reader finds the symbols that cover one document and expands
only those (:func:`read_document`).

Null texts are empty. Every document ends with the id 0. Rows that repeat a
``doc_id`` stay side by side; rows without one come first.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import load, stored, text_slices

END_ID = 0
SHARD_IDS = 1 << 18
MIN_PAIRS = 64
CACHE_WORDS = 1_000_000

SHARDS = (
    "part int, shard int, n_ids bigint, base int, doc_ids array<bigint>, doc_ends array<bigint>, "
    "symbols binary, rules binary, lengths binary"
)
_SPACE_AFTER_BLANK = re.compile(r" (?<=\s )")
_WORD_START = re.compile(r"(?<=\S) ")


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each different word once.

    The tokenizer never joins a character to white space after it, so a text may
    be cut before a space that follows another character, and the ids of the
    pieces are the ids of the text.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # A text that spells out a special token holds ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        # A byte-level vocabulary writes the space as this letter.
        vocabulary = self.tokenizer.get_vocab()
        self.has_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.has_space[[i for token, i in vocabulary.items() if "\u0120" in token]] = True

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        pieces = [(_WORD_START.split if text.startswith(" ") or _SPACE_AFTER_BLANK.search(text) else _split)(text) for text in texts]
        heads = self._ids([words.pop(0) for words in pieces])
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        self._learn(set().union(*pieces).difference(self.known))
        find = self.known.__getitem__
        return [np.frombuffer(head + b"".join(map(find, words)), "<u4") for head, words in zip(heads, pieces)]

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces, each with the space before it.

        Pieces whose only space is that one go to the tokenizer as one text: there, too,
        they may be cut before their spaces, so each starts at an id that holds a space.
        """
        joined = [piece for piece in pieces if piece and " " not in piece and not piece[-1].isspace()]
        ids = self._ids([" " + " ".join(joined)])[0] if joined else b""
        starts = np.flatnonzero(self.has_space[np.frombuffer(ids, "<u4")])
        if len(starts) == len(joined):
            bounds = [*(4 * starts).tolist(), len(ids)]
            self.known.update(zip(joined, map(ids.__getitem__, map(slice, bounds, bounds[1:]))))
        if len(starts) != len(joined) or len(joined) < len(pieces):
            rest = list(pieces.difference(self.known))
            self.known.update(zip(rest, self._ids([f" {piece}" for piece in rest])))

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", one.ids).tobytes() for one in found]


@lru_cache(maxsize=1)
def _shared_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python worker, whose known words serve all tasks that it runs."""
    return WordEncoder(tokenizer_json)


def _split(text: str) -> list[str]:
    return text.split(" ")


def compress(ids: np.ndarray, base: int, min_pairs: int = MIN_PAIRS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: ``(symbols, rules, lengths)`` of an id sequence.

    Each pass replaces many frequent pairs at once. They are chosen so that no
    symbol ends one pair and starts another, hence their occurrences never overlap;
    a pair of equal symbols is replaced at every second place of a run.
    """
    symbols, rules, lengths = ids.astype(np.uint32), [np.empty((0, 2), np.uint64)], np.ones(0, np.uint64)
    while len(symbols) > 1:
        # Pairs are first counted by an 18-bit hash, which rules most of them out.
        slots = ((symbols[:-1] * np.uint32(0x9E3779B1) ^ symbols[1:]) * np.uint32(0x85EBCA77) >> np.uint32(14)).astype(np.int64)
        often = np.flatnonzero((np.bincount(slots, minlength=1 << 18) >= min_pairs)[slots])
        pairs = symbols[often].astype(np.uint64) << np.uint64(32) | symbols[often + 1]
        found, counts = np.unique(pairs, return_counts=True)
        starts, ends, chosen = set(), set(), []
        for pair in found[np.argsort(-counts, kind="stable")][: int((counts >= min_pairs).sum())].tolist():
            left, right = pair >> 32, pair & 0xFFFFFFFF
            if left not in ends and right not in starts and (left != right or left not in starts and right not in ends):
                starts.add(left)
                ends.add(right)
                chosen.append(pair)
        if not chosen:
            break
        new = np.sort(np.array(chosen, np.uint64))
        first = base + len(lengths)
        at = np.minimum(np.searchsorted(new, pairs), len(new) - 1)
        chosen = new[at] == pairs
        hit, at = often[chosen], at[chosen]
        # Only pairs of equal symbols can follow each other directly: a run of them.
        heads = np.flatnonzero(np.diff(hit, prepend=-2) > 1)
        even = (hit - np.repeat(hit[heads], np.diff(np.append(heads, len(hit))))) % 2 == 0
        symbols[hit[even]] = at[even] + first
        left = np.ones(len(symbols), bool)
        left[hit[even] + 1] = False
        symbols = symbols[left]
        sides = np.stack([new >> np.uint64(32), new & np.uint64(0xFFFFFFFF)], axis=1)
        rules.append(sides)
        lengths = np.concatenate([lengths, _lengths(sides, lengths, base).sum(axis=1)])
    return symbols, np.concatenate(rules), lengths


def _lengths(symbols: np.ndarray, lengths: np.ndarray, base: int) -> np.ndarray:
    """How many ids each symbol stands for."""
    return np.concatenate([np.ones(1, np.uint64), lengths])[np.maximum(symbols.astype(np.int64) - base + 1, 0)]


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """Ids that a symbol sequence stands for."""
    rules, used = rules.astype(np.int64), np.zeros(base + len(rules), bool)
    used[symbols] = True
    different = np.flatnonzero(used)
    # Each different symbol is expanded once; owner tells whose ids they are.
    ids, owner = different, np.arange(len(different))
    while (compound := ids >= base).any():
        width = 1 + compound
        at = np.cumsum(width) - width
        out = np.repeat(ids, width)
        out[at[compound]] = rules[ids[compound] - base, 0]
        out[at[compound] + 1] = rules[ids[compound] - base, 1]
        ids, owner = out, np.repeat(owner, width)
    place = np.cumsum(used) - 1
    lengths = np.bincount(owner, minlength=len(different))
    found = place[symbols]
    width = lengths[found]
    ends = np.cumsum(width)
    shift = (np.cumsum(lengths) - lengths)[found] - ends + width
    return ids[np.repeat(shift, width) + np.arange(ends[-1] if len(ends) else 0)]


def _shard(part: int, shard: int, docs: list[tuple[int, np.ndarray]], base: int) -> tuple:
    ends = np.cumsum([len(ids) for _, ids in docs])
    symbols, rules, lengths = compress(np.concatenate([ids for _, ids in docs]), base)
    narrow = "<u2" if base + len(rules) <= 1 << 16 else "<u4"
    return (
        part, shard, int(ends[-1]), base, [doc_id for doc_id, _ in docs], ends.tolist(),
        symbols.astype(narrow).tobytes(), rules.astype("<u4").tobytes(), lengths.astype("<u4").tobytes(),
    )


def _arrays(shard: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, rules and lengths of a stored shard."""
    rules = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    narrow = "<u2" if shard["base"] + len(rules) <= 1 << 16 else "<u4"
    return np.frombuffer(shard["symbols"], narrow), rules, np.frombuffer(shard["lengths"], "<u4")


def read_document(shard: dict, position: int) -> np.ndarray:
    """Ids of one document of a shard, expanding only the symbols that cover it."""
    symbols, rules, lengths = _arrays(shard)
    start, end = ([0, *shard["doc_ends"]])[position], shard["doc_ends"][position]
    upto = np.cumsum(_lengths(symbols, lengths, shard["base"]))
    first, last = np.searchsorted(upto, start, "right"), np.searchsorted(upto, end, "left")
    before = int(upto[first - 1]) if first else 0
    return expand(symbols[first : last + 1], rules, shard["base"])[start - before : end - before]


def write_shards(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Shard rows of ``(doc_id, text)`` documents, in ascending ``doc_id`` order by ``part`` and ``shard``."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode one range of documents and cut it into shards."""
        encoder, part = _shared_encoder(tokenizer_json), TaskContext.get().partitionId()
        base, waiting, size = encoder.tokenizer.get_vocab_size(), [], 0
        shards = count()
        schema = _shard_schema()

        def batch() -> pa.RecordBatch:
            """The waiting documents as one shard."""
            return pa.record_batch([pa.array([value], f.type) for value, f in zip(_shard(part, next(shards), waiting, base), schema)], schema=schema)

        for doc_id, ids in _encoded(batches, encoder):
            waiting.append((doc_id, ids))
            size += len(ids)
            if size >= SHARD_IDS:
                yield batch()
                waiting, size = [], 0
        if waiting:
            yield batch()

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(pack, SHARDS)


def _encoded(batches: Iterable[pa.RecordBatch], encoder: WordEncoder) -> Iterator[tuple[int, np.ndarray]]:
    """Ids of each document with the end id, encoding a few documents at a time."""
    for batch in batches:
        for piece in text_slices(batch, 1):
            for doc_id, ids in zip(piece.column(0).to_pylist(), encoder.encode(piece.column(1).to_pylist())):
                yield doc_id, np.append(ids, np.uint32(END_ID))


def _shard_schema() -> pa.Schema:
    longs = pa.list_(pa.int64())
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), longs, longs, pa.binary(), pa.binary(), pa.binary()]
    return pa.schema(list(zip([field.split()[0] for field in SHARDS.split(", ")], kinds)))


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place, length and checksum of the documents of ``(start, shard columns)`` rows."""
    for batch in batches:
        for shard in batch.to_pylist():
            symbols, rules, _ = _arrays(shard)
            ids = expand(symbols, rules, shard["base"]).astype("<u4")
            ends = shard["doc_ends"]
            starts = [0, *ends[:-1]]
            columns = [
                pa.array(shard["doc_ids"], pa.int64()),
                pa.array([shard["start"] + start for start in starts], pa.int64()),
                pa.array([end - start for start, end in zip(starts, ends)], pa.int64()),
                pa.array([zlib.crc32(ids[start:end]) for start, end in zip(starts, ends)], pa.int64()),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_index(shards: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every stored document.

    A shard's start is the ids of all parts before its own plus the ids before
    it in its part, so no single task sums over all shards.
    """
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = F.coalesce(F.sum("part_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    order = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        shards.select("part", "shard", "n_ids")
        .withColumn("inside", F.coalesce(F.sum("n_ids").over(order), F.lit(0)))
        .join(parts.select("part", before.alias("before")), "part")
        .select("part", "shard", (F.col("before") + F.col("inside")).alias("start"))
    )
    placed = shards.join(places, ["part", "shard"])
    return placed.select("start", "base", "doc_ids", "doc_ends", "symbols", "rules", "lengths").mapInArrow(
        _checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def token_index(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write ``documents`` as token files and return what they read back as.

    ``tokenizer`` is the path of a tokenizer file, by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        shards = write_shards(load(spark, tables_dir, "documents"), file.read())
    return read_index(stored(shards, "tokens"))
