"""Repeated byte strings against a count of every string of the corpus."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from fleetlake.llm import repeated_bytes

SCHEMA = "doc_id bigint, text string, row string, spans string"


def expected(texts: list[str | None], length: int, keep_first: bool) -> list[tuple]:
    """Counts and remaining bytes of each text, from a table of all strings."""
    data = [(text or "").encode() for text in texts]
    places = collections.defaultdict(list)
    for i, text in enumerate(data):
        for start in range(len(text) - length + 1):
            places[text[start : start + length]].append((i, start))
    gone = [bytearray(len(text)) for text in data]
    for found in places.values():
        for i, start in found[1 if keep_first else 0 :] if len(found) > 1 else []:
            gone[i][start : start + length] = b"\1" * length
    rows = []
    for text, mask in zip(data, gone):
        runs = sum(1 for k, bit in enumerate(mask) if bit and (k == 0 or not mask[k - 1]))
        rows.append((len(text), sum(mask), runs, bytes(b for b, bit in zip(text, mask) if not bit)))
    return rows


def made_up_texts(seed: int) -> list[str | None]:
    """Random texts with shared passages, runs of one letter, copies and empty ones."""
    rng = random.Random(seed)
    shared = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(20, 90))) for _ in range(6)]
    texts: list[str | None] = [None, "", "short", "x" * 300, "x" * 170, "ab" * 100]
    for _ in range(40):
        parts = [rng.choice(shared) if rng.random() < 0.4 else "".join(rng.choice("abcdefgh é") for _ in range(rng.randint(1, 60))) for _ in range(rng.randint(1, 6))]
        texts.append("".join(parts))
    return texts + texts[10:20]


@pytest.mark.parametrize("length,keep_first,block_bytes", [(20, False, 4 << 20), (20, True, 4 << 20), (20, False, 300), (25, True, 300), (7, False, 1000)])
def test_removed_bytes_match_a_count_of_all_strings(spark, length, keep_first, block_bytes):
    texts = made_up_texts(length)
    docs = spark.createDataFrame([(i, text, "row", "spans") for i, text in enumerate(texts)], SCHEMA).repartition(5)
    found = repeated_bytes.remove_repeats(docs, length, keep_first, block_bytes).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == expected(texts, length, keep_first)


def test_long_texts_are_cut_into_slices(spark, monkeypatch):
    texts = made_up_texts(3)
    texts.append("".join(texts[6:]))
    data = [(text or "").encode() for text in texts]
    monkeypatch.setattr(repeated_bytes, "SLICE_BYTES", 100)
    import numpy as np

    offsets = np.append(0, np.cumsum([len(text) for text in data]))
    text, start, strings, *_ = repeated_bytes.find_fragments(np.frombuffer(b"".join(data), np.uint8), offsets, 20)
    covered = sorted((t, s + k) for t, s, n in zip(text.tolist(), start.tolist(), strings.tolist()) for k in range(n))
    assert covered == [(t, s) for t, body in enumerate(data) for s in range(len(body) - 19)]


def test_rows_without_or_with_repeated_ids_are_documents_of_their_own(spark):
    body = "a passage of some length that two rows have in common"
    docs = spark.createDataFrame([(None, body), (None, body), (5, "nothing in common here at all, really"), (5, body)], "doc_id bigint, text string")
    found = repeated_bytes.remove_repeats(docs, 20).collect()
    assert sorted(r.n_removed for r in found) == [0, 0, len(body), len(body)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert repeated_bytes.remove_repeats(docs).count() == 0


def test_documents(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    left = expected([r.text for r in rows], 200, keep_first=False)
    found = repeated_bytes.unrepeated_documents(spark, sf0001).collect()
    wanted = sorted((r.doc_id, n, removed, spans, hashlib.sha256(kept).hexdigest()) for r, (n, removed, spans, kept) in zip(rows, left))
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found) == wanted
