"""The corpus stages over rows without a ``doc_id`` and rows that repeat one."""

from __future__ import annotations

import random

import corpus_pipeline


def made_up_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(80))


def test_rows_with_null_and_repeated_ids_pass_every_stage(spark, data_dir):
    texts = {seed: made_up_text(seed) for seed in range(8)}
    # Ids and the made-up text of each row: different texts under no id and under one id, and copies.
    given = [(None, 0), (None, 1), (7, 2), (7, 3), (7, 3), (7, 3), (8, 4), (9, 4), (None, 4), (10, 5), (None, 6), (None, 6)]
    rows = [(doc_id, texts[seed], "en", "site", len(texts[seed])) for doc_id, seed in given]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    tables = f"{data_dir}/sf0.001"
    once = sorted([(None, 0), (None, 1), (7, 2), (7, 3), (8, 4), (10, 5), (None, 6)], key=str)
    seeds = {text: seed for seed, text in texts.items()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "test-stage")
        left = sorted(((r.doc_id, seeds[r.text]) for r in docs.collect()), key=str)
        assert left == (sorted(given, key=str) if name in ("quality rules", "line dedup") else once), name
    encoded = corpus_pipeline.encode(spark, docs, tables).collect()
    assert sorted((str(r.doc_id) for r in encoded)) == sorted(str(doc_id) for doc_id, _ in once)
