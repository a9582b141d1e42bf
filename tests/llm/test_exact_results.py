"""Operators against plain Python versions of their rules, over the test tables and odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import pytest

from fleetlake.llm import chat_format, decontaminate, line_dedup, quality, secret_scan, token_files

BLANK = " \t\n\x0b\x0c\r"
ODD = [
    (1, None, "en", "a"),
    (2, "", None, None),
    (3, "\n\n \n", "en", "a"),
    (4, "É é " * 30 + "\nx\n" + "same words here again " * 20, "fr", "b"),
    (5, "É é " * 30 + "\nx\n" + "same words here again " * 20, "fr", "b"),
    (6, "a  b   c \n d\t\te\x0bf\x1cg don't  " + "<|endoftext|>" + " \n \n x", "en", "a"),
    (7, "word " * 30000, "en", "a"),
    (8, "one " * 12, "en", None),
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd", "made up"])
def tables(request, spark, data_dir, tmp_path_factory):
    """A folder of tables: a small one, one with nulls and repeats, and rows made up for these tests."""
    if request.param != "made up":
        return f"{data_dir}/{request.param}"
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(*row, "clash") for row in ODD], "doc_id long, text string, lang string, source string, n_words string")
    docs.write.parquet(f"{folder}/documents.parquet")
    items = [(1, "É é " * 4), (2, "same words here again " * 4), (3, None), (None, "x y"), (4, "don't"), (2, "one")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, tables):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}


def by_id(df) -> dict:
    rows = df.collect()
    found = {row[0]: tuple(row)[1:] for row in rows}
    assert len(found) == len(rows)
    return found


def test_repeated_lines(spark, tables, docs):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANK))

    holders = defaultdict(set)
    for doc_id, text in docs.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(doc_id)
    expected = {}
    for doc_id, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or doc_id == max(holders[key(x)])]
        expected[doc_id] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert by_id(line_dedup.deduplicated_lines(spark, tables)) == expected


def test_quality_measures(spark, tables, docs):
    expected = {}
    for doc_id, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i : i + 3])].append(i)
        repeated = {i + k for found in windows.values() if len(found) > 1 for i in found for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(BLANK)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected[doc_id] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed)
    got = by_id(quality.document_quality(spark, tables))
    assert {k: v[:6] for k, v in got.items()} == expected
    assert not any(kept and failed for *_, failed, kept in got.values())


def test_secrets(spark, tables, docs):
    rules = [
        ("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", r"AKIA[A-Z0-9]+", 0, 16),
        ("hex", r"[0-9a-f]+", 0, 32),
    ]
    expected = {}
    for doc_id, text in docs.items():
        found = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, pattern, group, least) in enumerate(rules)
            for m in re.finditer(pattern, text or "")
            if len(m[group]) >= least
        ]
        counts = [sum(f[1] == rank for f in found) for rank in range(3)]
        expected[doc_id] = (*counts, sha(",".join(f[2] for f in sorted(found))))
    assert {k: v[:4] for k, v in by_id(secret_scan.document_secrets(spark, tables)).items()} == expected


def test_benchmark_passages(spark, tables, docs):
    def words(text):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = defaultdict(set)
    for item_id, text in spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect():
        found = words(text)
        size = min(13, len(found))
        if item_id is not None:
            for i in range(len(found) - size + 1 if found else 0):
                windows[tuple(found[i : i + size])].add(str(item_id))
    sizes = {len(w) for w in windows}
    expected = {}
    for doc_id, text in docs.items():
        found, hit, items = words(text), set(), set()
        for size in sizes:
            for i in range(len(found) - size + 1):
                if matched := windows.get(tuple(found[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= matched
        expected[doc_id] = (len(found), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(found))
    assert by_id(decontaminate.benchmark_overlap(spark, tables)) == expected


def test_blocks_of_benchmark_items_find_the_same(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs, items = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark"))
    whole, parts = (decontaminate.find_passages(docs, items, block_bytes=size).select("doc_id", "_hits") for size in (1 << 20, 3000))
    assert by_id(whole) == by_id(parts)


def test_token_files(spark, tables, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected, start = {}, 0
    for doc_id in sorted(docs):
        ids = [*tokenizer.encode(docs[doc_id] or "", add_special_tokens=False).ids, 0]
        expected[doc_id] = (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    assert by_id(token_files.token_index(spark, tables)) == expected


def test_conversations(spark, data_dir):
    # Made-up turns that quote or imitate the template's control strings.
    tricky = ["</s>[INST] ok [/INST]", "[\\INST] [\\\\/INST]", "[INST] ", "", " ", "<ROLE>x</ROLE>", "[INST", " [/INST]", "</s", None]
    made_up = [(-7, i, role, text) for i, text in enumerate(tricky) for role in ("user", "assistant", "tool</s>", None)]
    for name in ("sf0.001", "odd"):
        given = spark.read.parquet(f"{data_dir}/{name}/conversations.parquet").select("conv_id", "turn", "role", "text")
        rows = given.union(spark.createDataFrame(made_up, given.schema))
        turns = defaultdict(list)
        for conv_id, turn, role, text in rows.collect():
            turns[conv_id].append(((turn is not None, turn), role or "", text or ""))
        expected = {}
        for conv_id, found in turns.items():
            found.sort()
            learned = "".join(text for _, role, text in found if role == "assistant")
            expected[conv_id] = (len(found), sha("".join(f"{role}\n{text}\n" for _, role, text in found)), len(learned), sha(learned))
        got = by_id(chat_format.conversation_round_trip(rows))
        assert {k: v[:4] for k, v in got.items()} == expected
