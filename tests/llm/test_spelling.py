"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fleetlake.llm import spelling


def one_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int], lead: int = 10) -> dict[str, tuple]:
    """Form, root, count, near words and the form's count of each word."""
    near = {a: [b for b in counts if one_apart(a, b)] for a in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda b: (-counts[b], b), default=None)
        forms[word] = best if best and counts[best] >= lead * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {w: (forms[w], root(w), counts[w], len(near[w]), forms[w] and counts[forms[w]]) for w in counts}


def found(df) -> dict[str, tuple]:
    rows = df.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def made_up_words(seed: int) -> dict[str, int]:
    """Random words, their misspellings and a chain of ever more frequent forms."""
    rng = random.Random(seed)
    counts = {"aaaaaaa": 3, "aaaaaaaa": 30, "aaaaaaaab": 300, "aaaaaaaabb": 3000, "aaaaaaabbb": 30000, "aaaaaaabbbb": 300000, "zzzzzzz": 5}
    for _ in range(60):
        word = "".join(rng.choice("abcéß") for _ in range(rng.randint(7, 12)))
        counts[word] = rng.randint(2, 500)
        for _ in range(3):
            i = rng.randrange(len(word))
            counts[word[:i] + rng.choice(["", "a", "é", word[i] * 2]) + word[i + 1 :]] = rng.randint(2, 50)
    return {word: n for word, n in counts.items() if len(word) >= 7}


@pytest.mark.parametrize("filter_bytes", [spelling.FILTER_BYTES, 1])
def test_forms_match_a_comparison_of_all_words(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(spelling, "SEGMENT", 64)
    counts = made_up_words(1)
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert found(spelling.spelling_forms(vocabulary, filter_bytes=filter_bytes)) == expected(counts)


def test_words_of_odd_texts(spark):
    texts = [None, "", "x", "Straßen straßen STRASSEN ÀÉÎÕÜ×÷ÿ àéîõü×÷ÿ", "straßen-strasen strassen", "longword " * 5000, "longwodr1longword"]
    docs = spark.createDataFrame([(None, text, "n", "word") for text in texts * 2], "doc_id bigint, text string, n string, word string")
    counts = Counter(word for text in texts * 2 if text for word in re.findall("[A-Za-zÀ-ÿ]+", spelling.lower_ascii(text)))
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    assert found(spelling.spelling_variants(docs)) == expected(counts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert spelling.spelling_variants(docs).count() == 0
