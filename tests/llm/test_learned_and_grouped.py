"""Near duplicates, repeated passages, piece encoding, languages, the line store and the ledger."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from fleetlake.llm import decontaminate, language_id, line_dedup, near_dedup, passage_dedup, piece_encoding, quality, secret_scan, token_files

SCHEMA = "doc_id long, text string, content string"


def made_up_words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies and edits of one, a passage shared by others, and odd rows."""
    base, passage = made_up_words(1, 300), made_up_words(2, 70)
    found = {0: " ".join(base), 1: " ".join(base)}
    for i in range(2, 30):
        edited = list(base)
        edited[i * 9] = "changed"
        found[i] = " ".join(edited)
    for i in range(30, 40):
        own = made_up_words(i, 400)
        found[i] = " ".join(own[:200] + passage + own[200:])
    return found | {40: None, 41: "", 42: "one two", 43: "one two", 44: "héllo  ▁ wörld\n\t" + "x" * 200 + " 你好 🙂"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, "clash") for i, text in texts.items()], SCHEMA)


def test_classes_match_comparing_all_pairs(docs, texts):
    def shingled(text):
        words = (text or "").split()
        size = min(5, len(words))
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()

    sets, root = {i: shingled(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in range(a):
            same = (texts[a] or "") == (texts[b] or "")
            if same or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()} == root


def test_similar_pairs_among_pages_of_one_template(spark):
    """Made-up pages of one template, less similar than the threshold but for some pairs just above it."""
    template, rows = made_up_words(5, 215), []
    for i in range(3000):
        own = made_up_words(10_000 + i, 40)
        if i % 2 and i < 1000:
            own = rows[-1][1].split()[215:229] + own[14:]
        rows.append((i, " ".join(template + own), ""))
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: i - i % 2 if i < 1000 else i for i in range(3000)}


def test_no_further_round_after_one_with_few_links(spark, monkeypatch):
    """Made-up pages of one template; only the last two are similar enough, and no round is spent on finding others."""
    template, seeds, candidates = made_up_words(5, 215), [], near_dedup._candidates
    rows = [(i, " ".join(template + made_up_words(20_000 + i, 40)), "") for i in range(200)]
    rows.append((200, f"{rows[-1][1]} end", ""))
    monkeypatch.setattr(near_dedup, "_candidates", lambda members, seed: seeds.append(seed) or candidates(members, seed))
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: min(i, 199) for i in range(201)}
    assert seeds == [0]


def test_only_documents_outside_a_buckets_largest_class_are_compared(spark):
    members = [(i, 0, 7) for i in range(200)] + [(i, i, 7) for i in (300, 301, 302)]
    table = spark.createDataFrame(members, "doc_id long, root long, bucket long")
    for seed in range(3):
        pairs = near_dedup._candidates(table, seed).collect()
        assert sorted(r.a for r in pairs) == [300, 301, 302]
        assert {r.root_b for r in pairs} == {0}


def test_repeated_passages_are_cut_from_all_but_the_first(docs, texts):
    spans = passage_dedup.repeated_passages(docs)
    rows = {r.doc_id: r for r in spans.filter("doc_id between 30 and 39").collect()}
    assert sorted(rows) == list(range(31, 40))
    assert all(r.kept_doc_id == 30 and 50 <= r.n_words <= 70 for r in rows.values())
    left = {r.doc_id: r.text for r in passage_dedup.remove_spans(docs, spans).collect()}
    assert left[30] == texts[30] and left[40] is None and left[41] == ""
    for i, r in rows.items():
        assert texts[i][r.start : r.end] in texts[30]
        assert left[i] == texts[i][: r.start] + texts[i][r.end :]


@pytest.mark.parametrize("n_shared", [1, 3, 5, 10])
def test_boilerplate_is_told_from_copies(spark, n_shared):
    """Made-up sites: pages of shared lines and one line of their own, full pages, and copies of one page."""

    def line(seed, n=12):
        return " ".join(made_up_words(seed, n))

    shared = [line(i, 60 // n_shared + 8) for i in range(n_shared)]
    half, page = n_shared // 2, [line(100 + i) for i in range(12)]
    rows = []
    for i in range(60):
        rows.append((i, "\n".join([*shared[:half], line(1000 + i, 6), *shared[half:]]), "site"))
        rows.append((100 + i, "\n".join([*shared[:half], line(2000 + i, 300), *shared[half:]]), "site"))
        rows.append((200 + i, "\n".join(page), "copies"))
        edited = list(page)
        for place in {i % 12, i * 7 % 12, (i + 1) % 12}:
            words = page[place].split(" ")
            words[(i + place) % 12] = line(3000 + 12 * i + place, 1)
            edited[place] = " ".join(words)
        rows.append((300 + i, "\n".join(edited), "copies"))
    rows += [(None, rows[0][1], "site"), (None, rows[1][1], "site")]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(judged) == len(rows) and not any(r.base_failed for r in judged)
    assert {r.doc_id for r in judged if not r.kept} == {None, *range(60)}
    assert sorted(r.kept for r in judged if r.doc_id is None) == [False, True]


def test_pieces_decode_to_every_text(docs, texts):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    rows = piece_encoding.encode_texts(docs, piece_encoding.read_model(model)).collect()
    assert {r.doc_id for r in rows} == set(texts) and all(r.decodes for r in rows)
    assert all(library.decode(r.ids) == texts[r.doc_id] for r in rows if r.doc_id < 40)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "made up"])
def test_pieces_are_the_ids_of_the_library(spark, data_dir, scale):
    from sentencepiece import SentencePieceProcessor

    if scale == "made up":
        rng = random.Random(8)
        odd = ["a  b   c", " lead", "trail  ", "x" * 5000, "=" * 700 + "ab" * 400, "(“who”), l’eau… «no». [x²]—“y”", "  \n\n\t z", "日本語 \U0001f600 É", "don't e.g. 3.14abc"]
        odd += ["".join(rng.choice("ab,. '”“—é5…»") for _ in range(rng.randint(1, 400))) for _ in range(60)]
        docs = spark.createDataFrame([(None, text, "x") for text in odd], SCHEMA)
    else:
        docs = spark.read.parquet(f"{data_dir}/{scale}/documents.parquet").filter("text is not null").select("doc_id", "text")
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = sorted(tuple(r.ids) for r in piece_encoding.encode_texts(docs, piece_encoding.read_model()).collect())
    assert found == sorted(map(tuple, library.encode([r.text for r in docs.collect()])))


def test_unigram_scores_give_the_best_path(spark):
    table = piece_encoding.read_model()
    table.merges, table.longest = False, 3
    table.pieces = [("a", 1, -1.0), ("b", 2, -1.5), ("ab", 3, -2.0), ("ba", 4, -0.25), ("aba", 5, -9.0)]
    table.known = {text: (-score, i) for text, i, score in table.pieces}
    words = ["abab", "ba", "aab", "bbaba", "xa"]
    found = {r.word: r.ids for r in piece_encoding.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), table).collect()}
    assert found == {"abab": [1, 4, 2], "ba": [4], "aab": [1, 3], "bbaba": [2, 4, 4], "xa": [-120, 1]}
    assert {w: table.encode_word(w).tolist() for w in words} == found


def test_pieces_of_blocks_without_words_and_of_repeated_rows(spark):
    model = piece_encoding.read_model()
    rows = piece_encoding.encode_texts(spark.createDataFrame([(1, "", ""), (2, None, ""), (9_000, "a b", ""), (9_000, "a b", "")], SCHEMA), model).collect()
    assert sorted((r.doc_id, r.n_tokens, r.decodes) for r in rows) == [(1, 0, True), (2, 0, True), (9_000, 2, True), (9_000, 2, True)]
    assert piece_encoding.encode_texts(spark.createDataFrame([], SCHEMA), model).isEmpty()


def test_texts_are_encoded_where_they_are(spark, docs, capsys):
    piece_encoding.encode_texts(docs, piece_encoding.read_model()).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Exchange" not in plan


def test_frequent_words_are_few_in_large_corpora(spark, monkeypatch):
    """Made-up texts: two words repeat throughout, the others come once or twice."""
    monkeypatch.setattr(piece_encoding, "FREQUENT_BYTES", 200)
    rows = [(i, f"often again w{'abcdefghij'[i % 10]}{'abcdefghij'[i // 10]}", "") for i in range(100)]
    words = piece_encoding.frequent_words(spark.createDataFrame(rows, SCHEMA).coalesce(1), " *[^ ]+")
    assert {r.word: r.n for r in words.collect()} == {" often": 100, " again": 100}


def test_languages_of_held_out_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    true = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    held = [r for r in language_id.document_languages(spark, tables).collect() if r.held_out and true[r.doc_id]]
    assert sum(r.lang_pred == true[r.doc_id] for r in held) >= 0.97 * len(held) > 0
    assert all(0 <= r.score <= 1 for r in held)


def test_languages_without_training_text_or_letters():
    model = language_id.CodewordModel([], language_id.np.zeros((0, language_id.BUCKETS)))
    assert model.predict("some text") == ("und", 0.0)
    assert language_id.CodewordModel(["en"], language_id.np.ones((1, language_id.BUCKETS))).predict("12 !?") == ("und", 0.0)


def test_line_store_merges_full_levels(spark, tmp_path):
    store = line_dedup.LineStore(spark, str(tmp_path / "lines"), fanout=2)
    for i in range(6):
        store.add(spark.createDataFrame([(i, "a line that every made-up document repeats\nshort", "")], SCHEMA))
    assert store.levels() == [1, 2]
    assert [(r.n_docs, r.last_doc) for r in store.repeated(5).collect()] == [(6, 5)]


def test_ledger_scans_each_text_once(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    rows = [(1, "token = madeup123456", ""), (2, "token = madeup123456", ""), (3, None, "")]  # not a real credential
    first = secret_scan.scan_documents(spark.createDataFrame(rows, SCHEMA), ledger).collect()
    again = secret_scan.scan_documents(spark.createDataFrame([*rows, (4, "nothing", "")], SCHEMA), ledger).collect()
    assert {r.doc_id: len(r.spans) for r in first} == {1: 1, 2: 1, 3: 0}
    assert len(again) == 4 and spark.read.parquet(ledger).count() == 3


def test_one_document_is_read_from_a_shard(spark, data_dir):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    encoder, given = token_files.WordEncoder(tokenizer), {r.doc_id: r.text or "" for r in docs.collect()}
    shard = token_files.write_shards(docs, tokenizer).first().asDict()
    assert len(shard["rules"]) > 0
    for position in (0, len(shard["doc_ids"]) // 2, len(shard["doc_ids"]) - 1):
        expected = [*encoder.encode([given[shard["doc_ids"][position]]])[0], 0]
        assert token_files.read_document(shard, position).tolist() == expected


def test_new_words_are_tokenized_together():
    """Made-up words and odd blanks; the tokenizer gets few texts, and gives the ids of whole texts."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    texts = [" ".join(made_up_words(i, 500)) for i in range(10)]
    texts += ["", " ", "  lead", "a  b \n c\n", "tab\t x \u00a0 y\u3000", "it's 'll <|endoftext|> \u0120x", "\n\nend ", "end\x1c \x1f"]
    expected = [one.ids for one in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    handed, ids = [], encoder._ids
    encoder._ids = lambda found: handed.extend(found) or ids(found)
    assert [one.tolist() for one in encoder.encode(texts)] == expected
    assert len(handed) < 60


def test_benchmark_blocks_do_not_change_what_is_found(spark, docs, texts):
    """Made-up benchmark items, some of them passages of the documents."""
    items = [(f"i{k}", " ".join(texts[30 + k % 10].split()[k * 9 : k * 9 + 20])) for k in range(20)]
    items += [(f"other{k}", " ".join(made_up_words(5000 + k, 20))) for k in range(20)] + [("none", None), ("i1", "one two")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    whole = {r.doc_id: r._hits for r in decontaminate.find_passages(docs, benchmark).collect()}
    split = {r.doc_id: r._hits for r in decontaminate.find_passages(docs, benchmark, block_bytes=1500).collect()}
    assert split == whole
    assert all("i%d" % k in whole[30 + k % 10]["items"] for k in range(20)) and whole[42]["items"] == ["i1"]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA + ", source string")
    assert near_dedup.near_duplicate_classes(empty).count() == 0
    assert passage_dedup.repeated_passages(empty).count() == 0
    assert line_dedup.dedupe_lines(empty).count() == 0
    assert piece_encoding.encode_texts(empty, piece_encoding.read_model()).count() == 0


def test_codewords_differ():
    for n in (2, 4, 6, 20):
        assert len({tuple(code) for code in language_id.codewords(n)}) == n


def test_long_rows_with_one_id_stay_single(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        docs = spark.createDataFrame([(7, word * 300_000) for word in (" one", " two", " six")] + [(None, "x")], "doc_id long, text string")
        shards = token_files.write_shards(docs, file.read()).persist()
    found = token_files.read_index(shards).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in found] == [(None, 0, 2), (7, 2, 300_001), (7, 300_003, 300_001), (7, 600_004, 300_001)]
    # Each of the long rows is a run of one id.
    assert sum(len(r.symbols) for r in shards.collect()) < 10_000


def test_a_run_of_one_id_shrinks_and_reads_back():
    for n in (200_000, 200_001, 65):
        ids = np.concatenate([np.arange(50), np.full(n, 7), np.arange(50)]).astype(np.uint32)
        symbols, rules, lengths = token_files.compress(ids, 1000)
        assert len(symbols) < 250
        assert np.array_equal(token_files.expand(symbols, rules, 1000), ids)


def test_signs_and_numerals_are_no_letters():
    model = language_id.CodewordModel(["de", "en"], np.ones((2, language_id.BUCKETS)))
    assert {model.predict(text)[0] for text in ("½ ² Ⅷ 12 !", "", None)} == {language_id.UNDETERMINED}
    assert model.predict("é")[0] in ("de", "en")
