"""Quality rules: reject junk documents and pages made of their site's boilerplate.

Base rules look at one text: too few words, or too many words inside repeated
three-word windows. The site rule looks across documents: a line, white space at
its ends and case aside, is boilerplate when more than ``max_docs`` different pages
of one host have it. A document is depleted, and rejected, when less than
``min_kept_share`` of its characters lies outside boilerplate lines.

Copies of one page also share all their lines, yet a copied page is no worse for
it (removing copies is another step). Equal texts of a host therefore count as one
page. Edited copies count only if they have text of their own: a line that is no
edited version of a common one, which would still have word sequences of it. Copies
with whole lines exchanged for other text look like pages made from a template, and
count as such.

Everything is a built-in Spark expression. Null and empty texts have no words and
fail the base rules; a null host is a host of its own. The verdict follows from a
row's text and host, so rows without a ``doc_id`` or with a repeated one are judged
like all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import let, load, stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_DOCS = 20
MIN_KEPT_SHARE = 0.3
CLUES = 4

_BLANK = r"[ \t-\r]+"
_SYMBOL = r"[#*$%&|<>]"


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.filter(F.split(text, _BLANK), lambda w: w != "")


def repeated_words(word_list: Column) -> Column:
    """Words inside three-word windows that the list holds at least twice."""
    windows = F.when(
        F.size(word_list) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(word_list) - 3),
            lambda i: F.struct(F.xxhash64(word_list[i], word_list[i + 1], word_list[i + 2]).alias("w"), i.alias("i")),
        ),
    )

    def covered(ordered: Column) -> Column:
        """Positions under windows equal to a neighbour in sorted order."""
        twins = F.filter(
            ordered,
            lambda x, k: (x["w"] == F.get(ordered, k - 1)["w"]) | (x["w"] == F.get(ordered, k + 1)["w"]),
        )
        return F.size(F.array_distinct(F.flatten(F.transform(twins, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    def count(found: Column) -> Column:
        """Sorting is needed only where some window repeats."""
        different = F.size(F.array_distinct(F.transform(found, lambda x: x["w"])))
        return F.when(different < F.size(found), let(F.sort_array(found), covered)).otherwise(0)

    return F.coalesce(let(windows, count), F.lit(0))


def text_measures(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` of each row."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0)
    measures = let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            repeated_words(w).cast("bigint").alias("n_repeat_words"),
        ),
    )
    dup_lines = let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))
    measured = F.struct(
        measures.alias("m"),
        F.regexp_count(text, F.lit(_SYMBOL)).cast("bigint").alias("s"),
        dup_lines.cast("bigint").alias("d"),
    )
    # The generator keeps later filters from evaluating the measures again.
    return docs.select(*columns, F.inline(F.array(measured))).select(
        *columns, "m.n_words", "m.word_chars", F.col("s").alias("n_symbols"), F.col("d").alias("n_dup_lines"), "m.n_repeat_words"
    )


def _page() -> list[Column]:
    """``(host, page)``: what equal texts of one host have in common."""
    return [F.coalesce("source", F.lit("")).alias("host"), F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("page")]


def _clues(line: Column) -> Column:
    """A few hashed three-word windows of a line, which an edited version of it mostly keeps."""
    windows = let(
        words(line),
        lambda w: F.when(F.size(w) >= 3, F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]))),
    )
    return F.slice(F.array_sort(F.array_distinct(F.coalesce(windows, F.array().cast("array<bigint>")))), 1, CLUES)


def page_lines(docs: DataFrame) -> DataFrame:
    """``(host, page, line, chars, clues)``, one row for each different line of a page."""
    trimmed = F.transform(F.split(F.lower(F.coalesce("text", F.lit(""))), "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")))
    different = F.filter(F.array_distinct(trimmed), lambda line: line != "")
    lines = F.transform(different, lambda line: F.struct(F.xxhash64(line).alias("line"), F.length(line).alias("chars"), _clues(line).alias("clues")))
    pages = docs.select(*_page(), lines.alias("lines")).dropDuplicates(["host", "page"])
    return pages.select("host", "page", F.inline("lines"))


def _with_own_text(lines: DataFrame, common: DataFrame, shared: DataFrame) -> DataFrame:
    """``(host, page)`` of pages with a line that is neither common on their host nor an edited common line."""
    own = lines.join(shared.select("host", "page").distinct(), ["host", "page"], "left_semi").join(common, ["host", "line"], "left_anti")
    known = common.select("host", F.explode("clues").alias("clue")).distinct()
    edited = own.select("host", "page", "line", F.explode("clues").alias("clue")).join(known, ["host", "clue"], "left_semi")
    return own.join(edited, ["host", "page", "line"], "left_anti").select("host", "page").distinct()


def depleted_pages(docs: DataFrame, max_docs: int = MAX_DOCS, min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """``(host, page)`` of texts that boilerplate lines leave with too little of their own."""
    lines = stored(page_lines(docs), "page-lines")
    common = lines.groupBy("host", "line").agg(F.count("page").alias("pages"), F.min("clues").alias("clues")).filter(F.col("pages") > max_docs)
    common = stored(common, "common-lines")
    shared = stored(lines.drop("clues").join(common.select("host", "line"), ["host", "line"]), "shared-lines")
    different = _with_own_text(lines, common, shared)
    boilerplate = shared.join(different, ["host", "page"]).groupBy("host", "line").agg(F.count("page").alias("n")).filter(F.col("n") > max_docs)
    lost = shared.join(boilerplate, ["host", "line"], "left_semi").groupBy("host", "page").agg(F.sum("chars").alias("lost_chars"))
    totals = lines.groupBy("host", "page").agg(F.sum("chars").alias("all_chars"))
    return lost.join(totals, ["host", "page"]).filter(F.col("all_chars") - F.col("lost_chars") < min_kept_share * F.col("all_chars")).select("host", "page")


def judge(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """``row`` (``doc_id`` by default) of every document, its measures, ``base_failed`` and the verdict ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    named = docs.select((F.col("doc_id") if row is None else row).alias("row"), *_page(), "text")
    judged = text_measures(named, "row", "host", "page").withColumn("base_failed", failed)
    marked = judged.join(depleted_pages(docs).withColumn("depleted", F.lit(True)), ["host", "page"], "left")
    kept = marked.withColumn("kept", ~F.col("base_failed") & F.col("depleted").isNull()).drop("host", "page", "depleted")
    return kept.withColumnRenamed("row", "doc_id") if row is None else kept


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every row of ``documents``."""
    return judge(load(spark, tables_dir, "documents"))
