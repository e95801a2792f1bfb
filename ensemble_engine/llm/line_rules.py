"""Cleaning documents line by line, then judging what is left.

Each line is tested alone: menus and tables of links, boilerplate notices, lines of mostly
symbols, short lines without closing punctuation, and lines already seen in the text fail and
are removed. Menus and notices are told by their part of the line, so a paragraph that mentions a
privacy policy stays, also where a whole document is one line. A document that loses too much of
its text is rejected, as is one that is very short or repeats itself. Everything is built from
column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ensemble_engine.tables import read_table

#: Characters between words.
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Notices that sites print around their content.
BOILERPLATE = (r"(?i)\b(all rights reserved|privacy policy|cookie (policy|settings)|accept cookies"
               r"|terms of (use|service)|enable javascript|lorem ipsum|click here to)\b")
#: A line closes with one of these, perhaps before quotes or brackets.
CLOSED = r"[.!?:;…。！？][\"'”’»)\]]*\s*$"
#: Documents with fewer words are too short to judge and are rejected.
LEAST_WORDS = 50
#: Percent of the words that may lie in repeated three-word windows.
REPEATED_PERCENT = 50
#: A line with so many separators, which make up this percent of its characters, is a menu or a
#: table. Characters also measure lines of scripts that put no blanks between words.
MENU_BARS, MENU_PERCENT = 3, 2
#: Notices from this percent of a line's characters on make it fail.
NOTICE_PERCENT = 20
#: A line with fewer words needs closing punctuation.
SHORT_LINE_WORDS = 4
#: Symbols from this percent of a line's characters on make it fail.
SYMBOL_PERCENT = 8
#: Percent of the characters that lines may lose before the document is rejected.
LOST_PERCENT = 50


def _without(text: Column, characters: str) -> Column:
    return reduce(lambda c, x: F.replace(c, F.lit(x), F.lit("")), characters, text)


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(_without(text, characters))


def _is_sound(line: Column) -> Column:
    """Whether a line passes the rules that look at it alone. Blank lines do."""
    size, bare = F.length(line), F.btrim(line, F.lit(BLANKS))
    spaces = F.length(bare) - F.length(F.replace(bare, F.lit(" "), F.lit("")))
    bars = _count(line, "|")
    notices = F.length(bare) - F.length(F.regexp_replace(bare, BOILERPLATE, ""))
    return (bare == "") | (
        ((bars < MENU_BARS) | (bars * 100 < F.length(bare) * MENU_PERCENT))
        & (_count(line, SYMBOLS) * 100 < size * SYMBOL_PERCENT)
        & ((spaces >= SHORT_LINE_WORDS - 1) | line.rlike(CLOSED))
        & (~line.rlike(BOILERPLATE) | (notices * 100 < F.length(bare) * NOTICE_PERCENT)))


def _first_of_its_kind(lines: Column) -> Column:
    """Lines without later repeats; blank lines all stay, as empty ones."""
    told_apart = F.transform(lines, lambda line, i: F.when(
        F.btrim(line, F.lit(BLANKS)) == "", F.concat(F.lit("\n"), i.cast("string"))).otherwise(line))
    return F.transform(F.array_distinct(told_apart), lambda line: F.when(
        line.startswith("\n"), "").otherwise(line))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more; `windows` holds (hash, position) of
    every three-word window, sorted."""
    starts = F.array_sort(F.transform(F.filter(windows, lambda w, i: (
        (F.get(windows, i - 1).hash == w.hash) | (F.get(windows, i + 1).hash == w.hash))),
        lambda w: w.at))
    reach = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
    return F.aggregate(starts, reach, lambda r, at: F.struct(
        (r.words + F.least(F.lit(3), at - r["last"])).alias("words"), at.alias("last")),
        lambda r: r.words)


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """`docs` packed into the column `row`, with its measures beside it: `n_words`,
    `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`, `base_failed`, `lost_percent`,
    `clean_text` and `kept`.

    A null text has no words and is rejected. Equal rows are judged alike, each for itself.
    Columns of `docs` with the names of measures stay untouched inside `row`.
    """
    text = F.coalesce(F.col(f"row.{text_column}"), F.lit(""))
    bare = F.btrim(text, F.lit(BLANKS))
    step = docs.select(F.struct("*").alias("row")).select(
        "row", F.length(_without(text, BLANKS)).alias("word_chars"),
        _count(text, SYMBOLS).alias("n_symbols"), F.split(text, "\n").alias("lines"),
        F.when(bare == "", F.array().cast("array<bigint>")).otherwise(
            F.transform(F.split(bare, r"[ \t-\r]+"), lambda w: F.xxhash64(w))).alias("words"))
    n = F.size("words")
    windows = F.transform("words", lambda w, i: F.xxhash64(
        w, F.get("words", i + 1), F.get("words", i + 2)))
    worded = F.filter("lines", lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    step = step.select(
        "row", "word_chars", "n_symbols", "lines", n.alias("n_words"), worded.alias("worded"),
        F.slice(windows, 1, F.greatest(n - 2, F.lit(0))).alias("windows"))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    step = step.select(
        "row", "word_chars", "n_symbols", "lines", "n_words",
        (F.size("worded") - F.size(F.array_distinct("worded"))).alias("n_dup_lines"),
        F.when(repeats, F.sort_array(F.transform("windows", lambda w, i: F.struct(
            w.alias("hash"), i.alias("at"))))).alias("windows"))
    step = step.select(
        "row", "word_chars", "n_symbols", "n_words", "n_dup_lines",
        F.when(F.col("n_dup_lines") > 0, _first_of_its_kind(F.col("lines")))
        .otherwise(F.col("lines")).alias("lines"),
        F.coalesce(_repeated_words(F.col("windows")), F.lit(0)).alias("n_repeat_words"))
    step = step.withColumn("clean_text", F.array_join(F.filter("lines", _is_sound), "\n"))
    words_failed = ((F.col("n_words") < LEAST_WORDS)
                    | (100 * F.col("n_repeat_words").cast("long")
                       > REPEATED_PERCENT * F.col("n_words").cast("long")))
    lost = F.length(text) - F.length("clean_text")
    return step.drop("lines").withColumns({
        "base_failed": words_failed,
        "lost_percent": F.when(F.length(text) > 0, 100.0 * lost / F.length(text)).otherwise(0.0),
    }).withColumn("kept", ~F.col("base_failed") & (F.col("lost_percent") <= LOST_PERCENT))


def cleaned(docs: DataFrame, text_column: str = "text", length_column: str | None = None
            ) -> DataFrame:
    """The accepted rows of `docs`, with failed lines removed from their text. `length_column`,
    where given, is set to the new text's length."""
    row = F.col("row").withField(text_column, F.col("clean_text"))
    if length_column:
        kind = docs.schema[length_column].dataType
        row = row.withField(length_column, F.length("clean_text").cast(kind))
    # The row number ties the filter to finished measures; the optimizer would otherwise repeat
    # all of their expressions inside it.
    done = measured(docs, text_column).withColumn("number", F.monotonically_increasing_id())
    return done.where(F.col("kept") & (F.col("number") >= 0)).select(row.alias("row")).select("row.*")


def line_rules_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        F.col("row.doc_id").alias("doc_id"), *(F.col(c).cast("long").alias(c) for c in counts),
        "base_failed", "kept", "lost_percent")
