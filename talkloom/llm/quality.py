"""Quality rules that clean line by line first.

A line fails if it is mostly symbols or capitals, a navigation bar, a boilerplate
phrase, a repeat of an earlier line or an entry inside a menu.  Failed lines go, and a document that loses too much of its text with them is rejected,
as are documents that are short or repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import WHITE_SPACE, id_and_text

_SPACES = r"[\x20\x09-\x0D]+"
_SYMBOLS = "[^#*$%&|<>]+"
#: Phrases that pages repeat around their text.  A line of nothing else fails.
BOILERPLATE = (r"(?i)^\W*((accept (all )?cookies|all rights reserved|click here|cookie policy|home|log in|privacy policy|read more"
               r"|share this|sign up|skip to content|subscribe( now)?|terms of (use|service))(\W+|$))+$")
#: The mark of a heading, a quotation or an item of a list.
_MARK = r"^\s*[#*>]{1,6}\s"
#: Up to four words without digits or punctuation, as in menus and headings.
_ENTRY = r"^\s*\p{L}[\p{L}\p{M}'’&/-]*(\s+[\p{L}&][\p{L}\p{M}'’&/-]*){0,3}\s*$"


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for NULL and blank texts."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACES))


def _bound(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _windows_of_eight(words: Column) -> Column:
    """A hash for each window of eight words: twice as many words in each step."""
    def paired(h: Column, apart: int) -> Column:
        return _bound(h, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + apart))))

    h = F.transform(words, lambda w: F.xxhash64(w))
    for apart in (1, 2, 4):
        h = paired(h, apart)
    return F.slice(h, 1, F.greatest(F.size(words) - 7, F.lit(0)))


def _repeated_words(h: Column) -> Column:
    """Words in windows of eight whose hash occurs at least twice."""
    def starts(placed: Column) -> Column:
        same = lambda s, i: F.coalesce(F.get(placed, i - 1)["h"] == s["h"], F.lit(False)) | F.coalesce(
            F.get(placed, i + 1)["h"] == s["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(placed, same), lambda s: s["at"]))

    placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
    return F.aggregate(_bound(placed, starts), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, at: F.struct(
        (a["n"] + at + 8 - F.greatest(at, a["end"])).alias("n"), (at + 8).alias("end")))["n"]


def line_passes(line: Column) -> Column:
    """False for lines of symbols, shouting, navigation bars and boilerplate.  In a
    navigation bar, entries are short: a bar in fewer than 40 characters.  One or two
    symbols, and the mark of a heading or an item, make no line of symbols."""
    symbols = F.length(F.regexp_replace(F.regexp_replace(line, _MARK, ""), _SYMBOLS, ""))
    bars = F.length(line) - F.length(F.replace(line, F.lit("|"), F.lit("")))
    return ~(((symbols > 2) & (symbols * 10 > F.length(line))) | ((bars >= 3) & (bars * 40 > F.length(line))) | line.rlike(BOILERPLATE)
             | ((F.length(line) > 20) & (F.upper(line) == line) & (F.lower(line) != line)))


def inside_menu(lines: Column, i: Column) -> Column:
    """True for a short line without punctuation between two others of that kind.
    Headings stand next to sentences, and items of lists have a mark or punctuation."""
    entry = lambda line: F.coalesce((F.length(line) <= 40) & line.rlike(_ENTRY), F.lit(False))
    return entry(F.get(lines, i)) & entry(F.get(lines, i - 1)) & entry(F.get(lines, i + 1))


def quality(docs: DataFrame, most_lost: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, lost (share of characters in failed
    lines), cleaned (the text without them, or as it is if all pass) and kept.

    base_failed: fewer than 20 words, or over 30 % of them in windows of eight words
    found twice in the text.  NULL and blank texts have no words and fail.  Each row
    is treated by itself and follows as the struct row."""
    docs = id_and_text(docs, id_col, text_col, whole_row=True)
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n", -1)
    full = F.filter(lines, lambda x: F.trim(x, F.lit(WHITE_SPACE)) != "")
    step = docs.withColumn("words", words_of(F.col("text"))).withColumn("lines", full)
    step = step.select(
        "doc_id", "row", "text", "lines", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), _windows_of_eight(F.col("words")).alias("h"))
    n_repeat = F.when(F.size(F.array_distinct("h")) < F.size("h"), _repeated_words(F.col("h"))).otherwise(0)
    step = step.select(
        "doc_id", "row", "text", "n_words", "word_chars", F.length(F.regexp_replace(text, _SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        n_repeat.cast("long").alias("n_repeat_words"), F.filter("lines", lambda x, i: line_passes(x) & ~inside_menu(F.col("lines"), i)).alias("passed"), F.length(F.array_join("lines", "")).alias("n_chars"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    lost = 1 - F.length(F.array_join(F.array_distinct("passed"), "")) / F.greatest("n_chars", F.lit(1))
    step = step.withColumn("base_failed", failed).withColumn("lost", lost)
    return step.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "lost",
                       F.when(F.col("lost") == 0, F.col("text")).otherwise(F.array_join(F.array_distinct("passed"), "\n")).alias("cleaned"),
                       (~F.col("base_failed") & (F.col("lost") <= most_lost)).alias("kept"), "row")
