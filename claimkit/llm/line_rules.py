"""Cleaning by line rules: failing lines go first, then documents that lost too much.

Everything here is a Spark SQL expression on the row's own text, so nothing is
shuffled and no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimkit.llm.batches import computed_once

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
CAPITALS = r"[A-ZÀ-ÖØ-Þ]"
SEPARATORS = r"[|»›•·]"

# Notices that pages and files carry beside their text, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "lorem ipsum",
    "powered by",
)

# The same with the words that belong to the notice, to tell how much of a line it is.
NOTICE = (
    r"(?i)(?:(?:©|\(c\)|copyright)[^!?]{0,80})?all rights reserved"
    r"|[^.!?]{0,60}(?:uses? cookies|enable javascript)[^.!?]*"
    r"|(?:licensed|released) under (?:[^\s.!?]+ ){0,5}?(?:licen[cs]e|creative|cc|gpl|mit\b|bsd|apache)[^.!?]*"
    r"|(?:by [^.!?]{0,40}you agree to |(?:read|see) )?(?:(?:the|our) )?"
    r"(?:terms of (?:use|service)|privacy policy)(?: and )?"
    r"|^\W*lorem ipsum.*|^\W*powered by[^.!?]*"
)

# A line like a menu's entry: up to three words, the first with a capital or in a script
# that has none, and no punctuation.
ENTRY = r"^\s*[\p{Lu}\p{Lt}\p{Lo}][\p{L}\p{M}\p{N}'’/-]*+(?:\x20[\p{L}\p{M}\p{N}&'’/-]++){0,2}\s*$"
ENTRY_SIZE = 40
# These read a text with one letter for each line: e for an entry, b for a blank line, i for
# the introduction of a list, x for others.
LISTED = r"(?:(?<=i)|(?!^)\G)[eb]"
IN_MENU = r"e(?=b{0,3}eb{0,3}e)|(?<=eb{0,3})e(?=b{0,3}e)|(?<=eb{0,3}eb{0,3})e"

# Symbols but those that belong to a figure, as in 5% or $20.
NOISE = r"[#*&|<>]|(?<![0-9]\x20?)%|\$(?![0-9])"
MAX_SYMBOLS = 0.03
"""Share of symbols among a line's characters that marks noise, if there are several."""
MAX_CAPITALS = 0.5
"""Share of capitals that marks a shouted line."""
MAX_SEPARATORS = 0.1
"""Separators such as ``|`` for each word that mark a navigation line."""
MIN_KEPT = 0.6
"""Share of its characters that a document must keep."""
MIN_WORDS = 50
MAX_REPEATED = 0.5


def count_of(text: Column, characters: str) -> Column:
    """How many characters match a pattern for one character."""
    return F.length(text) - F.length(F.regexp_replace(text, characters, ""))


def line_passes(line: Column) -> Column:
    """Whether a line with a word reads like prose: few symbols, not shouted,
    no menu and not mostly a notice. Counts are only taken of lines that have a hint."""
    size = F.length(line)
    words = F.size(F.split(line, " "))
    lower = F.lower(line)
    has_notice = reduce(Column.__or__, (lower.contains(notice) for notice in BOILERPLATE))
    return ~(
        (count_of(line, NOISE) > F.greatest(MAX_SYMBOLS * size, F.lit(1)))
        | (line.rlike(SEPARATORS) & (count_of(line, SEPARATORS) > MAX_SEPARATORS * words))
        | (line.rlike(CAPITALS + "{2}") & (count_of(line, CAPITALS) > MAX_CAPITALS * size))
        | (has_notice & (2 * F.length(F.regexp_replace(line, NOTICE, "")) < size))
    )


def menu_lines(lines: Column, blank) -> Column:
    """For each line ``m`` if it is one of three or more entries in a row, which make a
    menu. Blank lines may stand between them. A list that a sentence introduces is none."""
    introduces = lambda line: F.rtrim(line).endswith(":") & line.rlike(r"^\s*\S+\s+\S+\s+\S")
    kind = lambda line: (
        F.when(blank(line), "b")
        .when((F.length(line) <= ENTRY_SIZE) & line.rlike(ENTRY), "e")
        .when(introduces(line), "i")
        .otherwise("x")
    )
    kinds = F.regexp_replace(F.array_join(F.transform(lines, kind), ""), LISTED, "x")
    return F.split(F.regexp_replace(kinds, IN_MENU, "m"), "")


def repeated_words(rows: DataFrame, words: str, into: str) -> DataFrame:
    """Add the number of words that lie in a window of three words which the
    text holds more than once.

    A window is a 64-bit hash whose low bits give way to its position, as few as
    the number of words needs. Sorting these numbers brings equal windows
    together, so the cost is that of a sort, whatever repeats.
    """
    size = F.size(words)
    rows = rows.withColumn(
        "_low", F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(size))) - 1
    )
    marks = F.transform(
        F.sequence(F.lit(0), size - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        .bitwiseAND(F.bitwise_not("_low"))
        .bitwiseOR(i.cast("long")),
    )
    rows = rows.withColumn("_marks", F.when(size >= 3, F.sort_array(marks)).otherwise(F.expr("array(0L)")))
    rows = rows.withColumn("_same", F.zip_with("_marks", F.slice("_marks", 2, F.size("_marks")), _same_window))
    again = F.zip_with("_same", F.concat(F.array(F.lit(False)), "_same"), lambda a, b: a | b)
    places = F.zip_with("_marks", again, lambda m, twice: F.when(twice, m.bitwiseAND(F.col("_low"))))
    rows = rows.withColumn("_places", F.sort_array(F.filter(places, lambda p: p.isNotNull())))
    reach = F.zip_with(
        "_places",
        F.slice("_places", 2, F.size("_places") + 1),
        lambda here, following: F.coalesce(F.least(following - here, F.lit(3)), F.lit(3)).cast("long"),
    )
    return rows.withColumn(into, F.aggregate(reach, F.lit(0).cast("long"), lambda s, x: s + x)).drop(
        "_low", "_marks", "_same", "_places"
    )


def _same_window(mark: Column, following: Column) -> Column:
    difference = mark.bitwiseXOR(following)
    return F.coalesce(difference.between(0, F.col("_low")), F.lit(False))


def clean_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove failing lines from every whole text and judge what is left.

    Returns one row per row of ``docs``: the id column, the measures ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``,
    ``base_failed`` (too few words, or too many of them repeated), ``kept`` and
    ``clean_text``, which has the passing lines and the blank ones between them.
    A document is kept if it did not fail and keeps at least MIN_KEPT of its
    characters. A null text has no words, is not kept and stays null.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = rows.select(
        "id",
        "text",
        F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
        F.split(text, "\n").alias("lines"),
    )
    rows = repeated_words(rows, "words", "n_repeat_words")
    blank = lambda line: F.btrim(line, F.lit(BLANKS)) == ""
    rows = rows.withColumn("menu", computed_once(menu_lines(F.col("lines"), blank)))
    stays = lambda line, i: blank(line) | ((F.get("menu", i) != "m") & line_passes(line))
    rows = rows.select(
        "id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        F.filter("lines", lambda line: ~blank(line)).alias("full_lines"),
        "n_repeat_words",
        F.array_join(F.filter("lines", stays), "\n").alias("clean"),
    )
    rows = rows.withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")),
    )
    left = F.length("clean") - count_of(F.col("clean"), r"[\x20\x09-\x0D]")
    return rows.select(
        F.col("id").alias(id_column),
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        "base_failed",
        computed_once(~F.col("base_failed") & (left >= MIN_KEPT * F.col("word_chars"))).alias("kept"),
        F.when(F.col("text").isNotNull(), F.col("clean")).alias("clean_text"),
    )
