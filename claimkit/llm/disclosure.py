"""Personal data in texts, and the terms that give it away.

Addresses, card and phone numbers are found by pattern. Masking them is not
enough if a term beside them occurs nearly always with the same person's data. How
much of the information in a protected value a term reveals is estimated from the
corpus as their pointwise mutual information over the value's own information
content; terms above a threshold are generalised as well. That is done for every
value, also for one that occurs once: there the estimate leans towards the value's
share of all texts. Everything is a Spark SQL expression or an aggregate: no Python
runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimkit.llm.batches import computed_once
from claimkit.llm.near_duplicates import saved
from claimkit.session import run_folder

DISCLOSED = 0.8
"""Share of a value's information that a term may not reveal."""
CONTEXT = 80
"""Characters on each side of a value that are its context."""
BROADCAST_ROWS = 200_000
LETTERS = r"\p{L}\p{M}\p{N}"
SPAN = "struct<kind:int,start:bigint,end:bigint>"


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    hint: str
    """A short pattern that every text with such data matches."""


# A match begins at the start of its run of characters or where the last one ended, so
# a long run without a match is read once. Possessive groups need no stack in Java.
KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
)
TERM = len(KINDS)
NAMES = (*(k.name for k in KINDS), "term")


def is_valid(kind: int, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    match NAMES[kind]:
        case "ip":
            part = lambda p: F.lpad(F.regexp_replace(p, "^0+", ""), 3, "0")
            return F.forall(
                F.split(match, r"\."),
                lambda p: (F.length(F.regexp_replace(p, "^0+", "")) <= 3) & (part(p) <= "255"),
            )
        case "card":
            return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
        case "phone":
            return F.length(digits).between(8, 15)
    return F.lit(True)


def spans_of(text: Column, pattern: Column, kind: int, valid=lambda match: F.lit(True)) -> Column:
    """Where the pattern's valid matches are, counted in code points.

    Matches and the text between them are cut out in two passes; their lengths
    add up to the positions.
    """
    pieces = F.zip_with(
        F.split(text, pattern),
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, match: F.struct(
            F.length(gap).cast("long").alias("gap"),
            F.length(match).cast("long").alias("size"),
            F.when(match.isNotNull(), valid(match)).otherwise(False).alias("valid"),
        ),
    )
    state = f"struct<at:bigint,spans:array<{SPAN}>>"

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + F.coalesce(piece["size"], F.lit(0))
        span = F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end")))
        spans = F.when(piece["valid"], F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans")).cast(state)

    empty = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(state)
    return F.aggregate(pieces, empty, add, lambda done: done["spans"])


def base_spans(text: Column) -> Column:
    """All valid spans of the text, by kind as in KINDS and then by start."""
    none = F.array().cast(f"array<{SPAN}>")
    found = []
    for number, kind in enumerate(KINDS):
        hinted = text.contains(kind.hint) if kind.hint == "@" else text.rlike(kind.hint)
        spans = spans_of(text, F.lit(kind.pattern), number, lambda m, n=number: is_valid(n, m))
        found.append(F.when(hinted, spans).otherwise(none))
    return F.concat(*found)


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, NAMES))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def masked_text(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of spans that
    overlap, the first gives the name."""
    state = "struct<at:bigint,parts:array<string>>"
    names = F.array(*(F.lit(f"[{name.upper()}]") for name in NAMES))

    def add(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"].cast("int") + 1, (span["start"] - done["at"]).cast("int"))
        parts = F.when(
            span["start"] >= done["at"], F.concat(done["parts"], F.array(before, F.get(names, span["kind"])))
        ).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts")).cast(state)

    by_start = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    )
    empty = F.struct(F.lit(0).alias("at"), F.array().alias("parts")).cast(state)
    rest = lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"].cast("int") + 1, F.length(text))
    )
    return F.when(F.size(spans) > 0, F.aggregate(by_start, empty, add, rest)).otherwise(text)


def terms_of(text: Column) -> Column:
    """Distinct lower-cased words. In scripts without blanks that is all between two marks."""
    words = F.split(F.lower(text), rf"[^{LETTERS}]+")
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def small(rows: DataFrame) -> DataFrame:
    """The same rows, sent to all executors if they are few."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def disclosing_terms(rows: DataFrame) -> DataFrame | None:
    """The terms in each text that reveal a protected value in it: ``key``, ``term``;
    None if there are no values with words beside them.

    ``rows`` has ``text``, its hash ``key`` and ``spans``. All counts are numbers of
    different texts, so copies change nothing.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "disclosure")
    holders = rows.where(F.size("spans") > 0)
    found = holders.select("key", "text", F.explode("spans").alias("s"))
    start, end = F.col("s.start").cast("int"), F.col("s.end").cast("int")
    first = F.greatest(start - CONTEXT, F.lit(0))
    around = F.concat_ws(
        " ", F.substring("text", first + 1, start - first), F.substring("text", end + 1, F.lit(CONTEXT))
    )
    contexts = found.select(
        "key", F.lower(F.substring("text", start + 1, end - start)).alias("value"), terms_of(around).alias("terms")
    )
    # Copies meet before the shuffle, so a text that is copied everywhere is cheap.
    contexts = saved(spark, contexts.distinct(), f"{folder}/contexts")
    held = contexts.select("key", "value").distinct()
    values = held.groupBy("value").agg(F.count("*").alias("n_value"))
    pairs = contexts.select("key", "value", F.explode("terms").alias("term")).distinct()
    pairs = pairs.groupBy("value", "term").agg(F.count("*").alias("n_both"))
    pairs = saved(spark, pairs.join(small(values), "value"), f"{folder}/pairs")
    terms = saved(spark, pairs.select("term").distinct(), f"{folder}/terms")
    if terms.isEmpty():
        return None
    total, counts = text_counts(rows, terms, folder)
    share = F.col("n_value") / total
    # One more text with the term is assumed, which holds the value as often as any text.
    known = (F.col("n_both") + share) / (F.col("n_term") + 1)
    own = -F.log(F.least(share, F.lit(0.5)))
    revealing = pairs.join(small(counts), "term").where(F.log(known / share) >= DISCLOSED * own)
    revealing = saved(spark, revealing.select("value", "term"), f"{folder}/revealing")
    words = holders.select("key", F.explode(terms_of(F.col("text"))).alias("term"))
    return words.join(small(revealing), "term").join(held, ["key", "value"], "left_semi").select("key", "term")


def text_counts(rows: DataFrame, terms: DataFrame, folder: str) -> tuple[float, DataFrame]:
    """The number of different texts, and of those with each term (``n_term``).

    Each of n copies counts as one n-th, so no text has to be shuffled.
    """
    spark = rows.sparkSession
    texts = saved(spark, rows.groupBy("key").agg(F.count("*").alias("copies")), f"{folder}/texts")
    weight = 1 / F.coalesce("copies", F.lit(1))
    words = rows.select("key", "text").join(small(texts.where("copies > 1")), "key", "left")
    words = words.select(weight.alias("weight"), F.explode(terms_of(F.col("text"))).alias("term"))
    if terms.count() <= BROADCAST_ROWS:
        words = words.join(F.broadcast(terms), "term")
    counts = words.groupBy("term").agg(F.round(F.sum("weight")).alias("n_term"))
    return float(texts.count()), saved(spark, counts, f"{folder}/counts")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find personal data and the terms that disclose it in every whole text.

    Returns one row per row of ``docs``: the id column, ``base`` (spans of KINDS as
    structs of kind, start and end), ``spans`` (with the disclosing terms behind
    them) and ``masked`` (the text without any of them). A term is generalised in
    the texts that hold the value it reveals. A null text has no spans and stays
    null.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    found = rows.withColumn("spans", computed_once(base_spans(F.coalesce("text", F.lit("")))))
    texts = found.select(F.coalesce("text", F.lit("")).alias("text"), "spans")
    revealing = disclosing_terms(texts.withColumn("key", F.xxhash64("text")))
    if revealing is None:
        full = found.select("id", "text", F.col("spans").alias("base"), "spans")
    else:
        full = _with_terms(found, revealing)
    return full.select(
        F.col("id").alias(id_column), "base", "spans", masked_text(F.col("text"), F.col("spans")).alias("masked")
    )


def _with_terms(found: DataFrame, revealing: DataFrame) -> DataFrame:
    """Add the spans of each text's disclosing terms behind its base spans."""
    spark = found.sparkSession
    word = lambda terms: F.concat(
        F.lit(rf"(?iu)(?<![{LETTERS}])(?:"), F.array_join(terms, "|"), F.lit(rf")(?![{LETTERS}])")
    )
    by_text = revealing.groupBy("key").agg(word(F.sort_array(F.collect_set("term"))).alias("pattern"))
    by_text = saved(spark, by_text, run_folder(spark, "disclosure"))
    joined = found.withColumn("key", F.xxhash64("text")).join(small(by_text), "key", "left")
    none = F.array().cast(f"array<{SPAN}>")
    terms = F.when(F.col("pattern").isNotNull(), spans_of(F.col("text"), F.col("pattern"), TERM)).otherwise(none)
    return joined.select("id", "text", F.col("spans").alias("base"), F.concat("spans", terms).alias("spans"))


def span_report(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Numbers of spans by kind, a digest of the base spans and all spans as text."""
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        id_column,
        *(count(k).alias(f"n_{kind.name}") for k, kind in enumerate(KINDS)),
        F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )
