"""Quality rules: base counts, and how far a document's make-up is from its language's.

A document's shares of character classes and of common words are compared with those
of all text in its language, by Jensen-Shannon distance (0: the same, 1: nothing in
common).  Everything is a DataFrame expression.  Each text is measured once; the
measurements are kept in the shared checkpoint folder, and the languages' references
are sums of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.graph import written

SYMBOLS = "#*$%&|<>"
#: Common words of English, French, German and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "on",
    "le", "la", "les", "et", "un", "une", "des", "du", "qui", "que",
    "der", "die", "das", "und", "ein", "eine", "ist", "von", "mit", "den",
    "el", "los", "las", "y", "una", "por", "con", "para", "de", "en",
)
#: Texts of fewer words are held to the base rules only: their histograms say little.
MIN_WORDS = 100
MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE = 0.2, 0.24
#: Up to so many different repeated windows are looked up one by one.
_FEW = 40


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _next(values: str) -> Column:
    """The values moved up by one place; the last is null."""
    return F.slice(values, 2, F.greatest(F.size(values), F.lit(1)))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and the counts that the rules are about, one row per document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    has_word = lambda line: F.length(F.translate(line, " \t\v\f\r", "")) > 0
    rows = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), text.alias("text"))
    rows = rows.select("*", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"), F.filter(F.split("text", "\n"), has_word).alias("lines"))
    starts = F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0)))
    rows = rows.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\v\f\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.length("text").alias("chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}+", ""))).alias("upper"),
        F.length(F.regexp_replace("text", r"[\p{L}\s]+", "")).alias("other"),
        F.transform(F.filter("words", lambda w: w.isin(*COMMON_WORDS)), lambda w: F.array_position(F.lit(list(COMMON_WORDS)), w).cast("int")).alias("common"),
        F.transform(starts, lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))).alias("windows"),
    )
    rows = rows.withColumn("sorted", F.sort_array("windows"))
    rows = rows.withColumn("twice", F.array_distinct(F.filter(F.zip_with("sorted", _next("sorted"), lambda a, b: F.when(a == b, a)), lambda h: h.isNotNull())))
    looked_up = F.transform("windows", lambda h, i: F.when(F.array_contains("twice", h), i))
    rows = rows.withColumn("pairs", F.when(F.size("twice") > _FEW, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    side = lambda i: F.get("pairs", i)["h"]
    by_sorting = F.transform("pairs", lambda p, i: F.when((i > 0) & (p["h"] == side(F.greatest(i - 1, F.lit(0)))) | F.coalesce(p["h"] == side(i + 1), F.lit(False)), p["i"]))
    places = F.when(F.size("twice") == 0, F.array().cast("array<int>")).when(F.size("twice") > _FEW, F.sort_array(F.filter(by_sorting, lambda i: i.isNotNull())))
    rows = rows.withColumn("places", places.otherwise(F.filter(looked_up, lambda i: i.isNotNull())))
    covered = _sum(F.zip_with("places", _next("places"), lambda a, b: F.when(a.isNull(), 0).otherwise(F.coalesce(F.least(b - a, F.lit(3)), F.lit(3))).cast("double")))
    rows = rows.withColumn("ranked", F.sort_array(F.concat("common", F.lit(list(range(1, len(COMMON_WORDS) + 2))))))
    upper, symbols, other = F.col("upper"), F.col("n_symbols"), F.col("other") - F.col("n_symbols")
    classes = F.array(upper, F.col("word_chars") - upper - symbols - other, symbols, other, F.col("chars") - F.col("word_chars"))
    # "ranked" holds each number once more than it occurs, in order, so the gaps between first places are counts
    first = [F.array_position("ranked", k + 1) for k in range(len(COMMON_WORDS) + 1)]
    common = [b - a - 1 for a, b in zip(first, first[1:])]
    return rows.select("doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", covered.cast("long").alias("n_repeat_words"),
                       classes.cast("array<double>").alias("classes"), F.array(*common, F.col("n_words") - F.size("common")).cast("array<double>").alias("common"))


def distance(counts: Column, total: Column, reference: Column, reference_total: Column) -> Column:
    """Jensen-Shannon distance of two histograms, given as counts with their sums; 0 if one of them is empty."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = F.zip_with(counts, reference, lambda x, y: part(x / total, y / reference_total) + part(y / reference_total, x / total))
    return F.when((total > 0) & (reference_total > 0), F.sqrt(F.greatest(_sum(terms) / 2, F.lit(0.0)))).otherwise(0.0)


def references(measured: DataFrame) -> DataFrame:
    """Summed histograms of each language that has a word, one row per ``language``."""
    sums = [F.array(*(F.sum(F.col(c)[i]) for i in range(n))).alias(f"{c}_reference") for c, n in (("classes", 5), ("common", len(COMMON_WORDS) + 1))]
    return measured.where("lang is not null and n_words > 0").groupBy(F.col("lang").alias("language")).agg(*sums)


def with_distances(rows: DataFrame) -> DataFrame:
    """Add ``class_distance`` and ``word_distance`` from the reference in the same row."""
    total = lambda c: _sum(F.col(c))
    return rows.withColumns({name: distance(F.col(c), total(c), F.col(f"{c}_reference"), total(f"{c}_reference"))
                             for name, c in (("class_distance", "classes"), ("word_distance", "common"))})


def apply_rules(docs: DataFrame) -> DataFrame:
    """Judge each document (``doc_id``, ``text``, ``lang``) by base rules and by its distance from its language.

    Returns the counts of ``measure``, ``class_distance``, ``word_distance`` and

    * ``base_failed``: fewer than 50 words, or over half of them in 3-word windows that
      occur twice or more,
    * ``kept``: passes the base rules and, with ``MIN_WORDS`` words or more, lies within both distances.

    Null and empty texts have no words and fail.  However rare a language is, its
    documents are held against its own text only.  A document without a language is held
    against the one whose common words are nearest, or to the base rules if there is none.
    Repeated rows are judged alike; columns other than these three are ignored.
    """
    measured = written(measure(docs))
    known = written(references(measured))
    rows = with_distances(measured.where("lang is not null").join(known, F.col("lang") == F.col("language"), "left"))
    unnamed = measured.where("lang is null").withColumn("_row", F.monotonically_increasing_id()).join(known, F.lit(True), "left")
    nearest = F.min_by(F.struct(*rows.columns), F.struct("word_distance", "class_distance", F.coalesce("language", F.lit(""))))
    rows = rows.unionByName(with_distances(unnamed).groupBy("_row").agg(nearest.alias("_near")).select("_near.*"))
    rows = rows.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    near = (F.col("n_words") < MIN_WORDS) | ((F.col("class_distance") <= MAX_CLASS_DISTANCE) & (F.col("word_distance") <= MAX_WORD_DISTANCE))
    return rows.withColumn("kept", ~F.col("base_failed") & near).drop("classes", "common", "language", "classes_reference", "common_reference")
