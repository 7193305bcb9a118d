"""Rule-based quality filter: repetition, length, and divergence from how each language usually looks.

Two histograms describe a text: the shares of its characters by class
(letters and the rest, digits, punctuation, symbols, white space) and the shares of its
words that are common words of its language.  Each is compared with the reference of the
text's language by the Jensen-Shannon distance (0: equal, 1: nothing in common).  A text far from
its reference is no ordinary prose of that language: code, tables, word lists, symbol junk, or
another language than declared.  Short texts have noisy histograms, so each comparison has a
minimum length and does not speak below it.

The references come from the documents themselves, over all of them.  Everything runs as Spark
expressions; the references are a few numbers per language and enter the plan as a literal.

A language with little text has no reference, or junk under its code would be compared with itself.
Its texts are compared with the nearest other language, and only by what languages have in common:
how much of a text is digits, punctuation and symbols.  Texts of no declared language (null, malformed,
or a code such as ``und``) are compared with the nearest language in full.  Without any reference, only
length and repetition count.

Empty and null texts have no words and fail the length rule.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollfacts.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
#: Character classes beside "letters and anything else", each as the inside of a regular-expression class.
CLASSES = {
    "digit": "0-9",
    "punctuation": r".,;:!?'\"()\-",
    "symbol": "#*$%&|<>",
    "space": r"\x20\x09-\x0D",
}
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
COMMON_WORDS = 24
MIN_CHARS_FOR_CLASSES = 200
MIN_WORDS_FOR_COMMON = 50
#: Words that a language needs in all its documents together to have a reference.
MIN_REFERENCE_WORDS = 5_000
#: Codes for texts of several, unknown, unlisted or no languages.
NO_LANGUAGE = ("mul", "und", "mis", "zxx")
#: Ordinary prose stays below 0.31 and 0.36, symbol junk and word tables lie above 0.33 and 0.5 (labelled documents).
MAX_CLASS_DISTANCE = 0.32
MAX_WORD_DISTANCE = 0.45


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space."""
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(values: Column, zero: float | int = 0) -> Column:
    return F.aggregate(values, F.lit(zero), lambda total, x: total + x)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight words that occurs twice or more in the text."""
    last = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.when(last > 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, REPEAT_WINDOW)))

    def repeated_starts(keyed: Column) -> Column:
        def same(x: Column, k: Column) -> Column:
            return F.coalesce(F.get(keyed, k)["h"] == x["h"], F.lit(False))

        return F.array_sort(F.transform(F.filter(keyed, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        # A repeated window adds its words up to the start of the next one, eight at most.
        step = lambda i, k: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(REPEAT_WINDOW)))
        return _total(F.transform(at, step))

    def count(h: Column) -> Column:
        keyed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        all_differ = F.size(F.array_distinct(h)) == F.size(h)
        return F.when(all_differ, F.lit(0)).otherwise(_let(_let(keyed, repeated_starts), covered))

    return _let(hashes, count)


def _class_counts(text: Column) -> Column:
    """Characters per class; the first number holds letters and all that is in no other class."""
    counts = [F.length(F.regexp_replace(text, f"[^{inside}]+", F.lit(""))) for inside in CLASSES.values()]
    return _let(F.array(*counts), lambda c: F.concat(F.array(F.length(text) - _total(c)), c))


def _language(lang: Column) -> Column:
    return F.when(lang.rlike("^[a-z]{2,3}$") & ~lang.isin(*NO_LANGUAGE), lang)


def language_references(docs: DataFrame, min_words: int = MIN_REFERENCE_WORDS) -> DataFrame:
    """How each language looks: shares of character classes, and its most common words with their shares.

    One row per well-formed language code with at least ``min_words`` words, so at most some 18,000 small rows.
    """
    known = docs.select(_language(F.col("lang")).alias("lang"), "text").where("lang is not null and text is not null")
    n = len(CLASSES) + 1
    classes = (
        known.select("lang", _class_counts(F.col("text")).alias("c"))
        .groupBy("lang")
        .agg(F.array(*[F.sum(F.get("c", F.lit(i))).cast("double") for i in range(n)]).alias("classes"))
    )
    counts = known.select("lang", F.explode(words_of(F.col("text"))).alias("word")).groupBy("lang", "word").count()
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total")).where(F.col("total") >= min_words)
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    common = (
        counts.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= COMMON_WORDS)
        .join(totals, "lang")
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "word", (F.col("count") / F.col("total")).alias("share")))).alias("top"))
    )
    return classes.join(common, "lang").select(
        "lang",
        F.transform("classes", lambda c: c / _total(F.col("classes"), 0.0)).alias("classes"),
        F.col("top.word").alias("words"),
        F.concat(F.array(1.0 - _total(F.col("top.share"), 0.0)), F.col("top.share")).alias("shares"),
    )


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms with shares that add up to one; between 0 and 1."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    divergence = _total(F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2), 0.0)
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def quality_rules(docs: DataFrame, references: DataFrame | None = None) -> DataFrame:
    """Every row of ``docs`` with the rules' measurements and the verdict ``kept`` added.

    ``docs`` has ``text`` and ``lang``; columns of these names are replaced: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``,
    ``class_distance``, ``word_distance`` (null below the minimum lengths), ``base_failed``, ``kept``.
    ``word_distance`` is null too for languages without a reference.
    """
    rows = (references or language_references(docs)).collect()
    refs = F.from_json(
        F.lit(json.dumps([r.asDict() for r in sorted(rows, key=lambda r: r["lang"])])),
        "array<struct<lang:string,classes:array<double>,words:array<string>,shares:array<double>>>",
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    lang = _language(F.col("lang"))
    has_reference = lang.isNull() | lang.isin([r["lang"] for r in rows])
    own = F.filter(refs, lambda r: lang.isNull() | (r["lang"] == lang))

    def signs(classes: Column) -> Column:
        """The shares with spaces among the letters, as some languages write no spaces."""
        return F.concat(F.array(F.get(classes, F.lit(0)) + F.element_at(classes, -1)), F.slice(classes, 2, len(CLASSES) - 1))

    def class_distance(counts: Column) -> Column:
        def nearest(p: Column) -> Column:
            full = F.array_min(F.transform(own, lambda r: jensen_shannon(p, r["classes"])))
            return F.when(has_reference, full).otherwise(
                F.array_min(F.transform(refs, lambda r: jensen_shannon(signs(p), signs(r["classes"]))))
            )

        return _let(F.transform(counts, lambda c: c / F.length(text)), nearest)

    def word_distance(words: Column) -> Column:
        def one(r: Column) -> Column:
            def shares(common: Column) -> Column:
                share = lambda w: F.size(F.filter(common, lambda x: x == w)) / F.size(words)
                rest = 1 - F.size(common) / F.size(words)
                return F.concat(F.array(rest), F.transform(r["words"], share))

            found = F.filter(words, lambda w: F.array_contains(r["words"], w))
            return _let(_let(found, shares), lambda p: jensen_shannon(p, r["shares"]))

        return F.array_min(F.transform(own, one))

    words, counts = F.col("_words"), F.col("_classes")
    symbol = 1 + list(CLASSES).index("symbol")
    space = 1 + list(CLASSES).index("space")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = (
        docs.withColumns({"_words": words_of(text), "_classes": _class_counts(text), "_lines": lines})
        .withColumns(
            {
                "n_words": F.size(words).cast("long"),
                "word_chars": (F.length(text) - F.get(counts, F.lit(space))).cast("long"),
                "n_symbols": F.get(counts, F.lit(symbol)).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": _repeated_words(words).cast("long"),
                "class_distance": F.when(F.length(text) >= MIN_CHARS_FOR_CLASSES, class_distance(counts)),
                "word_distance": F.when(F.size(words) >= MIN_WORDS_FOR_COMMON, word_distance(words)),
            }
        )
        .drop("_words", "_classes", "_lines")
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    far = (F.coalesce("class_distance", F.lit(0.0)) > MAX_CLASS_DISTANCE) | (
        F.coalesce("word_distance", F.lit(0.0)) > MAX_WORD_DISTANCE
    )
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~far)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality measurements and verdict of every document."""
    judged = quality_rules(read_table(spark, source_dir, "documents").select("doc_id", "text", "lang"))
    return judged.drop("text", "lang")
