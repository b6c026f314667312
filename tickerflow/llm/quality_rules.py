"""Quality rules: a table of thresholds compiled into one Spark projection over each text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# Frequent function words of English, French, German and Spanish, then of Italian, Portuguese, Dutch, Swedish, Danish
# and Norwegian, Polish, Turkish and Indonesian.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "on", "a",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "que", "qui",
    "der", "die", "das", "und", "den", "zu", "von", "ist", "nicht", "mit", "ein", "eine",
    "el", "los", "las", "en", "y", "del", "por", "no", "su", "se",
    "il", "che", "di", "per", "non", "sono", "della",
    "os", "as", "do", "da", "em", "não", "uma", "para", "com",
    "het", "een", "van", "niet", "dat", "zijn", "voor",
    "och", "att", "det", "som", "av", "på",
    "og", "er", "til", "ikke", "af",
    "nie", "się", "na", "jest", "że",
    "ve", "bir", "bu", "için",
    "yang", "dan", "ini", "dengan",
)
# Texts with more bytes per character are in other scripts, to which no stop word belongs.
LATIN_BYTES = 1.5
# Measure, least and greatest value that pass; null is no limit, and a null measure passes.
RULES = (
    ("mean_word_chars", 2.0, 14.0),
    ("symbol_ratio", None, 0.25),
    ("stop_word_ratio", 0.02, None),
    ("dup_line_ratio", None, 0.5),
)
MIN_WORDS = 50
MAX_REPEATED = 0.5


def _repeat_words(grams: Column) -> Column:
    """Words covered by three-word windows that occur more than once, from the windows' hashes in text order.

    Only a text with a repeated window pays for the sort that finds where they are.
    """
    entries = F.transform(grams, lambda gram, at: F.struct(gram.alias("gram"), at.alias("at")))
    ordered = F.array_sort(entries)
    before = F.concat(F.array(F.lit(None).cast("struct<gram:bigint,at:int>")), F.slice(ordered, 1, F.size(grams) - 1))
    after = F.concat(F.slice(ordered, 2, F.size(grams)), F.array(F.lit(None).cast("struct<gram:bigint,at:int>")))
    shared = F.filter(F.arrays_zip(ordered, before, after),
                      lambda x: F.coalesce(x["0"]["gram"] == x["1"]["gram"], F.lit(False)) | F.coalesce(x["0"]["gram"] == x["2"]["gram"], F.lit(False)))
    places = F.array_sort(F.transform(shared, lambda x: x["0"]["at"]))
    covered = F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                          lambda seen, at: F.struct((seen["n"] + at + 3 - F.greatest(seen["end"], at)).alias("n"), (at + 3).alias("end")), lambda seen: seen["n"])
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(covered)


def measure_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures that rules refer to.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` (words in
    three-word windows that the text holds at least twice) and the ratios in ``RULES``. A
    null, empty or wordless text measures 0 throughout. ``stop_word_ratio`` is null for
    texts in other than Latin script.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, SPACE, -1), lambda w: w != "")
    grams = F.transform(F.arrays_zip(F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))), F.slice("_words", 2, F.size("_words")), F.slice("_words", 3, F.size("_words"))),
                        lambda x: F.xxhash64(x["0"], x["1"], x["2"]))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    stop_words = F.size(F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS)))
    counted = (docs.withColumn("_words", words).withColumn("_lines", lines)
               .withColumn("_grams", F.slice(grams, 1, F.greatest(F.size("_words") - 2, F.lit(0)))))
    count = lambda c: c.cast("long")
    ratio = lambda a, b: F.coalesce(a / F.nullif(b, F.lit(0)), F.lit(0.0))
    return (counted
            .withColumns({"n_words": count(F.size("_words")), "word_chars": count(F.length(F.array_join("_words", ""))),
                          "n_symbols": count(F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))),
                          "n_lines": count(F.size("_lines")), "n_dup_lines": count(F.size("_lines") - F.size(F.array_distinct("_lines"))),
                          "n_repeat_words": count(_repeat_words(F.col("_grams"))), "n_stop_words": count(stop_words)})
            .withColumns({"mean_word_chars": ratio(F.col("word_chars"), F.col("n_words")), "symbol_ratio": ratio(F.col("n_symbols"), F.col("word_chars")),
                          "stop_word_ratio": F.when(F.octet_length(text) <= LATIN_BYTES * F.length(text), ratio(F.col("n_stop_words"), F.col("n_words"))), "dup_line_ratio": ratio(F.col("n_dup_lines"), F.col("n_lines"))})
            .drop("_words", "_lines", "_grams"))


def compile_rules(rules=RULES) -> Column:
    """One condition that holds for the rows which pass every rule of the table."""
    limits = [F.col(name) >= least for name, least, _ in rules if least is not None] + [F.col(name) <= most for name, _, most in rules if most is not None]
    return reduce(Column.__and__, [F.coalesce(limit, F.lit(True)) for limit in limits], F.lit(True))


def judge_quality(docs: DataFrame, rules=RULES) -> DataFrame:
    """``docs`` with its measures, ``base_failed`` (too short or too repetitive) and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return measure_quality(docs).withColumn("base_failed", failed).withColumn("kept", ~failed & compile_rules(rules))
