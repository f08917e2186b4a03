"""Quality rules on whole texts, compiled from a table of thresholds into Spark expressions.

No user functions run: each measure is a built-in expression over the words and lines of one row,
so texts are never moved between machines.

Defined results: a null or empty text has no words and fails the base rules. Rows keep their
columns; a column named like a result is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words: space, tab and line breaks (9 to 13).
SPACES = " \t\n\x0b\x0c\r"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words in one window when looking for repeated passages.
WINDOW = 8

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich", "und",
    "von", "zu",
    "avec", "dans", "de", "du", "en", "est", "et", "la", "le", "les", "par", "pour", "que", "sur", "un", "une",
    "con", "del", "el", "las", "lo", "los", "no", "para", "por", "se", "su", "y",
)


@dataclass(frozen=True)
class Rule:
    """A text fails when ``measure`` (SQL over the measured columns) leaves ``least`` to ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Texts too short to judge, or made of repeated passages.
BASE_RULES = (
    Rule("few_words", "n_words", least=20),
    Rule("repeated_passages", "100 * n_repeat_words / greatest(n_words, 1)", most=30),
)
RULES = (
    Rule("word_length", "word_chars / n_words", least=2, most=16),
    Rule("symbols", "n_symbols / n_words", most=0.25),
    Rule("stop_words", "n_stop_words / n_words", least=0.02),
    Rule("repeated_lines", "n_dup_lines / n_lines", most=0.3),
)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that rules compare.

    n_words; word_chars, characters in words; n_symbols; n_lines, lines with a word; n_dup_lines,
    those equal to an earlier line; n_stop_words; and n_repeat_words, words in windows of eight that
    the text holds twice or more.
    """
    original = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    whole = F.coalesce(docs[text], F.lit(""))
    split = docs.select(original, whole.alias("text"), F.btrim(whole, F.lit(SPACES)).alias("trimmed"))
    split = split.select("row", "text", F.when(F.col("trimmed") == "", F.array().cast("array<string>"))
                         .otherwise(F.split("trimmed", WHITE_SPACE)).alias("words"),
                         F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("lines"))
    windows = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).otherwise(F.array().cast("array<bigint>"))
    counted = split.select(
        "row", F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        windows.alias("windows"))
    ordered = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(
        F.transform("windows", lambda x, i: F.struct(x.alias("window"), i.alias("at")))))
    results = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words"]
    sorted_ = counted.select("row", *results, ordered.alias("ordered"))
    return sorted_.select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in {*results, "n_repeat_words"}],
        *results, F.coalesce(_covered(F.col("ordered")), F.lit(0)).cast("long").alias("n_repeat_words"))


def _covered(ordered: Column) -> Column:
    """Words under the windows that have an equal neighbour in ``ordered``; null without such windows."""
    repeated = F.filter(ordered, lambda x, i: (
        (F.get(ordered, i - 1)["window"].eqNullSafe(x["window"])) | (F.get(ordered, i + 1)["window"].eqNullSafe(x["window"]))))
    places = F.array_sort(F.transform(repeated, lambda x: x["at"]))
    return F.aggregate(
        places, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda so_far, at: F.struct((so_far["words"] + at + WINDOW - F.greatest(at, so_far["end"])).alias("words"),
                                    (at + WINDOW).alias("end")),
        lambda so_far: so_far["words"])


def failed_rules(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a measured row fails, in the order of ``rules``."""
    def failure(rule: Rule) -> Column:
        value = F.expr(rule.measure)
        fails = F.lit(False)
        if rule.least is not None:
            fails = fails | (value < rule.least)
        if rule.most is not None:
            fails = fails | (value > rule.most)
        return F.when(fails, F.lit(rule.name))
    return F.array_compact(F.array(*[failure(r) for r in rules]))


def judge(docs: DataFrame, text: str = "text", base: tuple[Rule, ...] = BASE_RULES,
          rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measured`` rows with ``base_failed``, ``failed`` (names of all failed rules) and ``kept``."""
    rows = measured(docs, text)
    found = F.when(F.col("base_failed"), failed_rules(base)).otherwise(failed_rules(rules))
    return (rows.withColumn("base_failed", F.size(failed_rules(base)) > 0)
            .withColumn("failed", found)
            .withColumn("kept", F.size("failed") == 0))
