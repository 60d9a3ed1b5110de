"""Quality rules: a threshold table compiled into one Spark projection.

Each rule bounds one measure of a text (a length or a ratio). ``measures``
adds the measures as columns, ``verdict`` turns a table of rules into one
Boolean expression and a list of the rules a text breaks. Everything is a
built-in expression, so a text never leaves the JVM and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import BLANKS, read

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "be", "on", "as", "by", "at", "are", "this", "from", "or",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "en", "que", "qui", "dans", "pour", "par", "sur", "est", "avec", "au",
    "el", "los", "las", "del", "y", "por", "con", "para", "se", "su", "una", "no", "es", "al", "lo",
)


@dataclass(frozen=True)
class Rule:
    """A text passes if ``low <= measure <= high``; an absent bound always holds."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


#: The default thresholds.
RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repeated_passages", "repeat_ratio", high=0.2),
    Rule("word_length", "mean_word_length", low=2, high=14),
    Rule("symbols", "symbol_ratio", high=0.1),
    Rule("stop_words", "stop_word_ratio", low=0.01),
    Rule("repeated_lines", "dup_line_ratio", high=0.5),
    Rule("exclamations", "exclamation_ratio", high=0.2),
    Rule("ellipses", "ellipsis_line_ratio", high=0.3),
    Rule("bullets", "bullet_line_ratio", high=0.9),
)


def measures(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the measures of its text column.

    Counts (long): n_words, word_chars (code points in words), n_symbols
    (characters of ``#*$%&|<>``), n_dup_lines (lines with a word that equal an
    earlier line), n_repeat_words (words inside 5-word windows that occur at
    least twice). Ratios (double): repeat_ratio, mean_word_length,
    symbol_ratio, stop_word_ratio, exclamation_ratio (per word);
    dup_line_ratio, ellipsis_line_ratio, bullet_line_ratio (per line with a
    word). A null or empty text has only zeros. Windows are compared by their
    64-bit hashes.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    out = df.withColumn("_words", F.array_remove(F.split(body, BLANKS), ""))
    out = out.withColumn("_lines", F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    window = "xxhash64(w, get(_words, i + 1), get(_words, i + 2), get(_words, i + 3), get(_words, i + 4))"
    out = out.withColumn("_windows", F.expr(f"transform(slice(_words, 1, greatest(size(_words) - 4, 0)), (w, i) -> {window})"))
    # Only a text with a repeated window sorts its windows; the places of the repeated ones follow.
    out = out.withColumn("_sorted", F.expr("if(size(array_distinct(_windows)) = size(_windows), slice(array(struct(0L as h, 0 as i)), 1, 0), sort_array(transform(_windows, (h, i) -> struct(h, i))))"))
    places = "transform(_sorted, (x, k) -> if(coalesce(x.h = get(_sorted, k - 1).h, false) or coalesce(x.h = get(_sorted, k + 1).h, false), x.i, -1))"
    out = out.withColumn("_places", F.expr(f"sort_array(array_remove({places}, -1))"))
    covered = "aggregate(transform(_places, (p, k) -> least(5, coalesce(get(_places, k + 1), p + 5) - p)), 0L, (a, b) -> a + b)"
    out = out.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.expr(covered),
            "_stops": F.size(F.filter("_words", lambda w: F.lower(w).isin(*dict.fromkeys(STOP_WORDS)))),
            "_shouts": F.regexp_count(body, F.lit(r"!")),
            "_ellipses": F.size(F.filter("_lines", lambda line: line.rlike(r"(\.\.\.|…)\s*$"))),
            "_bullets": F.size(F.filter("_lines", lambda line: line.rlike(r"^\s*[-*•‣◦]"))),
        }
    )

    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0)).cast("double")

    out = out.withColumns(
        {
            "repeat_ratio": ratio("n_repeat_words", "n_words"),
            "mean_word_length": ratio("word_chars", "n_words"),
            "symbol_ratio": ratio("n_symbols", "n_words"),
            "stop_word_ratio": ratio("_stops", "n_words"),
            "exclamation_ratio": ratio("_shouts", "n_words"),
            "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
            "ellipsis_line_ratio": ratio("_ellipses", "n_lines"),
            "bullet_line_ratio": ratio("_bullets", "n_lines"),
        }
    )
    return out.drop("_words", "_lines", "_windows", "_sorted", "_places", "_stops", "_shouts", "_ellipses", "_bullets")


def verdict(rules: Sequence[Rule] = RULES) -> Column:
    """The names of the rules that a row of ``measures`` breaks, as one array expression."""

    def broken(rule: Rule) -> Column:
        value = F.col(rule.measure)
        over = F.lit(False) if rule.high is None else value > rule.high
        under = F.lit(False) if rule.low is None else value < rule.low
        return F.when(over | under, F.lit(rule.name))

    return F.array_compact(F.array(*map(broken, rules))) if rules else F.array().cast("array<string>")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, whether it fails the two base rules, and whether it is kept.

    One row per row of ``documents``. ``base_failed``: fewer than 10 words, or
    over 20 % of the words in repeated 5-word windows. ``kept``: no rule of
    ``RULES`` is broken; ``broken_rules`` names those that are.
    """
    docs = measures(read(spark, data_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return docs.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.size(verdict()) == 0)).alias("kept"), verdict().alias("broken_rules"),
    )
