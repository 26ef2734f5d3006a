"""Document quality by a table of thresholds, in one projection of Spark expressions.

Words are runs of characters other than space and 0x09-0x0D.  A null text counts as
an empty one.  Repeated three-word windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "as", "was", "with", "be", "by", "on", "are", "this", "from", "or", "an", "at",
    "de", "la", "le", "les", "et", "des", "en", "un", "une", "du", "est", "que", "qui", "dans", "pour", "par", "sur", "au", "pas", "avec",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "auf", "ist", "im", "dem", "nicht", "ein", "eine", "als", "auch", "es",
    "el", "los", "las", "se", "del", "con", "no", "una", "su", "para", "al", "lo", "como", "y", "o",
)


@dataclass(frozen=True)
class Threshold:
    """A measure and the range in which a document is kept."""

    measure: str
    least: float
    most: float


#: Ratios are per word, except for lines, which are per line with a word.
THRESHOLDS = (
    Threshold("n_words", 50, float("inf")),
    Threshold("repeat_ratio", 0, 0.5),
    Threshold("symbol_ratio", 0, 0.25),
    Threshold("stop_ratio", 0.05, 1),
    Threshold("dup_line_ratio", 0, 0.3),
    Threshold("mean_word_chars", 2, 20),
)


def repeated_window_words(words: str, grams: str) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""
    placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    # Neighbours in sorted order are equal where a window repeats.
    after = F.zip_with(placed, F.slice(placed, 2, F.greatest(F.size(grams), F.lit(1))),
                       lambda a, b: F.when(a.g == b.g, F.array(a.i, b.i)))
    starts = F.flatten(F.filter(after, lambda pair: pair.isNotNull()))
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2))))
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(F.size(covered)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Counts of each text: (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, n_stop_words)."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))
    cut = docs.select("doc_id", text.alias("text"), words.alias("words"),
                      F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("lines"))
    grams = F.when(F.size("words") >= 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(
        F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))).otherwise(F.array().cast("array<long>"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.translate("text", BLANKS, "")),
        "n_symbols": F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_window_words("words", "grams"),
        "n_lines": F.size("lines"),
        "n_stop_words": F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS))),
    }
    # A filter on a count must not be pushed below the counting, where it would split texts again for every word.
    row = F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))
    return cut.withColumn("grams", grams).select("doc_id", F.inline(F.array(row)))


def judge(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """The counts, the ratios and ``failed``, the names of the measures out of range.

    Ratios of a text without words are zero.
    """
    words = F.greatest("n_words", F.lit(1))
    counted = measure(docs).select(
        "*", (F.col("n_repeat_words") / words).alias("repeat_ratio"), (F.col("n_symbols") / words).alias("symbol_ratio"),
        (F.col("n_stop_words") / words).alias("stop_ratio"), (F.col("word_chars") / words).alias("mean_word_chars"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_ratio"))
    failures = F.array(*(F.when(~F.col(t.measure).between(t.least, t.most), F.lit(t.measure)) for t in thresholds))
    return counted.withColumn("failed", F.array_compact(failures))
