"""Text quality rules: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.words import WORD_PATTERN
from fareway.sources.tables import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "a", "in", "is", "that", "for", "it",
              "der", "die", "und", "das", "von", "ist", "zu", "den", "mit", "im",
              "de", "la", "le", "et", "les", "des", "un", "une", "est", "que",
              "el", "los", "en", "y", "las", "por", "con", "se", "del", "al")

#: What a rule can limit, from the columns that ``measured`` adds.
RATIOS = {
    "words": "n_words",
    "mean_word_length": "word_chars / n_words",
    "marks_per_word": "n_marks / n_words",
    # One is added so that a short text without any is not refused.
    "stop_word_share": "(n_stop_words + 1) / n_words",
    "distinct_word_share": "n_distinct_words / sqrt(n_words)",
    "repeated_line_share": "n_dup_lines / n_lines",
}


class Rule(NamedTuple):
    """A ratio must lie between two limits, both included; None leaves a side open."""

    ratio: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("words", low=20),
    Rule("mean_word_length", low=2, high=16),
    Rule("marks_per_word", high=0.3),
    Rule("stop_word_share", low=0.01),
    Rule("distinct_word_share", low=1),
    Rule("repeated_line_share", high=0.5),
)


def measured(documents: DataFrame, text: str = "text", window: int = 8) -> DataFrame:
    """Add counts of words, symbols, lines and repeats of the whole text.

    ``n_repeat_words`` counts the words that lie in any run of ``window`` words
    found at least twice in the text.  Runs are compared by 64-bit hashes, sorted
    inside the row.  A null text counts as one without words.
    """
    def run_hash(hashes: Column, at: Column) -> Column:
        return F.xxhash64(*[F.get(hashes, at + k) for k in range(window)])

    def cover(state: Column, at: Column) -> Column:
        end = at + window
        return F.struct((state["total"] + end - F.greatest(state["end"], at)).alias("total"), end.alias("end"))

    runs_type = "array<struct<run: bigint, at: int>>"
    body = F.coalesce(F.col(text), F.lit(""))
    keep = [F.col(f"`{c}`") for c in documents.columns]
    split = documents.select(F.struct(*keep).alias("row"), body.alias("body"),
                             F.regexp_extract_all(body, F.lit(f"({WORD_PATTERN})")).alias("words"),
                             F.filter(F.split(body, "\n", -1), lambda x: x.rlike(WORD_PATTERN)).alias("lines"))
    hashed = split.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    runs = hashed.withColumn("runs", F.when(F.size("words") >= window, F.transform(
        F.sequence(F.lit(0), F.size("words") - window), lambda i: run_hash(F.col("hashes"), i))))
    ordered = runs.withColumn("ordered", F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"),
        F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
    ).otherwise(F.array().cast(runs_type)))
    twice = F.filter("ordered", lambda x, i: (x["run"] == F.get("ordered", i - 1)["run"])
                     | (x["run"] == F.get("ordered", i + 1)["run"]))
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
    repeated = F.aggregate(F.array_sort(F.transform(twice, lambda x: x["at"])), start, cover, lambda s: s["total"])
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("body", F.lit(r"[#*$%&|<>]")),
        "n_marks": F.regexp_count("body", F.lit(r"[#*$%&|<>!?]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated,
        "n_distinct_words": F.size(F.array_distinct("hashes")),
        "n_stop_words": F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))),
    }
    return ordered.select("row.*", *[c.cast("bigint").alias(name) for name, c in counts.items()])


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The rule table as one boolean expression over the measured columns."""
    limits = [F.expr(RATIOS[r.ratio]) >= r.low for r in rules if r.low is not None]
    limits += [F.expr(RATIOS[r.ratio]) <= r.high for r in rules if r.high is not None]
    return reduce(lambda a, b: a & b, limits, F.lit(True))


def quality_verdicts(documents: DataFrame, rules: tuple[Rule, ...] = RULES,
                     document: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure every text and decide whether it is kept.

    ``base_failed`` marks texts under 20 words or with over 30 % of their words in
    repeated 8-word runs; ``kept`` is true for the others if every rule holds.
    Null, empty and blank texts fail.  Repeated rows each get their own verdict.
    """
    rows = documents.select(F.col(document).alias("id"), F.col(text).alias("body_text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured(rows, "body_text")
            .select(F.col("id").alias(document), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", failed.alias("base_failed"),
                    F.when(failed, False).otherwise(F.coalesce(passes(rules), F.lit(False))).alias("kept"),
                    "n_marks", "n_lines", "n_distinct_words", "n_stop_words"))


def document_quality(spark: SparkSession, data: str) -> DataFrame:
    """Quality counts and verdict of every stored document."""
    return quality_verdicts(read_table(spark, data, "documents"))
