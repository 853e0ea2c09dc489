"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

Every rule bounds one measure of a text. Measures and rules are plain data, so a team can read,
change and version the table; ``quality`` turns it into columns that run inside Spark's own
expression engine, over the whole text and without a shuffle.

Defined results for odd input: a NULL text counts as an empty one, an empty text has no words and
fails the length rule, and every ratio of an empty text is 0. Repeated rows are judged alike. Input
columns pass through; a column named like an added one is replaced by it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolake.llm.common import SPACES, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on was with as be by this are or an "
    "der die das und ist nicht ein eine den von zu mit sich auf im dem für "
    "le la les des et en un une que est dans du pour il qui sur au ce "
    "el los las y por con del se lo su para como al"
).split()


@dataclass(frozen=True)
class Rule:
    """Texts of at least ``from_words`` words need ``low <= measure <= high``."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


RULES = (
    Rule("too few words", "n_words", low=10),
    Rule("repeated words", "repeat_ratio", high=0.20),
    Rule("word length", "mean_word_chars", low=2.0, high=15.0),
    Rule("symbols", "symbol_ratio", high=0.10),
    Rule("stop words", "stop_word_ratio", low=0.06, from_words=50),
    Rule("repeated lines", "dup_line_ratio", high=0.50),
)


def _repeated_words(spots: Column) -> Column:
    """Words covered by windows that start at the (sorted) positions ``spots``."""
    reach = F.transform(
        spots, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(spots, i + 1) - p, F.lit(WINDOW)))
    )
    return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts and ratios that rules refer to.

    Counts: ``n_words``; ``word_chars``, code points in words; ``n_symbols``; ``n_dup_lines``, lines
    with a word that equal an earlier line; ``n_repeat_words``, words inside five-word windows that
    occur more than once in the text.
    """
    added = ("__text", "__words", "__hash", "__win", "__order", "__spots", "__lines")
    # Each step is its own projection, so a costly array is computed once however often it is used.
    df = docs.withColumn("__text", F.coalesce(F.col(text).cast("string"), F.lit("")))
    df = df.withColumn("__words", words(F.col("__text")))
    df = df.withColumn("n_words", F.size("__words").cast("long"))
    df = df.withColumn("__hash", F.transform("__words", lambda w: F.xxhash64(w)))
    h = F.col("__hash")
    df = df.withColumn(
        "__win",
        F.when(
            F.col("n_words") > WINDOW,
            F.transform(
                F.slice(h, F.lit(1), F.size(h) - WINDOW + 1),
                lambda first, i: F.xxhash64(first, *(F.get(h, i + k) for k in range(1, WINDOW))),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    win, order = F.col("__win"), F.col("__order")
    # Only a text with a repeated window needs the sort that finds out which ones repeat.
    df = df.withColumn(
        "__order",
        F.when(
            F.size(F.array_distinct(win)) < F.size(win),
            F.array_sort(F.transform(win, lambda x, i: F.struct(x.alias("h"), i.alias("i")))),
        ),
    )
    df = df.withColumn(
        "__spots",
        F.array_sort(
            F.transform(
                F.filter(
                    order,
                    lambda e, i: (e["h"] == F.get(order, i + 1)["h"])
                    | (e["h"] == F.get(order, i - 1)["h"]),
                ),
                lambda e: e["i"],
            )
        ),
    )
    df = df.withColumn("n_repeat_words", F.coalesce(_repeated_words(F.col("__spots")), F.lit(0)).cast("long"))
    df = df.withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long"))
    df = df.withColumn(
        "n_symbols", F.length(F.regexp_replace("__text", f"[^{SYMBOLS}]+", "")).cast("long")
    )
    df = df.withColumn(
        "__lines",
        F.filter(F.split("__text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != ""),
    )
    df = df.withColumn("n_lines", F.size("__lines").cast("long"))
    df = df.withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("__lines")))
    df = df.withColumn(
        "n_stop_words",
        F.size(F.filter("__words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
    )
    each = F.greatest(F.col("n_words"), F.lit(1))
    return df.withColumns(
        {
            "repeat_ratio": F.col("n_repeat_words") / each,
            "mean_word_chars": F.col("word_chars") / each,
            "symbol_ratio": F.col("n_symbols") / each,
            "stop_word_ratio": F.col("n_stop_words") / each,
            "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        }
    ).drop(*added)


def failed(rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that a measured text breaks, in table order."""

    def breaks(rule: Rule) -> Column:
        value = F.col(rule.measure)
        out = F.lit(False)
        if rule.low is not None:
            out = out | (value < rule.low)
        if rule.high is not None:
            out = out | (value > rule.high)
        return (F.col("n_words") >= rule.from_words) & out

    return F.array_compact(F.array(*(F.when(breaks(r), F.lit(r.name)) for r in rules)))


RESULTS = (
    "n_words", "n_repeat_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words",
    "repeat_ratio", "mean_word_chars", "symbol_ratio", "stop_word_ratio", "dup_line_ratio", "failed_rules",
)


def quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with its measures, ``failed_rules`` and ``kept`` (no rule failed)."""
    own = [c for c in docs.columns if c not in (*RESULTS, "kept")]
    judged = measures(docs, text).withColumn("failed_rules", failed(rules))
    # A generator keeps the optimizer from copying the whole projection into a later filter.
    once = judged.select(*own, F.explode(F.array(F.struct(*RESULTS))).alias("__result"))
    return once.select(*own, "__result.*").withColumn("kept", F.size("failed_rules") == 0)


def passing(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that break no rule, with their own columns."""
    rows = docs.select(F.struct("*").alias("__row"), F.col(text).alias("__source"))
    return quality(rows, "__source", rules).where("kept").select("__row.*")
