"""Rule-based quality filter: text measures held against a table of thresholds."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import own_prefix, words_of

SYMBOLS = r"#*$%&|<>"
WINDOW = 5
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was what with "
    "au aux avec ce dans de des du elle en est et il la le les leur ne on ou par pas pour que qui "
    "se sur un une "
    "als auch auf aus das dem den der die ein eine für im ist mit nicht sich sie und von zu "
    "al como con del el es esta lo los las más mi no para por se si su sus una y"
).split()


class Rule(NamedTuple):
    """A text of at least ``min_words`` words passes when ``low <= measure <= high``."""

    measure: str
    low: float
    high: float
    min_words: int = 0


RULES = (
    Rule("mean_word_chars", 2, 15),
    Rule("symbols_per_word", 0, 0.1),
    Rule("stop_word_share", 0.02, 1, min_words=50),
    Rule("capital_share", 0, 0.5),
    Rule("exclamations_per_word", 0, 0.2),
    Rule("repeated_line_share", 0, 0.5),
    Rule("bullet_line_share", 0, 0.9),
    Rule("ellipsis_line_share", 0, 0.3),
)


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the struct column ``measures``: counts of each whole text and their ratios.

    Counts: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words in 5-word windows that the text holds more than once).
    NULL texts count as empty; ratios without anything to divide by are 0. An input
    column named ``measures`` is replaced.
    """
    docs = docs.drop("measures")
    own, kept = own_prefix(docs), docs.columns
    words, lines, counts, windows, placed, starts = (
        own + k for k in ("words", "lines", "counts", "windows", "placed", "starts"))
    body = F.coalesce(F.col(text), F.lit(""))
    stop_words = [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]
    n = F.size(words)

    def removed(pattern: str) -> Column:
        return F.length(body) - F.length(F.regexp_replace(body, pattern, ""))

    def lines_where(test) -> Column:
        return F.size(F.filter(lines, test))

    step = docs.withColumns({
        words: words_of(body),
        lines: F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD_CHARACTER))})
    # From here on only numbers are carried: the counts, and a hash of each window.
    step = step.select(*kept, F.struct(
        n.alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
        removed(f"[{SYMBOLS}]+").alias("n_symbols"), removed(r"\p{Lu}+").alias("n_capitals"),
        (F.length(body) - F.length(F.replace(body, F.lit("!"), F.lit("")))).alias("n_exclamations"),
        F.size(F.filter(words, lambda w: w.isin(stop_words))).alias("n_stop_words"),
        F.size(lines).alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        lines_where(lambda x: x.rlike(r"^\s*[-*•]")).alias("n_bullets"),
        lines_where(lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…"))
        .alias("n_ellipses")).alias(counts),
        F.transform(F.slice(words, 1, F.greatest(n - WINDOW + 1, F.lit(0))),
                    lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, WINDOW))))
        .alias(windows))

    # Most texts repeat no window. In the others, sorting the windows with their places
    # brings equal ones together; each repeated one then adds the words up to the next
    # repeated one, a whole window at most.
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    step = step.select(*kept, counts, F.when(repeats, F.array_sort(F.transform(
        windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias(placed))

    def same(x: Column, k: Column) -> Column:
        return F.coalesce(F.get(placed, k)["h"] == x["h"], F.lit(False))

    step = step.select(*kept, counts, F.array_sort(F.transform(
        F.filter(placed, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))
        .alias(starts))
    covered = F.aggregate(
        F.transform(starts, lambda i, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - i, F.lit(WINDOW)))),
        F.lit(0), lambda total, more: total + more)

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(counts)[whole] > 0, F.col(counts)[part] / F.col(counts)[whole]) \
            .otherwise(0.0)

    c = F.col(counts).withField("n_repeat_words", F.coalesce(covered, F.lit(0)))
    return step.select(*kept, F.struct(
        *(c[k].cast("long").alias(k) for k in COUNTS),
        share("word_chars", "n_words").alias("mean_word_chars"),
        share("n_symbols", "n_words").alias("symbols_per_word"),
        share("n_exclamations", "n_words").alias("exclamations_per_word"),
        share("n_stop_words", "n_words").alias("stop_word_share"),
        share("n_capitals", "word_chars").alias("capital_share"),
        share("n_dup_lines", "n_lines").alias("repeated_line_share"),
        share("n_bullets", "n_lines").alias("bullet_line_share"),
        share("n_ellipses", "n_lines").alias("ellipsis_line_share")).alias("measures"))


def broken_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The table compiled to one expression over ``measures``: names of the rules not met."""
    m = F.col("measures")
    return F.filter(F.array(*(
        F.when((m["n_words"] >= r.min_words) & ~m[r.measure].between(r.low, r.high),
               F.lit(r.measure)) for r in rules)),
        lambda name: name.isNotNull())


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``measures``, ``base_failed``, ``broken`` (rules not met) and ``kept``.

    The base check fails texts of fewer than 10 words and texts with over a fifth of
    their words in repeated 5-word windows, so NULL and empty texts fail. Input
    columns with these four names are replaced.
    """
    m = F.col("measures")
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    return measure_text(docs.drop("base_failed", "broken", "kept"), text) \
        .withColumn("base_failed", failed).withColumn("broken", broken_rules(rules)) \
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
