"""Rule-based quality filtering: a table of thresholds compiled into one projection, with no Python UDFs or shuffle."""

import operator
from collections.abc import Collection, Sequence
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    ltrim,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.llm.documents import WORD_PATTERN, sanitized_text, split_words
from footfall.llm.expressions import let, index_range, total

REPEAT_WINDOW = 5

# Common function words in English, German, Spanish and French, one language per line.
STOP_WORDS = """
    the of and to a in is that it for on was with as be this by are at from have not
    der die und in den von zu das mit sich für des auf im ist nicht dem ein eine als
    de la que el en y se los del por las un con una no su para es al lo
    de la le et les des en un du que une est pour qui dans au sur par pas avec
""".split()


class Rule(NamedTuple):
    """A threshold rule: ``count``, or its ratio to the ``per`` count, must be between ``low`` and ``high`` inclusive.

    A 0/0 ratio passes. Texts with fewer than ``from_words`` words also pass, because their ratios are mostly noise.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = 0


# Minimum quality checks for any corpus.
BASE_RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repeated_words", "n_repeat_words", "n_words", high=0.2),
)
PROSE_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", low=3, high=12),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("shouting", "n_capitals", "word_chars", high=0.4),
    Rule("stuttering", "n_echo_words", "n_words", high=0.4),
    Rule("few_stop_words", "n_stop_words", "n_words", low=0.03, from_words=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.4),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", "n_lines", high=0.3, from_words=50),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add ``counts`` (see :func:`compute_text_counts`), ``failed_rules`` (their names) and ``kept`` (none failed).

    A null or empty text has zero counts, so it fails only rules that require a minimum count. Each row is evaluated on
    its own text, so ids and duplicate rows do not affect the result.
    """

    def get_failed_rules(counts: Column) -> Column:
        names = [when(_fails_rule(rule, counts), lit(rule.name)) for rule in rules]
        return array_compact(array(*names).cast("array<string>"))

    return (
        docs.withColumn("counts", compute_text_counts(sanitized_text(), stop_words))
        .withColumn("failed_rules", get_failed_rules(col("counts")))
        .withColumn("kept", size("failed_rules") == 0)
    )


def _fails_rule(rule: Rule, counts: Column) -> Column:
    """Check whether ``counts`` violates ``rule``, using integer arithmetic so a text exactly at a threshold passes."""
    base_count = counts[rule.per] if rule.per else lit(1)
    violations = []
    for compare, threshold in ((operator.lt, rule.low), (operator.gt, rule.high)):
        if threshold is not None:
            fraction = Fraction(threshold).limit_denominator()
            violations.append(
                compare(
                    counts[rule.count] * fraction.denominator,
                    base_count * fraction.numerator,
                )
            )
    return (counts["n_words"] >= rule.from_words) & reduce(
        operator.or_, violations, lit(False)
    )


def compute_text_counts(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct of all the counts that a rule can reference.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols`` and ``n_capitals``: characters in ``#*$%&|<>`` and in A-Z, respectively.
    - ``n_stop_words``: stop words, either as given or capitalised.
    - ``n_echo_words``: words equal to the previous word.
    - ``n_repeat_words``: words in any five-word window that occurs more than once, including the first occurrence.
    - ``n_lines``: lines containing a word. Of these, ``n_dup_lines`` duplicate an earlier line, ``n_bullet_lines``
      start with a bullet, and ``n_ellipsis_lines`` end with an ellipsis.
    """
    stop_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit("[A-Z]")),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_forms))),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(
                    lines, lambda line: ltrim(line).substr(1, 2).isin("- ", "* ", "• ")
                )
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
            "n_echo_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    def split_and_count(text: Column) -> Column:
        nonblank_lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return let(
            split_words(text),
            lambda words: let(
                nonblank_lines, lambda lines: build_counts(text, words, lines)
            ),
        )

    return let(text, split_and_count)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes equal windows adjacent. Most texts skip the sort because their window hashes are all distinct.
    """
    starts = index_range(size(words) - (REPEAT_WINDOW - 1))

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                get(sorted_windows, i - 1)["words"], get(sorted_windows, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        return total(
            transform(
                dup_starts,
                lambda start, i: least(
                    start - get(dup_starts, i - 1), lit(REPEAT_WINDOW)
                ),
            )
        )

    hashes = transform(starts, lambda start: xxhash64(*get_window(start)))
    all_distinct = let(
        hashes, lambda values: size(array_distinct(values)) == size(values)
    )
    windows = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        ),
    )
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(windows), find_duplicate_starts), count_covered_words)
    )
