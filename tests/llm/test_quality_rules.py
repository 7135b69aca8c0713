import random
import re
from collections import Counter
from itertools import pairwise

from footfall.llm.quality_rules import STOP_WORDS, Rule, apply_rules
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_text_stats(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    stop_word_variants = {*STOP_WORDS, *map(str.capitalize, STOP_WORDS)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(re.findall("[A-Z]", text)),
        sum(word in stop_word_variants for word in words),
        len(repeated_positions),
        len(lines),
        len(lines) - len(set(lines)),
        sum(line.lstrip(" ").startswith(("- ", "* ", "• ")) for line in lines),
        sum(line.endswith(("...", "…")) for line in lines),
        sum(prev_word == word for prev_word, word in pairwise(words)),
    )


def get_failed_rules(spark, texts, **options):
    result = (
        apply_rules(documents(spark, list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in result] == [not row.failed_rules for row in result]
    return [row.failed_rules for row in result]


def test_counts_match_brute_force(spark):
    rng = random.Random(9)
    parts = [
        "a ",
        "a ",
        "a ",
        "b ",
        "The ",
        "\n",
        "\n \n",
        "\r\n",
        "<#> ",
        "- ",
        "...\n",
        "😀",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(300)] + [
        "ha " * 30_000
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, start=100))
    counts_df = apply_rules(with_conflicting_columns(documents(spark, rows))).select(
        "doc_id", "counts.*"
    )
    assert_rows_equal(
        counts_df, [(row[0], *brute_force_text_stats(row[1])) for row in rows]
    )


def test_each_low_quality_text_fails_expected_rule(spark):
    rng = random.Random(10)
    lines = [
        f"The {generate_text(rng, 4)} of {generate_text(rng, 4)}." for _ in range(12)
    ]
    valid_text = "\n".join(lines)
    failing_texts = {
        "too_short": "The end.",
        "repeated_words": f"{valid_text} {valid_text}".replace("\n", " "),
        "word_length": " ".join(
            f"the {word * 12}" for word in generate_text(rng, 30).split()
        ),
        "symbols": valid_text.replace(" of ", " of $$"),
        "shouting": valid_text.upper().replace(" OF ", " of "),
        "stuttering": " ".join(f"{word} {word}" for word in valid_text.split()),
        "few_stop_words": " ".join(f"word{i}" for i in range(60)),
        "repeated_lines": "\nHome\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": valid_text.replace(".", "..."),
    }
    assert get_failed_rules(spark, [valid_text, None, *failing_texts.values()]) == [
        [],
        ["too_short"],
        *[[name] for name in failing_texts],
    ]


def test_thresholds_are_inclusive(spark):
    rules = [
        Rule("length", "n_words", low=3, high=10),
        Rule("symbols", "n_symbols", "n_words", high=0.3, from_words=4),
    ]
    texts = [
        "a b",
        "# # #",
        "# # a a",
        "### " + "a " * 9,
        "#### " + "a " * 9,
        "a " * 11,
    ]
    assert get_failed_rules(spark, texts, rules=rules) == [
        ["length"],
        [],
        ["symbols"],
        [],
        ["symbols"],
        ["length"],
    ]


def test_empty_input_and_empty_rule_list(spark):
    assert get_failed_rules(spark, []) == []
    assert get_failed_rules(spark, [None], rules=[]) == [[]]
