"""Tests for secret scanning. All keys, tokens and passwords here are synthetic."""

import math
import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from footfall.llm.secret_scan import (
    ALPHABET,
    find_secrets,
    generate_training_samples,
    train_markov_models,
)
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def brute_force_secret_scan(text):
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(11)
    return train_markov_models(
        generate_training_samples(
            documents(spark, [(n, generate_text(rng, 300)) for n in range(100)])
        )
    )


def test_known_patterns_match_brute_force(spark, models):
    rng = random.Random(12)
    parts = [
        "password",
        "PassWd",
        "secret",
        "ſecret",
        "token",
        "API_KEY",
        "apikey",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
    ]
    parts += [
        "😀",
        "é\n",
        "abcde",
        "x",
        "AKIA",
        "Q7" * 7,
        "Q",
        "0123456789ab",
        "0123456789a",
        "token=",
        "secret: '",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    texts += [
        "token=abcde token=abcdef",
        f"AKIA{'A' * 15} AKIA{'A' * 16}",
        f"{'a' * 23} {'a' * 24}",
    ]
    rows = make_edge_case_rows() + list(
        enumerate([*texts, "é token=abc123 " * 3000], start=100)
    )
    scanned = (
        find_secrets(with_conflicting_columns(documents(spark, rows)), models)
        .select("text", "secrets")
        .collect()
    )
    assert len(scanned) == len(rows)
    assert {span.kind for row in scanned for span in row.secrets} == {
        "assign",
        "access",
        "hex",
        "random",
    }
    for text, secrets in scanned:
        assert [
            span[:3] for span in secrets if span.kind != "random"
        ] == brute_force_secret_scan(text)


def test_detects_unseen_random_keys_but_not_identifiers(spark, models):
    rng = random.Random(13)
    alphabets = [
        string.ascii_letters + string.digits,
        ALPHABET,
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 44)))
        for _ in range(200)
    ]
    styles = ["_".join, "-".join, "".join, lambda words: "".join(map(str.title, words))]
    styles += [
        lambda words: "_".join(words).upper(),
        lambda words: f"{words[0]}_{rng.randrange(10**15)}",
    ]
    identifiers = [
        rng.choice(styles)(generate_text(rng, 5).split()) for _ in range(400)
    ]
    rows = [
        (doc_id, f"é {token}, and so on")
        for doc_id, token in enumerate(keys + identifiers)
    ]
    scanned = find_secrets(documents(spark, rows), models).orderBy("doc_id").collect()
    spans = [
        [span[1:3] for span in row.secrets if span.kind == "random"] for row in scanned
    ]
    assert sum(
        doc_spans == [(2, 2 + len(key))] for key, doc_spans in zip(keys, spans)
    ) >= 0.98 * len(keys)
    assert sum(map(bool, spans[len(keys) :])) <= 0.01 * len(identifiers)


def test_log_likelihood_ratio_matches_transition_counts(spark):
    samples = [
        ("abab", True),
        ("aab?a", False),
        (None, True),
        ("ab", None),
        ("", False),
    ]
    trained = train_markov_models(
        spark.createDataFrame(samples, "token string, is_random boolean"), smoothing=0
    )
    prior = 1 / len(ALPHABET)
    ab_ratio = (2 + prior) / (1 + prior)
    ba_ratio = (1 + prior) / 2 / prior
    [log_ratio] = (
        spark.range(1).select(trained.log_likelihood_ratio(lit("aba=é"))).first()
    )
    assert log_ratio == pytest.approx(math.log(ab_ratio * ba_ratio), abs=1e-3)


def test_empty_training_data_detects_only_known_patterns(spark):
    untrained = train_markov_models(generate_training_samples(documents(spark, [])))
    assert find_secrets(documents(spark, []), untrained).isEmpty()
    [row] = find_secrets(
        documents(spark, [(1, "token=q8ZxV2mK7pLw4RtY9b")]), untrained
    ).collect()
    assert [tuple(span) for span in row.secrets] == [("assign", 0, 24, 6, 0.0)]
