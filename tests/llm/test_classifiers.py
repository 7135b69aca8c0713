"""Tests for language identification and quality scoring on held-out texts."""

import random

import pytest
from pyspark.sql.functions import col

from footfall.llm.documents import sample_training_documents
from footfall.llm.language_id import identify_languages, train_language_model
from footfall.llm.quality_classifier import score_quality, train_quality_model
from footfall.schemas import INT, LONG, build_schema
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.samples import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import make_df

LABEL_SCHEMA = build_schema(doc_id=LONG, quality=INT)


def make_multilingual_docs(seed, count, word_count_range):
    rng = random.Random(seed)
    languages = [rng.choice(list(SYLLABLES)) for _ in range(count)]
    return [
        (doc_id, generate_text(rng, rng.randint(*word_count_range), language), language)
        for doc_id, language in enumerate(languages, start=100)
    ]


@pytest.fixture(scope="module")
def language_model(spark):
    return train_language_model(
        with_conflicting_columns(
            documents(
                spark,
                make_multilingual_docs(15, 300, (20, 300)) + make_edge_case_rows(),
            )
        )
    )


def test_identifies_language_of_short_and_long_held_out_texts(spark, language_model):
    rows = make_multilingual_docs(16, 200, (3, 10)) + make_multilingual_docs(
        17, 100, (10, 2000)
    )
    predictions = identify_languages(documents(spark, rows), language_model).collect()
    assert sum(row.lang_pred == row.lang for row in predictions) >= 0.99 * len(rows)
    assert all(0 < row.score <= 1 and not row.rejected for row in predictions)
    assert all(language_model.languages.count(language) > 1 for language in SYLLABLES)


def test_language_prediction_uses_full_text_not_prefix(spark, language_model):
    rng = random.Random(18)
    text = f"{generate_text(rng, 300, 'east').split()[0] * 2000} {generate_text(rng, 5000, 'south')}"
    assert (
        identify_languages(documents(spark, [(1, text)]), language_model)
        .first()
        .lang_pred
        == "south"
    )


def test_unknown_languages_are_rejected_but_assigned_closest_language(
    spark, language_model
):
    rng = random.Random(19)
    alphabets = ("αβγδεζηθικλμνξο  ", "abcdefghijklmnopqrstuvwxyz   ")
    texts = ["".join(rng.choices(alphabet, k=1500)) for alphabet in alphabets]
    predictions = identify_languages(
        documents(spark, list(enumerate(texts))), language_model
    ).collect()
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in predictions)


def test_short_text_with_one_noise_token_is_not_rejected(spark, language_model):
    rng = random.Random(27)
    rows = [
        (doc_id, f"{generate_text(rng, 6)} {rng.randbytes(20).hex()}")
        for doc_id in range(100)
    ]
    assert (
        identify_languages(documents(spark, rows), language_model)
        .filter("rejected")
        .isEmpty()
    )


def test_only_texts_without_letters_are_undetermined(spark, language_model):
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        language_model,
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_language_model_handles_empty_training_data(spark):
    model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), model).isEmpty()
    predictions = identify_languages(documents(spark, [(1, "word"), (2, "42")]), model)
    assert_rows_equal(
        predictions.select("lang_pred", "score", "rejected"),
        [("und", 0.0, False), ("und", 0.0, True)],
    )


def make_quality_labeled_texts(seed, count):
    """Yield ``(doc_id, text, label)`` for clean texts and texts corrupted by uppercasing, symbols or repetition."""
    rng = random.Random(seed)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text[:80]} " * 8,
    ]
    for doc_id in range(100, 100 + count):
        text, is_clean = (
            generate_text(rng, rng.randint(20, 200), rng.choice(list(SYLLABLES))),
            rng.random() < 0.75,
        )
        yield doc_id, text if is_clean else rng.choice(corruptions)(text), int(is_clean)


@pytest.fixture(scope="module")
def quality_model(spark):
    labeled_rows = list(make_quality_labeled_texts(20, 400))
    edge_case_labels = [
        (None, 0),
        (1, 1),
        (2, None),
        (4, 0),
        (4, 1),
        (5, 7),
        (6, 1),
        (-(2**63), 1),
        (99, 0),
    ]
    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in labeled_rows] + make_edge_case_rows())
    )
    return train_quality_model(
        docs,
        make_df(
            spark,
            [(row[0], row[2]) for row in labeled_rows] + edge_case_labels,
            LABEL_SCHEMA,
        ),
    )


def test_predicts_quality_of_held_out_texts(spark, quality_model):
    labeled_rows = list(make_quality_labeled_texts(21, 300))
    scored = score_quality(
        documents(spark, [row[:2] for row in labeled_rows]), quality_model
    )
    scores = dict(collect_rows(scored.select("doc_id", "score")))
    assert sum(
        (scores[doc_id] >= 0.5) == label for doc_id, _, label in labeled_rows
    ) >= 0.98 * len(labeled_rows)


def test_quality_score_uses_full_text_and_is_independent_of_partitioning(
    spark, quality_model
):
    rng = random.Random(22)
    corrupted_suffix_text = (
        f"{generate_text(rng, 2000)} {generate_text(rng, 20_000).upper()}"
    )
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + [(9, corrupted_suffix_text)])
    )
    single_partition_df, multi_partition_df = (
        score_quality(docs.repartition(n), quality_model).select("text", "score")
        for n in (1, 16)
    )
    assert_rows_equal(single_partition_df, multi_partition_df)
    scores = dict(collect_rows(single_partition_df))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""] and scores[corrupted_suffix_text] < 0.5


def test_quality_model_handles_empty_and_single_class_labels(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    empty_model = train_quality_model(
        documents(spark, []), make_df(spark, [], LABEL_SCHEMA)
    )
    assert_rows_equal(
        score_quality(docs, empty_model).select("score"), [(0.5,), (0.5,)]
    )
    assert score_quality(documents(spark, []), empty_model).isEmpty()
    single_class_model = train_quality_model(
        docs, make_df(spark, [(1, 1)], LABEL_SCHEMA)
    )
    assert all(
        row.score > 0.5 for row in score_quality(docs, single_class_model).collect()
    )


def test_training_sample_respects_limits_and_preserves_rare_labels(spark):
    rows = [
        (doc_id, "ten bytes.", "rare" if doc_id < 5 else "common")
        for doc_id in range(2000)
    ] + [(-1, "unlabelled")]
    samples = [
        collect_rows(
            sample_training_documents(
                documents(spark, rows, partitions), col("lang"), 100, max_bytes
            )
        )
        for partitions, max_bytes in ((2, 10**6), (5, 10**6), (2, 500))
    ]
    assert [len(sample) for sample in samples] == [100, 100, 50] and set(
        samples[0]
    ) == set(samples[1])
    assert all([label for *_, label in sample].count("rare") == 5 for sample in samples)
