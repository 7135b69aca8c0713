"""Test the queries with production settings on the sample tables, and the pipeline end to end."""

import hashlib
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, crc32, lit, when

import corpus_pipeline
from footfall.llm import queries
from footfall.sources.storage import materialize
from tests.compare import assert_rows_equal, collect_rows, run_sql
from tests.llm import test_near_dedup, test_quality_rules, test_secret_scan
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import read_rows

JVM_ONLY_QUERIES = (
    queries.exact_copies,
    queries.texts_without_repeats,
    queries.rule_verdicts,
    queries.secret_findings,
)


@pytest.fixture(scope="module")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def quality(sample_dir):
    return {doc_id: label for doc_id, label, _ in read_rows(sample_dir, "labels")}


def test_exact_duplicates_match_sql(spark, sample_dir):
    columns, expected = run_sql(queries.EXACT_COPIES_SQL, sample_dir, ["documents"])
    result = queries.exact_copies(spark, sample_dir)
    assert result.columns == columns
    assert_rows_equal(result, expected)


def test_near_duplicates_match_brute_force(spark, small_dir):
    assert_rows_equal(
        queries.near_copies(spark, small_dir),
        test_near_dedup.brute_force_near_dedup(read_rows(small_dir, "documents")),
    )


def test_quality_classifier_accuracy_on_held_out_set(spark, sample_dir, quality):
    predictions = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    correct = [
        row.predicted == quality[row.doc_id]
        for row in predictions
        if row.held_out and row.doc_id in quality
    ]
    assert len(correct) > 100 and sum(correct) >= 0.97 * len(correct)


def test_language_id_accuracy_on_held_out_set(spark, sample_dir, quality):
    languages = {row[0]: row[2] for row in read_rows(sample_dir, "documents")}
    predictions = queries.document_languages(spark, sample_dir).collect()
    correct = [
        row.lang_pred == languages[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(languages) and sum(correct) >= 0.99 * len(correct)
    assert not [
        row for row in predictions if row.rejected and quality.get(row.doc_id) == 1
    ]


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    for table, column, wrong_label in (
        ("documents", "lang", lit("xx")),
        ("labels", "quality", 1 - col("quality")),
    ):
        df = spark.read.parquet(f"{small_dir}/{table}.parquet")
        mislabeled_df = df.withColumn(
            column, when(is_held_out, wrong_label).otherwise(col(column))
        )
        mislabeled_df.write.parquet(f"{tmp_path}/{table}.parquet")
    for query in (queries.quality_scores, queries.document_languages):
        assert_rows_equal(query(spark, str(tmp_path)), query(spark, small_dir))


def test_rules_keep_high_quality_and_drop_low_quality_texts(spark, sample_dir, quality):
    counts = {
        row[0]: test_quality_rules.brute_force_text_stats(row[1])
        for row in read_rows(sample_dir, "documents")
    }
    result = queries.rule_verdicts(spark, sample_dir).collect()
    for row in result:
        words, characters, symbols, _, _, repeats, _, repeated_lines, *_ = counts[
            row.doc_id
        ]
        assert row[1:7] == (
            words,
            characters,
            symbols,
            repeated_lines,
            repeats,
            words < 10 or 5 * repeats > words,
        )
        assert not (row.base_failed and row.kept)
    correct = [
        row.kept == quality[row.doc_id]
        for row in result
        if row.doc_id in quality and not row.base_failed
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_secret_digests_match_brute_force(spark, sample_dir):
    expected = []
    for doc_id, text, *_ in read_rows(sample_dir, "documents"):
        spans = test_secret_scan.brute_force_secret_scan(text)
        kind_counts = Counter(kind for kind, *_ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                digest,
                bool(spans),
            )
        )
    assert_rows_equal(
        queries.secret_findings(spark, sample_dir).withColumn(
            "spans", col("spans") != ""
        ),
        expected,
    )


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_query_plans_have_no_python_operators(spark, small_dir, plans, query):
    plans.add(query(spark, small_dir))
    assert not plans.naming(
        "Python", "Arrow", "Pandas", "ExistingRDD", "CartesianProduct", "NestedLoopJoin"
    )


def test_each_pipeline_stage_takes_effect(spark):
    rng = random.Random(26)
    languages = enumerate(["south", "north"] * 45, start=100)
    rows = [
        (n, generate_text(rng, 150, language), language, f"source{n % 3}")
        for n, language in languages
    ]
    rows += [
        (200, rows[0][1].replace(" ", "\n"), "south", "a"),
        (201, f"{rows[1][1]} more", "south", "a"),
    ]
    rows += [(202, "".join(rng.choices("αβγδεζηθ ", k=900)), None, "a")]
    docs = input_docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + rows)
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = materialize(stage(spark, docs, "unused"))
        doc_level_df = docs.where("piece = 0") if "piece" in docs.columns else docs
        ids_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_rows(doc_level_df.select("doc_id")))
        )
    identified, exact, near, mixed, packed = ids_by_stage
    assert [
        sorted(ids.keys() & {1, 2, 3, 8, 200, 201, 202}) for ids in ids_by_stage[:3]
    ] == [[200, 201], [201], []]
    assert (identified[6], exact[6], exact[2**63 - 1], near[2**63 - 1]) == (3, 2, 1, 0)
    assert near.keys() >= set(range(100, 190))
    assert mixed.keys() <= near.keys() and mixed != near and packed == mixed


def test_pipeline_packs_sample_data(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    sequence_lengths = Counter()
    for piece in pieces:
        assert (
            piece.ids_crc32 == zlib.crc32(piece.ids)
            and len(piece.ids) == 4 * piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.97 * 2048 * len(sequence_lengths)


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
