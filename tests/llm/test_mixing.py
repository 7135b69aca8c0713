import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from footfall.llm.mixing import SourceMix, assign_cyclic_weights
from footfall.schemas import DOUBLE, TEXT, build_schema
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.samples import make_df


def weights(spark, **by_source):
    return make_df(
        spark, list(by_source.items()), build_schema(source=TEXT, weight=DOUBLE)
    )


def corpus():
    rng = random.Random(14)
    sources = (
        ["big"] * 1500
        + ["medium"] * 500
        + ["small"] * 150
        + ["tiny"] * 10
        + [None] * 200
    )
    return [
        (n, "word " * int(rng.lognormvariate(3.5, 1)), None, source)
        for n, source in enumerate(sources, start=100)
    ]


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "😀", "a10", "", "￿", "a2", "B", "b"]
    docs = documents(spark, [(0, "", None, source) for source in sources])
    expected = zip(["", "B", "a10", "a2", "b", "￿", "😀", None], [5, 2, 1] * 3)
    assert_rows_equal(assign_cyclic_weights(docs, (5, 2, 1)), expected)


def test_excess_over_cap_is_fully_redistributed(spark):
    sizes = {"a": 10, "b": 100, "c": 440, "d": 440, "unweighted": 10, "wordless": 0}
    docs = documents(
        spark,
        [
            (n, "w " * size, None, source)
            for n, (source, size) in enumerate(sizes.items())
        ],
    )
    report = SourceMix(
        docs, weights(spark, a=10.0, b=4.0, c=3.0, d=1.0, wordless=2.0, absent=9.0)
    ).report()
    targets = {
        "a": 30.0,
        "b": 300.0,
        "c": 502.5,
        "d": 167.5,
        "unweighted": 0.0,
        "wordless": 0.0,
    }
    assert_rows_equal(
        report.select("source", "source_size", "target"),
        zip(sizes, sizes.values(), targets.values()),
    )


def test_source_sizes_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark,
):
    rows = corpus()
    docs = documents(spark, rows)
    report = SourceMix(docs, assign_cyclic_weights(docs, (2, 5, 1))).report().collect()
    assert {row.doc_id: row.size for row in report} == {
        row[0]: len(split_words(row[1])) for row in rows
    }
    by_source = defaultdict(list)
    for row in report:
        by_source[row.source, row.source_size, row.target].append(row)
    assert sum(target for *_, target in by_source) == pytest.approx(
        sum(row.size for row in report)
    )
    for (_, size, target), source_rows in by_source.items():
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert {row.copies for row in source_rows if row.size} <= {
            target // size,
            min(target // size + 1, 3),
        }

    repartitioned = documents(spark, rows[::-1], partitions=7)
    assert_rows_equal(
        SourceMix(
            repartitioned, assign_cyclic_weights(repartitioned, (2, 5, 1))
        ).report(),
        report,
    )


def test_sample_has_fixed_size_and_unequal_inclusion_probabilities(spark):
    docs = documents(spark, [(n, "text", None, "only") for n in range(4000)])
    options = {"budget": 1.5, "size": lit(1), "preference": col("doc_id") % 2}
    reports = [
        SourceMix(docs, weights(spark, only=1.0), seed=seed, **options).report()
        for seed in (0, 1)
    ]
    samples = [
        {row.doc_id for row in report.collect() if row.copies == 2}
        for report in reports
    ]
    assert samples[0] != samples[1]
    for sample in samples:
        assert len(sample) == 2000
        assert sum(doc_id % 2 for doc_id in sample) / 2000 == pytest.approx(
            0.5 + 0.5 * 0.5 * (1 - 0.5), abs=0.03
        )


def test_mixed_documents_preserve_rows_and_match_reported_copy_counts(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    mix = SourceMix(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    report = mix.report().collect()
    mixed = mix.documents()
    assert len(report) == len(rows) and mixed.dtypes == docs.dtypes
    assert all(row.copies <= (3 if row.size else 0) for row in report)
    sampled_rows = collect_rows(mixed.select("doc_id", "text", "lang", "source"))
    assert set(sampled_rows) <= set(rows)
    reported_counts = Counter(
        (row.doc_id, row.source) for row in report for _ in range(row.copies)
    )
    assert Counter((row[0], row[3]) for row in sampled_rows) == reported_counts


def test_empty_input(spark):
    docs = documents(spark, [])
    mix = SourceMix(docs, assign_cyclic_weights(docs, (1,)))
    assert mix.report().isEmpty() and mix.documents().isEmpty()
