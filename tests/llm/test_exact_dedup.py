import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import (
    col,
    concat_ws,
    element_at,
    length,
    lit,
    sequence,
    size,
    transform,
)

from footfall.llm.exact_dedup import (
    split_content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.samples import (
    documents,
    nulls_last,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=nulls_last)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def make_text_variants():
    """Build text variants that differ in internal whitespace, leading or trailing whitespace, case or segment order."""
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        head = generate_text(rng, 30)
        tail = generate_text(rng, 30)
        text = f"{head} {tail}"
        texts += [
            text,
            text,
            text.replace(" ", "\n"),
            text.replace(" ", " \t "),
            f" {text}",
            f"\n\n{text}",
            f"{text} ",
        ]
        texts += [
            text.upper(),
            f"{tail} {head}",
            text.replace(" ", " "),
            f"{text} {tail}",
        ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=100))


def test_duplicate_groups_match_brute_force(spark):
    rows = make_edge_case_rows() + make_text_variants()
    actual = find_exact_duplicates(
        with_conflicting_columns(documents(spark, rows)), chunk_words=8
    )
    assert_rows_equal(actual.drop("n_chunks"), brute_force_exact_dedup(rows))


@pytest.mark.parametrize(
    "fingerprint", [lambda chunk: length(chunk), lambda chunk: length(chunk) * 0]
)
def test_fingerprint_collisions_do_not_merge_distinct_texts(spark, fingerprint):
    rows = make_text_variants() + [
        (None, "aa"),
        (None, "ab"),
        (1, "ab"),
        (1, "ba"),
        (1, "ba"),
    ]
    actual = find_exact_duplicates(
        documents(spark, rows), chunk_words=8, fingerprint=fingerprint
    )
    assert_rows_equal(actual.drop("n_chunks"), brute_force_exact_dedup(rows))


def test_chunks_reconstruct_text_and_are_stable_under_insertion(spark):
    text = generate_text(random.Random(3), 2000)
    docs = documents(spark, [(0, text), (1, f"a new start {text}")])
    chunks = dict(
        collect_rows(
            docs.select("doc_id", split_content_defined_chunks(col("text"), 16))
        )
    )
    assert " ".join(chunks[0]) == text and 80 < len(chunks[0]) < 180
    assert len(set(chunks[0]) - set(chunks[1])) <= 2


def test_chunks_million_word_text_without_truncation(spark):
    words = transform(
        sequence(lit(1), col("id") + 10**6), lambda number: number.cast("string")
    )
    chunks = spark.range(1).select(
        split_content_defined_chunks(concat_ws(" ", words), 16).alias("chunks")
    )
    num_chunks, last_chunk = chunks.select(
        size("chunks"), element_at("chunks", -1)
    ).first()
    assert num_chunks == pytest.approx(10**6 / 16, rel=0.05) and last_chunk.endswith(
        "1000000"
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated.select("doc_id"),
        [row[:1] for row in brute_force_exact_dedup(rows) if row[3]],
    )
    assert set(
        collect_rows(deduplicated.select("doc_id", "text", "lang", "source"))
    ) <= set(rows)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
