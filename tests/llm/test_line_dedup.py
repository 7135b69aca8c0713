import random
from collections import defaultdict
from itertools import accumulate, groupby, pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import split

from footfall.llm.line_dedup import chunk_lines, remove_repeated_chunks
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.samples import (
    documents,
    nulls_last,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed_lines", "n_removed_chunks")


def chunks_by_text(spark, texts, min_lines=2, window=2):
    docs = documents(spark, [(0, text) for text in set(texts)])
    rows = collect_rows(
        docs.select("text", chunk_lines(split("text", "\n"), min_lines, window))
    )
    lines = {text: text.split("\n") for text, _ in rows}
    return {
        text: [lines[text][chunk["start"] :][: chunk["length"]] for chunk in chunks]
        for text, chunks in rows
    }


def sliding_line_windows(text, min_lines=2):
    return {
        (start, start + min_lines)
        for start in range(len(text.split("\n")) - min_lines + 1)
    }


def remove_duplicate_spans(rows, keep_first, get_spans):
    occurrences_by_passage = defaultdict(list)
    for doc_id, text in sorted(
        {(row[0], row[1] or "") for row in rows}, key=lambda row: nulls_last(row[0])
    ):
        lines = text.split("\n")
        for start, end in sorted(get_spans(text)):
            occurrences_by_passage["\n".join(lines[start:end])].append(
                [(doc_id, text, i) for i in range(start, end)]
            )
    duplicate_groups = [
        group
        for passage, group in occurrences_by_passage.items()
        if len(group) > 1 and split_words(passage)
    ]
    removed_lines = {
        line
        for group in duplicate_groups
        for occurrence in group[keep_first:]
        for line in occurrence
    }
    for doc_id, text, *_ in rows:
        lines = text.split("\n") if text else []
        removal_mask = [(doc_id, text, i) in removed_lines for i in range(len(lines))]
        remaining = [line for line, removed in zip(lines, removal_mask) if not removed]
        yield doc_id, text and "\n".join(remaining), len(lines), sum(removal_mask), sum(
            removed for removed, _ in groupby(removal_mask)
        )


def brute_force_line_dedup(spark, rows, keep_first):
    chunks = chunks_by_text(spark, [text or "" for _, text, *_ in rows])

    def get_spans(text):
        bounds = pairwise(accumulate(map(len, chunks[text]), initial=0))
        long_lines = {
            (start, start + 1)
            for start, line in enumerate(text.split("\n"))
            if len(split_words(line)) > 50
        }
        return (
            sliding_line_windows(text)
            | long_lines
            | {(start, end) for start, end in bounds if end - start > 1}
        )

    return remove_duplicate_spans(rows, keep_first, get_spans)


def generate_lines(rng, count):
    return [generate_text(rng, 6) for _ in range(count)]


@pytest.mark.parametrize("keep_first", [True, False])
def test_removals_match_brute_force(spark, keep_first):
    rng = random.Random(4)
    passages = [generate_lines(rng, length) for length in (2, 5, 12, 30)] + [[""] * 12]
    texts = [
        sum(
            (
                generate_lines(rng, rng.randrange(4)) + rng.choice(passages)
                for _ in range(3)
            ),
            [],
        )
        for _ in range(40)
    ]
    rows = make_edge_case_rows() + list(
        enumerate(map("\n".join, texts + texts[:5]), start=100)
    )
    rows += [rows[-1], (None, rows[-2][1])]
    excerpts = [
        passages[3][start:][:length] for start, length in product(range(8), range(2, 7))
    ]
    rows += enumerate(
        (
            "\n".join(generate_lines(rng, 1) + excerpt + generate_lines(rng, 1))
            for excerpt in excerpts
        ),
        start=200,
    )
    cleaned = remove_repeated_chunks(
        with_conflicting_columns(documents(spark, rows)), keep_first=keep_first
    )
    expected = list(brute_force_line_dedup(spark, rows, keep_first))
    assert sum(row[4] for row in expected) > 100
    assert_rows_equal(cleaned.select(*RESULT_COLUMNS), expected)


def test_removes_shifted_passage_and_preserves_surrounding_lines(spark):
    rng = random.Random(5)
    passage = generate_lines(rng, 60)
    surrounding_lines = {
        shift: (generate_lines(rng, shift), generate_lines(rng, 4))
        for shift in range(8)
    }
    rows = [
        (shift, "\n".join(before + passage + after))
        for shift, (before, after) in surrounding_lines.items()
    ]
    cleaned = dict(
        collect_rows(
            remove_repeated_chunks(documents(spark, rows)).select("doc_id", "text")
        )
    )
    assert cleaned.pop(0) == rows[0][1]
    for shift, text in cleaned.items():
        assert [line for line in text.split("\n") if line not in passage] == sum(
            surrounding_lines[shift], []
        )
        assert not any(line in passage for line in text.split("\n"))


@pytest.mark.parametrize("min_lines, keep_first", [(2, True), (2, False), (3, True)])
def test_fully_removes_short_passages_at_every_offset(spark, min_lines, keep_first):
    rng = random.Random(7)
    rows, removed_counts = [], []
    for length in range(2, 7):
        passage = generate_lines(rng, length)
        for before, after in product(range(8), range(3)):
            rows.append(
                (
                    len(rows),
                    "\n".join(
                        generate_lines(rng, before)
                        + passage
                        + generate_lines(rng, after)
                    ),
                )
            )
            is_retained = length < min_lines or (keep_first and before == after == 0)
            removed_counts.append(0 if is_retained else length)
    expected = list(
        remove_duplicate_spans(
            rows, keep_first, lambda text: sliding_line_windows(text, min_lines)
        )
    )
    assert [row[3] for row in expected] == removed_counts
    cleaned = remove_repeated_chunks(
        documents(spark, rows), min_lines, keep_first=keep_first
    )
    assert_rows_equal(cleaned.select(*RESULT_COLUMNS), expected)


def test_overlapping_duplicates_are_removed_and_counted_once(spark):
    rows = list(
        enumerate(map("\n".join, ["abc", "cde", "xabcdey", "abzde", "pqpqpq", "rrrr"]))
    )
    remaining = [
        ("abc", 3, 0, 0),
        ("cde", 3, 0, 0),
        ("xy", 7, 5, 1),
        ("z", 5, 4, 2),
        ("pq", 6, 4, 1),
        ("r", 4, 3, 1),
    ]
    expected = [
        (doc_id, "\n".join(lines), *counts)
        for doc_id, (lines, *counts) in enumerate(remaining)
    ]
    assert_rows_equal(
        remove_repeated_chunks(documents(spark, rows)).select(*RESULT_COLUMNS), expected
    )


@pytest.mark.parametrize("min_lines, keep_first", [(2, True), (4, False)])
def test_lines_over_fifty_words_are_deduplicated_individually(
    spark, min_lines, keep_first
):
    rng = random.Random(8)
    long = generate_text(rng, 51)
    tabbed = generate_text(rng, 51).replace(" ", "\t")
    short = f"  {generate_text(rng, 50)} \r"
    cases = [
        (long, long * keep_first),
        (long, ""),
        (f"before\n{long}\nafter", "before\nafter"),
        (f"{tabbed}\n{tabbed}", tabbed * keep_first),
        *[(text, text) for text in (f"{long} more", short, short)],
    ]
    texts, expected = zip(*cases)
    cleaned = remove_repeated_chunks(
        documents(spark, list(enumerate(texts))), min_lines, keep_first=keep_first
    )
    assert_rows_equal(cleaned.select("doc_id", "text"), list(enumerate(expected)))


@pytest.mark.parametrize("min_lines, window", [(2, 1), (2, 2), (4, 3)])
def test_chunks_cover_all_lines_and_respect_min_lines(spark, min_lines, window):
    rng = random.Random(6)
    texts = ["\n".join(generate_lines(rng, count)) for count in (*range(1, 12), 600)]
    result = chunks_by_text(spark, texts, min_lines, window)
    for text, chunks in result.items():
        assert sum(chunks, []) == text.split("\n")
        assert len(chunks) == 1 or min(map(len, chunks)) >= min_lines
    assert 600 / len(result[texts[-1]]) == pytest.approx(2 * min_lines - 1, rel=0.15)


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    rows = [(1, "ab\ncd"), (2, "ef\ngh"), (3, "ab\ncd")]
    cleaned = remove_repeated_chunks(documents(spark, rows), fingerprint=F.length)
    assert_rows_equal(cleaned.select("doc_id", "text"), [*rows[:2], (3, "")])


def test_empty_input(spark):
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()
