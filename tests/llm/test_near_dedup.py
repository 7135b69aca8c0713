import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.minhash import MinHashConfig
from footfall.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.samples import (
    documents,
    nulls_last,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = split_words((text or "").translate(LOWER_CASE))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_dedup(rows):
    sets = [shingles(row[1]) for row in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            sets[a]
            and components[a] is not components[b]
            and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
        ):
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    for row, doc_shingles, component in zip(rows, sets, components):
        component_id = min((rows[i][0] for i in component), key=nulls_last)
        yield row[0], len(doc_shingles), component_id, row[0] == component_id


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_near_duplicate_texts():
    """Build a large cluster near the similarity threshold, a long edit chain, and texts sharing only a passage."""
    rng = random.Random(7)
    base = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    texts = [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(150)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:40]]
    chain = [generate_text(rng, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts += chain + [
        f"{generate_text(rng, rng.randint(4, 40))} {passage}" for _ in range(120)
    ]
    texts += texts[::9] + [text.upper().replace(" ", "\n") for text in texts[::11]]
    rng.shuffle(texts)
    return list(enumerate(texts, start=100))


@pytest.mark.parametrize("block_nodes", [8, 256])
def test_components_match_brute_force(spark, block_nodes):
    rows = make_edge_case_rows() + make_near_duplicate_texts()
    result = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), block_nodes=block_nodes
    )
    assert_rows_equal(result, brute_force_near_dedup(rows))


def test_threshold_is_inclusive_and_short_texts_have_one_shingle(spark):
    def make_numbered_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    texts = [
        make_numbered_text("a", 104),
        make_numbered_text("a", 79),
        make_numbered_text("b", 104),
        make_numbered_text("b", 78),
    ]
    texts += ["x y", "X\ty", "y x", "x y z", "É", "é", "", None]
    result = (
        find_near_duplicates(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_shingles for row in result] == [
        100,
        75,
        100,
        74,
        1,
        1,
        1,
        1,
        1,
        1,
        0,
        0,
    ]
    assert [row.component_id for row in result] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
    ]


def test_minhash_collisions_match_binomial_model_assumed_by_miss_rate():
    rng, config = random.Random(8), MinHashConfig()
    word_lists = [[f"w{rng.randrange(10**12)}" for _ in range(44)] for _ in range(2000)]
    full_signatures, truncated_signatures = (
        config.signatures(
            config.shingle_sets(
                pa.array([" ".join(words[:length]) for words in word_lists])
            )
        )
        for length in (44, 34)
    )
    collisions = (full_signatures == truncated_signatures).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.75, abs=0.5)
    assert collisions.std() == pytest.approx(np.sqrt(128 * 0.75 * 0.25), rel=0.1)
    assert collisions.min() > config.min_collisions == 71


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = {
        row
        for row, reference in zip(rows, brute_force_near_dedup(rows))
        if reference[3]
    }
    assert_rows_equal(
        collect_rows(deduplicated.select("doc_id", "text", "lang", "source")), expected
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
