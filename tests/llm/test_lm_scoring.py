import math
import random
from collections import Counter

import pytest

from footfall.llm.lm_scoring import compute_backoff_scores
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)


def brute_force_lm_scores(rows, order, backoff=0.4):
    texts = [tuple(split_words((row[1] or "").lower())) for row in rows]
    counts_by_doc = [
        Counter(
            words[start : start + n]
            for n in range(1, order + 1)
            for start in range(len(words) - n + 1)
        )
        for words in texts
    ]
    corpus_counts = Counter()
    for doc_counts in counts_by_doc:
        corpus_counts.update(doc_counts)
    for row, words, doc_counts in zip(rows, texts, counts_by_doc):
        n_other_words = max(sum(map(len, texts)) - len(words), 1)

        def leave_one_out_count(ngram):
            return corpus_counts[ngram] - doc_counts[ngram] if ngram else n_other_words

        def score(ngram):
            if leave_one_out_count(ngram):
                return leave_one_out_count(ngram) / leave_one_out_count(ngram[:-1])
            return (
                backoff * score(ngram[1:])
                if len(ngram) > 1
                else backoff / n_other_words
            )

        ngrams = [words[max(0, end - order) : end] for end in range(1, len(words) + 1)]
        log10_score = float(sum(math.log10(score(ngram)) for ngram in ngrams))
        n_unseen = sum(not leave_one_out_count((word,)) for word in words)
        n_full_order = sum(
            len(ngram) == order and leave_one_out_count(ngram) > 0 for ngram in ngrams
        )
        yield row[0], len(words), n_unseen, n_full_order, log10_score, (
            10 ** (-log10_score / len(words)) if words else None
        )


@pytest.mark.parametrize(
    "order, passes, block_bytes", [(3, 3, 500), (4, 1, 2**22), (1, 2, 2000)]
)
def test_scores_match_brute_force(spark, order, passes, block_bytes):
    rng = random.Random(23)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(60)))
        for _ in range(150)
    ]
    rows = make_edge_case_rows() + list(
        enumerate(texts + [text.upper() for text in texts[:5]], start=100)
    )
    docs = with_conflicting_columns(documents(spark, rows))
    assert_rows_equal(
        compute_backoff_scores(docs, order, passes=passes, block_bytes=block_bytes),
        brute_force_lm_scores(rows, order),
    )


def test_score_matches_hand_computed_example(spark):
    rows = [(1, "a b c a d"), (2, "a b c"), (3, "a b b")]
    scores = dict(
        collect_rows(
            compute_backoff_scores(documents(spark, rows), passes=1).select(
                "doc_id", "log10_score"
            )
        )
    )
    a = 2 / 6
    b_given_a = 2 / 2
    c_given_a_b = 1 / 2
    a_backoff = 0.4**2 * 2 / 6
    d_unseen = 0.4**3 / 6
    assert scores[1] == pytest.approx(
        math.log10(a * b_given_a * c_given_a_b * a_backoff * d_unseen)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(1, "all alone")]])
def test_empty_and_single_document_corpora(spark, rows):
    assert_rows_equal(
        compute_backoff_scores(documents(spark, rows), passes=1),
        brute_force_lm_scores(rows, 3),
    )
