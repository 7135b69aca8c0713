import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import language_id
from tests.llm.samples import generate_text


@pytest.mark.parametrize("characters", [1, 2, 3, 17])
def test_ngram_counts_are_independent_of_chunk_boundaries(monkeypatch, characters):
    rng = random.Random(31)
    texts = pa.array(
        [
            "",
            generate_text(rng, 30),
            "a",
            "12 !!",
            generate_text(rng, 20, "east"),
            "İ 😀 a  b",
            "",
        ]
    )
    unchunked_counts = language_id._count_ngrams(texts)
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", characters)
    for actual, expected in zip(language_id._count_ngrams(texts), unchunked_counts):
        np.testing.assert_array_equal(actual, expected)


def test_peak_memory_for_long_text_is_small_multiple_of_input_size():
    texts = pa.array([generate_text(random.Random(32), 1000) * 1000])
    language_id._count_ngrams(texts[:0])
    tracemalloc.start()
    try:
        language_id._count_ngrams(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 25 * texts.nbytes
