import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm.packing import (
    Island,
    SearchConfig,
    assemble_sequences,
    make_island_epoch_fn,
    pack_documents,
)
from footfall.llm.queries import get_tokenizer_path
from footfall.llm.tokens import CachingEncoder
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    """Return a tokenizer and a matching encoder with a cache small enough to force frequent evictions."""
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Tokenizer.from_str(tokenizer_json), CachingEncoder(
        tokenizer_json, remembered_words=8
    )


EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\x1c",
    "it's",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "Σ",
    "İ",
    "J\u030c",
    " Été",
    " THE",
    ".",
    "!!)",
]
TEXT_STRATEGY = st.lists(st.text(max_size=6) | st.sampled_from(EDGE_CASE_STRINGS)).map(
    "".join
)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_word_cache_does_not_change_token_ids(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_every_token_is_packed_exactly_once_without_gaps(spark):
    rng = random.Random(24)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    capacity = 128
    texts = [
        generate_text(rng, int(rng.lognormvariate(2.5, 1))) for _ in range(600)
    ] + ["a " * n for n in (126, 127, 128, 255)]
    rows = make_edge_case_rows() + list(enumerate(texts, start=100))
    docs = with_conflicting_columns(documents(spark, rows))
    pieces = pack_documents(
        docs, get_tokenizer_path(), capacity, search=SearchConfig(shard_pieces=300)
    )

    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), capacity):
            piece_tokens = ids[start : start + capacity]
            expected.append(
                (
                    doc_id,
                    start // capacity,
                    start,
                    len(piece_tokens),
                    piece_tokens.tobytes(),
                )
            )
    assert_rows_equal(
        pieces.select("doc_id", "piece", "start", "length", "ids"), expected
    )

    sequences = defaultdict(bytes)
    for sequence_id, offset, ids in sorted(
        collect_rows(pieces.select("sequence_id", "offset", "ids"))
    ):
        assert 4 * offset == len(sequences[sequence_id])
        sequences[sequence_id] += ids
    assert max(map(len, sequences.values())) == 4 * capacity
    assert len(sequences) <= sum(row[3] for row in expected) / capacity + 4
    assert_rows_equal(
        assemble_sequences(pieces).select("sequence_id", "ids"), sequences.items()
    )


@pytest.mark.parametrize("shard_pieces", [8, 100])
def test_partially_filled_sequences_are_merged_across_shards(spark, shard_pieces):
    docs = documents(spark, [(n, "a " * (n % 4)) for n in range(400)])
    pieces = pack_documents(
        docs, get_tokenizer_path(), 1000, search=SearchConfig(shard_pieces, epochs=1)
    )
    sequence_ids, offsets, lengths = zip(
        *sorted(collect_rows(pieces.select("sequence_id", "offset", "length")))
    )
    assert len(lengths) == 400 and len(set(sequence_ids)) == 1
    assert [*offsets, 1000] == [0, *np.cumsum(lengths)]


@pytest.mark.parametrize(
    "capacity, search",
    [
        (0, SearchConfig()),
        (8, SearchConfig(shard_pieces=1)),
        (8, SearchConfig(epochs=0)),
    ],
)
def test_rejects_invalid_capacity_or_search_config(spark, capacity, search):
    with pytest.raises(ValueError):
        pack_documents(
            documents(spark, []), get_tokenizer_path(), capacity, search=search
        )


def make_adversarial_lengths():
    """Return item lengths that exactly fill 40 bins of 1,000, three per bin, but that greedy packing handles poorly."""
    rng = np.random.default_rng(25)
    first = rng.integers(380, 490, 40)
    second = rng.integers(250, (1000 - first) // 2)
    return -np.sort(-np.concatenate([first, second, 1000 - first - second]))


def test_genetic_search_outperforms_best_fit_decreasing():
    lengths = make_adversarial_lengths()
    island = Island(lengths, 1000, np.random.default_rng(0))
    initial_population = island.founders(4)
    population = island.evolve(initial_population, 4, children=600)
    assert len(population[0].loads) < min(
        len(individual.loads) for individual in initial_population
    )
    assert len(population[0].loads) <= len(initial_population[0].loads) - 3
    for packing in population:
        assert (np.bincount(packing.bins, lengths) == packing.loads).all()
        assert 0 < packing.loads.min() and packing.loads.max() <= 1000


def test_epoch_migrates_elite_to_next_island_and_is_deterministic():
    initial_state = pa.table(
        {"shard": [0], "island": [2], "lengths": [make_adversarial_lengths().tolist()]}
    )
    rows, rerun_rows = (
        make_island_epoch_fn(0, 1000, SearchConfig(islands=3, population=4))(
            initial_state
        ).to_pylist()
        for _ in range(2)
    )
    assert rows == rerun_rows and [row["island"] for row in rows] == [2, 2, 2, 2, 0]
    assert (
        rows[-1]["bins"]
        == max(rows[:4], key=lambda row: (-row["sequences"], row["unevenness"]))["bins"]
    )


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), get_tokenizer_path()).isEmpty()
