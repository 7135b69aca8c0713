"""Pack documents into training sequences with a grouping genetic algorithm (Falkenauer, 1996).

Pieces shorter than a full sequence are hash-partitioned into shards of bounded size. Each shard is searched with an
island model, where every island is a separate Spark group with its own population of packings. After each epoch, a
shuffle migrates each island's best packing to the next island in the ring. The search uses only lengths, not token ids.

Even an optimal packing leaves each shard with one partially filled sequence. These are packed together recursively.
"""

from bisect import bisect_left, insort
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from footfall.llm.documents import disable_broadcast, materialize
from footfall.llm.expressions import index_range
from footfall.llm.tokens import tokenize_and_split
from footfall.operators.skew import repartition_for_explode

_INDIVIDUAL_SCHEMA = "shard long, island int, lengths array<int>, bins array<int>, sequences int, unevenness long"

# Maximum number of bins injected from the donor per crossover, and emptied per mutation.
_INJECTED_BINS, _EMPTIED_BINS = 8, 4


class SearchConfig(NamedTuple):
    """Search budget for each shard of about ``shard_pieces`` pieces. ``children`` is per island and epoch."""

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 50
    seed: int = 0


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 0,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece from :func:`~footfall.llm.tokens.tokenize_and_split`.

    Only documents longer than ``capacity`` are split. Each sequence is filled contiguously from offset 0, and no shard
    uses more sequences than best-fit decreasing would. Every row is packed: duplicates are packed once per occurrence,
    null ids stay null, and a null or empty text occupies one ``eos_id`` token. Sequence ids are arbitrary.
    """
    if (
        search.shard_pieces < 2
        or min(capacity, search.islands, search.population, search.epochs) < 1
    ):
        raise ValueError(f"Sequences of {capacity} tokens cannot be packed by {search}")
    tokenized = tokenize_and_split(docs, tokenizer_path, capacity, eos_id)
    is_partial = col("length") < capacity
    pieces = materialize(
        tokenized.withColumn("number", monotonically_increasing_id()),
        partial=count_if(is_partial),
    )
    placements = _assign_pieces_to_sequences(
        pieces.rows.filter(is_partial),
        pieces.measures["partial"] or 0,
        capacity,
        search,
    )
    full_pieces = pieces.rows.filter(~is_partial).withColumns(
        {"sequence_id": col("number"), "offset": lit(0).cast("long")}
    )
    return full_pieces.unionByName(
        pieces.rows.filter(is_partial).join(disable_broadcast(placements), "number")
    ).drop("number")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    columns = [
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    ]
    return pieces.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)


def _assign_pieces_to_sequences(
    pieces: DataFrame, n_pieces: int, capacity: int, search: SearchConfig
) -> DataFrame:
    """Return each piece's ``sequence_id`` (the ``number`` of the sequence's first piece) and ``offset``.

    The least-filled sequence of each shard is treated as one piece and packed recursively, until one shard remains.
    """
    n_shards = max(1, round(n_pieces / search.shard_pieces))
    placements = materialize(_search_shards(pieces, n_shards, capacity, search)).rows
    if n_shards == 1:
        return placements.select("number", "sequence_id", "offset")

    loads = placements.groupBy("shard", col("sequence_id").alias("number")).agg(
        F.sum("length").alias("length")
    )
    least_filled = (
        loads.groupBy("shard")
        .agg(F.min(struct("length", "number")).alias("piece"))
        .select("piece.*")
    )
    merged = _assign_pieces_to_sequences(least_filled, n_shards, capacity, search).toDF(
        "sequence_id", "merged_id", "shift"
    )
    return placements.join(merged, "sequence_id", "left").select(
        "number",
        coalesce("merged_id", "sequence_id").alias("sequence_id"),
        (col("offset") + coalesce("shift", lit(0))).alias("offset"),
    )


def _search_shards(
    pieces: DataFrame, n_shards: int, capacity: int, search: SearchConfig
) -> DataFrame:
    """Return each piece's ``shard`` and its placement in the fittest packing found by that shard's islands."""
    items = sort_array(
        collect_list(struct(col("length").cast("int").alias("length"), "number")),
        asc=False,
    )
    shards = pieces.groupBy(pmod(xxhash64("number"), n_shards).alias("shard")).agg(
        items.alias("items")
    )

    individuals = shards.select(
        "shard",
        explode(index_range(lit(search.islands))).alias("island"),
        col("items.length").alias("lengths"),
        lit(None).cast("array<int>").alias("bins"),
    )
    for epoch in range(search.epochs):
        islands = repartition_for_explode(individuals, "shard", "island").groupBy(
            "shard", "island"
        )
        individuals = islands.applyInArrow(
            make_island_epoch_fn(epoch, capacity, search), _INDIVIDUAL_SCHEMA
        )
    fitness = struct(-col("sequences"), "unevenness", "bins")
    fittest = individuals.groupBy("shard").agg(F.max(fitness)["bins"].alias("bins"))

    placements = shards.join(fittest, "shard").select(
        "shard", inline(arrays_zip("items", "bins"))
    )
    bin_window = Window.partitionBy("shard", "bins").orderBy("items.number")
    return placements.select(
        "shard",
        "items.number",
        "items.length",
        first("items.number").over(bin_window).alias("sequence_id"),
        (F.sum("items.length").over(bin_window) - col("items.length")).alias("offset"),
    )


def make_island_epoch_fn(
    epoch: int, capacity: int, search: SearchConfig
) -> Callable[[pa.Table], pa.Table]:
    """Build the function that evolves one island for one epoch.

    The RNG seed includes the shard, island and epoch, so task retries are deterministic.
    """

    def run_epoch(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        island_id = table["island"][0].as_py()
        lengths = table["lengths"][0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([search.seed, shard, island_id, epoch]),
        )
        if epoch:
            population = [
                island.packing(bins.values.to_numpy()) for bins in table["bins"]
            ]
        else:
            population = island.founders(search.population)
        population = island.evolve(population, search.population, search.children)
        with_migrant = [*population, population[0]]
        return pa.table(
            {
                "shard": pa.array([shard] * len(with_migrant), pa.int64()),
                "island": pa.array(
                    [island_id] * len(population) + [(island_id + 1) % search.islands],
                    pa.int32(),
                ),
                "lengths": pa.array(
                    [lengths] * len(with_migrant), pa.list_(pa.int32())
                ),
                "bins": pa.array(
                    [packing.bins for packing in with_migrant], pa.list_(pa.int32())
                ),
                "sequences": pa.array(
                    [len(packing.loads) for packing in with_migrant], pa.int32()
                ),
                "unevenness": pa.array(
                    [packing.fitness[1] for packing in with_migrant], pa.int64()
                ),
            }
        )

    return run_epoch


class Packing(NamedTuple):
    """A candidate solution: each item's bin and each bin's load.

    Fitness prefers fewer bins, then more uneven loads, which make it easier to empty a bin.
    """

    bins: np.ndarray
    loads: np.ndarray
    fitness: tuple[int, int]


class Island:
    """Genetic operators for one shard, whose item ``lengths`` are sorted in descending order."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng

    def packing(self, bins: np.ndarray) -> Packing:
        """Compute the loads and fitness of a complete assignment, and renumber its bins consecutively."""
        loads = np.bincount(bins, self._lengths).astype(np.int64)
        used = loads > 0
        bin_ids = (np.cumsum(used) - 1).astype(np.int32)
        return Packing(
            bin_ids[bins], loads[used], (-int(used.sum()), int(loads @ loads))
        )

    def founders(self, size: int) -> list[Packing]:
        """Build the initial population: best-fit decreasing, then increasingly perturbed orders for diversity."""
        unplaced = np.full(len(self._lengths), -1)
        jitters = [
            self._random.lognormal(0, i / size / 2, len(unplaced)) for i in range(size)
        ]
        return [
            self._best_fit(unplaced, np.argsort(-self._lengths * jitter, kind="stable"))
            for jitter in jitters
        ]

    def evolve(
        self, population: list[Packing], size: int, children: int
    ) -> list[Packing]:
        """Generate up to ``children`` offspring and return the population, fittest first.

        Each child replaces its parent if it is at least as fit.
        """

        def sort_by_fitness(packings: list[Packing]) -> list[Packing]:
            return sorted(
                packings,
                key=lambda packing: (packing.fitness, packing.bins.tobytes()),
                reverse=True,
            )

        lower_bound = max(
            -(-int(self._lengths.sum()) // self._capacity),
            int((2 * self._lengths > self._capacity).sum()),
        )
        population = sort_by_fitness(population)[:size]
        for _ in range(children):
            if min(len(packing.loads) for packing in population) == lower_bound:
                break
            *tournament, donor = self._random.integers(len(population), size=3)
            parent = max(tournament, key=lambda i: population[i].fitness)
            child = self.crossover(population[parent], population[donor])
            if child.fitness >= population[parent].fitness:
                population[parent] = child
        return sort_by_fitness(population)

    def crossover(self, parent: Packing, donor: Packing) -> Packing:
        """Inject well-filled donor bins, empty the parent bins that held their items, and reinsert displaced items.

        Donor bins are weighted by how much fuller they are than the parent bins holding the same items. As a mutation,
        a few underfilled parent bins are also emptied.
        """
        gains = donor.loads - np.bincount(
            donor.bins, parent.loads[parent.bins]
        ) / np.bincount(donor.bins)
        well_filled = donor.loads >= donor.loads.mean()
        injected = self._some(np.maximum(gains, 0) * well_filled, _INJECTED_BINS)[
            donor.bins
        ]
        emptied = self._some(self._capacity - parent.loads, _EMPTIED_BINS)
        emptied[parent.bins[injected]] = True
        bins = np.where(
            injected,
            donor.bins + len(parent.loads),
            np.where(emptied[parent.bins], -1, parent.bins),
        )
        displaced = np.flatnonzero(bins < 0)
        jitter = self._random.lognormal(
            0, self._random.choice([0, 0.2]), len(displaced)
        )
        return self._best_fit(
            bins,
            displaced[np.argsort(-self._lengths[displaced] * jitter, kind="stable")],
        )

    def _some(self, weights: np.ndarray, max_samples: int) -> np.ndarray:
        """Return a mask of up to ``max_samples`` indices, sampled in proportion to their weights."""
        mask = np.zeros(len(weights), bool)
        cum_weights = np.cumsum(weights)
        if cum_weights[-1] > 0:
            mask[
                np.searchsorted(
                    cum_weights,
                    self._random.random(self._random.integers(1, max_samples + 1))
                    * cum_weights[-1],
                )
            ] = True
        return mask

    def _best_fit(self, bins: np.ndarray, items: np.ndarray) -> Packing:
        """Assign each of ``items``, in order, to the fullest bin it fits in, or to a new bin."""
        bins, placed = bins.copy(), bins >= 0
        residuals = self._capacity - np.bincount(
            bins[placed], self._lengths[placed]
        ).astype(np.int64)
        usable = np.flatnonzero(
            (residuals < self._capacity)
            & (residuals >= self._lengths[items].min(initial=self._capacity))
        )
        open_bins = sorted(zip(residuals[usable].tolist(), usable.tolist()))
        n_bins = len(residuals)
        assignments = []
        for length in self._lengths[items].tolist():
            index = bisect_left(open_bins, (length, 0))
            residual, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self._capacity, n_bins)
            )
            n_bins += bin_id == n_bins
            assignments.append(bin_id)
            if residual > length:
                insort(open_bins, (residual - length, bin_id))
        bins[items] = assignments
        return self.packing(bins)
