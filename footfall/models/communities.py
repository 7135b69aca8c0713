"""Communities of co-viewed items, used as proxies for catalogue categories."""

import logging
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from footfall.functions.frames import make_struct
from footfall.models.affinity import (
    symmetrize_edges,
    build_item_pairs,
    compute_weighted_degrees,
)
from footfall.operators.graphs import PartitionedLinks
from footfall.operators.sessions import filter_complete_events
from footfall.operators.skew import skew_join, estimate_num_partitions
from footfall.schemas import VIEW
from footfall.sources.storage import Staged, materialize

logger = logging.getLogger(__name__)

# Much smaller than any real difference in gain. Ties go to the current community, and are otherwise broken by hash.
_TIE_MARGIN = 1e-9


def detect_item_communities(
    events: DataFrame, max_steps: int | None = None
) -> DataFrame:
    """Return each viewed item's community (labelled by minimum item id) and its intra-community share of edge weight.

    Items repeatedly move to the neighbouring community with the highest modularity gain, as in the first phase of the
    Louvain method (Blondel et al., 2008). Unlike plain label propagation, this penalises large communities. Iteration
    stops once modularity no longer improves. A warning is logged if ``max_steps`` is reached before convergence.
    """
    with Staged(build_item_pairs(events)) as pairs:
        links = Staged(
            symmetrize_edges(_discount_popularity(pairs.rows)), weight=F.sum("weight")
        )
    with (
        links,
        PartitionedLinks(links, "other_id") as partitioned_links,
        _Neighbourhoods(
            partitioned_links, estimate_num_partitions(links.rows, links.count)
        ) as neighbourhoods,
    ):
        labels = _optimize_modularity(
            neighbourhoods,
            compute_weighted_degrees(links.rows),
            links.measures["weight"] or 1.0,
            max_steps,
        )

    communities = labels.groupBy("community").agg(
        F.min("item_id").alias("community_id"), F.count("*").alias("community_size")
    )
    viewed_items = filter_complete_events(events, VIEW).select("item_id").distinct()
    return viewed_items.join(
        skew_join(labels, communities, ["community"]), "item_id", "left"
    ).select(
        "item_id",
        coalesce("community_id", "item_id").alias("community_id"),
        coalesce("community_size", lit(1)).alias("community_size"),
        "inside_share",
    )


class _Neighbourhoods:
    """Incrementally maintained edge weights from each item to each neighbouring community.

    The weights are periodically recomputed and cached, partitioned by item. Between rebuilds, an iteration shuffles
    only deltas for the edges of items that have moved since, so the many late iterations with few moves are cheap.
    Hub items are salted with one ``lane`` per community to spread them across partitions.
    """

    def __init__(self, links: PartitionedLinks, num_partitions: int):
        self._links = links
        self._tasks = num_partitions
        self._lane = when(col("item_id").isin(links.hubs()), col("community"))
        self._keys = ["item_id", "lane"] if links.has_hubs else ["item_id"]
        self._sums: DataFrame | None = None
        self._corrected = 0

    def options(self, staged_assignments: Staged) -> DataFrame:
        """Return one row per item and candidate community (current or neighbouring), with the total edge ``weight``.

        Only the current community's row has ``strength`` and ``summed_in``, the item's community in the cached sums.
        """
        assignments = staged_assignments.rows
        num_moved = staged_assignments.measures["moved"]
        self._corrected += num_moved
        # Rebuild the cache once the cumulative cost of the deltas reaches that of a full recomputation.
        if self._sums is None or self._corrected >= staged_assignments.count:
            self._sum_up(assignments)
            assignments = assignments.withColumn("summed_in", col("community"))
            num_moved = 0
        updates = (
            assignments.unionByName(
                self._corrections(assignments), allowMissingColumns=True
            )
            if num_moved
            else assignments
        )
        has_edges = F.sum("links") > 0
        return (
            self._sums.unionByName(self._by_item(updates), allowMissingColumns=True)
            .groupBy("item_id", "lane", "community")
            .agg(
                *[F.max(name).alias(name) for name in ("strength", "summed_in")],
                when(has_edges, F.sum("weight")).alias("weight"),
            )
            .filter(col("weight").isNotNull() | _is_current_community())
            .fillna({"weight": 0.0})
        )

    def _sum_up(self, assignments: DataFrame) -> None:
        self._release()
        labelled_edges = self._links.join(
            assignments.select(col("item_id").alias("other_id"), "community")
        )
        self._sums = (
            self._by_item(labelled_edges.drop("other_id"))
            .groupBy("item_id", "lane", "community")
            .agg(F.sum("weight").alias("weight"), F.count("*").alias("links"))
            .persist()
        )
        # Materialize the cache: Spark only knows a cached DataFrame's partitioning after computing it.
        self._sums.count()
        self._corrected = 0

    def _corrections(self, assignments: DataFrame) -> DataFrame:
        """Return weight and edge-count deltas for moved items. Counts are needed as floats may not cancel exactly."""
        moved_items = assignments.filter(_has_moved()).select(
            col("item_id").alias("other_id"), "summed_in", "community"
        )
        delta_pair = array(
            make_struct(community=col("summed_in"), links=-1),
            make_struct(community=col("community"), links=1),
        )
        deltas = self._links.join(moved_items).select(
            "item_id", "weight", inline(delta_pair)
        )
        return deltas.withColumn("weight", col("weight") * col("links"))

    def _by_item(self, df: DataFrame) -> DataFrame:
        return df.withColumn("lane", self._lane).repartition(self._tasks, *self._keys)

    def _release(self) -> None:
        if self._sums is not None:
            self._sums.unpersist()

    def __enter__(self) -> "_Neighbourhoods":
        return self

    def __exit__(self, *exc_info) -> None:
        self._release()


def _is_current_community() -> Column:
    return col("strength").isNotNull()


def _has_moved() -> Column:
    return col("community") != col("summed_in")


def _optimize_modularity(
    neighbourhoods: _Neighbourhoods,
    items: DataFrame,
    total_weight: float,
    max_steps: int | None,
) -> DataFrame:
    """Return each item's ``community`` and ``inside_share`` in the highest-modularity assignment found.

    Each iteration computes the modularity of its input assignment, before moving any items.
    """
    assignments = items.withColumns(
        {"community": col("item_id"), "summed_in": col("item_id")}
    )
    best_candidates = None
    best_modularity = -1.0
    volume = col("volume")
    staged_assignments = Staged(assignments, moved=count_if(_has_moved()))
    for step in count():
        with staged_assignments:
            volumes = staged_assignments.rows.groupBy("community").agg(
                F.sum("strength").alias("volume")
            )
            volumes = Staged(
                volumes, largest=F.max(volume), squares=F.sum(volume * volume)
            )
            max_volume_share, expected_weight = (
                (volumes.measures[name] or 0) / total_weight
                for name in ("largest", "squares")
            )
            candidates = _prune_candidate_communities(
                neighbourhoods.options(staged_assignments), max_volume_share
            )
            candidates = Staged(
                candidates, inside=F.sum(when(_is_current_community(), col("weight")))
            )
        modularity = (
            (candidates.measures["inside"] or 0) - expected_weight
        ) / total_weight
        if modularity <= best_modularity + _TIE_MARGIN:
            logger.info(
                "Communities settled at modularity %.4f after %d steps",
                best_modularity,
                step - 1,
            )
            break
        if best_candidates:
            best_candidates.discard()
        best_candidates = candidates
        best_modularity = modularity
        if step == max_steps:
            logger.warning(
                "Communities were still improving after %d steps, at modularity %.4f",
                step,
                best_modularity,
            )
            break
        with volumes:
            assignments = _move_items(
                candidates.rows, volumes.rows, total_weight, seed=step
            )
            staged_assignments = Staged(assignments, moved=count_if(_has_moved()))
    inside_share = least(col("weight") / col("strength"), lit(1.0)).alias(
        "inside_share"
    )
    return best_candidates.rows.filter(_is_current_community()).select(
        "item_id", "community", inside_share
    )


def _discount_popularity(pairs: DataFrame) -> DataFrame:
    """Normalise edge weights by their endpoints' weighted degrees, so popular items do not merge communities."""
    degrees = materialize(compute_weighted_degrees(symmetrize_edges(pairs)))
    pairs_with_degrees = skew_join(
        skew_join(pairs, degrees, ["item_id"]),
        degrees.toDF("other_id", "other_strength"),
        ["other_id"],
    )
    weight = col("weight") / sqrt(col("strength") * col("other_strength"))
    return pairs_with_degrees.select("item_id", "other_id", weight.alias("weight"))


def _prune_candidate_communities(
    candidates: DataFrame, max_volume_share: float
) -> DataFrame:
    """Keep each item's current community and viable alternatives. ``torn`` flags items that may have an alternative.

    The size penalty is bounded by that of the largest community, which has ``max_volume_share`` of the total volume.
    A candidate whose weight is below the maximum by more than this bound cannot have the best gain, at any volume.
    """
    item_window = Window.partitionBy("item_id", "lane")
    weight = col("weight")
    threshold = (
        F.max(weight).over(item_window)
        - F.max("strength").over(item_window) * max_volume_share
        - 2 * _TIE_MARGIN
    )
    is_hub = col("lane").isNotNull()
    may_move = is_hub | (
        F.max(when(~_is_current_community(), weight)).over(item_window) >= threshold
    )
    return (
        candidates.withColumns(
            {
                "close": _is_current_community() | is_hub | (weight >= threshold),
                "torn": may_move.eqNullSafe(True),
            }
        )
        .filter("close")
        .drop("close", "lane")
    )


def _move_items(
    candidates: DataFrame, volumes: DataFrame, total_weight: float, seed: int
) -> DataFrame:
    """Return the community assignments after one parallel local-moving iteration.

    Half of the moves into a smaller community are deferred to keep neighbours from oscillating indefinitely.
    """
    current = candidates.filter(_is_current_community())
    movable = candidates.filter("torn").select(
        "item_id", "community", "weight", _is_current_community().alias("is_home")
    )
    movable = skew_join(movable, volumes, ["community"])
    movable = skew_join(
        movable,
        current.filter("torn").select("item_id", "strength", "summed_in"),
        ["item_id"],
    )
    weight, strength, volume, is_current = map(
        col, ("weight", "strength", "volume", "is_home")
    )
    volume_without_item = volume - when(is_current, strength).otherwise(0)
    tie_break = (
        when(is_current, 1).otherwise(pmod(xxhash64("community"), lit(2**20)) / 2**20)
        * _TIE_MARGIN
    )
    gain = weight - strength * volume_without_item / total_weight + tie_break
    target_is_larger = max_by(volume, gain) > max_by(volume, is_current)
    should_move = target_is_larger | (xxhash64(lit(seed), "item_id") < 0)
    updated = movable.groupBy("item_id", "strength", "summed_in").agg(
        when(should_move, max_by("community", gain))
        .otherwise(max_by("community", is_current))
        .alias("community")
    )
    return updated.unionByName(current.filter(~col("torn")).select(*updated.columns))
