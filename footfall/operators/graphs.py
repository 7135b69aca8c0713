"""Iterative graph algorithms on DataFrames. Results are staged in shared scratch storage to truncate lineage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from footfall.operators.skew import (
    hot_key_threshold,
    skew_join,
    repartition_for_explode,
)
from footfall.session import configured
from footfall.sources.storage import Staged, materialize

# Number of linear recurrence steps to run in one query before materializing the results.
STEPS_PER_STAGE = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected ``component`` label to each ``node`` that has an edge ``(a, b)`` to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each pass merges every node into its lowest-hash
    neighbour, removing a constant fraction of the nodes regardless of graph topology. Even a long chain therefore
    takes a logarithmic number of passes, each on a smaller graph.
    """
    mappings = []
    remaining_edges = Staged(_canonicalize_edges(edges))
    while remaining_edges.count:
        mapping = materialize(
            _choose_contraction_targets(remaining_edges.rows, seed=len(mappings))
        )
        mappings.append(mapping)
        contracted = remaining_edges.rows
        for endpoint in ("a", "b"):
            contracted = skew_join(
                contracted, mapping.withColumnRenamed("node", endpoint), [endpoint]
            )
            contracted = contracted.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        with remaining_edges:
            remaining_edges = Staged(_canonicalize_edges(contracted))

    labels = (
        mappings.pop() if mappings else remaining_edges.rows.toDF("node", "component")
    )
    for mapping in reversed(mappings):
        resolved = skew_join(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _choose_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = when(
        xxhash64(lit(seed), "a") <= xxhash64(lit(seed), "b"), col("a")
    ).otherwise(col("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_hash_node.alias("choice")
        )
        .groupBy("node")
        .agg(min_by("choice", xxhash64(lit(seed), "choice")).alias("component"))
    )


class PartitionedLinks:
    """Links cached for repeated joins on the non-null join key ``end`` to a DataFrame with one row per node.

    The links are partitioned and sorted once, so each join shuffles only the node rows. Links of hubs (hot keys) are
    not repartitioned; only the hubs' node rows are broadcast. As a context manager, it unpersists the partitioned copy
    on exit. Lost cached partitions are recomputed from the staged links.
    """

    def __init__(self, links: Staged, end: str):
        is_hub = col("count") > hot_key_threshold(links.count)
        self._end = end
        self._hubs = Staged(links.rows.groupBy(end).count().filter(is_hub).select(end))
        self._of_hubs = links.rows.join(broadcast(self._hubs.rows), end, "left_semi")
        non_hub_links = (
            links.rows.join(broadcast(self._hubs.rows), end, "left_anti")
            if self.has_hubs
            else links.rows
        )
        self._usual = (
            repartition_for_explode(non_hub_links, end)
            .sortWithinPartitions(end)
            .persist()
        )

    @property
    def has_hubs(self) -> bool:
        return self._hubs.count > 0

    def hubs(self) -> list:
        """Collect the nodes with too many links for one task. There are always fewer than 1,000."""
        return [row[self._end] for row in self._hubs.rows.collect()]

    def join(self, nodes: DataFrame) -> DataFrame:
        """Join the links to ``nodes`` on the join key. If there are hubs, ``nodes`` is evaluated twice."""
        joined = self._usual.join(nodes.hint("merge"), self._end)
        if not self.has_hubs:
            return joined
        hub_nodes = nodes.join(broadcast(self._hubs.rows), self._end)
        return joined.unionByName(self._of_hubs.join(broadcast(hub_nodes), self._end))

    def __enter__(self) -> "PartitionedLinks":
        return self

    def __exit__(self, *exc_info) -> None:
        self._usual.unpersist()
        self._hubs.discard()


def propagate(links: DataFrame, initial_values: DataFrame, steps: int) -> DataFrame:
    """Iterate ``value = sum(weight * source value)`` and return each ``node``'s ``value`` at every ``step`` from 0.

    ``links`` has columns ``source``, ``node`` and ``weight``; ``initial_values`` has ``node`` and ``value``. A node
    with no incoming contributions in a step has no row for that step.

    Each step's output is co-partitioned with the links, so only partial sums are shuffled. Adaptive query execution
    (AQE) is disabled during iteration because it has nothing to optimize and would replan after every shuffle.
    """
    stages = [materialize(initial_values.select("node", "value", lit(0).alias("step")))]
    with (
        Staged(links) as staged_links,
        configured(links.sparkSession, {"spark.sql.adaptive.enabled": "false"}),
        PartitionedLinks(staged_links, "source") as outgoing_links,
    ):
        # With hubs, each step reads its input twice, so a multi-step query plan would grow exponentially.
        steps_per_stage = 1 if outgoing_links.has_hubs else STEPS_PER_STAGE
        for completed_steps in range(0, steps, steps_per_stage):
            values, step_results = stages[-1].filter(col("step") == completed_steps), []
            for step in range(
                completed_steps + 1, min(completed_steps + steps_per_stage, steps) + 1
            ):
                values = _propagate_step(outgoing_links, values)
                step_results.append(values.withColumn("step", lit(step)))
            stages.append(materialize(reduce(DataFrame.union, step_results)))
    return reduce(DataFrame.union, stages)


def _propagate_step(outgoing_links: PartitionedLinks, values: DataFrame) -> DataFrame:
    contributions = outgoing_links.join(
        values.select(col("node").alias("source"), "value")
    )
    sums = contributions.groupBy("node").agg(
        F.sum(col("weight") * col("value")).alias("value")
    )
    # The next join infers this filter anyway. Applying it here lets both consumers of the step reuse one shuffle.
    return sums.filter(col("node").isNotNull())
