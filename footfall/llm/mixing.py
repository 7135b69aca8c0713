"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997).

A source whose target is 2.3 times its size contributes two full copies of every document. The remaining 0.3 is
sampled: documents are ranked by their random odds divided by their inclusion odds, and the lowest ranks are selected
until the sample reaches its fixed size. Sizes and targets are measured in words unless ``size`` specifies otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from footfall.llm.documents import (
    WORD_PATTERN,
    document_key,
    materialize,
    sanitized_text,
)
from footfall.llm.expressions import index_range
from footfall.operators.skew import skew_join, with_row_number, with_running_aggregates

# Document size at which the default preference is 0.5.
FRAGMENT_SIZE = 50


class SourceMix:
    """A weighted mix of sources that determines how many copies of each row of ``docs`` to include.

    ``docs`` must have a ``source`` column, where null is treated as its own source. ``weights`` has ``source`` and
    ``weight`` columns. A total of ``budget`` times the corpus size is allocated to sources by weight. Each target is
    capped at ``max_copies`` times the source's size, and the excess is redistributed among the other sources. Sources
    without a positive weight are excluded.

    If a source is sampled at rate f, a row's inclusion probability is f + f (1 - f) (p - mean p), where p is its
    ``preference`` from 0 to 1. By default, fragments have a lower preference than full texts. Each source is within
    half a document of its target. Rows with the same id and text share a rank, so they count as one document for this
    bound and are sampled or skipped together. Rows of size 0, such as null texts, are never included. The result is
    deterministic for the same rows and ``seed``, regardless of row order and partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_copies: int = 3,
        size: Column | None = None,
        preference: Column | None = None,
        seed: int = 0,
    ):
        size = (
            regexp_count(sanitized_text(), lit(WORD_PATTERN)) if size is None else size
        )
        self._rows = docs.select(
            "doc_id",
            "source",
            greatest(size.cast("long"), lit(0)).alias("size"),
            lit(preference).cast("double").alias("preference"),
            (
                (shiftrightunsigned(xxhash64(lit(seed), document_key()), 12) + 0.5)
                / 2**52
            ).alias("uniform"),
            struct("*").alias("row"),
        )
        effective_preference = coalesce(
            "preference", col("size") / (col("size") + FRAGMENT_SIZE)
        )
        # Cast to decimal so that sums do not depend on row order.
        effective_preference = least(
            greatest(effective_preference, lit(0.0)), lit(1.0)
        ).cast("decimal(7, 6)")
        self._rows = self._rows.withColumn("preference", effective_preference)
        self._measured = materialize(self._rows.drop("row")).rows
        targets = _compute_source_targets(self._measured, weights, budget, max_copies)
        self._sources = materialize(
            skew_join(
                targets,
                _compute_rank_cutoffs(self._measured, targets),
                ["source"],
                "left",
            )
        ).rows

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``size``, ``copies``, ``source_size`` and ``target``."""
        return self._with_copies(self._measured).select(
            "doc_id", "source", "size", "copies", "source_size", "target"
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with each selected row unchanged and repeated once per copy."""
        return (
            self._with_copies(self._rows)
            .select("row", explode(index_range(col("copies"))))
            .select("row.*")
        )

    def _with_copies(self, docs: DataFrame) -> DataFrame:
        sampled_copies = when(_pareto_rank() <= col("cutoff"), 1).otherwise(0)
        copies = when(col("size") > 0, col("certain") + sampled_copies).otherwise(0)
        return skew_join(docs, self._sources, ["source"]).withColumn("copies", copies)


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    numbered_sources = with_row_number(
        docs.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    return numbered_sources.select(
        "source", lit(list(cycle))[(col("place") - 1) % len(cycle)].alias("weight")
    )


def _compute_source_targets(
    docs: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target``, split into full copies (``certain``) and a sampled ``fraction`` of one more."""
    mean_preference = try_divide(
        F.sum(col("preference") * col("size")).cast("double"), F.sum("size")
    )
    sizes = docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), mean_preference.alias("mean_preference")
    )
    positive_weights = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        skew_join(sizes, positive_weights, ["source"], "left").fillna({"weight": 0.0}),
        size=F.sum("source_size"),
    )

    cap = col("source_size") * max_copies
    target_per_weight = _solve_target_per_weight(
        sources.rows, cap, budget * (sources.measures["size"] or 0)
    )
    targets = sources.rows.withColumn(
        "target", least(col("weight") * target_per_weight, cap.cast("double"))
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    return targets.withColumns(
        {"certain": floor(rate).cast("int"), "fraction": rate - floor(rate)}
    ).drop("weight")


def _solve_target_per_weight(
    sources: DataFrame, cap: Column, total_target: float
) -> float:
    """Solve for the target per unit weight of uncapped sources. Each iteration caps more sources and raises it."""
    target_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = col("weight") * target_per_weight > cap
        num_capped, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return target_per_weight
        target_per_weight = max(
            target_per_weight, (total_target - (capped_size or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _odds(probability: Column) -> Column:
    return try_divide(probability, 1 - probability)


def _pareto_rank() -> Column:
    """Return the random odds divided by the inclusion odds, or null if the source needs no sampling."""
    fraction = col("fraction")
    inclusion_prob = fraction + fraction * (1 - fraction) * (
        col("preference").cast("double") - col("mean_preference")
    )
    return try_divide(_odds(col("uniform")), _odds(inclusion_prob))


def _compute_rank_cutoffs(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's highest sampled rank. A source of n rows is sorted in sqrt(n) ranges, not in one task."""
    docs = docs.filter(col("size") > 0)
    sources = materialize(
        skew_join(
            targets.filter(col("fraction") > 0),
            docs.groupBy("source").count(),
            ["source"],
        )
    ).rows
    # Factoring out the source's mean odds makes the ranks nearly uniform, which keeps the ranges balanced.
    normalized_rank = col("rank") * _odds(col("fraction"))
    ranked_docs = skew_join(docs, sources, ["source"]).withColumn(
        "rank", _pareto_rank()
    )
    sizes_by_rank = ranked_docs.groupBy(
        "source",
        "rank",
        floor((1 - 1 / (1 + normalized_rank)) * sqrt("count")).alias("range"),
        (col("fraction") * col("source_size")).alias("sample_size"),
    ).agg(F.sum("size").alias("size"))
    cumulative_sizes = with_running_aggregates(
        sizes_by_rank,
        ["source"],
        col("range"),
        ["rank"],
        {"reached": (F.sum, col("size"))},
        True,
    )
    sampled_ranks = cumulative_sizes.filter(
        col("reached") - col("size") / 2 <= col("sample_size")
    )
    return sampled_ranks.groupBy("source").agg(F.max("rank").alias("cutoff"))
