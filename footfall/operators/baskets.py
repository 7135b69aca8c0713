"""Frequent itemset mining over items purchased, or added to the cart, in the same session.

Enumerating all pairs in every basket would let one huge basket dominate the job. These operators use the prefix filter
from set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006) instead. Support is counted in *owners*, either baskets
or users. An itemset with support of at least *s* must also occur outside each of its items' *s - 1* largest owners, so
candidates are generated only there. The largest owners are then only probed for those candidates. Counts stay exact.

An *occurrence* row records that a basket contains the items in ``prefix`` plus ``item_id``, which sorts after them.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    ceil,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from footfall.operators.sessions import (
    SESSION_KEY,
    BUCKET_KEY,
    filter_complete_events,
    build_session_index,
    time_bucket,
)
from footfall.operators.skew import skew_join, repartition_for_explode
from footfall.schemas import CART, PURCHASE
from footfall.sources.storage import Staged, materialize

# Baskets with more items than this are salted to spread candidate generation across tasks.
ITEMS_PER_LANE = 256

_ITEM_SET = ("prefix", "item_id")


def build_session_baskets(events: DataFrame, event_type: str) -> DataFrame:
    """Return the distinct items in each session for the given event type."""
    bucketed_items = (
        filter_complete_events(events, event_type)
        .select("user_id", time_bucket("timestamp"), "item_id")
        .distinct()
    )
    return (
        skew_join(bucketed_items, build_session_index(events), BUCKET_KEY)
        .select(*SESSION_KEY, "item_id")
        .distinct()
    )


def find_copurchased_pairs(events: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return item pairs purchased together in at least ``min_baskets`` sessions, with confidence and lift."""
    baskets = materialize(build_session_baskets(events, PURCHASE))
    basket_sizes = baskets.groupBy(*SESSION_KEY).agg(count("*").alias("size"))
    frequent_items = materialize(
        _filter_by_min_support(
            _build_singleton_itemsets(baskets, basket_sizes, SESSION_KEY), min_baskets
        )
    )
    pairs = (
        _generate_candidate_itemsets(frequent_items)
        .groupBy(col("prefix")[0].alias("item_a"), col("item_id").alias("item_b"))
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    item_counts = baskets.groupBy("item_id").count()
    for side in ("a", "b"):
        pairs = skew_join(
            pairs, item_counts.toDF(f"item_{side}", f"baskets_{side}"), [f"item_{side}"]
        )
    confidence_a = col("baskets") / col("baskets_a")
    return pairs.withColumns(
        {
            "confidence_a": confidence_a,
            "confidence_b": col("baskets") / col("baskets_b"),
            "lift": confidence_a
            * basket_sizes.agg(count("*")).scalar()
            / col("baskets_b"),
        }
    )


def find_frequent_cart_itemsets(events: DataFrame, min_users: int = 3) -> DataFrame:
    """Return every itemset of two or more items that at least ``min_users`` users have had in a single cart.

    As in Apriori, each pass extends only the frequent itemsets, by one item.
    """
    carts = materialize(build_session_baskets(events, CART))
    max_cart_sizes = (
        carts.groupBy(*SESSION_KEY)
        .count()
        .groupBy("user_id")
        .agg(F.max("count").alias("size"))
    )
    levels = [
        Staged(
            _filter_by_min_support(
                _build_singleton_itemsets(carts, max_cart_sizes, ("user_id",)),
                min_users,
            )
        )
    ]
    while levels[-1].count:
        levels.append(
            Staged(
                _filter_by_min_support(
                    _generate_candidate_itemsets(levels[-1].rows), min_users
                )
            )
        )

    items = array_append("prefix", col("item_id"))
    return (
        reduce(DataFrame.unionByName, [level.rows for level in levels[1:] or levels])
        .groupBy(*_ITEM_SET)
        .agg(count("*").alias("carts"), count_distinct("user_id").alias("users"))
        .select(
            array_join(items.cast("array<string>"), ",").alias("item_ids"),
            size(items).alias("item_count"),
            "carts",
            "users",
        )
    )


def _build_singleton_itemsets(
    baskets: DataFrame, owner_sizes: DataFrame, owner_key: tuple[str, ...]
) -> DataFrame:
    """Build single-item occurrences. ``owner`` identifies the basket's owner and sorts by its ``size``."""
    owner = struct("size", *owner_key).alias("owner")
    empty_prefix = array().cast("array<long>")
    return skew_join(baskets, owner_sizes, owner_key).select(
        *SESSION_KEY, owner, empty_prefix.alias("prefix"), "item_id"
    )


def _filter_by_min_support(occurrences: DataFrame, min_support: int) -> DataFrame:
    """Keep occurrences of frequent itemsets and add ``cutoff``, the itemset's ``min_support``-th largest owner."""
    rank = dense_rank().over(Window.partitionBy(*_ITEM_SET).orderBy(desc("owner")))
    cutoffs = (
        occurrences.select(*_ITEM_SET, col("owner").alias("cutoff"), rank.alias("rank"))
        .filter(col("rank") == min_support)
        .drop("rank")
        .distinct()
    )
    return skew_join(occurrences, cutoffs, _ITEM_SET)


def _generate_candidate_itemsets(frequent_itemsets: DataFrame) -> DataFrame:
    """Return all occurrences of each candidate: a union of two frequent itemsets differing only in their last item."""
    # Generate candidates only from owners at or below both itemsets' cutoffs. Salt the self-join on the lower item id.
    num_salts = ceil(col("owner.size") / ITEMS_PER_LANE)
    within_cutoff = frequent_itemsets.filter(col("owner") <= col("cutoff"))
    salted_key = [*SESSION_KEY, "prefix", "lane"]
    salted = repartition_for_explode(
        within_cutoff.withColumn("lane", pmod(xxhash64("item_id"), num_salts)),
        *salted_key,
    )
    replicated = within_cutoff.select(
        *SESSION_KEY,
        "prefix",
        explode(sequence(lit(0), num_salts - 1)).alias("lane"),
        col("item_id").alias("other_id"),
        col("cutoff").alias("other_cutoff"),
    )
    small_owner_matches = salted.join(replicated, salted_key).filter(
        col("item_id") < col("other_id")
    )

    # The remaining baskets belong to the few owners above the lower of the two itemsets' cutoffs.
    first_has_lower_cutoff = col("cutoff") <= col("other_cutoff")
    candidates = small_owner_matches.select(
        "prefix",
        when(first_has_lower_cutoff, col("item_id"))
        .otherwise(col("other_id"))
        .alias("item_id"),
        when(first_has_lower_cutoff, col("other_id"))
        .otherwise(col("item_id"))
        .alias("other_id"),
    ).distinct()
    probes = skew_join(
        candidates, frequent_itemsets.filter(col("owner") > col("cutoff")), _ITEM_SET
    )
    occurrences = frequent_itemsets.select(
        *SESSION_KEY, "prefix", col("item_id").alias("other_id")
    )
    large_owner_matches = skew_join(
        probes, occurrences, occurrences.columns, "left_semi"
    )

    output_columns = [
        *SESSION_KEY,
        "owner",
        array_append("prefix", least("item_id", "other_id")).alias("prefix"),
        greatest("item_id", "other_id").alias("item_id"),
    ]
    return small_owner_matches.select(*output_columns).unionByName(
        large_owner_matches.select(*output_columns)
    )
