"""Item similarity and recommendations based on users' item-to-item transitions.

Both models score a candidate by the best single path to it in the browsing graph. A path that scores lower than k
others from the same node therefore cannot reach the top k. This makes the results the exact top k over the whole
catalogue without evaluating all item-item or user-item pairs.
"""

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    log2,
    struct,
    when,
)

from footfall.functions.frames import constant_array, make_struct
from footfall.functions.metrics import event_weight
from footfall.operators.browsing import get_distinct_transitions
from footfall.operators.sessions import filter_complete_events
from footfall.operators.skew import (
    explode_range,
    skew_join,
    repartition_for_explode,
    top_k_per_group,
    with_row_number,
)
from footfall.schemas import EVENT_TYPES, SCORE_WEIGHTS, VIEW
from footfall.sources.storage import Staged, materialize

# Each of a user's n distinct transitions has weight VOTE_SCALE / (VOTE_SCALE + n), so crawlers cannot dominate.
VOTE_SCALE = 200

# Weight of a direct edge relative to a two-hop path, whose score is a product of two shares and so much smaller.
DIRECT_LINK_WEIGHT = 0.1

# Recommendations shrink an item's edges by strength / (strength + DOUBT_MOVES), since low transition counts are noisy.
DOUBT_MOVES = 100

# Overfetch factor on the n + k candidates for a user with n items, since some are duplicates or already seen.
_OFFER_MARGIN = 2

# Number of histogram bins per halving of an edge's share.
_STEPS_PER_TIER = 8

# The bucket for a share of 0. No share in a real graph is as small as 2 ** -_LAST_TIER.
_LAST_TIER = 128


def build_item_pairs(events: DataFrame) -> DataFrame:
    """Build the undirected browsing graph: ``item_id``, a greater ``other_id`` and their transition ``weight``."""
    endpoints = ("item_id", "next_item_id")
    return (
        get_distinct_transitions(events)
        .groupBy(
            least(*endpoints).alias("item_id"), greatest(*endpoints).alias("other_id")
        )
        .agg(F.sum(VOTE_SCALE / (VOTE_SCALE + col("user_moves"))).alias("weight"))
    )


def symmetrize_edges(pairs: DataFrame) -> DataFrame:
    """Expand each weighted item pair into two directed edges, one in each direction."""
    src, dst = col("item_id"), col("other_id")
    links = array(
        make_struct(item_id=src, other_id=dst), make_struct(item_id=dst, other_id=src)
    )
    return pairs.select(inline(links), "weight")


def build_item_edges(events: DataFrame) -> DataFrame:
    """Build the bidirectional browsing graph: ``item_id``, ``other_id`` and their transition ``weight``."""
    return symmetrize_edges(build_item_pairs(events))


def compute_weighted_degrees(links: DataFrame) -> DataFrame:
    """Return each item's weighted degree, the sum of its edge weights, as ``strength``."""
    return links.groupBy("item_id").agg(F.sum("weight").alias("strength"))


def _build_normalized_edges(events: DataFrame, shrinkage: float = 0) -> DataFrame:
    """Build edges whose ``share`` is their weight divided by the source item's strength plus ``shrinkage``."""
    links = build_item_edges(events)
    share = col("weight") / (col("strength") + shrinkage)
    return materialize(
        skew_join(links, compute_weighted_degrees(links), ["item_id"]).select(
            "item_id", "other_id", share.alias("share")
        )
    )


def _top_edges_per_item(links: DataFrame, count: int) -> DataFrame:
    """Return each item's top ``count`` edges by share, with their rank in ``place``."""
    return materialize(
        top_k_per_group(links, ["item_id"], [desc("share"), "other_id"], count)
    )


def find_similar_items(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` similar items for each viewed item, ranked by the most likely one- or two-hop path.

    The second hop compensates for sparsity, as most items have too few transitions of their own. Lists with fewer than
    ``k`` results are padded with the items that have the most distinct viewers, at similarity 0.
    """
    scored = (
        _find_candidate_paths(_build_normalized_edges(events), k)
        .unionByName(_build_popular_fallback_edges(events, k + 1))
        .filter(col("item_id") != col("other_id"))
        .groupBy("item_id", col("other_id").alias("similar_item_id"))
        .agg(F.max("share").alias("similarity"))
    )
    ranked = top_k_per_group(
        scored, ["item_id"], [desc("similarity"), "similar_item_id"], k
    )
    return ranked.select("item_id", "place", "similar_item_id", "similarity")


def _find_candidate_paths(links: DataFrame, k: int) -> DataFrame:
    """Return a superset of each item's top ``k`` one- and two-hop paths, with the same schema as ``links``."""
    # Keep k + 1 edges, as one may lead back to the source. The rest outscore any path ending in a weaker edge of that item.
    top_edges = _top_edges_per_item(links, k + 1)
    direct = top_edges.withColumn("share", col("share") * DIRECT_LINK_WEIGHT)
    thresholds = direct.filter(col("place") == k).select(
        "item_id", col("share").alias("to_beat")
    )
    first_hops = skew_join(
        links.toDF("item_id", "via", "first"), thresholds, ["item_id"], "left"
    )
    indirect = (
        skew_join(
            repartition_for_explode(first_hops, "item_id", "via"),
            top_edges.withColumnRenamed("item_id", "via"),
            ["via"],
        )
        .withColumn("share", col("first") * col("share"))
        .filter(col("share") >= coalesce("to_beat", lit(0)))
    )
    return direct.select(*links.columns).union(indirect.select(*links.columns))


def _build_popular_fallback_edges(events: DataFrame, count: int) -> DataFrame:
    """Build zero-share edges from every viewed item to the ``count`` items with the most distinct viewers."""
    items = materialize(
        filter_complete_events(events, VIEW)
        .groupBy("item_id")
        .agg(count_distinct("user_id").alias("viewers"))
    )
    popular_ids = (
        items.orderBy(desc("viewers"), "item_id")
        .limit(count)
        .agg(collect_list("item_id"))
        .scalar()
    )
    return items.withColumn("others", popular_ids).select(
        "item_id", explode("others").alias("other_id"), lit(0.0).alias("share")
    )


def recommend_items(events: DataFrame, k: int = 10, first_look: int = 12) -> DataFrame:
    """Recommend the top ``k`` items that each user has not yet viewed, added to the cart or purchased.

    An item's score is its best edge from one of the user's items, weighted by the user's interest in that item, or
    its global popularity score if that is higher.

    The first pass traverses each item's top ``first_look`` edges. The second traverses the remaining edges that could
    still reach the user's top k, so ``first_look`` splits the work between the passes without affecting the scores.
    For a user with n items, the top n + k of any ranking include k unseen items, which bounds the depth of both passes.

    Most first-pass candidates cannot reach the top k, so only those above an estimated threshold, ``floor``, are
    shuffled. Incomplete lists are backfilled without the threshold, so it does not affect the result either.
    """
    interest = log1p(F.sum(event_weight(SCORE_WEIGHTS))).alias("interest")
    interests = Staged(
        filter_complete_events(events, *EVENT_TYPES)
        .groupBy("user_id", "item_id")
        .agg(interest)
    )
    popularity = with_row_number(
        interests.rows.groupBy("item_id").count(), [], [desc("count"), "item_id"]
    )
    popularity = popularity.select(
        "place", "item_id", (col("count") / max(interests.count, 1)).alias("score")
    )
    links = _build_normalized_edges(events, DOUBT_MOVES)
    top_edges = _top_edges_per_item(links, first_look)

    keep_fraction = (
        _OFFER_MARGIN * (F.count("*") + k) / (F.count("*") * max(first_look, 1))
    )
    min_score = (
        _estimate_share_threshold(keep_fraction, top_edges, popularity)
        * avg("interest")
        / F.max("interest")
    )
    user_aggs = [
        F.count("*").alias("items"),
        F.max("interest").alias("keenest"),
        min_score.cast("float").alias("floor"),
    ]
    users = materialize(interests.rows.groupBy("user_id").agg(*user_aggs))
    profiles = _build_user_profiles(interests.rows, users)
    initial_recs = _build_initial_recommendations(
        users, profiles, top_edges, popularity, k
    )

    backfill_users = users.filter(col("floor") > 0).join(
        initial_recs.filter(col("place") == k), "user_id", "left_anti"
    )
    backfill_users = materialize(
        backfill_users.withColumn("floor", lit(0).cast("float"))
    )
    backfill_profiles = _build_user_profiles(interests.rows, backfill_users)
    unpruned_recs = _build_initial_recommendations(
        backfill_users, backfill_profiles, top_edges, popularity, k
    )
    backfill_recs = unpruned_recs.join(users, "user_id").filter(
        col("score") < col("floor")
    )
    first_pass_recs = initial_recs.unionByName(
        materialize(backfill_recs.select(*initial_recs.columns))
    )

    frontier = _join_profile_edges(
        profiles.unionByName(backfill_profiles),
        top_edges.filter(col("place") == first_look),
    )
    extra_candidates = materialize(
        _expand_candidates(
            frontier, first_pass_recs.filter(col("place") == k), links, k
        )
    )
    rerank_users = materialize(extra_candidates.select("user_id").distinct())
    known, current_recs = (
        df.join(rerank_users, "user_id", "left_semi")
        for df in (interests.rows, first_pass_recs.drop("place"))
    )
    unchanged_recs = first_pass_recs.join(rerank_users, "user_id", "left_anti")
    return unchanged_recs.unionByName(
        _top_unseen_items(current_recs.unionByName(extra_candidates), known, k)
    )


def _estimate_share_threshold(
    fraction: Column, top_edges: DataFrame, popularity: DataFrame
) -> Column:
    """Estimate the share threshold that keeps the given ``fraction`` of all users' edges, or 0 to keep them all."""
    share_bin = ceil(-log2("share") * _STEPS_PER_TIER).alias("step")
    binned_edges = top_edges.select("item_id", share_bin).join(popularity, "item_id")
    bins = sorted(binned_edges.groupBy("step").sum("score").collect())
    cum_weights = list(accumulate(weight for _, weight in bins))
    percentile_bins = [
        bins[bisect_left(cum_weights, cum_weights[-1] * percent / 100)]
        for percent in range(100)
        if bins
    ]
    thresholds = constant_array(
        [2 ** (-row.step / _STEPS_PER_TIER) for row in percentile_bins], "double"
    )
    return coalesce(
        get(thresholds, ceil(least(fraction, lit(1)) * 100).cast("int")), lit(0.0)
    )


def _build_user_profiles(interests: DataFrame, users: DataFrame) -> DataFrame:
    """Join item interests to ``users`` and normalize ``interest`` by each user's maximum."""
    normalized_interest = col("interest") / col("keenest")
    return materialize(
        skew_join(interests, users, ["user_id"])
        .withColumn("interest", normalized_interest)
        .drop("keenest")
    )


def _build_initial_recommendations(
    users: DataFrame,
    profiles: DataFrame,
    links: DataFrame,
    popularity: DataFrame,
    k: int,
) -> DataFrame:
    """Return each user's top ``k`` graph and popularity candidates that score at least the user's ``floor``."""
    candidates = _score_candidates(_join_profile_edges(profiles, links)).unionByName(
        _get_popular_candidates(users, popularity, k)
    )
    return materialize(_top_unseen_items(candidates, profiles, k))


def _join_profile_edges(profiles: DataFrame, links: DataFrame) -> DataFrame:
    """Join each user's items to their outgoing edges, keeping paths that score at least the user's ``floor``."""
    return skew_join(profiles, links, ["item_id"]).filter(_path_score() >= col("floor"))


def _get_popular_candidates(
    users: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return the most popular items that score at least each user's ``floor`` as candidates.

    The scores at ranks 1, 2, 4 and so on bound how much of the ranking is joined for each user.
    """
    sampled_ranks = popularity.filter(bit_count("place") == 1).collect()
    rank_limits = [
        when(col("floor") > row.score, row.place - 1) for row in sampled_ranks
    ]
    depths = users.select(
        "user_id",
        "floor",
        array_min(array(col("items") + k, *rank_limits)).alias("last"),
    )
    candidates = skew_join(
        explode_range(depths, lit(1), col("last"), "place"), popularity, ["place"]
    )
    return candidates.filter(col("score") >= col("floor")).select(
        "user_id", "item_id", "score"
    )


def _path_score() -> Column:
    return col("interest") * col("share")


def _score_candidates(paths: DataFrame) -> DataFrame:
    """Return each path's destination item as a scored candidate for its user."""
    return paths.select(
        "user_id", col("other_id").alias("item_id"), _path_score().alias("score")
    )


def _expand_candidates(
    frontier: DataFrame, kth_recs: DataFrame, links: DataFrame, k: int
) -> DataFrame:
    """Return candidates from edges ranked below the ``frontier`` that still outscore the user's k-th recommendation.

    Each user-item pair is exploded into a range of edge ranks, so every row joins to exactly one edge.
    """
    user_thresholds = kth_recs.select("user_id", col("score").alias("to_beat"))
    threshold = coalesce("to_beat", lit(0))
    expandable = materialize(
        skew_join(frontier, user_thresholds, ["user_id"], "left").filter(
            _path_score() > threshold
        )
    )

    max_bucket = _share_bucket(threshold / col("interest"))
    bucket_limits = expandable.groupBy("item_id").agg(
        F.max(max_bucket).alias("last_tier")
    )
    links = skew_join(links, bucket_limits, ["item_id"]).filter(
        _share_bucket(col("share")) <= col("last_tier")
    )
    links = materialize(links.drop("last_tier"))

    bucket_counts = links.groupBy(
        "item_id", _share_bucket(col("share")).alias("tier")
    ).count()
    bucket_counts = bucket_counts.groupBy("item_id").agg(
        collect_list(struct("tier", "count")).alias("tiers")
    )
    eligible_buckets = F.filter("tiers", lambda bucket: bucket["tier"] <= max_bucket)
    depth = least(
        aggregate(
            eligible_buckets["count"], lit(0).cast("long"), lambda acc, x: acc + x
        ),
        col("items") + k,
    )
    rank_ranges = skew_join(expandable, bucket_counts, ["item_id"]).select(
        "user_id",
        "item_id",
        "interest",
        "to_beat",
        (col("place") + 1).alias("first"),
        depth.alias("last"),
    )
    edge_lookups = explode_range(rank_ranges, col("first"), col("last"), "place")
    ranked_edges = with_row_number(links, ["item_id"], [desc("share"), "other_id"])
    return _score_candidates(
        skew_join(edge_lookups, ranked_edges, ["item_id", "place"]).filter(
            _path_score() > threshold
        )
    )


def _share_bucket(share: Column) -> Column:
    """Bucket a share by floor(-log2(share)), so that an item's edges can be summarized in a few counts."""
    return least(floor(-log2(share)), lit(_LAST_TIER))


def _top_unseen_items(candidates: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` candidates that are not in ``known``, deduplicated by highest score."""
    unseen = (
        candidates.unionByName(
            known.select("user_id", "item_id"), allowMissingColumns=True
        )
        .groupBy("user_id", "item_id")
        .agg(
            F.max("score").alias("best"), bool_or(col("score").isNull()).alias("known")
        )
        .filter(~col("known"))
    )
    ranked = top_k_per_group(unseen, ["user_id"], [desc("best"), "item_id"], k)
    return ranked.select("user_id", "place", "item_id", col("best").alias("score"))
