import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from footfall.functions.clock import DAY_MS
from footfall.operators import audience, baskets, browsing, graphs, skew
from footfall.schemas import CART, PURCHASE
from footfall.sources.storage import Staged
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.samples import make_edge_case_events, event, make_df


def test_resolve_user_identities(spark):
    chain_events = [
        event(1000 + step + offset, None, client=f"link-{step}")
        for step in range(60)
        for offset in (0, 1)
    ]
    shared_client_events = [
        event(user, 0, client="kiosk") for user in range(2000, 2300)
    ]
    rows = make_edge_case_events() + chain_events + shared_client_events

    components = {row[0]: {row[0]} for row in rows if row[0] is not None}
    first_user_by_client = {}
    for user, _, _, _, client, _ in rows:
        if user is not None and client not in (None, "", "undefined"):
            merged = (
                components[user]
                | components[first_user_by_client.setdefault(client, user)]
            )
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (user, min(component), len(component)) for user, component in components.items()
    ]
    assert_rows_equal(audience.resolve_user_identities(make_df(spark, rows)), expected)


def test_propagation_shuffles_edges_once_then_only_aggregates(spark, plans):
    edges = spark.range(50).selectExpr(
        "id AS source", "(id + 1) % 50 AS node", "0.5D AS weight"
    )
    values = graphs.propagate(
        edges, spark.range(1).selectExpr("id AS node", "1D AS value"), steps=3
    )
    assert_rows_equal(values, [(step, 0.5**step, step) for step in range(4)])
    shuffles = re.findall(
        r"- Exchange hashpartitioning\((\w+)#.*?, (\w+), \[plan_id=(\d+)", plans[-1]
    )
    assert Counter((key, origin) for key, origin, _ in set(shuffles)) == {
        ("source", "REPARTITION_BY_NUM"): 1,
        ("source", "ENSURE_REQUIREMENTS"): 1,
        ("node", "ENSURE_REQUIREMENTS"): 3,
    }
    assert (
        not plans.naming("Broadcast")
        and spark.conf.get("spark.sql.adaptive.enabled") == "true"
    )


def test_hot_key_edges_are_joined_across_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 8)
    edges = Staged(
        spark.range(0, 90, numPartitions=3).selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS source"
        )
    )
    nodes = spark.range(60).selectExpr("id AS source", "-id AS value")
    with graphs.PartitionedLinks(edges, "source") as partitioned:
        joined = (
            partitioned.join(nodes)
            .selectExpr("id", "value", "spark_partition_id() AS task")
            .collect()
        )
    expected = [
        (edge_id, -edge_id if edge_id % 3 else 0)
        for edge_id in range(90)
        if edge_id < 60 or edge_id % 3 == 0
    ]
    assert sorted((row.id, row.value) for row in joined) == expected
    assert len({row.task for row in joined if row.value == 0}) > 1


@pytest.mark.parametrize("hub_links", [8, skew.HOT_KEY_ROWS])
def test_item_pagerank(spark, monkeypatch, hub_links):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hub_links)
    dangling_events = [
        event(90, 0, item=1),
        event(90, 1, item=77),
        event(91, 0, item=78),
    ]
    rows = make_edge_case_events() + dangling_events
    sequences = [
        brute_force.viewed_items(events)
        for events in brute_force.group_by_session(rows).values()
    ]
    items = {item for sequence in sequences for item in sequence}
    transitions = [
        (a, b) for sequence in sequences for a, b in pairwise(sequence) if a != b
    ]
    out_degree = Counter(a for a, _ in transitions)
    in_degree = Counter(b for _, b in transitions)

    scores = dict.fromkeys(items, 1 / len(items))
    for _ in range(20):
        dangling_mass = sum(
            score for item, score in scores.items() if not out_degree[item]
        )
        next_scores = dict.fromkeys(items, (0.15 + 0.85 * dangling_mass) / len(items))
        for a, b in transitions:
            next_scores[b] += 0.85 * scores[a] / out_degree[a]
        scores = next_scores
    expected = [
        (item, in_degree[item], out_degree[item], scores[item]) for item in items
    ]
    assert_rows_equal(browsing.compute_item_pagerank(make_df(spark, rows)), expected)


def test_item_purchase_probabilities(spark):
    long_session = [event(90, step, item=100 + step) for step in range(22)] + [
        event(90, 22, PURCHASE)
    ]
    rows = make_edge_case_events() + long_session
    transitions = defaultdict(list)
    for events in brute_force.group_by_session(rows).values():
        purchase_times = [e.time for e in events if e.kind == PURCHASE]
        sequence = brute_force.viewed_items(
            [e for e in events if not purchase_times or e.time <= purchase_times[0]]
        )
        for item, target in pairwise(
            [*sequence, "bought" if purchase_times else "left"]
        ):
            transitions[item].append(target)

    probs = {"bought": 1.0}
    for _ in range(20):
        next_probs = {
            item: sum(probs.get(target, 0) for target in targets) / len(targets)
            for item, targets in transitions.items()
        }
        probs = {"bought": 1.0, **next_probs}
    assert (probs[101], probs[102]) == (0, 1)
    expected = [
        (item, len(targets), targets.count("bought") / len(targets), probs[item])
        for item, targets in transitions.items()
    ]
    assert_rows_equal(
        browsing.compute_purchase_probabilities(make_df(spark, rows)), expected
    )


def random_baskets(seed):
    """Return small overlapping baskets and two baskets with thousands of items, as ``(user, day, items)`` lists."""
    rng = random.Random(seed)
    small = [
        (rng.randrange(12), day, set(rng.sample(range(-2, 12), rng.randint(1, 7))))
        for day in range(60)
    ]
    return small, [
        (50, 0, set(range(-2, 3000))),
        (51, 0, {0, 1, 2, *range(5000, 8000)}),
    ]


def baskets_to_events(spark, basket_rows, event_type):
    rows = [
        event(user, day * DAY_MS, event_type, item)
        for user, day, items in basket_rows
        for item in [*items, None]
    ]
    return make_df(spark, rows + rows[:20])


def test_frequent_itemsets_do_not_truncate_large_carts(spark):
    small, large = random_baskets(6)
    candidates = {
        itemset
        for *_, items in small
        for size in range(2, 8)
        for itemset in combinations(sorted(items), size)
    }
    expected = []
    for itemset in candidates:
        supporting_users = [
            user for user, _, items in small + large if items.issuperset(itemset)
        ]
        if len(set(supporting_users)) >= 3:
            expected.append(
                (
                    ",".join(map(str, itemset)),
                    len(itemset),
                    len(supporting_users),
                    len(set(supporting_users)),
                )
            )
    assert max(size for _, size, *_ in expected) >= 5
    assert_rows_equal(
        baskets.find_frequent_cart_itemsets(
            baskets_to_events(spark, small + large, CART)
        ),
        expected,
    )


def test_copurchased_pairs_do_not_truncate_large_baskets(spark, monkeypatch):
    monkeypatch.setattr(baskets, "ITEMS_PER_LANE", 2)
    small, large = random_baskets(7)
    pairs = {
        pair
        for *_, items in small + [(0, 0, {0, 1, 2})]
        for pair in combinations(sorted(items), 2)
    }
    counts = {
        pair: sum(items.issuperset(pair) for *_, items in small + large)
        for pair in pairs
    }
    actual = baskets.find_copurchased_pairs(
        baskets_to_events(spark, small + large, PURCHASE)
    ).select("item_a", "item_b", "baskets")
    assert_rows_equal(
        actual, [(*pair, count) for pair, count in counts.items() if count >= 2]
    )
