"""Item-level browsing, cart and purchase queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import attribution, baskets, browsing, purchases
from footfall.plans.shared_sql import (
    LAKE_SESSIONS_CTES,
    LAKE_VIEWS_CTES,
    floor_sql,
    percent_sql,
)
from footfall.sources.dataset import read_events


def item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel for each item, with distinct viewer and buyer counts."""
    return purchases.item_conversion(read_events(spark, data_dir))


ITEM_CONVERSION_SQL = f"""
SELECT item_id, count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'addtocart') AS cart_adds,
       count(*) FILTER (event_type = 'transaction') AS purchases,
       count(DISTINCT user_id) FILTER (event_type = 'view') AS viewers,
       count(DISTINCT user_id) FILTER (event_type = 'transaction') AS buyers,
       {percent_sql("purchases", "views")} AS conversion_rate
FROM lake_events WHERE item_id IS NOT NULL GROUP BY item_id"""


def daily_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most-viewed items with their previous day's rank and view count."""
    return purchases.daily_top_items(read_events(spark, data_dir))


DAILY_TOP_ITEMS_SQL = f"""
WITH ranked AS (
  SELECT {floor_sql('"timestamp"', 86_400_000)} AS day_ms, item_id, count(*) AS views,
         row_number() OVER (PARTITION BY day_ms ORDER BY count(*) DESC, item_id) AS place
  FROM lake_events WHERE event_type = 'view' AND item_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY day_ms, item_id
)
SELECT today.day_ms, today.place::INT AS place, today.item_id, today.views,
       coalesce(past.views, 0) AS previous_views, past.place AS previous_place
FROM ranked today LEFT JOIN ranked past ON past.item_id = today.item_id AND past.day_ms = today.day_ms - 86400000
WHERE today.place <= 10"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items left in the cart at the end of a session, and whether the user bought them within a week."""
    return purchases.abandoned_carts(read_events(spark, data_dir))


ABANDONED_CARTS_SQL = f"""
WITH {LAKE_SESSIONS_CTES},
carts AS (
  SELECT user_id, session_no, item_id, count(*) AS cart_adds, max(ms) AS last_added_ms
  FROM sessions_events WHERE event_type = 'addtocart' AND item_id IS NOT NULL GROUP BY ALL
), sales AS (SELECT DISTINCT user_id, session_no, item_id, ms FROM sessions_events WHERE event_type = 'transaction')
SELECT carts.user_id, carts.user_id || '_' || carts.session_no AS session_id, carts.item_id, cart_adds, last_added_ms,
       min(ms) FILTER (ms <= last_added_ms + 604800000) AS recovered_ms
FROM carts LEFT JOIN sales ON sales.user_id = carts.user_id AND sales.item_id = carts.item_id AND ms >= last_added_ms
GROUP BY carts.user_id, carts.session_no, carts.item_id, cart_adds, last_added_ms
HAVING count(*) FILTER (sales.session_no = carts.session_no) = 0"""


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed time, views and sessions leading up to each user's first purchase of an item."""
    return purchases.time_to_purchase(read_events(spark, data_dir))


TIME_TO_PURCHASE_SQL = f"""
WITH {LAKE_SESSIONS_CTES},
sales AS (
  SELECT user_id, item_id, min(ms) AS purchase_ms, min(session_no) AS bought_in
  FROM sessions_events WHERE event_type = 'transaction' AND item_id IS NOT NULL GROUP BY ALL
)
SELECT sales.user_id, sales.item_id, purchase_ms, count(ms) AS views_before, min(ms) AS first_view_ms,
       (purchase_ms - min(ms)) / 1000 AS seconds_to_purchase, bought_in - min(session_no) + 1 AS sessions_spanned
FROM sales LEFT JOIN sessions_events seen
  ON seen.user_id = sales.user_id AND seen.item_id = sales.item_id AND event_type = 'view' AND ms <= purchase_ms
GROUP BY sales.user_id, sales.item_id, purchase_ms, bought_in"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to items viewed in the preceding 24 hours, using first-touch, last-touch and linear models."""
    return attribution.purchase_attribution(read_events(spark, data_dir))


PURCHASE_ATTRIBUTION_SQL = """
WITH usable AS MATERIALIZED (
  SELECT user_id, item_id, event_type, "timestamp" AS ms, row_number() OVER () AS id
  FROM lake_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND "timestamp" IS NOT NULL
), touches AS (
  SELECT seen.item_id, row_number() OVER (PARTITION BY sale.id ORDER BY seen.ms, seen.item_id) AS touch,
         count(*) OVER (PARTITION BY sale.id) AS touch_count
  FROM usable sale JOIN usable seen ON seen.user_id = sale.user_id AND seen.ms BETWEEN sale.ms - 86400000 AND sale.ms
  WHERE sale.event_type = 'transaction' AND seen.event_type = 'view'
)
SELECT item_id, count(*) FILTER (touch = 1) AS first_touch, count(*) FILTER (touch = touch_count) AS last_touch,
       sum(1 / touch_count) AS equal_credit
FROM touches GROUP BY item_id"""


def item_visit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session entries, exits and average dwell time for each item."""
    return browsing.item_visit_stats(read_events(spark, data_dir))


ITEM_VISIT_STATS_SQL = f"""
WITH {LAKE_VIEWS_CTES}
SELECT item_id, count(*) AS views, count(*) FILTER (view_no = 1) AS entries, count(*) FILTER (next_ms IS NULL) AS exits,
       count(*) FILTER (view_no = 1 AND next_ms IS NULL) AS sole_views, avg(next_ms - ms) / 1000 AS avg_dwell_seconds
FROM views GROUP BY item_id"""


def viewed_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five items most often viewed immediately after each item."""
    return browsing.viewed_next(read_events(spark, data_dir))


VIEWED_NEXT_SQL = f"""
WITH {LAKE_VIEWS_CTES}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, next_item_id)::INT AS place,
       next_item_id, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS share
FROM views WHERE next_item_id <> item_id GROUP BY item_id, next_item_id QUALIFY place <= 5"""


def item_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by PageRank over item-to-item view transitions, measuring how strongly browsing leads to each."""
    return browsing.compute_item_pagerank(read_events(spark, data_dir))


def item_purchase_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a browsing path from each item ends in a purchase."""
    return browsing.compute_purchase_probabilities(read_events(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs purchased together in at least two sessions, with confidence and lift."""
    return baskets.find_copurchased_pairs(read_events(spark, data_dir))


BOUGHT_TOGETHER_SQL = f"""
WITH {LAKE_SESSIONS_CTES},
bought AS (
  SELECT *, count(*) OVER (PARTITION BY item_id) AS sales
  FROM (SELECT DISTINCT user_id || '_' || session_no AS basket, item_id
        FROM sessions_events WHERE event_type = 'transaction' AND item_id IS NOT NULL)
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS baskets, a.sales AS baskets_a, b.sales AS baskets_b,
       count(*) / a.sales AS confidence_a, count(*) / b.sales AS confidence_b,
       count(*) * (SELECT count(DISTINCT basket) FROM bought) / (a.sales * b.sales) AS lift
FROM bought a JOIN bought b ON a.basket = b.basket AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.sales, b.sales HAVING count(*) >= 2"""


def frequent_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size that at least three users have had in a single cart."""
    return baskets.find_frequent_cart_itemsets(read_events(spark, data_dir))
