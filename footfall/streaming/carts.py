"""Track cart adds in the event stream until the item is purchased or the cart times out."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from footfall.functions.clock import HOUR_MS, MINUTE_MS
from footfall.functions.metrics import is_event_type
from footfall.operators.codec import decode_events
from footfall.operators.event_types import with_canonical_event_types
from footfall.operators.purchases import match_cart_adds_to_purchases
from footfall.operators.sessions import filter_complete_events
from footfall.schemas import CART, LONG, PURCHASE, TEXT, Vocabulary, build_schema
from footfall.sources.tables import TimePartitioning
from footfall.streaming.live import IncrementalMergeJob
from footfall.streaming.timeliness import filter_on_time_events

CART_TIMEOUT_MS = 30 * MINUTE_MS

_CART_EVENT_SCHEMA = build_schema(
    user_id=LONG, item_id=LONG, event_type=TEXT, timestamp=LONG
)


class LiveCartOutcomes(IncrementalMergeJob):
    """Labels each on-time cart add as ``bought`` if purchased within the timeout, or provisionally as ``abandoned``.

    The table stores purchases and cart adds with their outcomes. Whichever event arrives second updates the outcome,
    regardless of the delay. A stream-stream join would pair every add with every purchase for a hot user-item key
    in a single task; this job matches them in one pass distributed across tasks.
    """

    schema = build_schema(_CART_EVENT_SCHEMA, purchased_ms=LONG)
    keys = ("user_id", "item_id")
    periods = TimePartitioning("timestamp", HOUR_MS)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout_ms: int = CART_TIMEOUT_MS,
        vocabulary: Vocabulary = Vocabulary(),
    ):
        super().__init__(spark, folder)
        self._patience_ms = timeout_ms
        self._vocabulary = vocabulary

    def result(self) -> DataFrame:
        outcome = (
            when(col("purchased_ms").isNull(), "abandoned")
            .otherwise("bought")
            .alias("outcome")
        )
        cart_adds = self._table.read().filter(is_event_type(CART))
        return cart_adds.select(
            *self.keys, col("timestamp").alias("added_ms"), "purchased_ms", outcome
        )

    def _reduce(self, records: DataFrame) -> DataFrame:
        events = with_canonical_event_types(
            filter_on_time_events(decode_events(records, _CART_EVENT_SCHEMA.names)),
            self._vocabulary,
        )
        return filter_complete_events(events, CART, PURCHASE).distinct()

    def _reach_ms(self) -> Column:
        return col("timestamp") - self._patience_ms

    def _merge(self, stored_df: DataFrame, new_df: DataFrame, cursor: str) -> DataFrame:
        events = stored_df.select(*_CART_EVENT_SCHEMA.names).unionByName(new_df)
        cart_adds = match_cart_adds_to_purchases(
            events, self._patience_ms
        ).withColumnRenamed("added_ms", "timestamp")
        purchases = events.filter(is_event_type(PURCHASE)).distinct()
        return cart_adds.withColumn("event_type", lit(CART)).unionByName(
            purchases, allowMissingColumns=True
        )
