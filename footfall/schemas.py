"""Event types and schemas shared between pipeline stages."""

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Known event types, in funnel order.
VIEW = "view"
CART = "addtocart"
PURCHASE = "transaction"
EVENT_TYPES = (VIEW, CART, PURCHASE)


class Vocabulary(NamedTuple):
    """Aliases accepted and counted for each known event type. Matching is exact."""

    view: tuple[str, ...] = (VIEW,)
    cart: tuple[str, ...] = (CART,)
    purchase: tuple[str, ...] = (PURCHASE,)

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.view, *self.cart, *self.purchase)

    def __str__(self) -> str:
        return ",".join("|".join(aliases) for aliases in self)

    @classmethod
    def parse(cls, text: str) -> "Vocabulary":
        """Parse three comma-separated event types in funnel order, each a pipe-separated list of aliases."""
        alias_groups = [tuple(aliases.split("|")) for aliases in text.split(",")]
        aliases = [alias for group in alias_groups for alias in group]
        if (
            len(alias_groups) != len(cls._fields)
            or not all(aliases)
            or len(set(aliases)) < len(aliases)
        ):
            raise ValueError(
                f"Expected distinct names for three types, such as {WIDE_VOCABULARY}"
            )
        return cls(*alias_groups)


# Known event types plus the aliases commonly used by web trackers.
WIDE_VOCABULARY = Vocabulary(
    (VIEW, "page_view"), (CART, "add_to_cart"), (PURCHASE, "purchase")
)

# Inactivity timeout: a longer gap between events ends the session.
SESSION_GAP_MS = 30 * 60 * 1000


class EventWeights(NamedTuple):
    """Per-event weight for each known event type."""

    view: float
    cart: float
    purchase: float


# Weights for the engagement score and the per-minute engagement rate.
SCORE_WEIGHTS = EventWeights(view=1, cart=3, purchase=5)
RATE_WEIGHTS = EventWeights(view=1, cart=3, purchase=10)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
BYTES = BinaryType()
INSTANT = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the given nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# timestamp is in epoch milliseconds from the client's clock; session_id is also client-provided.
EVENT_SCHEMA = build_schema(
    user_id=LONG, item_id=LONG, event_type=TEXT, timestamp=LONG, session_id=TEXT
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)
INTEGER_FIELDS = tuple(field.name for field in EVENT_SCHEMA if field.dataType == LONG)

SINGLE_REQUEST_SCHEMA = build_schema(request_id=LONG, received_at=INSTANT, payload=TEXT)
BULK_REQUEST_SCHEMA = build_schema(envelope_id=LONG, received_at=INSTANT, payload=TEXT)
EXPORT_LINE_SCHEMA = build_schema(file_id=LONG, line_no=LONG, line=TEXT)
LOG_RECORD_SCHEMA = build_schema(
    partition_id=LONG, log_offset=LONG, sent_at=INSTANT, key=BYTES, value=BYTES
)
LAKE_EVENT_SCHEMA = build_schema(EVENT_SCHEMA, landed_at=INSTANT)
INDEX_DOCUMENT_SCHEMA = build_schema(build_schema(doc_id=TEXT), EVENT_SCHEMA)

SESSION_SCHEMA = build_schema(
    user_id=LONG,
    session_id=TEXT,
    session_start=LONG,
    session_end=LONG,
    total_events=LONG,
    view_count=LONG,
    addtocart_count=LONG,
    transaction_count=LONG,
    session_duration_seconds=DOUBLE,
    engagement_score=DOUBLE,
)
SESSION_COUNT_COLUMNS = (
    "total_events",
    "view_count",
    "addtocart_count",
    "transaction_count",
)

# Session schema for SQL consumers: timestamp types, 32-bit counts and no engagement score.
WAREHOUSE_SESSION_SCHEMA = build_schema(
    session_id=TEXT,
    user_id=LONG,
    session_start=INSTANT,
    session_end=INSTANT,
    session_duration_seconds=DOUBLE,
    view_count=INT,
    addtocart_count=INT,
    transaction_count=INT,
    total_events=INT,
)
