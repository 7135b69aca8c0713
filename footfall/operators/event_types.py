"""Map producer-specific event type aliases to canonical names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from footfall.schemas import EVENT_TYPES, Vocabulary


def with_canonical_event_types(events: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Map the aliases in ``vocabulary`` to the canonical event types used by panels, studies and models.

    A canonical name missing from the vocabulary becomes null so that it is not counted. Other values are unchanged.
    """
    if vocabulary == Vocabulary():
        return events
    event_type = col("event_type")
    mappings = [
        when(event_type.isin(*aliases), canonical)
        for canonical, aliases in zip(EVENT_TYPES, vocabulary)
    ]
    return events.withColumn(
        "event_type",
        coalesce(*mappings, when(~event_type.isin(*EVENT_TYPES), event_type)),
    )
