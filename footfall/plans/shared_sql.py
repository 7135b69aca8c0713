"""Common table expressions (CTEs) shared by the ``*_SQL`` query constants.

They define the expected results in the simplest possible SQL and are not optimized for skew or cost.
"""

from collections.abc import Sequence

from footfall.schemas import EVENT_TYPES

EVENT_COLUMNS = 'user_id, item_id, event_type, "timestamp", session_id'


def floor_sql(value: str, width: int) -> str:
    """Return SQL that rounds ``value`` down to a multiple of ``width``."""
    return f"({value} - (({value} % {width}) + {width}) % {width})"


def percent_sql(numerator: str, denominator: str) -> str:
    """Return SQL for ``100 * numerator / denominator``, rounded half up to two decimals using integer arithmetic."""
    return f"((20000 * {numerator} + {denominator}) // (2 * nullif({denominator}, 0)))::DOUBLE / 100"


def session_ctes(source: str, name: str = "sessions", gap_ms: int = 1_800_000) -> str:
    """Return CTEs that sessionize ``source``: ``<name>_events`` adds session numbers and ``<name>`` aggregates."""
    return f"""
{name}_events AS (
  SELECT *, count(*) FILTER (pause IS NULL OR pause > {gap_ms}) OVER (PARTITION BY user_id ORDER BY ms) AS session_no
  FROM (
    SELECT *, "timestamp" AS ms,
           "timestamp"::HUGEINT - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS pause
    FROM {source} WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL)
), {name} AS (
  SELECT user_id, user_id || '_' || session_no AS session_id, min(ms) AS session_start, max(ms) AS session_end,
         count(*) AS total_events,
         count(*) FILTER (event_type = 'view') AS view_count,
         count(*) FILTER (event_type = 'addtocart') AS addtocart_count,
         count(*) FILTER (event_type = 'transaction') AS transaction_count,
         (max(ms) - min(ms)) / 1000 AS session_duration_seconds,
         (view_count + 3 * addtocart_count + 5 * transaction_count)::DOUBLE AS engagement_score
  FROM {name}_events GROUP BY user_id, session_no
)"""


LAKE_SESSIONS_CTES = session_ctes("lake_events")

# Item views ordered within each session, with the item ID and timestamp of the next view.
LAKE_VIEWS_CTES = f"""{LAKE_SESSIONS_CTES},
views AS (
  SELECT user_id, session_no, ms, item_id, row_number() OVER visit AS view_no,
         lead(item_id) OVER visit AS next_item_id, lead(ms) OVER visit AS next_ms
  FROM sessions_events WHERE event_type = 'view' AND item_id IS NOT NULL
  WINDOW visit AS (PARTITION BY user_id, session_no ORDER BY ms, item_id)
)"""


def _strict_integer_sql(field: str) -> str:
    return f"""CASE WHEN json_type(body, '$.{field}') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(body ->> '$.{field}' AS BIGINT) END"""


# Log records with event fields parsed from the JSON value.
DECODED_CTES = f"""
decoded AS (
  SELECT partition_id, log_offset, epoch_us(sent_at) // 1000 AS sent_ms,
         {_strict_integer_sql("user_id")} AS user_id,
         {_strict_integer_sql("item_id")} AS item_id,
         body ->> '$.event_type' AS event_type,
         {_strict_integer_sql("timestamp")} AS "timestamp",
         body ->> '$.session_id' AS session_id,
         body IS NULL AS corrupt
  FROM (SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
        FROM (SELECT *, try(decode(value)) AS text FROM topic_records))
)"""


def _coerced_integer_sql(field: str) -> str:
    text_expr = f"(body ->> '$.{field}')"
    return f"""CASE json_type(body, '$.{field}')
           WHEN 'BOOLEAN' THEN ({text_expr} = 'true')::BIGINT
           WHEN 'DOUBLE' THEN CASE WHEN {text_expr}::DOUBLE % 1 = 0 THEN try_cast({text_expr}::DOUBLE AS BIGINT) END
           ELSE CASE WHEN regexp_full_match({text_expr}, '-?[0-9]+') THEN try_cast({text_expr} AS BIGINT) END END"""


def _validation_sql(source: str, event_types: Sequence[str]) -> str:
    """Return SQL that adds event fields and ``errors`` to ``source``. Requires a JSON ``body`` and ``received_at``."""
    return f"""
  SELECT *,
         {_coerced_integer_sql("user_id")} AS user_id,
         {_coerced_integer_sql("item_id")} AS item_id,
         body ->> '$.event_type' AS event_type,
         coalesce((body -> '$.timestamp')::VARCHAR, 'null') IN ('null', '0', '0.0', 'false', '""', '[]', '{{}}')
           AS defaulted,
         CASE WHEN defaulted THEN epoch_us(received_at) // 1000 ELSE {_coerced_integer_sql("timestamp")} END AS "timestamp",
         body ->> '$.session_id' AS session_id,
         CASE WHEN json_type(body) = 'OBJECT' THEN concat_ws(',',
           CASE WHEN user_id IS NULL THEN 'user_id' END,
           CASE WHEN item_id IS NULL THEN 'item_id' END,
           CASE WHEN coalesce(event_type, '') NOT IN {tuple(event_types)} THEN 'event_type' END,
           CASE WHEN "timestamp" IS NULL THEN 'timestamp' END,
           CASE WHEN json_type(body, '$.session_id') NOT IN ('NULL', 'VARCHAR') THEN 'session_id' END)
         ELSE 'malformed' END AS errors
  FROM {source}"""


def validated_requests_ctes(event_types: Sequence[str]) -> str:
    """Return CTEs that validate single-event ``requests``, accepting the given event types."""
    return f"""
request_bodies AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM single_requests),
requests AS ({_validation_sql("request_bodies", event_types)})"""


def validated_envelopes_ctes(event_types: Sequence[str]) -> str:
    """Return CTEs that validate bulk ``envelopes`` and their ``listed_events``, accepting the given event types."""
    return f"""
lists AS (
  SELECT envelope_id, received_at,
         CASE WHEN json_type(body, '$.events') = 'ARRAY' THEN json_extract(body, '$.events[*]') END AS bodies
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM bulk_requests)
), listed AS (
  SELECT envelope_id, received_at, unnest(range(len(bodies)))::INT AS position, unnest(bodies) AS body FROM lists
), listed_events AS ({_validation_sql("listed", event_types)}
), envelopes AS (
  SELECT envelope_id, len(bodies) AS size,
         bodies IS NOT NULL AND envelope_id NOT IN (SELECT envelope_id FROM listed_events WHERE errors <> '') AS ok
  FROM lists
)"""


VALIDATED_REQUESTS_CTES = validated_requests_ctes(EVENT_TYPES)
VALIDATED_ENVELOPES_CTES = validated_envelopes_ctes(EVENT_TYPES)
