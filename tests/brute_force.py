"""Pure Python reference implementations, written for clarity rather than speed."""

import json
import re
from collections import defaultdict, namedtuple
from decimal import Decimal

from footfall.schemas import EVENT_FIELDS, EVENT_TYPES, SESSION_GAP_MS, VIEW

Event = namedtuple("Event", "user item kind time client landed")


def group_by_session(rows, gap_ms=SESSION_GAP_MS):
    """Group events by ``(user, session number)``, in time order."""
    sessions = defaultdict(list)
    last_event_times = {}
    session_numbers = defaultdict(int)
    valid_events = [
        event
        for event in map(Event._make, rows)
        if event.user is not None and event.time is not None
    ]
    for event in sorted(valid_events, key=lambda event: event.time):
        if (
            event.user not in last_event_times
            or event.time - last_event_times[event.user] > gap_ms
        ):
            session_numbers[event.user] += 1
        last_event_times[event.user] = event.time
        sessions[event.user, session_numbers[event.user]].append(event)
    return sessions


def count_by_type(events):
    return [
        sum(event.kind == event_type for event in events) for event_type in EVENT_TYPES
    ]


def build_session_rows(rows, gap_ms=SESSION_GAP_MS):
    """Build the expected rows of the session table."""
    session_rows = []
    for (user, session_number), events in group_by_session(rows, gap_ms).items():
        start, end, (views, carts, purchases) = (
            events[0].time,
            events[-1].time,
            count_by_type(events),
        )
        counts = (len(events), views, carts, purchases)
        score = float(views + 3 * carts + 5 * purchases)
        session_rows.append(
            (
                user,
                f"{user}_{session_number}",
                start,
                end,
                *counts,
                (end - start) / 1000,
                score,
            )
        )
    return session_rows


def viewed_items(events):
    """Return the items viewed in a session, ordered by time and then item ID."""
    return [
        item
        for _, item in sorted(
            (e.time, e.item) for e in events if e.kind == VIEW and e.item is not None
        )
    ]


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_object(text):
    """Parse text as a strict JSON object, returning None if it is not one."""
    try:
        parsed = json.loads(
            text, parse_float=Decimal, parse_constant=_reject_json_constant
        )
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def _coerce_integer(value):
    is_integral = isinstance(value, (int, Decimal)) and value == int(value)
    if is_integral or isinstance(value, str) and re.fullmatch("-?[0-9]+", value):
        return int(value) if -(2**63) <= int(value) < 2**63 else None
    return None


def validate_event(body, received_ms):
    """Validate a parsed request body and return ``(errors, event fields)``."""
    if not isinstance(body, dict):
        return "malformed", None
    user, item, event_type, timestamp, client = map(body.get, EVENT_FIELDS)
    fields = (
        _coerce_integer(user),
        _coerce_integer(item),
        event_type if event_type in EVENT_TYPES else None,
        _coerce_integer(timestamp or received_ms),
    )
    invalid_flags = [field is None for field in fields] + [
        not isinstance(client, (str, type(None)))
    ]
    errors = ",".join(
        name for name, is_invalid in zip(EVENT_FIELDS, invalid_flags) if is_invalid
    )
    return errors, None if errors else (*fields, client)
