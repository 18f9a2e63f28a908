"""UTC date and timestamp expressions, independent of the session time zone."""

from datetime import datetime

from chainfold.functions.sql import literal
from chainfold.functions.text import full_match

_ISO_SECONDS = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ?"


def parse_timestamp(text: str) -> str:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` with an optional ``Z`` as a UTC timestamp; null for other text."""
    parsed = f"try_cast(concat(left({text}, 19), 'Z') AS timestamp)"
    return f"CASE WHEN {full_match(text, _ISO_SECONDS)} THEN {parsed} END"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS int))"


def timestamp_or_now(fixed_time: datetime | None) -> str:
    """Return ``fixed_time`` as a literal, or the query's current timestamp if it is ``None``."""
    return "current_timestamp()" if fixed_time is None else literal(fixed_time)
