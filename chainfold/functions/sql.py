"""Build safely escaped Spark SQL from configured values and identifiers."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime

Value = str | int | datetime | None

# "${" would trigger Spark's variable substitution, even inside a string literal.
_ESCAPES = (("\\", "\\\\"), ("'", "\\'"), ("${", "\\u0024{"))


def literal(value: Value) -> str:
    """Render a SQL literal. Timestamps include an offset, so the session time zone has no effect."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{as_utc(value).isoformat()}'"
    if isinstance(value, str):
        for raw, escaped in _ESCAPES:
            value = value.replace(raw, escaped)
        return f"'{value}'"
    return str(value)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks so that reserved words are safe to use."""
    return "`" + name.replace("`", "``") + "`"


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Build an ``IN`` predicate, or ``false`` if there are no values."""
    in_list = ", ".join(literal(value) for value in dict.fromkeys(values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``OR``, or return ``false`` if there are none."""
    predicates = [
        condition for condition in dict.fromkeys(conditions) if condition != "false"
    ]
    return f"({' OR '.join(predicates)})" if predicates else "false"


def case_when(branches: Iterable[tuple[str, str]], sql_type: str) -> str:
    """Build a ``CASE`` expression of ``sql_type`` from (condition, value) pairs, defaulting to null."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return (
        f"CAST(CASE {when_clauses} END AS {sql_type})"
        if when_clauses
        else f"CAST(NULL AS {sql_type})"
    )


def translate(expression: str, mapping: Mapping[Value, Value], sql_type: str) -> str:
    """Look up ``expression`` in a small constant map and cast to ``sql_type``; null if not found."""
    pairs = ", ".join(
        f"{literal(key)}, {literal(value)}" for key, value in mapping.items()
    )
    return f"CAST({f'map({pairs})[{expression}]' if pairs else 'NULL'} AS {sql_type})"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and their SQL types."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())
