"""Views maintained incrementally by merging new events into a summary."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from chainfold.functions.numbers import Wide
from chainfold.operators.grouping import aggregate, union_by_name
from chainfold.operators.joins import matching
from chainfold.operators.reads import get_latest_events

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Summary:
    """Mergeable state (``rows``) for a set of events, which ``present`` transforms into a view.

    ``merge`` combines the state rows of several sets of events, in any order. ``keys`` are columns
    of both the state and the view, and rows with different keys are independent. If ``admitted``
    is set, the view is restricted to the keys it contains.
    """

    rows: DataFrame
    merge: Transform
    present: Transform
    keys: Sequence[str] = ()
    admitted: DataFrame | None = None

    def only(self, admitted: DataFrame) -> Self:
        """Return a copy whose view has only rows matching ``admitted`` on a subset of the keys.

        Other rows remain in the state, because a later event may add their keys to ``admitted``.
        """
        return replace(self, admitted=admitted)

    def shown_as(self, transform: Transform) -> Self:
        """Return a copy that applies a per-key ``transform`` to this summary's view."""
        return replace(self, present=lambda rows: transform(self.present(rows)))

    def view(self) -> DataFrame:
        """Compute the view from this summary's events only."""
        if self.admitted is None:
            return self.present(self.rows)
        return self.present(matching(self.rows, self.admitted, self.admitted.columns))


def make_sum_merge(
    group_keys: Sequence[str], greatest: Sequence[str] = ()
) -> Transform:
    """Build a per-group merge that takes the max of the ``greatest`` columns and sums the rest."""

    def merge(rows: DataFrame) -> DataFrame:
        measures = (name for name in rows.columns if name not in group_keys)
        aggs = (
            f"{'max' if name in greatest else 'sum'}({name}) AS {name}"
            for name in measures
        )
        return aggregate(rows, group_keys, *aggs)

    return merge


def wide_sums(amounts: Mapping[str, str]) -> list[str]:
    """Build aggregates that sum each named amount, to be read back with ``Wide.column``."""
    return [
        limb
        for name, sql in amounts.items()
        for limb in Wide.of(sql).summed().named(name)
    ]


def sum_summary(
    events: DataFrame, keys: Sequence[str], positive: str | None = None, **amounts: str
) -> Summary:
    """Build a summary of the exact sums of named amounts per key, defaulting to 0.

    If ``positive`` names an amount, the view keeps only rows where its sum is positive. An
    overflowed sum is null in the view but stored in full, so later events can bring it into range.
    """
    outputs = [*keys, *(f"{Wide.column(name).amount()} AS {name}" for name in amounts)]
    condition = Wide.column(positive).is_positive if positive else "true"
    sums = aggregate(events, keys, *wide_sums(amounts))
    return Summary(
        sums,
        make_sum_merge(keys),
        lambda rows: rows.filter(condition).selectExpr(*outputs),
        keys,
    )


def append_only_summary(rows: DataFrame, keys: Sequence[str]) -> Summary:
    """Build a summary of rows that each derive from a single event and so are never updated."""
    return Summary(rows, lambda df: df, lambda df: df, keys)


def distinct_summary(rows: DataFrame, keys: Sequence[str]) -> Summary:
    """Build a summary that deduplicates rows."""
    return Summary(rows.distinct(), lambda df: df.distinct(), lambda df: df, keys)


def max_summary(events: DataFrame, keys: Sequence[str], **greatest: str) -> Summary:
    """Build a summary of named per-key aggregates, each of which must compute a maximum."""
    rows = aggregate(
        events, keys, *(f"{sql} AS {name}" for name, sql in greatest.items())
    )
    return Summary(rows, make_sum_merge(keys, [*greatest]), lambda df: df, keys)


def combine_summaries(
    present: Callable[..., DataFrame], keys: Sequence[str], **parts: Summary
) -> Summary:
    """Combine summaries with the same keys; ``present`` receives their views as keyword arguments.

    When computed in a single query, the parts add no cost to each other, because the optimizer
    prunes the unused branches of the union.
    """

    def union_parts(dfs: Iterable[DataFrame]) -> DataFrame:
        tagged = (
            rows.selectExpr(*keys, f"'{name}' AS part", f"struct(*) AS {name}")
            for name, rows in zip(parts, dfs, strict=True)
        )
        return union_by_name(*tagged)

    def get_part(rows: DataFrame, name: str) -> DataFrame:
        return rows.filter(f"part = '{name}'").selectExpr(f"{name}.*")

    return Summary(
        union_parts(part.rows for part in parts.values()),
        lambda rows: union_parts(
            part.merge(get_part(rows, name)) for name, part in parts.items()
        ),
        lambda rows: present(
            **{name: parts[name].present(get_part(rows, name)) for name in parts}
        ),
        keys,
    )


def latest_events_summary(events: DataFrame, count: int, *columns: str) -> Summary:
    """Build a summary of the latest events and their ``place``, selecting ``columns`` if given."""
    return Summary(
        events,
        merge=lambda rows: get_latest_events(rows, count).drop("place"),
        present=lambda rows: get_latest_events(rows, count).selectExpr(*columns or "*"),
    )
