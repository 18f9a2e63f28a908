"""Aggregates over rows that later events can update, such as a player's results across games."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from chainfold.functions.numbers import Wide
from chainfold.operators.summaries import Summary, make_sum_merge


class Count(NamedTuple):
    """The sum of an integer expression, or the number of rows matching a condition."""

    number: str = "true"

    def terms(self, name: str) -> dict[str, str]:
        """Return the expressions for a row's contribution, keyed by column name."""
        return {name: f"bigint({self.number})"}

    def shown(self, name: str) -> str:
        """Return the output expression over the aggregated contributions."""
        return f"coalesce({name}, 0)"


class Total(NamedTuple):
    """The exact sum of an amount; null on overflow or while any row's amount is ``unknown``."""

    amount: str
    unknown: str = "false"

    def terms(self, name: str) -> dict[str, str]:
        """Return the expressions for a row's contribution, keyed by column name."""
        limbs = dict(zip(Wide.column(name), Wide.of(self.amount)))
        return limbs | {f"{name}_unknown": f"bigint({self.unknown})"}

    def shown(self, name: str) -> str:
        """Return the output expression over the aggregated contributions."""
        return f"if({name}_unknown > 0, NULL, {Wide.column(name).amount()})"


class DistinctCount(NamedTuple):
    """The number of distinct non-null values. A row may be non-null in at most one such measure."""

    value: str

    def terms(self, name: str) -> dict[str, str]:
        """Return the expression for a row's contribution, keyed by column name."""
        return {f"{name}_value": self.value}

    def shown(self, name: str) -> str:
        """Return the output expression, applied after the distinct values have been counted."""
        return f"coalesce({name}, 0)"


class Maximum(NamedTuple):
    """The maximum value. It cannot be retracted, so new events must never lower it."""

    value: str

    def terms(self, name: str) -> dict[str, str]:
        """Return the expression for a row's contribution, keyed by column name."""
        return {name: self.value}

    def shown(self, name: str) -> str:
        """Return the output expression over the aggregated contributions."""
        return name


def total_of_subtotals(subtotal: str) -> Total:
    """Build a ``Total`` of subtotals that is null if any subtotal is null from overflow."""
    return Total(subtotal, unknown=f"({subtotal}) IS NULL")


@dataclass(frozen=True)
class Rollup:
    """Named measures (``figures``) over the ``details`` rows, grouped by ``keys``.

    Each detail row's contribution to the measures can be added and later retracted. A detail row
    depends only on the events of its ``entity``, such as a game ID, or on a single event if there
    is no entity. ``finish`` converts the summary of the measures into the summary of the view.
    """

    details: DataFrame
    keys: Sequence[str]
    figures: Mapping[str, Count | Total | DistinctCount | Maximum]
    entity: Sequence[str] = ()
    finish: Callable[[Summary], Summary] = lambda summary: summary

    @property
    def counts_values(self) -> bool:
        """Whether a distinct count requires aggregating ``by_value`` before ``by_key``."""
        return bool(self._columns(DistinctCount))

    def view(self) -> DataFrame:
        """Compute the view from these detail rows only."""
        deltas = self.shares()
        return self.by_key(
            self.by_value(deltas).view() if self.counts_values else deltas
        ).view()

    def shares(self) -> DataFrame:
        """Return each detail row's contribution as a delta, with its entity and keys."""
        term_exprs = (
            f"{sql} AS {column}"
            for name, measure in self.figures.items()
            for column, sql in measure.terms(name).items()
        )
        return self.details.selectExpr(
            *self.entity, *self.keys, *term_exprs, "1L AS members"
        )

    def weighed(self, deltas: DataFrame) -> DataFrame:
        """Weight the additive columns by ``copies``; a negative weight retracts a contribution."""
        fixed = {
            *self.entity,
            *self.keys,
            *self._columns(DistinctCount),
            *self._columns(Maximum),
        }
        columns = deltas.drop("copies").columns
        return deltas.selectExpr(
            *(c if c in fixed else f"copies * {c} AS {c}" for c in columns)
        )

    def by_value(self, deltas: DataFrame) -> Summary:
        """Aggregate by key and distinct value into a summary whose view has one delta per group."""
        names = (
            name
            for name, measure in self.figures.items()
            if isinstance(measure, DistinctCount)
        )
        indicators = [f"bigint({name}_value IS NOT NULL) AS {name}" for name in names]
        return self._summed(
            deltas, [*self.keys, *self._columns(DistinctCount)], "*", *indicators
        )

    def by_key(self, deltas: DataFrame) -> Summary:
        """Aggregate by key into the summary of the view."""
        outputs = [
            f"{measure.shown(name)} AS {name}" for name, measure in self.figures.items()
        ]
        deltas = deltas.drop(*self._columns(DistinctCount))
        return self.finish(self._summed(deltas, self.keys, *self.keys, *outputs))

    def _summed(self, deltas: DataFrame, keys: Sequence[str], *outputs: str) -> Summary:
        merge = make_sum_merge(keys, self._columns(Maximum))
        row_filter = "members > 0" if keys else "true"
        sums = merge(deltas.drop(*self.entity))
        return Summary(
            sums, merge, lambda rows: rows.filter(row_filter).selectExpr(*outputs), keys
        )

    def _columns(self, measure_type: type) -> list[str]:
        measures = (
            (name, m) for name, m in self.figures.items() if isinstance(m, measure_type)
        )
        return [column for name, measure in measures for column in measure.terms(name)]
