"""Register tables, built-in views and user-defined views as Spark SQL temp views."""

import re
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from dataclasses import replace
from functools import partial
from itertools import batched

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from chainfold.functions.sql import literal, quoted
from chainfold.operators.grouping import union_by_name
from chainfold.plans.catalog import Catalog, View
from chainfold.plans.events import EVENT_ATTRIBUTES
from chainfold.rules import NotConfigured, RuleSet
from chainfold.session import run_concurrently
from chainfold.sources.schemas import ENVELOPE_COLUMNS
from chainfold.storage.store import RAW_LOGS, REGISTRY
from chainfold.views import VIEWS

SYSTEM_TABLES = (RAW_LOGS, REGISTRY)

_CREATE_VIEW = re.compile(
    r"\A\s*CREATE\s+(OR\s+REPLACE\s+)?VIEW\s+\S+\s+AS\b", re.IGNORECASE
)


class InvalidView(ValueError):
    """Raised when a user view cannot be created. Earlier views remain; later ones are skipped."""

    def __init__(self, name: str, reason: str):
        super().__init__(f"view {name} is invalid: {reason}")
        self.name = name


def validate_view_names(rules: RuleSet, user_views: Iterable[str] = ()) -> None:
    """Reject built-in or user views that share a table's name. SQL names are case-insensitive."""
    table_names = {name.lower() for name in (*SYSTEM_TABLES, *rules.tables)}
    for name in (*VIEWS, *user_views):
        if name.lower() in table_names:
            raise InvalidView(name, "a table has this name")


def find_referenced_names(names: Iterable[str], sql: str) -> list[str]:
    """Return the names that appear as whole words in the SQL text."""
    words = set(re.findall(r"\w+", sql.lower()))
    return [name for name in names if name.lower() in words]


def register_temp_views(
    spark: SparkSession, catalog: Catalog, referenced_in: str | None = None
) -> None:
    """Register all tables and built-in views, or only those named in the ``referenced_in`` SQL.

    The temp views are a snapshot of the catalog. Views of apps without rules are skipped.
    """
    plan_cache: dict[View, DataFrame] = {}

    def resolve_cached(build: View, view_catalog: Catalog) -> DataFrame:
        return (
            plan_cache[build]
            if build in plan_cache
            else plan_cache.setdefault(build, build(view_catalog))
        )

    def register(name: str, read: Callable[[], DataFrame]) -> None:
        with suppress(NotConfigured):
            read().createOrReplaceTempView(name)

    caching_catalog = replace(catalog, resolver=resolve_cached)
    readers = {
        **{name: partial(catalog.table, name) for name in SYSTEM_TABLES},
        **{name: partial(catalog.source.named, name) for name in catalog.rules.tables},
        **{name: partial(view, caching_catalog) for name, view in VIEWS.items()},
    }
    if referenced_in is not None:
        readers = {
            name: readers[name]
            for name in find_referenced_names(readers, referenced_in)
        }
    run_concurrently(spark, (partial(register, *entry) for entry in readers.items()))


def describe_relations(
    spark: SparkSession, event_tables: Iterable[str], views: Iterable[str]
) -> DataFrame:
    """Return row counts for the tables and given views, plus each event table's data columns."""

    def describe_relation(
        name: str, kind: str, has_data_columns: bool = False
    ) -> DataFrame:
        df = spark.table(quoted(name))
        column_literals = ", ".join(
            map(literal, sorted({*df.columns} - {*EVENT_ATTRIBUTES, *ENVELOPE_COLUMNS}))
        )
        columns_expr = f"array({column_literals})" if has_data_columns else "NULL"
        return df.selectExpr(
            f"{literal(name)} AS name",
            f"'{kind}' AS kind",
            "count(*) AS row_count",
            f"CAST({columns_expr} AS array<string>) AS data_columns",
        )

    tasks = [partial(describe_relation, name, "table") for name in SYSTEM_TABLES]
    tasks += [
        partial(describe_relation, name, "table", has_data_columns=True)
        for name in event_tables
    ]
    tasks += [partial(describe_relation, name, "view") for name in views]
    dfs = run_concurrently(spark, tasks)
    # Union pairwise, because each union re-analyses all of its inputs.
    while len(dfs) > 1:
        dfs = [union_by_name(*pair) for pair in batched(dfs, 2)]
    return dfs[0]


def define_views(
    spark: SparkSession, catalog: Catalog, views: Mapping[str, str]
) -> None:
    """Create or replace views in the given order, stopping at the first invalid one.

    Each definition is a query with an optional ``CREATE VIEW name AS`` prefix.
    """
    validate_view_names(catalog.rules, views)
    register_temp_views(spark, catalog, " ".join(views.values()))
    create_views(spark, views)


def create_views(spark: SparkSession, views: Mapping[str, str]) -> None:
    """Create views like ``define_views``, assuming their dependencies are already registered."""
    for name, definition in views.items():
        query = _CREATE_VIEW.sub("", definition)
        try:
            spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quoted(name)} AS {query}")
        except AnalysisException as error:
            raise InvalidView(name, error.getMessage()) from error
