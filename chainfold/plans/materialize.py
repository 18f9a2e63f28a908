"""Publishing views as tables."""

import logging
from collections.abc import Iterable
from dataclasses import replace
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame

from chainfold.functions.sql import translate
from chainfold.operators.constants import listed
from chainfold.plans.catalog import Catalog, View
from chainfold.rules import NotConfigured
from chainfold.session import run_concurrently
from chainfold.storage.results import Part, Results
from chainfold.views import VIEWS

logger = logging.getLogger(__name__)


def materialize(
    catalog: Catalog, results: Results, names: Iterable[str] | None = None
) -> DataFrame:
    """Write views, all by default, as tables; returns each one's name, app and row count.

    A view that reads another waits for that one's table and reads it, so each is computed once
    and in dependency order. Readers switch to all new tables at once, or to none if a view fails.
    Views of apps that the rules do not configure are left out.
    """
    parts: dict[str, Part] = {}
    locks = {name: Lock() for name in VIEWS}

    def written(build: View, publishing: Catalog) -> DataFrame:
        name = build.__name__
        with locks[name]:
            if name not in parts:
                parts[name] = results.write(name, build(publishing))
        return results.read_part(parts[name])

    def write(name: str) -> None:
        try:
            VIEWS[name](replace(catalog, resolver=written))
        except NotConfigured as missing:
            logger.info("left out the view %s: %s", name, missing)

    run_concurrently(results.spark, (partial(write, name) for name in names or VIEWS))
    results.commit(replace=parts.values())

    apps = {name: VIEWS[name].__module__.rpartition(".")[2] for name in parts}
    sizes = {name: part.measures["count"] for name, part in parts.items()}
    return listed(results.spark, "view_name", sorted(parts)).selectExpr(
        "view_name",
        f"{translate('view_name', apps, 'string')} AS app",
        f"{translate('view_name', sizes, 'bigint')} AS row_count",
    )
