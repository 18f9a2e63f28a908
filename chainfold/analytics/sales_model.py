"""Predict the probability that a new marketplace listing sells."""

from datetime import datetime
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainfold.functions.numbers import is_number
from chainfold.functions.sql import literal
from chainfold.functions.text import trim_whitespace
from chainfold.operators.grouping import aggregate
from chainfold.operators.joins import with_event_aggregates
from chainfold.operators.quantiles import decimal_quantiles
from chainfold.plans.catalog import Catalog
from chainfold.storage.scratch import Scratch

_PRICE = trim_whitespace("price_per_unit")
_FEATURE_EXPRS = {
    "price": f"if({is_number(_PRICE)}, least(greatest(double({_PRICE}), -1e300), 1e300), NULL)",
    "amount": "double(amount)",
}
_QUANTILES = {f"q{step}": step / 16 for step in range(17)}
_REGULARIZATION = 0.01


def score_listings(catalog: Catalog, cutoff: datetime, scratch: Scratch) -> DataFrame:
    """Return ``sold`` and ``sale_probability`` for each listing at or after ``cutoff``.

    Trains a logistic regression only on listings and purchases before the cutoff. The features are
    the quantile ranks of price and amount in the training set, so they are scale-invariant. The
    model is fitted on binned features weighted by listing count, which makes scores reproducible.
    """
    before_cutoff = f"ts < {literal(cutoff)}"
    listings_df = with_event_aggregates(
        catalog.events("market_listed"),
        catalog.events("market_bought"),
        "listing_id",
        f"bool_or({before_cutoff}) AS sold_before_cut",
    ).selectExpr(
        "log_id",
        "listing_id",
        "sold_before_cut IS NOT NULL AS sold",
        f"{before_cutoff} AS past",
        "if(sold_before_cut, 1, 0) AS label",
        *(f"{feature_expr} AS {name}" for name, feature_expr in _FEATURE_EXPRS.items()),
    )
    listings_df = scratch.stage(listings_df)
    knots = _compute_quantile_knots(listings_df.filter("past"))
    listings_df = listings_df.withColumns(
        {
            name: expr(_quantile_rank_expr(name, knots.get(name)))
            for name in _FEATURE_EXPRS
        }
    )
    bin_keys = [*(f"round({name}, 2) AS {name}" for name in _FEATURE_EXPRS), "label"]
    train_df = aggregate(listings_df.filter("past"), bin_keys, "count(*) AS weight")
    train_df, counts = scratch.stage_measured(
        train_df.repartition(1).sortWithinPartitions(*_FEATURE_EXPRS, "label"),
        listed="coalesce(sum(weight), 0)",
        sold="coalesce(sum(weight * label), 0)",
    )
    if counts["sold"] in (0, counts["listed"]):
        probability = f"{(counts['sold'] + 1) / (counts['listed'] + 2)}D"
    else:
        probability = f"1 / (1 + exp(-({_fit_log_odds_expr(train_df)})))"
    return listings_df.filter("NOT past").selectExpr(
        "log_id", "listing_id", "sold", f"{probability} AS sale_probability"
    )


def _compute_quantile_knots(listings_df: DataFrame) -> dict[str, list[float]]:
    """Return the distinct values at evenly spaced quantiles for each feature with non-null data."""
    values_df = listings_df.unpivot(
        "log_id", list(_FEATURE_EXPRS), "name", "value"
    ).filter("value IS NOT NULL")
    quantiles_df = decimal_quantiles(values_df, "name", "value", _QUANTILES, "log_id")
    return {
        name: sorted(set(quantile_values))
        for name, _, *quantile_values in quantiles_df.collect()
    }


def _quantile_rank_expr(value: str, knots: list[float] | None) -> str:
    """Build a quantile rank expression that interpolates from 0 at the first knot to 1 at the last.

    A small arctangent tail keeps the rank increasing outside that range. Null maps to 0.5.
    """
    if not knots or len(knots) < 2:
        return "0.5D"
    segments = [
        f"least(greatest(({value} - {lower}D) / {upper - lower}D, 0), 1)"
        for lower, upper in pairwise(knots)
    ]
    excess = f"({value} - least(greatest({value}, {knots[0]}D), {knots[-1]}D))"
    tail = f"atan({excess} / {knots[-1] - knots[0]}D) / 100"
    return f"if({value} IS NULL, 0.5D, ({' + '.join(segments)}) / {len(segments)} + {tail})"


def _fit_log_odds_expr(train_df: DataFrame) -> str:
    assembler = VectorAssembler(inputCols=list(_FEATURE_EXPRS), outputCol="features")
    regression = LogisticRegression(weightCol="weight", regParam=_REGULARIZATION)
    model = regression.fit(assembler.transform(train_df))
    terms = (
        f"{float(weight)}D * {name}"
        for name, weight in zip(_FEATURE_EXPRS, model.coefficients)
    )
    return " + ".join([f"{model.intercept}D", *terms])
