"""Jobs that analyse transfers and sales."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from chainfold.analytics import estimates, flows, sales_model
from chainfold.analytics.history import publish_history
from chainfold.jobs.setting import catalog, resolve_output_dir
from chainfold.storage.results import Results
from chainfold.storage.scratch import Scratch

TRAINING_CUT = datetime(2026, 4, 1, tzinfo=UTC)


def token_holder_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group each token's accounts into clusters connected by transfers."""
    return flows.find_holder_clusters(catalog(spark, folder), Scratch(spark))


def trace_bridge_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Find every account that bridge-minted funds could have reached."""
    return flows.trace_bridged_funds(catalog(spark, folder), Scratch(spark))


def approx_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct accounts that transferred tokens per day and trailing week."""
    return estimates.estimate_active_accounts(catalog(spark, folder))


def approx_swap_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate swap size quantiles for each asset sold."""
    return estimates.estimate_swap_size_quantiles(catalog(spark, folder))


def predict_listing_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each recent listing's sale probability with a model trained on earlier listings."""
    return sales_model.score_listings(
        catalog(spark, folder), TRAINING_CUT, Scratch(spark)
    )


def token_balance_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish and return every token balance with the height range in which it was valid."""
    transfers = catalog(spark, folder).events("token_transfer")
    return publish_history(
        transfers, Results(spark, resolve_output_dir(spark, target))
    ).drop("held")
