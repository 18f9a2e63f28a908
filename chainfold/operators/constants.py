"""Small DataFrames built from configuration values."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from chainfold.functions.sql import literal, quoted


def listed(spark: SparkSession, column: str, texts: Iterable[str]) -> DataFrame:
    """Create a single-column DataFrame from a small collection of strings."""
    array_expr = f"CAST(array({', '.join(map(literal, texts))}) AS array<string>)"
    return spark.sql(f"SELECT explode({array_expr}) AS {column}")


def empty_dataframe(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins with it can be eliminated."""
    nulls = (
        f"CAST(NULL AS {sql_type}) AS {quoted(name)}"
        for name, sql_type in columns.items()
    )
    return spark.sql(f"SELECT {', '.join(nulls)} WHERE false")
