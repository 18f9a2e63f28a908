"""Source tables of a blockchain node."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chainfold.functions.sql import any_of, to_ddl, literal
from chainfold.operators.intervals import compute_covering_ranges
from chainfold.sources.schemas import TABLE_SCHEMAS
from chainfold.storage.files import glob_escaped

VALID_OUTPUT_FILTER = "block_height IS NOT NULL AND contract_id IS NOT NULL"

_OUTPUT_SCHEMA = to_ddl(TABLE_SCHEMAS["contract_outputs"])
_LOGS = "array_compact(flatten(array_compact(results.logs)))"
LOG_COUNT = f"size({_LOGS})"
_STRICT_JSON_OPTIONS = (
    "map('columnNameOfCorruptRecord', 'damage', 'allowSingleQuotes', 'false',"
    " 'allowNonNumericNumbers', 'false')"
)


@dataclass(frozen=True)
class ParquetSource:
    """Declares that ``rows`` is an unmodified scan of all the Parquet files at ``path``."""

    rows: DataFrame
    path: str

    def listing(self) -> DataFrame:
        """List the path, size and modification time of each current file without opening it."""
        files_df = self.rows.sparkSession.read.load(self.path, "binaryFile")
        return files_df.selectExpr(
            "path", "length", "unix_millis(modificationTime) AS modified"
        )

    def read(self, files: Iterable[str] | None = None) -> DataFrame:
        """Read the given files, or by default all files currently at ``path``."""
        paths = [self.path] if files is None else map(glob_escaped, files)
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(*paths)


@dataclass(frozen=True)
class NodeTables:
    """Contract outputs and the lookup tables that resolve their logs' heights and timestamps.

    The DataFrames can come from any connector as long as they have the declared columns. Setting
    ``transaction_files`` lets small batches look up their transactions without a full scan.
    """

    outputs: DataFrame
    transactions: DataFrame
    blocks: DataFrame
    ranges: DataFrame
    transaction_files: ParquetSource | None = None


@dataclass(frozen=True)
class JsonOutputs:
    """A JSON export's parsed ``outputs`` and corrupt lines (``damaged``) with their file paths."""

    outputs: DataFrame
    damaged: DataFrame


def read_json_outputs(spark: SparkSession, path: str) -> JsonOutputs:
    """Read outputs from JSON Lines. Truncated lines and type mismatches are rejected entirely."""
    # from_json ignores content after the first value, so a sentinel key marks the end of the line.
    wrapped_expr = """concat('{"output":', value, ',"read_to_the_end":true}')"""
    schema = f"output struct<{_OUTPUT_SCHEMA}>, read_to_the_end boolean, damage string"
    parse_expr = f"from_json({wrapped_expr}, {literal(schema)}, {_STRICT_JSON_OPTIONS})"
    parsed_df = (
        spark.read.text(path)
        .filter("trim(value) <> ''")
        .selectExpr(
            "_metadata.file_path AS file",
            "value AS line",
            f"inline(array({parse_expr}))",
        )
    )
    is_valid = "damage IS NULL AND read_to_the_end IS TRUE AND output.id IS NOT NULL"
    return JsonOutputs(
        outputs=parsed_df.filter(is_valid).selectExpr("output.*"),
        damaged=parsed_df.filter(f"NOT ({is_valid})").selectExpr("file", "line"),
    )


def filter_outputs_with_logs(outputs_df: DataFrame, after: int | None) -> DataFrame:
    """Return valid outputs with at least one log, strictly above height ``after`` if given."""
    height_filter = "true" if after is None else f"block_height > {after}"
    return outputs_df.filter(
        f"{VALID_OUTPUT_FILTER} AND {height_filter} AND {LOG_COUNT} > 0"
    )


def prune_results_to_logs(outputs_df: DataFrame) -> DataFrame:
    """Prune ``results`` to its logs, which remain accessible as ``results.logs``."""
    return outputs_df.selectExpr(
        "* EXCEPT (results)", "struct(results.logs AS logs) AS results"
    )


def compute_output_sizes(outputs_df: DataFrame) -> DataFrame:
    """Count the inputs, results, logs and log bytes of each distinct output."""
    return outputs_df.selectExpr(
        "id AS output_id",
        "block_height",
        "contract_id",
        "coalesce(array_size(inputs), 0) AS input_count",
        "coalesce(array_size(results), 0) AS result_count",
        f"coalesce(array_size({_LOGS}), 0L) AS log_count",
        f"coalesce(octet_length(array_join({_LOGS}, '')), 0L) AS log_bytes",
    ).distinct()


def prune_outputs_by_height(
    outputs_df: DataFrame, heights_df: DataFrame
) -> DataFrame | None:
    """Filter outputs to ranges covering ``heights_df.block_height``, or return None if it is empty.

    The ranges are computed first from narrow columns, so nested logs are read only within them.
    """
    ranges = compute_covering_ranges(heights_df, "block_height")
    height_filter = any_of(
        f"block_height BETWEEN {low} AND {high}" for low, high in ranges
    )
    return outputs_df.filter(height_filter) if ranges else None
