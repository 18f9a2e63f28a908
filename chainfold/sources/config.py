"""Load rules and user-defined views from small, hand-written configuration files."""

from collections.abc import Iterable, Iterator, Mapping
from io import BytesIO
from typing import Any

from pyarrow import parquet
from pyspark.sql import SparkSession

from chainfold.rules import Field, InvalidRules, Rule, RuleSet
from chainfold.storage.files import Folder


def read_rules(spark: SparkSession, path: str) -> RuleSet:
    """Read and validate rules from a ``.parquet`` table or a directory of ``*_mappings.yaml``."""
    if path.endswith(".parquet"):
        return rules_from_rows(_read_parquet_rows(spark, path))
    documents = _read_yaml_documents(spark, path, "*_mappings.yaml")
    if not documents:
        raise InvalidRules(f"{path} holds no *_mappings.yaml file")
    return rules_from_contracts(
        {"app": filename.removesuffix("_mappings.yaml"), **contract}
        for filename, document in documents.items()
        for contract in document.get("contracts") or []
    )


def read_views(spark: SparkSession, path: str) -> dict[str, str]:
    """Read each view's SQL from a directory's ``*_views.yaml`` files, in definition order."""
    documents = _read_yaml_documents(spark, path, "*_views.yaml").values()
    return {
        view["name"]: view["sql"]
        for doc in documents
        for view in doc.get("views") or []
    }


def rules_from_rows(rows: Iterable[Mapping[str, Any]]) -> RuleSet:
    """Build a rule set from the rows of a rule table, ordered by ``rule_no``."""
    return RuleSet(
        Rule(
            log_type=row["log_type"],
            event_table=row["event_table"],
            fields=tuple(_field_from_entry(entry or {}) for entry in row["field_list"]),
            parse_mode=row["parse_mode"],
            token_delimiter=row["token_delimiter"],
            key_delimiter=row["key_delimiter"],
            address=row["address"],
            discover_event=row["discover_event"],
            from_block_height=row["from_block_height"],
            app=row["app"],
        )
        for row in sorted(rows, key=lambda row: row["rule_no"])
    )


def rules_from_contracts(contracts: Iterable[Mapping[str, Any]]) -> RuleSet:
    """Build a rule set from the ``contracts`` entries of mapping files."""
    return RuleSet(
        Rule(
            log_type=event.get("log_type"),
            event_table=event.get("table"),
            fields=tuple(_fields_from_mapping(event)),
            parse_mode=event.get("parse", ""),
            token_delimiter=event.get("delimiter", ""),
            key_delimiter=event.get("key_delimiter", ""),
            address=contract.get("address", ""),
            discover_event=contract.get("discoverEvent", ""),
            from_block_height=_parse_optional_int(contract, "fromBlockHeight"),
            app=contract.get("app", ""),
        )
        for contract in contracts
        for event in contract.get("events") or []
    )


def _field_from_entry(entry: Mapping[str, Any]) -> Field:
    return Field(
        *(entry.get(key) for key in ("name", "kind", "selector", "token_count"))
    )


def _fields_from_mapping(event: Mapping[str, Any]) -> Iterator[Field]:
    schema = event.get("schema") or {}
    for layout in event.get("variants") or [event]:
        for name, selector in (layout.get("fields") or {}).items():
            yield Field(
                name,
                schema.get(name),
                selector,
                _parse_optional_int(layout, "field_count"),
            )


def _parse_optional_int(entry: Mapping[str, Any], key: str) -> int | None:
    try:
        return int(entry[key]) if entry.get(key) else None
    except (TypeError, ValueError):
        raise InvalidRules(
            f"{key} must be a whole number, not {entry[key]!r}"
        ) from None


def _read_parquet_rows(spark: SparkSession, path: str) -> Iterator[dict[str, Any]]:
    parent, _, name = path.rpartition("/")
    folder = Folder(spark, parent or ".")
    for file in folder.glob(f"{name}/[^_.]*.parquet") or [name]:
        yield from parquet.ParquetFile(BytesIO(folder.read(file))).read().to_pylist()


def _read_yaml_documents(
    spark: SparkSession, path: str, pattern: str
) -> dict[str, dict[str, Any]]:
    """Parse files in name order. Scalars stay strings so a log type like ``on`` is not a bool."""
    try:
        import yaml
    except ImportError as import_error:
        raise ImportError(
            "reading YAML configuration needs the package PyYAML"
        ) from import_error
    folder = Folder(spark, path)
    try:
        return {
            name: yaml.load(folder.read(name), yaml.BaseLoader) or {}
            for name in folder.glob(pattern)
        }
    except yaml.YAMLError as error:
        raise InvalidRules(
            f"{path} holds a file that is not valid YAML: {error}"
        ) from error
