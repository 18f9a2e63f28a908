"""Tests for validating rules and loading them from files."""

from dataclasses import replace
from pathlib import Path

import pytest

from chainfold.rules import Field, InvalidRules, Rule, RuleSet
from chainfold.sources.config import read_rules, read_views
from tests.builders import TICK_RULE, make_pipe_rule

MAPPINGS_YAML = """
contracts:
  - discoverEvent: "on"
    fromBlockHeight: 7
    events:
      - log_type: on
        table: switches
        parse: csv
        delimiter: "|"
        key_delimiter: "="
        schema: {who: string, level: numeric}
        variants:
          - {field_count: 2, fields: {who: 1}}
          - {field_count: 3, fields: {level: 1, who: 2}}
"""


@pytest.mark.parametrize(
    "field",
    [
        Field("", "string", "1"),
        Field("a b", "string", "1"),
        Field("indexer_id", "string", "1"),
        Field("a", "float", "1"),
        Field("a", "string", ""),
        Field("a", "string", "-1"),
        Field("price", "string", "1"),
        Field("Price", "numeric", "1"),
    ],
)
def test_invalid_field_error_includes_rule_number(field):
    with pytest.raises(InvalidRules, match="rule 2"):
        RuleSet([TICK_RULE, replace(TICK_RULE, fields=(field,))])


def test_rejects_path_traversal_in_table_name():
    with pytest.raises(InvalidRules):
        RuleSet([Rule("a", "../elsewhere")])


def test_merges_schemas_of_log_types_sharing_a_table():
    tock_rule = make_pipe_rule(
        "tock", "ticks", Field("feed", "string", "1"), Field("price", "numeric", "2")
    )
    assert RuleSet([TICK_RULE, tock_rule]).tables == {
        "ticks": {"price": "decimal(38,6)", "feed": "string"}
    }


def test_reads_yaml_mappings_and_views(spark, tmp_path):
    (tmp_path / "lamp_mappings.yaml").write_text(MAPPINGS_YAML)
    (tmp_path / "b_views.yaml").write_text("views: [{name: late, sql: SELECT 2}]")
    (tmp_path / "a_views.yaml").write_text("views: [{name: early, sql: SELECT 1}]")
    fields = (
        Field("who", "string", "1", 2),
        Field("level", "numeric", "1", 3),
        Field("who", "string", "2", 3),
    )
    expected_rule = make_pipe_rule(
        "on", "switches", *fields, discover_event="on", from_block_height=7, app="lamp"
    )
    assert read_rules(spark, str(tmp_path)).rules == (expected_rule,)
    assert list(read_views(spark, str(tmp_path))) == ["early", "late"]


@pytest.mark.parametrize(
    "content", [None, "contracts: [", MAPPINGS_YAML.replace(": 7", ": soon")]
)
def test_rejects_missing_or_malformed_mapping_files(spark, tmp_path, content):
    if content:
        (tmp_path / "lamp_mappings.yaml").write_text(content)
    with pytest.raises(InvalidRules):
        read_rules(spark, str(tmp_path))


def test_readme_mappings_are_valid(spark, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    (tmp_path / "example_mappings.yaml").write_text(
        readme.split("```yaml")[1].split("```")[0]
    )
    assert list(read_rules(spark, str(tmp_path)).tables) == [
        "pool_started",
        "fees",
        "awards",
    ]


def test_repartitioned_rule_table_yields_same_rules(spark, sample, tmp_path):
    source_path = f"{sample}/event_mappings.parquet"
    target_path = str(tmp_path / "rules.parquet")
    spark.read.parquet(source_path).repartition(3).write.parquet(target_path)
    assert read_rules(spark, target_path).rules == read_rules(spark, source_path).rules
