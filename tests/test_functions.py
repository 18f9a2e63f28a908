"""Test scalar expressions against plain Python equivalents. Malformed inputs are synthetic."""

import json
import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import hypothesis
from hypothesis import HealthCheck, given
from hypothesis import strategies as st

from chainfold.functions import documents, numbers, text, times
from chainfold.functions.sql import literal
from tests.builders import make_df

NUMBER_PATTERN = r"[+-]?([0-9]{1,34}\.?[0-9]{0,25}|\.[0-9]{1,9})([eE][+-]?[0-9]{1,2})?"
JSON_NUMBER_PATTERN = r"-?(0|[1-9][0-9]{0,45})(\.[0-9]{1,9})?([eE][+-]?[0-9]{1,3})?"
HIGH_PRECISION_CONTEXT = Context(prec=300, rounding=ROUND_HALF_UP)

few_examples = hypothesis.settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


class RawJsonNumber(str):
    """A JSON number stored as its original text."""


def evaluate(spark, expression: str, texts: list) -> list:
    df = make_df(spark, "text string", [(value,) for value in texts])
    if "document" in expression:
        df = documents.with_parsed_json(df, "text", "document")
    return df.selectExpr(expression).toArrow().column(0).to_pylist()


def compact(value, separators=(",", ":"), order=sorted) -> str:
    comma, colon = separators
    if isinstance(value, dict):
        pairs = (
            compact(k) + colon + compact(value[k], separators, order)
            for k in order(value)
        )
        return "{" + comma.join(pairs) + "}"
    if isinstance(value, list):
        return (
            "[" + comma.join(compact(item, separators, order) for item in value) + "]"
        )
    return (
        value
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


@few_examples
@given(
    st.lists(
        st.from_regex(NUMBER_PATTERN, fullmatch=True) | st.text("01.e-+ x"), min_size=80
    )
)
def test_numbers_are_parsed_exactly(spark, texts):
    values = [
        Decimal(raw) if re.fullmatch(NUMBER_PATTERN, raw) else None for raw in texts
    ]
    rounded = [
        (
            None
            if v is None
            else v.quantize(Decimal("1e-6"), context=HIGH_PRECISION_CONTEXT)
        )
        for v in values
    ]
    amounts = [v if v is not None and -(10**32) < v < 10**32 else None for v in rounded]
    bigints = [
        v if v is not None and v == int(v) and -(2**63) <= v < 2**63 else None
        for v in values
    ]
    assert evaluate(spark, numbers.to_amount("text"), texts) == amounts
    assert evaluate(spark, numbers.to_bigint("text"), texts) == bigints


def test_extreme_numbers_neither_fail_nor_hang(spark):
    texts = ["0e99", "1e-999999999", "1e2147483647", "1e99999999999", "5\n", "٥"]
    texts += ["1." + "0" * 50 + "1"]
    assert evaluate(spark, numbers.to_amount("text"), texts) == [
        0,
        0,
        None,
        None,
        None,
        None,
        1,
    ]
    assert evaluate(spark, numbers.to_bigint("text"), texts) == [0] + [None] * 6


def test_bigint_bounds(spark):
    texts = [str(2**63 - 1), str(2**63), f"{-(2**63)}.0", "1.5e1", "1.5"]
    expected = [2**63 - 1, None, -(2**63), 15, None]
    assert evaluate(spark, numbers.to_bigint("text"), texts) == expected


def test_hex_parsing_supports_values_over_64_bits(spark):
    max_amount = 10**32 - 1
    texts = [
        f"{max_amount:X}",
        f"{max_amount + 1:x}",
        "0" * 40 + "fF",
        "",
        "-1",
        "0x1",
        None,
    ]
    expected = [max_amount, None, 255, None, None, None, None]
    assert evaluate(spark, numbers.hex_to_amount("text"), texts) == expected


def test_amount_formatting_and_negation_preserve_precision(spark):
    texts = ["0", "100", "0.000001", "-2.5", "12345678901234567890123456789012.123456"]
    amount = numbers.to_amount("text")
    twice_negated = numbers.negated(numbers.negated(amount))
    assert evaluate(spark, numbers.plain_text(twice_negated), texts) == texts


def test_ratios_are_rounded_only_once(spark):
    pairs = [(49_996, 10**7), (1, 200), (-1, 200), (2, 3), (10**25, 7)]
    df = make_df(spark, "a decimal(38,6), b decimal(38,6)", [*pairs, (1, 0), (1, None)])
    ratios = [
        row[0] for row in df.selectExpr(numbers.rounded_ratio("a", "b", 2)).collect()
    ]
    hundredths = [
        int(abs(Fraction(a, b)) * 100 + Fraction(1, 2)) * (a // abs(a))
        for a, b in pairs
    ]
    assert ratios == [Fraction(value, 100) for value in hundredths] + [0, 0]


def test_boolean_parsing_and_whitespace_trimming(spark):
    texts = ["\xa0YES\n", "off", "", "2", "yeſ", None]
    assert evaluate(spark, text.parse_boolean("text"), texts) == [
        True,
        False,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(
        spark, text.trim_whitespace("text"), ["\u3000a b\x85", "\x1fa"]
    ) == ["a b", "\x1fa"]


def test_base64_requires_padding_and_valid_utf8(spark):
    texts = ["e30=", "e30", "e3 0=", "/w==", "%%%%"]
    assert evaluate(spark, text.from_base64("text"), texts) == [
        "{}",
        None,
        None,
        None,
        None,
    ]


def test_timestamps_ignore_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    texts = [
        "2026-02-10T23:00:00",
        "2026-02-10T23:00:00Z",
        "2026-02-30T00:00:00",
        "2026-02-10",
    ]
    timestamp = datetime(2026, 2, 10, 23, tzinfo=UTC)
    assert evaluate(spark, times.parse_timestamp("text"), texts) == [
        timestamp,
        timestamp,
        None,
        None,
    ]
    assert evaluate(spark, times.utc_day(literal(timestamp)), [""]) == [
        timestamp.date()
    ]


def test_literals_escape_special_characters(spark):
    special_chars = "it's \\ ${spark.app.name} \\% {x} \n"
    assert evaluate(spark, literal(special_chars), [""]) == [special_chars]
    assert spark.sql(f"SELECT {literal(special_chars)}").first()[0] == special_chars


json_strings = st.text(
    'ab1.e,]}"\\é <>!-\ud7ff\uffff\uffff\ue000\uff5e\U0001f701', max_size=6
)
json_numbers = st.from_regex(JSON_NUMBER_PATTERN, fullmatch=True).map(RawJsonNumber)
json_values = st.recursive(
    st.none() | st.booleans() | json_strings | json_numbers,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(json_strings, inner, max_size=3),
    max_leaves=5,
)


@few_examples
@given(st.lists(json_values, min_size=60))
def test_json_extraction_preserves_value_text(spark, values):
    texts = [
        compact({"n": RawJsonNumber("1.0"), "v": v}, (" , ", " :\n"), list)
        for v in values
    ]
    expected = [v if v is None or isinstance(v, str) else compact(v) for v in values]
    assert evaluate(spark, documents.json_text("document", ["v"]), texts) == expected


def test_malformed_json_is_rejected(spark):
    malformed = [
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},{}',
        '{"a":1,}',
        "{'a':1}",
        '{"a":01.5}',
        "{1.5:2}",
    ]
    malformed += ['{"a":NaN}', '{"a":1.}', '{"a":"\n"}', '{"a":[1', "", None]
    malformed += [
        f'{{"a":1}},"{marker}"] garbage'
        for marker in ("\ud7ff!", "\\ud7ff!", "\\uD7FF\\u0021")
    ]
    malformed += [
        f'{{"a":1}},"{marker}"] garbage'
        for marker in ("\uffff!", "\\uffff!", "\\uFFFF\\u0021")
    ]
    assert not any(evaluate(spark, "document IS NOT NULL", malformed))


def test_duplicate_json_keys_use_last_value(spark):
    texts = ['{"a":1,"a":2.50}', '{"a":1,"a":null}']
    assert evaluate(spark, documents.json_text("document", ["a"]), texts) == [
        "2.50",
        None,
    ]


def test_json_string_returns_null_for_non_strings(spark):
    texts = ['{"a":"7"}', '{"a":7}', '{"a":7.5}', '{"a":true}', '{"a":["7"]}']
    assert (
        evaluate(spark, documents.json_string("document", ["a"]), texts)
        == ["7"] + [None] * 4
    )


def test_large_documents_are_not_truncated(spark):
    value = {
        "pad": '\\"' * 300_000,
        "ids": list(range(100_000)),
        "z": RawJsonNumber("1.10"),
    }
    assert evaluate(
        spark, documents.json_text("document", ["z"]), [compact(value)]
    ) == ["1.10"]


def test_strings_do_not_collide_with_sentinel_markers(spark):
    values = ["ann\ud7ff<", "\ud7ff<1.0\ud7ff>", "\ud7ff\ud7ff>"]
    values += ["\\ud7ff<", "\\\ud7ff", "\ufde7\ufdd0"]
    values += [
        "ann\uffff<",
        "\uffff<1.0\uffff>",
        "\uffff\uffff>",
        "\uffff-",
        "\\uffff<",
        "\\ud83d",
    ]
    texts = [
        json.dumps({"～": v}, ensure_ascii=escape)
        for escape in (False, True)
        for v in values
    ]
    assert (
        evaluate(spark, documents.json_string("document", ["～"]), texts) == values * 2
    )


def test_keys_are_sorted_by_code_point(spark):
    value = dict.fromkeys(
        ["\U0001f701", "～", "\uffff", "\ud7ff", "\ud7fe", "a～", "a\U0001f701"], 1
    )
    texts = [json.dumps(value, ensure_ascii=escape) for escape in (False, True)]
    assert (
        evaluate(spark, documents.json_text("document", []), texts)
        == [compact(value)] * 2
    )


def test_detects_documents_exceeding_parser_limits(spark):
    def make_nested_json(depth: int) -> str:
        return '{"a":' + "[" * (depth - 1) + "]" * (depth - 1) + "}"

    within_limits = [
        make_nested_json(documents.MAX_DEPTH),
        compact({"k" * 50_000: [[]] * 2000, "b": "[" * 60_000}),
    ]
    over_limits = [
        make_nested_json(documents.MAX_DEPTH + 1),
        compact({"k" * 50_001: 1}),
    ]
    expected = [False, False, True, True]
    assert evaluate(spark, "document IS NULL", within_limits + over_limits) == expected
    assert (
        evaluate(
            spark, documents.exceeds_parser_limits("text"), within_limits + over_limits
        )
        == expected
    )
