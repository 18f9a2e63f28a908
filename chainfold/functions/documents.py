"""Strict JSON parsing that preserves numbers as written, built on Spark's variant type.

``with_parsed_json`` works around four limitations of ``try_parse_json``:

* It ignores input after the first value. The input is wrapped in an array with a trailing sentinel,
  and is valid only if the parser reaches that sentinel.
* It drops trailing zeros and reads long or exponent numbers as doubles. Every number that is not a
  short integer is first converted to a marker-delimited string; the accessors strip the markers.
* It sorts keys by UTF-16 code unit. Non-BMP characters (surrogate pairs) get a prefix that sorts
  last, which restores code point order.
* It rejects duplicate keys unless the session allows them, in which case the last value is used.

The markers and the prefix share one escape character. Occurrences of it in the input are escaped
with a trailing dash, so no input can forge a marker.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from chainfold.functions.sql import literal

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# The highest code point that fits in a single UTF-16 code unit.
_ESCAPE = "\uffff"
_OPEN, _CLOSE, _END = (_ESCAPE + tag for tag in "<>!")
_ESCAPE_IN_JSON = rf"{_ESCAPE}|\\u(?i:ffff)"
_NON_BMP_CHAR = "[\U00010000-\U0010ffff]"
_NON_BMP_CHAR_IN_JSON = _NON_BMP_CHAR + r"|\\u(?i:d[89ab])"
_ESCAPE_MARKER_PATTERN = f'"?{_OPEN}|{_CLOSE}"?|({_ESCAPE})-|{_ESCAPE}'

# Spark's JSON parser limits: nesting depth, key length in characters and total size in bytes. In a
# key, each character at or above U+FFFF counts as three.
MAX_DEPTH = 999
_MAX_KEY = 50_000
_MAX_BYTES = 2**24

_STRING = r'"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"'
_SHORT_INTEGER = r"(?:0|-?[1-9]\d{0,17}+)(?![\d.eE])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_LOSSY_NUMBER = (
    rf'\G((?:{_STRING}|[^"\d-]++|{_SHORT_INTEGER})*+)({_NUMBER})(?=\s*+[,\]}}])'
)

Path = Sequence[str]


def with_parsed_json(df: DataFrame, text: str, output_col: str) -> DataFrame:
    """Parse the expression ``text`` as JSON into ``output_col``, which is null for invalid JSON.

    Read the column with this module's accessors. It is produced by a generator to block predicate
    pushdown, which would make every filter on the column parse the text again.
    """
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    sentinel_suffix = f',"{_END}"]'
    number_replacement = f'$1"{_OPEN}$2{_CLOSE}"'
    # Rewrite escaped backslashes as Unicode escapes so that every remaining backslash starts an escape.
    normalized = rf"replace({text}, r'\\', concat(r'\u', '005c'))"
    sanitized = f"regexp_replace({normalized}, {literal(_ESCAPE_IN_JSON)}, '$0-')"
    escaped = f"regexp_replace({sanitized}, {literal(_NON_BMP_CHAR_IN_JSON)}, {literal(f'{_ESCAPE}$0')})"
    is_ascii = rf"length({text}) = octet_length({text}) AND NOT contains({text}, r'\u')"
    wrapped = (
        f"concat('[', if({is_ascii}, {text}, {escaped}), {literal(sentinel_suffix)})"
    )
    marked = f"regexp_replace({wrapped}, {literal(_NEXT_LOSSY_NUMBER)}, {literal(number_replacement)})"
    is_complete = f"try_variant_get(_wrapped, '$[1]', 'string') = {literal(_END)}"
    return df.selectExpr("*", f"try_parse_json({marked}) AS _wrapped").selectExpr(
        "* EXCEPT (_wrapped)",
        f"explode(array(if({is_complete}, _wrapped, NULL))) AS {output_col}",
    )


def exceeds_parser_limits(text: str) -> str:
    """Check whether the text looks like a JSON object but exceeds a parser depth or size limit."""
    non_bracket_pattern = literal(rf'{_STRING}|[^"\[\]{{}}]++')
    nesting_depth = f"""aggregate(split(regexp_replace({text}, {non_bracket_pattern}, ''), ''), 0,
        (depth, sign) -> CASE WHEN depth > {MAX_DEPTH} THEN depth
                              WHEN sign IN ('[', '{{') THEN depth + 1 ELSE depth - 1 END)"""
    keys = f"regexp_extract_all({text}, {literal(rf'({_STRING})\s*+:|{_STRING}')})"
    expanded_key = (
        f"regexp_replace(key, {literal(f'{_ESCAPE}|{_NON_BMP_CHAR}')}, '...')"
    )
    return f"""CASE WHEN octet_length({text}) <= {2 * MAX_DEPTH} THEN false
        WHEN NOT {text} RLIKE {literal(r'(?s)\A\s*+\{.*\}\s*+\z')} THEN false
        ELSE octet_length({text}) > {_MAX_BYTES} OR {nesting_depth} > {MAX_DEPTH}
            OR exists({keys}, key -> length({expanded_key}) > {_MAX_KEY + 2}) END"""


def unescape_text(text: str) -> str:
    """Strip the markers from a parsed document's text, restoring the original numbers and characters."""
    return f"regexp_replace({text}, {literal(_ESCAPE_MARKER_PATTERN)}, '$1')"


def marked_key(key: str) -> str:
    """Escape an object key to match how it is stored in a parsed document."""
    return re.sub(
        _NON_BMP_CHAR, rf"{_ESCAPE}\g<0>", key.replace(_ESCAPE, f"{_ESCAPE}-")
    )


def json_text(document: str, path: Path) -> str:
    """Extract the value at a path as text; null for JSON null, a missing key or a scalar parent.

    Strings are returned unquoted, and arrays and objects as compact JSON with sorted keys.
    """
    return unescape_text(_escaped_text(document, path))


def json_string(document: str, path: Path) -> str:
    """Extract the string at a path, or null if the value is not a JSON string."""
    text = _escaped_text(document, path)
    is_string = f"schema_of_variant(try_variant_get({document}, {_variant_path(path)})) = 'STRING'"
    is_number = f"startswith({text}, {literal(_OPEN)})"
    return f"CASE WHEN {is_string} AND NOT {is_number} THEN {unescape_text(text)} END"


def json_source(document: str, path: Path) -> str:
    """Extract the value at a path as JSON, with strings quoted; null if missing or JSON null."""
    value = f"try_variant_get({document}, {_variant_path(path)})"
    return unescape_text(f"if(is_variant_null({value}), NULL, to_json({value}))")


def json_leaves(document: str) -> str:
    """Return the ``selector`` and ``text`` of each non-object value reachable by a dotted path.

    Nested objects are flattened one level at a time, to any depth. An array is a single leaf.
    """
    root = f"try_variant_get({document}, {_variant_path(())})"
    levels = f"sequence(1, least(regexp_count(to_json({root}), '[{{]'), {MAX_DEPTH}))"
    members = "map_entries(try_variant_get(node.value, '$', 'map<string, variant>'))"
    children = f"""transform(filter({members}, it -> it.key <> '' AND NOT contains(it.key, '.')),
        it -> named_struct('selector', node.selector || '.' || it.key, 'value', it.value))"""
    initial_nodes = f"CAST(array(struct('$', {root})) AS array<struct<selector: string, value: variant>>)"
    text = unescape_text("try_variant_get(leaf.value, '$', 'string')")
    return f"""aggregate({levels}, {initial_nodes},
        (nodes, level) -> flatten(transform(nodes, node -> coalesce({children}, array(node)))),
        leaves -> transform(leaves, leaf ->
            named_struct('selector', {unescape_text("leaf.selector")}, 'text', {text})))"""


def escaped_elements(document: str) -> str:
    """Extract array elements as strings that still need ``unescape_text``; null for a non-array."""
    return f"try_variant_get({document}, {_variant_path(())}, 'array<string>')"


def escaped_members(document: str, path: Path) -> str:
    """Extract the object at a path as a map keyed by ``marked_key``; values need ``unescape_text``."""
    return f"try_variant_get({document}, {_variant_path(path)}, 'map<string, string>')"


def _escaped_text(document: str, path: Path) -> str:
    return f"try_variant_get({document}, {_variant_path(path)}, 'string')"


def _variant_path(path: Path) -> str:
    segments = (
        f"['{key}']" if '"' in key else f'["{key}"]' for key in map(marked_key, path)
    )
    return literal("$[0]" + "".join(segments))
