"""String expressions for trimming, tokenizing, boolean parsing and event hashing."""

import re

from chainfold.functions.sql import literal, is_in

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Values accepted for a `boolean` column (case-insensitive).
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

# Values parsed as true for a `bool` column (exact match).
STRICT_TRUE_VALUES = ("1", "t", "T", "TRUE", "true", "True")

# Deduplication key for events. It excludes the contract, so a log that one transaction relays
# through several contracts counts as one event.
EVENT_HASH = "sha2(concat(CAST(block_height AS string), ':', tx_hash, ':', log), 256)"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire text, including any trailing newline, matches a regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"{text} RLIKE {literal(anchored_pattern)}"


def tokens(text: str, delimiter: str) -> str:
    """Split on a literal delimiter, or extract runs of non-whitespace if the delimiter is empty."""
    if delimiter:
        return f"split({text}, {literal(re.escape(delimiter))}, -1)"
    return f"regexp_extract_all({text}, {literal(f'[^{WHITE_SPACE}]+')}, 0)"


def substring_before(text: str, delimiter: str) -> str:
    """Return the trimmed text before the first delimiter. An empty delimiter means a single space."""
    return trim_whitespace(f"substring_index({text}, {literal(delimiter or ' ')}, 1)")


def substring_after(text: str, marker: str) -> str:
    """Return the text after the first match of the expression ``marker``, or the full text if absent."""
    suffix = f"substring({text}, instr({text}, {marker}) + length({marker}))"
    return f"if(contains({text}, {marker}), {suffix}, {text})"


def parse_boolean(text: str) -> str:
    """Parse a boolean, ignoring case and surrounding whitespace; null if unrecognized."""
    is_true, is_false = (
        full_match(text, f"[{WHITE_SPACE}]*(?i:{'|'.join(words)})[{WHITE_SPACE}]*")
        for words in (TRUE_WORDS, FALSE_WORDS)
    )
    return f"CASE WHEN {is_true} THEN true WHEN {is_false} THEN false END"


def is_strict_true(text: str) -> str:
    """Check whether the text exactly matches one of ``STRICT_TRUE_VALUES``; null for null input."""
    return is_in(text, STRICT_TRUE_VALUES)


def from_base64(text: str) -> str:
    """Decode padded base64 to a UTF-8 string; null if either encoding is invalid."""
    is_valid_base64 = (
        f"length({text}) % 4 = 0 AND {full_match(text, '[A-Za-z0-9+/]*={0,2}')}"
    )
    decoded = f"try_validate_utf8(CAST(try_to_binary({text}, 'base64') AS string))"
    return f"CASE WHEN {is_valid_base64} THEN {decoded} END"
