"""Exact numeric parsing and arithmetic. Amounts are never converted to floating point."""

from typing import NamedTuple

from chainfold.functions.sql import literal
from chainfold.functions.text import full_match, trim_whitespace

AMOUNT_TYPE = "decimal(38,6)"

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER = _MANTISSA + r"(?:[eE][+-]?\d++)?"
_ZERO = r"[+-]?(?:0++\.?0*+|\.0++)(?:[eE][+-]?\d++)?"
# Casting these would first compute a power of ten with a million digits or more.
_EXTREME_EXPONENT = _MANTISSA + r"[eE][+-]?0*+\d{7,}"
_UNDERFLOW_EXPONENT = _MANTISSA + r"[eE]-0*+\d{7,}"

_HEX_HALF_DIGITS = 14
_HIGH_UNIT = 10**16


class Wide(NamedTuple):
    """An overflow-safe sum of amounts, stored as two expressions: ``high`` * 10^16 + ``low``.

    Each part can accumulate 10^16 maximum-size amounts, so intermediate sums do not overflow when
    the final result fits, regardless of ANSI mode. Both parts are null for an empty sum.
    """

    high: str
    low: str

    @staticmethod
    def of(*terms: str) -> "Wide":
        """Build from one amount, or from the sum of several with nulls treated as 0."""
        terms = [
            f"coalesce({term}, 0)" if len(terms) > 1 else f"({term})" for term in terms
        ]
        high, low = (
            " + ".join(f"{t} {op} {_HIGH_UNIT}BD" for t in terms) for op in ("div", "%")
        )
        return Wide(f"CAST({high} AS decimal(28,0))", f"CAST({low} AS decimal(28,6))")

    @staticmethod
    def column(name: str) -> "Wide":
        """Reference the pair of columns produced by ``named``."""
        return Wide(f"{name}_high", f"{name}_low")

    def named(self, name: str) -> list[str]:
        """Alias the two expressions as ``<name>_high`` and ``<name>_low``."""
        return [f"{part} AS {column}" for part, column in zip(self, Wide.column(name))]

    def summed(self, condition: str = "true") -> "Wide":
        """Sum over the rows that match a condition."""
        return Wide(*(f"sum({part}) FILTER (WHERE {condition})" for part in self))

    def running(self, window: str) -> "Wide":
        """Sum over a window."""
        return Wide(*(f"sum({part}) OVER ({window})" for part in self))

    def plus(self, other: "Wide", multiplier: str = "1") -> "Wide":
        """Add ``other`` scaled by ``multiplier``, treating null sums as 0."""
        pairs = zip(self, other)
        return Wide(
            *(
                f"coalesce({left}, 0) + coalesce({right}, 0) * {multiplier}"
                for left, right in pairs
            )
        )

    def only_if(self, condition: str) -> "Wide":
        """Return this value where the condition is true, and null otherwise."""
        return Wide(*(f"if({condition}, {part}, NULL)" for part in self))

    def amount(self, default: str = "0") -> str:
        """Convert the sum to an amount; null on overflow, and ``default`` for an empty sum."""
        # Add the high part in two halves, since it can overflow on its own even when the total fits.
        half = (
            f"try_cast(try_multiply({self.high}, {_HIGH_UNIT // 2}BD) AS {AMOUNT_TYPE})"
        )
        return f"if(({self.low}) IS NULL, {default}, try_add(try_add({half}, {self.low}), {half}))"

    @property
    def is_positive(self) -> str:
        """Whether the sum is positive, even if it overflows the amount type."""
        return f"coalesce({self.amount()} > 0, ({self.high}) > 0)"


def is_number(text: str) -> str:
    """Check whether the text is numeric: digits with an optional sign, decimal point and exponent."""
    return full_match(text, _NUMBER)


def is_zero(text: str) -> str:
    """Check whether the text is a number whose mantissa is zero."""
    return full_match(text, _ZERO)


def to_amount(text: str, default: str = "NULL") -> str:
    """Parse an amount, rounding half up to six places; null on overflow, ``default`` if non-numeric."""
    cast = f"try_cast({text} AS {AMOUNT_TYPE})"
    return (
        f"CASE WHEN {full_match(text, _MANTISSA)} THEN {cast}"
        f" WHEN {full_match(text, f'{_ZERO}|{_UNDERFLOW_EXPONENT}')} THEN 0"
        f" WHEN {full_match(text, _EXTREME_EXPONENT)} THEN NULL"
        f" WHEN {is_number(text)} THEN {cast}"
        f" WHEN {text} IS NOT NULL THEN {default} END"
    )


def to_bigint(text: str, default: str = "NULL") -> str:
    """Parse an integral value such as 7, 7.0 or 7e2 as a bigint; null if fractional or out of range.

    Non-numeric text returns ``default``. A value is integral if and only if casting it to an
    integer preserves all its significant digits, however many decimal places it has.
    """
    integer = f"try_cast(try_cast({text} AS decimal(38,0)) AS bigint)"
    significant_digits = f"btrim(regexp_replace({text}, '[eE].*|[^0-9]', ''), '0')"
    return (
        f"CASE WHEN {full_match(text, '[+-]?[0-9]++')} THEN try_cast({text} AS bigint)"
        f" WHEN NOT {is_number(text)} THEN {default}"
        f" WHEN {is_zero(text)} THEN 0"
        f" WHEN {full_match(text, _EXTREME_EXPONENT)} THEN NULL"
        f" WHEN {significant_digits} = btrim(CAST({integer} AS string), '-0') THEN {integer} END"
    )


def leading_integer(text: str) -> str:
    """Parse the integer prefix of the trimmed text as an amount, defaulting to 0."""
    digits = f"regexp_extract({trim_whitespace(text)}, '^[+-]?[0-9]+', 0)"
    return f"coalesce(try_cast(nullif({digits}, '') AS {AMOUNT_TYPE}), 0)"


def hex_to_amount(text: str) -> str:
    """Parse an unsigned hexadecimal number as an amount; null on invalid input or overflow.

    ``conv`` is limited to 64 bits, so the digits are converted in two halves.
    """
    width = 2 * _HEX_HALF_DIGITS
    padded = f"lpad(trim(LEADING '0' FROM {text}), {width}, '0')"
    high, low = (
        f"CAST(conv({side}({padded}, {_HEX_HALF_DIGITS}), 16, 10) AS decimal(17,0))"
        for side in ("left", "right")
    )
    is_valid_hex = full_match(text, f"0*[0-9a-fA-F]{{1,{width}}}")
    return f"CASE WHEN {is_valid_hex} THEN try_cast({high} * {16**_HEX_HALF_DIGITS}BD + {low} AS {AMOUNT_TYPE}) END"


def plain_text(amount: str) -> str:
    """Format an amount without an exponent, trailing fractional zeros or a trailing decimal point."""
    trailing_zeros_pattern = literal(r"\.0*\z|(\.[0-9]*[1-9])0*\z")
    formatted = f"trim(to_char({amount}, 'MI{'9' * 31}0.000000'))"
    return f"regexp_replace({formatted}, {trailing_zeros_pattern}, '$1')"


def negated(amount: str) -> str:
    """Negate an amount. Spark's unary minus rounds to 34 digits; subtraction preserves all 38."""
    return f"(0 - {amount})"


def rounded_ratio(numerator: str, denominator: str, places: int) -> str:
    """Divide and round once, half up, to at most five places; 0 unless the divisor is positive.

    Decimal division already rounds to six places, and double rounding can change the last digit.
    The quotient is therefore truncated to ``places + 1`` decimal places before rounding. The result
    is null if it overflows the amount type.
    """
    dividend, divisor = (
        f"CAST({operand} AS {AMOUNT_TYPE})" for operand in (numerator, denominator)
    )
    scale = 10 ** (places + 1)
    integer_part = f"try_divide({dividend} - {dividend} % {divisor}, {divisor})"
    fraction = f"CAST(try_multiply({dividend} % {divisor}, {scale}) div {divisor} AS {AMOUNT_TYPE}) / {scale}"
    quotient = f"coalesce(try_add({integer_part}, {fraction}), try_divide({dividend}, {divisor}))"
    return f"round(if({divisor} > 0, {quotient}, 0), {places})"
