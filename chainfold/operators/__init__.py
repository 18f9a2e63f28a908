"""Contract-agnostic DataFrame operators.

All operators are designed for skewed data, where a single key may account for many of the rows.
"""
