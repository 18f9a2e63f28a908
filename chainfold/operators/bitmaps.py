"""Filter wide rows with bitmaps and Bloom filters to avoid shuffling the rows themselves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from chainfold.operators.grouping import aggregate
from chainfold.storage.scratch import Scratch

# Bloom filters are capped at 8 MiB. Exceeding their capacity only raises the false positive rate.
_MAX_BLOOM_FILTER_WORDS = 2**20
_KEYS_PER_WORD = 8


def word_index_expr(position: str) -> str:
    """Return a SQL expression for the index of the bitmap word containing bit ``position``."""
    return f"shiftright({position}, 6)"


def bit_mask_expr(position: str) -> str:
    """Return a SQL expression for the mask that selects bit ``position`` within its word."""
    return f"shiftleft(1L, int({position} & 63))"


def split_by_membership(
    df: DataFrame, members: DataFrame, row_number_col: str, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``row_number_col`` value is in ``members`` and all other rows.

    Row numbers are dense, so their bitmap stays small enough to broadcast even when ``members``
    itself is far too large.
    """
    word_index = f"{word_index_expr(row_number_col)} AS _word"
    bit_mask = bit_mask_expr(row_number_col)
    bitmap = scratch.stage(
        aggregate(members, [word_index], f"bit_or({bit_mask}) AS _bits")
    )
    joined_df = df.selectExpr("*", word_index).join(bitmap, "_word", "left")
    is_member = f"coalesce(_bits & {bit_mask}, 0) <> 0"
    matched_df = joined_df.filter(is_member)
    unmatched_df = joined_df.filter(f"NOT ({is_member})")
    return matched_df.drop("_word", "_bits"), unmatched_df.drop("_word", "_bits")


def apply_bloom_filter(
    df: DataFrame, members: DataFrame, keys: Sequence[str], n_members: int
) -> DataFrame:
    """Keep all rows whose key is in ``members``, plus a few percent of the rest as false positives.

    The Bloom filter is sized for ``n_members`` rows, up to a fixed limit. Applied before an exact
    join, it filters a large table during the scan, even when ``members`` is too large to broadcast.
    """
    n_words = min(n_members // _KEYS_PER_WORD + 1, _MAX_BLOOM_FILTER_WORDS)
    string_keys = (f"string({key})" for key in keys)
    bit_masks = (
        bit_mask_expr(f"shiftright(_probe, {shift})") for shift in (0, 6, 12, 18)
    )
    probe_exprs = (
        f"xxhash64({', '.join(string_keys)}) AS _probe",
        f"pmod(shiftright(_probe, 24), {n_words}) AS _word",
        f"{' | '.join(bit_masks)} AS _mask",
    )
    bloom_filter = aggregate(
        members.selectExpr(*probe_exprs), ["_word AS _filled"], "bit_or(_mask) AS _bits"
    )
    join_condition = expr("_word = _filled AND _bits & _mask = _mask")
    # Use a semi join: Spark would push a downstream exact semi join ahead of an inner join.
    candidates = df.selectExpr("*", *probe_exprs).join(
        broadcast(bloom_filter), join_condition, "left_semi"
    )
    return candidates.drop("_probe", "_word", "_mask")
