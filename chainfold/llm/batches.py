"""Helpers for applying vectorized functions to a column in batches sized by bytes."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from chainfold.functions.sql import quoted
from chainfold.llm.rows import select_with_added_columns

BATCH_BYTES = 2**21
TEXT_OR_EMPTY = "coalesce(make_valid_utf8(text), '')"


def with_computed_columns(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence[Any]],
    schema: str,
    argument: str = TEXT_OR_EMPTY,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by applying ``batch_fn`` to each batch of values.

    Only the SQL expression ``argument`` is sent to Python, and there is no shuffle. It defaults to
    the text column, with nulls replaced by empty strings and invalid UTF-8 by U+FFFD.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @arrow_udf(result_type)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in split_by_size(_byte_sizes(batch), batch_bytes):
                outputs = zip(batch_fn(batch[start:end]), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in outputs]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    combined = df.select(
        expr("struct(*) AS given"), compute_columns(expr(argument)).alias("found")
    )
    input_exprs = {name: f"given.{quoted(name)}" for name in df.columns}
    return select_with_added_columns(
        combined, input_exprs, {name: f"found.{name}" for name in result_type.names}
    )


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous index ranges of roughly equal total size.

    A range may exceed ``target_size`` by less than one item.
    """
    cumulative_sizes = np.cumsum(np.asarray(sizes, np.int64) + 1)
    total = int(cumulative_sizes[-1]) if len(cumulative_sizes) else 0
    split_points = np.linspace(0, total, -(-total // target_size) + 1)[1:-1]
    return pairwise(
        sorted(
            {
                0,
                *np.searchsorted(cumulative_sizes, split_points, "right").tolist(),
                len(cumulative_sizes),
            }
        )
    )


def _byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string, binary, numeric list, or struct of those types."""
    if pa.types.is_struct(values.type):
        return sum(map(_byte_sizes, values.flatten()))
    if pa.types.is_nested(values.type):
        return np.diff(values.offsets) * values.type.value_type.byte_width
    if pa.types.is_primitive(values.type):
        return np.zeros(len(values), np.int64)
    return pc.binary_length(values).fill_null(0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array of each slice's raw bytes."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class WorkerSingleton[T]:
    """An object built once per Python worker from broadcast data and cached across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[Any], T], data: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]
