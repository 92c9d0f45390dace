"""Helpers for processing Arrow batches of text in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.runtime.shipping import ship_library

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 << 20


def sliced_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of about ``SLICE_BYTES``, never splitting a text or list."""
    ship_library(spark)

    def apply(values: pa.Array) -> pa.Array:
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        return pa.concat_arrays(
            [
                func(values[chunk])
                for chunk in slice_by_size(sizes.fill_null(0).to_numpy(), SLICE_BYTES)
            ]
        )

    return F.arrow_udf(apply, return_type)


def text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split consecutive items into slices that exceed ``target_size`` by at most their last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int, min_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables with about ``target_bytes`` of ``text`` each.

    Every table except the last has at least ``min_rows`` rows.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for chunk in slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), target_bytes
        ):
            buffer.append(batch[chunk])
            if (
                sum(map(len, buffer)) >= min_rows
                and 2 * sum(buffered.nbytes for buffered in buffer) >= target_bytes
            ):
                yield pa.Table.from_batches(buffer)
                buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def to_python_list(array: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def raw(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their ``n + 1`` boundary offsets. Null is treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array_from_buffers(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per pair of adjacent offsets. Inverse of :func:`raw`, for any item width."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
