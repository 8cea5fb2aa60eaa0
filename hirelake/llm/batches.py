"""Helpers for passing text to NumPy in size-bounded slices and working with ragged arrays."""

from collections.abc import Callable, Iterable, Iterator, Sized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough that the arrays built from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 18


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def apply_text_udf(
    batch_fn: Callable[[list[str]], pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF to size-bounded lists of complete texts."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            yield batch_fn(texts.to_pylist())

    return F.arrow_udf(apply, return_type)(sanitize_text(text))


def text_slices(
    batches: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield texts in order, in slices of up to ``max_bytes``. A longer text gets its own slice."""
    for texts in batches:
        for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes):
            yield texts[row_slice]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling up to ``max_size``. A larger item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def item_lengths(items: Iterable[Sized]) -> np.ndarray:
    """Return the length of each item."""
    return np.fromiter(map(len, items), np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset, followed by the end offset of the last item."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows in sorted columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into values and offsets, treating null lists as empty."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), sizes_to_offsets(sizes)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array."""
    strings = strings.cast(pa.binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from concatenated bytes and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
