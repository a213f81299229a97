"""Utilities for running NumPy code on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import riskloom
from riskloom.sources.folders import scratch_folder

# Target slice size. Batches are sliced because intermediate arrays are several times the text size.
SLICE_BYTES = 4 * 2**20

_PACKAGE_ARCHIVE = "riskloom-package.zip"
_ship_package_lock = threading.Lock()

Batches = Iterator[pa.RecordBatch]


def ship_package(spark: SparkSession) -> None:
    """Distribute this package once per application, so executors need not have it installed."""
    pkg_dir = Path(riskloom.__file__).parent
    sc = spark.sparkContext
    with _ship_package_lock:
        if not pkg_dir.is_dir() or any(
            name.endswith(_PACKAGE_ARCHIVE) for name in sc.listFiles
        ):
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for source in pkg_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(pkg_dir.parent).as_posix(), source.read_bytes()
                )
        folder = scratch_folder(spark)
        folder.write_bytes(_PACKAGE_ARCHIVE, buffer.getvalue())
        sc.addPyFile(folder.path_of(_PACKAGE_ARCHIVE))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to a text column, sliced by ``iter_text_slices``.

    Each slice's result is yielded immediately, because token ids use more memory than the text.
    """
    ship_package(SparkSession.active())

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_slices(texts))

    return F.arrow_udf(map_slices, return_type)(text)


def iter_text_slices(
    texts: pa.Array, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.LargeBinaryArray]:
    """Yield UTF-8 slices of about ``n_bytes`` without splitting a text; nulls become empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    for start, stop in split_by_size(pc.binary_length(texts).to_numpy(), n_bytes):
        yield texts[start:stop]


def split_by_size(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Split items into index ranges whose size, excluding the last item, is below ``limit``."""
    return pairwise(run_bounds(sizes_to_offsets(sizes)[:-1] // limit).tolist())


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand item sizes into each element's parent index and position within that parent."""
    parent_idx = np.repeat(np.arange(len(sizes)), sizes)
    return parent_idx, np.arange(len(parent_idx)) - sizes_to_offsets(sizes)[parent_idx]


def flatten_binary_array(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the value offsets into it."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from data and element offsets; inverse of ``flatten_binary_array``."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``func`` with batches of complete groups and their group boundaries.

    The caller must bound the group size. Unlike ``applyInArrow``, this has almost no per-group
    overhead, so it scales to billions of tiny groups. ``key`` must be a non-null integer column.
    """

    def process_partition(batches: Batches) -> Batches:
        pending_group = None
        for batch in batches:
            if pending_group is not None:
                batch = pa.concat_batches([pending_group, batch])
            bounds = run_bounds(batch[key].to_numpy())[:-1]
            pending_group = batch[bounds[-1] :]
            if len(bounds) > 1:
                yield func(batch[: bounds[-1]], bounds)
        if pending_group is not None:
            yield func(pending_group, np.array([0, len(pending_group)]))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )
