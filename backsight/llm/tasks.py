"""Utilities for running Python code on size-limited slices of text inside Spark tasks."""

import ctypes
import gc
import io
import sys
import zipfile
from collections.abc import Callable, Hashable, Iterator
from functools import wraps
from pathlib import Path
from threading import Lock
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from backsight.sources.files import write_file
from backsight.sources.scratch import new_folder

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 11
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * SLICE_BYTES

_shipped_apps: set[str] = set()
_ship_lock = Lock()

Built = TypeVar("Built")
# Per-worker cache that persists across tasks, and the keys accessed by the current task.
_held: dict[Hashable, object] = {}
_used_cache_keys: set[Hashable] = set()


def prepare_tasks(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size unless it is already configured.

    Batches are copied off-heap in both the JVM and Python, so Spark's default size is expensive for long texts.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_apps:
            return
        package_path = Path(__file__).parent.parent
        # If the package isn't a directory, it was submitted as an archive and is already on the executors.
        if package_path.is_dir():
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for source in package_path.rglob("*.py"):
                    archive.writestr(
                        source.relative_to(package_path.parent).as_posix(),
                        source.read_bytes(),
                    )
            zip_path = f"{new_folder(spark, 'code')}/{package_path.name}-tasks.zip"
            write_file(spark, zip_path, zip_buffer.getvalue())
            sc.addPyFile(zip_path)
        _shipped_apps.add(sc.applicationId)


def map_texts(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of texts. Nulls are passed to `func` as empty strings."""
    prepare_tasks(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, text_slices(batch))
        release_memory()

    return F.arrow_udf(process_batches, return_type)


def held_while_used(build: Callable[[Hashable], Built]) -> Callable[[Hashable], Built]:
    """Cache the result of `build` on the worker until a task requests another key or finishes without using it."""

    @wraps(build)
    def get_or_build(argument: Hashable) -> Built:
        key = (build, argument)
        if key not in _held:
            _held.clear()
            _held[key] = build(argument)
        _used_cache_keys.add(key)
        return _held[key]

    return get_or_build


def release_memory() -> None:
    """Evict cache entries the finished task didn't use and return free pages to the operating system.

    Spark reuses a Python worker for all operators in a job. Arrow and NumPy each retain their freed pages,
    so worker memory would otherwise grow to the sum of the operators' peak usage instead of the maximum.
    """
    if _held and _used_cache_keys.isdisjoint(_held):
        _held.clear()
        gc.collect()
    _used_cache_keys.clear()
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def text_slices(texts: pa.Array) -> Iterator[pa.StringArray]:
    """Yield consecutive slices within `SLICE_BYTES` and `SLICE_ROWS`, replacing nulls with empty strings.

    A text that exceeds the byte limit gets its own slice.
    """
    texts = texts.cast(pa.string())
    padded_offsets = utf8_view(texts)[1] + SLICE_BYTES // SLICE_ROWS * np.arange(
        len(texts) + 1
    )
    for start, stop in chunk_ranges(padded_offsets, SLICE_BYTES):
        yield texts.slice(start, stop - start).fill_null("")


def chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Split the items delimited by `offsets` into (start, stop) ranges. Only single-item ranges can exceed `max_size`."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def utf8_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array, and the offsets of its values in that view."""
    _, offsets_buffer, data_buffer = texts.buffers()
    if not len(texts) or data_buffer is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int32)
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of `text`."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    mixed = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
