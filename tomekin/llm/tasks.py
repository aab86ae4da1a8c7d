"""Run NumPy and Arrow code in Spark tasks on size-limited batches."""

import ctypes
import gc
import io
import platform
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from tomekin.sources import scratch, storage

# Text processing uses many times its input size in memory, so batches are processed in slices. Steps that split text
# into words use the most memory, and get the smaller slice size.
SLICE_BYTES, SMALL_SLICE_BYTES = 4 * 2**20, 2**20
# Lower than Spark's 64 MB default, because sending a batch to Python keeps several on-heap and off-heap copies.
BATCH_BYTES = 8 * 2**20

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()
_kept: dict[tuple, object] = {}
_used_by_task: set[tuple] = set()


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package with ``df.mapInArrow``."""

    def run(batches: Batches) -> Batches:
        yield from transform(batches)
        _release_memory()

    _prepare_session(df.sparkSession)
    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    compute: Callable[[Batches], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Stream each group's batches through ``compute`` and return the group's ``keys`` with the computed columns."""

    def run(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            n_rows = len(next(iter(columns.values())))
            yield pa.record_batch(
                {name: pa.repeat(value, n_rows) for name, value in zip(keys, key)}
                | columns
            )

    _prepare_session(df.sparkSession)
    key_schema = ", ".join(f"{name} {dtype}" for name, dtype in df.select(keys).dtypes)
    return df.groupBy(keys).applyInArrow(run, f"{key_schema}, {schema}")


def map_texts(
    spark: SparkSession,
    compute: Callable[[pa.RecordBatch], dict],
    schema: str,
    text: Column,
    **extra_columns: Column,
) -> Column:
    """Build a struct column by applying ``compute`` to batch slices of ``text`` and ``extra_columns``."""

    def run(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_by_bytes(
            map(pa.RecordBatch.from_struct_array, inputs), limit=SMALL_SLICE_BYTES
        ):
            yield pa.record_batch(compute(batch)).to_struct_array()
        _release_memory()

    _prepare_session(spark)
    columns = [
        column.alias(name) for name, column in {"text": text, **extra_columns}.items()
    ]
    return arrow_udf(run, schema)(struct(*columns))


def map_rows(
    spark: SparkSession,
    compute: Callable[[pa.RecordBatch], pa.Array],
    return_type: str,
    **columns: Column,
) -> Column:
    """Build a column of SQL type ``return_type`` by applying ``compute`` to batches of narrow ``columns``."""

    def run(rows: pa.Array) -> pa.Array:
        return compute(pa.RecordBatch.from_struct_array(rows))

    _prepare_session(spark)
    return arrow_udf(run, return_type)(
        struct(*(column.alias(name) for name, column in columns.items()))
    )


def kept_while_used(build: Callable) -> Callable:
    """Memoize per worker like ``functools.cache``, but evict an entry after the first task that does not use it."""

    @wraps(build)
    def wrapper(*args):
        key = (build, *args)
        if key not in _kept:
            _kept[key] = build(*args)
        _used_by_task.add(key)
        return _kept[key]

    return wrapper


def slice_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices with about ``limit`` bytes in ``column``. Rows are never split."""
    for batch in batches:
        yield from slice_by_weight(
            batch, pc.binary_length(batch[column]).fill_null(0).to_numpy(), limit
        )


def slice_by_weight(batch: pa.RecordBatch, weights: np.ndarray, limit: int) -> Batches:
    """Split a batch into slices whose total weight, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(weights, dtype=np.int64) - weights) // limit, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def align_batches_to_groups(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no group spans batches. Groups must be of bounded size."""
    buffered = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_group_start:
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if any(batch.num_rows for batch in buffered):
        yield pa.concat_batches(buffered)


def _release_memory() -> None:
    """Evict unused cache entries and return free memory to the OS.

    Workers are reused across tasks, and the Arrow and glibc allocators would otherwise retain a task's peak memory.
    """
    for key in _kept.keys() - _used_by_task:
        del _kept[key]
        gc.collect()
    _used_by_task.clear()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless it is already configured, and ship the package to the executors."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, which lets workers cache tokenizers across tasks."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_sources(archive, resources.files("tomekin"), "tomekin")
        zip_path = storage.join(
            scratch.get_application_folder(spark), "tomekin-sources.zip"
        )
        storage.create_file(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(storage.qualify_path(spark, zip_path))
        _shipped_app_ids.add(sc.applicationId)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, path: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
