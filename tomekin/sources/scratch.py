"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Results that are reused or expensive to compute are written there as Parquet. This truncates their lineage,
protects against executor loss, and gives the query planner accurate size statistics.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, octet_length, struct, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    MapType,
    StringType,
    StructType,
)

from tomekin.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Timeout for a write's observed metrics, after which they are computed from the written table instead.
OBSERVATION_SECONDS = 30

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_lock = threading.Lock()
_earlier_cleanups: dict[SparkSession, list[str]] = {}
_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


@dataclass(frozen=True)
class Measured:
    """A scratch table with its size statistics and any additional metrics (``figures``) collected during the write.

    ``bytes`` is the size on disk. ``payload`` is the estimated in-memory size of its strings, arrays and structs.
    """

    frame: DataFrame
    rows: int
    bytes: int
    payload: int
    figures: Mapping[str, object] = field(default_factory=dict)

    def select(self, *columns: Column | str) -> "Measured":
        """Project the table to ``columns``. Size statistics are reused, so the rows must not become much wider."""
        frame = self.frame.select(*columns)
        has_payload = any(
            _is_variable_width(column.dataType) for column in frame.schema
        )
        return replace(self, frame=frame, payload=self.payload if has_payload else 0)


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's directory under the shared scratch root. It is deleted when the application ends."""
    scratch_root = _get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, scratch_root)
    if key not in _application_folders:
        _application_folders[key] = storage.make_temporary_folder(
            spark, scratch_root, "tomekin"
        )
    return _application_folders[key]


def new_scratch_folder(spark: SparkSession, purpose: str, lasting: bool = False) -> str:
    """Return a unique path accessible to all executors. If ``lasting``, ``discarded_afterwards`` does not delete it."""
    scoped_dir = None if lasting else _scoped_folder.get()
    return storage.join(
        scoped_dir or get_application_folder(spark),
        f"{purpose}-{uuid.uuid4().hex[:16]}",
    )


@contextmanager
def discarded_afterwards(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables written within this context on exit, so they do not accumulate in long-running jobs."""
    with storage.temporary_folder(
        spark, get_application_folder(spark), "block"
    ) as scoped_dir:
        token = _scoped_folder.set(scoped_dir)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


@contextmanager
def shuffle_files_dropped(spark: SparkSession) -> Iterator[None]:
    """Delete each step's shuffle files once its table is written, instead of waiting for JVM garbage collection.

    Contexts may overlap across threads. The session's original setting is restored when the last one exits.
    """
    with _cleanup_lock:
        previous_settings = _earlier_cleanups.setdefault(spark, [])
        previous_settings.append(spark.conf.get(_SHUFFLE_CLEANUP))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_settings.pop())
            if not previous_settings:
                del _earlier_cleanups[spark]


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and return a DataFrame that reads from it."""
    return _write_and_scan(frame, new_scratch_folder(frame.sparkSession, "table"))


def measure(frame: DataFrame, **figures: Column) -> Measured:
    """Materialize ``frame``, computing its row count and the aggregates in ``figures`` in the same pass."""
    return write_measured(
        frame, new_scratch_folder(frame.sparkSession, "table"), **figures
    )


def ensure_measured(table: DataFrame | Measured) -> Measured:
    """Call ``measure`` on ``table`` unless it is already a ``Measured``."""
    return table if isinstance(table, Measured) else measure(table)


def write_measured(frame: DataFrame, location: str, **figures: Column) -> Measured:
    """Write ``frame`` to a new ``location``, collecting the same metrics as ``measure``."""
    size_metrics = {"rows": count(lit(1)), "_payload": _total_payload_size(frame)}
    aggregates = [
        aggregate.alias(name) for name, aggregate in (size_metrics | figures).items()
    ]
    observation = Observation()
    scan = _write_and_scan(frame.observe(observation, *aggregates), location)
    metrics = _wait_for_metrics(observation) or scan.agg(*aggregates).first().asDict()
    disk_bytes = storage.size_in_bytes(frame.sparkSession, location)
    return Measured(
        scan, metrics.pop("rows"), disk_bytes, metrics.pop("_payload"), metrics
    )


def measure_parquet(spark: SparkSession, location: str) -> Measured:
    """Compute size statistics for an existing Parquet table."""
    scan = spark.read.parquet(location)
    n_rows, payload_bytes = scan.agg(count("*"), _total_payload_size(scan)).first()
    return Measured(scan, n_rows, storage.size_in_bytes(spark, location), payload_bytes)


def measure_without_writing(df: DataFrame) -> Measured:
    """Estimate the size of a DataFrame that is cheap to recompute, such as a small input, without materializing it."""
    n_rows, size_bytes = df.agg(
        count("*"), F.sum(octet_length(to_json(struct("*"))))
    ).first()
    return Measured(df, n_rows, size_bytes or 0, size_bytes or 0)


def _total_payload_size(frame: DataFrame) -> Column:
    size_exprs = [
        _payload(_quote_identifier(column.name), column.dataType)
        for column in frame.schema
    ]
    return expr(f"coalesce(sum({' + '.join(['0L', *size_exprs])}), 0L)")


def _payload(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes, excluding its fixed-width slot in the row."""
    if not _is_variable_width(kind):
        return "0L"
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _payload(f"map_entries({value})", ArrayType(entry_type))
    if isinstance(kind, StructType):
        field_sizes = [
            _payload(f"{value}.{_quote_identifier(subfield.name)}", subfield.dataType)
            for subfield in kind
        ]
        return " + ".join([f"{8 + 8 * len(kind)}L", *field_sizes])
    if not isinstance(kind, ArrayType):
        return f"coalesce(octet_length({value}), 0L)"
    element_width = 4 if isinstance(kind.elementType, IntegerType | FloatType) else 8
    size_expr = f"16L + {element_width}L * array_size({value})"
    if _is_variable_width(kind.elementType):
        size_expr = f"aggregate({value}, {size_expr}, (total, item) -> total + {_payload('item', kind.elementType)})"
    return f"coalesce({size_expr}, 0L)"


def _is_variable_width(kind: DataType) -> bool:
    return isinstance(kind, StringType | BinaryType | ArrayType | MapType | StructType)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _write_and_scan(frame: DataFrame, location: str) -> DataFrame:
    frame.write.parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def _wait_for_metrics(observation: Observation) -> dict:
    """Return observed metrics, or an empty dict on timeout. They arrive via an event that Spark may drop under load."""
    metrics = {}
    thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    thread.start()
    thread.join(OBSERVATION_SECONDS)
    return dict(metrics)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return f"file:{tempfile.gettempdir()}"
