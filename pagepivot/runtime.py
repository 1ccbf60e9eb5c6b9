"""Spark session setup and helpers for caching and materializing intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagepivot.sources.files import new_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

Materializer = Callable[[DataFrame], DataFrame]

# Static settings, which must be set before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The report's query plans generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The jobs add no JARs of their own, so cloned sessions can share one class loader.
    "spark.sql.artifact.isolation.enabled": "false",
}

# The tables compress about 20x, so even a small file is worth splitting.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}

# Values set by the cluster or the caller take precedence over these defaults.
_DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.ui.explainMode": "simple",
    **SMALL_FILE_SETTINGS,
}

_COALESCE_CACHES = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SETTINGS_LOCK = threading.RLock()
_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def build_session(
    name: str = "pagepivot", options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. No setting is required for correctness."""
    builder = SparkSession.builder.appName(name).config(
        map=_STARTUP_SETTINGS | (options or {})
    )
    spark = builder.getOrCreate()
    set_defaults(spark, _DEFAULT_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply the session ``settings`` that are not already set by the cluster or the caller."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pagepivot-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, under the current :func:`scratch_scope` if any."""
    parent_dir = _SCOPE.get() or f"{shared_folder(spark)}/pagepivot"
    return f"{parent_dir}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory for a run or batch and delete it on exit, even on failure.

    DataFrames used after the block must not depend on tables materialized inside it.
    """
    with new_folder(spark, scratch_folder(spark, "run")) as scratch_dir:
        token = _SCOPE.set(scratch_dir.location)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def leaves_only_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a transformation in its own scratch scope and materialize its result outside it."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        result_path = scratch_folder(rows.sparkSession, "step")
        with scratch_scope(rows.sparkSession):
            return write_table(step(rows, *args, **kwargs), result_path)

    return wrapper


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch directory and read them back.

    This truncates lineage in a way that survives executor loss. Unlike a checkpoint, it also
    gives the planner the table's actual size, so estimation errors do not compound in a loop.
    """
    return write_table(rows, scratch_folder(rows.sparkSession, "step"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the block exits."""
    with new_folder(spark, scratch_folder(spark, "work")) as work_dir:
        yield lambda rows: write_table(rows, work_dir / uuid.uuid4().hex)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new ``path`` and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(
    rows: DataFrame, path: str, partition_column: str, num_partitions: int
) -> None:
    """Write ``rows`` as Parquet, partitioned by a low-cardinality column.

    Allowing one open writer per output partition, plus a spare, avoids buffering and sorting rows.
    """
    writer_settings = {
        "spark.sql.maxConcurrentOutputFileWriters": str(num_partitions + 1)
    }
    with configured(rows.sparkSession, writer_settings):
        rows.write.partitionBy(partition_column).parquet(path)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    with _SETTINGS_LOCK:
        previous = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    # Unless this is set when the cache is planned, Spark keeps even empty shuffle partitions.
    with configured(rows.sparkSession, {_COALESCE_CACHES: "true"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_if_small(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect ``rows`` to the driver, or return ``None`` if there are more than ``limit``."""
    head = rows.take(limit + 1)
    return head if len(head) <= limit else None


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results once all finish."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
