"""Shared scratch storage for intermediate tables, and concurrent execution of independent Spark jobs."""

import tempfile
import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import ClassVar, Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from marmita.sources.folders import Folder, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM and the Python worker each hold multiple off-heap copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

T = TypeVar("T")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory accessible to all executors. It is deleted when the application exits."""
    return _create_scratch_folder(spark, label).path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This truncates the lineage, tolerates executor loss, and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(rows, _create_scratch_folder(rows.sparkSession, label))


class IntermediateTables:
    """Context manager that keeps a multi-step job's intermediate tables on disk only while they are needed.

    Inside the ``with`` block, Arrow batch size is reduced and shuffle files are cleaned up after each action.
    Stored tables are deleted on release or when the block exits, so use :func:`materialize` for final results.
    """

    # Contexts may overlap across threads. A shared stack ensures the last to exit restores the original config.
    _earlier_settings: ClassVar[dict[SparkSession, list[dict[str, str]]]] = defaultdict(
        list
    )
    _lock = threading.Lock()

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label = spark, label
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to scratch storage and read them back."""
        folder = _create_scratch_folder(self._spark, self._label)
        stored_df = _write_and_read_back(rows, folder)
        self._folders[stored_df] = folder
        return stored_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()

    def __enter__(self) -> Self:
        with IntermediateTables._lock:
            IntermediateTables._earlier_settings[self._spark].append(
                {key: self._spark.conf.get(key) for key in _STEP_SETTINGS}
            )
            self._apply(_STEP_SETTINGS)
        return self

    def __exit__(self, *_: object) -> None:
        with IntermediateTables._lock:
            self._apply(IntermediateTables._earlier_settings[self._spark].pop())
        self.release(*self._folders)

    def _apply(self, settings: dict[str, str]) -> None:
        for key, value in settings.items():
            self._spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, then unpersist on exit. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently and return their results in submission order.

    Waits for all jobs to finish before returning or raising the first failure. Materialize or cache shared
    inputs: Spark evaluates in-memory tables during planning, and array lambdas are not thread-safe.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return TemporaryFolder(Folder(spark, _get_scratch_root(spark)), f"marmita-{label}")


def _write_and_read_back(rows: DataFrame, folder: Folder) -> DataFrame:
    path = folder.child("rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marmita-"))
    return spark.sparkContext.getCheckpointDir()
