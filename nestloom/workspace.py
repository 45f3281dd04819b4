"""Intermediate tables in the cluster's shared checkpoint folder, and concurrent Spark actions.

Reused intermediate results are materialized as Parquet. Unlike cached blocks, they survive
executor loss and give the planner accurate size statistics: small results are broadcast,
and large ones use a regular shuffle join whose skewed partitions can be split.
"""

import re
import tempfile
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial, wraps
from threading import Lock
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from nestloom.paths import Path

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temporary_folder: ContextVar[Path | None] = ContextVar(
    "temporary_folder", default=None
)
_job_results: ContextVar[dict | None] = ContextVar("job_results", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> Path:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="nestloom-"))
        folder = sc.getCheckpointDir()
    return Path(spark, folder)


def new_shared_path(spark: SparkSession, prefix: str) -> Path:
    """Return a unique path in the shared folder."""
    return get_shared_folder(spark) / f"nestloom/{prefix}-{uuid4().hex}"


def write_table(df: DataFrame, folder: Path, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet to ``folder``, which must not exist yet, and read it back."""
    df.write.parquet(str(folder), partitionBy=list(partition_by) or None)
    written_df = folder.spark.read.schema(df.schema).parquet(str(folder))
    return written_df.select(*df.columns) if partition_by else written_df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    The result is read lazily, so its files are retained like checkpoint files, except inside :func:`temporary_tables`.
    """
    return write_table(df, new_temp_table_path(df.sparkSession))


def new_temp_table_path(spark: SparkSession) -> Path:
    """Return a unique intermediate table path, scoped to the enclosing :func:`temporary_tables` block, if any."""
    temp_folder = _temporary_folder.get()
    return temp_folder / uuid4().hex if temp_folder else new_shared_path(spark, "table")


class IterationState:
    """State of an iterative computation. Materializes each new state, then deletes the previous state's files."""

    def __init__(self) -> None:
        self._folder: Path | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, new_temp_table_path(
            df.sparkSession
        )
        state_df = write_table(df, self._folder)
        if previous_folder:
            previous_folder.remove()
        return state_df


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the block's materialized tables on exit, so that long-running jobs do not exhaust storage.

    The tables are bound to the ``spark`` session, which restores adaptive query execution for micro-batch data.
    """
    folder = new_shared_path(spark, "temporary")
    folder_token = _temporary_folder.set(folder)
    results_token = _job_results.set({})
    try:
        yield
    finally:
        _temporary_folder.reset(folder_token)
        _job_results.reset(results_token)
        folder.remove()


def compute_once_per_job(key: Hashable, compute: Callable[[], Result]) -> Result:
    """Memoize a small result by ``key`` within the enclosing :func:`temporary_tables` block. Thread-safe."""
    results = _job_results.get()
    if results is None:
        return compute()
    lock, cached_compute = results.setdefault(key, (Lock(), cache(compute)))
    with lock:
        return cached_compute()


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and delete its intermediate tables.

    The operator's first argument must have a ``sparkSession`` attribute, as a DataFrame does.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        folder = new_temp_table_path(df.sparkSession)
        with temporary_tables(df.sparkSession):
            return write_table(operator(df, *args, **kwargs), folder)

    return wrapper


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Submit Spark jobs concurrently, so that small jobs can use capacity left idle by large ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` for each item with :func:`run_concurrently` and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(job, item) for item in items)))
    )
