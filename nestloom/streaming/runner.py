"""Run streaming queries that update a :class:`TableStore`, applying each micro-batch exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from nestloom.model import Table
from nestloom.paths import Path
from nestloom.sinks.store import RUNS_BEFORE_COMPACTION, TableStore, Transaction
from nestloom.workspace import is_local_mode, temporary_tables

BatchHandler = Callable[[DataFrame, Transaction], object]

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession,
    folder: str | Path,
    schema: StructType,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files as they arrive in ``folder`` or its subfolders."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(str(folder))


def start_streaming_query(
    stream_df: DataFrame,
    target: TableStore,
    name: str,
    handler: BatchHandler,
    interval: timedelta | None,
) -> StreamingQuery:
    """Call ``handler`` with the new or updated rows of each micro-batch and commit its writes atomically.

    The query triggers every ``interval``; with ``None`` it processes all available data and stops. It
    resumes from its checkpoint in ``target``. The batch id is committed along with the
    writes, so a batch that Spark replays after a failure is not applied twice.
    """
    spark = target.spark

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = (
            f"{name}:{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        )
        with temporary_tables(spark), target.update() as txn:
            if txn.run.batches.get(stream_id, -1) >= batch_id:
                # Spark commits a batch's state only if its rows are consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                handler(batch_df, txn)
                txn.run.batches[stream_id] = batch_id
        target.fold(txn.tables.values(), RUNS_BEFORE_COMPACTION)

    trigger = (
        {"processingTime": f"{interval.total_seconds()} seconds"}
        if interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .trigger(**trigger)
    )
    # Notifications can be arbitrarily late, so state is never evicted and must be stored off-heap.
    state_settings = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local_mode(spark):
        # Each shuffle partition commits its own state store per batch, and Spark defaults to 200 partitions.
        state_settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _apply_default_conf(spark, state_settings):
        return writer.start(checkpointLocation=str(target.folder / f"streams/{name}"))


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that the user has not already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch start time to each row. Spark checkpoints this time, so it is stable across replays."""
    return stream_df.withColumn("batch_time", F.current_timestamp())


def is_new() -> Column:
    """Return an aggregate that flags groups first seen in the current batch. Requires :func:`with_batch_time`.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so hot keys cause no skew.
    """
    return (F.min("batch_time") == F.max("batch_time")).alias("is_new")


def merge_increments(
    txn: Transaction, table: Table, increments_df: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Merge the materialized ``increments_df`` into ``table`` by key and return the upserted rows."""
    combined_df = txn.look_up(table, increments_df).unionByName(increments_df)
    return txn.upsert(table, combined_df.groupBy(*table.key).agg(*agg_exprs))
