"""Upserts on plain Parquet.

A table consists of a *base* folder plus one delta folder per subsequent *run*, so upsert cost is proportional to
batch size and data files are never overwritten. A small manifest lists the folders as of the last committed run.
Replacing it commits all tables atomically. :meth:`TableStore.fold` compacts the runs into a new base.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from nestloom.frames import (
    fits_broadcast,
    create_literal_df,
    union_all,
    make_unique_name,
    with_column_no_pushdown,
)
from nestloom.functions.timestamps import utc_day
from nestloom.model import Table
from nestloom.operators.sieve import split_by_bloom_filter
from nestloom.paths import Path
from nestloom.schema import SchemaMismatchError, build_schema
from nestloom.sinks.lease import lease

DAY_PARTITION_COLUMN = "utc_day"
# Documents contain many hexadecimal ids, which Snappy compresses poorly.
COMPRESSION = "zstd"
# Recurring jobs compact a table once it has this many runs, to keep reads cheap.
RUNS_BEFORE_COMPACTION = 32


@dataclass
class RunManifest:
    """Committed state: each table's base and run folders, and the last batch id applied by each stream."""

    folders: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


class TableStore:
    """Parquet tables under one root folder. Supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, folder: str | Path):
        self.spark = spark
        self.folder = Path(spark, folder)
        self.pointer = self.folder / "last_run.json"
        self._confirmed: set[tuple[str, str]] = set()

    def last_run(self) -> RunManifest:
        return (
            RunManifest(**json.loads(self.pointer.read_text()))
            if self.pointer.exists()
            else RunManifest()
        )

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table, unaffected by later commits. A missing table reads as empty."""
        return self.combine(table, self.last_run().folders.get(table.name, []))

    def combine(
        self,
        table: Table,
        folders: Sequence[str],
        scan_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return each key's rows from the latest folder containing it. ``scan_filter`` may drop keys at scan time."""
        if not folders:
            return create_literal_df(self.spark, [], table.schema)
        schema = build_schema(
            *table.schema,
            **({DAY_PARTITION_COLUMN: DateType()} if table.by_day else {}),
        )
        scans = (
            self.spark.read.schema(schema).parquet(str(self.folder / name))
            for name in folders
        )
        base_df, *run_dfs = (
            (scan_filter(df) if scan_filter else df).select(*table.schema.names)
            for df in scans
        )
        if not (table.key and run_dfs):
            return union_all([base_df, *run_dfs])
        if not scan_filter and not fits_broadcast(
            union_all(run_dfs).select(*table.key)
        ):
            return _get_latest_records_by_keys([base_df, *run_dfs], table)
        return _get_latest_records(run_dfs, table).unionByName(
            _filter_by_keys(base_df, union_all(run_dfs), table, "left_anti")
        )

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit. Nothing is committed if the block raises."""
        with lease(self.folder / "writer") as writer_lease:
            txn = Transaction(self)
            yield txn
            writer_lease.confirm()
            txn.publish()

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        with self.update() as txn:
            return txn.upsert(table, df)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        with self.update() as txn:
            return txn.replace(table, df)

    def fold(self, tables: Iterable[Table], min_runs: int = 1) -> None:
        """Compact each table with at least ``min_runs`` runs into a single base."""
        folders = self.last_run().folders
        if to_compact := [
            table for table in tables if len(folders.get(table.name, [])) > min_runs
        ]:
            with self.update() as txn:
                for table in to_compact:
                    txn.create(table)
                    txn.replace(table, txn.read(table))

    def unused_folders(self) -> list[Path]:
        """List data folders not in the manifest. Older snapshots or an open transaction may still need them."""
        referenced = {
            name.split("/")[1]
            for names in self.last_run().folders.values()
            for name in names
        }
        return [
            path
            for path in (self.folder / "data").children()
            if path.name not in referenced
        ]

    def confirm_schema(
        self, table: Table, folder: str, known_schema: StructType | None = None
    ) -> None:
        """Validate that the files in ``folder`` have the columns of ``table``. Successful checks are cached."""
        if (cache_key := (folder, table.schema.simpleString())) not in self._confirmed:
            actual = (
                known_schema
                or self.spark.read.parquet(str(self.folder / folder)).schema
            )
            _validate_schema(
                table,
                build_schema(
                    *(
                        actual[name]
                        for name in table.schema.names
                        if name in actual.names
                    )
                ),
            )
            self._confirmed.add(cache_key)


class Transaction:
    """A set of uncommitted writes. Different tables may be written from different threads."""

    def __init__(self, store: TableStore):
        self.store = store
        self.run = store.last_run()
        self.tables: dict[str, Table] = {}
        self._original = asdict(self.run)

    @property
    def changed(self) -> bool:
        return asdict(self.run) != self._original

    def update(self) -> nullcontext[Transaction]:
        """Reuse this transaction, so that callers can accept either a store or an open transaction."""
        return nullcontext(self)

    def read(self, table: Table) -> DataFrame:
        """Read the table, including this transaction's uncommitted writes."""
        return self.store.combine(table, self.run.folders.get(table.name, []))

    def read_days(self, table: Table, batch_df: DataFrame) -> DataFrame:
        """Read only the partitions of a ``by_day`` table whose days occur in ``batch_df``."""
        return self.store.combine(
            table,
            self.run.folders.get(table.name, []),
            _build_partition_filter(batch_df, table),
        )

    def look_up(self, table: Table, batch_df: DataFrame) -> DataFrame:
        """Return rows whose keys occur in ``batch_df``. A small batch filters each folder before any shuffle."""
        keys_df = batch_df.select(*table.key).distinct()
        prune_partitions = _build_partition_filter(batch_df, table)
        folders = self.run.folders.get(table.name, [])
        return self.store.combine(
            table,
            folders,
            lambda df: _filter_by_keys(
                prune_partitions(df), keys_df, table, "left_semi"
            ),
        )

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist; otherwise validate the schema of its files."""
        if folders := self.run.folders.setdefault(table.name, []):
            self.store.confirm_schema(table, folders[0])
        self.tables[table.name] = table

    def clear(self, table: Table) -> None:
        """Truncate the table. This is the only way to change its schema."""
        self.run.folders[table.name] = []

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new run folder and return the written rows."""
        self.create(table)
        _validate_schema(table, df.schema)
        folder = _new_data_path()
        if table.by_day:
            self._write(
                df.withColumn(DAY_PARTITION_COLUMN, utc_day(table.by_day)),
                folder,
                DAY_PARTITION_COLUMN,
            )
        else:
            self._write(df, folder)
        return self._add(table, folder, df.schema)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        self.clear(table)
        return self.upsert(table, df)

    def remove(self, table: Table, keys_df: DataFrame) -> None:
        """Delete rows whose key is in ``keys_df``. The table is rewritten only if any rows match."""
        if (
            self.run.folders.get(table.name)
            and not _filter_by_keys(
                self.read(table), keys_df, table, "left_semi"
            ).isEmpty()
        ):
            self.create(table)
            self.replace(
                table, _filter_by_keys(self.read(table), keys_df, table, "left_anti")
            )

    def route(
        self,
        df: DataFrame,
        table_name: Column,
        tables: Sequence[Table],
        also: Table | None = None,
    ) -> list[DataFrame]:
        """Upsert each row into the table named by ``table_name``, and all rows into ``also`` if given.

        The data is written once and each table reads its own columns. Returns the rows routed to each of ``tables``.
        """
        for table in [*tables, also] if also else tables:
            self.create(table)
            _validate_schema(table, df.select(*table.schema.names).schema)
        folder = _new_data_path()
        partition_col = make_unique_name("table", df.columns)
        self._write(df.withColumn(partition_col, table_name), folder, partition_col)
        if also:
            self._add(also, folder, df.schema)
        return [
            self._add(table, f"{folder}/{partition_col}={table.name}", df.schema)
            for table in tables
        ]

    def publish(self) -> None:
        if self.changed:
            self.store.pointer.replace_text(json.dumps(asdict(self.run), indent=1))

    def _write(
        self, df: DataFrame, folder: str, partition_by: str | None = None
    ) -> None:
        df.write.parquet(
            str(self.store.folder / folder),
            partitionBy=partition_by,
            compression=COMPRESSION,
        )

    def _add(self, table: Table, folder: str, schema: StructType) -> DataFrame:
        """Add a folder to the table and return its rows. Skips folders left empty by a partitioned write."""
        if not (self.store.folder / folder).last("{part-*,*=*}"):
            return self.store.combine(table, [])
        self.store.confirm_schema(table, folder, schema)
        self.run.folders[table.name].append(folder)
        return self.store.combine(table, [folder])


def _new_data_path() -> str:
    return f"data/{uuid4().hex}"


def _get_latest_records(run_dfs: Sequence[DataFrame], table: Table) -> DataFrame:
    if len(run_dfs) == 1:
        return run_dfs[0]
    age_col = make_unique_name("age", table.schema.names)
    combined_df = union_all(
        df.withColumn(age_col, F.lit(age)) for age, df in enumerate(reversed(run_dfs))
    )
    ranked_df = combined_df.withColumn(
        age_col, F.rank().over(Window.partitionBy(*table.key).orderBy(age_col))
    )
    return ranked_df.filter(F.col(age_col) == 1).drop(age_col)


def _get_latest_records_by_keys(dfs: Sequence[DataFrame], table: Table) -> DataFrame:
    """Variant of :func:`_get_latest_records` for large inputs. Ranks keys only, so few full rows are shuffled."""
    *older_dfs, latest_df = dfs
    age_col, rank_col = (
        make_unique_name(name, table.schema.names) for name in ("age", "rank")
    )
    history_df = union_all(
        df.withColumn(age_col, F.lit(age))
        for age, df in enumerate(reversed(older_dfs), start=1)
    )
    versions_df = history_df.select(*table.key, age_col).union(
        latest_df.select(*table.key, F.lit(0))
    )
    ranked_df = versions_df.withColumn(
        rank_col, F.rank().over(Window.partitionBy(*table.key).orderBy(age_col))
    )
    # Both branches filter the same ranking so that they reuse its shuffle.
    ranked_df = with_column_no_pushdown(
        ranked_df.filter(F.col(age_col) > 0), rank_col, F.col(rank_col)
    )
    current_df, stale_df = (
        ranked_df.filter(cond).drop(rank_col)
        for cond in (F.col(rank_col) == 1, F.col(rank_col) > 1)
    )
    return union_all(
        [
            latest_df,
            *(
                df.drop(age_col)
                for df in split_by_bloom_filter(history_df, current_df, stale_df)
            ),
        ]
    )


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, table: Table, how: str
) -> DataFrame:
    """Apply a null-safe semi or anti join on the table's key."""
    aliases = [make_unique_name(f"key_{i}", df.columns) for i in range(len(table.key))]
    conditions = [
        F.col(left).eqNullSafe(F.col(right)) for left, right in zip(table.key, aliases)
    ]
    return df.join(keys_df.select(*table.key).toDF(*aliases), conditions, how)


def _build_partition_filter(
    batch_df: DataFrame, table: Table
) -> Callable[[DataFrame], DataFrame]:
    if not table.by_day:
        return lambda df: df
    days = [
        day
        for (day,) in batch_df.select(F.unix_date(utc_day(table.by_day)))
        .distinct()
        .collect()
    ]
    return lambda df: df.filter(
        F.unix_date(DAY_PARTITION_COLUMN).isin(days) | F.isnull(DAY_PARTITION_COLUMN)
    )


def _validate_schema(table: Table, actual: StructType) -> None:
    if actual.simpleString() != table.schema.simpleString():
        raise SchemaMismatchError(
            f"{table.name} is declared as {table.schema.simpleString()}, not {actual.simpleString()}"
        )
