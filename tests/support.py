"""Helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nestloom.catalogue import TABLE_SCHEMAS
from nestloom.functions.timestamps import utc
from nestloom.queries.custom import SALES_SCHEMAS
from nestloom.sources.tables import FileSource

ALL_SCHEMAS = {**TABLE_SCHEMAS, **SALES_SCHEMAS}


def uid(short: str) -> str:
    """Return the UUID for a short ID: ``f1`` for a film, ``p1`` for a person or ``g1`` for a genre."""
    return f"0000000{'abc'['fpg'.index(short[0])]}-0000-4000-8000-{int(short[1:]):012d}"


def june(day: int, minutes: float = 0) -> datetime:
    return utc(2024, 6, day) + timedelta(minutes=minutes)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(
            rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every known table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in ALL_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class EditableSource(FileSource):
    """A file source whose tables a test can modify between runs."""

    def __init__(
        self, spark: SparkSession, data_dir: Path, tables: dict[str, list[tuple]]
    ):
        super().__init__(spark, write_tables(data_dir, tables), ALL_SCHEMAS)
        self.rows = tables

    def put(self, table: str, *rows: tuple) -> None:
        """Upsert rows keyed by the first column, replacing all existing rows with a matching key."""
        self.delete(table, *(row[0] for row in rows))
        self.rows[table] += rows
        write_tables(Path(self.folder), self.rows)

    def delete(self, table: str, *keys: str) -> None:
        self.rows[table] = [row for row in self.rows[table] if row[0] not in keys]
        write_tables(Path(self.folder), self.rows)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in deterministic order, converting arrays and structs to tuples and aware datetimes to UTC."""

    def normalize(value):
        if isinstance(value, dict):
            return normalize(list(value.values()))
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(timezone.utc)
        return tuple(map(normalize, value)) if isinstance(value, list) else value

    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(map(normalize, table.to_pylist()), key=repr)


def collect_ids(df: DataFrame) -> list[str]:
    return [row[0] for row in collect_rows(df.select("id"))]


def run_sql(
    data_dir: str | Path, sql: str, tables: Iterable[str] = tuple(ALL_SCHEMAS)
) -> pa.Table:
    with duckdb.connect() as conn:
        for name in tables:
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert multiset equality. Doubles are compared to ten significant digits because their sums are order-dependent."""

    def count_occurrences(result) -> Counter:
        return Counter(
            tuple(f"{v:.10g}" if isinstance(v, float) else v for v in row)
            for row in collect_rows(result)
        )

    actual_counts = count_occurrences(actual)
    expected_counts = count_occurrences(expected)
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle. The DataFrame must already have been collected."""
    return _get_shuffle_metrics(df, "shuffleRecordsWritten")


def get_shuffle_bytes(df: DataFrame) -> int:
    """Return the total shuffle bytes written. The DataFrame must already have been collected."""
    return sum(_get_shuffle_metrics(df, "shuffleBytesWritten"))


def _get_shuffle_metrics(df: DataFrame, metric_name: str) -> list[int]:
    values = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        if node.nodeName() == "Exchange":
            values.append(node.metrics().apply(metric_name).value())
        children = node.children()
        nodes += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return values
