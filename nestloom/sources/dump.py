"""Read and write CSV dumps of source tables, following standard database export conventions.

Quotes are escaped by doubling, an unquoted empty field is null and ``""`` is an empty string.
"""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestloom.functions.timestamps import format_utc
from nestloom.model import Source, Table
from nestloom.paths import Path
from nestloom.schema import STRING, TIMESTAMP, build_schema
from nestloom.sinks.store import TableStore
from nestloom.workspace import map_concurrently

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

# Multiline CSV files cannot be split across tasks, so keep them small.
ROWS_PER_FILE = 1_000_000


def write_dump(
    spark: SparkSession,
    source: Source,
    schemas: Mapping[str, StructType],
    folder: str | Path,
) -> None:
    """Write each table to ``<folder>/<table>``."""

    def export_table(table: str) -> None:
        columns = (
            format_utc(c.name).alias(c.name) if c.dataType == TIMESTAMP else c.name
            for c in schemas[table]
        )
        writer = (
            source[table]
            .select(*columns)
            .write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
        )
        writer.csv(f"{folder}/{table}")

    map_concurrently(spark, export_table, schemas)


def read_dump(spark: SparkSession, path: str | Path, schema: StructType) -> DataFrame:
    """Read one table's dump. ``raw_record`` holds the raw text of corrupt records and is null otherwise."""
    # Spark reads any field equal to nullValue as null, even if quoted. With a sentinel that never
    # appears in the data, only unquoted empty fields become null.
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=uuid4().hex
    )
    # charToEscapeQuoteEscaping defaults to NUL, which would drop NUL characters from the data.
    reader = reader.options(
        charToEscapeQuoteEscaping='"', columnNameOfCorruptRecord="raw_record"
    )
    return reader.csv(str(path), build_schema(*schema, raw_record=STRING))


def corrupt_records_table(table: str) -> Table:
    return Table(f"{table}_unreadable", build_schema(raw_record=STRING))


def load_dump(
    folder: str | Path, schemas: Mapping[str, StructType], target: TableStore
) -> dict[str, DataFrame]:
    """Load a dump into typed tables, quarantining corrupt records. The result can be used as a source."""
    with target.update() as txn:

        def load_table(name: str) -> DataFrame:
            valid_table = Table(name, schemas[name])
            corrupt_table = corrupt_records_table(name)
            txn.clear(valid_table)
            txn.clear(corrupt_table)
            records_df = read_dump(target.spark, f"{folder}/{name}", valid_table.schema)
            destination = F.when(
                F.col("raw_record").isNull(), valid_table.name
            ).otherwise(corrupt_table.name)
            return txn.route(records_df, destination, [valid_table, corrupt_table])[0]

        return map_concurrently(target.spark, load_table, schemas)
