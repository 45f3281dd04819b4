"""Migrate a collection to a new schema without rebuilding its documents."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestloom.model import Collection, Table
from nestloom.operators.validation import conform_to_schema, faults
from nestloom.schema import is_array
from nestloom.sinks.store import TableStore


class MigrationValidationError(ValueError):
    """The migration would drop, duplicate or invalidate a document. Readers still see the old collection."""


def migrate_collection(
    target: TableStore,
    collection: Collection,
    schema: StructType,
    renames: Mapping[str, str],
    new_fields: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Stage a copy of ``collection`` conformed to ``schema``, then validate, commit and return it.

    ``renames`` maps old field names to new ones. ``new_fields`` takes the stored ids and returns ``id`` and
    the added fields, with at most one row per id. For ids it omits, arrays are empty and numbers get their default.
    The collection's reject table is cleared because it has the old schema.
    """
    with target.update() as txn:
        txn.create(collection.table)
        existing = txn.read(collection.table)
        df = existing.toDF(*(renames.get(name, name) for name in existing.columns))
        if new_fields:
            added = new_fields(existing.select("id"))
            coalesced_arrays = {
                field.name: F.coalesce(field.name, F.array())
                for field in added.schema
                if is_array(field)
            }
            df = df.join(added, "id", "left").withColumns(coalesced_arrays)
        migrated = txn.replace(
            Table(collection.name, schema, collection.table.key),
            conform_to_schema(df, schema),
        )
        txn.clear(collection.rejects)

        invalid_fields = faults(migrated, schema)
        if (
            invalid_row := migrated.filter(F.size(invalid_fields) > 0)
            .select("id", invalid_fields)
            .first()
        ):
            raise MigrationValidationError(
                f"document {invalid_row[0]} would be invalid in {', '.join(invalid_row[1])}"
            )
        count_deltas = existing.select("id", F.lit(1).alias("side")).union(
            migrated.select("id", F.lit(-1))
        )
        if (
            mismatch := count_deltas.groupBy("id")
            .agg(F.sum("side").alias("balance"))
            .filter(F.col("balance") != 0)
            .first()
        ):
            raise MigrationValidationError(
                f"document {mismatch.id} would not be there exactly once"
            )
    return migrated
