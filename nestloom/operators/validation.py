"""Conform built rows to a document schema and report the fields that fail validation."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from nestloom.frames import with_column_no_pushdown
from nestloom.functions.ids import canonical_uuid, is_canonical_uuid
from nestloom.model import Collection, Source
from nestloom.schema import default_of, get_element_field, is_array, is_object, is_uuid


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Recursively reorder and cast fields to match ``schema``, filling in defaults and normalizing UUIDs.

    Undeclared fields are dropped. Missing fields and values that cannot be cast become null.
    Malformed ids are left unchanged so that they appear in the rejected record.
    """
    return rows.select(*_conform_fields(rows, rows.schema, schema))


def _conform_fields(
    parent: DataFrame | Column, actual_schema: StructType, target_schema: StructType
) -> list[Column]:
    return [
        (
            _conform_value(
                parent[field.name], actual_schema[field.name].dataType, field
            )
            if field.name in actual_schema.names
            else _conform_value(F.lit(None), NullType(), field)
        ).alias(field.name)
        for field in target_schema
    ]


def _conform_value(value: Column, actual_type: DataType, field: StructField) -> Column:
    default = default_of(field)
    if default is not None:
        is_missing = (
            value.isNull() | (value == "")
            if isinstance(actual_type, StringType)
            else value.isNull()
        )
        return F.when(is_missing, F.lit(default).cast(field.dataType)).otherwise(
            value.try_cast(field.dataType)
        )
    if is_uuid(field):
        return F.coalesce(canonical_uuid(value.cast("string")), value.cast("string"))
    if (
        actual_type.simpleString() == field.dataType.simpleString()
        and not _needs_normalization(field)
    ):
        return value
    if is_array(field) and isinstance(actual_type, ArrayType):
        return F.transform(
            value,
            lambda element: _conform_value(
                element, actual_type.elementType, get_element_field(field)
            ),
        )
    if is_object(field) and isinstance(actual_type, StructType):
        return F.when(
            value.isNotNull(),
            F.struct(*_conform_fields(value, actual_type, field.dataType)),
        )
    return value.try_cast(field.dataType)


def _needs_normalization(field: StructField) -> bool:
    """Return whether the field or any nested field is a UUID or has a default, so a correctly typed value may change."""
    if is_array(field):
        return _needs_normalization(get_element_field(field))
    if is_object(field):
        return any(map(_needs_normalization, field.dataType))
    return is_uuid(field) or default_of(field) is not None


def is_invalid(value: Column, field: StructField) -> Column:
    """Return whether the value, or any nested value, is null or a malformed UUID."""
    if is_array(field):
        return value.isNull() | F.exists(
            value, lambda element: is_invalid(element, get_element_field(field))
        )
    if is_object(field):
        return reduce(
            operator.or_,
            (is_invalid(value[subfield.name], subfield) for subfield in field.dataType),
        )
    return (
        value.isNull() | ~is_canonical_uuid(value) if is_uuid(field) else value.isNull()
    )


def faults(document: DataFrame | Column, schema: StructType) -> Column:
    """Return the names of the invalid top-level fields of a row or struct, or an empty array if it is valid."""
    invalid_fields = (
        F.when(is_invalid(document[field.name], field), field.name) for field in schema
    )
    return F.array_compact(F.array(*invalid_fields))


def build_checked(
    source: Source, collection: Collection, ids: DataFrame | None = None
) -> DataFrame:
    """Build all or selected documents of a collection, valid or not, with validation errors in the last column."""
    documents = conform_to_schema(collection.build(source, ids), collection.schema)
    return documents.withColumn(collection.faults, faults(documents, collection.schema))


def is_valid(errors_col: str = "faults") -> Column:
    return F.size(errors_col) == 0


def filter_valid_documents(documents: DataFrame) -> DataFrame:
    """Filter the output of :func:`build_checked` to valid documents and drop the validation errors column."""
    errors_col = documents.columns[-1]
    return (
        with_column_no_pushdown(documents, errors_col, F.col(errors_col))
        .filter(is_valid(errors_col))
        .drop(errors_col)
    )
