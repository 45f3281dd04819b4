"""Field definitions for document schemas.

Each collection has one ``StructType``. The field metadata set here controls its defaults, validation,
strict mapping, text analysis and keyword extraction.
"""

from pyspark.sql import types
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

BOOLEAN = types.BooleanType()
INT = types.IntegerType()
LONG = types.LongType()
DOUBLE = types.DoubleType()
STRING = types.StringType()
TIMESTAMP = types.TimestampType()


class SchemaMismatchError(ValueError):
    """Raised when a table's columns or types do not match its declared schema."""


def build_schema(*fields: StructField, **column_types: DataType) -> StructType:
    """Build a schema from ``fields``, followed by plain columns given as ``name=type``."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


def uuid(name: str) -> StructField:
    """Define a UUID field in lower-case 8-4-4-4-12 format, indexed as an exact-match keyword."""
    return StructField(name, STRING, metadata={"kind": "uuid"})


def text(name: str, raw: bool = False) -> StructField:
    """Define an analysed text field. With ``raw``, its exact value is also indexed as ``<name>.raw``."""
    return StructField(name, STRING, metadata={"kind": "text", "raw": raw})


def text_array_field(name: str) -> StructField:
    """Define an array field of analysed text values."""
    return StructField(name, ArrayType(STRING), metadata={"kind": "text"})


def number(name: str, data_type: DataType, default: float | None = None) -> StructField:
    """Define a numeric field. Without a default, a missing value makes the document invalid."""
    return StructField(
        name, data_type, metadata={} if default is None else {"default": default}
    )


def nested(name: str, *fields: StructField) -> StructField:
    """Define a nested field (an array of structs)."""
    return StructField(name, ArrayType(build_schema(*fields)))


def is_uuid(field: StructField) -> bool:
    return field.metadata.get("kind") == "uuid"


def is_text(field: StructField) -> bool:
    return field.metadata.get("kind") == "text"


def has_raw_subfield(field: StructField) -> bool:
    return field.metadata.get("raw", False)


def default_of(field: StructField) -> float | None:
    return field.metadata.get("default")


def is_array(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType)


def is_object(field: StructField) -> bool:
    return isinstance(field.dataType, StructType)


def is_nested(field: StructField) -> bool:
    return is_array(field) and is_object(get_element_field(field))


def get_element_field(field: StructField) -> StructField:
    """Return the field definition that each element of an array field must conform to."""
    return StructField(field.name, field.dataType.elementType, metadata=field.metadata)
