"""Parse JSON from producers that may not conform to a schema.

Spark's JSON readers discard two things needed here: whether a value was quoted, and a number's
original formatting. To preserve both, every string (including keys) and number is rewritten as a
*tagged* string before parsing: ``"abc"`` becomes ``"|abc"`` and ``1.50`` becomes ``"1.50|"``.
The rewrite neither repairs malformed JSON nor breaks valid JSON. Tags are internal to this module.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from nestloom.functions.ids import CANONICAL_UUID, canonical_uuid
from nestloom.schema import (
    default_of,
    get_element_field,
    is_array,
    is_nested,
    is_object,
    is_uuid,
)

_TAG = "|"
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
_NEXT_SCALAR = rf'\G([^"\d-]*+)(?:{_STRING}|{_NUMBER})'

# Numeric strings: digits with an optional sign and surrounding spaces, plus a decimal point for fractional types.
_INTEGER_TEXT = r"\A *[+-]?\d+ *\z"
_DECIMAL_TEXT = r"\A *[+-]?(?:\d++\.?\d*|\.\d+) *\z"

# Patterns for values that are guaranteed to be valid for their type.
_STRICT_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_STRICT_INTEGER = r"(?:0|-?[1-9]\d{0,8})"
_STRICT_NUMBERS = {
    "int": _STRICT_INTEGER,
    "bigint": _STRICT_INTEGER,
    "double": _STRICT_INTEGER + r"(?:\.\d{1,17})?",
}


def matches_schema_strictly(line: Column, schema: StructType) -> Column:
    """Return whether a line has exactly the schema's fields, in order, all valid without coercion. Never null.

    This is the fast path for most producers: matching lines need no further validation, and
    ``from_json`` parses them several times faster than the other functions in this module.
    """
    return line.rlike(rf"\A{_strict_pattern(StructField('', schema))}\z").eqNullSafe(
        True
    )


def _strict_pattern(field: StructField) -> str:
    if is_object(field):
        subfield_patterns = (
            f'"{re.escape(subfield.name)}": ?{_strict_pattern(subfield)}'
            for subfield in field.dataType
        )
        return r"\{" + ", ?".join(subfield_patterns) + r"\}"
    if is_array(field):
        element_pattern = _strict_pattern(get_element_field(field))
        return rf"\[(?:{element_pattern}(?:, ?{element_pattern})*+)?\]"
    if isinstance(field.dataType, StringType):
        return f'"{CANONICAL_UUID}"' if is_uuid(field) else _STRICT_STRING
    return _STRICT_NUMBERS.get(field.dataType.simpleString(), "(?!)")


def parse_object(line: Column) -> Column:
    """Parse a line into the tagged variant used by this module. Check the result with :func:`is_complete_object`."""
    tagged = F.regexp_replace(line, _NEXT_SCALAR, f'$1"$3{_TAG}$2"')
    # The parser ignores text after the first value, so append an unquoted 0 as a sentinel. No tagged
    # line can contain one, so it is the second element only if the line was exactly one value.
    wrapped = F.concat(F.lit("["), tagged, F.lit(",0]"))
    return F.when(line.rlike(r"\A[ \t\r\n]*\{"), F.try_parse_json(wrapped))


def is_complete_object(parsed: Column) -> Column:
    """Return whether the line was exactly one complete JSON object. Never null."""
    return F.try_variant_get(parsed, "$[1]", "string").eqNullSafe("0")


def get_string(parsed: Column, *keys: str) -> Column:
    """Return the string at a key path, or null if it is missing or not a string."""
    return _as_string(_get_path(parsed, keys, "string"))


def object_keys(parsed: Column) -> Column:
    return F.transform(
        F.map_keys(_get_path(parsed, (), "map<string,struct<>>")), _untag
    )


def element_keys(parsed: Column, key: str) -> Column:
    """Return the distinct keys of the objects in the array at ``key``; empty if the value is not an array."""
    objects = F.array_compact(_get_path(parsed, (key,), "array<map<string,struct<>>>"))
    keys = F.array_distinct(
        F.flatten(F.transform(objects, lambda element: F.map_keys(element)))
    )
    return F.coalesce(F.transform(keys, _untag), F.array())


def value_types(parsed: Column) -> Column:
    """Map each top-level key to its JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""

    def infer_json_type(_: Column, value: Column) -> Column:
        return (
            F.when(value.isNull(), "null")
            .when(value.startswith(_TAG), "string")
            .when(value.endswith(_TAG), "number")
            .when(value.startswith("["), "array")
            .when(value.startswith("{"), "object")
            .otherwise("boolean")
        )

    types = F.transform_values(
        _get_path(parsed, (), "map<string,string>"), infer_json_type
    )
    return F.transform_keys(types, lambda key, _: _untag(key))


def declared_types(schema: StructType) -> Column:
    """Return the :func:`value_types` map for a line that passes :func:`matches_schema_strictly`."""

    def get_json_type(field: StructField) -> str:
        if isinstance(field.dataType, StringType):
            return "string"
        return (
            "array" if is_array(field) else "object" if is_object(field) else "number"
        )

    return F.create_map(
        *(
            F.lit(text)
            for field in schema
            for text in (field.name, get_json_type(field))
        )
    )


def coerce(parsed: Column, schema: StructType) -> Column:
    """Coerce the object to a struct of ``schema``, which may contain scalars and arrays of scalars or flat objects.

    String fields accept a string, or a number in its original formatting. UUID fields accept a string
    in any supported format. Numeric fields accept a number or a numeric string, and integer fields
    truncate numbers toward zero. A numeric field with a default uses it if the value is missing, null
    or ``""``. Any other value nulls only the affected field, array element or element field.
    """
    return F.struct(
        *(_coerce_field(parsed, field).alias(field.name) for field in schema)
    )


def _coerce_field(parsed: Column, field: StructField) -> Column:
    if is_nested(field):
        subfields = get_element_field(field).dataType
        tagged_ddl = ",".join(
            f"`{_TAG}{subfield.name}`:string" for subfield in subfields
        )

        def coerce_object(element: Column) -> Column:
            values = (
                _coerce_scalar(element[_TAG + subfield.name], subfield).alias(
                    subfield.name
                )
                for subfield in subfields
            )
            return F.when(element.isNotNull(), F.struct(*values))

        return F.transform(
            _get_path(parsed, (field.name,), f"array<struct<{tagged_ddl}>>"),
            coerce_object,
        )
    if is_array(field):
        elements = _get_path(parsed, (field.name,), "array<string>")
        return F.transform(
            elements, lambda element: _coerce_scalar(element, get_element_field(field))
        )
    return _coerce_scalar(_get_path(parsed, (field.name,), "string"), field)


def _coerce_scalar(value: Column, field: StructField) -> Column:
    if is_uuid(field):
        return canonical_uuid(_as_string(value))
    data_type = field.dataType
    quoted = _untag(value)
    unquoted = F.substring_index(value, _TAG, 1)
    if isinstance(data_type, IntegralType):
        quoted = F.when(quoted.rlike(_INTEGER_TEXT), quoted.try_cast(data_type))
        unquoted = F.when(
            unquoted.rlike(_INTEGER_TEXT), unquoted.try_cast(data_type)
        ).otherwise(unquoted.try_cast("double").try_cast(data_type))
    elif isinstance(data_type, FractionalType):
        quoted = F.when(
            quoted.rlike(_DECIMAL_TEXT), _finite_or_null(quoted.try_cast(data_type))
        )
        unquoted = _finite_or_null(unquoted.try_cast(data_type))
    elif not isinstance(data_type, StringType):
        raise TypeError(f"cannot coerce JSON to {field.simpleString()}")
    default = default_of(field)
    coerced = F.when(value.startswith(_TAG), quoted).when(
        value.endswith(_TAG), unquoted
    )
    if default is None:
        return coerced
    return F.when(
        F.coalesce(value, F.lit(_TAG)) == _TAG, F.lit(default).cast(data_type)
    ).otherwise(coerced)


def _finite_or_null(number: Column) -> Column:
    return F.when(F.abs(number) < float("inf"), number)


def _get_path(parsed: Column, keys: tuple[str, ...], data_type: str) -> Column:
    return F.try_variant_get(
        parsed, "$[0]" + "".join(f'["{_TAG}{key}"]' for key in keys), data_type
    )


def _as_string(value: Column) -> Column:
    return F.when(value.startswith(_TAG), _untag(value))


def _untag(value: Column) -> Column:
    return F.substr(value, F.lit(len(_TAG) + 1))
