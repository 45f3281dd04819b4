"""Search index settings and strict mappings for each collection.

They are derived from the document schema, so the server's validation and text analysis match this library's.
"""

import json
from collections.abc import Iterable

from pyspark.sql.types import StructField, StructType

from nestloom.model import Collection
from nestloom.paths import Path
from nestloom.schema import (
    get_element_field,
    has_raw_subfield,
    is_array,
    is_nested,
    is_object,
    is_text,
)

ANALYZER = "ru_en"
REFRESH_INTERVAL = "1s"

# Server-side token filters matching the steps of nestloom.operators.analysis.analyze, in the same order.
TOKEN_FILTERS = {
    "english_stop": {"type": "stop", "stopwords": "_english_"},
    "english_stemmer": {"type": "stemmer", "language": "english"},
    "english_possessive_stemmer": {"type": "stemmer", "language": "possessive_english"},
    "russian_stop": {"type": "stop", "stopwords": "_russian_"},
    "russian_stemmer": {"type": "stemmer", "language": "russian"},
}

# Maps Spark types to server field types for non-analysed fields.
FIELD_TYPES = {
    "string": "keyword",
    "int": "integer",
    "bigint": "long",
    "double": "float",
    "boolean": "boolean",
}


def build_index_definition(collection: Collection) -> dict:
    """Build the create-index request body for the collection."""
    analyzer = {"tokenizer": "standard", "filter": ["lowercase", *TOKEN_FILTERS]}
    analysis = {"filter": TOKEN_FILTERS, "analyzer": {ANALYZER: analyzer}}
    settings = {"refresh_interval": REFRESH_INTERVAL, "analysis": analysis}
    return {"settings": settings, "mappings": _build_strict_mapping(collection.schema)}


def write_index_definitions(collections: Iterable[Collection], folder: Path) -> None:
    """Write ``_<collection>.json`` files. The underscore makes Spark skip them when reading bulk files in ``folder``."""
    for collection in collections:
        (folder / f"_{collection.name}.json").write_text(
            json.dumps(build_index_definition(collection), indent=2)
        )


def _build_strict_mapping(schema: StructType) -> dict:
    return {
        "dynamic": "strict",
        "properties": {field.name: _build_field_mapping(field) for field in schema},
    }


def _build_field_mapping(field: StructField) -> dict:
    if is_array(field):
        return ({"type": "nested"} if is_nested(field) else {}) | _build_field_mapping(
            get_element_field(field)
        )
    if is_object(field):
        return _build_strict_mapping(field.dataType)
    if is_text(field):
        raw_subfield = (
            {"fields": {"raw": {"type": "keyword"}}} if has_raw_subfield(field) else {}
        )
        return {"type": "text", "analyzer": ANALYZER, **raw_subfield}
    return {"type": FIELD_TYPES[field.dataType.simpleString()]}
