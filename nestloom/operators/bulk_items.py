"""Validate raw bulk items using the rules of a search collection with a strict schema.

An item is ``(item_id, request_id, sent_at, action_line, source_line)``; rows with the same
``item_id`` are duplicates. Items are validated independently, so validation itself needs no shuffle.
Lines that match the schema exactly take a fast path; only the rest are parsed value by value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestloom.frames import with_column_no_pushdown
from nestloom.functions import loose_json
from nestloom.functions.ids import canonical_uuid
from nestloom.model import Collection
from nestloom.operators.validation import faults
from nestloom.schema import default_of, get_element_field, is_nested, is_uuid

STANDARD_ACTION_PATTERN = r'\A\{"index": ?\{"_index": ?"\w*+", ?"_id": ?"[\w-]*+"\}\}\z'


def parse_action_line(items: DataFrame) -> DataFrame:
    """Add ``index_name`` and ``raw_id``: the strings at ``index._index`` and ``index._id``, or null."""
    line = F.col("action_line")
    is_standard = F.col("_usual")
    action = F.col("_action")

    def extract_action_field(key: str, quotes_from_end: int) -> Column:
        fast_path_value = F.substring_index(
            F.substring_index(line, '"', -quotes_from_end), '"', 1
        )
        parsed_value = loose_json.get_string(action, "index", key)
        return F.when(is_standard, fast_path_value).when(
            loose_json.is_complete_object(action), parsed_value
        )

    flagged = items.withColumn("_usual", line.rlike(STANDARD_ACTION_PATTERN))
    parsed = with_column_no_pushdown(
        flagged, "_action", F.when(~is_standard, loose_json.parse_object(line))
    )
    return parsed.select(
        *items.columns,
        extract_action_field("_index", 6).alias("index_name"),
        extract_action_field("_id", 2).alias("raw_id"),
    )


def filter_routable_items(
    items: DataFrame, collections: Sequence[Collection]
) -> DataFrame:
    """Return items whose action specifies one of the collections and an id, canonical or not."""
    return _filter_by_collections(items, collections).filter(
        F.col("raw_id").isNotNull()
    )


def coerce_items(items: DataFrame, collection: Collection) -> DataFrame:
    """Return ``item_id`` and the typed fields of each JSON object sent to a collection, valid or not."""
    distinct_items = (
        _filter_by_collections(items, [collection])
        .select("item_id", "index_name", "source_line")
        .distinct()
    )
    parseable = _with_parsed_source(distinct_items, [collection]).filter(
        _is_parseable()
    )
    return parseable.select(
        "item_id", F.inline(F.array(_parse_document(collection.schema)))
    )


def find_undeclared_fields(
    items: DataFrame, collections: Sequence[Collection]
) -> DataFrame:
    """Return items with fields not declared in their collection's schema, listing those fields in ``field_paths``."""
    parseable = _with_parsed_source(
        _filter_by_collections(items, collections), collections
    ).filter(_is_parseable())
    rejected = with_column_no_pushdown(
        parseable, "field_paths", _undeclared_field_paths(collections)
    ).filter(F.size("field_paths") > 0)
    return rejected.select(*items.columns, "index_name", "field_paths").distinct()


def profile_fields(items: DataFrame, collections: Sequence[Collection]) -> DataFrame:
    """Return item counts and first and last send times per collection, top-level field and JSON type."""
    declared_types = _case_by_collection(
        collections, lambda collection: loose_json.declared_types(collection.schema)
    )
    field_types = F.when(F.col("_exact"), declared_types).otherwise(
        loose_json.value_types(F.col("_source"))
    )
    parseable = _with_parsed_source(
        _filter_by_collections(items, collections), collections
    ).filter(_is_parseable())
    schema_stats = (
        parseable.select(
            "item_id",
            "sent_at",
            "index_name",
            F.map_entries(field_types).alias("types"),
        )
        .distinct()
        .groupBy("index_name", "types")
        .agg(
            F.count("*").alias("items"),
            F.min("sent_at").alias("first"),
            F.max("sent_at").alias("last"),
        )
    )
    return (
        schema_stats.select("*", F.inline("types").alias("field", "json_type"))
        .groupBy("index_name", "field", "json_type")
        .agg(
            F.sum("items").alias("items"),
            F.min("first").alias("first_sent"),
            F.max("last").alias("last_sent"),
        )
        .withColumn(
            "declared",
            _case_by_collection(
                collections,
                lambda collection: F.col("field").isin(collection.schema.names),
            ),
        )
    )


def validate_items(items: DataFrame, collections: Sequence[Collection]) -> DataFrame:
    """Validate the JSON objects sent to the collections, adding the typed ``document`` and its ``faults``."""
    parseable = _with_parsed_source(
        _filter_by_collections(items, collections), collections
    ).filter(_is_parseable())
    return _with_document(parseable, collections).drop("_exact", "_source")


def classify_items(items: DataFrame, collections: Sequence[Collection]) -> DataFrame:
    """Return every item with its canonical ``id``, typed ``document`` and first rejection ``reason``, if any."""
    parsed = _with_parsed_source(parse_action_line(items), collections).withColumn(
        "id", canonical_uuid(F.col("raw_id"))
    )
    rejection_reason = (
        F.when(F.col("index_name").isNull() | F.col("raw_id").isNull(), "bad_action")
        .when(~_is_known_collection(collections), "unknown_index")
        .when(~_is_parseable(), "bad_json")
        .when(F.size(_undeclared_field_paths(collections)) > 0, "undeclared_field")
        .when(F.size("faults") > 0, "invalid_field")
        .when(~F.col("id").eqNullSafe(F.col("document.id")), "id_mismatch")
    )
    classified = with_column_no_pushdown(
        _with_document(parsed, collections), "reason", rejection_reason
    )
    return classified.select(*items.columns, "index_name", "id", "document", "reason")


def _filter_by_collections(
    items: DataFrame, collections: Sequence[Collection]
) -> DataFrame:
    return parse_action_line(items).filter(_is_known_collection(collections))


def _is_known_collection(collections: Sequence[Collection]) -> Column:
    return F.col("index_name").isin([collection.name for collection in collections])


def _with_parsed_source(
    items: DataFrame, collections: Sequence[Collection]
) -> DataFrame:
    """Flag lines that match the schema exactly as ``_exact`` and parse the rest into ``_source``."""
    line = F.col("source_line")
    matches_schema = _case_by_collection(
        collections,
        lambda collection: loose_json.matches_schema_strictly(line, collection.schema),
    )
    flagged = items.withColumn("_exact", matches_schema)
    return with_column_no_pushdown(
        flagged, "_source", F.when(~F.col("_exact"), loose_json.parse_object(line))
    )


def _is_parseable() -> Column:
    return F.col("_exact") | loose_json.is_complete_object(F.col("_source"))


def _parse_document(schema: StructType) -> Column:
    fast_path_document = F.from_json("source_line", schema.simpleString())
    return F.when(F.col("_exact"), fast_path_document).otherwise(
        loose_json.coerce(F.col("_source"), schema)
    )


def _with_document(items: DataFrame, collections: Sequence[Collection]) -> DataFrame:
    typed_items = with_column_no_pushdown(
        items, "document", _parse_document(_merge_schemas(collections))
    )
    validation_errors = _case_by_collection(
        collections, lambda collection: faults(F.col("document"), collection.schema)
    )
    return typed_items.withColumn(
        "faults", F.when(F.col("_exact"), F.array()).otherwise(validation_errors)
    )


def _merge_schemas(collections: Sequence[Collection]) -> StructType:
    """Merge the collections' schemas so that all items can be parsed in a single pass."""
    fields = {}
    for collection in collections:
        for field in collection.schema:
            existing = fields.setdefault(field.name, field)
            if any(
                getter(existing) != getter(field)
                for getter in (lambda f: f.dataType, default_of, is_uuid)
            ):
                raise ValueError(
                    f"collections that share a sink must declare {field.name} alike"
                )
    return StructType(list(fields.values()))


def _undeclared_field_paths(collections: Sequence[Collection]) -> Column:
    source = F.col("_source")

    def get_nested_paths(field_name: str, element_schema: StructType) -> Column:
        undeclared_keys = F.array_except(
            loose_json.element_keys(source, field_name), F.lit(element_schema.names)
        )
        return F.transform(
            undeclared_keys, lambda key: F.concat(F.lit(f"{field_name}."), key)
        )

    def get_undeclared_paths(collection: Collection) -> Column:
        top_level_paths = F.array_except(
            loose_json.object_keys(source), F.lit(collection.schema.names)
        )
        nested_paths = (
            get_nested_paths(field.name, get_element_field(field).dataType)
            for field in collection.schema
            if is_nested(field)
        )
        return F.array_distinct(F.concat(top_level_paths, *nested_paths))

    return F.when(F.col("_exact"), F.array()).otherwise(
        _case_by_collection(collections, get_undeclared_paths)
    )


def _case_by_collection(
    collections: Sequence[Collection], build_expr: Callable[[Collection], Column]
) -> Column:
    """Select the ``build_expr`` result for each item's target collection, or null if the collection is unknown."""
    return F.coalesce(
        *(
            F.when(F.col("index_name") == collection.name, build_expr(collection))
            for collection in collections
        )
    )
