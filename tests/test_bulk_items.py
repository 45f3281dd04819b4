"""Test bulk item validation against a pure-Python reference implementation, using deliberately corrupted JSON."""

import json
import math
import random
import re
from decimal import Decimal
from uuid import UUID

from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from nestloom.catalogue import COLLECTIONS, PERSONS
from nestloom.functions.ids import canonical_uuid
from nestloom.operators.bulk_items import classify_items
from nestloom.plans import ingest
from nestloom.schema import (
    DOUBLE,
    STRING,
    default_of,
    get_element_field,
    is_array,
    is_nested,
    is_object,
    is_uuid,
)
from tests.odd_catalogue import (
    action,
    build_all_tables,
    p1,
    p2,
    p4,
    make_person_bulk_item,
)
from tests.support import frame, collect_ids, collect_rows

SCHEMAS = {collection.name: collection.schema for collection in COLLECTIONS}

# Raw JSON fragments substituted for valid values during fuzzing.
EDGE_CASE_VALUES = [
    *"null true false [] {} [null] [[]] 0 -0.0 1.50 1e3 1E400 -7.9 2147483647 2147483648 -2147483648.5".split(),
    *'"" "7" "+7" "7." ".5" "7.9" "1e3" "NaN" "٣" "|" "1|" "|x|" "\\u0041\\n\\"" "7\\n" "99999999999"'.split(),
    '" 7 "',
    '{"id": 1, "x": [2]}',
    "1" * 32,
    json.dumps(p1.upper()),
    json.dumps(p2),
    *'01 1. +1 NaN \'a\' "\\x" "\\1'.split(),
]


class RawJsonNumber(str):
    """The original text of a JSON number."""


def try_parse_json(line: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(
            line,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None


def normalize_uuid(value) -> str | None:
    digits = (
        value.replace("urn:", "").replace("uuid:", "").strip("{}").replace("-", "")
        if type(value) is str
        else ""
    )
    return str(UUID(digits)) if re.fullmatch("[0-9a-fA-F]{32}", digits) else None


def coerce(value, field: StructField):
    if is_array(field):
        return (
            tuple(coerce(element, get_element_field(field)) for element in value)
            if isinstance(value, list)
            else None
        )
    if is_object(field):
        return (
            tuple(coerce(value.get(child.name), child) for child in field.dataType)
            if isinstance(value, dict)
            else None
        )
    if is_uuid(field):
        return normalize_uuid(value)
    if value in (None, "") and default_of(field) is not None:
        return default_of(field)
    if not isinstance(value, str):
        return None
    if field.dataType == STRING:
        return str(value)
    number_pattern = (
        r"[0-9]+\.?[0-9]*|\.[0-9]+" if field.dataType == DOUBLE else "[0-9]+"
    )
    if not isinstance(value, RawJsonNumber) and not re.fullmatch(
        f" *[+-]?({number_pattern}) *", value
    ):
        return None
    if field.dataType == DOUBLE:
        return float(value) if math.isfinite(float(value)) else None
    return int(Decimal(value)) if -(2**31) <= int(Decimal(value)) < 2**31 else None


def has_null(value) -> bool:
    return any(map(has_null, value)) if isinstance(value, tuple) else value is None


def validate_bulk_item(
    action_line: str, source_line: str
) -> tuple[str | None, tuple | None]:
    """Return the item's rejection reason (None if valid) and its typed document, if available."""
    parsed_action = try_parse_json(action_line)
    metadata = parsed_action.get("index") if isinstance(parsed_action, dict) else None
    if not isinstance(metadata, dict) or {
        type(metadata.get(key)) for key in ("_index", "_id")
    } != {str}:
        return "bad_action", None
    if not (schema := SCHEMAS.get(metadata["_index"])):
        return "unknown_index", None
    if not isinstance(payload := try_parse_json(source_line), dict):
        return "bad_json", None
    document = coerce(payload, StructField("", schema))
    nested_values = [payload.get(field.name) for field in schema if is_nested(field)]
    nested_objects = [
        obj
        for value in nested_values
        if isinstance(value, list)
        for obj in value
        if isinstance(obj, dict)
    ]
    if payload.keys() - schema.names or any(
        obj.keys() - {"id", "name"} for obj in nested_objects
    ):
        return "undeclared_field", document
    if has_null(document):
        return "invalid_field", document
    return (
        "id_mismatch" if normalize_uuid(metadata["_id"]) != document[0] else None
    ), document


def generate_json_value(
    field: StructField, rng: random.Random, mutation_rate: float
) -> str:
    if rng.random() < mutation_rate:
        return rng.choice(EDGE_CASE_VALUES)
    separator = rng.choice([",", ", "]) if rng.random() > mutation_rate else " ,\t"
    if is_array(field):
        return f"[{separator.join(generate_json_value(get_element_field(field), rng, mutation_rate) for _ in range(rng.randint(0, 2)))}]"
    if is_object(field):
        members = [
            f'"{child.name}":{generate_json_value(child, rng, mutation_rate)}'
            for child in field.dataType
        ]
        if rng.random() < mutation_rate:
            rng.shuffle(members)
            members[0] = rng.choice([members[0], '"Name":null', '"":1', "1:2"])
        return f"{{{separator.join(members)}}}"
    valid_values = {
        "string": f'"{p1}"' if is_uuid(field) else '"12: \\"a\\\\\\", ё\\u0451"',
        "int": "95",
        "double": "8.6",
    }
    return valid_values[field.dataType.simpleString()]


def corrupt_line(line: str, rng: random.Random) -> str:
    pos = rng.randrange(len(line))
    mutations = [
        line[:pos],
        line[:pos] + line[pos + 1 :],
        line[:pos] + rng.choice('"\\,1\t') + line[pos:],
    ]
    return rng.choice(
        [*mutations, f" {line}\n", f"{line} x", f"{line},0]", f"{line},0", line + line]
    )


def test_classification_of_corrupted_items_matches_reference(spark):
    rng, items = random.Random(3), []
    for item_id in range(8000):
        index_name = rng.choice(list(SCHEMAS))
        lines = [action(index_name, rng.choice([p1] * 8 + [f"{{{p1}}}", 5]))]
        lines.append(
            generate_json_value(
                StructField("", SCHEMAS[index_name]), rng, rng.choice([0, 0.03, 0.2])
            )
        )
        items.append(
            (
                item_id,
                0,
                None,
                *(
                    corrupt_line(line, rng) if rng.random() < 0.12 else line
                    for line in lines
                ),
            )
        )

    classified_df = classify_items(frame(spark, items, ingest.ITEM_SCHEMA), COLLECTIONS)
    field_names = classified_df.schema["document"].dataType.names
    results = collect_rows(
        classified_df.select("item_id", "index_name", "reason", "document")
    )
    assert len(results) == len(items)
    assert len({reason for _, _, reason, _ in results}) == 7
    for item_id, index_name, reason, document in results:
        expected_reason, expected_doc = validate_bulk_item(*items[item_id][3:])
        actual_doc = expected_doc and tuple(
            document[field_names.index(field)] for field in SCHEMAS[index_name].names
        )
        assert (reason, actual_doc) == (expected_reason, expected_doc), items[item_id]


def test_classifies_items_with_very_long_lines(spark):
    items = [
        make_person_bulk_item(1, 0, p1, '"\\' * 300_000),
        make_person_bulk_item(2, 0, p1.upper(), "1 " * 300_000),
    ]
    items.append((3, *items[0][1:4], items[0][4][:-5]))
    classified_df = classify_items(frame(spark, items, ingest.ITEM_SCHEMA), COLLECTIONS)
    actual = collect_rows(
        classified_df.select("item_id", "reason", F.length("document.name"))
    )
    assert actual == [(1, None, 600_000), (2, None, 600_000), (3, "bad_json", None)]


def test_uuid_normalization(spark):
    valid_formats = [
        p1,
        p1.upper(),
        f"{{{{{p1}}}",
        f"urn:uuid:{p1}",
        p1.replace("-", ""),
        "-".join(p1),
        f"uuid:urn:{p1}",
    ]
    malformed = [
        "",
        f"{p1} ",
        f"{p1}\n",
        f"URN:UUID:{p1}",
        p1[:-1],
        p1 + "0",
        p1[:-1] + "g",
        p1[:-1] + "٣",
        None,
    ]
    ids = frame(spark, zip(valid_formats + malformed), "raw string")
    expected = dict.fromkeys(valid_formats, p1) | dict.fromkeys(malformed)
    assert dict(collect_rows(ids.select("raw", canonical_uuid(ids.raw)))) == expected


def test_late_arriving_item_does_not_overwrite_newer_record(spark, target):
    for batch in (
        [make_person_bulk_item(2, 10, p1, "Newer")],
        [
            make_person_bulk_item(9, 5, p1, "Older"),
            make_person_bulk_item(1, 5, p2, "Other"),
        ],
    ):
        ingest.apply_items(frame(spark, batch, ingest.ITEM_SCHEMA), target, COLLECTIONS)
    assert collect_rows(target.read(PERSONS.table)) == [(p1, "Newer"), (p2, "Other")]


def test_apply_items_is_idempotent(spark, target):
    items = frame(spark, build_all_tables()["bulk_items"], ingest.ITEM_SCHEMA)
    tables = [
        ingest.FAILED_ITEMS,
        ingest.APPLIED_ITEMS,
        *(collection.table for collection in COLLECTIONS),
    ]
    snapshots = []
    for _ in range(2):
        ingest.apply_items(items, target, COLLECTIONS)
        snapshots.append([collect_rows(target.read(table)) for table in tables])
    assert snapshots[0] == snapshots[1]
    assert (*make_person_bulk_item(4, 30, p1, None), "invalid_field") in snapshots[0][0]


def test_items_are_split_into_tables(spark, target):
    valid_item = make_person_bulk_item(1, 0, p1.upper(), 1.50)
    invalid_item = make_person_bulk_item(2, 0, p2, None)
    items = frame(
        spark, [valid_item, valid_item, invalid_item, invalid_item], ingest.ITEM_SCHEMA
    )
    assert collect_rows(ingest.split_by_validity(items, target, COLLECTIONS)) == [
        (*invalid_item, "persons", ("name",))
    ]
    assert collect_rows(target.read(ingest.typed_items(PERSONS))) == [(p1, "1.5", 1)]
    assert collect_rows(ingest.split_by_acceptance(items, target, COLLECTIONS)) == [
        (*invalid_item, "invalid_field")
    ]
    assert collect_rows(target.read(ingest.ACCEPTED_ITEMS)) == [
        (*valid_item, "persons", p1)
    ]


def test_replay_repairs_failures_recoverable_from_source(spark, source, target):
    items = frame(
        spark,
        [make_person_bulk_item(1, 0, p1, None), make_person_bulk_item(2, 0, p4, None)],
        ingest.ITEM_SCHEMA,
    )
    for _ in range(2):
        ingest.replay_failures(items, source, target, COLLECTIONS)
        assert collect_rows(target.read(PERSONS.table)) == [(p1, "Ann Lee")]
        assert collect_ids(target.read(ingest.UNRESOLVED_FAILURES)) == [p4]
