"""DuckDB SQL equivalents of the queries in :mod:`nestloom.queries.bulk`."""

from nestloom.queries.documents_sql import (
    BUILT_DOCUMENTS,
    MOVIE_COLUMNS,
    STORED_DOCUMENTS,
)

IS_NUMBER = "IN ('BIGINT', 'UBIGINT', 'DOUBLE')"


def _json_string(value: str) -> str:
    return (
        f"if(json_type({value}) = 'VARCHAR', json_extract_string({value}, '$'), NULL)"
    )


def _canonical_uuid(text: str) -> str:
    digits = f"replace(trim(replace(replace({text}, 'urn:', ''), 'uuid:', ''), '{{}}'), '-', '')"
    return f"nullif(regexp_extract({digits}, '^[0-9a-fA-F]{{32}}$'), '')::UUID::VARCHAR"


def _json_field(parent: str, key: str) -> str:
    return f"json_extract({parent}, '$.{key}')"


def _coerce_text(value: str) -> str:
    is_coercible = f"json_type({value}) = 'VARCHAR' OR json_type({value}) {IS_NUMBER}"
    return f"if({is_coercible}, json_extract_string({value}, '$'), NULL)"


def _coerce_number(key: str, pattern: str, default: str = "NULL") -> str:
    json_type = f"json_type(doc, '$.{key}')"
    text = f"json_extract_string(doc, '$.{key}')"
    return f"""CASE WHEN coalesce({text}, '') = '' THEN {default}
        WHEN {json_type} {IS_NUMBER} OR regexp_full_match({text}, ' *[+-]?({pattern}) *')
        THEN try_cast({text} AS DOUBLE) END"""


def _coerce_list(key: str, element_expr: str) -> str:
    return f"""if(json_type(doc, '$.{key}') = 'ARRAY',
        list_transform(json_extract(doc, '$.{key}[*]'), lambda e: {element_expr}), NULL) AS {key}"""


_COERCED_OBJECT = f"""if(json_type(e) = 'OBJECT',
    {{'id': {_canonical_uuid(_json_string(_json_field("e", "id")))}, 'name': {_coerce_text(_json_field("e", "name"))}}}, NULL)"""
_OBJECT_LISTS = ("genre", "actors", "writers", "directors")
_NAME_LISTS = ("director", "actors_names", "writers_names")
_SCALARS = (
    "id",
    "imdb_rating",
    "length",
    "title",
    "description",
    "name",
    "films_count",
)
_INVALID_PREDICATES = {
    **{key: f"{key} IS NULL" for key in _SCALARS},
    **{key: f"{key} IS NULL OR list_count({key}) < len({key})" for key in _NAME_LISTS},
    **{
        key: f"{key} IS NULL OR list_bool_or([e.id IS NULL OR e.name IS NULL FOR e IN {key}])"
        for key in _OBJECT_LISTS
    },
}

ITEMS = f"""
parsed AS (
    SELECT *, if(json_valid(action_line), action_line, NULL)::JSON AS act,
              if(json_valid(source_line), source_line, NULL)::JSON AS doc
    FROM (SELECT DISTINCT * FROM bulk_items)
),
items AS (
    SELECT *, {_json_string(_json_field("act", "index._index"))} AS index_name, {_json_string(_json_field("act", "index._id"))} AS raw_id
    FROM parsed
),
addressed AS (FROM items WHERE index_name IN ('movies', 'genres', 'persons') AND raw_id IS NOT NULL)
"""

CLASSIFIED_ITEMS = rf"""
{ITEMS},
declared(index_name, field) AS (
    SELECT 'movies', unnest(string_split('{MOVIE_COLUMNS}', ', '))
    UNION ALL SELECT 'genres', unnest(['id', 'name', 'description', 'films_count'])
    UNION ALL SELECT 'persons', unnest(['id', 'name'])
),
readable AS (FROM items WHERE index_name IN ('movies', 'genres', 'persons') AND json_type(doc) = 'OBJECT'),
sent_fields AS (SELECT item_id, index_name, sent_at, doc, unnest(json_keys(doc)) AS field FROM readable),
undeclared AS (
    SELECT item_id, index_name, field AS field_path FROM sent_fields ANTI JOIN declared USING (index_name, field)
    UNION SELECT item_id, index_name, field || '.' || member
    FROM sent_fields, unnest(flatten(json_keys(json_extract(doc, field), '$[*]'))) t(member)
    WHERE index_name = 'movies' AND field IN {_OBJECT_LISTS} AND member NOT IN ('id', 'name')
),
typed AS (
    SELECT item_id, index_name, {_canonical_uuid(_json_string(_json_field("doc", "id")))} AS id,
        {_coerce_number("imdb_rating", r"\d+\.?\d*|\.\d+", "0")} AS imdb_rating,
        try_cast(trunc({_coerce_number("length", r"\d+", "0")}) AS INT) AS length,
        try_cast(trunc({_coerce_number("films_count", r"\d+")}) AS INT) AS films_count,
        {", ".join(f"{_coerce_text(_json_field('doc', key))} AS {key}" for key in ("title", "description", "name"))},
        {", ".join(_coerce_list(key, _coerce_text("e")) for key in _NAME_LISTS)},
        {", ".join(_coerce_list(key, _COERCED_OBJECT) for key in _OBJECT_LISTS)}
    FROM readable
),
invalid AS (
    FROM (
        SELECT item_id, index_name, unnest([{", ".join(f"if({predicate}, '{key}', NULL)" for key, predicate in _INVALID_PREDICATES.items())}])
            AS field
        FROM typed
    ) SEMI JOIN declared USING (index_name, field)
),
judged AS (
    SELECT i.item_id, request_id, sent_at, i.index_name, {_canonical_uuid("raw_id")} AS id,
        CASE WHEN i.index_name IS NULL OR raw_id IS NULL THEN 'bad_action'
             WHEN i.index_name NOT IN ('movies', 'genres', 'persons') THEN 'unknown_index'
             WHEN t.item_id IS NULL THEN 'bad_json'
             WHEN i.item_id IN (SELECT item_id FROM undeclared) THEN 'undeclared_field'
             WHEN i.item_id IN (SELECT item_id FROM invalid) THEN 'invalid_field'
             WHEN {_canonical_uuid("raw_id")} IS DISTINCT FROM t.id THEN 'id_mismatch' END AS reason,
        CASE i.index_name WHEN 'movies' THEN to_json(struct_pack({MOVIE_COLUMNS}))
                          WHEN 'genres' THEN to_json(struct_pack(id, name, description, films_count))
                          ELSE to_json(struct_pack(id, name)) END::VARCHAR AS document
    FROM items i LEFT JOIN typed t ON t.item_id = i.item_id
),
winners AS (
    SELECT index_name, id, item_id, sent_at, document FROM judged WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY index_name, id ORDER BY sent_at DESC, item_id DESC) = 1
)
"""

NORMALIZE_UUID_SQL = f"""
WITH {ITEMS} SELECT item_id, raw_id, {_canonical_uuid("raw_id")} AS id FROM items WHERE raw_id IS NOT NULL
"""
COERCE_TO_SCHEMA_SQL = f"WITH {CLASSIFIED_ITEMS} SELECT item_id, {MOVIE_COLUMNS} FROM typed WHERE index_name = 'movies'"
VALIDATE_DOCUMENTS_SQL = f"WITH {CLASSIFIED_ITEMS} SELECT * FROM invalid"
STRICT_MAPPING_SQL = f"WITH {CLASSIFIED_ITEMS} SELECT * FROM undeclared"
SINK_ERRORS_SQL = f"WITH {CLASSIFIED_ITEMS} SELECT item_id, request_id, reason FROM judged WHERE reason IS NOT NULL"

MAPPING_DRIFT_PROFILE_SQL = f"""
WITH {CLASSIFIED_ITEMS},
kinds AS (SELECT *, json_type(doc, '/' || field) AS kind FROM sent_fields)
SELECT index_name, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind {IS_NUMBER} THEN 'number' ELSE lower(kind) END AS json_type,
       count(*) AS items, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       bool_or(d.field IS NOT NULL) AS declared
FROM kinds LEFT JOIN declared d USING (index_name, field) GROUP BY ALL
"""

BULK_APPLY_SQL = f"""
WITH {CLASSIFIED_ITEMS}, {STORED_DOCUMENTS}
SELECT index_name, id, coalesce(w.document, s.document) AS document, item_id
FROM stored s FULL JOIN winners w USING (index_name, id)
"""

REJECT_REPLAY_SQL = f"""
WITH {CLASSIFIED_ITEMS}, {BUILT_DOCUMENTS},
last_items AS (
    FROM judged WHERE index_name IN ('movies', 'genres', 'persons') AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY index_name, id ORDER BY sent_at DESC, item_id DESC) = 1
)
SELECT index_name, id, item_id, reason, b.document IS NOT NULL AS repaired, b.document
FROM last_items LEFT JOIN built b USING (index_name, id) WHERE reason IS NOT NULL
"""

DOCUMENT_HISTORY_SQL = f"""
WITH {ITEMS},
marked AS (
    SELECT *, source_line IS DISTINCT FROM lag(source_line) OVER in_time AS starts
    FROM addressed WHERE source_line IS NOT NULL
    WINDOW in_time AS (PARTITION BY index_name, raw_id ORDER BY sent_at, item_id)
),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY index_name, raw_id ORDER BY sent_at, item_id))::BIGINT AS version_no
    FROM marked
),
versions AS (
    SELECT index_name, raw_id AS id, version_no, first(item_id ORDER BY sent_at, item_id) AS item_id,
           count(*) AS writes, min(sent_at) AS valid_from
    FROM numbered GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY index_name, id ORDER BY version_no) AS valid_to FROM versions
"""
