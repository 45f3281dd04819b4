"""DuckDB SQL equivalents of the queries in :mod:`nestloom.queries.upkeep`."""

from nestloom.queries.bulk_sql import REJECT_REPLAY_SQL
from nestloom.queries.changes_sql import CHANGED_ROWS
from nestloom.queries.sync_sql import FULL_REBUILD_SQL, INCREMENTAL_SYNC_SQL

OUTBOX_REPLAY_SQL = f"""
SELECT index_name, id, list(run_no ORDER BY run_no) AS runs,
       last(if(document IS NULL, 'delete', 'index') ORDER BY run_no) AS last_action,
       last(document ORDER BY run_no) AS document
FROM (
    SELECT 1 AS run_no, index_name, id, document FROM ({INCREMENTAL_SYNC_SQL}) WHERE outcome <> 'kept'
    UNION ALL SELECT 2, index_name, id, document FROM ({REJECT_REPLAY_SQL}) WHERE repaired
    UNION ALL SELECT 3, index_name, id, document FROM ({FULL_REBUILD_SQL})
) GROUP BY index_name, id
"""

SCHEMA_MIGRATION_SQL = """
WITH produced AS (
    SELECT film_work_id AS id, list_sort(list(DISTINCT {'id': id, 'name': full_name})) AS found
    FROM person_film_work JOIN person ON id = person_id
    WHERE role = 'producer' AND full_name IS NOT NULL GROUP BY film_work_id
)
SELECT m.* RENAME (director AS directors_names), coalesce(found, []) AS producers
FROM stored_movies m LEFT JOIN produced USING (id)
"""

SOURCE_LOOKUP_SQL = f"""
WITH {CHANGED_ROWS},
needed_links AS (
    FROM (
        SELECT 'person' AS entity, person_id AS id, film_work_id, role FROM person_film_work
        UNION ALL SELECT 'genre', genre_id, film_work_id, NULL FROM genre_film_work
    ) l
    WHERE film_work_id IN (SELECT film_id FROM reached)
       OR EXISTS (FROM changed c WHERE c.source_table = l.entity AND c.id = l.id)
),
needed_rows(source_table, id) AS (
    SELECT 'film_work', film_id FROM reached UNION SELECT source_table, id FROM changed
    UNION SELECT entity, id FROM needed_links
)
SELECT source_table, id, name, NULL::VARCHAR AS film_work_id, NULL::VARCHAR AS role, modified
FROM (
    SELECT 'film_work' AS source_table, id, title AS name, modified FROM film_work
    UNION ALL SELECT 'person', id, full_name, modified FROM person
    UNION ALL SELECT 'genre', id, name, modified FROM genre
) SEMI JOIN needed_rows USING (source_table, id)
UNION ALL SELECT entity || '_film_work', id, NULL, film_work_id, role, NULL FROM needed_links
"""

SOURCE_RESTORE_SQL = """
WITH embedded AS (
    SELECT 'person' AS entity, id AS film_work_id, 'actor' AS role, unnest(actors) AS child FROM stored_movies
    UNION ALL SELECT 'person', id, 'writer', unnest(writers) FROM stored_movies
    UNION ALL SELECT 'person', id, 'director', unnest(directors) FROM stored_movies
    UNION ALL SELECT 'genre', id, NULL, unnest(genre) FROM stored_movies
), spellings AS (
    SELECT 'genre' AS entity, id, name, description, 0 AS precedence FROM stored_genres
    UNION ALL SELECT 'person', id, name, NULL, 0 FROM stored_persons
    UNION ALL SELECT entity, child.id, child.name, NULL, 1 FROM embedded
)
SELECT 'film_work' AS source_table, id, title AS name, description, imdb_rating AS rating, length,
       NULL::VARCHAR AS film_work_id, NULL::VARCHAR AS role
FROM stored_movies
UNION ALL SELECT entity || '_film_work', child.id, NULL, NULL, NULL, NULL, film_work_id, role FROM embedded
UNION ALL SELECT entity, id, name, description, NULL, NULL, NULL, NULL FROM spellings
          QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY precedence, name) = 1
"""
