"""DuckDB SQL equivalents of the queries in :mod:`nestloom.queries.sync`."""

from nestloom.queries.changes_sql import CHANGED_ROWS
from nestloom.queries.documents_sql import BUILT_DOCUMENTS, STORED_DOCUMENTS

CYCLE = f"""
{BUILT_DOCUMENTS}, {STORED_DOCUMENTS}, {CHANGED_ROWS},
rebuilds AS (
    SELECT source_table, id, index_name, id AS document_id FROM source_rows JOIN collections USING (source_table)
    UNION SELECT source_table, id, 'movies', film_id FROM films_of
)
"""


def written_documents_sql(changes_query: str) -> str:
    """Return SQL for the valid documents rebuilt for the given ``(source_table, id)`` rows, with their outcomes."""
    return f"""
    SELECT index_name, id, b.document, if(s.document IS NULL, 'inserted', 'replaced') AS outcome
    FROM built b LEFT JOIN stored s USING (index_name, id)
    SEMI JOIN (SELECT index_name, document_id AS id FROM ({changes_query}) JOIN rebuilds USING (source_table, id))
        USING (index_name, id)
    """


def synced_collections_sql(changes_query: str) -> str:
    """Return SQL for all documents after syncing the given ``(source_table, id)`` rows."""
    return f"""
    WITH {CYCLE}, written AS ({written_documents_sql(changes_query)})
    SELECT * FROM written UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN written USING (index_name, id)
    """


INCREMENTAL_SYNC_SQL = synced_collections_sql("FROM changed")

INITIAL_LOAD_SQL = f"""
WITH {CYCLE}
SELECT index_name, id, document
FROM ({written_documents_sql("FROM source_rows WHERE modified > TIMESTAMPTZ '1900-01-01 00:00:00+00'")})
"""

GENRE_CHANGE_SYNC_SQL = f"""WITH {CYCLE} {written_documents_sql("FROM changed WHERE source_table = 'genre'")}"""
PERSON_CHANGE_SYNC_SQL = f"""WITH {CYCLE} {written_documents_sql("FROM changed WHERE source_table = 'person'")}"""

FILM_CHANGE_SYNC_SQL = f"""
WITH {CYCLE}
SELECT *, if(id IN (SELECT id FROM stored_movies), 'replaced', 'inserted') AS outcome
FROM valid_movies WHERE id IN (SELECT id FROM changed WHERE source_table = 'film_work')
"""

POLLING_SYNC_SQL = f"""
WITH {CYCLE},
written AS (
    SELECT DISTINCT index_name, document_id AS id,
        CASE WHEN modified <= TIMESTAMPTZ '2024-06-26 00:00:00+00' THEN 1
             WHEN modified <= TIMESTAMPTZ '2024-06-28 00:00:00+00' THEN 2 ELSE 3 END AS cycle_no
    FROM changed JOIN rebuilds USING (source_table, id)
)
SELECT cycle_no, index_name, id,
    if(s.document IS NOT NULL OR cycle_no > min(cycle_no) OVER (PARTITION BY index_name, id), 'replaced', 'inserted')
        AS outcome
FROM written JOIN built USING (index_name, id) LEFT JOIN stored s USING (index_name, id)
"""

SYNC_RESTART_SQL = f"""
WITH {CYCLE},
sizes AS (
    SELECT index_name, count(*) AS documents
    FROM (SELECT index_name, id FROM stored UNION SELECT index_name, id FROM ({written_documents_sql("FROM changed")}))
    GROUP BY index_name
)
SELECT unnest([2, 3]) AS run_no, source_table, unnest([mark, new_mark]) AS mark_before,
       unnest([rows_scanned, 0]) AS rows_scanned, new_mark AS mark_after, coalesce(documents, 0) AS documents
FROM scans JOIN collections USING (source_table) LEFT JOIN sizes USING (index_name)
"""

SYNC_FAIL_FAST_SQL = f"""
WITH {CYCLE},
blocked AS (FROM rebuilds r SEMI JOIN faults f ON f.index_name = r.index_name AND f.id = r.document_id),
blockers AS (
    SELECT source_table, count(*) AS blocking, first(id ORDER BY modified, id) AS first_blocker_id,
           min(modified) AS halt
    FROM changed SEMI JOIN blocked USING (source_table, id) GROUP BY source_table
)
SELECT m.source_table, coalesce(blocking, 0) AS blocking_rows, first_blocker_id, count(c.id) AS rows_done,
       coalesce(max(c.modified), mark) AS safe_mark
FROM marks m LEFT JOIN blockers b ON b.source_table = m.source_table
LEFT JOIN changed c ON c.source_table = m.source_table AND (halt IS NULL OR c.modified < halt)
GROUP BY m.source_table, blocking, first_blocker_id, mark
"""

FULL_REBUILD_SQL = f"""
WITH {BUILT_DOCUMENTS}, {STORED_DOCUMENTS}
SELECT index_name, id,
       CASE WHEN s.document IS NULL THEN 'added' WHEN b.document IS NULL THEN 'removed' ELSE 'rebuilt' END AS outcome,
       b.document
FROM built b FULL JOIN stored s USING (index_name, id)
"""
