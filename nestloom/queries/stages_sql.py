"""DuckDB SQL equivalents of the queries in :mod:`nestloom.queries.stages`."""

from nestloom.queries.documents_sql import INDEX_ACTION
from nestloom.queries.sync_sql import CYCLE, written_documents_sql

JOIN_FILM_GENRES_SQL = """
SELECT f.id AS film_id, title, genre_id, name
FROM film_work f LEFT JOIN genre_film_work ON film_work_id = f.id LEFT JOIN genre g ON g.id = genre_id
"""

COLLECT_GENRES_SQL = """
SELECT f.id, list_sort(coalesce(list(DISTINCT {'id': g.id, 'name': name}) FILTER (g.id IS NOT NULL), [])) AS genre
FROM film_work f LEFT JOIN genre_film_work ON film_work_id = f.id LEFT JOIN genre g ON g.id = genre_id
GROUP BY f.id
"""


def _collect_by_role(value_expr: str, role: str) -> str:
    return f"list_sort(coalesce(list(DISTINCT {value_expr}) FILTER (role = '{role}'), []), 'ASC', 'NULLS FIRST')"


def _collect_persons(role: str) -> str:
    persons_expr = _collect_by_role(
        "{'id': coalesce(person_id, ''), 'name': full_name}", role
    )
    return f"[{{'id': nullif(e.id, ''), 'name': e.name}} FOR e IN {persons_expr}]"


COLLECT_PERSONS_BY_ROLE_SQL = f"""
SELECT f.id, {_collect_persons("actor")} AS actors, {_collect_persons("writer")} AS writers, {_collect_persons("director")} AS directors,
       {_collect_by_role("full_name", "actor")} AS actors_names, {_collect_by_role("full_name", "writer")} AS writers_names,
       {_collect_by_role("full_name", "director")} AS director
FROM film_work f LEFT JOIN person_film_work ON film_work_id = f.id LEFT JOIN person p ON p.id = person_id
GROUP BY f.id
"""

NUMERIC_DEFAULTS_SQL = """
SELECT id, coalesce(rating, 0) AS imdb_rating, coalesce(length, 0) AS length, title, description FROM film_work
"""

FAN_OUT_CHANGES_SQL = f"""
WITH {CYCLE} SELECT DISTINCT index_name, document_id AS id FROM changed JOIN rebuilds USING (source_table, id)
"""

BULK_ACTIONS_SQL = f"""
WITH {CYCLE}
SELECT index_name, id, {INDEX_ACTION} AS action_line, document AS source_line FROM ({written_documents_sql("FROM changed")})
"""
