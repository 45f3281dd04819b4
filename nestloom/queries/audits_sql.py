"""DuckDB SQL equivalents of the queries in :mod:`nestloom.queries.audits`."""

from nestloom.queries.documents_sql import (
    BUILT_DOCUMENTS,
    SOURCE_ROWS,
    STORED_DOCUMENTS,
)
from nestloom.queries.text_sql import NESTED_DOCUMENTS_SQL

DOCUMENT_REJECTS_SQL = f"WITH {BUILT_DOCUMENTS} SELECT * FROM faults"

REJECT_ROOT_CAUSES_SQL = """
WITH causes(film_id, source_table, source_id, problem) AS (
    SELECT id, 'film_work', id, 'null_title' FROM film_work WHERE title IS NULL
    UNION SELECT id, 'film_work', id, 'null_description' FROM film_work WHERE description IS NULL
    UNION SELECT film_work_id, 'genre', id, 'null_name'
          FROM genre_film_work JOIN genre ON id = genre_id WHERE name IS NULL
    UNION SELECT film_work_id, 'person', coalesce(person_id, ''), if(id IS NULL, 'missing', 'null_name')
          FROM person_film_work LEFT JOIN person ON id = person_id
          WHERE role IN ('actor', 'writer', 'director') AND full_name IS NULL
)
SELECT source_table, source_id, problem, count(*) AS films_blocked, count(*) FILTER (per_film = 1) AS films_freed
FROM (SELECT *, count(*) OVER (PARTITION BY film_id) AS per_film FROM causes)
WHERE film_id IN (SELECT id FROM film_work) GROUP BY ALL
"""

LINK_INTEGRITY_SQL = """
WITH links AS (
    SELECT 'person_film_work' AS link_table, film_work_id, person_id AS target, role,
           person_id IN (SELECT id FROM person) AS known
    FROM person_film_work
    UNION ALL SELECT 'genre_film_work', film_work_id, genre_id, 'actor', genre_id IN (SELECT id FROM genre)
    FROM genre_film_work
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY link_table, film_work_id, target, role) AS copy_no FROM links
), problems AS (
    SELECT link_table, film_work_id, unnest([
        if(film_work_id IS NULL, 'null_film', if(film_work_id IN (SELECT id FROM film_work), NULL, 'unknown_film')),
        if(target IS NULL, 'null_target', if(known, NULL, 'unknown_target')),
        if(role IN ('actor', 'writer', 'director'), NULL, 'other_role'),
        if(copy_no > 1, 'repeated', NULL)]) AS problem
    FROM numbered
)
SELECT link_table, problem, count(*) AS link_rows, count(DISTINCT film_work_id) AS films
FROM problems WHERE problem IS NOT NULL GROUP BY ALL
"""

UNSYNCED_ROWS_SQL = f"""
WITH {SOURCE_ROWS},
scannable AS (FROM source_rows WHERE modified > TIMESTAMPTZ '1900-01-01 00:00:00+00')
SELECT source_table, id,
    if(source_table = 'film_work' AND id IN (SELECT film_id FROM scannable JOIN films_of USING (source_table, id)),
       'only_through_links', 'never_scanned') AS problem
FROM source_rows ANTI JOIN scannable USING (source_table, id)
UNION ALL SELECT source_table, id, 'not_announced'
FROM source_rows ANTI JOIN change_feed USING (source_table, id, modified)
WHERE modified >= TIMESTAMPTZ '2024-06-17 00:00:00+00'
"""


def _drift_sql(index_name: str, scalar_fields: str, list_fields: str = "") -> str:
    diff_predicates = {
        field: f"e.{field} <> s.{field}" for field in scalar_fields.split()
    }
    diff_predicates |= {
        f: f"NOT (list_has_all(e.{f}, s.{f}) AND list_has_all(s.{f}, e.{f}))"
        for f in list_fields.split()
    }
    changed_fields_sql = ", ".join(
        f"if({predicate}, '{field}', NULL)"
        for field, predicate in diff_predicates.items()
    )
    return f"""
    SELECT '{index_name}' AS index_name, coalesce(e.id, s.id) AS id,
           CASE WHEN s.id IS NULL THEN 'missing' WHEN e.id IS NULL THEN 'extra' ELSE 'stale' END AS status,
           list_sort(list_distinct([{changed_fields_sql}])) AS changed_fields
    FROM valid_{index_name} e FULL JOIN stored_{index_name} s ON e.id = s.id WHERE status <> 'stale' OR len(changed_fields) > 0
    """


COLLECTION_DRIFT_SQL = f"""
WITH {BUILT_DOCUMENTS}
{_drift_sql("movies", "imdb_rating length title description",
        "genre director actors_names writers_names actors writers directors")}
UNION ALL {_drift_sql("genres", "name description films_count")}
UNION ALL {_drift_sql("persons", "name")}
"""

LINK_CHANGES_SQL = f"""
WITH held AS (SELECT id AS film_id, list_name, child_id FROM ({NESTED_DOCUMENTS_SQL})),
linked(film_id, list_name, child_id) AS (
    SELECT film_work_id, 'genre', genre_id FROM genre_film_work WHERE genre_id IN (SELECT id FROM genre)
    UNION SELECT film_work_id, role || 's', person_id FROM person_film_work
    WHERE role IN ('actor', 'writer', 'director') AND person_id IS NOT NULL
)
SELECT * FROM (
    SELECT *, 'added' AS change_kind FROM (FROM linked EXCEPT FROM held)
    UNION ALL SELECT *, 'removed' FROM (FROM held EXCEPT FROM linked)
) WHERE film_id IN (SELECT id FROM film_work INTERSECT SELECT id FROM stored_movies)
"""

LINK_CHANGE_SYNC_SQL = f"""
WITH {BUILT_DOCUMENTS} SELECT * FROM valid_movies WHERE id IN (SELECT film_id FROM ({LINK_CHANGES_SQL}))
"""

CROSS_COLLECTION_CHECK_SQL = f"""
WITH embedded AS (SELECT if(list_name = 'genre', 'genres', 'persons') AS index_name, * FROM ({NESTED_DOCUMENTS_SQL})),
own(index_name, child_id, name) AS (
    SELECT 'genres', id, name FROM stored_genres UNION ALL SELECT 'persons', id, name FROM stored_persons
)
SELECT index_name, child_id AS id, any_value(if(name IS NULL, 'missing', 'name_differs')) AS problem,
       count(DISTINCT e.id) AS movies, min(e.id) AS first_movie_id
FROM embedded e LEFT JOIN own USING (index_name, child_id) WHERE name IS DISTINCT FROM child_name
GROUP BY index_name, child_id
"""

PURGE_DELETED_SQL = f"""
WITH {SOURCE_ROWS}, {STORED_DOCUMENTS},
held AS (SELECT source_table, index_name, id FROM stored JOIN collections USING (index_name)),
gone AS (
    SELECT index_name, id, 'deleted' AS reason FROM held ANTI JOIN source_rows USING (source_table, id)
    UNION ALL SELECT index_name, id, 'unlinked'
    FROM held SEMI JOIN source_rows USING (source_table, id) ANTI JOIN links USING (source_table, id)
    WHERE index_name <> 'movies'
)
SELECT *, '{{"delete":{{"_index":"' || index_name || '","_id":"' || id || '"}}}}' AS action_line FROM gone
"""

EMBEDDED_NAME_PATCH_SQL = f"""
WITH patched AS (
    SELECT e.id, list_name, child_name, {{'id': child_id, 'name': coalesce(g.name, p.full_name, child_name)}} AS child
    FROM ({NESTED_DOCUMENTS_SQL}) e
    LEFT JOIN genre g ON g.id = if(list_name = 'genre', child_id, NULL)
    LEFT JOIN person p ON p.id = if(list_name = 'genre', NULL, child_id)
)
SELECT id, list_sort(coalesce(list(child) FILTER (list_name = 'genre'), [])) AS genre,
    list_sort(coalesce(list(DISTINCT child.name) FILTER (list_name = 'directors'), [])) AS director,
    list_sort(coalesce(list(DISTINCT child.name) FILTER (list_name = 'actors'), [])) AS actors_names,
    list_sort(coalesce(list(DISTINCT child.name) FILTER (list_name = 'writers'), [])) AS writers_names,
    list_sort(coalesce(list(child) FILTER (list_name = 'actors'), [])) AS actors,
    list_sort(coalesce(list(child) FILTER (list_name = 'writers'), [])) AS writers,
    list_sort(coalesce(list(child) FILTER (list_name = 'directors'), [])) AS directors
FROM patched GROUP BY id HAVING bool_or(child.name <> child_name)
"""

GENRE_COUNT_REFRESH_SQL = """
SELECT s.id, s.films_count AS stored_count, count(genre_id)::INT AS films_count, count(DISTINCT f.id) AS distinct_films
FROM stored_genres s LEFT JOIN genre_film_work ON genre_id = s.id LEFT JOIN film_work f ON f.id = film_work_id
GROUP BY s.id, s.films_count
"""
