"""DuckDB SQL equivalents of the queries in :mod:`nestloom.queries.documents`.

Names ending in ``_SQL`` are complete statements. The others are fragments, mostly lists of common table expressions.
"""

MOVIE_COLUMNS = (
    "id, imdb_rating, length, genre, title, description, director, actors_names, writers_names, "
    "actors, writers, directors"
)


def documents_as_json(prefix: str) -> str:
    """Return SQL selecting ``(index_name, id, document)`` from the three collection tables named with ``prefix``."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS index_name, id, to_json(d)::VARCHAR AS document FROM {prefix}_{name} d"
        for name in ("movies", "genres", "persons")
    )


BUILT_DOCUMENTS = f"""
joined AS (
    SELECT f.*, c.role, {{'id': p.id, 'name': p.full_name}} AS who, {{'id': g.id, 'name': g.name}} AS kind
    FROM film_work f
    LEFT JOIN person_film_work c ON c.film_work_id = f.id LEFT JOIN person p ON p.id = c.person_id
    LEFT JOIN genre_film_work l ON l.film_work_id = f.id LEFT JOIN genre g ON g.id = l.genre_id
),
all_movies AS (
    SELECT id, coalesce(any_value(rating), 0) AS imdb_rating, coalesce(any_value(length), 0) AS length,
        any_value(title) AS title, any_value(description) AS description,
        list_sort(coalesce(list(DISTINCT kind) FILTER (kind.id IS NOT NULL), [])) AS genre,
        list_sort(coalesce(list(DISTINCT who) FILTER (role = 'actor'), [])) AS actors,
        list_sort(coalesce(list(DISTINCT who) FILTER (role = 'writer'), [])) AS writers,
        list_sort(coalesce(list(DISTINCT who) FILTER (role = 'director'), [])) AS directors,
        list_sort(coalesce(list(DISTINCT who.name) FILTER (role = 'actor'), [])) AS actors_names,
        list_sort(coalesce(list(DISTINCT who.name) FILTER (role = 'writer'), [])) AS writers_names,
        list_sort(coalesce(list(DISTINCT who.name) FILTER (role = 'director'), [])) AS director
    FROM joined GROUP BY id
),
all_genres AS (
    SELECT id, name, description, count(*)::INT AS films_count
    FROM genre JOIN genre_film_work ON genre_id = id GROUP BY ALL
),
all_persons AS (SELECT id, full_name AS name FROM person WHERE id IN (SELECT person_id FROM person_film_work)),
faults(index_name, id, field) AS (
    SELECT 'movies', id, 'title' FROM film_work WHERE title IS NULL
    UNION SELECT 'movies', id, 'description' FROM film_work WHERE description IS NULL
    UNION SELECT 'movies', id, 'genre' FROM joined WHERE kind.id IS NOT NULL AND kind.name IS NULL
    UNION SELECT 'movies', id, unnest([role || 's', if(role = 'director', role, role || 's_names')])
          FROM joined WHERE role IN ('actor', 'writer', 'director') AND who.name IS NULL
    UNION SELECT 'genres', id, 'name' FROM all_genres WHERE name IS NULL
    UNION SELECT 'genres', id, 'description' FROM all_genres WHERE description IS NULL
    UNION SELECT 'persons', id, 'name' FROM all_persons WHERE name IS NULL
),
valid_movies AS (SELECT {MOVIE_COLUMNS} FROM all_movies ANTI JOIN (FROM faults WHERE index_name = 'movies') USING (id)),
valid_genres AS (FROM all_genres ANTI JOIN (FROM faults WHERE index_name = 'genres') USING (id)),
valid_persons AS (FROM all_persons ANTI JOIN (FROM faults WHERE index_name = 'persons') USING (id)),
built AS ({documents_as_json("valid")})
"""

STORED_DOCUMENTS = f"stored AS ({documents_as_json('stored')})"

COLLECTION_NAMES = """
collections(source_table, index_name) AS (VALUES ('film_work', 'movies'), ('genre', 'genres'), ('person', 'persons'))
"""

SOURCE_ROWS = f"""
{COLLECTION_NAMES},
source_rows AS (
    SELECT 'film_work' AS source_table, id, modified FROM film_work
    UNION ALL SELECT 'person', id, modified FROM person
    UNION ALL SELECT 'genre', id, modified FROM genre
),
links AS (
    SELECT 'person' AS source_table, person_id AS id, film_work_id AS film_id FROM person_film_work
    UNION ALL SELECT 'genre', genre_id, film_work_id FROM genre_film_work
),
films_of AS (
    SELECT * FROM links WHERE film_id IN (SELECT id FROM film_work) UNION SELECT 'film_work', id, id FROM film_work
)
"""

INDEX_ACTION = """'{"index":{"_index":"' || index_name || '","_id":"' || id || '"}}'"""

MOVIE_DOCUMENTS_SQL = f"WITH {BUILT_DOCUMENTS} SELECT * FROM valid_movies"
GENRE_DOCUMENTS_SQL = f"WITH {BUILT_DOCUMENTS} SELECT * FROM valid_genres"
PERSON_DOCUMENTS_SQL = f"WITH {BUILT_DOCUMENTS} SELECT * FROM valid_persons"

PERSON_FILMOGRAPHIES_SQL = """
WITH films AS (
    SELECT p.id, p.full_name AS name, f.id AS film_id, coalesce(f.title, '') AS title,
           list_sort(list(DISTINCT role)) AS roles
    FROM person p JOIN person_film_work ON person_id = p.id JOIN film_work f ON f.id = film_work_id
    WHERE role IN ('actor', 'writer', 'director') AND p.full_name IS NOT NULL GROUP BY ALL
), paged AS (
    SELECT *, ((row_number() OVER (PARTITION BY id ORDER BY film_id) - 1) // 100 + 1)::INT AS page_no,
           count(*) OVER (PARTITION BY id) AS films_count
    FROM films
)
SELECT id, page_no, name, films_count, list({'id': film_id, 'title': title, 'roles': roles} ORDER BY film_id) AS films
FROM paged GROUP BY ALL
"""

UPSERT_DOCUMENTS_SQL = f"""
WITH {BUILT_DOCUMENTS}
SELECT *, if(id IN (SELECT id FROM stored_movies), 'replaced', 'inserted') AS outcome FROM valid_movies
UNION ALL SELECT *, 'kept' FROM stored_movies ANTI JOIN valid_movies USING (id)
"""

EXTRACT_BY_IDS_SQL = f"""
WITH {BUILT_DOCUMENTS}, {SOURCE_ROWS},
requests AS (SELECT DISTINCT source_table, index_name, id FROM change_feed JOIN collections USING (source_table))
SELECT index_name, id,
    CASE WHEN NOT EXISTS (FROM source_rows s WHERE s.source_table = r.source_table AND s.id = r.id) THEN 'missing'
         WHEN index_name <> 'movies' AND NOT EXISTS (FROM links l WHERE l.source_table = r.source_table AND l.id = r.id)
              THEN 'unlinked'
         WHEN document IS NULL THEN 'invalid' ELSE 'built' END AS status,
    document
FROM requests r LEFT JOIN built USING (index_name, id)
"""

FILM_CREDITS_SQL = """
SELECT f.id AS film_id, title, person_id, role, full_name AS name
FROM film_work f LEFT JOIN person_film_work ON film_work_id = f.id LEFT JOIN person p ON p.id = person_id
"""

BULK_EXPORT_SQL = f"""
WITH {BUILT_DOCUMENTS} SELECT index_name, id, {INDEX_ACTION} AS action_line, document AS source_line FROM built
"""

DOCUMENT_TO_JSON_SQL = documents_as_json("stored")

BULK_REQUEST_BATCHES_SQL = f"""
WITH {STORED_DOCUMENTS},
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY index_name ORDER BY id) - 1) // 100 + 1 AS request_no FROM stored
)
SELECT index_name, request_no, min(id) AS first_id, max(id) AS last_id, count(*)::INT AS documents,
       sum(strlen({INDEX_ACTION}) + strlen(document) + 2)::BIGINT AS payload_bytes
FROM numbered GROUP BY index_name, request_no
"""

SOURCE_SCAN_SQL = """
SELECT * FROM film_work
WHERE modified > TIMESTAMPTZ '1900-01-01 00:00:00+00' AND modified <= TIMESTAMPTZ '2024-06-26 00:00:00+00'
"""

SOURCE_FILES_LOAD_SQL = """
SELECT *,
    (SELECT count(*) FROM person_film_work JOIN person p ON p.id = person_id WHERE film_work_id = f.id) AS person_links,
    (SELECT count(*) FROM genre_film_work JOIN genre g ON g.id = genre_id WHERE film_work_id = f.id) AS genre_links
FROM film_work f
"""
