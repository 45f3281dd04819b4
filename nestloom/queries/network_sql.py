"""DuckDB SQL equivalents of the queries in :mod:`nestloom.queries.network`."""

from nestloom.queries.changes_sql import CHANGED_ROWS

EDGES = """
credits AS (
    SELECT DISTINCT 'f' || film_work_id AS film, 'p' || person_id AS person FROM person_film_work
    WHERE film_work_id IN (SELECT id FROM film_work) AND person_id IN (SELECT id FROM person)
),
arcs(node, neighbour) AS (SELECT film, person FROM credits UNION ALL SELECT person, film FROM credits)
"""

REBUILD_COMPONENTS_SQL = f"""
WITH RECURSIVE {EDGES},
least_film(node, film_id) USING KEY (node) AS (
    SELECT 'f' || id, id FROM film_work
    UNION ALL
    SELECT neighbour, min(l.film_id)
    FROM least_film l JOIN arcs USING (node) LEFT JOIN recurring.least_film known ON known.node = neighbour
    WHERE known.film_id IS NULL OR l.film_id < known.film_id GROUP BY neighbour
)
SELECT node[2:] AS id, film_id AS component_id, count(*) OVER (PARTITION BY film_id) AS component_films
FROM least_film WHERE node[1] = 'f'
"""

TRANSITIVE_CHANGE_REACH_SQL = f"""
WITH RECURSIVE {EDGES}, {CHANGED_ROWS},
visits(node, steps, origin_id) USING KEY (node) AS (
    SELECT 'p' || id, 0, id FROM changed WHERE source_table = 'person'
    UNION ALL
    SELECT neighbour, min(steps) + 1, min(origin_id) FROM visits JOIN arcs USING (node)
    WHERE neighbour NOT IN (SELECT node FROM recurring.visits) GROUP BY neighbour
)
SELECT node[2:] AS id, (steps + 1) // 2 AS hops, origin_id FROM visits WHERE node[1] = 'f'
"""

PERSON_RANK_SQL = f"""
WITH RECURSIVE {EDGES},
degrees AS (SELECT node, count(*) AS degree FROM arcs GROUP BY node),
ranks(iteration, node, score) AS (
    SELECT 0, node, 1::DOUBLE FROM degrees
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15 + 0.85 * sum(score / degree)
    FROM ranks JOIN degrees USING (node) JOIN arcs USING (node) WHERE iteration < 20 GROUP BY iteration, neighbour
)
SELECT node[2:] AS id, degree AS films, score
FROM ranks JOIN degrees USING (node) WHERE iteration = 20 AND node[1] = 'p'
"""
