"""DuckDB SQL equivalents of the queries in :mod:`nestloom.queries.search`.

Search queries are analysed like document text, under the field name 'search'.
"""

from nestloom.queries.text_sql import NESTED_DOCUMENTS_SQL, TERMS

MOVIE_TEXTS = """
SELECT id, unnest(['title', 'description']) AS field, unnest([title, description]) AS text FROM stored_movies
"""

RANKED_SEARCH_SQL = f"""
WITH texts AS (
    {MOVIE_TEXTS} UNION ALL SELECT s, 'search', s
    FROM unnest(['running dogs', 'the dark river', 'captain''s lost letters', 'тайны старого города', 'Zzyq']) t(s)
),
{TERMS},
searches AS (SELECT DISTINCT id AS search_text, term FROM terms WHERE field = 'search'),
frequencies AS (SELECT id, field, term, count(*) AS tf FROM terms WHERE field <> 'search' GROUP BY ALL),
lengths AS (SELECT id, field, sum(tf) AS len FROM frequencies GROUP BY ALL),
fields AS (SELECT field, count(*) AS n, avg(len) AS avglen FROM lengths GROUP BY field),
spread AS (SELECT field, term, count(*) AS df FROM frequencies GROUP BY ALL),
scores AS (
    SELECT search_text, id,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / avglen))) AS score
    FROM searches JOIN frequencies USING (term) JOIN lengths USING (id, field)
    JOIN fields USING (field) JOIN spread USING (field, term)
    GROUP BY ALL
)
SELECT search_text, id,
       (row_number() OVER (PARTITION BY search_text ORDER BY round(score, 9) DESC, id))::INT AS hit_no, score
FROM scores QUALIFY hit_no <= 10
"""

PHRASE_SEARCH_SQL = f"""
WITH texts AS (
    {MOVIE_TEXTS} UNION ALL SELECT s, 'search', s
    FROM unnest(['dark river', 'running dogs', 'secret of the island', 'тайна старого города']) t(s)
),
{TERMS},
phrases AS (SELECT id AS phrase, term, pos - min(pos) OVER (PARTITION BY id) AS gap FROM terms WHERE field = 'search'),
starts AS (
    SELECT opening.phrase, t.id, t.field, t.pos
    FROM phrases opening JOIN terms t ON t.term = opening.term AND opening.gap = 0 AND t.field <> 'search'
    JOIN phrases wanted ON wanted.phrase = opening.phrase
    LEFT JOIN terms u ON u.id = t.id AND u.field = t.field AND u.pos = t.pos + wanted.gap AND u.term = wanted.term
    GROUP BY ALL HAVING count(u.pos) = count(*)
)
SELECT phrase, id, field, count(*)::INT AS matches, min(pos) AS first_pos FROM starts GROUP BY ALL
"""

NESTED_SEARCH_SQL = f"""
WITH credits AS (FROM ({NESTED_DOCUMENTS_SQL}) WHERE list_name <> 'genre'),
texts AS (
    SELECT DISTINCT child_name AS original, 'name' AS field, child_name AS text FROM credits
    UNION ALL SELECT s, 'search', s
    FROM unnest(['Marvek Dorlund', 'tolina', 'Вельмар Дражмолов', 'unknown persons']) t(s)
),
{TERMS},
analysed AS (SELECT original, field, list(term) AS words FROM terms GROUP BY ALL)
SELECT s.original AS search_text, id, list_name, child_id AS person_id, child_name AS person_name
FROM credits JOIN analysed n ON n.original = child_name AND n.field = 'name'
JOIN analysed s ON s.field = 'search' AND list_has_all(n.words, s.words)
"""

GENRE_FACETS_SQL = """
SELECT genre_id, floor(imdb_rating)::INT AS rating_band, count(*) AS movies,
       avg(length) FILTER (length > 0) AS mean_length
FROM (SELECT *, unnest(if(len(genre) = 0, [''], [e.id FOR e IN genre])) AS genre_id FROM stored_movies)
GROUP BY ALL
"""

TITLE_LISTING_SQL = """
SELECT id, title, row_number() OVER (ORDER BY title, id) AS list_no, (list_no - 1) // 100 + 1 AS page_no,
       count(*) OVER (PARTITION BY title) AS same_title
FROM stored_movies
"""
