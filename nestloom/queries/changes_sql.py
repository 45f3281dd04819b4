"""DuckDB SQL equivalents of the queries in :mod:`nestloom.queries.changes`."""

from nestloom.queries.bulk_sql import ITEMS
from nestloom.queries.documents_sql import COLLECTION_NAMES, SOURCE_ROWS

CHANGED_ROWS = f"""
{SOURCE_ROWS},
marks AS (
    SELECT source_table, coalesce(last_modified, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
    FROM collections LEFT JOIN sync_marks USING (source_table)
),
changed AS (SELECT source_table, id, modified FROM source_rows JOIN marks USING (source_table) WHERE modified > mark),
reached AS (FROM changed JOIN films_of USING (source_table, id)),
scans AS (
    SELECT source_table, mark, count(id) AS rows_scanned, coalesce(max(modified), mark) AS new_mark
    FROM marks LEFT JOIN changed USING (source_table) GROUP BY source_table, mark
)
"""

WRITE_EVENTS = f"""
{ITEMS}, {COLLECTION_NAMES},
writes AS (SELECT source_table, raw_id AS id, sent_at FROM addressed JOIN collections USING (index_name))
"""

INCREMENTAL_SCAN_SQL = f"""
WITH {CHANGED_ROWS}
SELECT source_table, id, modified, modified > mark AS is_new
FROM source_rows JOIN marks USING (source_table) WHERE modified > mark - INTERVAL 24 HOUR
"""

PROPAGATE_CHANGES_SQL = f"""
WITH {CHANGED_ROWS}
SELECT source_table, film_id, f.modified AS film_modified, count(*) AS causes, max(r.modified) AS latest_cause
FROM reached r JOIN film_work f ON f.id = film_id WHERE source_table <> 'film_work' GROUP BY ALL
"""

DIRTY_FILMS_SQL = f"""
WITH {CHANGED_ROWS}
SELECT film_id AS id, bool_or(source_table = 'film_work') AS changed_itself,
       bool_or(source_table = 'genre') AS via_genre, bool_or(source_table = 'person') AS via_person
FROM reached GROUP BY film_id
"""

HIGH_WATER_MARKS_SQL = f"""
WITH {CHANGED_ROWS}
SELECT source_table, source_table || '_last_modified' AS state_key, new_mark,
       replace(strftime(mark AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') AS old_text,
       replace(strftime(new_mark AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') AS new_text
FROM scans
"""

SYNC_METRICS_SQL = f"""
WITH {CHANGED_ROWS},
turns AS (
    SELECT *, rank() OVER (PARTITION BY film_id ORDER BY list_position(['genre', 'person', 'film_work'], source_table))
        AS turn
    FROM (SELECT DISTINCT source_table, film_id FROM reached)
)
SELECT source_table, rows_scanned, count(film_id) AS films_reached, count(*) FILTER (turn > 1) AS films_dropped,
       count(*) FILTER (turn = 1) AS films_kept
FROM scans LEFT JOIN turns USING (source_table) GROUP BY ALL
"""

OLDEST_CHANGES_SQL = f"""
WITH {CHANGED_ROWS}
SELECT source_table, id, modified, (row_number() OVER (PARTITION BY source_table ORDER BY modified, id))::INT AS row_no
FROM source_rows JOIN marks USING (source_table)
WHERE modified > mark OR modified = mark AND id > '80000000-0000-0000-0000-000000000000'
QUALIFY row_no <= 100
"""

KEYSET_PAGE_SQL = f"""
WITH {CHANGED_ROWS}
SELECT source_table, id, modified, (row_number() OVER (PARTITION BY source_table ORDER BY id))::INT AS row_no
FROM (SELECT DISTINCT source_table, film_id AS id FROM reached) JOIN film_work USING (id)
WHERE source_table <> 'film_work' AND id > '80000000-0000-0000-0000-000000000000'
QUALIFY row_no <= 100
"""

CHANGE_PAGES_SQL = f"""
WITH {SOURCE_ROWS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_table ORDER BY modified, id) AS n
    FROM source_rows WHERE modified > TIMESTAMPTZ '1900-01-01 00:00:00+00'
),
cut AS (
    SELECT source_table, (n - 1) // 100 + 1 AS page_no, count(*)::INT AS page_rows, min(modified) AS first_modified,
           arg_min(id, n) AS first_id, max(modified) AS last_modified, arg_max(id, n) AS last_id
    FROM numbered GROUP BY ALL
)
SELECT *, coalesce(lead(first_modified) OVER (PARTITION BY source_table ORDER BY page_no) = last_modified, false)
    AS splits_tie
FROM cut
"""

CHANGE_FANOUT_SQL = f"""
WITH {SOURCE_ROWS}
SELECT source_table, id, count(film_id) AS films, coalesce(sum(weight), 0)::BIGINT AS link_rows
FROM source_rows LEFT JOIN films_of USING (source_table, id)
LEFT JOIN (SELECT film_id, count(*) AS weight FROM links GROUP BY film_id) USING (film_id)
WHERE source_table <> 'film_work' GROUP BY ALL
"""

EXCEPT_SEEN_SQL = """
SELECT source_table, id, modified FROM change_feed WHERE received_at >= TIMESTAMPTZ '2024-06-24 00:00:00+00'
EXCEPT SELECT source_table, id, modified FROM change_feed WHERE received_at < TIMESTAMPTZ '2024-06-24 00:00:00+00'
"""

LATE_CHANGES_SQL = """
WITH versions AS (
    SELECT source_table, id, modified, min(received_at) AS first_received
    FROM change_feed WHERE modified IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, max(modified) OVER (PARTITION BY source_table ORDER BY epoch_us(first_received) // 300000000
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM versions
)
SELECT *, epoch_us(mark) - epoch_us(modified) AS behind_micros FROM marked WHERE modified <= mark
"""

DELIVERY_LAG_SQL = f"""
WITH {WRITE_EVENTS},
versions AS (
    SELECT DISTINCT source_table, id, modified
    FROM change_feed JOIN collections USING (source_table) WHERE modified IS NOT NULL
)
SELECT v.*, sent_at, epoch_us(sent_at) - epoch_us(modified) AS lag_micros
FROM versions v ASOF LEFT JOIN writes w ON w.source_table = v.source_table AND w.id = v.id AND v.modified <= w.sent_at
"""
