"""DuckDB SQL that computes the final results of the queries in :mod:`nestloom.queries.streams`."""

from nestloom.queries.bulk_sql import CLASSIFIED_ITEMS
from nestloom.queries.changes_sql import WRITE_EVENTS
from nestloom.queries.documents_sql import SOURCE_ROWS
from nestloom.queries.sync_sql import synced_collections_sql

STREAMING_SYNC_SQL = synced_collections_sql(
    "FROM source_rows SEMI JOIN change_feed USING (source_table, id)"
)

STREAMING_BULK_INGEST_SQL = f"WITH {CLASSIFIED_ITEMS} SELECT * FROM winners"

STREAMING_DEDUP_SQL = "SELECT DISTINCT source_table, id, modified FROM change_feed"

STREAMING_LATEST_VERSIONS_SQL = """
SELECT DISTINCT ON (source_table, id) source_table, id, modified, change_id, received_at
FROM change_feed ORDER BY modified DESC NULLS LAST, received_at, change_id
"""

STREAMING_CHANGE_RATES_SQL = """
SELECT source_table, time_bucket(INTERVAL 5 MINUTE, modified, 'UTC') AS window_start, count(*) AS deliveries,
       count(DISTINCT (id, modified)) AS versions, count(DISTINCT id) AS ids
FROM change_feed WHERE modified IS NOT NULL GROUP BY ALL
"""

STREAMING_DIRTY_FILMS_SQL = f"""
WITH {SOURCE_ROWS}
SELECT film_id AS id, count(DISTINCT (source_table, n.id)) AS causes, min(received_at) AS dirty_since,
       max(modified) AS latest_change
FROM change_feed n JOIN films_of USING (source_table, id) GROUP BY film_id
"""

STREAMING_EDIT_BURSTS_SQL = """
WITH edits AS (SELECT DISTINCT source_table, id, modified FROM change_feed WHERE modified IS NOT NULL),
gaps AS (
    SELECT *, epoch_us(modified) - lag(epoch_us(modified)) OVER (PARTITION BY source_table, id ORDER BY modified) AS gap
    FROM edits
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 300000000) OVER (PARTITION BY source_table, id ORDER BY modified) AS burst
    FROM gaps
)
SELECT source_table, id, min(modified) AS burst_start, max(modified) AS burst_end, count(*) AS versions
FROM numbered GROUP BY source_table, id, burst
"""

STREAMING_UNSERVED_CHANGES_SQL = f"""
WITH {WRITE_EVENTS}
SELECT DISTINCT change_id, source_table, id, received_at FROM change_feed n JOIN collections USING (source_table)
WHERE NOT EXISTS (
    FROM writes w WHERE w.source_table = n.source_table AND w.id = n.id
        AND epoch_us(w.sent_at) - epoch_us(n.received_at) BETWEEN 0 AND 300000000
)
"""
