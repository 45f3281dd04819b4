"""Keyset pagination over changes. Cursors include the id as a tiebreaker, so timestamp ties are never skipped."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestloom.functions.timestamps import timestamp_literal
from nestloom.operators.ordering import top_n_rows, add_row_numbers, page_number

PAGE_SIZE = 100


def get_page_after_cursor(
    changes: DataFrame,
    last_modified: datetime,
    last_id: str,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the oldest changes after the cursor ``(last_modified, last_id)``, with their ``row_no``."""
    modified = F.col("modified")
    cursor_ts = timestamp_literal(last_modified)
    after_cursor = changes.filter(
        (modified >= cursor_ts) & ((modified > cursor_ts) | (F.col("id") > last_id))
    )
    return top_n_rows(after_cursor, ["modified", "id"], page_size)


def get_page_after_id(
    rows: DataFrame, last_id: str | None, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the page after ``last_id`` in id order, with ``row_no``. Pass ``None`` for the first page."""
    return top_n_rows(
        rows if last_id is None else rows.filter(F.col("id") > last_id),
        ["id"],
        page_size,
    )


def plan_pages(changes: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Compute the first and last ``(modified, id)`` of every page in a backfill.

    ``splits_tie`` flags the pages after which a cursor on ``modified`` alone would skip rows.
    """
    row_no = F.col("row_no")
    numbered = add_row_numbers(changes, ["modified", "id"]).withColumn(
        "page_no", page_number(row_no, page_size)
    )
    cursor = F.struct("modified", "id")
    pages = numbered.groupBy("page_no").agg(
        F.count("*").cast("int").alias("page_rows"),
        F.min(cursor).alias("first"),
        F.max(cursor).alias("last"),
    )
    next_page_starts = numbered.filter((row_no - 1) % page_size == 0).select(
        F.col("page_no") - 1, "modified"
    )
    return pages.join(
        next_page_starts.toDF("page_no", "next_modified"), "page_no", "left"
    ).select(
        "page_no",
        "page_rows",
        *(
            F.col(f"{bound}.{key}").alias(f"{bound}_{key}")
            for bound in ("first", "last")
            for key in ("modified", "id")
        ),
        F.col("last.modified").eqNullSafe(F.col("next_modified")).alias("splits_tie"),
    )
