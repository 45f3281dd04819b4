"""Metrics and watermark reports for the next sync cycle."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestloom.catalogue import CATALOGUE, MOVIES
from nestloom.frames import create_literal_df
from nestloom.functions.timestamps import format_utc
from nestloom.model import SyncModel, Source, Table
from nestloom.operators.changes import (
    compute_cycle_counts,
    get_max_modified_times,
    scan_changes,
)
from nestloom.paths import Path
from nestloom.schema import LONG, STRING, TIMESTAMP, build_schema
from nestloom.sinks.marks import (
    WATERMARKS,
    STATE_KEY_SUFFIX,
    collect_watermarks,
    export_state,
    import_state,
)
from nestloom.sinks.store import TableStore

METRICS = Table(
    "metrics",
    build_schema(
        source_table=STRING,
        rows_scanned=LONG,
        films_reached=LONG,
        films_dropped=LONG,
        films_kept=LONG,
        recorded_at=TIMESTAMP,
    ),
)


def record_metrics(
    source: Source, watermarks: Mapping[str, datetime], target: TableStore
) -> DataFrame:
    """Append the next cycle's per-table counts to ``METRICS``. A film counts as kept for the first table that affects it."""
    counts = compute_cycle_counts(
        source, MOVIES, scan_changes(source, CATALOGUE.tracked, watermarks)
    )
    dropped_count = F.col("reached") - F.col("kept")
    metrics = counts.select(
        "source_table",
        "scanned",
        "reached",
        dropped_count,
        "kept",
        F.current_timestamp(),
    )
    return target.upsert(METRICS, metrics.toDF(*METRICS.schema.names))


def export_next_marks(
    source: Source,
    watermarks: Mapping[str, datetime],
    output_dir: str | Path,
    model: SyncModel = CATALOGUE,
) -> DataFrame:
    """Export the watermarks that the next cycle would save to a JSON state file, and verify that they round-trip exactly."""
    max_modified_df = get_max_modified_times(source, model.tracked)
    spark = max_modified_df.sparkSession
    max_modified = collect_watermarks(max_modified_df)
    next_watermarks = {
        t.table: max(
            watermarks[t.table], max_modified.get(t.table, watermarks[t.table])
        )
        for t in model.tracked
    }
    export_state(
        create_literal_df(spark, next_watermarks.items(), WATERMARKS.schema), output_dir
    )
    if collect_watermarks(import_state(spark, output_dir)) != next_watermarks:
        raise ValueError(f"the state in {output_dir} does not restore the marks")
    rows = [
        (table, table + STATE_KEY_SUFFIX, watermark, watermarks[table])
        for table, watermark in next_watermarks.items()
    ]
    report = create_literal_df(
        spark,
        rows,
        "source_table string, state_key string, new_mark timestamp, old timestamp",
    )
    return report.withColumns(
        {"old_text": format_utc("old"), "new_text": format_utc("new_mark")}
    ).drop("old")
