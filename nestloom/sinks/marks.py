"""Sync watermarks that track how far each source table has been read."""

from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestloom.frames import create_literal_df
from nestloom.functions.timestamps import from_micros, format_utc
from nestloom.model import INITIAL_WATERMARK, Table
from nestloom.paths import Path
from nestloom.schema import STRING, TIMESTAMP, build_schema
from nestloom.sinks.store import TableStore

STATE_KEY_SUFFIX = "_last_modified"

WATERMARKS = Table("marks", build_schema(source_table=STRING, last_modified=TIMESTAMP))


def collect_watermarks(watermarks_df: DataFrame) -> dict[str, datetime]:
    """Collect watermarks (one row per source table) into a dict that defaults to ``INITIAL_WATERMARK``."""
    rows = (
        watermarks_df.dropna()
        .select("source_table", F.unix_micros("last_modified"))
        .collect()
    )
    return defaultdict(
        lambda: INITIAL_WATERMARK,
        {table: from_micros(micros) for table, micros in rows},
    )


class WatermarkStore:
    """Persists watermarks in a state folder."""

    def __init__(self, spark: SparkSession, folder: str | Path):
        self.spark = spark
        self.folder = Path(spark, folder)
        self.store = TableStore(spark, folder)

    def load(self) -> dict[str, datetime]:
        return collect_watermarks(self.store.read(WATERMARKS))

    def save(self, watermarks: Mapping[str, datetime]) -> None:
        """Atomically update the watermarks of the given tables, leaving the others unchanged."""
        stored_watermarks = self.load()
        if any(
            stored_watermarks.get(table) != watermark
            for table, watermark in watermarks.items()
        ):
            self.store.replace(
                WATERMARKS,
                create_literal_df(
                    self.spark,
                    {**stored_watermarks, **watermarks}.items(),
                    WATERMARKS.schema,
                ),
            )


def export_state(watermarks_df: DataFrame, folder: str | Path) -> None:
    """Write watermarks as one JSON object, e.g. ``{"genre_last_modified": "2024-06-22 15:20:00+00:00"}``."""
    entry = F.struct(
        F.concat("source_table", F.lit(STATE_KEY_SUFFIX)), format_utc("last_modified")
    )
    watermarks_df.agg(
        F.to_json(F.map_from_entries(F.sort_array(F.collect_list(entry))))
    ).write.text(str(folder))


def import_state(spark: SparkSession, path: str | Path) -> DataFrame:
    """Read watermarks from a JSON state file in the format written by :func:`export_state`."""
    state_df = spark.read.text(str(path), wholetext=True)
    entries_df = state_df.select(
        F.explode(F.from_json("value", "map<string,string>", {"mode": "FAILFAST"}))
    )
    return entries_df.filter(F.col("key").endswith(STATE_KEY_SUFFIX)).select(
        F.left("key", F.length("key") - len(STATE_KEY_SUFFIX)).alias("source_table"),
        F.col("value").cast("timestamp").alias("last_modified"),
    )
