"""An isolated target for running a job against a read-only directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nestloom.catalogue import COLLECTIONS, open_catalogue
from nestloom.model import Collection, Source
from nestloom.plans.rebuild import import_collections
from nestloom.sinks.marks import WATERMARKS, WatermarkStore, collect_watermarks
from nestloom.sinks.store import TableStore
from nestloom.workspace import new_shared_path, run_concurrently


class Sandbox:
    """Exposes the tables in ``data_dir`` as ``source``, with a fresh ``target`` and watermark store (``marks``).

    The target is seeded with copies of the stored collections in ``seed_collections``. If ``copy_marks``
    is set, the watermarks are initialised from the ``sync_marks`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *seed_collections: Collection,
        copy_marks: bool = False,
    ):
        self.source = open_catalogue(spark, data_dir)
        self.folder = new_shared_path(spark, "run")
        self.target = TableStore(spark, self.folder / "target")
        self.marks = WatermarkStore(spark, self.folder / "state")
        jobs = []
        if seed_collections:
            jobs.append(
                lambda: import_collections(
                    self.target, read_stored_collections(self.source, *seed_collections)
                )
            )
        if copy_marks:
            jobs.append(
                lambda: self.marks.store.replace(WATERMARKS, self.source["sync_marks"])
            )
        run_concurrently(spark, *jobs)

    def collections(self) -> dict[Collection, DataFrame]:
        """Read each collection's current documents from the target."""
        return {
            collection: self.target.read(collection.table) for collection in COLLECTIONS
        }


def read_stored_collections(
    source: Source, *collections: Collection
) -> dict[Collection, DataFrame]:
    """Read the documents that previous runs stored in the given collections (all three by default)."""
    return {
        collection: source[f"stored_{collection.name}"]
        for collection in collections or COLLECTIONS
    }


def read_stored_watermarks(source: Source) -> dict[str, datetime]:
    return collect_watermarks(source["sync_marks"])
