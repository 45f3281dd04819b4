"""Extract a subset of the source into a typed table, so that later jobs need not query the source again."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from nestloom.catalogue import CATALOGUE, MOVIES
from nestloom.model import Collection, SyncModel, TrackedTable
from nestloom.operators.changes import dirty_ids, filter_modified_between, scan_changes
from nestloom.operators.selection import (
    read_with_pushdown,
    filter_links_by_ids,
    read_by_ids,
    read_links,
)
from nestloom.operators.skew import salted_join
from nestloom.paths import Path
from nestloom.sources.tables import TypedSource
from nestloom.workspace import (
    materialize,
    map_concurrently,
    temporary_tables,
    write_table,
)


def land_table(
    source: TypedSource,
    tracked: TrackedTable,
    after: datetime,
    until: datetime | None,
    output_dir: str | Path,
) -> DataFrame:
    """Validate a table against its declared schema and write the rows modified in ``(after, until]``."""
    source.check(tracked.table)
    return write_table(
        filter_modified_between(source[tracked.table], tracked.time, after, until),
        Path(source.spark, output_dir),
    )


def land_cycle(
    source: TypedSource,
    watermarks: Mapping[str, datetime],
    output_dir: str | Path,
    model: SyncModel = CATALOGUE,
    collection: Collection = MOVIES,
) -> dict[str, DataFrame]:
    """Fetch by id the rows needed by a cycle starting at ``watermarks``, and write them to ``output_dir`` as its source.

    The extract contains the root rows of ``collection`` to rebuild, the links of those rows and of every changed row,
    and the entity rows that changed or that these links reference. Returns the written tables by name.
    """
    spark, landed = source.spark, {}

    def write_landing_table(table: str, df: DataFrame) -> DataFrame:
        source.check(table)
        landed[table] = write_table(
            df.select(*source.schemas[table].names),
            Path(spark, output_dir) / f"{table}.parquet",
        )
        return landed[table]

    def land_linked_table(table: str) -> None:
        link = collection.links[table]
        changed = changes[table]
        key = keys[table]
        changed_entity_links = filter_links_by_ids(
            read_with_pushdown(source, link.table, link.entity_key, changed),
            link.entity_key,
            changed,
        )
        unmatched_links = salted_join(
            changed_entity_links,
            root_ids.toDF(link.document_key),
            link.document_key,
            "left_anti",
        )
        links = write_landing_table(
            link.table, read_links(source, link, root_ids).unionByName(unmatched_links)
        )
        if table != link.table:
            entity_ids = (
                changed.select("id").union(links.select(link.entity_key)).distinct()
            )
            write_landing_table(
                table, read_by_ids(source, table, key, materialize(entity_ids))
            )

    with temporary_tables(spark):
        keys = {tracked.table: tracked.key for tracked in model.tracked}
        pending = scan_changes(source, model.tracked, watermarks)
        changes = map_concurrently(
            spark, lambda table: materialize(pending[table]), pending
        )
        affected_ids = materialize(dirty_ids(source, collection, changes))
        write_landing_table(
            collection.root,
            read_by_ids(source, collection.root, collection.root_key, affected_ids),
        )
        root_ids = collection.root_ids(landed)
        map_concurrently(spark, land_linked_table, collection.links)
    return landed
