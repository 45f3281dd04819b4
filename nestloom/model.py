"""Data model for document collections and their dependencies on source tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from nestloom.frames import make_unique_name
from nestloom.functions.timestamps import utc
from nestloom.schema import STRING, build_schema

INITIAL_WATERMARK = utc(1900, 1, 1)
"""Watermark for a table that has never been read."""


class Source(Protocol):
    """Provides source tables by name. A plain dict of DataFrames satisfies this protocol."""

    def __getitem__(self, table: str) -> DataFrame: ...


@runtime_checkable
class IndexedSource(Source, Protocol):
    """A source that supports key lookups without a full table scan."""

    def look_up(self, table: str, key: str, ids: DataFrame) -> DataFrame:
        """Return the rows whose ``key`` is in the ``id`` column of ``ids``. The result may include extra rows."""


Builder = Callable[[Source, DataFrame | None], DataFrame]
"""Builds the documents whose ids are in the ``id`` column of a DataFrame, or all documents if given ``None``."""


@dataclass(frozen=True)
class Table:
    """An output table. New rows replace all existing rows with the same ``key`` (upsert), or are appended if it is empty.

    ``by_day`` names a timestamp column used to partition files by UTC date. Its value must be determined by the key.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    by_day: str | None = None


@dataclass(frozen=True)
class TrackedTable:
    """A source table whose changes are detected through a timestamp column."""

    table: str
    key: str = "id"
    time: str = "modified"


@dataclass(frozen=True)
class LinkTable:
    """A join table that maps the rows of another table (``entity_key``) to documents (``document_key``)."""

    table: str
    document_key: str
    entity_key: str


@dataclass(frozen=True, eq=False)
class Collection:
    """Documents with a shared schema, keyed by ``id``, with one document per row of the ``root`` table.

    ``links`` maps each embedded table to the link table that propagates its changes to the documents.
    If ``used_through`` is set, only root rows referenced by that link table produce a document.
    """

    name: str
    schema: StructType
    build: Builder
    root: str
    root_key: str = "id"
    links: Mapping[str, LinkTable] = field(default_factory=dict)
    used_through: LinkTable | None = None

    @property
    def table(self) -> Table:
        return Table(self.name, self.schema, ("id",))

    @property
    def faults(self) -> str:
        """Name of the column listing a document's invalid fields: ``faults``, unless the schema already uses it."""
        return make_unique_name("faults", self.schema.names)

    @property
    def rejects(self) -> Table:
        """Reject table holding the latest invalid document for each id and the names of its invalid fields."""
        return Table(
            f"{self.name}_rejects",
            build_schema(*self.schema, **{self.faults: ArrayType(STRING)}),
            ("id",),
        )

    def root_ids(self, source: Source) -> DataFrame:
        return source[self.root].select(self.root_key).toDF("id")


@dataclass(frozen=True)
class SyncModel:
    """The collections maintained by a sync and the source tables it tracks for changes."""

    collections: tuple[Collection, ...]
    tracked: tuple[TrackedTable, ...]

    @property
    def tables(self) -> list[Table]:
        """The output and reject tables of all collections."""
        return [
            table
            for collection in self.collections
            for table in (collection.table, collection.rejects)
        ]

    def watching(self, *tables: str) -> SyncModel:
        """Return a model restricted to the given tracked tables and the collections that depend on them."""
        tracked_by_name = {tracked.table: tracked for tracked in self.tracked}
        dependents = (
            collection
            for collection in self.collections
            if {collection.root, *collection.links}.intersection(tables)
        )
        return SyncModel(
            tuple(dependents), tuple(tracked_by_name[table] for table in tables)
        )
