"""Publish document upserts and deletes to a search server, directly or as bulk files."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from nestloom.frames import union_tagged
from nestloom.model import Collection
from nestloom.sinks.bulk_files import (
    serialize_collections,
    delete_action,
    index_action,
    write_bulk_files,
)
from nestloom.sinks.search_server import SearchServer
from nestloom.sinks.store import TableStore, Transaction

DELETES_SUFFIX = "-deletes"


@dataclass(frozen=True)
class DocumentPublisher:
    """Publishes documents downstream of the target: to a ``server``, an ``outbox`` of bulk files, both or neither.

    Each delivery creates one timestamped folder in the outbox, so that deliveries can be replayed in order.
    Delivery is at-least-once: jobs publish before committing progress, so one that fails in between republishes on rerun.
    """

    server: SearchServer | None = None
    outbox: str | None = None

    def deliver(
        self,
        documents: Mapping[Collection, DataFrame],
        target: TableStore | Transaction,
    ) -> None:
        """Publish index actions for the documents. Server rejects are recorded in ``target``."""
        if self.outbox:
            write_bulk_files(
                serialize_collections(documents), index_action(), self._next_folder()
            )
        if self.server:
            self.server.create_indexes(documents)
            self.server.send(serialize_collections(documents), target)

    def withdraw(
        self, ids: Mapping[Collection, DataFrame], target: TableStore | Transaction
    ) -> None:
        """Publish delete actions for the given document ids."""
        if not (self.server or self.outbox):
            return
        deletes_df = union_tagged(
            "index_name",
            {collection.name: df.select("id") for collection, df in ids.items()},
        )
        if self.outbox:
            write_bulk_files(
                deletes_df, delete_action(), self._next_folder() + DELETES_SUFFIX
            )
        if self.server:
            self.server.send(deletes_df, target, delete_action())

    def _next_folder(self) -> str:
        return f"{self.outbox}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
