"""Write built documents: the valid ones to their collection and the others to its reject table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestloom.model import Collection
from nestloom.operators.selection import filter_documents_by_ids
from nestloom.operators.validation import is_valid
from nestloom.sinks.store import Transaction


@dataclass(frozen=True)
class WriteResult:
    """One write to a collection: what it held ``before``, and the ``documents`` and ``rejects`` added."""

    before: DataFrame
    documents: DataFrame
    rejects: DataFrame

    def outcomes(self) -> DataFrame:
        """The written documents, each with its ``outcome``."""
        return with_outcome(self.documents, self.before)

    def replaced(self) -> DataFrame:
        """The earlier form of the written documents that had one."""
        return filter_documents_by_ids(self.before, self.documents)

    def labelled(self) -> DataFrame:
        """The whole collection after an upsert: :meth:`outcomes`, and the other documents as 'kept'."""
        kept = self.before.join(self.documents.select("id"), "id", "left_anti")
        return self.outcomes().unionByName(kept.withColumn("outcome", F.lit("kept")))


def write_documents(
    update: Transaction,
    collection: Collection,
    checked: DataFrame | None,
    replace: bool = False,
) -> WriteResult:
    """Upsert documents that carry their faults; ``None`` stands for none and starts no job.

    A valid document retires any reject with its id. An invalid one leaves any older document with
    its id in place. With ``replace``, nothing older is carried over at all.
    """
    before = update.read(collection.table)
    tables = [collection.table, collection.rejects]
    for table in tables:
        (update.clear if replace else update.create)(table)
    if checked is None:
        return WriteResult(
            before, *(update.store.combine(table, []) for table in tables)
        )
    had_rejects = bool(update.run.folders[collection.rejects.name])
    destination = F.when(is_valid(collection.faults), collection.table.name).otherwise(
        collection.rejects.name
    )
    documents, rejects = update.route(checked, destination, tables)
    if had_rejects:
        update.remove(collection.rejects, documents)
    return WriteResult(before, documents, rejects)


def get_written_documents(
    written: Mapping[Collection, WriteResult],
) -> dict[Collection, DataFrame]:
    return {collection: each.documents for collection, each in written.items()}


def with_outcome(written: DataFrame, before: DataFrame) -> DataFrame:
    """Add ``outcome``: 'replaced' for an id that the collection held before, and otherwise 'inserted'."""
    known = before.select("id", F.lit("replaced").alias("outcome"))
    return written.join(known, "id", "left").fillna({"outcome": "inserted"})


def with_collection_outcome(
    after: DataFrame, written: DataFrame, before: DataFrame
) -> DataFrame:
    """A whole collection after several writes, with ``outcome`` 'kept' for the documents that were not written."""
    return after.join(with_outcome(written.select("id"), before), "id", "left").fillna(
        {"outcome": "kept"}
    )
