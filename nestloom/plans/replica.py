"""Replay an outbox into a replica of the collections, to maintain a standby or check a search server's expected state."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestloom.frames import create_literal_df, union_all
from nestloom.model import Collection
from nestloom.operators.sieve import split_by_bloom_filter
from nestloom.paths import Path
from nestloom.sinks.bulk_files import (
    serialize_collections,
    read_bulk_files,
    read_delete_files,
)
from nestloom.sinks.delivery import DELETES_SUFFIX
from nestloom.sinks.store import TableStore
from nestloom.workspace import materialize, map_concurrently, temporary_tables

ACTION_SCHEMA = (
    "place int, verb string, index_name string, id string, source_line string"
)


def list_completed_deliveries(outbox: Path) -> list[Path]:
    """Return the outbox folders that have a ``_SUCCESS`` marker, in delivery order."""
    return sorted(
        (folder for folder in outbox.children() if (folder / "_SUCCESS").exists()),
        key=str,
    )


def read_actions(
    spark: SparkSession, places: Mapping[str, int], only: Collection | None = None
) -> DataFrame:
    """Read outbox actions as ``ACTION_SCHEMA``. ``places`` maps each folder to read to its delivery sequence number.

    If ``only`` is set, only that collection's partition is read.
    """
    partition_suffix = f"/index_name={only.name}" if only else ""

    def read_delivery(folder: str, seq_no: int) -> DataFrame:
        is_delete = folder.endswith(DELETES_SUFFIX)
        df = (read_delete_files if is_delete else read_bulk_files)(
            spark, folder + partition_suffix
        ).drop("action_line")
        return df.withColumns(
            {"place": F.lit(seq_no), "verb": F.lit("delete" if is_delete else "index")}
        )

    action_dfs = (
        read_delivery(folder, seq_no)
        for folder, seq_no in places.items()
        if not only or Path(spark, folder + partition_suffix).exists()
    )
    return union_all([create_literal_df(spark, [], ACTION_SCHEMA), *action_dfs])


def replay_outbox(
    outbox: Path, replica: TableStore, collections: Sequence[Collection]
) -> None:
    """Apply each document's latest action to ``replica`` in one transaction. Replaying is idempotent.

    Actions are ranked without their payloads, so the documents go directly from the bulk files to the replica.
    """
    spark = replica.spark
    seq_no_by_folder = {
        str(folder): seq_no
        for seq_no, folder in enumerate(list_completed_deliveries(outbox))
    }
    is_last = (
        F.row_number().over(Window.partitionBy("id").orderBy(F.desc("place"))) == 1
    )
    with temporary_tables(spark), replica.update() as txn:

        def replay_collection(collection: Collection) -> None:
            actions = read_actions(spark, seq_no_by_folder, collection)
            is_index_action = F.col("verb") == "index"
            ranked = materialize(
                actions.select("id", "place", "verb", is_last.alias("is_last"))
            )
            latest = ranked.filter(F.col("is_last"))
            superseded = ranked.filter(~F.col("is_last"))
            definite_matches, verified_matches = split_by_bloom_filter(
                actions.filter(is_index_action),
                latest.select("id", "place"),
                superseded.select("id", "place"),
            )
            upserts = definite_matches.unionByName(
                verified_matches.dropDuplicates(["id"])
            )
            document = F.from_json(
                "source_line", collection.schema, {"mode": "FAILFAST"}
            ).alias("document")
            txn.remove(
                collection.table,
                materialize(latest.filter(~is_index_action).select("id")),
            )
            txn.upsert(collection.table, upserts.select(document).select("document.*"))

        map_concurrently(spark, replay_collection, collections)


def verify_replica(
    target: TableStore, replica: TableStore, collections: Sequence[Collection]
) -> None:
    """Raise ``ValueError`` if the two stores differ. Compares sums of hashes to avoid shuffling the documents."""
    digest = F.xxhash64("index_name", "document").cast("decimal(20,0)")
    signed_digests = (
        serialize_collections(
            {collection: store.read(collection.table) for collection in collections}
        ).select((sign * digest).alias("digest"))
        for store, sign in ((target, 1), (replica, -1))
    )
    if union_all(signed_digests).agg(F.sum("digest")).first()[0]:
        raise ValueError(
            f"{replica.folder} does not hold the documents of {target.folder}"
        )
