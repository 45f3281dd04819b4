"""Queries that parse, validate, apply and repair raw bulk items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestloom.catalogue import COLLECTIONS, MOVIES, open_catalogue
from nestloom.frames import repartition_small_file
from nestloom.functions.ids import canonical_uuid
from nestloom.operators import bulk_items
from nestloom.operators.feed import build_version_history
from nestloom.plans import ingest
from nestloom.queries.sandbox import Sandbox
from nestloom.sinks.bulk_files import serialize_collections
from nestloom.workspace import write_table


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_catalogue(spark, data_dir)["bulk_items"]


def normalize_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's raw id and its canonical UUID, which is null if the id is malformed."""
    raw_ids_df = (
        bulk_items.parse_action_line(_items(spark, data_dir))
        .select("item_id", "raw_id")
        .dropna()
        .distinct()
    )
    return raw_ids_df.withColumn("id", canonical_uuid(raw_ids_df.raw_id))


def coerce_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce movie items to the movie schema, setting values that cannot be coerced to null."""
    return bulk_items.coerce_items(_items(spark, data_dir), MOVIES)


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid items to typed tables and invalid items to a separate table, and return each invalid field."""
    sandbox = Sandbox(spark, data_dir)
    invalid_df = ingest.split_by_validity(
        sandbox.source["bulk_items"], sandbox.target, COLLECTIONS
    )
    return invalid_df.select(
        "item_id", "index_name", F.explode("faults").alias("field")
    )


def strict_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the items that have undeclared fields, and return the path of each such field."""
    sandbox = Sandbox(spark, data_dir)
    rejected_df = bulk_items.find_undeclared_fields(
        repartition_small_file(sandbox.source["bulk_items"]), COLLECTIONS
    )
    quarantined_df = write_table(rejected_df, sandbox.folder / "quarantine")
    return quarantined_df.select(
        "item_id", "index_name", F.explode("field_paths").alias("field_path")
    )


def sink_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the items into accepted and failed tables, and return the failed items with their failure reason."""
    sandbox = Sandbox(spark, data_dir)
    failed_df = ingest.split_by_acceptance(
        sandbox.source["bulk_items"], sandbox.target, COLLECTIONS
    )
    return failed_df.select("item_id", "request_id", "reason")


def mapping_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that producers send to each collection, with first and last send times."""
    return bulk_items.profile_fields(
        repartition_small_file(_items(spark, data_dir)), COLLECTIONS
    )


def bulk_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the items into the stored collections, and return every document with the item that wrote it, if any."""
    sandbox = Sandbox(spark, data_dir, *COLLECTIONS)
    ingest.apply_items(
        repartition_small_file(sandbox.source["bulk_items"]),
        sandbox.target,
        COLLECTIONS,
    )
    documents_df = serialize_collections(sandbox.collections())
    return documents_df.join(
        sandbox.target.read(ingest.APPLIED_ITEMS).drop("sent_at"),
        ingest.DOCUMENT_KEY,
        "left",
    )


def reject_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild from the source each document whose latest item failed, and report which were repaired."""
    sandbox = Sandbox(spark, data_dir, *COLLECTIONS)
    return ingest.replay_failures(
        sandbox.source["bulk_items"], sandbox.source, sandbox.target, COLLECTIONS
    )


def document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's version history from the bulk item log, with validity intervals (SCD Type 2)."""
    return build_version_history(_items(spark, data_dir), COLLECTIONS)
