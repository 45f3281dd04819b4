"""Serialize documents for a search server as bulk files, numbered bulk requests or JSON Lines."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestloom.frames import union_all
from nestloom.functions.json_text import action_line, document_to_json
from nestloom.model import Collection
from nestloom.operators.ordering import add_row_numbers, page_number
from nestloom.operators.paging import PAGE_SIZE
from nestloom.paths import Path
from nestloom.schema import is_array

ACTIONS_PER_FILE = 10_000


def serialize_documents(
    collection: Collection, documents_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Serialize documents to JSON, returning ``(index_name, id, document)`` followed by ``extra_cols``."""
    document_json = document_to_json(collection.schema).alias("document")
    return documents_df.select(
        F.lit(collection.name).alias("index_name"), "id", document_json, *extra_cols
    )


def serialize_collections(
    collections: Mapping[Collection, DataFrame], *extra_cols: str
) -> DataFrame:
    """Apply :func:`serialize_documents` to each collection and union the results."""
    return union_all(
        serialize_documents(collection, df, *extra_cols)
        for collection, df in collections.items()
    )


def index_action() -> Column:
    """Build the action and source lines that index a row from :func:`serialize_documents`."""
    return F.concat_ws(
        "\n", action_line("index", F.col("index_name"), F.col("id")), "document"
    )


def delete_action() -> Column:
    return action_line("delete", F.col("index_name"), F.col("id"))


def write_bulk_files(
    df: DataFrame, action: Column, folder: str | Path, per_file: int = ACTIONS_PER_FILE
) -> None:
    """Write one ``action`` per row, partitioned by ``index_name``. An action is never split across files."""
    writer = df.select("index_name", action).write.option("maxRecordsPerFile", per_file)
    writer.partitionBy("index_name").text(str(folder))


def read_bulk_files(spark: SparkSession, folder: str | Path) -> DataFrame:
    """Read bulk files of index actions as ``(index_name, id, action_line, source_line)``.

    The start of an action is the record delimiter, so a file of any size can be split across tasks.
    """
    action_prefix = '{"index":{"_index":'
    records_df = spark.read.text(
        str(folder), lineSep=f"\n{action_prefix}", recursiveFileLookup=True
    )
    value = F.col("value")
    lines = F.split(
        F.when(value.startswith(action_prefix), value).otherwise(
            F.concat(F.lit(action_prefix), value)
        ),
        "\n",
    )
    actions_df = records_df.select(
        lines[0].alias("action_line"), F.get(lines, 1).alias("source_line")
    )
    return actions_df.select(
        F.get_json_object("action_line", "$.index._index").alias("index_name"),
        F.get_json_object("action_line", "$.index._id").alias("id"),
        "*",
    )


def read_delete_files(spark: SparkSession, folder: str | Path) -> DataFrame:
    """Read bulk files of delete actions as ``(index_name, id, action_line)``."""
    lines_df = spark.read.text(str(folder), recursiveFileLookup=True)
    key_cols = (
        F.get_json_object("value", f"$.delete.{name}") for name in ("_index", "_id")
    )
    return lines_df.select(*key_cols, "value").toDF("index_name", "id", "action_line")


def build_bulk_requests(
    collection: Collection, documents_df: DataFrame, batch_size: int = PAGE_SIZE
) -> DataFrame:
    """Batch a collection, in id order, into requests of ``batch_size`` documents, each with its full ``payload``.

    Batching is deterministic, so an upload can resume from a ``request_no``.
    """
    request_numbers_df = add_row_numbers(documents_df.select("id"), ["id"]).select(
        "id", page_number(F.col("row_no"), batch_size)
    )
    actions_df = serialize_documents(collection, documents_df).join(
        request_numbers_df.toDF("id", "request_no"), "id"
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("id", index_action().alias("lines")))
    )["lines"]
    requests_df = actions_df.groupBy("index_name", "request_no").agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count("*").cast("int").alias("documents"),
        F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).alias("payload"),
    )
    return requests_df.withColumn(
        "payload_bytes", F.octet_length("payload").cast("long")
    )


def dump_json_lines(
    collection: Collection, documents_df: DataFrame, folder: str | Path
) -> DataFrame:
    """Write documents as JSON Lines, verify the round trip by checksum, and return ``(id, document)`` as written."""
    spark = documents_df.sparkSession
    documents_df.select(document_to_json(collection.schema)).write.text(str(folder))
    restored_df = read_json_lines(spark, collection, folder)
    checksum = _checksum(collection.schema)
    checksum_dfs = [
        documents_df.select(checksum.alias("sum")),
        restored_df.select((-checksum).alias("sum")),
    ]
    if union_all(checksum_dfs).agg(F.sum("sum")).first()[0]:
        raise ValueError(f"the dump in {folder} does not restore {collection.name}")
    return (
        spark.read.text(str(folder))
        .select(F.get_json_object("value", "$.id"), "value")
        .toDF("id", "document")
    )


def read_json_lines(
    spark: SparkSession, collection: Collection, folder: str | Path
) -> DataFrame:
    return spark.read.schema(collection.schema).json(str(folder), mode="FAILFAST")


def _checksum(schema: StructType) -> Column:
    """Build a row hash that can be summed without overflow. It includes array sizes to distinguish adjacent arrays."""
    array_sizes = (F.size(field.name) for field in schema if is_array(field))
    return F.xxhash64(*schema.names, *array_sizes).cast("decimal(20,0)")
