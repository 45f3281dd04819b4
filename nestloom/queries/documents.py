"""Queries that build documents, and import and export tables and collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestloom.catalogue import (
    COLLECTIONS,
    PERSON_LINKS,
    GENRES,
    MOVIES,
    PERSONS,
    SOURCE_SCHEMAS,
    open_catalogue,
)
from nestloom.frames import repartition_small_file, union_all, union_tagged
from nestloom.functions.timestamps import utc
from nestloom.model import INITIAL_WATERMARK, Collection, TrackedTable
from nestloom.operators import browsing
from nestloom.operators.nesting import count_links, flatten_links
from nestloom.operators.selection import filter_links_by_ids
from nestloom.plans.export import build_and_export
from nestloom.plans.landing import land_table
from nestloom.plans.rebuild import build_collection, explain_ids
from nestloom.queries.sandbox import Sandbox, read_stored_collections
from nestloom.sinks.bulk_files import (
    build_bulk_requests,
    dump_json_lines,
    read_bulk_files,
)
from nestloom.sources.dump import load_dump, write_dump
from nestloom.workspace import materialize, map_concurrently, write_table

SCAN_UNTIL = utc(2024, 6, 26)


def movie_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write one nested document per film, and return the valid ones."""
    return _build(spark, data_dir, MOVIES)


def genre_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write one document per genre in use, and return the valid ones."""
    return _build(spark, data_dir, GENRES)


def person_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write one document per credited person, and return the valid ones."""
    return _build(spark, data_dir, PERSONS)


def person_filmographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write each person's films and roles, in pages of 100 films."""
    return _build(spark, data_dir, browsing.FILMOGRAPHIES)


def _build(spark: SparkSession, data_dir: str, collection: Collection) -> DataFrame:
    sandbox = Sandbox(spark, data_dir)
    return build_collection(sandbox.source, sandbox.target, collection).documents


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid movies into the stored collection, and return every movie as 'inserted', 'replaced' or 'kept'."""
    sandbox = Sandbox(spark, data_dir, MOVIES)
    return build_collection(sandbox.source, sandbox.target, MOVIES).labelled()


def extract_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the document for each id in the change feed, or report why it cannot be built."""
    source = open_catalogue(spark, data_dir)
    requested_df = materialize(
        source["change_feed"].select("source_table", "id").distinct()
    )
    results = {
        collection.name: explain_ids(
            source,
            collection,
            requested_df.filter(F.col("source_table") == collection.root).select("id"),
        )
        for collection in COLLECTIONS
    }
    return union_tagged("index_name", results)


def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per credit with the film title and person name, plus one row per film without credits."""
    source = open_catalogue(spark, data_dir)
    credits_df = flatten_links(
        source["film_work"].select("id", "title"),
        source[PERSON_LINKS.table],
        source["person"].select("id", "full_name"),
        PERSON_LINKS,
    )
    return credits_df.select(
        F.col("id").alias("film_id"),
        "title",
        "person_id",
        "role",
        F.col("full_name").alias("name"),
    )


def bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and export all three collections as bulk files, and return their action and source line pairs."""
    sandbox = Sandbox(spark, data_dir)
    return read_bulk_files(
        spark, build_and_export(sandbox.source, COLLECTIONS, sandbox.folder / "export")
    )


def document_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the stored collections losslessly as JSON Lines, and return those lines."""
    sandbox = Sandbox(spark, data_dir)
    stored_collections = read_stored_collections(sandbox.source)
    lines_by_collection = map_concurrently(
        spark,
        lambda collection: dump_json_lines(
            collection,
            repartition_small_file(stored_collections[collection]),
            sandbox.folder / collection.name,
        ),
        stored_collections,
    )
    return union_tagged(
        "index_name",
        {collection.name: df for collection, df in lines_by_collection.items()},
    )


def bulk_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored collections as numbered bulk requests of 100 documents, and return the manifest."""
    sandbox = Sandbox(spark, data_dir)
    stored_collections = read_stored_collections(sandbox.source)
    requests_df = union_all(
        map_concurrently(
            spark,
            lambda collection: build_bulk_requests(
                collection, stored_collections[collection]
            ),
            stored_collections,
        ).values()
    )
    written_df = write_table(requests_df, sandbox.folder / "requests")
    return write_table(written_df.drop("payload"), sandbox.folder / "manifest")


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the films modified up to ``SCAN_UNTIL`` into a typed landing table."""
    sandbox = Sandbox(spark, data_dir)
    return land_table(
        sandbox.source,
        TrackedTable("film_work"),
        INITIAL_WATERMARK,
        SCAN_UNTIL,
        sandbox.folder / "film_work",
    )


def source_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the source through CSV, and return the films with counts of links to existing persons and genres."""
    sandbox = Sandbox(spark, data_dir)
    write_dump(spark, sandbox.source, SOURCE_SCHEMAS, sandbox.folder / "dump")
    loaded_tables = load_dump(sandbox.folder / "dump", SOURCE_SCHEMAS, sandbox.target)
    films_df = loaded_tables["film_work"]
    for table in ("person", "genre"):
        link = MOVIES.links[table]
        link_counts_df = count_links(
            filter_links_by_ids(
                loaded_tables[link.table], link.entity_key, loaded_tables[table]
            ),
            link.document_key,
        )
        films_df = (
            films_df.join(link_counts_df, "id", "left")
            .withColumn(f"{table}_links", F.zeroifnull("links"))
            .drop("links")
        )
    return films_df
