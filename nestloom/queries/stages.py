"""The individual stages of a sync cycle, for debugging how a document was built."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestloom.catalogue import (
    CATALOGUE,
    COLLECTIONS,
    GENRE_LINKS,
    MOVIES,
    PERSON_LIST_FIELDS,
    read_film_fields,
    read_movie_genres,
    open_catalogue,
    read_movie_persons,
    with_name_lists,
)
from nestloom.frames import union_tagged
from nestloom.operators import nesting
from nestloom.operators.changes import dirty_ids, scan_changes
from nestloom.operators.selection import only_ids
from nestloom.operators.validation import conform_to_schema
from nestloom.plans.sync import run_cycle
from nestloom.queries.sandbox import Sandbox, read_stored_watermarks
from nestloom.schema import is_array, build_schema
from nestloom.sinks.bulk_files import read_bulk_files
from nestloom.sinks.delivery import DocumentPublisher
from nestloom.workspace import materialize, map_concurrently


def join_film_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join film titles to genre names, returning one row per genre link and one for each film without links."""
    source = open_catalogue(spark, data_dir)
    films_df = source["film_work"].select("id", "title")
    genres_df = source["genre"].select("id", "name")
    joined_df = nesting.flatten_links(
        films_df, source[GENRE_LINKS.table], genres_df, GENRE_LINKS
    )
    return joined_df.select(F.col("id").alias("film_id"), "title", "genre_id", "name")


def collect_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's genre list before validation, including films that produce no document."""
    source = open_catalogue(spark, data_dir)
    return nesting.nest(MOVIES.root_ids(source), read_movie_genres(source), ["genre"])


def collect_persons_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's person and name lists by role, before validation. Unknown persons have a null name."""
    source = open_catalogue(spark, data_dir)
    return with_name_lists(
        nesting.nest(
            MOVIES.root_ids(source), read_movie_persons(source), PERSON_LIST_FIELDS
        )
    )


def numeric_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each film's scalar fields to the document schema, defaulting a null rating or length to 0."""
    scalar_schema = build_schema(
        *(field for field in MOVIES.schema if not is_array(field))
    )
    return conform_to_schema(
        read_film_fields(open_catalogue(spark, data_dir)), scalar_schema
    )


def fan_out_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ids of all existing rows that the next cycle will rebuild, tagged by collection."""
    source = open_catalogue(spark, data_dir)
    pending_changes = scan_changes(
        source, CATALOGUE.tracked, read_stored_watermarks(source)
    )
    changes = map_concurrently(
        spark, lambda table: materialize(pending_changes[table]), pending_changes
    )
    ids_to_rebuild = {
        collection.name: only_ids(
            collection.root_ids(source), "id", dirty_ids(source, collection, changes)
        )
        for collection in COLLECTIONS
    }
    return union_tagged("index_name", ids_to_rebuild)


def bulk_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one cycle with an outbox, and return the bulk lines that bring a search server up to date."""
    sandbox = Sandbox(spark, data_dir, copy_marks=True)
    outbox_dir = sandbox.folder / "outbox"
    run_cycle(
        sandbox.source,
        sandbox.target,
        sandbox.marks,
        delivery=DocumentPublisher(outbox=str(outbox_dir)),
    )
    return read_bulk_files(spark, outbox_dir)
