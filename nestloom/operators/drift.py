"""Compare stored collections with the source and with each other to detect drift that change scans miss."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from nestloom.catalogue import (
    GENRE_LINKS,
    GENRES,
    MOVIE_SCHEMA,
    MOVIES,
    NESTED_LIST_FIELDS,
    PERSONS,
    read_movie_genres,
    read_displayed_credits,
    with_name_lists,
)
from nestloom.frames import union_tagged
from nestloom.model import Collection, Source
from nestloom.operators.nesting import select_distinct_ids, collect_object_lists, unnest
from nestloom.operators.selection import only_ids
from nestloom.operators.skew import salted_join
from nestloom.schema import is_array

CHILD_KEY = ["child_id", "index_name"]


def compare_documents(
    collection: Collection, expected: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return ``(id, status, changed_fields)`` for each 'missing', 'extra' or 'stale' document, ignoring array order."""

    def normalize_field(field: StructField) -> Column:
        return (
            F.sort_array(field.name).alias(field.name)
            if is_array(field)
            else F.col(field.name)
        )

    fields = [field for field in collection.schema if field.name != "id"]
    content = F.struct(*map(normalize_field, fields))
    expected_df = expected.select("id", content.alias("expected"))
    stored_df = stored.select("id", content.alias("stored"))
    joined = expected_df.join(stored_df, "id", "full")
    expected_col = F.col("expected")
    stored_col = F.col("stored")
    changed_fields = (
        F.when(expected_col[name] != stored_col[name], name)
        for name in sorted(field.name for field in fields)
    )
    status = (
        F.when(stored_col.isNull(), "missing")
        .when(expected_col.isNull(), "extra")
        .otherwise("stale")
    )
    return joined.filter(~expected_col.eqNullSafe(stored_col)).select(
        "id",
        status.alias("status"),
        F.array_compact(F.array(*changed_fields)).alias("changed_fields"),
    )


def find_obsolete_ids(
    source: Source, collection: Collection, stored: DataFrame
) -> DataFrame:
    """Return ``(id, reason)`` for stored documents whose source row is 'deleted' or lacks a required link ('unlinked')."""
    joined = stored.select("id").join(
        collection.root_ids(source).withColumn("exists", F.lit(True)), "id", "left"
    )
    reason = F.when(F.col("exists").isNull(), "deleted")
    if link := collection.used_through:
        linked_ids = select_distinct_ids(
            source[link.table], link.entity_key
        ).withColumn("used", F.lit(True))
        joined = joined.join(linked_ids, "id", "left")
        reason = reason.when(F.col("used").isNull(), "unlinked")
    return joined.select("id", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def _explode_embedded_entities(movies: DataFrame) -> DataFrame:
    """Explode the entities embedded in movies, tagging each with the ``index_name`` of its own collection."""
    index_name = F.when(F.col("list_name") == "genre", GENRES.name).otherwise(
        PERSONS.name
    )
    return unnest(movies, NESTED_LIST_FIELDS).withColumn("index_name", index_name)


def _union_entity_names(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_tagged(
        "index_name", {name: df.toDF("child_id", "name") for name, df in tables.items()}
    )


def patch_embedded_names(source: Source, movies: DataFrame) -> DataFrame:
    """Return the movies that embed a stale name, with all names refreshed from the source. Link tables are not read."""
    current_names = _union_entity_names(
        {
            GENRES.name: source["genre"].select("id", "name"),
            PERSONS.name: source["person"].select("id", "full_name"),
        }
    )
    children = salted_join(
        _explode_embedded_entities(movies), current_names, CHILD_KEY, "left"
    ).withColumns(
        {
            "renamed": F.col("name") != F.col("child_name"),
            "child_name": F.coalesce("name", "child_name"),
        }
    )
    nested_lists = children.groupBy("id").agg(
        F.bool_or("renamed").alias("renamed"), *collect_object_lists(NESTED_LIST_FIELDS)
    )
    patched = movies.drop(*NESTED_LIST_FIELDS).join(
        nested_lists.filter("renamed"), "id"
    )
    return with_name_lists(patched).select(*MOVIE_SCHEMA.names)


def find_embedded_mismatches(
    movies: DataFrame, genres: DataFrame, persons: DataFrame
) -> DataFrame:
    """Find embedded genres and persons that are 'missing' from their collection or named differently ('name_differs').

    Movies are pre-aggregated by name variant, so even a person who appears in every movie adds only a few rows to the join.
    """
    reference_names = _union_entity_names(
        {
            GENRES.name: genres.select("id", "name"),
            PERSONS.name: persons.select("id", "name"),
        }
    )
    name_variants = (
        _explode_embedded_entities(movies)
        .groupBy(*CHILD_KEY, "id")
        .agg(F.min("child_name").alias("least"), F.max("child_name").alias("greatest"))
        .groupBy(*CHILD_KEY, "least", "greatest")
        .agg(F.count("*").alias("movies"), F.min("id").alias("first_movie_id"))
    )
    name = F.col("name")
    name_differs = (name != F.col("least")) | (name != F.col("greatest"))
    mismatch_type = F.when(name.isNull(), "missing").when(name_differs, "name_differs")
    return (
        name_variants.join(reference_names, CHILD_KEY, "left")
        .filter(mismatch_type.isNotNull())
        .groupBy(
            "index_name", F.col("child_id").alias("id"), mismatch_type.alias("problem")
        )
        .agg(
            F.sum("movies").alias("movies"),
            F.min("first_movie_id").alias("first_movie_id"),
        )
    )


def find_membership_changes(source: Source, movies: DataFrame) -> DataFrame:
    """Find list elements 'added' to or 'removed' from the source since each existing movie was stored."""
    membership_key = ["id", "list_name", "child_id"]
    credits = read_displayed_credits(source).filter(F.col("child_id").isNotNull())
    sides = {
        "added": credits.unionByName(read_movie_genres(source).select(*membership_key)),
        "removed": unnest(movies, NESTED_LIST_FIELDS).select(*membership_key),
    }
    flags = (F.bool_or(F.col("side") == side).alias(side) for side in sides)
    memberships = union_tagged("side", sides).groupBy(*membership_key).agg(*flags)
    changed_memberships = memberships.filter(F.col("added") != F.col("removed"))
    return only_ids(
        only_ids(changed_memberships, "id", movies), "id", MOVIES.root_ids(source)
    ).select(
        F.col("id").alias("film_id"),
        "list_name",
        "child_id",
        F.when(F.col("added"), "added").otherwise("removed").alias("change_kind"),
    )


def recount_genres(source: Source, genres: DataFrame) -> DataFrame:
    """Recompute ``films_count`` for stored genres, keeping the previous value as ``stored_count``.

    ``distinct_films`` is the number of distinct linked films that exist in the source.
    """
    link_counts = source[GENRE_LINKS.table].groupBy("genre_id", "film_work_id").count()
    genre_counts = (
        link_counts.join(
            MOVIES.root_ids(source), F.col("film_work_id") == F.col("id"), "left"
        )
        .groupBy("genre_id")
        .agg(
            F.sum("count").cast("int").alias("films_count"),
            F.count("id").alias("distinct_films"),
        )
        .withColumnRenamed("genre_id", "id")
    )
    return (
        genres.withColumnRenamed("films_count", "stored_count")
        .join(genre_counts, "id", "left")
        .fillna(0)
    )
