"""Restore the catalogue's five tables from its collections, to seed a database when no dump is available."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestloom.catalogue import (
    PERSON_LINKS,
    GENRE_LINKS,
    GENRES,
    MOVIES,
    PERSON_LIST_FIELDS,
    PERSONS,
    ROLE_TO_LIST_FIELD,
)
from nestloom.frames import union_tagged
from nestloom.model import Collection
from nestloom.operators.nesting import count_links, select_distinct_ids, unnest
from nestloom.paths import Path
from nestloom.workspace import map_concurrently, write_table


def restore_source(
    documents: Mapping[Collection, DataFrame], output_dir: Path
) -> dict[str, DataFrame]:
    """Write ``<table>.parquet`` for each source table, validate primary and foreign keys, and return the tables.

    Modification times and roles that are not embedded in movies cannot be restored, as documents do not store them. A
    person or genre takes its name from its own document, falling back to the minimum name embedded in any movie.
    """
    movies = documents[MOVIES]
    credits = unnest(movies, PERSON_LIST_FIELDS)
    genre_links = unnest(movies, ["genre"])
    role_by_list = F.create_map(
        *(
            F.lit(name)
            for role, list_name in ROLE_TO_LIST_FIELD.items()
            for name in (list_name, role)
        )
    )
    film_id = F.col("id").alias("film_work_id")
    child_id = F.col("child_id")
    tables = {
        "film_work": movies.select(
            "id", "title", "description", F.col("imdb_rating").alias("rating"), "length"
        ),
        "person": _union_embedded_entities(
            documents[PERSONS], credits
        ).withColumnRenamed("name", "full_name"),
        "genre": _union_embedded_entities(
            documents[GENRES].drop("films_count"), genre_links
        ),
        PERSON_LINKS.table: credits.select(
            film_id,
            child_id.alias("person_id"),
            role_by_list[F.col("list_name")].alias("role"),
        ),
        GENRE_LINKS.table: genre_links.select(film_id, child_id.alias("genre_id")),
    }
    restored = map_concurrently(
        output_dir.spark,
        lambda name: write_table(tables[name], output_dir / f"{name}.parquet"),
        tables,
    )
    _validate_keys(restored)
    return restored


def _union_embedded_entities(entities: DataFrame, embedded: DataFrame) -> DataFrame:
    embedded_names = embedded.groupBy(F.col("child_id").alias("id")).agg(
        F.min("child_name").alias("name")
    )
    return entities.unionByName(
        embedded_names.join(entities, "id", "left_anti"), allowMissingColumns=True
    )


def _validate_keys(tables: Mapping[str, DataFrame]) -> None:
    violations = {
        f"is repeated in {name}": count_links(tables[name], "id")
        .filter(F.col("links") > 1)
        .select("id")
        for name in (MOVIES.root, *MOVIES.links)
    }
    for entity, link in MOVIES.links.items():
        for name, foreign_key in (
            (MOVIES.root, link.document_key),
            (entity, link.entity_key),
        ):
            dangling_ids = select_distinct_ids(tables[link.table], foreign_key).join(
                tables[name], "id", "left_anti"
            )
            violations[f"is in {link.table} but not in {name}"] = dangling_ids
    if violation := union_tagged("problem", violations).first():
        raise ValueError(f"id {violation.id} {violation.problem}")
