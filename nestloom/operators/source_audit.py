"""Audit the source for data quality issues that invalidate documents or cause change tracking to miss updates."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestloom.catalogue import (
    CATALOGUE,
    MOVIES,
    ROLE_TO_LIST_FIELD,
    read_movie_genres,
    read_displayed_credits,
)
from nestloom.frames import union_all, union_tagged
from nestloom.functions.timestamps import timestamp_literal
from nestloom.model import INITIAL_WATERMARK, LinkTable, Source
from nestloom.operators.changes import dirty_ids, select_modified_times
from nestloom.operators.feed import ROW_KEY, VERSION_KEY
from nestloom.operators.selection import only_ids
from nestloom.operators.skew import salted_join
from nestloom.workspace import materialize

CAUSE_KEY = ["source_table", "source_id", "problem"]


def _matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )


def find_blocking_causes(source: Source) -> DataFrame:
    """Return ``(id, source_table, source_id, problem)`` for each existing film and source issue that invalidates it."""
    null_labels = _matching_labels(
        {f"null_{name}": F.col(name).isNull() for name in ("title", "description")}
    )
    film_issues = source["film_work"].select(
        "id", F.col("id").alias("source_id"), F.explode(null_labels)
    )
    genre_issues = (
        read_movie_genres(source)
        .filter(F.col("child_name").isNull())
        .select("id", "child_id", F.lit("null_name"))
    )
    persons = source["person"].select(
        F.col("id").alias("child_id"), F.col("full_name").isNotNull().alias("named")
    )
    person_issues = (
        salted_join(read_displayed_credits(source), persons, "child_id", "left")
        .filter(~F.col("named").eqNullSafe(True))
        .select(
            "id",
            F.coalesce("child_id", F.lit("")),
            F.nvl2("named", F.lit("null_name"), F.lit("missing")),
        )
    )
    issues = {"film_work": film_issues, "genre": genre_issues, "person": person_issues}
    causes = union_tagged(
        "source_table",
        {table: rows.toDF("id", *CAUSE_KEY[1:]) for table, rows in issues.items()},
    )
    return only_ids(causes.distinct(), "id", MOVIES.root_ids(source))


def rank_causes(causes: DataFrame) -> DataFrame:
    """Count the films each cause blocks (``films_blocked``) and those it is the only cause for (``films_freed``)."""
    causes = materialize(causes)
    per_film = causes.groupBy("id").agg(
        F.count("*").alias("causes"), F.min(F.struct(*CAUSE_KEY)).alias("cause")
    )
    sole_causes = per_film.filter(F.col("causes") == 1).select("cause.*")
    return (
        union_tagged(
            "effect",
            {"films_blocked": causes.select(*CAUSE_KEY), "films_freed": sole_causes},
        )
        .groupBy(*CAUSE_KEY)
        .agg(
            *(
                F.count_if(F.col("effect") == name).alias(name)
                for name in ("films_blocked", "films_freed")
            )
        )
    )


def faulty_links(source: Source) -> DataFrame:
    """Return the distinct link rows that fail a check, with their ``problems`` and occurrence count (``copies``)."""

    def audit_link_table(target_table: str, link: LinkTable) -> DataFrame:
        links = source[link.table].withColumnRenamed(link.entity_key, "target_id")
        rows = links.groupBy(*links.columns).agg(F.count("*").alias("copies"))
        checks = {"repeated": F.col("copies") > 1}
        for side, key, table in (
            ("film", link.document_key, MOVIES.root),
            ("target", "target_id", target_table),
        ):
            rows = salted_join(
                rows,
                source[table].select("id", F.lit(True)).toDF(key, side),
                key,
                "left",
                like=links,
            )
            checks[f"null_{side}"] = F.col(key).isNull()
            checks[f"unknown_{side}"] = F.col(key).isNotNull() & F.col(side).isNull()
        if "role" in links.columns:
            checks["other_role"] = F.col("role").isNull() | ~F.col("role").isin(
                *ROLE_TO_LIST_FIELD
            )
        return rows.select(
            *links.columns, "copies", _matching_labels(checks).alias("problems")
        )

    audited = union_tagged(
        "link_table",
        {
            link.table: audit_link_table(table, link)
            for table, link in MOVIES.links.items()
        },
    )
    return audited.filter(F.size("problems") > 0)


def count_link_problems(invalid_links: DataFrame) -> DataFrame:
    """Count ``link_rows`` and distinct ``films`` per problem. A row's first occurrence does not count as 'repeated'."""
    link_rows = F.col("copies") - (F.col("problem") == "repeated").cast("int")
    return (
        invalid_links.withColumn("problem", F.explode("problems"))
        .groupBy("link_table", "problem")
        .agg(
            F.sum(link_rows).alias("link_rows"),
            F.count_distinct("film_work_id").alias("films"),
        )
    )


def find_untracked_rows(
    source: Source, change_events: DataFrame, feed_start: datetime
) -> DataFrame:
    """Return ``(source_table, id, problem)`` for the rows whose updates are missed by change tracking.

    A row without a usable modification time is labelled 'never_scanned', or 'only_through_links' if it is a film
    linked to a row that has one. An update since ``feed_start`` with no change event is labelled 'not_announced'.
    """
    modified_times = {
        tracked.table: select_modified_times(source[tracked.table], tracked)
        for tracked in CATALOGUE.tracked
    }
    rows = union_tagged("source_table", modified_times)
    is_scannable = F.col("modified") > timestamp_literal(INITIAL_WATERMARK)
    linked_ids = dirty_ids(
        source,
        MOVIES,
        {table: modified_times[table].filter(is_scannable) for table in MOVIES.links},
    )
    linked_films = linked_ids.withColumns(
        {"source_table": F.lit(MOVIES.root), "problem": F.lit("only_through_links")}
    )
    unscannable = rows.filter(F.col("modified").isNull() | ~is_scannable).join(
        linked_films, ROW_KEY, "left"
    )

    is_recent = F.col("modified") >= timestamp_literal(feed_start)
    missing_from_feed = rows.filter(is_recent).join(
        change_events.filter(is_recent).select(*VERSION_KEY).distinct(),
        VERSION_KEY,
        "left_anti",
    )
    issues = [
        unscannable.fillna({"problem": "never_scanned"}),
        missing_from_feed.withColumn("problem", F.lit("not_announced")),
    ]
    return union_all(issues).drop("modified")
