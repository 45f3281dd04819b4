"""Convert between link tables and nested array columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestloom.frames import has_deterministic_order
from nestloom.model import LinkTable
from nestloom.operators.skew import salted_join


def count_links(links: DataFrame, key: str) -> DataFrame:
    """Count the link rows per ``key``, including duplicates, and return ``(id, links)``."""
    return links.groupBy(F.col(key).alias("id")).agg(F.count("*").alias("links"))


def select_distinct_ids(links: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of ``key`` as ``id``. Deduplicating avoids hot keys in semi and anti joins."""
    return links.select(key).toDF("id").distinct()


def collect_object_lists(list_names: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that pivot ``(list_name, child_id, child_name)`` rows into one column per list.

    Each list contains distinct ``(id, name)`` structs, sorted by id. All lists are filtered from a single
    ``collect_set``, which is cheaper to merge and shuffle than one set per list.
    """
    child = F.struct(F.col("child_id").alias("id"), F.col("child_name").alias("name"))
    members = F.collect_set(F.struct("list_name", child.alias("child")))

    def build_list_column(name: str) -> Column:
        return F.sort_array(
            F.filter(members, lambda member: member["list_name"] == name)["child"]
        ).alias(name)

    return [build_list_column(name) for name in list_names]


def distinct_names(array_col: str) -> Column:
    """Return the sorted, distinct names from an array of structs."""
    return F.sort_array(F.array_distinct(f"{array_col}.name"))


def join_lists(roots: DataFrame, lists: DataFrame) -> DataFrame:
    """Left join list columns to their root rows on ``id``. Roots without children get empty lists."""
    coalesced_cols = {
        name: F.coalesce(name, F.array()) for name in lists.columns if name != "id"
    }
    return roots.join(lists, "id", "left").withColumns(coalesced_cols)


def nest(roots: DataFrame, members: DataFrame, list_names: Sequence[str]) -> DataFrame:
    """Nest ``(id, list_name, child_id, child_name)`` rows under their roots using :func:`collect_object_lists`."""
    return join_lists(
        roots, members.groupBy("id").agg(*collect_object_lists(list_names))
    )


def unnest(documents: DataFrame, list_names: Sequence[str]) -> DataFrame:
    """Explode the given lists into one ``(id, list_name, ord, child_id, child_name)`` row per element."""
    lists = documents.unpivot("id", list(list_names), "list_name", "children")
    children = lists.select(
        "id", "list_name", F.posexplode("children").alias("ord", "child")
    )
    return children.select(
        "id",
        "list_name",
        "ord",
        F.col("child.id").alias("child_id"),
        F.col("child.name").alias("child_name"),
    )


def flatten_links(
    roots: DataFrame, links: DataFrame, entities: DataFrame, link: LinkTable
) -> DataFrame:
    """Return ``roots LEFT JOIN links LEFT JOIN entities``, where ``roots`` and ``entities`` are keyed by ``id``.

    A hot key on the nullable side of an outer join cannot be split, so the first join is
    rewritten as the union of an inner join and the roots that have no links.
    """
    keyed_links = links.withColumnRenamed(link.document_key, "id")
    if has_deterministic_order(keyed_links):
        # Record each row's input position so duplicate links are spread across salts in the second join too.
        keyed_links = keyed_links.withColumn("_place", F.monotonically_increasing_id())
    enriched = salted_join(
        keyed_links,
        entities.withColumnRenamed("id", link.entity_key),
        link.entity_key,
        "left",
    )
    matched_roots = salted_join(enriched, roots, "id", like=keyed_links).drop("_place")
    unmatched_roots = roots.join(
        select_distinct_ids(links, link.document_key), "id", "left_anti"
    )
    return matched_roots.unionByName(unmatched_roots, allowMissingColumns=True)
