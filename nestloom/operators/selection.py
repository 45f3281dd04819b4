"""Filter rows by id, choosing a join strategy based on the size of the id set.

``ids`` is a DataFrame with an ``id`` column; ``None`` selects everything.
"""

import math

from pyspark.sql import DataFrame

from nestloom.frames import fits_broadcast, get_shuffle_partitions
from nestloom.model import IndexedSource, LinkTable, Source
from nestloom.operators.sieve import fits_bloom_filter, bloom_semi_join
from nestloom.operators.skew import salted_join
from nestloom.workspace import materialize

IDS_PER_TASK = 100_000


def only_ids(rows: DataFrame, key: str, ids: DataFrame | None) -> DataFrame:
    """Return the rows whose ``key`` is in ``ids``. Spark broadcasts small id sets and shuffles otherwise."""
    return (
        rows if ids is None else rows.join(ids.select("id").toDF(key), key, "left_semi")
    )


def filter_documents_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter wide rows like :func:`only_ids`, avoiding a sort and limiting each task to about ``IDS_PER_TASK`` ids."""
    ids = ids.select("id")
    if fits_broadcast(ids):
        return only_ids(documents, "id", ids)
    num_tasks = max(get_shuffle_partitions(ids), math.ceil(ids.count() / IDS_PER_TASK))
    return thin_out(documents, "id", ids).join(
        ids.repartition(num_tasks, "id").hint("shuffle_hash"), "id", "left_semi"
    )


def filter_links_by_ids(
    links: DataFrame, key: str, ids: DataFrame | None, like: DataFrame | None = None
) -> DataFrame:
    """Filter like :func:`only_ids` when ``key`` may be skewed; see :func:`salted_join`."""
    if ids is None:
        return links
    like = links if like is None else like
    return salted_join(
        thin_out(links, key, ids), ids.select("id").toDF(key), key, "left_semi", like
    )


def thin_out(rows: DataFrame, key: str, ids: DataFrame | None) -> DataFrame:
    """Apply a Bloom filter before a shuffle join to drop most rows whose ``key`` is not in ``ids``."""
    return (
        bloom_semi_join(rows, ids.select("id").toDF(key))
        if _needs_bloom_filter(ids) and not fits_broadcast(rows)
        else rows
    )


def read_with_pushdown(
    source: Source, table: str, key: str, ids: DataFrame | None
) -> DataFrame:
    """Read a source table, pushing the id filter down if the source supports it. Non-matching rows may remain."""
    return (
        source.look_up(table, key, ids)
        if ids is not None and isinstance(source, IndexedSource)
        else source[table]
    )


def read_by_ids(
    source: Source, table: str, key: str, ids: DataFrame | None
) -> DataFrame:
    """Read exactly the rows of a source table whose ``key`` is in ``ids``."""
    return only_ids(
        thin_out(read_with_pushdown(source, table, key, ids), key, ids), key, ids
    )


def read_links(source: Source, link: LinkTable, ids: DataFrame | None) -> DataFrame:
    """Read the link table rows for the given document ``ids``."""
    return filter_links_by_ids(
        read_with_pushdown(source, link.table, link.document_key, ids),
        link.document_key,
        ids,
    )


def read_links_superset(
    source: Source, link: LinkTable, ids: DataFrame | None
) -> DataFrame:
    """Read links like :func:`read_links`, but allow links of other documents when that avoids a shuffle."""
    if _needs_bloom_filter(ids):
        return read_superset(source, link.table, link.document_key, ids)
    return read_links(source, link, ids)


def read_superset(
    source: Source, table: str, key: str, ids: DataFrame | None
) -> DataFrame:
    """Read the rows for ``ids``, or a superset if neither pushdown nor a broadcast join can filter them exactly.

    Before an aggregation, shuffling raw rows only to filter them would cost more than it saves,
    and would send all rows of a hot key to one task.
    """
    return (only_ids if _can_broadcast_ids(ids) else thin_out)(
        read_with_pushdown(source, table, key, ids), key, ids
    )


def join_entities(
    members: DataFrame,
    source: Source,
    link: LinkTable,
    table: str,
    name: str,
    document_ids: DataFrame | None,
) -> DataFrame:
    """Left join ``table`` on ``child_id``, adding the column given by ``name`` as ``child_name`` (null if unmatched).

    ``members`` is derived from the ``link`` rows for ``document_ids``. If the ids can be broadcast or the source
    is indexed, a large table is first pruned to the referenced rows to avoid a full scan or shuffle.
    """
    entities = source[table]
    skew_proxy = source[link.table].select(link.entity_key).toDF("child_id")
    can_prune = (
        _can_broadcast_ids(document_ids)
        or document_ids is not None
        and isinstance(source, IndexedSource)
    )
    if can_prune and not fits_broadcast(entities):
        members = skew_proxy = materialize(members)
        entities = read_superset(
            source, table, "id", members.select("child_id").toDF("id").distinct()
        )
    return salted_join(
        members,
        entities.select("id", name).toDF("child_id", "child_name"),
        "child_id",
        "left",
        skew_proxy,
    )


def _can_broadcast_ids(ids: DataFrame | None) -> bool:
    return ids is not None and fits_broadcast(ids)


def _needs_bloom_filter(ids: DataFrame | None) -> bool:
    return ids is not None and not fits_broadcast(ids) and fits_bloom_filter(ids)
