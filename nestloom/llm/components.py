"""Duplicate clustering: spanning edge generation and connected components."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestloom.frames import coalesce_if_tiny
from nestloom.llm.grouping import (
    apply_to_blocks,
    block_count,
    assign_tiles,
    with_salted_group_aggregates,
)
from nestloom.operators.skew import salted_join
from nestloom.workspace import IterationState, materialize

EDGES_PER_TASK = 250_000

# Takes two sequences of payloads and returns the boolean adjacency matrix between them.
EdgePredicate = Callable[[Sequence[bytes], Sequence[bytes]], np.ndarray]


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each node (0 to ``num_nodes - 1``) of an in-memory graph to the smallest node in its component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def contract_to_stars(src_ids: np.ndarray, dst_ids: np.ndarray) -> pa.Table:
    """Contract each component to a star of ``(id, parent)`` edges, where ``parent`` is its smallest id."""
    nodes, endpoints = np.unique(
        np.concatenate([src_ids, dst_ids]), return_inverse=True
    )
    parents = nodes[
        find_component_roots(
            len(nodes), endpoints[: len(src_ids)], endpoints[len(src_ids) :]
        )
    ]
    return pa.table(
        {"id": nodes[parents != nodes], "parent": parents[parents != nodes]}
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(id, component_id)`` from ``(id, parent)`` edges, omitting the smallest id of each component.

    In each iteration, tasks contract their partition of the edges to stars. Multiple parents of one id are then
    connected to each other, and every id is repointed to its grandparent. No task has to hold a whole component.
    """
    state = IterationState()
    edges = state.advance(
        edges.select("id", "parent").filter(F.col("id") != F.col("parent"))
    )
    num_partitions = 1 + edges.count() // edges_per_task
    contract = partial(_contract, limit=edges_per_task)
    while True:
        partitioned = edges.repartition(num_partitions, "id", "parent")
        contracted = coalesce_if_tiny(
            state.advance(partitioned.mapInArrow(contract, "id long, parent long"))
        )
        # An id has at most one parent from each contraction.
        parents = F.sort_array(F.collect_set("parent"))
        nodes = contracted.groupBy("id").agg(
            parents[0].alias("parent"), parents.alias("all")
        )
        grandparents = nodes.select(
            F.col("id").alias("parent"), F.col("parent").alias("grandparent")
        )
        nodes = salted_join(nodes, grandparents, "parent", "left", like=contracted)
        if nodes.filter(
            F.col("grandparent").isNotNull() | (F.size("all") > 1)
        ).isEmpty():
            return contracted.select(
                "id", F.col("parent").alias("component_id")
            ).distinct()
        child_id = F.explode(
            F.array_append(F.array_remove("all", F.col("parent")), F.col("id"))
        )
        edges = nodes.select(
            child_id.alias("id"), F.coalesce("grandparent", "parent").alias("parent")
        ).distinct()


def _contract(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    def contract_batches(buffered: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        edges = pa.Table.from_batches(buffered)
        return contract_to_stars(
            edges["id"].to_numpy(), edges["parent"].to_numpy()
        ).to_batches()

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= 2 * limit:
            yield from contract_batches(buffered)
            buffered = []
    if buffered:
        yield from contract_batches(buffered)


def with_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` in the row's component, and ``kept``, true for the row with that id."""
    joined = df.join(connected_components(edges), "id", "left")
    return joined.withColumns(
        {
            "component_id": F.coalesce("component_id", "id"),
            "kept": F.isnull("component_id"),
        }
    )


def spanning_edges(members: DataFrame, linked: EdgePredicate) -> DataFrame:
    """Return a sparse set of ``(id, parent)`` edges with the same components as all linked pairs in each group.

    ``members`` has ``group``, ``id``, a binary ``payload``, and ``load``, the fraction of a block that the row fills.
    A large group is split into blocks, and its first member is replicated to each. Members connected to that
    replica within their block are marked ``settled``, so a large cluster of near duplicates takes linear time.
    The remaining members are compared with their whole group in tiles. Candidate pairs are never materialized.
    """
    aggregates = {"blocks": block_count(F.col("load")), "first": F.min("id")}
    with_stats = with_salted_group_aggregates(members, ["group"], ["id"], aggregates)
    hash_block = F.array(F.pmod(F.xxhash64("id"), F.col("blocks")))
    blocks = F.when(
        F.col("id") == F.col("first"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(hash_block)
    schema = (
        "group long, id long, parent long, settled boolean, load double, payload binary"
    )
    exploded = with_stats.withColumn("block", F.explode(blocks))
    block_edges = materialize(
        apply_to_blocks(
            exploded, ["group", "block"], partial(_find_block_edges, linked), schema
        )
    )

    multi_block_members = block_edges.filter(F.col("payload").isNotNull()).drop(
        "parent"
    )
    edges = block_edges.select("id", "parent")
    if multi_block_members.filter(~F.col("settled")).isEmpty():
        return edges
    tiles = assign_tiles(multi_block_members)
    return edges.union(
        apply_to_blocks(
            tiles,
            ["group", "tile"],
            partial(_find_tile_edges, linked),
            "id long, parent long",
        )
    )


def _find_block_edges(linked: EdgePredicate, block: pa.Table) -> pa.Table:
    block = block.sort_by("id")
    ids = block["id"].to_numpy()
    payloads = block["payload"].to_pylist()
    roots = find_component_roots(len(ids), *np.nonzero(linked(payloads, payloads)))
    # Emit payloads only for multi-block groups, and the replicated first member's payload only once.
    drop_payload = np.full(len(ids), block["blocks"][0].as_py() == 1)
    drop_payload[0] |= block["block"][0].as_py() > 0
    return pa.table(
        {
            "group": block["group"],
            "id": ids,
            "parent": ids[roots],
            "settled": roots == 0,
            "load": block["load"],
            "payload": pa.array(payloads, pa.binary(), mask=drop_payload),
        }
    )


def _find_tile_edges(linked: EdgePredicate, tile: pa.Table) -> pa.Table:
    left = tile.filter(tile["left"])
    right = tile.filter(tile["right"])
    left_idx = right_idx = np.empty(0, int)
    if len(left) and len(right):
        left_idx, right_idx = np.nonzero(
            linked(left["payload"].to_pylist(), right["payload"].to_pylist())
        )
    return contract_to_stars(
        left["id"].to_numpy()[left_idx], right["id"].to_numpy()[right_idx]
    )
