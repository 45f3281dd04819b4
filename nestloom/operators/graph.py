"""Algorithms on the bipartite graph of documents (films) and their linked entities (persons).

All algorithms operate on links rather than document pairs, which would grow quadratically for a
high-degree entity. Iterations are checkpointed to shared storage, so query plans stay small and
losing an executor only recomputes the current step. Checkpoints of finished steps are cleaned up.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestloom.frames import fits_broadcast, union_all
from nestloom.model import Collection, Source
from nestloom.operators.ordering import add_row_numbers
from nestloom.operators.skew import salted_join
from nestloom.workspace import (
    IterationState,
    keeps_only_result,
    materialize,
    map_concurrently,
    new_temp_table_path,
    write_table,
)

OPPOSITE_SIDE = {"document": "entity", "entity": "document"}


@dataclass(frozen=True)
class Graph:
    """Distinct ``(document, entity)`` edges between numeric node ids, which are far cheaper to shuffle than source ids.

    ``documents`` is ``(id, document)`` and ``entities`` is ``(id, entity)``. Both include unlinked rows.
    """

    documents: DataFrame
    entities: DataFrame
    edges: DataFrame

    @property
    def sparkSession(self) -> SparkSession:
        return self.edges.sparkSession


def build_link_graph(
    source: Source, collection: Collection, entity_table: str
) -> Graph:
    """Build a graph from the links to ``entity_table``, keeping only those where both endpoints exist."""
    link = collection.links[entity_table]
    edges = links = (
        source[link.table]
        .select(link.document_key, link.entity_key)
        .toDF("document_id", "entity_id")
    )
    ids_by_side = {
        "entity": source[entity_table].select("id"),
        "document": collection.root_ids(source),
    }

    def assign_node_ids(side: str) -> DataFrame:
        return materialize(
            ids_by_side[side].withColumn(side, F.monotonically_increasing_id())
        )

    nodes = map_concurrently(edges.sparkSession, assign_node_ids, ids_by_side)
    for side, node_ids in nodes.items():
        edges = salted_join(
            edges,
            node_ids.withColumnRenamed("id", f"{side}_id"),
            f"{side}_id",
            like=links,
        )
    return Graph(
        nodes["document"],
        nodes["entity"],
        materialize(edges.select("document", "entity").distinct()),
    )


@keeps_only_result
def components(graph: Graph) -> DataFrame:
    """Compute connected components, returning ``(id, component_id, component_size)`` for each document.

    ``component_id`` is the smallest document id in the component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into its
    neighbour with the smallest hash. The graph shrinks by a constant factor per iteration, so even a
    long chain needs only a logarithmic number of iterations.
    """
    # Linking an entity's documents to one representative preserves connectivity without entity nodes.
    representatives = materialize(
        graph.edges.groupBy("entity").agg(_min_by_hash("document", 0).alias("anchor"))
    )
    star_edges = (
        salted_join(graph.edges, representatives, "entity")
        .select("document", "anchor")
        .toDF("a", "b")
    )
    state, mappings = IterationState(), []
    edges = state.advance(star_edges.filter("a <> b"))
    while not edges.isEmpty():
        endpoint = F.explode(F.array("a", "b"))
        candidates = edges.withColumn("node", endpoint).withColumn("offer", endpoint)
        mapping = materialize(
            candidates.groupBy("node").agg(
                _min_by_hash("offer", len(mappings)).alias("into")
            )
        )
        mappings.append(mapping)
        contracted_edges = salted_join(
            salted_join(edges, mapping.toDF("a", "x"), "a"),
            mapping.toDF("b", "y"),
            "b",
            like=edges,
        )
        canonical_edges = contracted_edges.select(
            F.least("x", "y"), F.greatest("x", "y")
        ).toDF("a", "b")
        edges = state.advance(canonical_edges.filter("a <> b").distinct())

    # Compose the mappings in reverse, starting from the last and smallest, so each is joined only once.
    *earlier_mappings, composed = (
        graph.documents.select("id", F.col("document").alias("into")),
        *mappings,
    )
    for mapping in reversed(earlier_mappings):
        joined = salted_join(
            mapping,
            composed.select("node", "into").toDF("into", "last"),
            "into",
            "left",
        )
        composed = joined.withColumn("into", F.coalesce("last", "into")).drop("last")
    labels = materialize(composed)
    component_stats = labels.groupBy("into").agg(
        F.min("id").alias("component_id"), F.count("*").alias("component_size")
    )
    return salted_join(labels, materialize(component_stats), "into").drop("into")


def _min_by_hash(node_col: str, iteration: int) -> Column:
    """Select the node with the smallest hash.

    The hash is reseeded only every few iterations, so representatives stay stable and hubs contract quickly.
    """
    return F.min_by(node_col, F.xxhash64(F.lit(iteration // 4), node_col))


@keeps_only_result
def reach(graph: Graph, origins: DataFrame) -> DataFrame:
    """Return ``(id, hops, origin_id)`` for every document reachable from an entity whose ``id`` is in ``origins``.

    Runs a multi-source breadth-first search; documents linked directly to an origin have ``hops`` 1.
    ``origin_id`` is the nearest origin, with ties broken by the smallest id.
    """
    spark, edges = origins.sparkSession, graph.edges
    ranked_origins = add_row_numbers(origins.select("id"), ["id"], "origin")
    entities = materialize(ranked_origins.join(graph.entities, "id").drop("id"))
    visited_path, frontier, recent_levels = (
        new_temp_table_path(spark),
        IterationState(),
        [],
    )

    def get_neighbours(nodes: DataFrame, side: str) -> DataFrame:
        return (
            salted_join(edges, nodes, side)
            .groupBy(OPPOSITE_SIDE[side])
            .agg(F.min("origin").alias("origin"))
        )

    def read_visited() -> DataFrame:
        return spark.read.schema(recent_levels[-1].schema).parquet(
            str(visited_path), recursiveFileLookup=True
        )

    for hops in count(1):
        documents = get_neighbours(entities, "entity").withColumn("hops", F.lit(hops))
        if recent_levels:
            # The graph is undirected, so a revisited document must be in one of the last two levels.
            documents = documents.join(
                union_all(recent_levels), "document", "left_anti"
            )
        recent_levels = [
            *recent_levels[-1:],
            write_table(documents, visited_path / str(hops)),
        ]
        if recent_levels[-1].isEmpty():
            break
        entities = get_neighbours(recent_levels[-1], "document")
        if not fits_broadcast(edges):
            entities = frontier.advance(entities)
        # Prune visited edges each time the depth doubles, so a long chain does not keep rescanning the whole graph.
        if hops > 1 and hops.bit_count() == 1:
            edges = materialize(
                salted_join(edges, read_visited(), "document", "left_anti")
            )
    visited_with_origins = salted_join(
        read_visited(), ranked_origins.withColumnRenamed("id", "origin_id"), "origin"
    )
    return visited_with_origins.join(graph.documents, "document").select(
        "id", "hops", "origin_id"
    )


@keeps_only_result
def entity_rank(
    graph: Graph,
    iterations: int = 20,
    damping: float = 0.85,
    shard_edges: int = 50_000,
    write_every: int = 10,
) -> DataFrame:
    """Compute each linked entity's PageRank as ``(id, degree, score)``, scaled to a mean of 1 over all linked nodes.

    Entity scores depend only on the previous iteration's document scores and vice versa, so each
    iteration computes one side. A node's edges are salted into shards of about ``shard_edges``,
    and its score is replicated to each shard, so no task holds all edges of a high-degree node.
    """
    degree = F.count("*").alias("degree")
    num_shards = F.ceil(F.col("degree") / shard_edges)

    def compute_degrees_and_shards(side: str) -> tuple[DataFrame, DataFrame]:
        degrees = materialize(graph.edges.groupBy(side).agg(degree))
        hubs = degrees.filter(F.col("degree") > shard_edges)
        if hubs.isEmpty():
            return degrees, graph.edges.withColumn("shard", F.lit(0))
        shard = F.zeroifnull(F.pmod(F.xxhash64(OPPOSITE_SIDE[side]), num_shards))
        salted_edges = graph.edges.join(materialize(hubs), side, "left").select(
            "document", "entity", shard.alias("shard")
        )
        return degrees, materialize(salted_edges)

    inputs_by_side = map_concurrently(
        graph.edges.sparkSession, compute_degrees_and_shards, OPPOSITE_SIDE
    )
    side = "document" if iterations % 2 else "entity"
    state = IterationState()
    scores = inputs_by_side[side][0].withColumn("score", F.lit(1.0))
    for iteration in range(iterations):
        if iteration and iteration % write_every == 0:
            scores = state.advance(scores)
        contribution = (F.col("score") / F.col("degree")).alias("share")
        contributions = scores.select(
            side,
            F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("shard"),
            contribution,
        )
        # All iterations in a query plan reuse the edge shuffle. Adaptive query execution picks the join strategy.
        edge_contributions = inputs_by_side[side][1].join(
            contributions, [side, "shard"]
        )
        side = OPPOSITE_SIDE[side]
        scores = edge_contributions.groupBy(side).agg(
            degree, (1 - damping + damping * F.sum("share")).alias("score")
        )
    return graph.entities.join(scores, "entity").drop("entity")
