"""Graph queries over the bipartite graph of films and credited persons."""

from pyspark.sql import DataFrame, SparkSession

from nestloom.catalogue import MOVIES, open_catalogue
from nestloom.operators import graph
from nestloom.operators.changes import filter_modified_between
from nestloom.queries.sandbox import read_stored_watermarks


def rebuild_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's connected component. Components share no persons, so each can be migrated independently."""
    credit_graph = graph.build_link_graph(
        open_catalogue(spark, data_dir), MOVIES, "person"
    )
    return graph.components(credit_graph).withColumnRenamed(
        "component_size", "component_films"
    )


def transitive_change_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's hop count from the nearest modified person, assuming documents embed each other."""
    source = open_catalogue(spark, data_dir)
    modified_df = filter_modified_between(
        source["person"], "modified", read_stored_watermarks(source)["person"]
    )
    return graph.reach(graph.build_link_graph(source, MOVIES, "person"), modified_df)


def person_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each credited person's PageRank, used to order persons with the same name in search results."""
    credit_graph = graph.build_link_graph(
        open_catalogue(spark, data_dir), MOVIES, "person"
    )
    return graph.entity_rank(credit_graph).withColumnRenamed("degree", "films")
