import random
from collections import defaultdict

import pytest

from nestloom.catalogue import MOVIES
from nestloom.operators import graph
from tests.support import frame, collect_rows


def build_credit_graph(spark, credits: list[tuple[str, str]]) -> graph.Graph:
    films, persons = (sorted(set(ids)) for ids in zip(*credits))
    source = {
        "film_work": frame(spark, zip([*films, "alone"]), "id string"),
        "person": frame(spark, zip(persons), "id string"),
        "person_film_work": frame(
            spark,
            [*credits, (None, persons[0]), ("alone", "gone")],
            "film_work_id string, person_id string",
        ),
    }
    return graph.build_link_graph(source, MOVIES, "person")


def build_adjacency_sets(credits) -> dict[str, set[str]]:
    neighbours = defaultdict(set)
    for film, person in credits:
        neighbours[film].add(person)
        neighbours[person].add(film)
    return neighbours


def compute_distances(neighbours, start: str) -> dict[str, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@pytest.fixture(scope="module")
def credits() -> list[tuple[str, str]]:
    """Return the edges of a sparse random graph in which one hub node has a third of the edges."""
    rng = random.Random(8)
    edges = [
        (f"f{rng.randrange(120):03}", f"p{rng.randrange(90):03}") for _ in range(140)
    ]
    return edges + [(f"f{n:03}", "p-hub") for n in range(90, 160)]


def test_connected_components(spark, credits, many_partitions):
    neighbours = build_adjacency_sets(credits)
    expected = [("alone", "alone", 1)]
    for film in sorted({film for film, _ in credits}):
        members = [
            node for node in compute_distances(neighbours, film) if node.startswith("f")
        ]
        expected.append((film, min(members), len(members)))
    assert (
        collect_rows(graph.components(build_credit_graph(spark, credits))) == expected
    )


def test_long_chain_forms_single_component(spark):
    chain = [(f"f{n + offset:04}", f"p{n}") for n in range(1999) for offset in (0, 1)]
    components_df = (
        graph.components(build_credit_graph(spark, chain)).drop("id").distinct()
    )
    assert collect_rows(components_df) == [("alone", 1), ("f0000", 2000)]


def test_reach_matches_breadth_first_search(spark, credits, many_partitions):
    origins = sorted({person for _, person in credits})[:4]
    nearest = {}
    for origin in origins:
        for node, dist in compute_distances(
            build_adjacency_sets(credits), origin
        ).items():
            nearest[node] = min(nearest.get(node, (dist, origin)), (dist, origin))
    expected = sorted(
        (node, (dist + 1) // 2, origin)
        for node, (dist, origin) in nearest.items()
        if dist % 2
    )
    assert max(hops for _, hops, _ in expected) > 4
    assert (
        collect_rows(
            graph.reach(
                build_credit_graph(spark, credits),
                frame(spark, zip(origins), "id string"),
            )
        )
        == expected
    )


@pytest.mark.parametrize("iterations", [3, 4])
def test_pagerank_with_sharded_hub(spark, credits, iterations):
    neighbours = build_adjacency_sets(credits)
    scores = dict.fromkeys(neighbours, 1.0)
    for _ in range(iterations):
        scores = {
            n: 0.15 + 0.85 * sum(scores[m] / len(neighbours[m]) for m in neighbours[n])
            for n in neighbours
        }
    ranks_df = graph.entity_rank(
        build_credit_graph(spark, credits), iterations, shard_edges=3, write_every=2
    )
    expected = {node: score for node, score in scores.items() if node.startswith("p")}
    assert dict(collect_rows(ranks_df.select("id", "score"))) == pytest.approx(expected)
