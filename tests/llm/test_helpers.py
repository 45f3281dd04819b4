import random
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nestloom.llm import batches, rows
from nestloom.llm.components import connected_components
from nestloom.llm.grouping import (
    assign_tiles,
    with_salted_group_aggregates,
    with_running_aggregate,
)
from nestloom.operators.ordering import RunningAggregate
from tests.llm.support import find_component_ids, with_conflicting_columns
from tests.support import get_executed_plan, frame, collect_rows


def test_deduplicate_by_key_keeps_smallest_value(spark):
    df = frame(
        spark,
        [(1, "b"), (1, "a"), (1, "a"), (1, None), (None, "c"), (2, None)],
        "doc_id long, text string",
    )
    deduplicated = rows.deduplicate_by_key(
        with_conflicting_columns(df), "doc_id", "text"
    )
    assert deduplicated.columns == with_conflicting_columns(df).columns
    assert collect_rows(deduplicated.select("doc_id", "text", "place")) == [
        (1, "a", "extra"),
        (2, None, "extra"),
    ]


@pytest.mark.parametrize("limit", [2, 1])
def test_filter_by_ids_broadcasts_only_within_row_limit(
    spark, many_partitions, monkeypatch, limit
):
    monkeypatch.setattr(rows, "BROADCAST_IDS", limit)
    filtered = rows.filter_by_ids(spark.range(5), "id", spark.range(2), keep=False)
    assert ("Broadcast" in get_executed_plan(filtered)) == (limit == 2)
    assert collect_rows(filtered) == [(2,), (3,), (4,)]


def test_salted_aggregates_spread_hot_key_across_partitions(
    spark, configure, many_partitions
):
    configure(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    aggregated = with_salted_group_aggregates(
        df, ["key"], ["id"], {"size": F.count("*")}
    )
    actual = collect_rows(aggregated.select("size", F.spark_partition_id()))
    assert Counter(size for size, _ in actual) == {10_000: 10_000, 1: 20_000}
    assert (
        max(Counter(partition_id for _, partition_id in actual).values())
        < 2 * 30_000 / 24
    )


def test_running_sum_carries_across_blocks(spark, many_partitions):
    running_sum = RunningAggregate("sum", F.col("id"), "before")
    result = with_running_aggregate(
        spark.range(50), [], F.floor(F.col("id") / 7), ["id"], "total", running_sum
    )
    assert [total for _, total in sorted(collect_rows(result))] == [
        None,
        *accumulate(range(49)),
    ]


def test_tiles_cover_each_required_pair_exactly_once(spark):
    members = spark.range(60).selectExpr(
        "id", "id div 50 AS group", "0.1D AS load", "id >= 25 AS settled"
    )
    tiles = assign_tiles(members).groupBy("group", "tile")
    tile_rows = collect_rows(
        tiles.agg(
            *(
                F.collect_list(F.when(F.col(side), F.col("id")))
                for side in ("left", "right")
            )
        )
    )
    pair_counts = Counter(
        pair for *_, left, right in tile_rows for pair in product(left, right)
    )
    assert pair_counts == Counter(product(range(25), range(50)))
    assert max(len(side) for tile in tile_rows for side in tile[2:]) <= 20


@pytest.mark.parametrize("links_per_task", [10_000, 40])
def test_connected_components_of_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    chain = rng.sample(range(-50, 50), 100)
    star_edges = [(999, n) for n in range(100, 180)] + [
        (200, n) for n in range(200, 260)
    ]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        *(rng.sample(range(300, 400), 2) for _ in range(60)),
    ]
    expected = find_component_ids({node for edge in edges for node in edge}, edges)
    result = connected_components(
        frame(spark, edges, "id long, parent long"), links_per_task
    )
    assert sorted(collect_rows(result)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_intersection_sizes_across_multiple_chunks(monkeypatch):
    monkeypatch.setattr(batches, "MATRIX_CELLS", 64)
    rng = random.Random(2)
    sets = [set(rng.sample(range(60), rng.randint(0, 40))) for _ in range(9)]
    arrays = [np.array(sorted(elements), np.uint64) for elements in sets]
    assert batches.intersection_sizes(arrays[:4], arrays).tolist() == [
        [len(a & b) for b in sets] for a in sets[:4]
    ]


def test_splits_words_only_on_ascii_whitespace():
    words = batches.split_words(
        pa.array([" a\tb\x0b\x0c\r\na\N{NO-BREAK SPACE}b\x1c ", None, "", "  ", "a"])
    )
    actual = [
        words.vocabulary.take(codes).to_pylist() for codes in words.by_text(words.codes)
    ]
    assert actual == [["a", "b", "a\N{NO-BREAK SPACE}b\x1c"], [], [], [], ["a"]]


def test_word_hashes_map_one_to_one_to_words():
    rng = random.Random(5)
    fragments = [*" \t\r\x08\x0e\x00aé🎬", "abcdefg", "abcdefgh", "ijklmnop"]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)),
    ]
    for batch in (texts, [None, "", " "], []):
        sliced_array = pa.array(["skipped", *batch])[1:]
        words, (hashes, counts) = batches.split_words(sliced_array), batches.hash_words(
            sliced_array
        )
        assert counts.tolist() == words.counts.tolist()
        assert (
            len(set(zip(hashes, words.codes, strict=True)))
            == len(set(hashes))
            == len(set(words.codes))
        )
