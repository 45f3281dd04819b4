"""With one key on a third of the rows, shuffle partitions must stay roughly balanced."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestloom.catalogue import PERSON_LINKS, MOVIES, build_movies
from nestloom.operators import skew, source_audit
from nestloom.operators.changes import dirty_ids, fanout, get_linked_changes
from nestloom.operators.nesting import flatten_links
from nestloom.operators.skew import hot_keys, most_frequent, salted_join
from nestloom.plans.sync import run_cycle
from nestloom.queries.custom import build_order_ids
from tests.support import get_executed_plan, june, collect_rows

NUM_PARTITIONS = 24
NUM_LINKS = 60_000


def get_max_partition_rows(df: DataFrame) -> int:
    return max(Counter(collect_rows(df.select(F.spark_partition_id()))).values())


@pytest.fixture
def skewed(spark, configure, many_partitions):
    """Tables where one person, one film and one genre each have a third of the links. AQE skew joins are disabled."""
    configure(
        {
            "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )

    def skewed_key_expr(hot_remainder: int, cardinality: int, column: str) -> str:
        return f"md5(string(if(id % 3 = {hot_remainder}, 0, id % {cardinality}))) AS {column}"

    def make_entity_df(column: str) -> DataFrame:
        return spark.range(10_000).selectExpr(
            "md5(string(id)) AS id", f"'' AS {column}"
        )

    links = spark.range(NUM_LINKS)
    film_key = skewed_key_expr(0, 9973, "film_work_id")
    return {
        "film_work": make_entity_df("title"),
        "person": make_entity_df("full_name"),
        "genre": make_entity_df("name"),
        "person_film_work": links.selectExpr(
            film_key, skewed_key_expr(1, 9967, "person_id"), "'actor' AS role"
        ),
        "genre_film_work": links.selectExpr(
            film_key, skewed_key_expr(1, 9949, "genre_id")
        ),
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, many_partitions, how):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END AS key"
    )
    skewed_df = spark.range(2000).selectExpr(key_expr, "id % 3 AS part", "id AS row")
    lookup_df = spark.range(1500).selectExpr(
        "nullif(id % 1000, 0) AS key", "id % 2 AS part", "id AS value"
    )
    join_keys = ["key", "part"]
    assert set(hot_keys(skewed_df, "key")) == {7, -1, None}
    assert collect_rows(
        salted_join(skewed_df, lookup_df, join_keys, how)
    ) == collect_rows(skewed_df.join(lookup_df, join_keys, how))


def test_salted_join_distributes_hot_key(skewed):
    links = skewed["person_film_work"]
    persons = skewed["person"].toDF("person_id", "name")
    assert get_max_partition_rows(links.join(persons, "person_id")) > NUM_LINKS / 3
    assert (
        get_max_partition_rows(salted_join(links, persons, "person_id"))
        < 2 * NUM_LINKS / NUM_PARTITIONS
    )


def test_duplicate_links_are_distributed_in_both_joins(spark, skewed):
    key_expr = "md5(string(if(id % 3 = 0, 0, id % 9973)))"
    links = spark.range(NUM_LINKS, numPartitions=1).selectExpr(
        f"{key_expr} AS film_work_id", f"{key_expr} AS person_id"
    )
    persons = skewed["person"].toDF("person_id", "name")
    assert (
        get_max_partition_rows(salted_join(links, persons, "person_id"))
        < 2 * NUM_LINKS / NUM_PARTITIONS
    )
    assert (
        get_max_partition_rows(
            flatten_links(skewed["film_work"], links, skewed["person"], PERSON_LINKS)
        )
        < 2 * NUM_LINKS / NUM_PARTITIONS
    )


def test_skewed_customer_orders_use_salted_join(spark, skewed):
    orders = spark.range(NUM_LINKS).selectExpr(
        "id AS o_orderkey", "if(id % 3 = 0, 0, id % 9973) AS o_custkey"
    )
    source = {
        "orders": orders,
        "customer": spark.range(9973).selectExpr("id AS c_custkey", "'' AS c_name"),
    }
    assert re.search(
        r"Join \[o_custkey#\d+L, _salt",
        get_executed_plan(build_order_ids(source, spark.range(5000))),
    )


def test_hot_key_detection_finds_all_hot_keys(spark, configure):
    configure({"spark.sql.shuffle.partitions": "200"})
    assert (
        len(hot_keys(spark.range(NUM_LINKS).selectExpr("id % 500 AS key"), "key"))
        == 500
    )


def test_cycle_sketches_each_link_column_once(
    source, target, marks, many_partitions, monkeypatch
):
    sketched_keys = []
    monkeypatch.setattr(
        skew,
        "most_frequent",
        lambda key, *args: sketched_keys.append(key) or most_frequent(key, *args),
    )
    marks.save(dict.fromkeys(["film_work", "person", "genre"], june(2)))
    run_cycle(source, target, marks)
    assert len(sketched_keys) == 4


def test_small_lookup_table_skips_hot_key_detection(source, monkeypatch):
    monkeypatch.delattr("nestloom.operators.skew.hot_keys")
    assert "BroadcastHashJoin" in get_executed_plan(build_movies(source))


@pytest.mark.parametrize(
    "job",
    [
        build_movies,
        lambda source: get_linked_changes(source, MOVIES, source),
        lambda source: dirty_ids(source, MOVIES, source),
        lambda source: fanout(source, MOVIES),
        lambda source: flatten_links(
            source["film_work"],
            source[PERSON_LINKS.table],
            source["person"],
            PERSON_LINKS,
        ),
        source_audit.faulty_links,
    ],
    ids=["movies", "causes", "dirty_ids", "fanout", "flatten", "audit"],
)
def test_link_tables_use_salted_joins(skewed, job):
    join_keys = re.findall(r"Join \[(.*?)\]", get_executed_plan(job(skewed)))
    link_join_keys = [keys for keys in join_keys if not re.fullmatch(r"id#\d+", keys)]
    assert len(link_join_keys) >= 2 and all("_salt" in keys for keys in link_join_keys)
