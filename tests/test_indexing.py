"""Token aggregation tasks must stay bounded in size as collections grow."""

import re

import pytest
from pyspark.sql import DataFrame

from nestloom.operators import indexing
from nestloom.workspace import materialize
from tests.support import get_executed_plan, frame


@pytest.fixture
def stop_words(spark) -> DataFrame:
    return frame(spark, [("the", "english")], "word string, lang string")


@pytest.fixture
def texts(spark, monkeypatch) -> DataFrame:
    """Return texts backed by files large enough to need more than two tasks per core."""
    monkeypatch.setattr(indexing, "FILE_BYTES_PER_TASK", 2000)
    range_df = spark.range(100 * spark.sparkContext.defaultParallelism, numPartitions=1)
    columns = [
        "'movies' AS index_name",
        "md5(string(id)) AS id",
        "'title' AS field",
        "0 AS ord",
    ]
    return materialize(range_df.selectExpr(*columns, "md5(string(-id)) AS text"))


def assert_tasks_scale_with_files(df: DataFrame) -> None:
    (num_partitions,) = re.findall(
        r"hashpartitioning\(id#\d+, (\d+)\), REPARTITION_BY_NUM", get_executed_plan(df)
    )
    assert int(num_partitions) > 2 * df.sparkSession.sparkContext.defaultParallelism


def test_term_counts_have_bounded_task_size(texts, stop_words, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        indexing, "materialize", lambda df: captured_dfs.append(df) or df
    )
    indexing.build_term_dictionary(texts, stop_words)
    assert_tasks_scale_with_files(*captured_dfs)


def test_postings_have_bounded_task_size(texts, stop_words):
    assert_tasks_scale_with_files(indexing.postings(texts, stop_words))


def test_postings_have_bounded_task_size_for_highly_compressed_input(spark, stop_words):
    columns = [
        "'movies' AS index_name",
        "string(id) AS id",
        "'description' AS field",
        "0 AS ord",
    ]
    # 20 MB of synthetic text that compresses to a few kilobytes on disk.
    texts_df = materialize(
        spark.range(1000, numPartitions=1).selectExpr(
            *columns, "rpad('the red reds', 20000) AS text"
        )
    )
    postings_df = indexing.postings(texts_df, stop_words)
    (num_partitions,) = re.findall(
        r"hashpartitioning\(id#\d+, (\d+)\), REPARTITION_BY_NUM",
        get_executed_plan(postings_df),
    )
    assert int(num_partitions) >= 10
    assert [
        tuple(row) for row in postings_df.groupBy("term", "term_freq").count().collect()
    ] == [("red", 2, 1000)]


def test_frequency_changes_have_bounded_task_size(texts, stop_words):
    old_df = texts.filter("id < '8'")
    new_df = texts.filter("id >= '4'")
    assert_tasks_scale_with_files(
        indexing.frequency_changes(old_df, new_df, stop_words)
    )
