"""Check the shuffle volume of the nearest neighbour search."""

from nestloom.learning import related
from nestloom.operators import skew
from tests.support import frame, collect_rows, get_shuffle_row_counts


def test_block_search_shuffles_vectors_once_per_batch_and_prunes_by_threshold(spark):
    topics_by_movie = {1: [1.0, 0.0], 2: [0.8, 0.6], 3: [0.0, 1.0]}
    rows = [
        (movie, topics + [0.0] * (related.TOPICS - 2), [])
        for movie, topics in topics_by_movie.items()
    ]
    vectors_df = frame(
        spark,
        rows,
        "movie long, topics array<float>, cast array<struct<feature:long,weight:float>>",
    )
    thresholds = {1: 56_000, 2: None, 3: 42_001}
    blocks = list(range(1, 21))
    assignments = [
        (movie, blocks, threshold) for movie, threshold in thresholds.items()
    ]
    pairs_df = related._search_blocks(
        frame(spark, assignments, "movie long, blocks array<long>, floor int"),
        vectors_df,
        2,
        20,
        2,
    )
    assert sorted(row[:3] for row in pairs_df.collect()) == [
        (1, 2, 56_000),
        (2, 1, 56_000),
        (2, 3, 42_000),
    ]
    assert max(get_shuffle_row_counts(pairs_df)) == 3


def test_skew_join_shuffles_only_rows_with_rare_keys(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 20)
    df = spark.range(5000).selectExpr(
        "id", "nullif(if(id % 10 = 0, id, id % 10), 50) AS key"
    )
    lookup_df = frame(
        spark,
        collect_rows(df.filter("key != 60").groupBy("key").count()),
        "key long, count long",
    )
    for how in ("inner", "left"):
        joined_df = skew.join_by_frequency(df, lookup_df, "key", "count", how)
        assert joined_df.collect() and max(get_shuffle_row_counts(joined_df)) <= 500
        assert collect_rows(joined_df) == collect_rows(df.join(lookup_df, "key", how))
