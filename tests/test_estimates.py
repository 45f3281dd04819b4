"""Compare sketches with exact counts, and evaluate models on held-out films or against brute-force search."""

import bisect
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from nestloom.catalogue import open_catalogue
from nestloom.functions.timestamps import utc
from nestloom.learning import related
from nestloom.learning.genres import suggest_genres
from nestloom.learning.ratings import estimate_ratings
from nestloom.operators.sketches import estimate_delay_quantiles, find_hot_ids
from nestloom.queries import estimates
from nestloom.queries.documents_sql import SOURCE_ROWS
from nestloom.queries.text_sql import ANALYZE_DOCUMENTS_SQL
from tests.odd_catalogue import HIGH_UUID
from tests.support import collect_rows, run_sql, uid, write_tables


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, data_root, source, tmp_path) -> str:
    folders = {
        "sample": str(data_root / "sf0.1"),
        "odd": source.folder,
        "empty": write_tables(tmp_path / "empty", {}),
    }
    return folders[request.param]


def assert_close(
    actual: list[tuple], expected: list[tuple], num_approx_cols: int
) -> None:
    """Assert that the last ``num_approx_cols`` columns match within 5% or ±2, and the rest match exactly."""
    assert [row[:-num_approx_cols] for row in actual] == [
        row[:-num_approx_cols] for row in expected
    ]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[-num_approx_cols:] == pytest.approx(
            expected_row[-num_approx_cols:], rel=0.05, abs=2
        )


def test_daily_dirty_films(spark, folder):
    exact_sql = f"""
    WITH {SOURCE_ROWS},
    days(d, film_id) AS (
        SELECT (received_at AT TIME ZONE 'UTC')::DATE, film_id FROM change_feed JOIN films_of USING (source_table, id)
    )
    SELECT d, count(DISTINCT film_id), (SELECT count(DISTINCT film_id) FROM days e WHERE e.d <= days.d)
    FROM days GROUP BY d
    """
    assert_close(
        collect_rows(estimates.approx_daily_dirty_films(spark, folder)),
        collect_rows(run_sql(folder, exact_sql)),
        2,
    )


def test_vocabulary_sizes(spark, folder):
    exact_sql = f"""
    SELECT index_name, coalesce(field, '*'), count(*), count(DISTINCT term)
    FROM ({ANALYZE_DOCUMENTS_SQL}) GROUP BY index_name, ROLLUP (field)
    """
    assert_close(
        collect_rows(estimates.approx_vocabulary_sizes(spark, folder)),
        collect_rows(run_sql(folder, exact_sql)),
        1,
    )


def test_hot_ids(spark, folder):
    events = collect_rows(run_sql(folder, "SELECT source_table, id FROM change_feed"))
    counts = Counter(events)
    totals = Counter(table for table, _ in events)
    hot_ids = collect_rows(estimates.approx_hot_ids(spark, folder))
    assert {row[:2] for row in hot_ids} >= {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    }
    for table, row_id, estimate, total in hot_ids:
        assert total == totals[table]
        assert (
            counts[table, row_id]
            >= 0.005 * total
            >= abs(estimate - counts[table, row_id])
        )


def test_hot_ids_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 210 = 1 THEN 'warm' ELSE string(id) END AS id"
    [(_, row_id, estimate, _)] = collect_rows(
        find_hot_ids(spark.range(400_000).selectExpr("'t' AS source_table", id_expr))
    )
    assert (row_id, estimate) == ("hot", pytest.approx(4000, abs=400))


def test_delay_quantiles(spark, folder):
    exact_sql = """
    SELECT source_table, list_sort(list(epoch_us(received_at) - epoch_us(modified)))
    FROM (SELECT DISTINCT * FROM change_feed) WHERE modified IS NOT NULL GROUP BY source_table
    """
    delays = dict(collect_rows(run_sql(folder, exact_sql)))
    quantiles = collect_rows(estimates.approx_feed_delay_quantiles(spark, folder))
    assert len(quantiles) == 4 * len(delays)
    for table, percentile, count, delay in quantiles:
        min_rank = bisect.bisect_left(delays[table], delay) + 1
        max_rank = bisect.bisect_right(delays[table], delay)
        tolerance = 0.002 * count + 1
        assert count == len(delays[table])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )


def test_very_large_delay_keeps_microsecond_precision(source):
    source.put(
        "change_feed",
        (99, "ancient", uid("f1"), utc(1, 1, 3), utc(2024, 6, 22, 0, 0, 0, 123_457)),
    )
    quantiles_df = estimate_delay_quantiles(source["change_feed"], [50]).filter(
        "source_table = 'ancient'"
    )
    delay_micros = (utc(2024, 6, 22) - utc(1, 1, 3)).days * 86_400_000_000 + 123_457
    assert collect_rows(quantiles_df) == [("ancient", 50, 1, delay_micros)]


def test_unused_genres_do_not_affect_suggestions(spark, data_root):
    catalogue = open_catalogue(spark, str(data_root / "sf0.01"))
    source = {
        name: catalogue[name] for name in ("film_work", "genre", "genre_film_work")
    }
    padded_genres_df = source["genre"].unionByName(
        spark.range(5000).selectExpr("md5(string(id)) AS id"), allowMissingColumns=True
    )
    assert collect_rows(
        suggest_genres(source | {"genre": padded_genres_df})
    ) == collect_rows(suggest_genres(source))


def test_genre_suggestions_beat_majority_class_baseline(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = set(
        collect_rows(
            run_sql(
                folder,
                "SELECT film_work_id, id FROM genre_film_work JOIN genre ON id = genre_id",
            )
        )
    )
    predictions = collect_rows(estimates.genre_suggestions(spark, folder))
    train_ids = {film for film, split, _ in predictions if split == "train"}
    [(majority_genre, _)] = Counter(
        genre for film, genre in labels if film in train_ids
    ).most_common(1)
    test_predictions = [
        (film, genre) for film, split, genre in predictions if split == "test"
    ]
    gains = [
        ((film, genre) in labels) - ((film, majority_genre) in labels)
        for film, genre in test_predictions
    ]
    assert np.mean(gains) >= 0.4


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_rating_estimates_beat_mean_baseline(spark, data_root, scale):
    rows = collect_rows(estimates.rating_estimates(spark, str(data_root / scale)))
    train_mean = np.mean([rating for _, split, rating, _ in rows if split == "train"])
    ratings, predictions = np.array([row[2:] for row in rows if row[1] == "test"]).T
    assert math.dist(ratings, predictions) <= 0.8 * np.linalg.norm(ratings - train_mean)
    assert all(0 <= row[3] <= 10 for row in rows)


@pytest.mark.parametrize(
    ("model", "other_label"),
    [(suggest_genres, (1.0, "g4")), (estimate_ratings, (9.0, "g1"))],
)
def test_held_out_labels_do_not_leak_into_predictions(source, model, other_label):
    train_ids = [f"e{uid(f'f{n}')[1:]}" for n in range(4)]
    films = [
        (film, "Star" if n % 2 else "Road", None, 2.0 + n, None, None)
        for n, film in enumerate(train_ids)
    ]
    source.put("film_work", *films)
    source.put(
        "genre_film_work",
        *((film, uid(f"g{1 + n % 2}")) for n, film in enumerate(train_ids)),
    )
    predictions = []
    for rating, genre in ((1.0, "g1"), other_label):
        source.put("film_work", (uid("f1"), "Star", None, rating, 90, None))
        source.put("genre_film_work", (uid("f1"), uid(genre)))
        predictions.append({row[0]: row[-1] for row in collect_rows(model(source))})
    assert len(predictions[0]) == len(source.rows["film_work"])
    assert None not in predictions[0].values()
    assert predictions[0] == pytest.approx(predictions[1])


@pytest.mark.parametrize(
    ("model", "fallback"), [(suggest_genres, None), (estimate_ratings, 0.0)]
)
def test_returns_fallback_for_empty_training_set(source, model, fallback):
    source.delete("film_work", HIGH_UUID)
    assert [row[-1] for row in collect_rows(model(source))] == [fallback] * len(
        source.rows["film_work"]
    )


def test_trains_on_single_film_without_text(source):
    source.put("film_work", (HIGH_UUID, None, None, 4.0, None, None))
    source.put("genre_film_work", (HIGH_UUID, uid("g2")))
    assert {row[-1] for row in collect_rows(suggest_genres(source))} == {uid("g2")}
    assert {row[-1] for row in collect_rows(estimate_ratings(source))} == {4.0}


def test_related_movies_against_brute_force_search(spark, data_root):
    source = open_catalogue(spark, str(data_root / "sf0.1"))
    vectors_df = related.embed_movies(source["stored_movies"], source["stop_words"])
    ids, topics, casts = zip(*collect_rows(vectors_df))
    similarity = (1 - related.CAST_WEIGHT) * np.array(topics) @ np.array(topics).T
    weights_by_person = defaultdict(dict)
    for index, cast in enumerate(casts):
        for person, weight in cast:
            weights_by_person[person][index] = weight
    for weights in weights_by_person.values():
        indices = list(weights)
        values = list(weights.values())
        similarity[np.ix_(indices, indices)] += related.CAST_WEIGHT * np.outer(
            values, values
        )
    np.fill_diagonal(similarity, -np.inf)

    index_by_id = {movie_id: index for index, movie_id in enumerate(ids)}
    # A movie's initial blocks cover 1/14 of the other movies.
    neighbours = collect_rows(
        related.find_nearest_neighbours(vectors_df, count=10, orders=4, block_size=100)
    )
    query_idx, neighbour_idx = (
        np.array([index_by_id[row[column]] for row in neighbours]) for column in (0, 2)
    )
    assert len(set(zip(query_idx, neighbour_idx))) == len(neighbours) == 10 * len(ids)
    assert [row[3] for row in neighbours] == pytest.approx(
        similarity[query_idx, neighbour_idx], abs=1e-4
    )
    tenth_best = np.sort(similarity, axis=1)[:, -10]
    assert (
        np.mean(similarity[query_idx, neighbour_idx] >= tenth_best[query_idx] - 1e-6)
        >= 0.9
    )

    genres = dict(
        collect_rows(
            source["stored_movies"].select("id", F.col("genre.id").alias("genres"))
        )
    )
    assert (
        np.mean(
            [
                bool(set(genres[row[0]]) & set(genres[row[2]]))
                for row in neighbours
                if genres[row[0]]
            ]
        )
        >= 0.9
    )


def test_related_movies_do_not_depend_on_partition_count(
    spark, data_root, configure, many_partitions
):
    source = open_catalogue(spark, str(data_root / "sf0.01"))
    results = []
    for num_partitions in (1, 16):
        configure({"spark.sql.shuffle.partitions": str(num_partitions)})
        related_df = related.related_movies(
            source["stored_movies"], source["stop_words"], orders=4, block_size=100
        )
        results.append(collect_rows(related_df))
    assert results[0] == results[1]


def test_related_movies_on_edge_case_and_empty_tables(spark, source, tmp_path):
    neighbours = collect_rows(estimates.related_movies(spark, source.folder))
    assert Counter(row[0] for row in neighbours) == {
        row[0]: 3 for row in source.rows["stored_movies"]
    }
    assert [row[2] for row in neighbours if row[:2] == (uid("f1"), 1)] == [uid("f3")]
    assert (
        collect_rows(
            estimates.related_movies(spark, write_tables(tmp_path / "empty", {}))
        )
        == []
    )
