"""Sketch-based estimates for capacity planning, and ML predictions for missing catalogue values."""

from pyspark.sql import DataFrame, SparkSession

from nestloom.catalogue import MOVIES, open_catalogue
from nestloom.learning import genres, ratings, related
from nestloom.operators import sketches
from nestloom.operators.analysis import analyze
from nestloom.queries.text import read_stored_texts

DELAY_PERCENTILES = (50, 90, 95, 99)


def approx_daily_dirty_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct films affected by change events."""
    source = open_catalogue(spark, data_dir)
    estimates_df = sketches.estimate_daily_dirty_documents(
        source, MOVIES, source["change_feed"]
    )
    return estimates_df.toDF("feed_day", "films", "films_to_date")


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per text field and per collection."""
    source = open_catalogue(spark, data_dir)
    return sketches.estimate_vocabulary_sizes(
        analyze(read_stored_texts(source), source["stop_words"])
    )


def approx_hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids that account for at least 1% of their table's change events."""
    return sketches.find_hot_ids(open_catalogue(spark, data_dir)["change_feed"])


def approx_feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of change event arrival delay per table, to help choose a lookback window."""
    return sketches.estimate_delay_quantiles(
        open_catalogue(spark, data_dir)["change_feed"], DELAY_PERCENTILES
    )


def genre_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict one genre for each film from its text."""
    return genres.suggest_genres(open_catalogue(spark, data_dir))


def rating_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a rating for each film, so unrated films do not have to default to 0.0."""
    return ratings.estimate_ratings(open_catalogue(spark, data_dir))


def related_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar movies for each stored movie, by subject and cast."""
    source = open_catalogue(spark, data_dir)
    return related.related_movies(source["stored_movies"], source["stop_words"])
