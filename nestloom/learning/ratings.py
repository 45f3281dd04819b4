"""Estimate a film's rating from its genres, length, words and people.

Each feature is target-encoded using the mean rating of the training films that have it. The encodings
are averaged per film and feature type, and a linear regression weights the four types. Encodings are
stored in DataFrames, so feature cardinality is not limited by model size.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestloom.catalogue import read_movie_genres, read_displayed_credits
from nestloom.frames import repartition_small_file, union_tagged
from nestloom.learning.features import tokenize_film_text, assign_train_test_split
from nestloom.model import Source
from nestloom.operators.skew import join_by_frequency
from nestloom.workspace import materialize

FEATURE_TYPES = ["genre", "length", "word", "person"]
LENGTH_BUCKET_MINUTES = 20
MAX_LENGTH_BUCKET = 12

# Smooth each feature's mean with this many pseudo-observations of the global mean, to avoid overfitting rare features.
PRIOR_FILMS = 10
RIDGE_PENALTY = 1e-3


def estimate_ratings(source: Source) -> DataFrame:
    """Return ``(id, split, rating, estimate)`` for every film, using a model fitted on the 'train' split only."""
    films = source["film_work"].withColumn(
        "split", assign_train_test_split(F.col("rating") != 0, "unrated")
    )
    is_train = F.col("split") == "train"
    mean_rating = films.filter(is_train).agg(F.avg("rating")).first()[0]
    if mean_rating is None:
        return films.select("id", "split", "rating", F.lit(0.0).alias("estimate"))

    films = films.withColumn("excess", F.when(is_train, F.col("rating") - mean_rating))
    encoded = (
        films.select("id", "split", "rating")
        .join(_target_encode(_extract_features(source, films)), "id", "left")
        .fillna(0, FEATURE_TYPES)
    )
    examples = VectorAssembler(inputCols=FEATURE_TYPES, outputCol="features").transform(
        materialize(encoded)
    )
    estimator = LinearRegression(
        labelCol="rating", regParam=RIDGE_PENALTY, standardization=False
    )
    model = estimator.fit(examples.filter(is_train))
    estimate = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(10.0))
    return model.transform(examples).select(
        "id", "split", "rating", estimate.alias("estimate")
    )


def _extract_features(source: Source, films: DataFrame) -> DataFrame:
    """Return one ``(id, excess, kind, trait)`` row per film and feature. ``excess`` is null outside the 'train' split."""
    length_bucket = F.least(
        F.floor(F.coalesce("length", F.lit(-1)) / LENGTH_BUCKET_MINUTES),
        F.lit(MAX_LENGTH_BUCKET),
    )

    def hash_feature(feature_type: str, value: Column | str) -> Column:
        return F.xxhash64(F.lit(feature_type), value)

    def extract_link_features(feature_type: str, links: DataFrame) -> DataFrame:
        feature_sets = links.groupBy("id").agg(
            F.collect_set(hash_feature(feature_type, "child_id")).alias("traits")
        )
        return films.join(feature_sets, "id").select(
            "id", "excess", F.explode("traits")
        )

    words = repartition_small_file(films).select(
        "id", "excess", F.explode(F.array_distinct(tokenize_film_text())).alias("word")
    )
    features_by_type = {
        "genre": extract_link_features("genre", read_movie_genres(source)),
        "length": films.select("id", "excess", hash_feature("length", length_bucket)),
        "word": words.select("id", "excess", hash_feature("word", "word")),
        "person": extract_link_features("person", read_displayed_credits(source)),
    }
    renamed = {
        feature_type: df.toDF("id", "excess", "trait")
        for feature_type, df in features_by_type.items()
    }
    return materialize(union_tagged("kind", renamed))


def _target_encode(features: DataFrame) -> DataFrame:
    """Return each film's mean leave-one-out target encoding per feature type, excluding its own rating."""
    train_df = features.filter(F.col("excess").isNotNull())
    totals = materialize(
        train_df.groupBy("trait").agg(
            F.sum("excess").alias("total"), F.count("*").alias("films")
        )
    )
    num_other_films = F.col("films") - F.col("excess").isNotNull().cast("int")
    encoding = F.zeroifnull(
        (F.col("total") - F.zeroifnull("excess")) / (num_other_films + PRIOR_FILMS)
    )
    averages = (
        F.avg(F.when(F.col("kind") == feature_type, encoding)).alias(feature_type)
        for feature_type in FEATURE_TYPES
    )
    return (
        join_by_frequency(features, totals, "trait", "films", "left")
        .groupBy("id")
        .agg(*averages)
    )
