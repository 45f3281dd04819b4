"""Predict a film's genre from its text.

Uses complement naive Bayes (Rennie et al., 2003), which, unlike standard naive Bayes, is not biased
towards the majority class. It trains in one aggregation and predicts without a shuffle.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestloom.catalogue import read_movie_genres
from nestloom.frames import repartition_small_file
from nestloom.learning.features import tokenize_film_text, assign_train_test_split
from nestloom.model import Source
from nestloom.operators.ordering import add_row_numbers
from nestloom.workspace import materialize

WORD_FEATURES = 1 << 15
SMOOTHING = 0.05


def suggest_genres(source: Source) -> DataFrame:
    """Return ``(id, split, genre_id)`` for every film, using a model fitted on the 'train' split only."""
    film_genres = (
        read_movie_genres(source)
        .groupBy("id")
        .agg(F.collect_set("child_id").alias("genres"))
    )
    films = repartition_small_file(
        source["film_work"].select("id", "title", "description")
    ).join(film_genres, "id", "left")
    split = assign_train_test_split(F.col("genres").isNotNull(), "unlabelled")
    films = materialize(_with_features(films).select("id", split, "genres", "features"))

    train_df = films.filter(F.col("split") == "train").select(
        "features",
        F.explode("genres").alias("genre_id"),
        (1 / F.size("genres")).alias("weight"),
    )
    labels = add_row_numbers(
        train_df.select("genre_id").distinct(), ["genre_id"]
    ).select("genre_id", (F.col("row_no") - 1).cast("double").alias("label"))
    if labels.isEmpty():
        return films.select("id", "split", F.lit(None).cast("string").alias("genre_id"))
    estimator = NaiveBayes(
        modelType="complement",
        smoothing=SMOOTHING,
        weightCol="weight",
        predictionCol="suggested",
    )
    model = estimator.fit(train_df.join(labels, "genre_id"))
    return (
        model.transform(films)
        .join(labels, F.col("suggested") == F.col("label"))
        .select("id", "split", "genre_id")
    )


def _with_features(films: DataFrame) -> DataFrame:
    """Add L2-normalized hashed term frequencies. Hashing needs no vocabulary, so the model size is fixed."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=WORD_FEATURES
    )
    term_counts = hashing_tf.transform(films.withColumn("words", tokenize_film_text()))
    return Normalizer(inputCol="counts", outputCol="features").transform(term_counts)
