"""Shared helpers for the film models: train/test splitting and text tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestloom.functions.tokens import lower_case, words


def assign_train_test_split(has_label: Column, unlabelled_split: str) -> Column:
    """Assign labelled films to 'test' if their id starts with 0, 1 or 2 (about 20%), and to 'train' otherwise."""
    is_test = F.substring("id", 1, 1).isin("0", "1", "2")
    return (
        F.when(has_label, F.when(is_test, "test").otherwise("train"))
        .otherwise(unlabelled_split)
        .alias("split")
    )


def tokenize_film_text() -> Column:
    """Split a film's full title and description into lowercase words."""
    return words(lower_case(F.concat_ws(" ", "title", "description")))
