"""Full-text search, faceting and pagination over the stored movies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestloom.catalogue import PERSON_LIST_FIELDS, open_catalogue
from nestloom.frames import create_literal_df, repartition_small_file
from nestloom.operators import browsing, search
from nestloom.operators.analysis import unpivot_text_columns
from nestloom.operators.nesting import unnest

SEARCH_FIELDS = ("title", "description")
SEARCHES = (
    "running dogs",
    "the dark river",
    "captain's lost letters",
    "тайны старого города",
    "Zzyq",
)
PHRASES = ("dark river", "running dogs", "secret of the island", "тайна старого города")
NAMES = ("Marvek Dorlund", "tolina", "Вельмар Дражмолов", "unknown persons")


def _create_searches_df(spark: SparkSession, search_texts: Sequence[str]) -> DataFrame:
    return create_literal_df(
        spark, [(text,) for text in dict.fromkeys(search_texts)], "search_text string"
    )


def ranked_search(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES
) -> DataFrame:
    """Return the top ten movies for each search query, ranked by title and description relevance."""
    source = open_catalogue(spark, data_dir)
    texts_df = unpivot_text_columns(source["stored_movies"], SEARCH_FIELDS)
    return search.ranked_search(
        texts_df, _create_searches_df(spark, searches), source["stop_words"]
    )


def phrase_search(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = PHRASES
) -> DataFrame:
    """Find the titles and descriptions that contain each phrase, matching on stems and token positions."""
    source = open_catalogue(spark, data_dir)
    texts_df = unpivot_text_columns(source["stored_movies"], SEARCH_FIELDS)
    matches_df = search.phrase_search(
        texts_df, _create_searches_df(spark, phrases), source["stop_words"]
    )
    return matches_df.withColumnRenamed("search_text", "phrase")


def nested_search(
    spark: SparkSession, data_dir: str, names: Sequence[str] = NAMES
) -> DataFrame:
    """Find the credits in which a single person's name matches all terms of a search query."""
    source = open_catalogue(spark, data_dir)
    name_col = F.col("child_name")
    persons_df = unnest(
        repartition_small_file(source["stored_movies"]), PERSON_LIST_FIELDS
    ).select(
        "id",
        "list_name",
        F.col("child_id").alias("person_id"),
        name_col.alias("person_name"),
        name_col.alias("text"),
    )
    return search.match_all_terms(
        persons_df, _create_searches_df(spark, names), source["stop_words"]
    )


def genre_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies by genre and rating band."""
    return browsing.compute_genre_facets(
        open_catalogue(spark, data_dir)["stored_movies"]
    )


def title_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all movies with row and page numbers assigned in exact title order."""
    return browsing.paginate_by_title(open_catalogue(spark, data_dir)["stored_movies"])
