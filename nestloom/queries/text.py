"""Individual text analysis steps, the full analysis pipeline, and the index structures built from it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestloom.catalogue import COLLECTIONS, NESTED_LIST_FIELDS, open_catalogue
from nestloom.frames import repartition_small_file, union_tagged
from nestloom.functions import stemming, tokens
from nestloom.model import Source
from nestloom.operators import analysis, indexing
from nestloom.operators.nesting import unnest
from nestloom.plans.sync import run_cycle
from nestloom.queries.sandbox import Sandbox, read_stored_collections
from nestloom.workspace import materialize, write_table


def _tokenize_films(source: Source) -> DataFrame:
    return analysis.tokenize(
        analysis.unpivot_text_columns(
            repartition_small_file(source["film_work"]), ["title", "description"]
        )
    )


def _map_vocabulary(source: Source, term_expr: Column) -> DataFrame:
    return analysis.vocabulary(_tokenize_films(source)).select(
        "term", term_expr, "occurrences"
    )


def read_stored_texts(source: Source) -> DataFrame:
    """Read every text value from the stored collections."""
    return indexing.extract_collection_texts(
        {
            collection: repartition_small_file(df)
            for collection, df in read_stored_collections(source).items()
        }
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all film titles and descriptions into lowercase tokens with their positions."""
    return _tokenize_films(open_catalogue(spark, data_dir))


def word_boundary_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every text field of the stored collections at Unicode word boundaries, and add token types."""
    tokens_df = analysis.tokenize(
        read_stored_texts(open_catalogue(spark, data_dir)), tokens.word_boundary_tokens
    )
    return tokens_df.withColumn("token_type", tokens.token_type(tokens_df.term))


def blurb_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize foreign-release blurbs in any script as a search server would, and add token types."""
    blurbs_df = repartition_small_file(
        open_catalogue(spark, data_dir)["film_blurbs"]
    ).select("blurb_id", F.col("blurb").alias("text"))
    tokens_df = analysis.tokenize(blurbs_df, tokens.word_boundary_tokens)
    return tokens_df.withColumn("token_type", tokens.token_type(tokens_df.term))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title and description tokens with English and Russian stop words removed."""
    source = open_catalogue(spark, data_dir)
    return analysis.remove_stop_words(_tokenize_films(source), source["stop_words"])


def stem_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and description vocabulary with English stems."""
    return analysis.stem_english(
        _map_vocabulary(open_catalogue(spark, data_dir), F.col("term").alias("stem")),
        "stem",
    )


def strip_possessive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and description vocabulary with English possessive suffixes stripped."""
    return _map_vocabulary(
        open_catalogue(spark, data_dir),
        stemming.strip_possessive(F.col("term")).alias("stripped"),
    )


def stem_russian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and description vocabulary with Russian stems."""
    return _map_vocabulary(
        open_catalogue(spark, data_dir),
        stemming.stem_russian(F.col("term")).alias("stem"),
    )


def analyze_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the terms of every text field of the stored collections, partitioned by collection."""
    sandbox = Sandbox(spark, data_dir)
    terms_df = analysis.analyze(
        read_stored_texts(sandbox.source), sandbox.source["stop_words"]
    )
    return write_table(terms_df, sandbox.folder / "terms", "index_name")


def keyword_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the exact-match keyword values (ids, titles and names) from the stored collections."""
    stored_collections = read_stored_collections(
        open_catalogue(spark, data_dir)
    ).items()
    return union_tagged(
        "index_name",
        {
            collection.name: analysis.extract_keyword_values(df, collection.schema)
            for collection, df in stored_collections
        },
    )


def nested_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the genres and persons nested in the stored movies into one row each."""
    return unnest(open_catalogue(spark, data_dir)["stored_movies"], NESTED_LIST_FIELDS)


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the postings of the stored collections, partitioned by collection and field."""
    sandbox = Sandbox(spark, data_dir)
    texts_df = indexing.extract_collection_texts(
        read_stored_collections(sandbox.source)
    )
    return write_table(
        indexing.postings(texts_df, sandbox.source["stop_words"]),
        sandbox.folder / "postings",
        *indexing.FIELD
    )


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the term dictionary for each field of the stored collections, with frequencies and IDF weights."""
    source = open_catalogue(spark, data_dir)
    return indexing.build_term_dictionary(
        indexing.extract_collection_texts(read_stored_collections(source)),
        source["stop_words"],
    )


def term_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one sync cycle, and write the term frequency changes for the upserted documents."""
    sandbox = Sandbox(spark, data_dir, *COLLECTIONS, copy_marks=True)
    write_results = run_cycle(
        sandbox.source, sandbox.target, sandbox.marks
    ).written.items()
    old_texts_df = indexing.extract_collection_texts(
        {
            collection: materialize(result.replaced())
            for collection, result in write_results
        }
    )
    new_texts_df = indexing.extract_collection_texts(
        {collection: result.documents for collection, result in write_results}
    )
    return write_table(
        indexing.frequency_changes(
            old_texts_df, new_texts_df, sandbox.source["stop_words"]
        ),
        sandbox.folder / "frequency_changes",
    )
