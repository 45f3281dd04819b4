"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` contains the
``documents`` and ``labels`` tables. All stages but the last preserve the input columns. From the second stage on,
rows with a null id are dropped and rows are deduplicated by id; see the operators for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestloom.frames import repartition_small_file, make_unique_name
from nestloom.llm import queries
from nestloom.llm.batches import limit_batch_size, small_batches
from nestloom.llm.line_dedup import remove_repeated_lines
from nestloom.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from nestloom.llm.rows import filter_by_ids, deduplicate_by_key
from nestloom.workspace import IterationState


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled ones. Each row is scored independently.

    Scoring is lazy, so the Arrow batch size limit stays set on the session.
    """
    limit_batch_size(spark)
    model = queries.toxicity_model(
        queries.read_table(spark, sf_dir, "documents"), sf_dir
    )
    return repartition_small_file(docs).filter(
        model.score(F.col("text")) < queries.TOXIC_FROM
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated line sequences, keeping the first occurrence, and drop documents left blank as a result."""
    removed_count_col = make_unique_name("lines_removed", docs.columns)
    deduped_df = remove_repeated_lines(docs, count_as=removed_count_col)
    return deduped_df.filter(
        (F.col(removed_count_col) == 0) | F.col("text").rlike(r"\S")
    ).drop(removed_count_col)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (at least 80% overlap in five-word shingles), keeping the smallest id in each group."""
    with small_batches(spark):
        return drop_near_duplicates(
            docs, SimilarityConfig(shingle_words=5, min_percent=80)
        )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, downweighting large sources, languages and topics."""
    sampled_ids = (
        queries.sample_mixture(docs).filter(F.col("copies") > 0).select("doc_id")
    )
    return filter_by_ids(
        deduplicate_by_key(docs, "doc_id", "text"), "doc_id", sampled_ids
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack related ones together. Return one row per chunk, with its token ids."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    state = IterationState()
    with small_batches(spark):
        for _, stage in STAGES:
            docs = state.advance(stage(spark, docs, sf_dir))
    return docs
