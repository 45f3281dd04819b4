"""Queries that run each operator on a directory of Parquet tables with production settings.

The tables are ``documents``, ``labels``, ``embeddings`` and ``pages``. Every query takes ``(spark, data_dir)``
and writes only to new directories under ``spark.checkpoint.dir``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestloom.frames import repartition_small_file
from nestloom.llm import impact_search, warc
from nestloom.llm.embedding_dedup import embedding_duplicates
from nestloom.llm.line_dedup import remove_repeated_lines
from nestloom.llm.mixing import MarginalTarget, with_mixture_attributes, mix
from nestloom.llm.near_dedup import SimilarityConfig, near_duplicates
from nestloom.llm.packing import pack_documents
from nestloom.llm.quality import fit_quality_model
from nestloom.llm.toxicity import ToxicityModel, fit_toxicity_model
from nestloom.workspace import new_shared_path

GOOD_FROM = 0.3
TOXIC_FROM = 0.7
TOKENIZER_NAME = "byte_bpe_50k.json"
# Downweight large sources strongly, and large languages and topics mildly.
MIXTURE = (
    MarginalTarget("source", exponent=0.5),
    MarginalTarget("lang", exponent=0.7),
    MarginalTarget("topic", exponent=0.7),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a fifth of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predict_held_out(documents, held_out, model.score(F.col("text")), GOOD_FROM)


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus, and count the lines removed from each document."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, holding out a third of them."""
    return fit_toxicity_model(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(
            _assign_fold(3) != 1
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic from its highest-scoring window."""
    documents = read_table(spark, data_dir, "documents")
    return _predict_held_out(
        documents,
        _assign_fold(3) == 1,
        toxicity_model(documents, data_dir).score(F.col("text")),
        TOXIC_FROM,
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top five others by inner product, after integer quantisation (scale 256)."""
    quantized = impact_search.quantize_vector(F.col("embedding"), 256)
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("vector")
    )
    index = impact_search.build_index(vectors, "vec_id", "vector")
    queries = vectors.filter(F.col("vec_id") % 50 == 0)
    results = impact_search.search(
        index, queries, "vec_id", "vector", k=5, skip_own_id=True
    )
    return results.withColumnRenamed("id", "vec_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using Jaccard similarity >= 0.8 on four-word shingles."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, min_percent=80),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with payload deduplication, then read the archive back and list its records."""
    archive_dir = str(new_shared_path(spark, "archive"))
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.list_archive_records(warc.read_archive(spark, archive_dir))


def sample_mixture(documents: DataFrame) -> DataFrame:
    """Sample half the tokens according to ``MIXTURE``, returning each document's sampling probability and outcome."""
    return mix(
        with_mixture_attributes(repartition_small_file(documents), ["source", "lang"]),
        MIXTURE,
        token_share=0.5,
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`sample_mixture` on all documents. Rows with ``copies`` > 0 make up the sample."""
    return sample_mixture(read_table(spark, data_dir, "documents"))


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack 1024-token sequences with the tokenizer in ``TOKENIZER_DIR``, adding a CRC-32 of each piece's token ids."""
    pieces = pack_documents(
        documents,
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
        window=1024,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents together and return the sequence and offset of each document piece."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate cluster and its number of neighbours with cosine similarity >= 0.9."""
    return embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _predict_held_out(
    documents: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = repartition_small_file(documents).select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
