"""Inverted index structures over analysed text: postings, the term dictionary and incremental updates.

Text is repartitioned by document before analysis. It is far smaller than its token rows, each of
which repeats the id, and subsequent per-document aggregations need no further shuffle.
"""

import math
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestloom.frames import union_tagged
from nestloom.model import Collection
from nestloom.operators.analysis import analyze, extract_text_values
from nestloom.paths import Path
from nestloom.workspace import materialize

FIELD = ["index_name", "field"]
# During aggregation, token rows take roughly 50 times the space of the compressed documents.
FILE_BYTES_PER_TASK = 2 << 20
# Repetitive text compresses very well, so also cap the uncompressed size. Each value adds one word of overhead.
TEXT_BYTES_PER_TASK, VALUE_BYTES = 2 << 20, 8


def extract_collection_texts(collections: Mapping[Collection, DataFrame]) -> DataFrame:
    """Extract ``(index_name, id, field, ord, text)`` from all text fields of the given collections' documents."""
    return union_tagged(
        "index_name",
        {
            collection.name: extract_text_values(df, collection.schema)
            for collection, df in collections.items()
        },
    )


def repartition_by_document(texts: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Repartition by document id, using enough partitions for each task's tokens to fit in memory.

    The partition count is based on input file size, because Spark would size partitions by the
    shuffled text without accounting for its expansion into tokens.
    """
    spark = texts.sparkSession
    num_partitions = math.ceil(
        sum(Path(spark, unquote(file)).size() for file in texts.inputFiles())
        / FILE_BYTES_PER_TASK
    )
    num_partitions = max(num_partitions, min_partitions)
    if num_partitions <= 1:
        return texts.repartition("id")
    return texts.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), "id"
    )


def _repartition_texts_by_document(texts: DataFrame) -> DataFrame:
    """Apply :func:`repartition_by_document` with an additional limit on ``text`` bytes per partition.

    Measuring the text size requires an extra scan of ``texts``.
    """
    (text_bytes,) = texts.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + VALUE_BYTES)
    ).first()
    return repartition_by_document(
        texts, math.ceil((text_bytes or 0) / TEXT_BYTES_PER_TASK)
    )


def postings(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``term_freq`` and the sorted ``(ord, pos)`` positions for each field, term and document."""
    positions = F.sort_array(F.collect_list(F.struct("ord", "pos")))
    # Aggregating with collect_list sorts by the grouping keys, which is much faster with a high-cardinality key first.
    return (
        analyze(_repartition_texts_by_document(texts), stop_words)
        .groupBy("id", "term", *FIELD)
        .agg(positions.alias("positions"))
        .select(
            *FIELD, "term", "id", F.size("positions").alias("term_freq"), "positions"
        )
    )


def inverse_document_frequency(documents: Column, doc_freq: Column) -> Column:
    """Compute the BM25 IDF of a term from the total count of ``documents`` and its document frequency ``doc_freq``."""
    return F.log1p((documents - doc_freq + 0.5) / (doc_freq + 0.5))


def build_term_dictionary(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute ``doc_freq``, ``total_freq`` and ``idf`` per field and term, over documents with terms in that field."""
    # Also count each token under a null term to get the per-field totals in the same pass.
    terms = analyze(_repartition_texts_by_document(texts), stop_words).withColumn(
        "term", F.explode(F.array("term", F.lit(None)))
    )
    term_counts = materialize(
        terms.groupBy(*FIELD, "term", "id")
        .count()
        .groupBy(*FIELD, "term")
        .agg(F.count("*").alias("doc_freq"), F.sum("count").alias("total_freq"))
    )
    field_doc_counts = term_counts.filter(F.col("term").isNull()).select(
        *FIELD, F.col("doc_freq").alias("documents")
    )
    idf = inverse_document_frequency(F.col("documents"), F.col("doc_freq"))
    return (
        term_counts.filter(F.col("term").isNotNull())
        .join(F.broadcast(field_doc_counts), FIELD)
        .select(*term_counts.columns, idf.alias("idf"))
    )


def frequency_changes(
    old_texts: DataFrame, new_texts: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return the postings whose ``old_freq`` and ``new_freq`` differ between two versions of the same documents.

    Unchanged fields are not analysed, and a value present in both versions is analysed only once.
    """
    tagged_texts = _repartition_texts_by_document(
        union_tagged("side", {"old": old_texts, "new": new_texts})
    )
    value_counts = tagged_texts.groupBy(*FIELD, "id", "text").agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in ("old", "new"))
    )
    field_differs = F.max(F.col("old") != F.col("new")).over(
        Window.partitionBy(*FIELD, "id")
    )
    return (
        analyze(
            value_counts.withColumn("differs", field_differs).filter("differs"),
            stop_words,
        )
        .groupBy(*FIELD, "term", "id")
        .agg(
            *(F.sum(side).cast("int").alias(f"{side}_freq") for side in ("old", "new"))
        )
        .filter(F.col("old_freq") != F.col("new_freq"))
    )
