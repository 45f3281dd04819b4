"""Tests for the built-in queries and the corpus pipeline, using sample tables and small synthetic tables."""

import random
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nestloom.llm import queries, queries_sql
from nestloom.workspace import materialize
from tests.llm.support import generate_words, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, frame, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
CLASSIFIERS = [
    (queries.quality_scores, "quality", 5, 0, 0.3),
    (queries.toxicity_scores, "toxic", 3, 1, 0.7),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.top_inner_products, queries_sql.TOP_INNER_PRODUCTS_SQL),
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS_SQL),
    ],
    ids=["search", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.sql(
                f"CREATE VIEW {table} AS FROM '{data_root}/sf0.01/{table}.parquet'"
            )
        expected = conn.sql(sql).to_arrow_table()
    actual = query(spark, str(data_root / "sf0.01")).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("query", "column", "folds", "fold", "threshold"),
    CLASSIFIERS,
    ids=["quality", "toxicity"],
)
def test_held_out_accuracy(spark, data_root, query, column, folds, fold, threshold):
    predictions = collect_rows(query(spark, str(data_root / "sf0.1")))
    labels = dict(
        collect_rows(
            pq.read_table(
                data_root / "sf0.1" / "labels.parquet", columns=["doc_id", column]
            )
        )
    )
    assert len(predictions) == 10_000
    for doc_id, is_held_out, score, predicted in predictions:
        assert (is_held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % folds == fold,
            score >= threshold,
        )
    outcomes = np.array(
        [(labels[row[0]], row[3]) for row in predictions if row[1] and row[0] in labels]
    )
    assert (outcomes[:, 0] == outcomes[:, 1]).mean() >= 0.95
    assert (
        min((outcomes[outcomes[:, 0] == label, 1] == label).mean() for label in (0, 1))
        >= 0.8
    )


@pytest.mark.parametrize("classifier", CLASSIFIERS, ids=["quality", "toxicity"])
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, data_root, tmp_path, classifier
):
    (query, column, folds, fold, _), data_dir = classifier, str(data_root / "sf0.001")
    documents, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % folds == fold
    flipped_label = F.when(is_held_out, 1 - F.col(column)).otherwise(F.col(column))
    labels.withColumn(column, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    documents.select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_rows(query(spark, str(tmp_path))) == collect_rows(
        query(spark, data_dir)
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(25)
    words = generate_words(500)
    texts = {
        n: generate_text(rng, words, 70) + (" xqwyj" if n % 5 == 0 else "")
        for n in range(400)
    }
    texts |= {
        401: texts[1],
        402: f"{texts[2]}\nsomething new",
        403: f"{texts[3]} more",
        404: None,
        406: "",
    }
    rows = [
        (n, text, rng.choice(["en", None]), rng.choice("aab"), len(text or ""))
        for n, text in texts.items()
    ]
    with_conflicting_columns(
        frame(spark, [*rows, rows[4]], DOCUMENTS_SCHEMA)
    ).write.parquet(str(tmp_path / "documents.parquet"))
    frame(
        spark, [(n, 1, int(n % 5 == 0)) for n in range(300)], LABELS_SCHEMA
    ).write.parquet(str(tmp_path / "labels.parquet"))

    results = [queries.read_table(spark, str(tmp_path), "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    raw, non_toxic, deduped, near_deduped, sampled, packed = (
        {n for (n,) in collect_rows(df.select("doc_id"))} for df in results
    )
    assert raw - non_toxic == set(range(0, 400, 5))
    assert (non_toxic - deduped, deduped - near_deduped) == ({401}, {403})
    assert collect_rows(
        results[3].filter("doc_id = 402").select("text", "n_chars")
    ) == [("something new", 13)]
    assert sampled < near_deduped and 0.4 < len(sampled) / len(near_deduped) < 0.6
    assert packed == sampled
    assert all(
        zlib.crc32(ids) == checksum
        for ids, checksum in collect_rows(results[-1].select("token_ids", "ids_crc32"))
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    frame(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    frame(spark, [], LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
