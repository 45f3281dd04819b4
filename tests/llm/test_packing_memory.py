"""Worker and driver memory usage during document preprocessing and packing."""

import pickle
import random
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nestloom.llm import packing, queries, token_ids
from tests.llm.support import generate_words, generate_text, get_tokenizer_path

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_scoring_long_seeds_uses_bounded_memory():
    rng = random.Random(19)
    words = generate_words(4000)
    texts = pa.array(
        [" ".join(words), *(generate_text(rng, words, 200) for _ in range(399))]
    )
    corpus_stats = packing.CorpusStatistics(
        np.full(packing.TERM_BUCKETS, 20, np.float32), 400, 83_800, texts.nbytes
    )
    index = packing.Bm25Index(texts, corpus_stats)
    unused_mask = np.arange(400) > 0
    terms = index.terms_of(0)
    tracemalloc.start()
    try:
        scores = index.scores(
            terms, np.tile(np.arange(len(terms)), 32), [len(terms)] * 32, unused_mask
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 16 << 20
    ranked = np.fromiter(index.neighbours(0, unused_mask), int) - 1
    assert scores[-1, ranked].tolist() == pytest.approx(
        sorted(scores[0], reverse=True), rel=1e-5
    )


def test_worker_evicts_cached_tokenizer_before_search():
    token_ids.worker_encoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    packing._build_query_block(np.uint64([7]), np.int32([0]), [1])
    assert token_ids.worker_encoder.cache_info().currsize == 0


@pytest.mark.parametrize("text", [None, "two words"])
def test_seeds_without_terms_score_zero(text):
    corpus_stats = packing.CorpusStatistics(
        np.full(packing.TERM_BUCKETS, 2, np.float32), 4, 4, 18
    )
    index = packing.Bm25Index(pa.array([text, text], pa.string()), corpus_stats)
    assert index.scores(
        np.uint64([]), np.int32([]), [0], np.ones(2, bool)
    ).tolist() == [[0, 0]]


@pytest.mark.parametrize("step", ["index", "pack_lanes"])
def test_peak_memory_is_under_six_times_shard_size(tmp_path, step):
    rng = random.Random(20)
    words = generate_words(4000)
    ids = np.arange(1200)
    texts = pa.array([generate_text(rng, words, 500) for _ in ids])
    shard = pa.table(
        {
            "id": ids,
            "text": texts,
            "lane": ids % 20,
            "turn": ids,
            "shard": np.zeros_like(ids),
        }
    )
    corpus_stats = packing.CorpusStatistics(
        np.full(packing.TERM_BUCKETS, 20, np.float32), 1200, 600_000, texts.nbytes
    )
    packer = packing._ShardPacker(
        Path(get_tokenizer_path()).read_text(encoding="utf-8"), corpus_stats, 1024, 0
    )
    token_ids.worker_encoder(packer.definition)
    tracemalloc.start()
    try:
        (
            packer.index(tmp_path.as_uri(), shard)
            if step == "index"
            else packer.pack_lanes(shard)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 6 * texts.nbytes


def test_seed_terms_are_not_broadcast_from_driver(spark, monkeypatch):
    broadcast = spark.sparkContext.broadcast
    broadcast_sizes = []

    def spy_broadcast(value):
        # Skip bytes values, which Spark uses internally to broadcast large functions.
        if not isinstance(value, bytes):
            broadcast_sizes.append(len(pickle.dumps(value)))
        return broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    documents = (
        spark.range(4)
        .toDF("doc_id")
        .withColumn("text", F.lit(" ".join(generate_words(4000))))
    )
    packing.pack_documents(documents, get_tokenizer_path(), shard_bytes=80_000)
    assert broadcast_sizes and max(broadcast_sizes) < 4000


@pytest.fixture
def long_documents(spark, configure):
    """Return 12 MB of synthetic text in one partition, with the session configured to fit it in one Arrow batch."""
    configure({ARROW_BATCH_BYTES_KEY: "64m"})
    return spark.range(120, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(concat(id % 9, 'abc '), 20000) AS text"
    )


def test_terms_are_counted_in_small_batches(spark, monkeypatch, long_documents):
    map_in_arrow = type(long_documents).mapInArrow
    batch_sizes = []

    def spy_map_in_arrow(df, func, schema):
        if df.columns == ["text"]:
            sizes_df = map_in_arrow(
                df,
                lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches),
                "n long",
            )
            batch_sizes.extend(row.n for row in sizes_df.collect())
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(long_documents), "mapInArrow", spy_map_in_arrow)
    packing.pack_documents(long_documents, get_tokenizer_path(), shard_bytes=16 << 20)
    assert sum(batch_sizes) > 12_000_000 and max(batch_sizes) < 4 << 20
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "64m"


def test_toxicity_is_scored_in_small_batches(spark, monkeypatch, long_documents):
    is_large_batch = F.arrow_udf(
        lambda texts: pa.repeat(float(texts.nbytes > 4 << 20), len(texts)), "double"
    )
    monkeypatch.setattr(queries, "read_table", lambda *_: long_documents)
    monkeypatch.setattr(
        queries, "toxicity_model", lambda *_: SimpleNamespace(score=is_large_batch)
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    assert corpus_pipeline.run(spark, "").count() == 120
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "64m"
    assert corpus_pipeline.drop_toxic(spark, long_documents, "").count() == 120


def test_rare_term_scores_accumulate_in_order_in_cache_sized_blocks(monkeypatch):
    rng = np.random.default_rng(21)
    query_term_mask = rng.random((1000, 400)) < 0.04
    term_doc_mask = rng.random((400, 300)) < 0.2
    term_doc_mask[:, 60:140] = term_doc_mask[:, 250:] = False
    term_ids, doc_ids = np.nonzero(term_doc_mask)
    weights = rng.random(len(term_ids), np.float32)
    expected = np.zeros((1000, 300), np.float32)
    for term_id, doc_id, weight in zip(term_ids, doc_ids, weights):
        expected[query_term_mask[:, term_id], doc_id] += weight
    block = packing.QueryBlock(
        np.arange(400, dtype=np.uint64),
        np.nonzero(query_term_mask)[1],
        query_term_mask.sum(axis=1),
    )
    add, buffer_sizes = np.add, []

    def spy_add_at(scores, *args):
        buffer_sizes.append(scores.nbytes)
        add.at(scores, *args)

    with monkeypatch.context() as patch:
        patch.setattr(np, "add", SimpleNamespace(at=spy_add_at))
        actual = block.sums(term_ids, doc_ids, weights, 300)
    assert np.array_equal(actual, expected)
    assert max(buffer_sizes) <= 256 << 10
