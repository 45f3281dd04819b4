"""Check that related-document search optimizations reduce the data read and fetched without changing results."""

import random

import numpy as np
import pyarrow as pa
import pytest

from nestloom.llm import lanes, packing
from tests.llm.support import generate_words, generate_text, get_tokenizer_path
from tests.support import frame, collect_rows

WORDS = generate_words(600)


def test_index_compaction_and_small_pages_reduce_reads_without_changing_results(
    spark, monkeypatch
):
    rng = random.Random(22)
    search = lanes._search
    index_sizes = []
    max_hit_counts = []
    texts = [generate_text(rng, WORDS, rng.randint(20, 60)) for _ in range(300)]
    documents = frame(spark, enumerate(texts), "doc_id long, text string")

    def spy_search(shards, files, seeds, unused_mask, *args):
        results = search(shards, files, seeds, unused_mask, *args)
        index_sizes.append((len(files), len(unused_mask)))
        max_hit_counts.append(max(len(hits) for hits, _ in results))
        return results

    monkeypatch.setattr(lanes, "_search", spy_search)
    packed_rows = collect_rows(
        packing.pack_documents(documents, get_tokenizer_path(), shard_bytes=20_000)
    )
    assert index_sizes[-1][0] <= index_sizes[0][0] // 2 and index_sizes[-1][1] < 100
    assert max_hit_counts[0] <= 128

    monkeypatch.setattr(lanes, "REWRITE_SHARE", 0)
    monkeypatch.setattr(lanes, "FEWEST_HITS", lanes.HITS_PER_STEP)
    assert (
        collect_rows(
            packing.pack_documents(documents, get_tokenizer_path(), shard_bytes=20_000)
        )
        == packed_rows
    )


def test_combined_index_matches_index_rebuilt_from_retained_texts():
    rng = random.Random(23)
    texts = pa.array(
        [*(generate_text(rng, WORDS, rng.randint(1, 30)) for _ in range(600)), None, ""]
    )
    frequencies = (
        np.random.default_rng(23)
        .integers(2, 300, packing.TERM_BUCKETS)
        .astype(np.float32)
    )
    corpus_stats = packing.CorpusStatistics(frequencies, len(texts), 9000, texts.nbytes)
    keep_mask = np.arange(len(texts)) % 7 > 0
    keep_mask[200:400] = False
    shards = [
        (packing.Bm25Index(texts[i : i + 200], corpus_stats), keep_mask[i : i + 200])
        for i in range(0, len(texts), 200)
    ]
    combined = packing.Bm25Index.combined(shards)
    rebuilt = packing.Bm25Index(texts.filter(keep_mask), corpus_stats)
    np.testing.assert_equal(vars(combined), vars(rebuilt))


def test_lanes_with_exhausted_hits_requery_in_same_step():
    search_calls = []

    def fake_search(seeds, unused_mask, page_size):
        search_calls.append((seeds.tolist(), page_size))
        return [
            (
                np.flatnonzero(unused_mask)[::-1][:page_size],
                page_size >= unused_mask.sum(),
            )
            for _ in seeds
        ]

    state = lanes.LaneState(np.ones(40, int), 3, window=4)
    assert state.step(fake_search, 4) >= 9
    assert search_calls == [([0, 1, 2], 4), ([1, 2], lanes.HITS_PER_STEP)]
    assert state.taken == 12 and state.lane_of[31:].tolist() == [
        2,
        2,
        2,
        1,
        1,
        1,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("width", [1, 5, 6, 55, 56, 203])
def test_shard_returns_top_hits_and_next_best_score(width):
    scores = (
        np.random.default_rng(24)
        .integers(0, 90, (lanes.SEEDS_PER_MERGE + 2, width))
        .astype(np.float32)
    )
    rows = pa.Table.from_batches(
        lanes._top_hit_batches(scores, 0, np.arange(width), 5)
    ).to_pylist()
    top_scores, doc_ids, next_scores = map(
        np.vstack, zip(*map(lanes._deserialize_hits, rows))
    )
    sorted_scores = -np.sort(-np.pad(scores, [(0, 0), (0, 1)]))
    assert np.array_equal(np.hstack([top_scores, next_scores]), sorted_scores[:, :6])
    assert np.array_equal(np.take_along_axis(scores, doc_ids, 1), top_scores)
    assert all(len(set(row)) == len(row) for row in doc_ids)
