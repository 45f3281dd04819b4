import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from nestloom.llm import lanes, packing, token_ids
from nestloom.llm.packing import (
    Bm25Index,
    CorpusStatistics,
    greedy_order,
    pack_documents,
)
from tests.llm.support import (
    generate_words,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import frame, collect_rows

SCHEMA = "doc_id long, text string"
WORDS = generate_words(600)


def assert_exact_cover(
    chunks: list[tuple], texts: dict[int, str | None], window: int
) -> dict[int, list[int]]:
    """Assert that the chunks reconstruct every document and fill their sequences. Return document ids by sequence."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    reconstructed = defaultdict(list)
    sequence_lengths = Counter()
    docs_by_sequence = {}
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    for doc_id, start, length, total, _, _, ids in sorted(chunks):
        assert (start, 4 * length, total) == (
            len(reconstructed[doc_id]),
            len(ids),
            len(expected[doc_id]),
        )
        reconstructed[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert reconstructed == expected
    for doc_id, _, length, _, sequence_id, offset, _ in sorted(
        chunks, key=lambda chunk: chunk[4:6]
    ):
        assert offset == sequence_lengths[sequence_id] and length > 0
        sequence_lengths[sequence_id] += length
        docs_by_sequence.setdefault(sequence_id, []).append(doc_id)
    assert all(
        length <= window and length.bit_count() == 1
        for length in sequence_lengths.values()
    )
    return docs_by_sequence


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(token_ids, "CACHED_BYTES", 20_000)
    rng = random.Random(14)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = token_ids.Encoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    fragments = [
        *"   \n\n\t\r.,!?:;'1aséßſ×ж字🎬\x00\x1c\x85\xa0́ ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "...",
    ]
    fragments += "#$-_|<÷Àÿƀ¿"
    for _ in range(20):
        texts = [
            None,
            *(
                "".join(rng.choices(fragments, k=rng.randint(0, 14)))
                for _ in range(1000)
            ),
        ]
        ids, lengths = encoder.encode(pa.array(["skipped", *texts])[1:])
        actual = [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ]
        assert actual == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]


@pytest.mark.parametrize("dense_share", [0, 0.25, 2])
def test_ranks_neighbours_by_bm25_using_global_corpus_statistics(
    spark, monkeypatch, dense_share
):
    monkeypatch.setattr(packing, "DENSE_SHARE", dense_share)
    rng = random.Random(15)
    texts = [generate_text(rng, WORDS[:60], rng.randint(1, 30)) for _ in range(80)]
    corpus_stats = CorpusStatistics.of(frame(spark, enumerate(texts), SCHEMA))
    term_counts = [Counter(text.split()) for text in texts]
    mean_length = sum(counts.total() for counts in term_counts) / len(texts)

    def score_term(word: str, document: Counter) -> float:
        doc_freq = sum(word in counts for counts in term_counts)
        saturation = (
            2.2
            * document[word]
            / (document[word] + 1.2 * (0.25 + 0.75 * document.total() / mean_length))
        )
        return math.log(1 + (80 - doc_freq + 0.5) / (doc_freq + 0.5)) * saturation

    unused = np.arange(40) % 3 > 0
    neighbours = Bm25Index(pa.array(texts[:40]), corpus_stats).neighbours(0, unused)
    scores = {
        i: sum(score_term(word, term_counts[i]) for word in term_counts[0])
        for i in np.flatnonzero(unused)
    }
    assert [scores[i] for i in neighbours] == pytest.approx(
        sorted(filter(None, scores.values()), reverse=True)
    )

    terms = Bm25Index(pa.array(texts[:40]), corpus_stats).terms_of(0)
    (cross_shard_scores,) = Bm25Index(pa.array(texts[40:]), corpus_stats).scores(
        terms, np.arange(len(terms)), [len(terms)], unused
    )
    expected = [
        sum(score_term(word, term_counts[40 + i]) for word in term_counts[0])
        for i in np.flatnonzero(unused)
    ]
    assert cross_shard_scores.tolist() == pytest.approx(expected, rel=1e-5)


def test_overflowing_document_seeds_next_window():
    neighbours = {0: [3, 2, 1], 2: [0, 4, 1]}
    order = greedy_order(
        [4, 4, 4, 4, 9],
        lambda seed, unused: [n for n in neighbours.get(seed, []) if unused[n]],
        window=10,
    )
    assert order == [0, 3, 2, 4, 1]


def test_packs_related_documents_together_regardless_of_partitioning(spark):
    rng = random.Random(16)
    texts = {
        n: generate_text(rng, WORDS[n % 6 * 20 :][:20], rng.randint(10, 30))
        for n in range(1200)
    }
    documents = frame(spark, texts.items(), SCHEMA)
    chunks = collect_rows(
        pack_documents(documents, get_tokenizer_path(), window=256, shard_bytes=120_000)
    )
    docs_by_sequence = assert_exact_cover(chunks, texts, 256)
    assert len({sequence_id >> 32 for sequence_id in docs_by_sequence}) > 2
    assert (
        np.mean(
            [
                len({doc_id % 6 for doc_id in doc_ids}) == 1
                for doc_ids in docs_by_sequence.values()
            ]
        )
        > 0.9
    )
    assert (
        collect_rows(
            pack_documents(
                documents.repartition(5), get_tokenizer_path(), 256, shard_bytes=120_000
            )
        )
        == chunks
    )


@pytest.mark.parametrize("hits_per_step", [1, lanes.HITS_PER_STEP])
def test_finds_seed_neighbours_across_shards(spark, monkeypatch, hits_per_step):
    monkeypatch.setattr(lanes, "HITS_PER_STEP", hits_per_step)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    words = [
        word
        for word in WORDS
        if len(tokenizer.encode(f" {word}", add_special_tokens=False).ids) == 3
    ]
    # Synthetic 13-token texts. Each shares one of its four words with two other texts, and none with the rest.
    # Related texts have widely spaced ids so that no two lanes are seeded from the same group of three.
    texts = {
        n: " " + " ".join([words[n % 12], *words[12 + 3 * n :][:3]]) for n in range(36)
    }
    chunks = collect_rows(
        pack_documents(
            frame(spark, texts.items(), SCHEMA),
            get_tokenizer_path(),
            32,
            shard_bytes=4000,
        )
    )
    docs_by_sequence = assert_exact_cover(chunks, texts, 32)
    first_sequences = [docs_by_sequence[shard << 32] for shard in range(3)]
    assert [sorted(doc_ids) for doc_ids in first_sequences] == [
        list(range(doc_ids[0] % 12, 36, 12)) for doc_ids in first_sequences
    ]


def test_driver_receives_only_indices_of_usable_hits():
    def make_shard_hits(
        doc_offset: int, scores: list, cutoff_scores: list
    ) -> pa.RecordBatch:
        return lanes._serialize_hits(
            128,
            doc_offset,
            np.float32(scores),
            np.int32([[0, 1], [1, 0]]),
            np.float32(cutoff_scores),
        )

    hits = pa.Table.from_batches(
        [
            make_shard_hits(70_000, [[9, 5], [2, 0]], [4, 0]),
            make_shard_hits(0, [[7, 3], [6, 0]], [0, 0]),
        ]
    )
    assert collect_rows(lanes._merge_hits(8, np.dtype(np.uint32), hits)) == [
        (128, np.uint32([70_000, 0, 70_001]).tobytes(), False),
        (129, np.uint32([1, 70_001]).tobytes(), True),
    ]


def test_search_step_cleans_up_shuffle_files(spark, monkeypatch):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    original_search = lanes._search
    leaked_files_per_step = []

    def search_and_record_leaks(*args):
        existing_files = {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }
        result = original_search(*args)
        leaked_files_per_step.append(
            {
                file
                for local_dir in local_dirs
                for file in Path(local_dir).glob("*/shuffle_*")
            }
            - existing_files
        )
        return result

    monkeypatch.setattr(lanes, "_search", search_and_record_leaks)
    documents = spark.range(40).selectExpr("id AS doc_id", "'the same text' AS text")
    pack_documents(documents, get_tokenizer_path(), window=32, shard_bytes=6000)
    assert len(leaked_files_per_step) > 1 and not any(leaked_files_per_step)


def test_stored_index_uses_under_three_bytes_per_posting(spark, tmp_path):
    rng = random.Random(18)
    texts = [generate_text(rng, WORDS, 200) for _ in range(300)]
    index = Bm25Index(
        pa.array(texts), CorpusStatistics.of(frame(spark, enumerate(texts), SCHEMA))
    )
    lanes.store_index(index, tmp_path.as_uri())
    (file,) = tmp_path.iterdir()
    assert file.stat().st_size < 3 * sum(len(set(text.split())) for text in texts)


def test_balances_identical_documents_across_shards(spark):
    documents = spark.range(4000).selectExpr("id AS doc_id", "'the same text' AS text")
    chunks = pack_documents(
        documents, get_tokenizer_path(), shard_bytes=140_000
    ).filter("start = 0")
    shard_sizes = Counter(
        sequence_id >> 32
        for (sequence_id,) in collect_rows(chunks.select("sequence_id"))
    )
    assert len(shard_sizes) == 8 and max(shard_sizes.values()) < 600


def test_handles_edge_case_rows_and_empty_input(spark):
    texts = {
        -1: None,
        2: "",
        3: " \n",
        4: "a <|endoftext|> b",
        5: generate_text(random.Random(17), WORDS, 100_000),
    }
    documents = with_conflicting_columns(
        frame(spark, [*texts.items(), (2, ""), (4, "z"), (None, "x")], SCHEMA)
    )
    assert_exact_cover(
        collect_rows(pack_documents(documents, get_tokenizer_path())), texts, 1024
    )
    assert_exact_cover(
        collect_rows(
            pack_documents(documents.filter("doc_id < 0"), get_tokenizer_path())
        ),
        {-1: None},
        1024,
    )
    assert (
        collect_rows(pack_documents(frame(spark, [], SCHEMA), get_tokenizer_path()))
        == []
    )
