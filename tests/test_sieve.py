"""Test Bloom filtering for ID sets that are too large to broadcast."""

import pytest

from nestloom.catalogue import PERSON_LINKS, PERSONS, build_movies, open_catalogue
from nestloom.operators import sieve
from nestloom.operators.selection import only_ids
from nestloom.paths import Path
from nestloom.plans import replica
from nestloom.sinks.delivery import DocumentPublisher
from nestloom.workspace import materialize
from tests.support import frame, collect_rows, get_shuffle_row_counts, uid


def test_large_batch_filters_credits_before_shuffle(
    spark, data_root, configure, monkeypatch
):
    monkeypatch.setattr(sieve, "WORDS", 16)
    source = open_catalogue(spark, str(data_root / "sf0.01"))
    ids_df = materialize(source["film_work"].select("id").filter("id < '2'"))
    expected = collect_rows(only_ids(build_movies(source), "id", ids_df))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    movies_df = build_movies(source, ids_df)
    assert (
        movies_df.collect()
        and max(get_shuffle_row_counts(movies_df))
        < source[PERSON_LINKS.table].count() / 2
    )
    assert collect_rows(movies_df) == expected


def test_mismatched_key_types_cause_no_false_negatives(spark):
    df = spark.range(5)
    keys_df = spark.range(5).selectExpr("int(id) AS id")
    assert (
        sieve.bloom_semi_join(df, keys_df).count(),
        sieve.bloom_anti_join(df, keys_df).count(),
    ) == (5, 0)


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_outbox_replay_does_not_materialize_document_payloads(
    spark, target, tmp_path, monkeypatch, words
):
    materialized_columns = set()
    publisher = DocumentPublisher(outbox=str(tmp_path / "outbox"))
    monkeypatch.setattr(sieve, "WORDS", words)
    monkeypatch.setattr(
        replica,
        "materialize",
        lambda df: materialized_columns.update(df.columns) or materialize(df),
    )

    def build_person_batch(numbers, name: str) -> dict:
        return {
            PERSONS: frame(
                spark, [(uid(f"p{n}"), name) for n in numbers], "id string, name string"
            )
        }

    publisher.deliver(build_person_batch(range(100), "old"), target)
    publisher.withdraw(build_person_batch(range(40, 60), ""), target)
    publisher.deliver(build_person_batch([*range(50, 120), 110], "new"), target)
    replica.replay_outbox(Path(spark, publisher.outbox), target, [PERSONS])
    expected = [
        (uid(f"p{n}"), "old" if n < 40 else "new")
        for n in [*range(40), *range(50, 120)]
    ]
    assert collect_rows(target.read(PERSONS.table)) == expected
    assert "source_line" not in materialized_columns
