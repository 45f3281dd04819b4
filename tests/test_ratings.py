"""Check the shuffle volume of the rating model."""

import pytest

from nestloom.learning import ratings
from nestloom.operators import skew
from tests.support import get_shuffle_row_counts


def test_frequent_features_are_target_encoded_without_shuffle(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 30)
    columns = [
        "id div 20 AS id",
        "1d AS excess",
        "'word' AS kind",
        "if(id % 20 = 0, id, id % 20) AS trait",
    ]
    encoded_df = ratings._target_encode(spark.range(4000).selectExpr(*columns))
    assert [row.word for row in encoded_df.collect()] == pytest.approx(
        [19 / 20 * 199 / (199 + ratings.PRIOR_FILMS)] * 200
    )
    assert max(get_shuffle_row_counts(encoded_df)) < 1000
