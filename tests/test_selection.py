"""Test document selection when the ID set is too large to broadcast."""

import re

import pytest

from nestloom.operators import selection
from nestloom.sinks.documents import WriteResult
from nestloom.workspace import materialize
from tests.support import get_executed_plan, frame, collect_rows

SCHEMA = "id string, title string"


@pytest.mark.parametrize("broadcast_limit", ["-1", "1"])
@pytest.mark.parametrize("tasks", [3, 17])
def test_replaced_documents_lookup_avoids_sort_and_bounds_ids_per_task(
    spark, configure, monkeypatch, broadcast_limit, tasks
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
            "spark.sql.shuffle.partitions": "12",
        }
    )
    monkeypatch.setattr(selection, "IDS_PER_TASK", 10)
    old_rows = [(str(n), "old") for n in range(10 * tasks)] + [
        ("2", "old"),
        (None, "old"),
    ]
    new_rows = [(str(2 * n), "new") for n in range(10 * tasks - 2)] + [
        ("4", "new"),
        (None, "new"),
    ]
    old_df, new_df = (
        materialize(frame(spark, rows, SCHEMA)) for rows in (old_rows, new_rows)
    )

    replaced_df = WriteResult(old_df, new_df, new_df.limit(0)).replaced()
    assert sorted(collect_rows(replaced_df)) == sorted(
        row for row in old_rows if row[0] and int(row[0]) % 2 == 0
    )
    plan = get_executed_plan(replaced_df)
    assert "Sort" not in plan
    assert (
        re.findall(r"hashpartitioning\(id#\d+, (\d+)\)", plan)
        == [str(max(tasks, 12))] * 2
    )
