"""Replay historical tables through a streaming job, for backfills or testing."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nestloom.streaming.runner import read_parquet_stream
from nestloom.workspace import new_shared_path, run_concurrently


class ReplaySource:
    """A table split by arrival time into similarly sized batches, released to ``stream`` one at a time."""

    def __init__(self, rows: DataFrame, arrival_col: str, deliveries: int):
        folder = new_shared_path(rows.sparkSession, "replay")
        self._waiting = folder / "waiting"
        self._inbox = folder / "inbox"
        arrival_micros = F.unix_micros(arrival_col)
        bounds = (
            rows.agg(
                F.percentile_approx(
                    arrival_micros, [n / deliveries for n in range(deliveries)], 100
                )
            ).first()[0]
            or []
        )
        batch_index = sum(
            ((arrival_micros >= bound).cast("int") for bound in bounds[1:]), F.lit(0)
        )
        rows.withColumn("delivery", batch_index).write.parquet(
            str(self._waiting), partitionBy="delivery"
        )
        self._inbox.make_folder()
        self.stream = read_parquet_stream(rows.sparkSession, self._inbox, rows.schema)

    def deliver(self, batch_index: int) -> None:
        partition_path = self._waiting / f"delivery={batch_index}"
        if partition_path.exists():
            partition_path.rename(self._inbox / str(batch_index))


def replay(
    start_query: Callable[..., StreamingQuery],
    tables: Sequence[tuple[DataFrame, str]],
    deliveries: int = 3,
) -> None:
    """Replay ``tables``, given as (DataFrame, arrival time column) pairs, in several micro-batches.

    ``start_query`` takes one stream per table, and its query must stop once it has processed all available
    data. It is called after each delivery, so the query resumes from its checkpoint every time.
    """
    sources = run_concurrently(
        tables[0][0].sparkSession,
        *(partial(ReplaySource, *table, deliveries) for table in tables),
    )
    for batch_index in range(deliveries):
        for source in sources:
            source.deliver(batch_index)
        start_query(*(source.stream for source in sources)).awaitTermination()
