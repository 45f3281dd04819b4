"""Polling service that runs sync cycles sequentially."""

import logging
import time
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from itertools import repeat

from nestloom.catalogue import CATALOGUE
from nestloom.model import SyncModel, Source
from nestloom.plans.sync import CycleResult, run_cycle
from nestloom.sinks.marks import WatermarkStore
from nestloom.sinks.store import TableStore

log = logging.getLogger(__name__)

POLL_INTERVAL = timedelta(minutes=5)


def poll(
    source: Source,
    target: TableStore,
    marks: WatermarkStore,
    model: SyncModel = CATALOGUE,
    interval: timedelta = POLL_INTERVAL,
    cutoffs: Iterable[datetime | None] = repeat(None),
    keep_going: bool = False,
    **options,
) -> Iterator[CycleResult]:
    """Start a cycle every ``interval``, or right after the previous one if it overruns, and yield each result.

    One cycle runs per entry of ``cutoffs`` and excludes changes after that cutoff; by default, polling
    continues indefinitely with no cutoff. With ``keep_going``, a failed cycle is logged, and the
    next one retries its changes. ``options`` are passed to :func:`run_cycle`.
    """
    with target.update() as txn:
        for collection in model.collections:
            txn.create(collection.table)
    next_run_at = time.monotonic()
    for until in cutoffs:
        time.sleep(max(0.0, next_run_at - time.monotonic()))
        next_run_at = time.monotonic() + interval.total_seconds()
        try:
            result = run_cycle(source, target, marks, model, until=until, **options)
        except Exception:
            if not keep_going:
                raise
            log.exception("the cycle failed; the marks have not moved")
        else:
            yield result
