"""Send documents to a search server's bulk endpoint in parallel from the executors."""

import json
import random
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from http import HTTPStatus
from itertools import batched, count
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from nestloom.model import Collection, Table
from nestloom.operators.paging import PAGE_SIZE
from nestloom.schema import STRING, build_schema
from nestloom.sinks.bulk_files import index_action
from nestloom.sinks.index_definitions import build_index_definition
from nestloom.sinks.store import TableStore, Transaction

SERVER_REJECTS = Table(
    "refused_by_server",
    build_schema(index_name=STRING, id=STRING, error=STRING),
    ("index_name", "id"),
)

RETRYABLE_STATUSES = {
    HTTPStatus.TOO_MANY_REQUESTS,
    HTTPStatus.BAD_GATEWAY,
    HTTPStatus.SERVICE_UNAVAILABLE,
    HTTPStatus.GATEWAY_TIMEOUT,
}


def exchange(request: Request) -> tuple[int, bytes]:
    """Send an HTTP request and return the response status and body, including for error responses."""
    try:
        with urlopen(request, timeout=120) as response:
            return response.status, response.read()
    except HTTPError as error:
        return error.code, error.read()


@dataclass(frozen=True)
class SearchServer:
    """A search server client with batching, concurrency and retry settings.

    At most ``connections`` tasks send concurrently, with ``batch_size`` documents per request. While the
    server is unreachable or busy, requests are retried with exponential backoff until the ``patience`` timeout.
    """

    url: str
    batch_size: int = PAGE_SIZE
    connections: int = 16
    first_pause: timedelta = timedelta(seconds=1)
    patience: timedelta = timedelta(minutes=5)
    transport: Callable[[Request], tuple[int, bytes]] = exchange

    def create_indexes(self, collections: Iterable[Collection]) -> None:
        """Create any missing indexes, leaving existing ones unchanged."""
        for collection in collections:
            status, body = self._call(
                "PUT",
                collection.name,
                json.dumps(build_index_definition(collection)),
                "json",
            )
            if status != HTTPStatus.OK and b"resource_already_exists" not in body:
                raise ConnectionError(
                    f"index {collection.name} was not created: {body.decode()}"
                )

    def send(
        self,
        documents_df: DataFrame,
        target: TableStore | Transaction,
        action: Column | None = None,
    ) -> DataFrame:
        """Send ``(index_name, id, document)`` rows. Server rejects are upserted into ``SERVER_REJECTS`` and returned.

        Previous rejects for the same ids are cleared. ``action`` supplies the bulk lines and defaults to the
        index action. Actions replace or delete by id, so Spark task retries are idempotent.
        """

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for request_rows in batched(rows, self.batch_size):
                if rejects := self._send_request(list(request_rows)):
                    yield pa.RecordBatch.from_pylist(rejects)

        lines = index_action() if action is None else action
        actions_df = documents_df.select(
            "index_name", documents_df.id.cast("string"), lines.alias("lines")
        )
        with target.update() as transaction:
            transaction.remove(SERVER_REJECTS, actions_df)
            return transaction.upsert(
                SERVER_REJECTS,
                actions_df.repartition(self.connections).mapInArrow(
                    send_partition, SERVER_REJECTS.schema
                ),
            )

    def _send_request(self, rows: list[dict]) -> list[dict]:
        """Send a bulk request and return its rejects. A busy server may throttle individual items, which are retried."""
        rejects = []
        for _ in self._attempts():
            payload = "".join(f"{row['lines']}\n" for row in rows)
            status, body = self._call(
                "POST",
                "_bulk?filter_path=items.*.status,items.*.error",
                payload,
                "x-ndjson",
            )
            if status != HTTPStatus.OK:
                raise ConnectionError(
                    f"a bulk request failed with status {status}: {body.decode()}"
                )
            item_results = [
                (row, *item.values())
                for row, item in zip(rows, json.loads(body)["items"], strict=True)
            ]
            rejects += [
                {
                    "index_name": row["index_name"],
                    "id": row["id"],
                    "error": json.dumps(result["error"]),
                }
                for row, result in item_results
                if "error" in result and result["status"] not in RETRYABLE_STATUSES
            ]
            if not (
                rows := [
                    row
                    for row, result in item_results
                    if result["status"] in RETRYABLE_STATUSES
                ]
            ):
                return rejects
        raise TimeoutError("the search server stayed too busy")

    def _call(
        self, method: str, path: str, body: str, media_type: str
    ) -> tuple[int, bytes]:
        headers = {"Content-Type": f"application/{media_type}"}
        request = Request(
            f"{self.url.rstrip('/')}/{path}", body.encode(), headers, method=method
        )
        last_error = None
        for _ in self._attempts():
            try:
                status, response_body = self.transport(request)
            except OSError as error:
                last_error = error
            else:
                if status not in RETRYABLE_STATUSES:
                    return status, response_body
        raise TimeoutError(
            "the search server stayed unreachable or too busy"
        ) from last_error

    def _attempts(self) -> Iterator[int]:
        deadline = time.monotonic() + self.patience.total_seconds()
        for attempt in count():
            yield attempt
            remaining_seconds = deadline - time.monotonic()
            if remaining_seconds <= 0:
                return
            time.sleep(
                min(
                    remaining_seconds,
                    self.first_pause.total_seconds()
                    * 2**attempt
                    * random.uniform(0.5, 1.5),
                )
            )
