"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory. ``bundles/`` holds the ``.warc.zst`` files, and ``index/`` is a Parquet table that maps
each record id to its bundle, frame and offset within the frame. Executors access the bundles through
``pyarrow.fs``, so the directory must be on a file system supported by both Spark and Arrow.
"""

import base64
import hashlib
import string
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import UUID, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from nestloom.frames import get_shuffle_partitions, union_all
from nestloom.llm.grouping import with_salted_group_aggregates
from nestloom.llm.seekable import CorruptBundle, SeekableReader, SeekableWriter
from nestloom.operators.ordering import top_n_per_group
from nestloom.operators.skew import salted_join
from nestloom.paths import Path
from nestloom.workspace import materialize, temporary_tables, write_table

# Standard WARC profile for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_TARGET_URI = "about:blank"
FRAMES_PER_READ = 32
ROW_BATCH_SIZE = 256

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "bundle": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    revisit_min_bytes: int = 0,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 256 << 20,
    bundle_records: int = 200_000,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new archive, and return its index.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``revisit_min_bytes`` are
    deduplicated: the first row by id (nulls last), then URL, becomes the response record and the rest become
    revisit records. Duplicate rows each get their own record. A null URL is written as ``about:blank``, and
    invalid URI characters are percent-encoded. A page larger than ``frame_bytes`` gets its own frame. Other
    columns are ignored, and empty input produces an archive with no bundles.

    Task retries are safe: a bundle is renamed to its final name, a hash of its record ids, only once it is
    complete, and the index is written last.
    """
    spark = pages.sparkSession
    archive = Path(spark, folder)
    if (archive / "index").exists():
        raise FileExistsError(f"{folder} already holds an archive")
    (archive / "bundles").make_folder()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    writer = _BundleWriter(
        (archive / "bundles").uri,
        uuid4(),
        date,
        frame_bytes,
        bundle_bytes,
        bundle_records,
    )
    with temporary_tables(spark):
        records = _plan_records(pages, revisit_min_bytes)
        return write_table(
            records.mapInArrow(writer.write, from_arrow_schema(INDEX_SCHEMA)),
            archive / "index",
        )


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read an archive as ``RECORD_SCHEMA`` rows, optionally filtered by the ``record_id`` column of ``record_ids``.

    Only frames containing requested records are read. Checksums and digests are verified. Revisits have no payload.
    """
    archive = Path(spark, folder)
    index = spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        str(archive / "index")
    )
    if record_ids is not None:
        index = index.join(
            record_ids.select("record_id").distinct(), "record_id", "left_semi"
        )
    frame_bucket = F.floor(F.col("frame") / FRAMES_PER_READ)
    partitioned = index.repartition(
        get_shuffle_partitions(index), "bundle", frame_bucket
    ).sortWithinPartitions("bundle", "frame")
    return partitioned.mapInArrow(
        partial(_read_records, (archive / "bundles").uri),
        from_arrow_schema(RECORD_SCHEMA),
    )


def list_archive_records(records: DataFrame) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` for each record.

    Revisit records are resolved to their original page.
    """
    metadata = materialize(
        records.withColumn("payload", F.length("payload").cast("long")).drop("url")
    )
    responses = metadata.where(F.col("record_type") == "response").select(
        F.col("record_id").alias("holder"),
        F.col("page_id").alias("holder_page"),
        F.col("payload").alias("payload_bytes"),
        "payload_digest",
    )
    references = metadata.select(
        "page_id",
        "record_type",
        F.coalesce("refers_to_record", "record_id").alias("holder"),
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("holder_page")).alias(
        "refers_to"
    )
    resolved = salted_join(references, responses, "holder", "left")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def _plan_records(pages: DataFrame, revisit_min_bytes: int) -> DataFrame:
    """Build one row per record, with a unique ``name``. Responses have a ``payload``; revisits have an ``original``."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    is_dedup_candidate = F.length("payload") >= revisit_min_bytes
    candidates = pages.where(is_dedup_candidate).withColumn(
        "name", F.sha2("payload", 256)
    )
    # Each map task emits one copy per payload, so even a heavily duplicated page is shuffled only a few times.
    responses = top_n_per_group(
        candidates, ["name"], [F.asc_nulls_last("page_id"), F.asc("url")], 1, "place"
    ).drop("place")

    metadata_cols = {
        "size": F.length("payload"),
        "sha1": F.unhex(F.sha1("payload")),
        "row": F.monotonically_increasing_id(),
    }
    captures = materialize(candidates.withColumns(metadata_cols).drop("payload"))
    original = F.min(
        F.struct(F.isnull("page_id").alias("no_id"), "page_id", "url", "row", "name")
    )
    duplicates = with_salted_group_aggregates(
        captures,
        ["name"],
        ["row"],
        {"original": original, "rows": F.count("*")},
        lambda df: df.where("rows > 1"),
    )
    revisits = duplicates.where(F.col("row") != F.col("original.row")).select(
        "page_id",
        "url",
        "size",
        "sha1",
        "original",
        F.concat(F.lit("revisit-"), "row").alias("name"),
    )
    record_dfs = [responses, revisits.sortWithinPartitions("name")]
    if revisit_min_bytes > 0:
        name = F.concat(F.lit("small-"), F.monotonically_increasing_id())
        record_dfs.append(pages.where(~is_dedup_candidate).withColumn("name", name))
    return union_all(record_dfs)


@dataclass(frozen=True)
class _BundleWriter:
    folder_uri: str
    namespace: UUID
    date: str
    frame_bytes: int
    bundle_bytes: int
    bundle_records: int

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _as_dicts(batches)
        for first_row in rows:
            yield self._write_bundle(chain([first_row], rows))

    def _write_bundle(self, rows: Iterator[dict]) -> pa.RecordBatch:
        """Write rows until the bundle is full, and return their index entries."""
        fs, folder = FileSystem.from_uri(self.folder_uri)
        temp_path = f"{folder}/.{uuid4().hex}.open"
        entries = []
        digest = hashlib.sha256()
        with fs.open_output_stream(temp_path, compression=None) as stream:
            writer = SeekableWriter(stream, self.frame_bytes)
            for row in rows:
                if not entries:
                    writer.append(self._info_record(f"info-{row['name']}"))
                record_id, record = self._record_id(row["name"]), self._page_record(row)
                entries.append((record_id, *writer.append(record), len(record)))
                digest.update(record_id.encode())
                if (
                    stream.tell() >= self.bundle_bytes
                    or len(entries) >= self.bundle_records
                ):
                    break
            writer.finish()
        name = f"{digest.hexdigest()[:32]}.warc.zst"
        fs.move(temp_path, f"{folder}/{name}")
        return pa.record_batch(
            [*map(list, zip(*entries)), [name] * len(entries)], schema=INDEX_SCHEMA
        )

    def _record_id(self, name: str) -> str:
        return f"<{uuid5(self.namespace, name).urn}>"

    def _info_record(self, name: str) -> bytes:
        block = b"software: nestloom\r\nformat: WARC File Format 1.1\r\n"
        return self._record(
            "warcinfo", name, {"Content-Type": "application/warc-fields"}, block
        )

    def _page_record(self, row: Mapping) -> bytes:
        fields = {
            "WARC-Target-URI": _target_uri(row["url"]),
            "Content-Type": "application/http;msgtype=response",
        }
        if row["page_id"] is not None:
            fields["Page-ID"] = row["page_id"]
        if (payload := row["payload"]) is not None:
            fields["WARC-Payload-Digest"] = _compute_digest(payload)
            return self._record(
                "response",
                row["name"],
                fields,
                _http_response_header(len(payload)) + payload,
            )
        fields |= {
            "WARC-Payload-Digest": _format_digest(row["sha1"]),
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": self._record_id(row["original"]["name"]),
            "WARC-Refers-To-Target-URI": _target_uri(row["original"]["url"]),
            "WARC-Refers-To-Date": self.date,
            "WARC-Truncated": "length",
        }
        return self._record(
            "revisit", row["name"], fields, _http_response_header(row["size"])
        )

    def _record(
        self, record_type: str, name: str, fields: Mapping[str, object], block: bytes
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(name),
            "WARC-Date": self.date,
            **fields,
            "WARC-Block-Digest": _compute_digest(block),
            "Content-Length": len(block),
        }
        header = "".join(f"{field}: {value}\r\n" for field, value in fields.items())
        return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _read_records(
    folder_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(folder_uri)
    for bundle, bundle_entries in groupby(_as_dicts(batches), itemgetter("bundle")):
        with fs.open_input_file(f"{folder}/{bundle}") as file:
            reader = SeekableReader(file)
            for frame_index, entries in groupby(bundle_entries, itemgetter("frame")):
                frame = reader.frame(frame_index)
                yield pa.RecordBatch.from_pylist(
                    [_parse_record(frame, entry) for entry in entries], RECORD_SCHEMA
                )


def _parse_record(frame: bytes, entry: Mapping) -> dict:
    header, _, body = frame[
        entry["offset"] : entry["offset"] + entry["length"]
    ].partition(b"\r\n\r\n")
    fields = dict(
        line.partition(": ")[::2]
        for line in header.decode(errors="replace").split("\r\n")
    )
    if fields.get("WARC-Record-ID") != entry["record_id"]:
        raise CorruptBundle(
            f"{entry['bundle']} does not hold {entry['record_id']} where the index says"
        )
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if _compute_digest(payload) != fields["WARC-Payload-Digest"]:
            raise CorruptBundle(
                f"the payload of {entry['record_id']} does not match its digest"
            )
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": payload,
    }


def _as_dicts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROW_BATCH_SIZE):
            yield from batch.slice(start, ROW_BATCH_SIZE).to_pylist()


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else DEFAULT_TARGET_URI


def _http_response_header(content_length: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {content_length}\r\n\r\n".encode()


def _compute_digest(data: bytes) -> str:
    return _format_digest(hashlib.sha1(data).digest())


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"
