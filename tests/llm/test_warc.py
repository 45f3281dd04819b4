import base64
import hashlib
import io
import random
import re

import pytest
import zstandard
from pyspark.errors import PythonException

from nestloom.llm.warc import list_archive_records, read_archive, write_archive
from tests.llm.support import generate_words, generate_text, with_conflicting_columns
from tests.support import frame, collect_rows

SCHEMA = "page_id long, url string, html string"
# Synthetic page content that mimics a WARC record boundary.
FORGED_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    rng = random.Random(10)
    words = generate_words(200)
    return [
        (
            n,
            f"https://example.org/{n}",
            generate_text(rng, words, 80) if n % 3 else "<p>ж</p>",
        )
        for n in range(300)
    ]


@pytest.fixture
def archive(spark, pages, tmp_path):
    archive_dir = tmp_path / "an archive"
    write_archive(
        frame(spark, pages, SCHEMA),
        str(archive_dir),
        frame_bytes=4000,
        bundle_records=70,
    )
    return archive_dir


def test_round_trip_and_revisits(spark, archive, pages, many_partitions):
    records = read_archive(spark, str(archive))
    is_revisit = {page_id: page_id > 0 and page_id % 3 == 0 for page_id, *_ in pages}
    assert sorted(collect_rows(records.select("page_id", "url", "payload"))) == [
        (page_id, url, None if is_revisit[page_id] else html.encode())
        for page_id, url, html in pages
    ]
    assert sorted(collect_rows(list_archive_records(records))) == [
        (
            page_id,
            len(html.encode()),
            digest(html),
            *(("revisit", 0) if is_revisit[page_id] else ("response", None)),
        )
        for page_id, _, html in pages
    ]


def test_standard_zstd_decompressor_reads_well_formed_records(archive):
    record_types = []
    bundles = list((archive / "bundles").iterdir())
    for bundle in bundles:
        assert bundle.name.endswith(".warc.zst") and bundle.read_bytes().endswith(
            b"\x80\xb1\xea\x92\x8f"
        )
        reader = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), read_across_frames=True
        )
        stream = io.BytesIO(reader.read())
        while version := stream.readline():
            headers = b"".join(iter(stream.readline, b"\r\n")).decode()
            stream.read(int(re.search(r"Content-Length: (\d+)", headers)[1]))
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            record_types.append(re.search(r"WARC-Type: (\w+)", headers)[1])
    assert [
        record_types.count(warc_type)
        for warc_type in ("warcinfo", "response", "revisit")
    ] == [len(bundles), 201, 99]


def test_lookup_reads_only_requested_frames(spark, archive, pages):
    lookup_df = (
        spark.read.parquet(str(archive / "index"))
        .filter("frame > 2 AND offset > 0")
        .orderBy("record_id")
        .limit(3)
    )
    # Corrupt the first frame of every bundle.
    for bundle in (archive / "bundles").iterdir():
        bundle.write_bytes(
            bundle.read_bytes()[:30] + bytes(8) + bundle.read_bytes()[38:]
        )
    actual = collect_rows(
        read_archive(spark, str(archive), lookup_df).select("page_id", "url")
    )
    assert len(actual) == 3 and all(row == pages[row[0]][:2] for row in actual)
    with pytest.raises(PythonException, match="CorruptBundle"):
        read_archive(spark, str(archive)).collect()


def test_existing_archive_is_not_overwritten(spark, archive):
    with pytest.raises(FileExistsError):
        write_archive(frame(spark, [], SCHEMA), str(archive))


@pytest.mark.parametrize("revisit_min_bytes", [0, 2])
def test_edge_case_rows(spark, tmp_path, revisit_min_bytes):
    large_html = "é" * 2_000_000
    rows = [
        (3, None, None),
        (4, "", ""),
        (5, "a\r\nb é", FORGED_WARC_HEADER),
        (None, "x", FORGED_WARC_HEADER),
        *[(6, "y", large_html)] * 2,
    ]
    write_archive(
        with_conflicting_columns(frame(spark, rows, SCHEMA)),
        str(tmp_path),
        revisit_min_bytes,
    )
    records = read_archive(spark, str(tmp_path))
    assert {url for (url,) in collect_rows(records.select("url"))} == {
        "about:blank",
        "a%0D%0Ab%20%C3%A9",
        "x",
        "y",
    }
    assert collect_rows(list_archive_records(records)) == [
        (3, 0, digest(""), "response", None),
        (
            4,
            0,
            digest(""),
            *(("response", None) if revisit_min_bytes else ("revisit", 3)),
        ),
        (5, len(FORGED_WARC_HEADER), digest(FORGED_WARC_HEADER), "response", None),
        (6, 4_000_000, digest(large_html), "response", None),
        (6, 4_000_000, digest(large_html), "revisit", 6),
        (None, len(FORGED_WARC_HEADER), digest(FORGED_WARC_HEADER), "revisit", 5),
    ]


def test_empty_table_round_trip(spark, tmp_path):
    assert collect_rows(write_archive(frame(spark, [], SCHEMA), str(tmp_path))) == []
    assert collect_rows(list_archive_records(read_archive(spark, str(tmp_path)))) == []
