"""Tests for writing and reading dictionary-compressed WARC files."""

import base64
import hashlib
import io
import struct
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException

from region_risk.llm.queries import archived_pages
from region_risk.llm.warc import ArchiveConfig, read_archives, write_archives
from region_risk.llm.warc_format import read_records
from tests.comparing import assert_rows_equal
from tests.llm.made_up import make_text

PAGES_SCHEMA = "page_id bigint, url string, html string"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_dictionary_and_frames(archive):
    """Split an archive into its dictionary and frames using only the Zstandard library."""
    magic, length = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + length])
    )
    frames, remaining = [], archive[8 + length :]
    while remaining:
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        decompressor.decompress(remaining)
        frames.append(remaining[: len(remaining) - len(decompressor.unused_data)])
        remaining = decompressor.unused_data
    return dictionary, frames


def test_sample_pages_round_trip(spark, small_tables):
    pages = pq.read_table(f"{small_tables}/pages.parquet").to_pylist()
    payloads = {page["page_id"]: page["html"].encode() for page in pages}
    expected = [
        (n, len(payload), digest(payload), "response", None)
        for n, payload in payloads.items()
    ]
    assert_rows_equal(archived_pages(spark, small_tables), expected)


def test_deduplicates_payloads_and_preserves_edge_case_rows(table, tmp_path):
    warc_like_page = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_page = make_text(400_000, 1)
    cases = [
        (
            (7, "http://a/ b\r\nX: y", warc_like_page),
            ("http://a/%20b%0D%0AX:%20y", "revisit", 3),
        ),
        ((3, "http://b/é", warc_like_page), ("http://b/é", "response", None)),
        ((3, "http://b/é", warc_like_page), ("http://b/é", "response", None)),
        ((None, "http://c", warc_like_page), ("http://c", "revisit", 3)),
        ((4, None, None), ("about:blank", "response", None)),
        ((5, "", ""), ("", "revisit", 4)),
        ((6, "http://d", long_page), ("http://d", "response", None)),
    ]
    pages = table(
        f"{PAGES_SCHEMA}, digest int, payload int", [(*page, 1, 2) for page, _ in cases]
    )
    expected = []
    for (page_id, _, html), (url, record_type, refers_to) in cases:
        payload = (html or "").encode()
        stored_payload = payload if record_type == "response" else None
        expected.append(
            (
                page_id,
                url,
                record_type,
                refers_to,
                digest(payload),
                len(payload),
                stored_payload,
            )
        )
    records = read_archives(write_archives(pages, str(tmp_path / "new folder")))
    assert_rows_equal(records.drop("record_id"), expected)


def test_each_record_is_an_independent_frame_using_shared_dictionary(
    spark, medium_tables, tmp_path
):
    pages = spark.read.parquet(f"{medium_tables}/pages.parquet")
    archives = write_archives(
        pages, str(tmp_path), captured_at=datetime(2026, 1, 2, tzinfo=UTC)
    )
    (path,) = tmp_path.iterdir()
    dictionary, frames = split_dictionary_and_frames(path.read_bytes())
    assert_rows_equal(
        archives.select("n_records", "n_bytes"), [(len(frames), path.stat().st_size)]
    )
    assert len(frames) == pages.count()
    dict_ids = {zstandard.get_frame_parameters(frame).dict_id for frame in frames}
    assert dict_ids == {dictionary.dict_id()} != {0}

    records = list(
        map(zstandard.ZstdDecompressor(dict_data=dictionary).decompress, frames)
    )
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    assert all(
        b"\r\nWARC-Date: 2026-01-02T00:00:00Z\r\n" in record for record in records
    )
    assert path.stat().st_size < 0.85 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_archives_roll_over_at_size_limit_and_revisits_reference_their_response(
    table, tmp_path
):
    pages = table(
        PAGES_SCHEMA,
        [(n, f"http://site/{n}", make_text(300, n % 20)) for n in range(40)],
    )
    write_archives(
        pages.coalesce(1), str(tmp_path), ArchiveConfig(8000, sample_bytes=4000)
    )
    files = [io.BytesIO(path.read_bytes()) for path in tmp_path.iterdir()]
    headers = {
        int(r.fields["Page-ID"]): r.fields for file in files for r in read_records(file)
    }
    assert len(files) > 2 and len(headers) == 40
    for n in range(20):
        assert headers[n + 20]["WARC-Refers-To"] == headers[n]["WARC-Record-ID"]
        assert headers[n + 20]["WARC-Refers-To-Target-URI"] == f"http://site/{n}"
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path))


def test_read_raises_on_truncated_archive(table, tmp_path):
    pages = table(
        PAGES_SCHEMA, [(n, "http://site", make_text(50, n)) for n in range(3)]
    )
    archives = write_archives(pages.coalesce(1), str(tmp_path))
    (path,) = tmp_path.iterdir()
    # Simulate truncation by dropping the last frame.
    path.write_bytes(
        path.read_bytes()[: -len(split_dictionary_and_frames(path.read_bytes())[1][-1])]
    )
    with pytest.raises(PythonException, match="holds 2 of 3 records"):
        read_archives(archives).collect()
