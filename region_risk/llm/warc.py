"""Write web pages to dictionary-compressed WARC files and read them back."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    sha1,
    spark_partition_id,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from region_risk.llm.arrays import SLICE_BYTES, Batches, split_batches
from region_risk.llm.steps import stored_steps
from region_risk.llm.warc_format import WarcRecord, write_dictionary_frame, read_records
from region_risk.sources.paths import has_data, to_uri
from region_risk.sources.scratch import materialize
from region_risk.sources.task_files import resolve_uri

# The WARC 1.1 profile for a revisit record whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\nContent-Length: *(\d+)", re.IGNORECASE)
_INVALID_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")

_ARCHIVE_SCHEMA = pa.schema(
    {"path": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Settings for writing WARC archives.

    Each archive trains a compression dictionary on its first ``sample_bytes`` of records. The writer
    rolls over to a new file once the archive reaches ``archive_bytes``.
    """

    archive_bytes: int = 2**30
    dictionary_bytes: int = 2**16
    sample_bytes: int = 2**21
    level: int = 3


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    archiving: ArchiveConfig = ArchiveConfig(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per page to a new directory on shared storage and return a manifest.

    The manifest lists each archive's ``path``, ``n_records`` and ``n_bytes``. The payload is the
    full ``html`` in UTF-8, or empty if null. Payloads are deduplicated: the page with the smallest
    ``page_id`` is a response record, and the others are revisit records that reference it and have
    no payload.

    Rows tied for the smallest id are all responses. Null ids sort last, and a null ``url`` is
    written as ``about:blank``. Spaces and control characters in URLs are percent-encoded. Other
    columns are ignored, and empty input produces no archives. Each archive is moved into place only
    once complete, under a deterministic name that task retries reuse.
    """
    spark = pages_df.sparkSession
    if has_data(spark, output_dir):
        raise FileExistsError(f"{output_dir} already holds files")
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    captures_df = pages_df.select(
        col("page_id").cast("bigint"),
        coalesce(col("url").cast("string"), lit("about:blank")).alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", unhex(sha1("payload")))

    digests_df = captures_df.groupBy("digest").agg(
        F.min("page_id").alias("first_id"),
        min_by("url", "page_id").alias("first_url"),
        F.count("*").alias("n_pages"),
    )
    write_fn = partial(_write_partition, to_uri(spark, output_dir), archiving, date)
    with stored_steps(spark) as persist:
        # Materialize so that Spark can broadcast this side if small, or else split skewed digests.
        duplicates_df = materialize(
            digests_df.where(col("n_pages") > 1).drop("n_pages")
        )
        joined_df = captures_df.join(duplicates_df, "digest", "left")
        with_partition_id_df = joined_df.withColumn("partition", spark_partition_id())
        return persist(
            with_partition_id_df.mapInArrow(
                write_fn, from_arrow_schema(_ARCHIVE_SCHEMA)
            )
        )


def read_archives(manifest_df: DataFrame) -> DataFrame:
    """Read the records of the archives in a `write_archives` manifest, streaming each in one task.

    Each record has ``page_id``, ``url``, ``record_id`` and ``record_type``, plus the ``payload_bytes``
    and base32 SHA-1 ``payload_digest`` of the full payload. Responses contain the ``payload``, while
    revisits give the id of the page that has it in ``refers_to``. Reading fails if a payload does not
    match its digest or an archive's record count differs from the manifest.
    """
    spark = manifest_df.sparkSession
    n_archives, n_bytes = manifest_df.agg(F.count("*"), F.sum("n_bytes")).first()
    n_partitions = max(spark.sparkContext.defaultParallelism, (n_bytes or 0) // 2**27)
    repartitioned_df = manifest_df.select("path", "n_records").repartition(
        max(1, min(n_archives, n_partitions))
    )
    return repartitioned_df.mapInArrow(
        _read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _write_partition(
    folder_uri: str, archiving: ArchiveConfig, date: str, batches: Batches
) -> Batches:
    captures = chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, "payload")
    )
    if (first_capture := next(captures, None)) is None:
        return
    file_system, output_dir = resolve_uri(folder_uri)
    file_system.create_dir(output_dir)
    records = (
        _to_record(capture, date).to_bytes()
        for capture in chain([first_capture], captures)
    )
    for file_idx in count():
        if not (samples := _take_bytes(records, archiving.sample_bytes)):
            return
        temp_path = f"{output_dir}/.unfinished-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, None, SLICE_BYTES) as sink:
            compressor = write_dictionary_frame(
                sink, samples, archiving.dictionary_bytes, archiving.level
            )
            n_records, n_bytes = 0, sink.tell()
            for record in chain(samples, records):
                n_records += 1
                n_bytes += sink.write(compressor.compress(record))
                if n_bytes >= archiving.archive_bytes and n_records >= len(samples):
                    break
        file_name = f"pages-{first_capture['partition']:05d}-{file_idx:03d}.warc.zst"
        file_system.move(temp_path, f"{output_dir}/{file_name}")
        manifest_row = {
            "path": f"{folder_uri}/{file_name}",
            "n_records": n_records,
            "n_bytes": n_bytes,
        }
        yield pa.RecordBatch.from_pylist([manifest_row], _ARCHIVE_SCHEMA)


def _take_bytes(records: Iterable[bytes], n_bytes: int) -> list[bytes]:
    taken = []
    for record in records:
        taken.append(record)
        if (n_bytes := n_bytes - len(record)) <= 0:
            break
    return taken


def _to_record(capture: dict, date: str) -> WarcRecord:
    page_id = capture["page_id"]
    first_id = capture["first_id"]
    digest = capture["digest"]
    is_revisit = first_id is not None and first_id != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    http_header = _HTTP_HEADER_TEMPLATE % len(capture["payload"])
    if not is_revisit:
        return WarcRecord(fields, http_header + capture["payload"])
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(first_id, digest, date),
        "WARC-Refers-To-Target-URI": _escape_url(capture["first_url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": str(first_id),
    }
    return WarcRecord(fields | revisit_fields, http_header)


def _record_id(page_id: int | None, digest: bytes, date: str) -> str:
    """Build a deterministic id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest.hex()}/{date}').urn}>"


def _escape_url(url: str) -> str:
    return _INVALID_URI_CHAR_PATTERN.sub(lambda match: quote(match[0]), url)


def _read_partition(batches: Batches) -> Batches:
    rows, n_bytes = [], 0
    for archive in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_system, path = resolve_uri(archive["path"])
        n_records = 0
        with file_system.open_input_file(path) as source:
            for record in read_records(source):
                rows.append(_to_row(record))
                n_records += 1
                if (n_bytes := n_bytes + len(record.block)) >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
        if n_records != archive["n_records"]:
            raise ValueError(
                f"{path} holds {n_records} of {archive['n_records']} records"
            )
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _to_row(record: WarcRecord) -> dict:
    fields = record.fields
    http_header, _, payload = record.block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_revisit = fields["WARC-Type"] == "revisit"
    if (
        not is_revisit
        and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
    ):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["Refers-To-Page-ID"]) if is_revisit else None,
        "payload_digest": digest,
        "payload_bytes": (
            int(_CONTENT_LENGTH_PATTERN.search(http_header)[1])
            if is_revisit
            else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }
