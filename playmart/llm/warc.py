"""Write and read WARC 1.1 archives compressed with a Zstandard dictionary.

The layout follows "Zstandard Compression for WARC Files 1.0": a skippable frame with the dictionary,
then one frame per record. This allows random access to any record by offset while still exploiting
redundancy across records. Each archive's dictionary is trained on its own records.
"""

import base64
import hashlib
import string
import struct
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.arrays import Batches, text_chunks
from playmart.llm.frames import written_steps
from playmart.llm.renaming import FileSystemResolver, replace_suffix
from playmart.operators.relational import skew_join
from playmart.scratch import materialize

ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 110 << 10
SUFFIX = ".warc.zst"

# Skippable frame magic numbers: the dictionary frame's, and the first of the sixteen valid values.
_DICTIONARY_FRAME = 0x184D2A5D
_SKIPPABLE_FRAME = 0x184D2A50
_FRAME_HEADER = "<II"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_TRAINING_BYTES = 4 << 20
_BATCH_BYTES = 4 << 20
_READ_BYTES = 1 << 14

_RECORDS = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 3,
    fs_resolver: FileSystemResolver | None = None,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in the new directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is stored as
    a response and the others as revisits of it. An archive holds about ``archive_bytes`` of records, or one
    larger record. ``captured_at`` defaults to the current time.

    Null HTML is treated as empty, a null URL becomes ``about:blank``, and URL characters that are invalid in a header
    are percent-encoded. Duplicate rows produce duplicate records, and a page without an ID is always a response.
    Other columns are ignored, and empty input produces no records.

    Spark's own writer commits the files, so task retries leave no duplicates. The executors then rename the files
    to their final suffix. This requires ``fs_resolver`` if Arrow doesn't support the path's scheme, such as ``s3a``.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    # Deduplicate payloads by SHA-256, since SHA-1 is vulnerable to collision attacks.
    rows = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "coalesce(html, '') AS text"
    )
    rows = rows.withColumn("content", F.sha2("text", 256))
    with written_steps(spark):
        content_hashes = materialize(
            rows.where(F.octet_length("text") >= min_revisit_bytes).select(
                "page_id", "content"
            )
        )
        canonical_pages = content_hashes.groupBy("content").agg(
            F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")
        )
        duplicates = skew_join(
            content_hashes,
            canonical_pages.where("least < refers_to").drop("least"),
            "content",
        )
        revisits = materialize(duplicates.where("page_id < refers_to").distinct())
        records = rows.join(revisits, ["page_id", "content"], "left").drop("content")
        archives = records.mapInArrow(
            partial(_build_archives, date, archive_bytes, level), "archive binary"
        )
        # The text writer passes bytes through but appends a separator to each row, so use an empty skippable frame.
        separator = struct.pack(_FRAME_HEADER, _SKIPPABLE_FRAME, 0).decode("ascii")
        writer = archives.selectExpr("string(archive)").write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(path, compression="none", lineSep=separator)
    replace_suffix(spark, path, ".txt", SUFFIX, fs_resolver)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from the archives in ``path``, failing on corrupt data.

    The columns are ``archive``, the ``offset`` of the record's frame, ``record_type``, ``page_id``, ``url``,
    ``refers_to``, ``payload_digest`` (base32 SHA-1), ``payload_bytes`` and ``payload``. For a revisit, the digest
    and size describe the referenced payload, and ``payload`` is null. Each task loads one archive at a time.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(
        _read_files, from_arrow_schema(_RECORDS)
    )


def _build_archives(
    date: str, archive_bytes: int, level: int, batches: Batches
) -> Batches:
    records, size = [], 0
    for chunk in text_chunks(batches, _BATCH_BYTES):
        for page in chunk.to_pylist():
            records.append(_build_page_record(date, **page))
            size += len(records[-1])
            if size >= archive_bytes:
                yield pa.record_batch({"archive": [_compress(records, level)]})
                records, size = [], 0
    if records:
        yield pa.record_batch({"archive": [_compress(records, level)]})


def _build_page_record(
    date: str, page_id: int | None, url: str | None, text: str, refers_to: int | None
) -> bytes:
    payload = text.encode()
    digest = _digest(payload)
    is_revisit = refers_to is not None
    block = _header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if not is_revisit:
        block += payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _header("WARC/1.1", fields) + block + _BLANK_LINE


def _header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _compress(records: list[bytes], level: int) -> bytes:
    dictionary = _train_dictionary(records, level)
    compressed_dictionary = zstandard.compress(dictionary.as_bytes(), level)
    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    header = struct.pack(_FRAME_HEADER, _DICTIONARY_FRAME, len(compressed_dictionary))
    return b"".join([header, compressed_dictionary, *map(compressor.compress, records)])


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary on evenly spaced records, repeated if needed since the trainer requires a few dozen samples."""
    total_bytes = sum(map(len, records))
    samples = [
        record[:DICTIONARY_BYTES]
        for record in records[:: total_bytes // _TRAINING_BYTES + 1]
    ]
    dictionary_size = min(DICTIONARY_BYTES, max(1024, total_bytes // 100))
    return zstandard.train_dictionary(
        dictionary_size, samples * (32 // len(samples) + 1), k=256, d=8, level=level
    )


def _read_files(batches: Batches) -> Batches:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            rows, size = [], 0
            for offset, record in _iter_frames(memoryview(content.as_buffer())):
                if page := _parse_page(record):
                    rows.append({"archive": path, "offset": offset, **page})
                    size += len(record)
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORDS)


def _iter_frames(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and the decompressed bytes of each record."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack_from(_FRAME_HEADER, archive, offset)
        if magic & ~0xF == _SKIPPABLE_FRAME:
            offset += struct.calcsize(_FRAME_HEADER) + size
            if magic == _DICTIONARY_FRAME:
                frame_data = bytes(archive[offset - size : offset])
                dictionary = (
                    zstandard.decompress(frame_data)
                    if frame_data.startswith(zstandard.FRAME_HEADER)
                    else frame_data
                )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        frame = decompressor.decompressobj()
        start = offset
        parts = []
        while not frame.eof:
            if not (chunk := archive[offset : offset + _READ_BYTES]):
                raise ValueError(
                    f"the archive ends within the record at offset {start}"
                )
            parts.append(frame.decompress(chunk))
            offset += len(chunk)
        offset -= len(frame.unused_data)
        yield start, b"".join(parts)


def _parse_page(record: bytes) -> dict[str, object] | None:
    fields, body = _parse_header(record)
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    http_fields, payload = _parse_header(body[: int(fields["content-length"])])
    is_revisit = fields["warc-type"] == "revisit"
    expected_digest = fields.get("warc-payload-digest", "")
    digest = expected_digest.removeprefix("sha1:") if is_revisit else _digest(payload)
    if expected_digest.startswith("sha1:") and expected_digest != f"sha1:{digest}":
        raise ValueError(
            f"record {fields['warc-record-id']} does not match its payload digest"
        )
    return {
        "record_type": fields["warc-type"],
        "page_id": _parse_optional_int(fields.get("page-id")),
        "url": fields["warc-target-uri"],
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "payload_digest": digest,
        "payload_bytes": (
            _parse_optional_int(http_fields.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }


def _parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}, body


def _parse_optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)
