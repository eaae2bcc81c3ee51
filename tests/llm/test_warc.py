import base64
import hashlib
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from playmart.llm.warc import read_archives, write_archives
from tests.llm.corpus import make_random_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows


def pages(spark, rows):
    return make_df(spark, "page_id bigint, url string, html string", rows)


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_pages_round_trip_with_duplicates_as_revisits_of_max_page_id(spark, tmp_path):
    edge_case_html = "é\r\n\r\nWARC/1.1\r\n\x00"
    long_html = make_random_text(1, 60_000)
    rows = [
        (1, "http://a.example/", edge_case_html),
        (5, "é x\r\nWARC-Type: request", edge_case_html),
        (2, None, None),
        (3, "", ""),
        (4, "u", long_html),
        (4, "u", long_html),
        (None, "u", edge_case_html),
    ]
    write_archives(
        with_conflicting_columns(pages(spark, rows)),
        f"{tmp_path}/out",
        archive_bytes=1000,
    )
    assert collect_sorted_rows(
        read_archives(spark, f"{tmp_path}/out").drop("archive", "offset")
    ) == [
        (
            "response",
            None,
            "u",
            None,
            digest(edge_case_html),
            17,
            edge_case_html.encode(),
        ),
        ("response", 3, "about:blank", None, digest(""), 0, b""),
        *[
            (
                "response",
                4,
                "u",
                None,
                digest(long_html),
                len(long_html),
                long_html.encode(),
            )
        ]
        * 2,
        (
            "response",
            5,
            "%C3%A9%20x%0D%0AWARC-Type:%20request",
            None,
            digest(edge_case_html),
            17,
            edge_case_html.encode(),
        ),
        ("revisit", 1, "http://a.example/", 5, digest(edge_case_html), 17, None),
        ("revisit", 2, "about:blank", 3, digest(""), 0, None),
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_archives(pages(spark, rows), f"{tmp_path}/out", min_revisit_bytes=3)
    records_df = read_archives(spark, f"{tmp_path}/out")
    assert collect_sorted_rows(records_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    ]


def test_embedded_dictionary_supports_random_access_and_reduces_size(spark, tmp_path):
    rows = [
        (
            n,
            f"http://a.example/{n}",
            f"<nav>{make_random_text(0, 80)}</nav>{make_random_text(n, 20)}",
        )
        for n in range(1, 1500)
    ]
    write_archives(
        pages(spark, rows).coalesce(1),
        f"{tmp_path}/out",
        datetime(2025, 6, 15, tzinfo=UTC),
    )
    (file,) = (tmp_path / "out").glob("*.warc.zst")
    archive = file.read_bytes()
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)

    offsets = collect_sorted_rows(
        read_archives(spark, f"{tmp_path}/out"), "page_id", "offset"
    )
    records = [
        decompressor.decompressobj().decompress(archive[offset:])
        for _, offset in offsets
    ]
    assert all(
        record.endswith(f"{html}\r\n\r\n".encode())
        for record, (*_, html) in zip(records, rows, strict=True)
    )
    assert (
        records[0].startswith(b"WARC/1.1\r\n")
        and b"WARC-Date: 2025-06-15T00:00:00Z\r\n" in records[0]
    )
    assert (
        zstandard.get_frame_parameters(archive[offsets[0][1] :]).dict_id
        == dictionary.dict_id()
    )
    assert decompressor.stream_reader(
        archive, read_across_frames=True
    ).readall() == b"".join(records)
    assert len(archive) < 0.6 * sum(
        len(zstandard.compress(record)) for record in records
    )

    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / file.name).write_bytes(archive[:-30])
    with pytest.raises(PythonException, match="ends within the record"):
        read_archives(spark, f"{tmp_path}/cut").collect()


def test_reference_parser_reads_expected_records(spark, tmp_path):
    rows = [
        (n, f"http://a.example/{n}", make_random_text(n % 70, 40)) for n in range(200)
    ]
    write_archives(pages(spark, rows).coalesce(1), f"{tmp_path}/out")
    (archive,) = (file.read_bytes() for file in (tmp_path / "out").glob("*.warc.zst"))
    dictionary = zstandard.decompress(
        archive[8 : 8 + int.from_bytes(archive[4:8], "little")]
    )
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    remaining = decompressor.stream_reader(archive, read_across_frames=True).readall()
    actual = {}
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        block = remaining[: int(fields["Content-Length"])]
        remaining = remaining[int(fields["Content-Length"]) + 4 :]
        payload = block.partition(b"\r\n\r\n")[2].decode()
        actual[fields["WARC-Target-URI"]] = (
            fields["WARC-Type"],
            payload,
            fields["WARC-Payload-Digest"],
        )
    max_id_by_html = {html: n for n, _, html in rows}
    assert actual == {
        url: (
            *(("response", html) if n == max_id_by_html[html] else ("revisit", "")),
            f"sha1:{digest(html)}",
        )
        for n, url, html in rows
    }


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(pages(spark, []), f"{tmp_path}/out")
    assert collect_sorted_rows(read_archives(spark, f"{tmp_path}/out")) == []
