import base64
import hashlib
import struct
from pathlib import Path

import pytest
import zstandard

from driftline.llm.queries import archived_pages, read_table
from driftline.llm.warc import ArchiveSettings, read_archives, write_archives
from driftline.llm.warc_format import read_records
from tests.comparing import assert_rows_equal
from tests.llm.corpus import stored, table

PAGE_SCHEMA = "page_id bigint, url string, html string"


def size_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_query_round_trips_every_page(spark, small_dir):
    pages = stored(small_dir, "pages")
    expected = []
    for page in pages:
        original_id = min(
            other["page_id"] for other in pages if other["html"] == page["html"]
        )
        type_and_reference = (
            ("response", None)
            if original_id == page["page_id"]
            else ("revisit", original_id)
        )
        expected.append(
            (page["page_id"], *size_and_digest(page["html"]), *type_and_reference)
        )
    assert_rows_equal(archived_pages(spark, small_dir), expected)


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic payload that mimics the boundary between two WARC records.
    fake_boundary = "é\x00\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_page = "<p>😀</p>" * 600_000
    cases = [
        (9, "http://a/", fake_boundary, "http://a/", "revisit", -3),
        (
            -3,
            "http://a/ü \r\nWARC-Type: x",
            fake_boundary,
            "http://a/ü%20%0D%0AWARC-Type:%20x",
            "response",
            None,
        ),
        (None, "http://b/", fake_boundary, "http://b/", "revisit", -3),
        (None, "http://c/", "alone", "http://c/", "response", None),
        (4, None, None, "about:blank", "response", None),
        (5, "", "", "about:blank", "revisit", 4),
        *[(6, "http://d/", long_page, "http://d/", "response", None)] * 2,
    ]
    path = str(tmp_path / "with space%20")
    write_archives(table(spark, PAGE_SCHEMA, [case[:3] for case in cases]), path)
    expected = [
        (
            page_id,
            url,
            warc_type,
            refers_to,
            *size_and_digest(html),
            (html or "").encode() if warc_type == "response" else None,
        )
        for page_id, _, html, url, warc_type, refers_to in cases
    ]
    assert_rows_equal(read_archives(spark, path), expected)
    with pytest.raises(ValueError, match="not empty"):
        write_archives(table(spark, PAGE_SCHEMA, []), path)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, output):
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(1, "u", "éé"), (2, "u", "éé"), (3, "u", "abc"), (4, "u", "abc")],
    )
    write_archives(pages_df, output, ArchiveSettings(min_revisit_bytes=4))
    assert_rows_equal(
        read_archives(spark, output).select("page_id", "refers_to"),
        [(1, None), (2, 1), (3, None), (4, None)],
    )


def test_files_start_with_zstd_dictionary_and_store_one_frame_per_record(
    spark, medium_dir, output
):
    pages_df = read_table(spark, medium_dir, "pages")
    index = write_archives(
        pages_df, output, ArchiveSettings(file_bytes=150_000)
    ).collect()
    files = {path.name: path.read_bytes() for path in Path(output).glob("pages-*")}
    assert len(files) > 1 and files.keys() == {entry.file for entry in index}
    size_without_dictionary = 0
    for entry in index:
        data = files[entry.file]
        magic, dictionary_size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + dictionary_size])
        )
        frame = data[entry.offset : entry.offset + entry.length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record.startswith(b"WARC/1.1\r\n")
        size_without_dictionary += len(
            zstandard.compress(record, ArchiveSettings.level)
        )
    assert sum(entry.length for entry in index) < 0.8 * size_without_dictionary

    last_path = Path(output, index[-1].file)
    with last_path.open("rb") as file:
        assert next(read_records(file, index[-1].offset)).page_id == index[-1].page_id
    # Corrupt the end of the file to verify that reading fails.
    last_path.write_bytes(files[last_path.name][:-9] + b"corrupted")
    with last_path.open("rb") as file, pytest.raises((zstandard.ZstdError, ValueError)):
        list(read_records(file))


def test_empty_input(spark, output):
    assert write_archives(table(spark, PAGE_SCHEMA, []), output).collect() == []
    assert read_archives(spark, output).collect() == []
