"""WARC 1.1 records in Zstandard files, following the IIPC's "Zstandard Compression for WARC Files".

A file starts with its dictionary in a skippable frame. Each record is a separate frame, which allows
random access by offset, while the dictionary makes up for the poor compression ratio of small frames.
"""

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A dictionary only offsets its storage overhead when the records total many times its size.
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 20
_MIN_DICTIONARY_BYTES = 256
_MIN_SAMPLES = 8


class Record(NamedTuple):
    """A decoded WARC record. Revisit records have no `payload` but retain its size and digest."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of the payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: Mapping | None,
    date: str,
) -> bytes:
    """Encode a response record, or a revisit record if `original` (`page_id`, `url`) is given."""
    digest = payload_digest(payload)
    block = _HTTP_HEADER % len(payload) + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _sanitize_target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Target-URI": _sanitize_target_uri(original["url"]),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def train_compressor(
    records: Sequence[bytes], max_bytes: int, level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on the records and return its skippable frame and a compressor that uses it."""
    # Training fails with too few samples, so repeat the records to reach the minimum.
    samples = list(records) * -(-_MIN_SAMPLES // len(records))
    size = min(max_bytes, sum(map(len, records)) // _SAMPLE_BYTES_PER_DICTIONARY_BYTE)
    size = max(size, _MIN_DICTIONARY_BYTES)
    dictionary = zstandard.train_dictionary(
        size, samples, k=200, d=8, split_point=1.0, level=level
    )
    compressed = zstandard.ZstdCompressor(level=level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    frame = (
        struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_FRAME_MAGIC, len(compressed))
        + compressed
    )
    return frame, zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_checksum=True
    )


def read_records(file: BinaryIO, offset: int | None = None) -> Iterator[Record]:
    """Yield the records of an open archive, starting at `offset` if given. Raises on corrupt data."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != _DICTIONARY_FRAME_MAGIC:
        raise ValueError("the archive doesn't start with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(file.read(size)))
    if offset is not None:
        file.seek(offset)
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        file, read_across_frames=True, closefd=False
    )
    stream = io.BufferedReader(reader)
    while stream.readline():
        fields = _read_fields(stream)
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record {fields['WARC-Record-ID']} is cut short")
        yield _decode_record(fields, io.BytesIO(block))


def _decode_record(fields: Mapping[str, str], block: BinaryIO) -> Record:
    block.readline()
    n_bytes = int(_read_fields(block)["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = block.read() if fields["WARC-Type"] == "response" else None
    if payload is not None and (len(payload), payload_digest(payload)) != (
        n_bytes,
        digest,
    ):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} doesn't match its digest"
        )
    id_fields = "WARC-Page-ID", "WARC-Refers-To-Page-ID"
    page_id, refers_to = (
        int(fields[name]) if name in fields else None for name in id_fields
    )
    return Record(
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        refers_to,
        n_bytes,
        digest,
        payload,
    )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    return dict(line.decode().split(": ", 1) for line in lines)


def _record_id(page_id: int | None, url: str | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest} {date}').urn}>"


def _sanitize_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so the URL cannot break a header line."""
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )
