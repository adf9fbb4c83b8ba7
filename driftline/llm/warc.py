"""Write and read pages as dictionary-compressed WARC files.

Tasks write the files directly, so the directory must be accessible to Arrow on every executor:
a shared mount, HDFS or an object store.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain

from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm.batches import map_rows
from driftline.llm.columns import broadcast_if_small, content_hash, null_to_empty
from driftline.llm.warc_format import encode_record, read_records, train_compressor
from driftline.storage.folders import Folder
from driftline.storage.scratch import materialize

_INDEX_DIR = "index"
_INDEX_SCHEMA = (
    "page_id bigint, file string, record_no bigint, offset bigint, length bigint"
)
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)
# Files keep this suffix until they are indexed, so output from failed attempts is never mistaken for an archive.
_IN_PROGRESS_SUFFIX = ".open"


@dataclass(frozen=True)
class ArchiveSettings:
    """Compression, file size and deduplication settings for WARC archives.

    Each task trains a dictionary of at most `dictionary_bytes` on its first `sample_bytes` of
    records, and rolls over to a new file after `file_bytes`. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the lowest id is written as a response
    record and its duplicates as revisit records.
    """

    min_revisit_bytes: int = 0
    level: int = 6
    dictionary_bytes: int = 112_640
    sample_bytes: int = 2**22
    file_bytes: int = 2**30


def write_archives(
    pages: DataFrame,
    path: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to a new directory.

    Returns the archive index: each record's `page_id`, `file`, `record_no`, `offset` and `length`.
    Null HTML becomes an empty payload, a null URL becomes `about:blank`, and long pages are not
    truncated. A page with a null id is written but is never the target of a revisit record. Rows
    tied for the lowest id are all written as responses. Other columns are ignored, and empty input
    produces no archive files.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.names():
        raise ValueError(f"{path} is not empty")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files, uri=folder.create().uri, date=date, settings=settings
    )
    index_df = map_rows(
        _with_originals(pages, settings.min_revisit_bytes),
        write_partition,
        _INDEX_SCHEMA,
    )
    index_df.write.parquet((folder / _INDEX_DIR).path)
    committed_df = map_rows(
        _list_archive_files(folder),
        partial(_commit_files, uri=folder.uri),
        "file string",
    )
    committed_df.write.mode("append").save(format="noop")
    return (folder / _INDEX_DIR).read(_INDEX_SCHEMA)


def read_archives(
    spark: SparkSession, path: str, *, with_payloads: bool = True
) -> DataFrame:
    """Read every `warc_format.Record` from a directory written by `write_archives`, one file per task.

    Payloads are verified against their digests, even when `with_payloads=False` returns them as null.
    """
    folder = Folder(spark, path)
    uri = folder.uri

    def read_partition(names: Iterable[tuple]) -> Iterator[tuple]:
        fs, base_path = _resolve_filesystem(uri)
        for (name,) in names:
            with fs.open_input_file(posixpath.join(base_path, name)) as file:
                for record in read_records(file):
                    yield record if with_payloads else record._replace(payload=None)

    return map_rows(_list_archive_files(folder), read_partition, _RECORD_SCHEMA)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return `page_id`, `url`, `payload` and, for duplicates, the `original` page's id and URL."""
    payload = null_to_empty("html").cast("binary").alias("payload")
    hashed_df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload,
        content_hash("html").alias("content"),
    )
    first_page = F.min(
        F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    ).alias("first")
    by_content = hashed_df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates_df = materialize(
        by_content.agg(first_page, F.count("*").alias("n")).filter("n > 1")
    )
    original = F.when(
        ~F.col("first.page_id").eqNullSafe(F.col("page_id")), F.col("first")
    ).alias("original")
    joined_df = hashed_df.join(
        broadcast_if_small(duplicates_df, duplicates_df.count()), "content", "left"
    )
    return joined_df.select("page_id", "url", "payload", original)


def _write_files(
    pages: Iterable[tuple], uri: str, date: str, settings: ArchiveSettings
) -> Iterator[tuple]:
    records = ((page[0], encode_record(*page, date)) for page in pages)
    sample, sampled_bytes = [], 0
    while sampled_bytes < settings.sample_bytes and (entry := next(records, None)):
        sample.append(entry)
        sampled_bytes += len(entry[1])
    if not sample:
        return
    sampled_records = [record for _, record in sample]
    dictionary_frame, compressor = train_compressor(
        sampled_records, settings.dictionary_bytes, settings.level
    )
    fs, base_path = _resolve_filesystem(uri)
    records = chain(sample, records)
    for first_record in records:
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        offset = len(dictionary_frame)
        temp_path = posixpath.join(base_path, name + _IN_PROGRESS_SUFFIX)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            file.write(dictionary_frame)
            for record_no, (page_id, record) in enumerate(
                chain([first_record], records)
            ):
                length = file.write(compressor.compress(record))
                yield page_id, name, record_no, offset, length
                if (offset := offset + length) >= settings.file_bytes:
                    break


def _list_archive_files(folder: Folder) -> DataFrame:
    files_df = (
        (folder / _INDEX_DIR).read(_INDEX_SCHEMA).filter("record_no = 0").select("file")
    )
    return files_df.repartition(max(files_df.count(), 1))


def _commit_files(names: Iterable[tuple], uri: str) -> Iterator[tuple]:
    """Rename in-progress files to their final names, skipping any committed by an earlier attempt."""
    fs, base_path = _resolve_filesystem(uri)
    for (name,) in names:
        path = posixpath.join(base_path, name)
        if fs.get_file_info(path).type == FileType.NotFound:
            fs.move(path + _IN_PROGRESS_SUFFIX, path)
        yield (name,)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
