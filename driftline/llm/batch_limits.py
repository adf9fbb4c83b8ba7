"""Limit Spark's internal batch sizes to fit in task memory, regardless of document length.

Spark reads Parquet 4,096 rows at a time, and its writer checks the page size only every 100 to
10,000 rows. With book-length documents, that exhausts the heap. These settings don't affect results.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"
# Row-count config keys and their defaults.
_ROW_LIMITS = {
    _READER_BATCH_SIZE_KEY: 4096,
    "parquet.page.size.row.check.min": 100,
    "parquet.page.size.row.check.max": 10_000,
}
_BYTE_LIMITS = ("spark.sql.execution.arrow.maxBytesPerBatch", "parquet.block.size")


def limit_batch_bytes(docs: DataFrame, max_bytes: int = 2**24) -> DataFrame:
    """Configure the session to read and write about `max_bytes` of `text` per batch. Return `docs` as is.

    Text sizes are measured in one pass so that the bound holds for any row order. An oversized text
    gets its own batch and is never split. Row limits are only ever lowered, and user-configured byte
    limits are preserved. Spark reads these settings at query execution time, so they stay in effect
    until the enclosing `batch_limits_scope` exits or, without one, until the session ends.
    """
    conf = docs.sparkSession.conf
    text_bytes = F.octet_length("text")
    with batch_limits_scope(docs.sparkSession):
        conf.set(_READER_BATCH_SIZE_KEY, 1)
        size_buckets = (
            docs.groupBy(F.ceil(F.log2(text_bytes)))
            .agg(F.max(text_bytes), F.count("*"))
            .collect()
        )
    max_rows = _max_rows_per_batch(
        ((max_size, n_texts) for _, max_size, n_texts in size_buckets if max_size),
        max_bytes,
    )
    if max_rows is not None:
        for key, default in _ROW_LIMITS.items():
            conf.set(key, min(max_rows, int(conf.get(key, str(default)))))
        for key in _BYTE_LIMITS:
            conf.set(key, conf.get(key, str(max_bytes)))
    return docs


@contextmanager
def batch_limits_scope(spark: SparkSession) -> Iterator[None]:
    """Restore the session's original batch limits on exit."""
    original_conf = {
        key: spark.conf.get(key, None) for key in (*_ROW_LIMITS, *_BYTE_LIMITS)
    }
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _max_rows_per_batch(
    size_buckets: Iterable[tuple[int, int]], byte_budget: int
) -> int | None:
    """Return how many of the largest texts fit in `byte_budget` (at least 1), or None if all texts fit."""
    n_rows = 0
    for size, n_texts in sorted(size_buckets, reverse=True):
        if size * n_texts > byte_budget:
            return max(1, n_rows + byte_budget // size)
        n_rows = n_rows + n_texts
        byte_budget = byte_budget - size * n_texts
    return None
