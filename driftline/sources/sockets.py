"""Stream text lines from a TCP socket, using the schema of a recorded line feed."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_socket_lines(spark: SparkSession, address: str) -> DataFrame:
    """Return a streaming DataFrame of the lines sent by the server at `host:port`.

    Sockets aren't replayable, so a job that reads from one can't be resumed: give each run a new output.
    If you need recovery, record the feed and stream the recording.
    """
    host, _, port = address.rpartition(":")
    options = {"host": host, "port": int(port), "numPartitions": 1}
    return add_arrival_metadata(
        spark.readStream.format("socket").options(**options).load()
    )


def add_arrival_metadata(df: DataFrame) -> DataFrame:
    """Convert a single partition of lines in a `value` column to `msg_id`, `raw_line` and `arrived_at`.

    `arrived_at` is the micro-batch start time. IDs are sequential, starting at that time in microseconds.
    """
    now = F.current_timestamp()
    lines_df = df.select(
        F.unix_micros(now).alias("msg_id"), F.col("value").alias("raw_line")
    )
    return lines_df.mapInPandas(
        _assign_msg_ids, "msg_id bigint, raw_line string"
    ).withColumn("arrived_at", now)


def _assign_msg_ids(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    offset = 0
    for chunk in chunks:
        yield chunk.assign(msg_id=chunk["msg_id"] + range(offset, offset + len(chunk)))
        offset += len(chunk)
