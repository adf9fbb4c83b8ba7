"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length."""

import math
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.batches import (
    unflatten_bytes,
    positions_within_runs,
    split_batches_by_bytes,
)
from driftline.llm.best_fit import VectorBestFit
from driftline.llm.columns import null_to_empty
from driftline.llm.token_ids import ID_TYPE, Encoder
from driftline.storage.scratch import materialize

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    fit: VectorBestFit = VectorBestFit(),
    pieces_per_task: int = 20_000,
) -> DataFrame:
    """Tokenize and pack `docs` (`doc_id`, `text`), returning one row per piece with its `sequence_id` and `offset`.

    Each text is encoded using a `tokenizers` file and terminated with `end_id`. A document longer
    than a sequence is split into full-length pieces, with any remainder in the first piece. Each
    piece has its `doc_id`, its index `piece`, its `start` in the document, its `length`, and its
    token `ids` as little-endian 32-bit integers.

    Each full-length piece becomes its own sequence. Shorter pieces are repartitioned round-robin, so
    every task sees a similar length distribution, and are bin-packed within each partition by `fit`.

    A null or empty text becomes the single token `end_id`. Null ids pass through, and duplicate rows
    are packed separately. Pieces of equal length are ordered by id. Other columns are ignored, and
    empty input returns an empty result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    encoder = Encoder(Path(tokenizer_path).read_text("utf-8"))
    tokenize = partial(
        _tokenize_and_split, encoder=encoder, end_id=end_id, max_tokens=fit.max_tokens
    )
    pieces = materialize(texts.mapInArrow(tokenize, _PIECE_SCHEMA), compression="zstd")

    is_full = F.col("length") == fit.max_tokens
    n_partitions = max(1, math.ceil(pieces.filter(~is_full).count() / pieces_per_task))
    short_pieces = pieces.filter(~is_full).repartition(n_partitions)
    packed_df = short_pieces.mapInArrow(
        partial(_pack_partition, fit=fit),
        f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint",
    )
    # Packed sequences get odd ids and full-length pieces get even ids. A materialized table is
    # re-read in the same order, so the ids are stable across task retries.
    packed_df = packed_df.withColumn(
        "sequence_id",
        (F.col("sequence_id") * n_partitions + F.spark_partition_id()) * 2 + 1,
    )
    full_piece_columns = {
        "sequence_id": F.monotonically_increasing_id() * 2,
        "offset": F.lit(0).cast("long"),
    }
    return packed_df.union(pieces.filter(is_full).withColumns(full_piece_columns))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output by `sequence_id` into concatenated `ids` and per-piece `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, max_tokens: int
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer threading because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    for batch in split_batches_by_bytes(batches):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // max_tokens)
        row_indices = np.repeat(np.arange(batch.num_rows), n_pieces)
        piece_indices = positions_within_runs(n_pieces)
        ends = (
            doc_lengths[row_indices]
            - (n_pieces[row_indices] - 1 - piece_indices) * max_tokens
        )
        piece_lengths = np.minimum(ends, max_tokens)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - piece_lengths,
                "length": piece_lengths,
                "ids": unflatten_bytes(
                    ids, np.append(0, np.cumsum(piece_lengths)) * ID_TYPE.itemsize
                ).cast(pa.binary()),
            }
        )


def _pack_partition(
    batches: Iterator[pa.RecordBatch], fit: VectorBestFit
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    pieces = pa.Table.from_batches(batches)
    tie_breakers = ((name, "ascending") for name in ("doc_id", "piece", "ids"))
    order = pc.sort_indices(
        pieces, [("length", "descending"), *tie_breakers]
    ).to_numpy()
    placements = np.empty((2, pieces.num_rows), np.int64)
    placements[:, order] = fit.place(pieces["length"].to_numpy()[order])
    yield from pieces.append_column("sequence_id", [placements[0]]).append_column(
        "offset", [placements[1]]
    ).to_batches()
