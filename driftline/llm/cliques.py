"""Resolve large groups of near-duplicates with one comparison per text.

Jaccard distance is a metric, so texts within half the maximum distance of a common centre are all
pairwise similar. They form a clique whose links can be counted without any pairwise comparisons.
A poor choice of centre leaves more pairs to compare but does not affect the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.batches import as_bytes, group_bounds, align_batches_to_groups
from driftline.llm.minhash import Similarity
from driftline.storage.scratch import materialize

CLIQUE_MEMBER_SCHEMA = "text_id bigint, clique bigint, n_links bigint"

_BLOCK_KEYS = ("centre", "block")
_ROUNDING_TOLERANCE = 1e-12


def find_clique_members(
    entries_df: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    block_weight: int,
) -> DataFrame:
    """Return each clique member with its clique's minimum ID and its link count to other members' documents.

    `entries_df` has one row per text and oversized bucket: `text_id`, `n_copies` and `weight` for the
    text, and `bucket` and `n_texts` for the bucket. `fetch_texts` looks up the `text` for each `text_id`
    in a DataFrame. A text belongs to at most one clique. Tasks compare texts against a centre in
    blocks with a total weight of about `block_weight`.
    """
    closeness = replace(
        similarity, threshold=(1 + similarity.threshold) / 2 + _ROUNDING_TOLERANCE
    )
    candidates_df = materialize(_assign_candidate_centres(entries_df, closeness))
    n_blocks = F.ceil(F.sum("weight") / block_weight).alias("n_blocks")
    centres_df = materialize(candidates_df.groupBy("centre").agg(n_blocks))
    # Replicate the centre to each block with n_copies = 0 so that it sorts before the members.
    centre_rows_df = centres_df.selectExpr(
        "centre", "explode(sequence(0, n_blocks - 1))", "centre AS text_id", "0L"
    )
    members_df = candidates_df.join(centres_df, "centre").withColumn(
        "block", F.pmod(F.hash("text_id"), F.col("n_blocks"))
    )
    blocks_df = members_df.select(*_BLOCK_KEYS, "text_id", "n_copies").union(
        centre_rows_df
    )
    sorted_df = (
        blocks_df.join(fetch_texts(blocks_df), "text_id")
        .repartition(*_BLOCK_KEYS)
        .sortWithinPartitions(*_BLOCK_KEYS, "n_copies")
    )
    filter_close = partial(_filter_close_to_centre, closeness=closeness)
    verified_df = materialize(
        sorted_df.mapInArrow(
            filter_close, "centre bigint, text_id bigint, n_copies bigint"
        )
    )
    totals_df = verified_df.groupBy("centre").agg(
        F.min("text_id").alias("clique"), F.sum("n_copies").alias("n_docs")
    )
    return verified_df.join(materialize(totals_df), "centre").selectExpr(
        "text_id", "clique", "n_docs - n_copies AS n_links"
    )


def _assign_candidate_centres(
    entries_df: DataFrame, closeness: Similarity
) -> DataFrame:
    """Assign each text the `centre` that represents the most of its buckets, if it is a plausible match.

    A bucket's representative is its most typical text: the one with the largest sum of bucket sizes.
    """
    typicality = F.sum("n_texts").over(Window.partitionBy("text_id"))
    entries_df = materialize(
        entries_df.select(
            "text_id", "n_copies", "weight", "bucket", typicality.alias("typicality")
        )
    )
    representatives_df = entries_df.groupBy("bucket").agg(
        F.max(F.struct("typicality", "text_id"))["text_id"].alias("centre")
    )
    votes_df = (
        entries_df.join(materialize(representatives_df), "bucket")
        .groupBy("text_id", "n_copies", "weight", "centre")
        .count()
    )
    expected_votes = closeness.n_bands * closeness.threshold**closeness.band_values
    return (
        votes_df.filter(F.col("count") >= expected_votes / 2)
        .groupBy("text_id", "n_copies", "weight")
        .agg(F.max(F.struct("count", "centre"))["centre"].alias("centre"))
    )


def _filter_close_to_centre(
    batches: Iterator[pa.RecordBatch], closeness: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, _BLOCK_KEYS):
        for start, end in pairwise(group_bounds(batch, _BLOCK_KEYS).tolist()):
            if len(member_indices := np.arange(1, end - start)):
                pairs = np.column_stack([np.zeros_like(member_indices), member_indices])
                close_indices = closeness.verified(
                    as_bytes(batch["text"][start:end]), pairs
                )[:, 1]
                yield batch.select(["centre", "text_id", "n_copies"]).take(
                    start + close_indices
                )
