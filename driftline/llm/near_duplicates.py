"""Find near-duplicates by self-joining a corpus on the Jaccard similarity of word n-grams.

1. Exact duplicates are collapsed into a single representative text.
2. Texts whose MinHash signatures match in a band share an LSH bucket. Large buckets are split into
   blocks, and each pair of blocks is a tile, so no task holds a whole bucket and no bucket is capped.
3. In large buckets, texts very close to a common centre form `cliques`. Pairs within a clique are
   known to be similar, so the blocks of a bucket's largest clique aren't paired with each other.
4. Within a tile, pairs are pruned by their posterior probability of being similar. Text is fetched
   only for the remaining pairs, which are then verified exactly.
5. Pairs are never shuffled. For each text, a tile emits its link count and the minimum text ID it
   is connected to. The similarity classes are the resulting connected components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.batches import (
    as_bytes,
    unflatten_bytes,
    flatten_to_bytes,
    group_bounds,
    split_batches_by_bytes,
    align_batches_to_groups,
)
from driftline.llm.cliques import CLIQUE_MEMBER_SCHEMA, find_clique_members
from driftline.llm.columns import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    content_hash,
    null_to_empty,
)
from driftline.llm.minhash import VALUE_BYTES, Similarity, compute_match_matrices
from driftline.operators.components import find_component_roots
from driftline.storage.scratch import materialize
from driftline.storage.tables import empty_table

_TILE_KEYS = ("bucket", "band", "low_block", "high_block")
# A text's weight is its word count with this minimum, so block weight bounds both memory use and pair count.
_MIN_WEIGHT = 2000


def find_similarity_classes(
    docs_df: DataFrame, similarity: Similarity = Similarity(), block_size: int = 500
) -> DataFrame:
    """Cluster near-duplicates, returning one row per `doc_id` with its `class_id` and `n_links`.

    `n_links` counts the other documents similar to it, including exact duplicates. `class_id` is
    the minimum ID in its connected component, which is its own ID if it has no links.

    Texts are compared in full, and null text is treated as empty. A text shorter than one shingle
    matches only texts with the same words. Rows with a null ID are excluded. Rows that share an ID
    count as one document, using the text with the smallest SHA-256. The threshold is inclusive.
    Columns other than `doc_id` and `text` are ignored, and empty input produces empty output.
    `block_size` limits the work per task and does not affect the result.
    """
    return _assign_classes(docs_df, similarity, block_size).select(
        "doc_id", "class_id", "n_links"
    )


def deduplicate_by_similarity(
    docs_df: DataFrame, similarity: Similarity = Similarity(), block_size: int = 500
) -> DataFrame:
    """Keep one row for the minimum `doc_id` in each similarity class, plus all rows with a null ID.

    All columns are preserved regardless of name. See `find_similarity_classes` for the matching rules.
    """
    classes_df = _assign_classes(docs_df, similarity, block_size)
    is_representative = (F.col("doc_id") == F.col("class_id")).alias("stays")
    affected_df = materialize(
        classes_df.filter("doc_id != class_id OR n_rows > 1").select(
            "doc_id", is_representative
        )
    )
    n_affected, n_duplicate_ids = affected_df.agg(
        F.count("*"), F.count_if("stays")
    ).first()
    rows_df = docs_df.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    deduplicated_df = rows_df.join(
        broadcast_if_small(affected_df, n_affected), "doc_id", "left_anti"
    )
    if n_duplicate_ids:
        duplicate_rows_df = rows_df.join(
            broadcast_if_small(affected_df.filter("stays"), n_duplicate_ids),
            "doc_id",
            "left_semi",
        )
        tiebreaker = F.struct(content_hash("row.text"), F.xxhash64(F.to_json("row")))
        deduplicated_df = deduplicated_df.union(
            duplicate_rows_df.groupBy("doc_id").agg(F.min_by("row", tiebreaker))
        )
    return deduplicated_df.select("row.*")


def _assign_classes(
    docs_df: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    rows_df = docs_df.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    ).filter("doc_id IS NOT NULL")
    signatures_df = materialize(_compute_signatures(rows_df, similarity))
    distinct_texts_df = materialize(
        signatures_df.groupBy("content").agg(
            F.min("doc_id").alias("text_id"),
            F.count("*").alias("n_copies"),
            F.greatest(F.first("n_words"), F.lit(_MIN_WEIGHT)).alias("weight"),
            F.first("signature").alias("signature"),
        )
    )
    edges_df = _find_similarity_links(
        distinct_texts_df, rows_df, similarity, block_size * _MIN_WEIGHT
    )
    roots_df = find_component_roots(edges_df, "text_id", "least_id").toDF(
        "text_id", "root"
    )
    link_counts_df = (
        edges_df.groupBy("text_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots_df, "text_id", "left")
    )
    duplicate_texts_df = materialize(
        distinct_texts_df.join(link_counts_df, "text_id", "left")
        .selectExpr(
            "content",
            "coalesce(root, text_id) AS class_id",
            "n_copies - 1 + coalesce(n_links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    return signatures_df.join(
        broadcast_if_small(duplicate_texts_df, duplicate_texts_df.count()),
        "content",
        "left",
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
        "n_rows",
    )


def _compute_signatures(rows: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each `doc_id` with its `n_rows` and its text's `content` hash, `n_words` and `signature`."""

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            tokenized_texts = map(similarity.words, as_bytes(batch["text"]))
            n_words, signatures = zip(
                *(
                    (len(words), similarity.signature(words))
                    for words in tokenized_texts
                )
            )
            output_batch = batch.drop_columns("text").append_column(
                "n_words", pa.array(n_words, pa.int64())
            )
            yield output_batch.append_column(
                "signature", pa.array(signatures, pa.binary())
            )

    schema = "doc_id bigint, content binary, n_words bigint, signature binary"
    grouped_by_id = (
        rows.withColumn("content", content_hash("text"))
        .mapInArrow(add_signatures, schema)
        .groupBy("doc_id")
    )
    canonical_record = F.min(F.struct("content", "n_words", "signature")).alias(
        "chosen"
    )
    return grouped_by_id.agg(canonical_record, F.count("*").alias("n_rows")).select(
        "doc_id", "n_rows", "chosen.*"
    )


def _find_similarity_links(
    originals: DataFrame, rows: DataFrame, similarity: Similarity, block_weight: int
) -> DataFrame:
    """Return the local `least_id` and `n_links` of each linked `text_id`, with one row per tile or clique."""
    fetch_texts = partial(_fetch_candidate_texts, originals=originals, rows=rows)
    # Materialize the aggregate before joining so that Spark can split skewed buckets in the join.
    buckets_df = materialize(
        _explode_bands(originals, similarity)
        .groupBy("bucket")
        .agg(*_sizes())
        .filter("n_texts > 1")
    )
    oversized_df = buckets_df.filter(F.col("weight") > block_weight).select(
        "bucket", "n_texts"
    )
    cliques_df = empty_table(rows.sparkSession, CLIQUE_MEMBER_SCHEMA)
    if n_oversized := oversized_df.count():
        entries_df = _explode_bands(originals, similarity).join(
            broadcast_if_small(oversized_df, n_oversized), "bucket"
        )
        cliques_df = materialize(
            find_clique_members(entries_df, fetch_texts, similarity, block_weight)
        )
    texts_df = originals.join(
        broadcast_if_small(cliques_df.drop("n_links"), cliques_df.count()),
        "text_id",
        "left",
    )

    signatures_df = texts_df.selectExpr(
        "text_id", "coalesce(clique, text_id) AS clique", "n_copies", "signature"
    )
    members_df = _by_tile(
        _assign_tiles(
            _explode_bands(texts_df, similarity), buckets_df, block_weight
        ).join(signatures_df, "text_id")
    )
    candidates_df = materialize(
        members_df.mapInArrow(
            partial(_prune_candidates, similarity=similarity), members_df.schema
        )
    )
    verify = partial(_verify_candidates, similarity=similarity)
    candidate_texts_df = _by_tile(
        candidates_df.join(fetch_texts(candidates_df), "text_id")
    )
    return materialize(
        candidate_texts_df.mapInArrow(
            verify, "text_id bigint, least_id bigint, n_links bigint"
        )
    ).union(cliques_df)


def _explode_bands(texts_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Explode each text into one row per `band`, with its LSH `bucket` for that band."""
    band_bytes = similarity.band_values * VALUE_BYTES
    bucket_exprs = (
        f"xxhash64({band}, substring(signature, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(similarity.n_bands)
    )
    return texts_df.selectExpr(
        "*", f"posexplode(array({', '.join(bucket_exprs)})) AS (band, bucket)"
    )


def _sizes() -> list[Column]:
    return [F.count("*").alias("n_texts"), F.sum("weight").alias("weight")]


def _assign_tiles(
    entries_df: DataFrame, buckets_df: DataFrame, block_weight: int
) -> DataFrame:
    """Assign texts to tiles, returning one row per text and tile.

    A bucket's largest clique goes into "closed" blocks, and its other texts into "open" blocks, which
    are numbered first. Every tile includes an open block, so a bucket that contains only one text or
    one clique produces no tiles.
    """

    def build_block_count_expr(n_texts: str, weight: str) -> str:
        return f"int(least(ceil(({weight}) / {block_weight}), {n_texts}))"

    clique_sizes_df = (
        entries_df.filter("clique IS NOT NULL")
        .groupBy("bucket", "clique")
        .agg(*_sizes())
    )
    largest_cliques_df = clique_sizes_df.groupBy("bucket").agg(
        F.max(F.struct("weight", "n_texts", "clique")).alias("largest")
    )
    closed_texts = "zeroifnull(largest.n_texts)"
    closed_weight = "zeroifnull(largest.weight)"
    layouts_df = buckets_df.join(largest_cliques_df, "bucket", "left").selectExpr(
        "bucket",
        "largest.clique AS closed_clique",
        build_block_count_expr(closed_texts, closed_weight) + " AS n_closed",
        build_block_count_expr(f"n_texts - {closed_texts}", f"weight - {closed_weight}")
        + " AS n_open",
    )
    block_expr = "if(clique = closed_clique, n_open + pmod(hash(text_id), n_closed), pmod(hash(text_id), n_open))"
    paired_block_expr = "explode(sequence(0, if(clique = closed_clique, n_open, n_open + n_closed) - 1))"
    return (
        entries_df.join(materialize(layouts_df.filter("n_open > 0")), "bucket")
        .selectExpr(
            "bucket",
            "band",
            "text_id",
            f"{block_expr} AS block",
            f"{paired_block_expr} AS other",
        )
        .withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
        .select(*_TILE_KEYS, "block", "text_id")
    )


def _by_tile(members: DataFrame) -> DataFrame:
    return members.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block", "text_id"
    )


def _fetch_candidate_texts(
    suspects: DataFrame, originals: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return one (`text_id`, `text`) row for each candidate that needs verification."""
    candidate_ids_df = materialize(
        originals.select("text_id", "content").join(suspects, "text_id", "left_semi")
    )
    texts_df = rows.withColumnRenamed("doc_id", "text_id")
    if candidate_ids_df.count() <= MAX_BROADCAST_ROWS:
        texts_df = texts_df.join(F.broadcast(candidate_ids_df), "text_id", "left_semi")
    canonical_df = texts_df.groupBy("text_id").agg(
        F.min(F.struct(content_hash("text"), "text"))["text"].alias("text")
    )
    return canonical_df.join(candidate_ids_df, "text_id", "left_semi")


def _prune_candidates(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Keep only the tile members that belong to at least one pair after pruning."""
    for members in align_batches_to_groups(batches, _TILE_KEYS):
        is_candidate = np.zeros(members.num_rows, bool)
        for tile, pairs in _find_candidate_pairs(members, similarity):
            is_candidate[tile][pairs] = True
        yield members.filter(is_candidate)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Verify pairs exactly and yield each linked text's minimum connected ID and link count per tile."""
    for members in align_batches_to_groups(batches, _TILE_KEYS):
        ids = members["text_id"].to_numpy()
        n_copies = members["n_copies"].to_numpy()
        min_ids, n_links = ids.copy(), np.zeros_like(ids)
        for tile, pairs in _find_candidate_pairs(members, similarity):
            edges = similarity.verified(as_bytes(members["text"][tile]), pairs)
            np.add.at(
                n_links[tile], edges.ravel(), n_copies[tile][edges[:, ::-1].ravel()]
            )
            min_ids[tile] = _min_component_ids(ids[tile], edges)
        yield pa.record_batch(
            {"text_id": ids, "least_id": min_ids, "n_links": n_links}
        ).filter(n_links > 0)


def _find_candidate_pairs(
    members: pa.RecordBatch, similarity: Similarity
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice of each tile that has candidates, with the tile-relative index pairs left after pruning.

    To avoid double counting, a pair is a candidate only in its first matching band, and pairs
    already counted by a clique are skipped.
    """
    signature_bytes, _ = flatten_to_bytes(members["signature"])
    signatures = signature_bytes.view(f"<u{VALUE_BYTES}").reshape(members.num_rows, -1)
    band_values = unflatten_bytes(
        signature_bytes,
        np.arange(0, len(signature_bytes) + 1, similarity.band_values * VALUE_BYTES),
    )
    band_keys = (
        band_values.dictionary_encode().indices.to_numpy().reshape(members.num_rows, -1)
    )
    bands, low_blocks, high_blocks, blocks = (
        members[name].to_numpy() for name in (*_TILE_KEYS[1:], "block")
    )
    cliques = members["clique"].to_numpy()
    for start, end in pairwise(group_bounds(members, _TILE_KEYS).tolist()):
        # A single-block tile is a self-join; a two-block tile only compares pairs across the blocks.
        has_one_block = low_blocks[start] == high_blocks[start]
        right_offset = (
            0 if has_one_block else blocks[start:end].searchsorted(high_blocks[start])
        )
        left = slice(start, end if has_one_block else start + right_offset)
        right = slice(start + right_offset, end)
        band_matches = compute_match_matrices(
            band_keys[left, : bands[start] + 1], band_keys[right, : bands[start] + 1]
        )
        is_candidate = (
            band_matches[-1]
            & ~band_matches[:-1].any(axis=0)
            & (cliques[left, None] != cliques[right])
        )
        if is_candidate.any():
            is_candidate = np.triu(is_candidate, 1) if has_one_block else is_candidate
            pairs = similarity.plausible(
                signatures[left], signatures[right], is_candidate
            )
            yield slice(start, end), pairs + [0, right_offset]


def _min_component_ids(ids: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the minimum ID in each row's connected component."""
    sorted_ids, inverse_indices = np.unique(ids, return_inverse=True)
    edges = inverse_indices[edges]
    labels = np.arange(len(sorted_ids))
    while len(edges := edges[labels[edges[:, 0]] != labels[edges[:, 1]]]):
        endpoint_labels = labels[edges]
        np.minimum.at(labels, endpoint_labels.max(axis=1), endpoint_labels.min(axis=1))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return sorted_ids[labels[inverse_indices]]
