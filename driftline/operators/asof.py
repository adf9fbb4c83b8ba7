"""As-of joins: match each row to the record with the same join key that was in effect at its time.

To avoid generating row pairs, both sides are unioned into one timeline and the best match so far
is forward-filled.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from driftline.functions.nulls import is_true, all_not_null
from driftline.operators.blocks import explode_prefix_blocks, explode_containing_blocks
from driftline.operators.scan import running_max, running_min, running_sum, scan
from driftline.operators.skew_join import join_per_key
from driftline.operators.timeline import Timeline
from driftline.storage.scratch import materialize

# Left rows have side 0. Right rows get a side value that sorts them first on timestamp ties.
_SIDE = "_side"
_LEFT = 0
_BEST = "_best"


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    on: Sequence[str],
    left_time: Sequence[str],
    right_time: Sequence[str],
    prefer: Sequence[str] | None = None,
    forward: bool = False,
    into: str = "match",
) -> DataFrame:
    """Add to each left row, as a struct, the best right row with the same key at or before its time.

    The best match has the highest `prefer` values, by default the latest time. With `forward`, it
    has the lowest values among rows at or after the left time. Times may span multiple columns.
    Null keys and times never match, and unmatched left rows get null. Rows sharing a hot timestamp
    are distributed across tasks by hashing their numeric and timestamp columns.
    """
    rows, order = _union_sides(
        left, right, on, left_time, right_time, prefer or right_time, into, forward
    )
    timeline = Timeline.of(rows, on, order, descending=forward)
    return _forward_fill_best_match(rows, timeline, into).select(*left.columns, into)


def bitemporal_asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    on: Sequence[str],
    left_id: str,
    left_time: str,
    right_time: str,
    right_known: str,
    prefer: Sequence[str],
    known_by: Mapping[str, Column],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run an as-of join against only the right rows that were known by a cutoff time.

    Each entry of `known_by` maps an output struct column to a cutoff. The column holds the right
    row with the highest `prefer` values among those with the same key, `right_time <= left_time`
    and `right_known <= cutoff`. It is null if no row matches or the cutoff is null.
    `prefer` must start with `right_time`, and `left_id` must be unique and non-null.
    `sample_from` is an optional DataFrame with the same hot keys as `right` that is cheaper to sample.

    A plain as-of join resolves most rows, because their match was known by the cutoff. The rest
    fall back to searching O(log n) blocks of their key's history. The join is evaluated eagerly,
    so the result is cheap to reuse.
    """
    time_cols = [left_time], [right_time]
    rows, order = _union_sides(left, right, on, *time_cols, prefer, _BEST)
    sample_df, _ = _union_sides(
        left,
        right if sample_from is None else sample_from,
        on,
        *time_cols,
        prefer,
        _BEST,
    )
    timeline = Timeline.of(sample_df, on, order)
    is_right = F.col(_SIDE) != _LEFT
    known_at = F.col(_BEST)[right_known]
    scanned_df = (
        scan(
            rows,
            timeline,
            _rank=running_sum(F.when(is_right, 1)),
            _match=running_max(F.col(_BEST)),
        )
        .select(*left.columns, _SIDE, "_rank", F.coalesce(_BEST, "_match").alias(_BEST))
        .withColumn(
            "_is_open",
            ~is_right
            & is_true(reduce(or_, (known_at > cutoff for cutoff in known_by.values()))),
        )
    )
    is_pending = F.col("_is_open")
    if not timeline.cuts:
        # Each key is already in one partition, so computing its highest queried rank needs no shuffle.
        scanned_df = scanned_df.withColumn(
            "_reach",
            F.max(F.when(is_pending, F.col("_rank"))).over(Window.partitionBy(*on)),
        )
    scanned_df = materialize(scanned_df)

    known_matches = {
        name: F.when(known_at <= cutoff, F.col(_BEST))
        for name, cutoff in known_by.items()
    }
    resolved_df = (
        scanned_df.filter(~is_right & ~is_pending)
        .withColumns(known_matches)
        .select(*left.columns, *known_by)
    )
    if scanned_df.filter(is_pending).isEmpty():
        return resolved_df

    cutoffs = F.map_from_arrays(F.lit(list(known_by)), F.array(*known_by.values()))
    queries_df = (
        scanned_df.filter(is_pending)
        .select(
            left_id,
            *on,
            "_rank",
            known_at.alias("_known"),
            F.explode(cutoffs).alias("_name", "_moment"),
        )
        .filter(F.col("_known") > F.col("_moment"))
        .drop("_known")
    )
    if timeline.cuts:
        history_df = scanned_df.filter(is_right).select(*on, "_rank", f"{_BEST}.*")
        candidates_df = _search_long_histories(
            queries_df, history_df, on, right_known, prefer
        )
    else:
        lookup_df = scanned_df.filter(is_right & all_not_null("_reach")).select(
            *on, "_rank", f"{_BEST}.*", "_reach"
        )
        candidates_df = _search_blocks(queries_df, lookup_df, on, right_known, prefer)
    matches_df = (
        candidates_df.withColumn(_BEST, F.col(_BEST).dropFields("_rank"))
        .groupBy(*on, left_id)
        .agg(
            *(
                F.max(F.when(F.col("_name") == name, F.col(_BEST))).alias(name)
                for name in known_by
            )
        )
    )
    fallback_df = (
        scanned_df.filter(is_pending)
        .join(matches_df, [*on, left_id], "left")
        .withColumns(
            {name: F.coalesce(match, name) for name, match in known_matches.items()}
        )
    )
    return resolved_df.union(materialize(fallback_df.select(*resolved_df.columns)))


def _search_blocks(
    queries_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    known_col: str,
    prefer: Sequence[str],
    has_hot_keys: bool = False,
) -> DataFrame:
    """Return candidate matches for each query. The best candidate is the query's final match.

    A query looks up the best of the first `_rank` rows in its key's history that was known by
    `_moment`. That prefix decomposes into a few aligned blocks. Within a block only the cutoff
    matters, so the lookup reduces to a plain as-of join. `lookup_df` holds the history of the
    queried keys, with each key's highest queried `_rank` in `_reach`.
    """
    lookup_blocks_df = explode_containing_blocks(
        lookup_df, "_rank", "_reach", into="_block"
    )
    probe_df = explode_prefix_blocks(queries_df, "_rank", into="_block")
    keys = [*on, "_block"]
    rows, order = _union_sides(
        probe_df,
        lookup_blocks_df.drop("_reach"),
        keys,
        ["_moment"],
        [known_col],
        prefer,
        _BEST,
    )
    if has_hot_keys:
        timeline = Timeline.of(rows, keys, order)
    else:
        # Partition by join key to co-locate each query's candidates and avoid a second shuffle.
        rows, timeline = rows.repartition(*on), Timeline.uncut(rows, keys, order)
    return (
        _forward_fill_best_match(rows, timeline, _BEST)
        .filter(all_not_null(_BEST))
        .select(*queries_df.columns, _BEST)
    )


def _search_long_histories(
    queries_df: DataFrame,
    history_df: DataFrame,
    on: Sequence[str],
    known_col: str,
    prefer: Sequence[str],
) -> DataFrame:
    """Like `_search_blocks`, but with a fast path that lets most queries skip a hot key's many blocks.

    If the best of all rows known by the cutoff is within the query's rank range, it is the match.
    """
    history_df = materialize(history_df)
    fast_path_df = materialize(
        asof_join(
            queries_df,
            history_df,
            on=on,
            left_time=["_moment"],
            right_time=[known_col],
            prefer=prefer,
            into=_BEST,
        )
    )
    is_in_range = F.col(_BEST)["_rank"] <= F.col("_rank")
    pending_df = fast_path_df.filter(~is_in_range).drop(_BEST)
    lookup_df = join_per_key(
        history_df, pending_df.groupBy(*on).agg(F.max("_rank").alias("_reach")), on
    )
    fallback_df = _search_blocks(
        pending_df, lookup_df, on, known_col, prefer, has_hot_keys=True
    )
    return fast_path_df.filter(is_in_range).unionByName(fallback_df)


def _union_sides(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: Sequence[str],
    right_time: Sequence[str],
    prefer: Sequence[str],
    into: str,
    descending: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Return the union of both sides, with right rows packed into a struct, and its sort columns."""
    time_cols = [f"_time{i}" for i in range(len(left_time))]
    other_cols = [name for name in right.columns if name not in (*on, *prefer)]
    right_df = right.filter(all_not_null(*on, *right_time)).select(
        *on,
        *(
            F.col(name).alias(time_col)
            for name, time_col in zip(right_time, time_cols, strict=True)
        ),
        F.lit(1 if descending else -1).alias(_SIDE),
        _spread(right).alias("_spread"),
        F.struct(*prefer, *other_cols).alias(into),
    )
    left_df = left.withColumns(
        {
            **{time_col: F.col(name) for name, time_col in zip(left_time, time_cols)},
            _SIDE: F.lit(_LEFT),
            "_spread": _spread(left),
        }
    )
    return left_df.unionByName(right_df, allowMissingColumns=True), [
        *time_cols,
        _SIDE,
        "_spread",
    ]


def _spread(rows: DataFrame) -> Column:
    """Return a salt for splitting rows with equal timestamps. Excludes strings so sampling doesn't read them."""
    salt_cols = (
        f.name
        for f in rows.schema
        if isinstance(f.dataType, (NumericType, TimestampType))
    )
    return F.xxhash64(*salt_cols)


def _forward_fill_best_match(
    rows: DataFrame, timeline: Timeline, match_col: str
) -> DataFrame:
    running_best = running_min if timeline.descending else running_max
    return scan(rows, timeline, **{match_col: running_best(F.col(match_col))}).filter(
        F.col(_SIDE) == _LEFT
    )
