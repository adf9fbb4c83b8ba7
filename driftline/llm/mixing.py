"""Mix sources to target weights with Pareto order sampling, using built-in Spark SQL functions.

If a source's target exceeds its word count, the source is first repeated for as many full epochs as
fit. The remainder is a single sample without replacement (Rosen, "On sampling with probability
proportional to size", 1997): documents whose inclusion probability reaches 1 are always selected,
and the rest are ranked by random odds divided by inclusion odds. The sample is a prefix of that
ranking, and its size is fixed before sampling.

Documents are never sorted or shuffled. Each source's rank cutoff is found from histograms of the
ranks, so it costs the same for a source of any size, and is then applied to each row independently.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.columns import broadcast_if_small, word_count
from driftline.storage.scratch import materialize

_MAX_RANK = 2**50
_HISTOGRAM_BINS = 1024
_PREFERENCES_PER_DOUBLING = 16


def cycled_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources in code point order, with the null source last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Column:
    """Look up weights by source name, using `default_weight` for unlisted sources."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default_weight)))


@dataclass(frozen=True)
class Mixture:
    """Allocates `volume` times the total word count across sources by `weight`, an expression over `source`.

    Each source is capped at `max_epochs` times its word count; the excess is redistributed by weight.
    Inclusion probabilities are proportional to `preference`, quantized to steps of about 4%. That
    function receives a document's word count and may reference any column, such as a quality score.

    `sample_unit` is the unit of the fixed sample size. With "words", each source is within half a
    document of its target. With "documents", the sample size is the rounded sum of the probabilities,
    and the target is met in expectation.
    """

    weight: Column
    volume: float = 1.0
    max_epochs: float = 2.0
    preference: Callable[[Column], Column] = F.sqrt
    sample_unit: Literal["words", "documents"] = "words"
    seed: int = 0

    def allot(self, docs_df: DataFrame) -> DataFrame:
        """Compute how many `copies` of each input row (`doc_id`, `text`, `source`) the mixture includes.

        Also returns each row's `doc_id`, `source` and `size` in words, and its source's `source_size`
        and `target`. Null is treated as a separate source. Word counts cover the full text. Texts
        that are null or have no words are never selected, nor are sources without a positive weight.
        Rows without a positive, finite preference are included only in full epochs.

        Sampling hashes the ID and text, so it is deterministic under any partitioning and supports
        null IDs. Duplicate rows and tied ranks are selected or rejected together. Other columns are
        ignored, and empty input produces empty output.
        """
        metadata_df = materialize(self._describe(docs_df).drop("row"))
        allocated_df = self._with_copies(metadata_df, metadata_df)
        return allocated_df.select(
            "doc_id", "origin.source", "size", "source_size", "target", "copies"
        )

    def mix(self, docs_df: DataFrame) -> DataFrame:
        """Replicate each row by its copy count from `allot`, preserving all columns regardless of name."""
        annotated_df = self._describe(docs_df)
        allocated_df = self._with_copies(
            annotated_df, materialize(annotated_df.drop("row"))
        )
        return allocated_df.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        ).select("row.*")

    def _with_copies(
        self, annotated_df: DataFrame, metadata_df: DataFrame
    ) -> DataFrame:
        """Add `copies` to `annotated_df`. `metadata_df` holds the same rows, materialized without their text."""
        plans_df = materialize(self._plans(metadata_df))
        n_sources = plans_df.count()
        plans_df = broadcast_if_small(plans_df, n_sources)

        candidates_df = _with_sampling_rank(
            metadata_df.join(plans_df, "origin")
        ).filter("probability > 0 AND probability < 1")
        amount = {"words": F.col("size"), "documents": F.lit(1)}[self.sample_unit]
        cutoffs_df = _cuts(
            candidates_df.select(
                "origin", "rank", "probability", amount.alias("amount")
            ),
            n_sources,
        )

        ranked_df = _with_sampling_rank(annotated_df.join(plans_df, "origin")).join(
            broadcast_if_small(cutoffs_df, n_sources), "origin", "left"
        )
        is_sampled = F.expr(
            "probability >= 1 OR (probability > 0 AND rank <= coalesce(last_rank, -1))"
        )
        copies = F.when(
            F.col("size") > 0, F.col("epochs") + is_sampled.cast("int")
        ).otherwise(0)
        return ranked_df.withColumn("copies", copies.cast("int"))

    def _describe(self, docs_df: DataFrame) -> DataFrame:
        """Annotate each `row` with sampling metadata. `origin` wraps the source in a struct as a null-safe join key."""
        size = word_count("text")
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "doc_id", "text"), 12
        )
        annotated_df = docs_df.select(
            F.struct("*").alias("row"),
            "doc_id",
            F.struct("source").alias("origin"),
            size.alias("size"),
            self.preference(size).cast("double").alias("preference"),
            ((hash_bits + 0.5) / 2**52).alias("uniform"),
        )
        step = F.rint(F.log2("preference") * _PREFERENCES_PER_DOUBLING)
        quantized = F.when(
            step < float("inf"), F.pow(2.0, step / _PREFERENCES_PER_DOUBLING)
        ).otherwise(0.0)
        return annotated_df.withColumn("preference", quantized)

    def _plans(self, metadata_df: DataFrame) -> DataFrame:
        """Compute each source's `target`, full `epochs`, and the `level` that scales preferences to probabilities."""
        preference_groups_df = metadata_df.groupBy("origin", "preference").agg(
            F.sum("size").alias("words")
        )
        sources_df = preference_groups_df.groupBy("origin").agg(
            F.sum("words").alias("source_size")
        )
        source_size = F.col("source_size")
        demands_df = sources_df.select("*", "origin.source").select(
            "origin",
            source_size,
            F.greatest(self.weight.cast("double"), F.lit(0.0)).alias("weight"),
            (source_size * float(self.max_epochs)).alias("limit"),
            (F.sum(source_size).over(Window.partitionBy()) * float(self.volume)).alias(
                "total"
            ),
        )
        target = F.least("limit", F.col("level") * F.col("weight"))
        epochs = F.coalesce(F.floor(F.try_divide(target, source_size)), F.lit(0))
        targets_df = _with_allocation_level(demands_df).select(
            "origin", source_size, target.alias("target"), epochs.alias("epochs")
        )

        remainder = F.col("target") - F.col("epochs") * source_size
        demands_df = preference_groups_df.join(targets_df, "origin").withColumns(
            {
                "weight": F.col("preference") * F.col("words"),
                "limit": F.col("words"),
                "total": remainder,
            }
        )
        return (
            _with_allocation_level(demands_df, "origin")
            .groupBy(*targets_df.columns)
            .agg(F.max("level").alias("level"))
        )


def _with_allocation_level(demands_df: DataFrame, *partition_keys: str) -> DataFrame:
    """Add the water-filling `level` at which the allocations `least(limit, level * weight)` sum to `total`.

    Rows saturate in order of limit / weight. Each row gives a candidate level by assuming that only
    the rows before it are saturated. No candidate is too high and one is exact, so take the maximum.
    """
    group_window = Window.partitionBy(*partition_keys)
    saturation_level = F.try_divide("limit", "weight")
    limit = F.when(F.col("weight") > 0, F.col("limit")).otherwise(0)
    unsaturated_window = group_window.orderBy(saturation_level.desc())
    saturated_total = F.sum(limit).over(group_window) - F.sum(limit).over(
        unsaturated_window
    )
    candidate_level = F.try_divide(
        F.col("total") - saturated_total, F.sum("weight").over(unsaturated_window)
    )
    level = F.coalesce(F.max("supposed").over(group_window), F.lit(0.0))
    return demands_df.withColumn("supposed", candidate_level).withColumn("level", level)


def _with_sampling_rank(df: DataFrame) -> DataFrame:
    """Add the inclusion `probability` and an integer `rank` that increases with the odds ratio."""
    probability = F.least(F.lit(1.0), F.col("level") * F.col("preference"))
    uniform = F.col("uniform")
    odds_ratio = F.try_divide(
        uniform / (1 - uniform), F.try_divide(probability, 1 - probability)
    )
    return df.withColumns(
        {
            "probability": probability,
            "rank": F.floor((1 - 1 / (1 + odds_ratio)) * _MAX_RANK),
        }
    )


def _cuts(candidates_df: DataFrame, n_sources: int) -> DataFrame:
    """Find the rank cutoff (`last_rank`) that brings each source's sample closest to its expected size."""
    ranges_df = candidates_df.groupBy("origin").agg(
        F.min("rank").alias("low"),
        F.max("rank").alias("high"),
        F.sum("amount").alias("available"),
        F.round(F.sum((F.col("probability") * F.col("amount")).cast("decimal(28, 9)")))
        .cast("long")
        .alias("wanted"),
    )
    while not (ranges_df := materialize(ranges_df)).filter("low < high").isEmpty():
        ranges_df = _narrow_rank_range(
            candidates_df.join(broadcast_if_small(ranges_df, n_sources), "origin")
        )
    return ranges_df.selectExpr(
        "origin", "if(2 * wanted >= available, low, low - 1) AS last_rank"
    )


def _narrow_rank_range(candidates_df: DataFrame) -> DataFrame:
    """Narrow each source's rank range to the histogram bin where the cumulative amount reaches `wanted`."""
    bin_index = F.expr(f"(rank - low) DIV ((high - low) DIV {_HISTOGRAM_BINS} + 1)")
    histogram_df = (
        candidates_df.filter("rank BETWEEN low AND high")
        .groupBy("origin", "wanted", bin_index)
        .agg(
            F.min("rank").alias("low"),
            F.max("rank").alias("high"),
            F.sum("amount").alias("available"),
        )
    )
    preceding_total = F.sum("available").over(
        Window.partitionBy("origin").orderBy("low")
    ) - F.col("available")
    return (
        histogram_df.withColumn("before", preceding_total)
        .filter("(before < wanted OR before = 0) AND wanted <= before + available")
        .selectExpr("origin", "low", "high", "available", "wanted - before AS wanted")
    )
