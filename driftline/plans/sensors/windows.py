"""Count windows and streaks over sensor readings, in arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.nulls import all_not_null
from driftline.functions.numbers import array_sum, try_cast_long, wide_sum
from driftline.functions.text import join_with_commas
from driftline.operators.count_windows import (
    sliding_count_windows,
    trailing_values,
    tumbling_count_windows,
)
from driftline.operators.patterns import number_streaks
from driftline.sources.feeds import ARRIVAL_ORDER

WINDOW_SIZE = 10

# Readings strictly above this threshold count as high.
HIGH_READING_THRESHOLD = 900


def drop_incomplete_observations(observations: DataFrame) -> DataFrame:
    """Drop observations with a null `sensor_id` or `reading`."""
    return observations.filter(all_not_null("sensor_id", "reading"))


def last_readings_per_sensor(
    observations: DataFrame, size: int = WINDOW_SIZE
) -> DataFrame:
    """For each reading, return the last `size` readings of its sensor and their mean."""
    windows = trailing_values(
        drop_incomplete_observations(observations),
        keys=["sensor_id"],
        order=ARRIVAL_ORDER,
        value=F.col("reading"),
        size=size,
    )
    total = array_sum(F.col("window")).cast("double")
    return windows.select(
        "msg_id",
        "sensor_id",
        *_window_columns(),
        (total / F.size("window")).alias("mean_reading")
    )


def last_readings(
    observations: DataFrame,
    size: int = WINDOW_SIZE,
    slide: int = 1,
    rows_before: int = 0,
) -> DataFrame:
    """For every `slide`-th reading, return its sequence number and the last `size` readings across all sensors."""
    windows = sliding_count_windows(
        observations.filter(all_not_null("reading")),
        keys=[],
        order=ARRIVAL_ORDER,
        value=F.col("reading"),
        size=size,
        slide=slide,
        rows_before=rows_before,
    )
    return windows.select("msg_id", "seq_no", *_window_columns())


def summarize_groups(observations: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Aggregate each sensor's readings over complete tumbling windows of `size` readings."""
    return tumbling_count_windows(
        drop_incomplete_observations(observations),
        keys=["sensor_id"],
        order=ARRIVAL_ORDER,
        size=size,
        aggregates=summary_aggregates(),
    )


def summary_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarize a group of readings as one event."""
    return [
        *_boundary_msg_id_aggregates(),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
        try_cast_long(wide_sum(F.col("reading"))).alias("reading_sum"),
    ]


def spikes(sensor_id: Column, rows: Column, beyond: int = 200) -> Column:
    """Return an event for each reading in `rows` that deviates from the group's median by more than `beyond`."""
    sorted_readings = F.sort_array(rows["reading"])
    n_rows = F.size(rows)
    lower, upper = (
        sorted_readings[(index / 2).cast("int")].cast("double")
        for index in (n_rows - 1, n_rows)
    )

    def find_outliers(median: Column) -> Column:
        def build_event(row: Column, index: Column) -> Column:
            fields = {
                "msg_id": row["msg_id"],
                "sensor_id": sensor_id,
                "place": index + 1,
                "reading": row["reading"],
            }
            return F.struct(
                *(value.alias(name) for name, value in fields.items()),
                median.alias("median_reading")
            )

        return F.filter(
            F.transform(rows, build_event),
            lambda event: F.abs(event["reading"] - median) > beyond,
        )

    return F.transform(F.array((lower + upper) / 2), find_outliers)[0]


def find_high_streaks(
    observations: DataFrame,
    threshold: int = HIGH_READING_THRESHOLD,
    min_length: int = 3,
) -> DataFrame:
    """Find each sensor's streaks of at least `min_length` consecutive readings above `threshold`."""
    is_high = F.col("reading") > threshold
    numbered = number_streaks(
        drop_incomplete_observations(observations),
        keys=["sensor_id"],
        order=ARRIVAL_ORDER,
        hit=is_high,
    )
    return (
        numbered.filter(is_high)
        .groupBy("sensor_id", "streak_no")
        .agg(
            *_boundary_msg_id_aggregates(),
            F.count("*").alias("n_readings"),
            F.max("reading").alias("peak_reading")
        )
        .filter(F.col("n_readings") >= min_length)
        .select(
            "first_msg_id", "last_msg_id", "sensor_id", "n_readings", "peak_reading"
        )
    )


def _window_columns() -> list[Column]:
    return [
        F.size("window").alias("n_readings"),
        join_with_commas(F.col("window")).alias("readings"),
    ]


def _boundary_msg_id_aggregates() -> list[Column]:
    sort_key = F.struct(*ARRIVAL_ORDER)
    return [
        F.min(sort_key)["msg_id"].alias("first_msg_id"),
        F.max(sort_key)["msg_id"].alias("last_msg_id"),
    ]
