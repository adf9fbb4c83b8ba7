"""Replay recorded feeds through a streaming job, for backfills and for testing changes."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.search import count_at_most
from driftline.functions.times import MIN_TIMESTAMP_US, timestamp_literal
from driftline.sources.feeds import FEED_LANDINGS
from driftline.sources.loads import split_into_loads
from driftline.storage.folders import run_concurrently
from driftline.storage.scratch import scratch_folder
from driftline.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)


def replay(job: Job, data_dir: str, *, runs: int = 1) -> Job:
    """Stream the recorded feeds in `data_dir` through the job, then finish it.

    A single run reads the recordings in place. With multiple runs, each processes the next roughly
    equal chunk of rows, and the job is stopped and resumed from its saved state between runs.
    """
    if runs == 1:
        job.catch_up(
            **{name: feed.path_in(data_dir) for name, feed in job.inputs.items()}
        )
    else:
        for input_paths in replay_in_batches(
            job, read_recorded_inputs(job, data_dir), runs
        ):
            job.catch_up(**input_paths)
    return job.finish()


def read_recorded_inputs(job: StreamJob, data_dir: str) -> dict[str, DataFrame]:
    """Read the recorded rows for each of the job's inputs."""
    return {
        name: feed.recorded(job.spark, data_dir) for name, feed in job.inputs.items()
    }


def replay_in_batches(
    job: StreamJob, input_dfs: Mapping[str, DataFrame], num_loads: int
) -> Iterator[dict[str, str]]:
    """Land the rows in one folder per input over `num_loads` loads, yielding the paths after each load."""
    arrival_dfs = (df.select(job.inputs[name].clock) for name, df in input_dfs.items())
    cutoffs_us = _quantile_cutoffs(reduce(DataFrame.union, arrival_dfs), num_loads)
    return replay_at_cutoffs(job, input_dfs, dict.fromkeys(input_dfs, cutoffs_us))


def replay_by_landing_notices(
    job: StreamJob, input_dfs: Mapping[str, DataFrame], num_loads: int
) -> Iterator[dict[str, str]]:
    """Like `replay_in_batches`, but each load contains a chunk of the landing notices and the rows they cover."""
    notices_df = input_dfs[FEED_LANDINGS.name].filter(
        F.col("feed_name").isin(*input_dfs)
    )
    notice_cutoffs = _quantile_cutoffs(notices_df.select("landed_at"), num_loads)
    cut_at_us = F.unix_millis("cut_at") * 1000
    cutoff_exprs = (
        F.max(
            F.when(F.col("landed_at") < timestamp_literal(cutoff), cut_at_us).otherwise(
                MIN_TIMESTAMP_US
            )
        )
        for cutoff in notice_cutoffs
    )
    feed_cutoffs = dict.fromkeys(input_dfs, [MIN_TIMESTAMP_US] * len(notice_cutoffs))
    feed_cutoffs |= dict(
        notices_df.groupBy("feed_name").agg(F.array(*cutoff_exprs)).collect()
    )
    return replay_at_cutoffs(
        job, input_dfs, feed_cutoffs | {FEED_LANDINGS.name: notice_cutoffs}
    )


def replay_at_cutoffs(
    job: StreamJob,
    input_dfs: Mapping[str, DataFrame],
    cutoffs_us: Mapping[str, Sequence[int]],
) -> Iterator[dict[str, str]]:
    """Land each input's rows in one load per ascending cutoff (exclusive), then the remaining rows."""
    load_ids = {
        name: count_at_most(cutoffs_us[name], F.unix_micros(job.inputs[name].clock))
        for name in input_dfs
    }
    loads = run_concurrently(
        job.spark,
        (
            partial(split_into_loads, input_dfs[name], load_ids[name])
            for name in input_dfs
        ),
    )
    landing_folders = {
        name: scratch_folder(job.spark, name).create() for name in input_dfs
    }
    for load_id in range(max(map(len, cutoffs_us.values())) + 1):
        for landing_folder, load_folders in zip(landing_folders.values(), loads):
            if load_id in load_folders:
                load_folders[load_id].move_to(landing_folder / f"load-{load_id}")
        yield {
            name: landing_folder.path
            for name, landing_folder in landing_folders.items()
        }


def _quantile_cutoffs(timestamps_df: DataFrame, num_loads: int) -> list[int]:
    """Return the cutoffs that split a timestamp column into `num_loads` roughly equal chunks."""
    quantiles = [load_id / num_loads for load_id in range(num_loads)]
    cutoffs_us = timestamps_df.agg(
        F.percentile_approx(
            F.unix_micros(timestamps_df.columns[0]), quantiles, 10 * num_loads
        )
    ).first()[0]
    return (cutoffs_us or [MIN_TIMESTAMP_US] * num_loads)[1:]
