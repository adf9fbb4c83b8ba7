import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from driftline.cli import STREAM_JOBS, main
from driftline.plans.counters.streams import UnionSumJob
from driftline.plans.enrichment.history import CustomerHistory
from driftline.plans.enrichment.streams import EnrichedTableJob
from driftline.plans.sensors.last_value import ReadingChangeJob
from driftline.plans.sessions.streams import CogroupFunctionJob
from driftline.sources.feeds import (
    BID_LINES,
    COUNTER_TICKS,
    OBSERVATIONS,
    POSITION_LINES,
)
from driftline.storage import folders
from tests.comparing import assert_rows_equal
from tests.expectations import QUERIES, assert_query_result
from tests.feeds import at, write_feed

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    "command", [[], ["query"], *([name] for name in STREAM_JOBS)], ids=" ".join
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    assert "usage: driftline" in capsys.readouterr().out


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE)) == set(QUERIES)


def test_query_writes_result_to_output_directory(spark, small_dir, output):
    main(["query", "asof_join", "--data", small_dir, "--output", output])
    assert_query_result("asof_join", spark.read.parquet(output), small_dir)


def test_query_accepts_parameters_as_options(spark, output, tmp_path):
    write_feed(
        COUNTER_TICKS,
        [(number, "main", str(number), at(0)) for number in (3, 4, 10)],
        tmp_path,
    )
    main(
        [
            "query",
            "union_window_sum",
            "--data",
            str(tmp_path),
            "--length-ms",
            "10",
            "--output",
            output,
        ]
    )
    assert_rows_equal(spark.read.parquet(output), [(0, 2, 7), (10, 1, 10)])


@pytest.mark.parametrize("query", ["absence_risk_model", "reading_forecast"])
def test_saved_model_is_reused_without_retraining(spark, small_dir, output, query):
    command = ["query", query, "--data", small_dir, "--model", f"{output}-model"]
    main([*command, "--output", output])
    # No rows precede this split date, so a new model would have no training data.
    main([*command, "--split", "2000-01-01", "--output", f"{output}-all"])
    assert (
        set()
        < set(spark.read.parquet(output).collect())
        < set(spark.read.parquet(f"{output}-all").collect())
    )


def side_sizes(playback_events: Column, map_events: Column) -> Column:
    return F.struct(
        F.size(playback_events).alias("n_played"),
        map_events["session_id"].alias("sessions"),
    )


def test_cogroup_function_is_loaded_from_cli_option(spark, output, inboxes_for):
    inboxes = inboxes_for(CogroupFunctionJob(spark, output))
    inboxes.land(
        playback_events=[(1, 7, at(0)), (10_000, 7, at(0))],
        map_events=[(2, 7, 5, at(0))] * 2,
    )
    input_args = [
        arg for name, path in inboxes.paths.items() for arg in ("--input", name, path)
    ]
    main(
        [
            "cogroup-function",
            *input_args,
            "--output",
            output,
            "--function",
            f"{__name__}:side_sizes",
            "--finish",
        ]
    )
    assert_rows_equal(
        CogroupFunctionJob(spark, output).result(),
        [(7, 0, 5, 1, [5, 5]), (7, 10_000, 0, 1, [])],
    )


def test_superseded_state_is_listed_and_safe_to_delete(
    spark, output, inboxes_for, monkeypatch, capsys
):
    job = UnionSumJob(spark, output, length_ms=10)
    inboxes = inboxes_for(job)
    for i in range(3):
        # Simulate a new process, which does not treat any existing directory as created by the current run.
        monkeypatch.setattr(folders, "_made_here", set())
        job.catch_up(**inboxes.land(main=[(i, "main", str(i), at(i))]))
    main(["superseded", "--state", job.state_folder.path])
    assert capsys.readouterr().out.split() == [job.saved_batch(1).path]
    shutil.rmtree(job.saved_batch(1).path)
    assert_rows_equal(job.finish().result(), [(0, 3, 3)])


def test_trading_from_bootstrap_to_lookup(spark, small_dir, output, tmp_path):
    positions_path = POSITION_LINES.path_in(small_dir)
    bids_path = BID_LINES.path_in(small_dir)
    state_dir = str(tmp_path / "state")
    path_args = ["--output", output, "--state", state_dir]
    history_args = ["--position-lines", positions_path, "--bid-lines", bids_path]
    main(
        [
            "bootstrap-trading",
            *history_args,
            "--handover",
            "2025-03-10T23:00",
            *path_args,
        ]
    )
    main(
        [
            "trading",
            "--input",
            "position_lines",
            positions_path,
            "--input",
            "bid_lines",
            bids_path,
            *path_args,
        ]
    )
    assert_query_result(
        "trading_stream",
        spark.read.parquet(f"{output}/trades").drop("batch"),
        small_dir,
    )

    main(
        [
            "positions",
            "--state",
            state_dir,
            "--symbols",
            "QVORAX,ZELMIQ,XUNDRO,NOSUCH",
            "--output",
            f"{output}-held",
        ]
    )
    assert_query_result(
        "position_lookup", spark.read.parquet(f"{output}-held"), small_dir
    )


def test_options_and_multiple_feeds_are_passed_to_job(spark, output, inboxes_for):
    inboxes = inboxes_for(UnionSumJob(spark, output, feeds=("a", "b", "c")))
    inboxes.land(
        a=[(1, "a", "3", at(0))], c=[(2, "c", "4", at(1)), (3, "c", "10", at(2))]
    )
    input_args = [
        arg for name, path in inboxes.paths.items() for arg in ("--input", name, path)
    ]
    main(
        ["union-sum", *input_args, "--output", output, "--length-ms", "10", "--finish"]
    )
    assert_rows_equal(UnionSumJob(spark, output).result(), [(0, 2, 7), (10, 1, 10)])


def test_prints_metrics_and_rows(small_dir, output, capsys):
    ticks_path = COUNTER_TICKS.path_in(small_dir)
    main(
        [
            "parse-ticks",
            "--input",
            "counter_ticks",
            ticks_path,
            "--output",
            output,
            "--show",
            "1",
        ]
    )
    stdout = capsys.readouterr().out
    assert 'parsed_ticks {"n_texts": ' in stdout
    assert "tick_text" in stdout


def test_watches_directory_and_counts_lines(output, tmp_path, capsys):
    watched_dir = tmp_path / "drop"
    watched_dir.mkdir()
    (watched_dir / "_notes").write_text("one\ntwo")
    watch_args = [
        "--input",
        "folder_entries",
        f"watch:{watched_dir}",
        "--since",
        "2020-01-01",
    ]
    main(["new-entries", *watch_args, "--output", output, "--show", "5"])
    main(["line-count", "--input", str(watched_dir)])
    stdout = capsys.readouterr().out
    assert "_notes" in stdout
    assert stdout.endswith("lineCount = 2\n")


def test_counts_words_in_text_arguments(spark, output):
    main(["word-count", "--text", "a b", "B", "--output", output])
    assert_rows_equal(spark.read.parquet(output), [("a", 1), ("b", 2)])


def test_table_command_exports_merged_table_as_parquet(
    spark, small_dir, output, tmp_path
):
    main(
        [
            "merge-last-values",
            "--load",
            OBSERVATIONS.path_in(small_dir),
            "--table",
            str(tmp_path / "table"),
        ]
    )
    main(["table", "--table", str(tmp_path / "table"), "--output", output])
    assert_query_result("last_value_merge", spark.read.parquet(output), small_dir)


def test_upgrade_migrates_last_value_state(spark, small_dir, output, inboxes_for):
    main(
        [
            "last-value",
            "--input",
            "observations",
            OBSERVATIONS.path_in(small_dir),
            "--output",
            f"{output}-old",
        ]
    )
    main(
        [
            "upgrade-last-value",
            "--old-state",
            f"{output}-old/_state",
            "--output",
            output,
        ]
    )
    job = ReadingChangeJob(spark, output)
    input_path = inboxes_for(job).land(observations=[(1, -1, 5, at(0))])["observations"]
    main(["reading-changes", "--input", "observations", input_path, "--output", output])
    assert_rows_equal(job.result().filter("NOT migrated"), [(-1, 5, None, 1, False)])
    assert (
        job.result().count()
        == QUERIES["last_value_merge"](spark, small_dir).count() + 1
    )


def test_late_update_repairs_trades_and_is_merged_into_history(
    spark, output, inboxes_for
):
    job = EnrichedTableJob(spark, output)
    inboxes = inboxes_for(job)
    job.catch_up(**inboxes.land(trades=[(1, 10, 7, "", at(0))]))
    updates_path = inboxes.land(customer_updates=[(1, 5, 7, "tier=gold", at(1))])[
        "customer_updates"
    ]
    main(["repair-enriched", "--job-output", output, "--updates", updates_path])
    assert_rows_equal(job.result(), [(1, "repaired", 10, 7, "", "tier=gold")])

    main(["merge-history", "--load", updates_path, "--table", f"{output}-history"])
    assert_rows_equal(
        CustomerHistory(spark, f"{output}-history").read(), [(7, 5, None, "tier=gold")]
    )
