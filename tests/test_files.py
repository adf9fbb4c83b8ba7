import os
import time
from datetime import UTC, datetime

import pytest

from driftline.plans.files.counts import count_lines, count_words, format_line_count
from driftline.plans.files.streams import (
    IngestJob,
    MissingMarkerJob,
    NewEntriesJob,
    RunningWordCountJob,
)
from driftline.sources.folders import count_lines_per_split
from driftline.sources.texts import read_text_lines, create_text_df
from driftline.sources.watching import WatchOptions
from tests.comparing import assert_rows_equal

# Name -> (content, line count), including names Spark's built-in file sources would skip, decompress or treat as globs.
FILES = {
    "plain.txt": (b"one\ntwo\n", 2),
    ".hidden": (b"no end", 1),
    "_sub/deep/[1] 100%.gz": (b"\n\nlone\rreturn\r\n\xff", 4),
    "_sub/Ü.done": (b"", 0),
}


@pytest.fixture
def folder(tmp_path):
    """Create a folder containing `FILES`, with every entry's modification time backdated."""
    for name, (content, _) in FILES.items():
        path = tmp_path / "drop" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    for path in (tmp_path / "drop").rglob("*"):
        os.utime(path, (1000, 1000))
    return tmp_path / "drop"


def test_counts_words_of_in_memory_text(spark):
    text_df = create_text_df(
        spark, ["To be, or not to be,--that is the question:--", "--Or not"]
    )
    single_occurrences = [(word, 1) for word in ("that", "is", "the", "question", "")]
    assert_rows_equal(
        count_words(text_df),
        [("to", 2), ("be", 2), ("or", 2), ("not", 2), *single_occurrences],
    )


@pytest.mark.parametrize("split_bytes", [4, 1000])
def test_reads_one_row_per_line_regardless_of_file_name(spark, folder, split_bytes):
    lines = ["one", "two", "no end", "", "", "lone\rreturn", "\ufffd"]
    assert_rows_equal(
        read_text_lines(spark, str(folder), split_bytes), [(line,) for line in lines]
    )


def test_counts_lines_regardless_of_file_name_or_depth(spark, folder):
    assert format_line_count(count_lines(spark, str(folder))) == "lineCount = 7"
    assert_rows_equal(count_lines(spark, (folder / ".hidden").as_uri()), [(1,)])
    (folder / "empty").mkdir()
    assert_rows_equal(count_lines(spark, str(folder / "empty")), [(0,)])
    with pytest.raises(FileNotFoundError):
        count_lines(spark, str(folder / "absent"))


def test_splitting_files_preserves_line_counts(spark, folder):
    counts_df = count_lines_per_split(spark, str(folder), split_bytes=2)
    assert counts_df.count() > len(FILES)
    assert (
        counts_df.rdd.getNumPartitions()
        >= sum(len(content) for content, _ in FILES.values()) / 2
    )
    expected = [
        (str(folder / name), n_lines) for name, (_, n_lines) in FILES.items() if n_lines
    ]
    assert_rows_equal(counts_df.groupBy("path").sum("n_lines"), expected)


def test_watched_folder_reports_each_new_entry_once(spark, folder, output):
    def run_and_get_entry_names() -> list[str]:
        job = NewEntriesJob(spark, output)
        job.catch_up(folder_entries=job.entries_of(str(folder)))
        return sorted(row.entry_name for row in job.result().collect())

    assert run_and_get_entry_names() == []
    (folder / "_empty").touch()
    (folder / "new dir").mkdir()
    (folder / "new dir" / "inside").touch()
    (folder / "_sub" / "inside").touch()
    (folder / "plain.txt").write_text("changed, but not new")
    (folder / ".moved in Ü%20").touch()
    os.utime(folder / ".moved in Ü%20", (1000, 1000))
    assert run_and_get_entry_names() == [".moved in Ü%20", "_empty", "new dir"]
    (folder / "_empty").write_text("changed")
    assert run_and_get_entry_names() == [".moved in Ü%20", "_empty", "new dir"]


def test_new_files_on_disk_are_ingested_once(spark, folder, output):
    job = IngestJob(
        spark,
        output,
        since=datetime(2000, 1, 1, tzinfo=UTC),
        watching=WatchOptions(settle_ms=0),
    )
    for name, content in (("_a", b"1\r\n\n3"), (".b", b"x\n")):
        (folder / name).write_bytes(content)
        job.catch_up(folder_entries=job.entries_of(str(folder)))
    assert_rows_equal(
        job.result(), [("_a", 1, "1"), ("_a", 2, ""), ("_a", 3, "3"), (".b", 1, "x")]
    )


def test_file_written_across_two_polls_is_ingested_once_in_full(spark, folder, output):
    job = IngestJob(spark, output, since=datetime(2000, 1, 1, tzinfo=UTC))
    (folder / "slow").write_text("one\ntw")
    assert job.catch_up(folder_entries=job.entries_of(str(folder))).result().isEmpty()
    (folder / "slow").write_text("one\ntwo\nthree\n")
    os.utime(folder / "slow", (time.time() - job.watching.settle_ms / 1000,) * 2)
    for _ in range(2):
        job.catch_up(folder_entries=job.entries_of(str(folder)))
        assert_rows_equal(
            job.result(), [("slow", 1, "one"), ("slow", 2, "two"), ("slow", 3, "three")]
        )


def test_deleted_entries_are_evicted_from_state(spark, folder, output):
    def run_and_get_names_in_state() -> list[str]:
        job.catch_up(folder_entries=job.entries_of(str(folder)))
        state_df = (
            spark.read.format("statestore")
            .load(job.checkpoint.path)
            .select("value.groupState.names")
        )
        return sorted(name for group in state_df.collect() for name in group.names)

    job = NewEntriesJob(
        spark, output, watching=WatchOptions(listing_tasks=3, name_groups=7)
    )
    assert run_and_get_names_in_state() == [".hidden", "_sub", "plain.txt"]
    (folder / "plain.txt").unlink()
    (folder / ".hidden").unlink()
    assert run_and_get_names_in_state() == ["_sub"]


def test_running_word_count_reads_folder_recursively(spark, folder, output):
    job = RunningWordCountJob(spark, output, watching=WatchOptions(settle_ms=0))
    job.catch_up(folder_entries=job.entries_of(str(folder)))
    (folder / "_sub" / "more").write_text("Lone lone")
    counts_df = job.catch_up(folder_entries=job.entries_of(str(folder))).result()
    single_occurrences = [
        (word, 1, 1) for word in ("one", "two", "no", "end", "return")
    ]
    assert_rows_equal(
        counts_df.drop("first_seen_at"), [("lone", 3, 2), *single_occurrences]
    )


def test_reports_missing_markers_on_disk(spark, folder, output):
    (folder / "_sub" / "Ü").touch()
    job = MissingMarkerJob(spark, output)
    alerts_df = job.catch_up(folder_entries=job.entries_of(str(folder))).result()
    assert_rows_equal(
        alerts_df.select("rel_path"),
        [(name,) for name in FILES if not name.endswith(".done")],
    )
