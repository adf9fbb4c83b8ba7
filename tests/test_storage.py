from pathlib import Path

import pytest

from driftline.storage.folders import Folder
from driftline.storage.scratch import materialize, scratch_folder, scratch_scope
from driftline.storage.tables import AppendTable, KeyedTable
from driftline.streaming.waiting import PendingRowBuffer
from tests.comparing import assert_rows_equal
from tests.feeds import create_df

SCHEMA = "name string, value bigint"


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "table"))


def test_append_is_idempotent_per_batch(spark, folder):
    table = AppendTable(folder)
    assert table.append(create_df(spark, SCHEMA, [("a", 1)]), 0)
    assert not table.append(create_df(spark, SCHEMA, [("a", 1)]), 0)
    assert table.append(create_df(spark, SCHEMA, [("a", 1), ("b", None)]), 1)
    assert_rows_equal(table.read(), [("a", 1), ("a", 1), ("b", None)])


def test_failed_write_leaves_no_visible_rows(spark, folder):
    table = AppendTable(folder)
    with pytest.raises(Exception, match="broken"):
        table.append(
            spark.range(100).filter("id < 99 OR raise_error('broken') IS NULL"), 0
        )
    assert table.read().isEmpty()
    table.append(spark.range(100), 0)
    assert table.read().count() == 100


def test_partially_moved_batch_is_invisible_until_retry_commits_it(
    spark, folder, monkeypatch
):
    original_move = Folder.move_to

    def move_one_file_and_fail(source: Folder, target: Folder) -> None:
        if Path(source.path).is_file():
            return original_move(source, target)
        first_file = next(name for name in source.names() if name.endswith(".parquet"))
        original_move(source / first_file, target.create() / first_file)
        raise OSError("made-up failure")

    table = AppendTable(folder)
    df = spark.range(100, numPartitions=4)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(Folder, "move_to", move_one_file_and_fail)
        table.append(df, 0)
    assert table.read().isEmpty() and table.next_batch_no() == 1
    table.append(df, 0)
    assert_rows_equal(table.read(), [(i,) for i in range(100)])


def test_lookups_read_only_matching_buckets(spark, folder):
    table = KeyedTable(folder, SCHEMA, ["name"], n_buckets=8)
    table.upsert(create_df(spark, SCHEMA, [(str(i), i) for i in range(200)]))
    table.upsert(create_df(spark, SCHEMA, [("7", -7), ("8", -8)]))
    # The first write fixes the bucket count, so `n_buckets` is ignored here.
    reopened_table = KeyedTable(folder, SCHEMA, ["name"], n_buckets=3)
    for result_df in (
        reopened_table.find(["7", "7"]),
        reopened_table.lookup(create_df(spark, "name string", [("7",)])),
    ):
        assert_rows_equal(result_df, [("7", -7)])
        assert (
            len(
                {
                    Path(file).parent.name
                    for file in result_df.inputFiles()
                    if folder.path in file
                }
            )
            == 1
        )
    assert table.find([]).isEmpty() and table.read().count() == 200


def test_table_read_aggregates_only_changed_rows(spark, folder, capsys):
    table = KeyedTable(folder, SCHEMA, ["name"])
    table.upsert(create_df(spark, SCHEMA, [("a", 1), ("b", 1), (None, 1)]).coalesce(1))
    table.upsert(create_df(spark, SCHEMA, [("a", 2), (None, 2)]))
    assert_rows_equal(table.read(), [("a", 2), ("b", 1), (None, 2)])
    table.read().explain()
    changes_plan, base_plan = capsys.readouterr().out.split("LeftAnti")
    assert "Aggregate" in changes_plan and "(2 paths)" not in changes_plan
    assert "Aggregate" not in base_plan and "hashpartitioning" not in base_plan


def test_pending_rows_are_released_once_with_low_write_amplification(spark, folder):
    buffer, released = PendingRowBuffer(folder), []
    for now in range(1, 18):
        df = create_df(spark, "due bigint", [(now + 2,), (1000 + now,)]).coalesce(1)
        released += [row.due for row in buffer.read(df.schema, now).collect()]
        buffer.release(now)
        buffer.add(now, df, df["due"])()
    assert released == list(range(3, 18))
    assert_rows_equal(
        buffer.read(df.schema), [(due,) for due in (18, 19, *range(1001, 1018))]
    )
    assert [part.batch_no for part in buffer.parts] == [8, 16, 17] and len(
        buffer.superseded(17)
    ) == 14
    assert spark.read.parquet(folder.path, recursiveFileLookup=True).count() < 2 * 34


def test_upserts_replace_and_delete(spark, folder):
    table = KeyedTable(folder, SCHEMA, ["name"])
    assert table.read().isEmpty()
    table.upsert(create_df(spark, SCHEMA, [("a", 1), ("b", 2), ("c", 3)]), 1)
    table.upsert(
        create_df(spark, SCHEMA, [("a", None)]),
        2,
        delete=create_df(spark, "name string", [("b",), ("x",)]),
    )
    assert not table.upsert(create_df(spark, SCHEMA, [("a", 1), ("b", 2), ("c", 3)]), 1)

    assert_rows_equal(
        KeyedTable.open(spark, folder.path).read(), [("a", None), ("c", 3)]
    )
    assert_rows_equal(
        table.lookup(create_df(spark, "name string", [("b",), ("b",)]), before_batch=2),
        [("b", 2)],
    )


def test_external_upsert_does_not_consume_stream_batch_number(spark, folder):
    table = KeyedTable(folder, SCHEMA, ["name"])
    table.upsert(create_df(spark, SCHEMA, [("a", 1), ("b", 1)]), 1)
    table.upsert(create_df(spark, SCHEMA, [("a", 2), ("b", 2)]))
    table.upsert(create_df(spark, SCHEMA, [("b", 3)]), 2)
    assert_rows_equal(table.read(), [("a", 2), ("b", 3)])


def test_precedence_overrides_write_order(spark, folder):
    table = KeyedTable(folder, SCHEMA, ["name"], precedence=["value"])
    table.upsert(create_df(spark, SCHEMA, [("a", 5), ("a", 4)]))
    assert_rows_equal(table.read(), [("a", 5)])
    table.upsert(create_df(spark, SCHEMA, [("a", 3)]))
    table.compact()
    table.upsert(create_df(spark, SCHEMA, [("a", 4)]))
    assert_rows_equal(table.read(), [("a", 5)])


def test_compaction_bounds_part_count_and_keeps_last_batch_replayable(spark, folder):
    table = KeyedTable(folder, SCHEMA, ["name"], compact_every=2)
    for batch_no in range(1, 10):
        delete_keys_df = create_df(spark, "name string", [(str(batch_no - 2),)])
        table.upsert(
            create_df(spark, SCHEMA, [(str(batch_no), batch_no)]),
            batch_no,
            delete=delete_keys_df,
        )
        assert len([name for name in folder.names() if name[0].isdigit()]) <= 5
    assert_rows_equal(table.read(), [("8", 8), ("9", 9)])
    assert_rows_equal(table.read(before_batch=9), [("7", 7), ("8", 8)])


def test_discard_removes_created_folders_but_not_preexisting_ones(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    root = Folder(spark, str(tmp_path))
    for name in ("theirs", "ours"):
        (root / name).create().discard()
    assert root.names() == ["theirs"]


def test_scratch_space_uses_checkpoint_dir_and_is_cleaned_up_on_scope_exit(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert Path(scratch_folder(session, "anything").path).is_relative_to(tmp_path)
    with scratch_scope():
        assert materialize(session.range(5)).count() == 5
        assert list(tmp_path.rglob("*.parquet"))
    assert not list(tmp_path.rglob("*.parquet"))
