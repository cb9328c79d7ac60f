"""Tests for warehouse tables: which data each write operation modifies and which it preserves."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from daymart.sources.committer import UnsupportedCommitterError
from daymart.sources.parts import Partition
from daymart.sources.tables import BatchStats, InvalidBatchError
from daymart.sources.warehouse import Warehouse
from tests.building import (
    DAY,
    HOUR,
    MIDNIGHT,
    NOW,
    TODAY,
    make_hourly_rows,
    hour,
    hourly,
    stored_files,
)
from tests.comparing import assert_same_rows

YESTERDAY_ROWS = make_hourly_rows(MIDNIGHT - DAY, hours=2)


@pytest.fixture
def table(spark, warehouse):
    warehouse.hourly.seed(hourly(spark, YESTERDAY_ROWS + make_hourly_rows(hours=2) * 2))
    return warehouse.hourly


def test_table_is_empty_before_first_write(warehouse):
    assert warehouse.hourly.read().collect() == []
    assert warehouse.hourly.read().columns == warehouse.hourly.columns


def test_upsert_is_idempotent(spark, warehouse):
    for _ in range(2):
        stats = warehouse.hourly.upsert(hourly(spark, make_hourly_rows() * 2))
        assert stats == BatchStats(24, [Partition(TODAY)])
    assert_same_rows(warehouse.hourly.read(), make_hourly_rows())


def test_upsert_replaces_whole_rows_and_preserves_other_partitions(spark, table):
    other_partition = f"{table.path}/valid_date={TODAY - DAY}"
    files_before = stored_files(other_partition)
    older_with_nulls = hour(
        MIDNIGHT, 31.5, None, None, ingested_at=NOW - DAY, run="older"
    )
    new_row = hour(MIDNIGHT + DAY)
    assert table.upsert(hourly(spark, [older_with_nulls, new_row])).rows == 2
    duplicates = [hour(MIDNIGHT + HOUR)] * 2
    assert_same_rows(
        table.read(), [*YESTERDAY_ROWS, older_with_nulls, *duplicates, new_row]
    )
    assert stored_files(other_partition) == files_before != {}


def test_merge_newest_keeps_newer_existing_row(spark, table):
    stale_row = hour(MIDNIGHT, 1.0, ingested_at=NOW - DAY, run="late")
    fresh_row = hour(MIDNIGHT + HOUR, 2.0, ingested_at=NOW, run="fresh")
    table.merge_newest(hourly(spark, [stale_row, fresh_row]))
    assert_same_rows(table.read([TODAY]), [hour(), fresh_row])


def test_empty_invalid_and_failing_batches_leave_table_unchanged(spark, table):
    files_before = stored_files(table.path)
    assert table.upsert(hourly(spark, [])).rows == 0
    with pytest.raises(InvalidBatchError, match="valid_at, source_run_id"):
        table.upsert(hourly(spark, [hour(), hour(None), hour(run=None)]))
    failing_df = table.read().withColumn(
        "temperature_c", raise_error("task lost").cast("double")
    )
    with pytest.raises(Exception, match="task lost"):
        table.replace(failing_df)
    table.seed(hourly(spark, [hour(MIDNIGHT + DAY)]))
    assert stored_files(table.path) == files_before


def test_replace_clears_in_scope_partitions_with_no_new_rows(spark, table):
    table.replace(hourly(spark, [hour(MIDNIGHT + DAY)]), scope=[TODAY])
    assert_same_rows(table.read(), YESTERDAY_ROWS)
    table.replace(hourly(spark, [hour()]))
    assert_same_rows(table.read(), [hour()])


def test_recovers_staged_partition_after_interrupted_overwrite(spark, table):
    staging_dir = Path(table.path, ".spark-staging-killed")
    staged_row = hour(MIDNIGHT + DAY, run="swapped")
    hourly(spark, [staged_row]).write.parquet(f"{staging_dir}/valid_date={TODAY + DAY}")
    (staging_dir / "_SUCCESS").touch()
    new_row = hour(MIDNIGHT + DAY + HOUR)
    table.upsert(hourly(spark, [new_row]))
    assert_same_rows(table.read([TODAY + DAY]), [staged_row, new_row])


def test_append_does_not_commit_orphaned_files_from_interrupted_append(spark, table):
    new_df = hourly(spark, [hour(MIDNIGHT + DAY)])
    new_df.write.parquet(
        f"{table.path}/_temporary/0/task_1_0001_m_000000/valid_date={TODAY + DAY}"
    )
    table.append_new(new_df)
    assert table.read([TODAY + DAY]).count() == 1


def test_note_returns_latest_complete_version(warehouse):
    note = warehouse.note("progress")
    assert note.read() is None
    note.write({"until": "é"})
    Path(warehouse.root, "notes/progress/0.json").write_text('{"edition": 2, "val')
    assert note.read() == {"until": "é"}
    for value in ([], 1, None, "last"):
        note.write(value)
        assert note.read() == value
    Path(warehouse.root, "notes/progress/0.json").write_text("")
    assert note.read() == "last"


def test_failed_publish_preserves_previous_snapshot_and_timestamp(spark, warehouse):
    assert warehouse.published("verdicts") is None
    fail_on_last_row = when(col("id") < 3, 0).otherwise(raise_error("task lost"))
    failing_df = spark.range(4).select(fail_on_last_row)
    for row_count in (1, 2, 3):
        warehouse.publish("verdicts", spark.range(row_count), NOW + row_count * DAY)
        with pytest.raises(Exception, match="task lost"):
            warehouse.publish("verdicts", failing_df.toDF("id"), NOW)
        snapshot = warehouse.published("verdicts")
        assert (snapshot.rows.count(), snapshot.as_of) == (
            row_count,
            NOW + row_count * DAY,
        )


def test_rejects_committer_unsupported_by_recovery(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.algorithm.version", "2")
    with pytest.raises(UnsupportedCommitterError, match="algorithm.version"):
        Warehouse(session, str(tmp_path)).hourly.seed(hourly(session, [hour()]))


def test_warehouse_persists_bucket_count_and_rejects_mismatch(spark, tmp_path):
    rows = [hour(place=name) for name in "ABCDEFGH"]
    Warehouse(spark, str(tmp_path), buckets=3).hourly.seed(hourly(spark, rows * 2))
    table = Warehouse(spark, str(tmp_path)).hourly
    [partition] = table.upsert(hourly(spark, rows[:1])).parts
    assert_same_rows(table.read([TODAY]), rows + rows[1:])
    assert 0 < table.read([partition]).count() < 15
    with pytest.raises(ValueError, match="3 bucket"):
        Warehouse(spark, str(tmp_path), buckets=4)
