"""Tests for output tables, journals and the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cellarscope.runtime import (
    SHARED_DIR_CONFIG_KEY,
    collect_bounded,
    new_run_dir,
    get_shared_dir,
    create_local_df,
)
from cellarscope.sources.journal import Journal
from cellarscope.sources.outputs import OutputFolder
from tests.support.checks import assert_rows_equal


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, tmp_path)


def test_journal_preserves_entry_order_and_float_precision(output):
    journal = output.journal("log")
    assert journal.latest() is None
    for batch_id in range(9):
        assert journal.count() == batch_id
        journal.add({"batch_id": batch_id, "value": batch_id / 3})
    assert [entry["value"] for entry in journal.newest_first()] == [
        n / 3 for n in range(8, -1, -1)
    ]
    assert output.journal("log").latest(before_batch=4)["batch_id"] == 3


def test_overwrite_leaves_no_stale_partitions_visible(spark, output):
    df = spark.range(3).selectExpr("float(id) AS grade", "id")
    output.write("table", df, ["grade"])
    output.write("table", output.read("table").filter("id = 1"), ["grade"])
    assert_rows_equal(output.read("table").select(df.columns), [(1.0, 1)])
    (table_dir,) = output.folders("table")
    assert [path.name for path in Path(table_dir).glob("grade=*")] == ["grade=1.0"]
    assert output.write("table", df.limit(0), ["grade"]).dtypes == df.dtypes
    assert spark.read.parquet(*output.folders("table")).dtypes == df.dtypes


def test_failed_write_leaves_table_unchanged(spark, output):
    output.write("table", spark.range(2))
    with pytest.raises(Exception, match="made to fail"):
        output.write(
            "table", spark.range(9).filter(F.raise_error("made to fail").isNull())
        )
    assert_rows_equal(output.read("table"), [(0,), (1,)])


def test_retried_batch_supersedes_its_first_attempt(spark, output):
    table = output.table("table")
    for batch_id, start in [(0, 10), (1, 20), (1, 30)]:
        table.append(spark.range(start, start + 1), batch_id)
    assert_rows_equal(table.read(), [(10,), (30,)])
    assert_rows_equal(table.read(before_batch=1), [(10,)])
    assert not table.exists(before_batch=0)


def test_reading_many_batches_opens_few_journal_entries(spark, output, monkeypatch):
    monkeypatch.setattr("cellarscope.sources.journal.SUMMARY_INTERVAL", 3)
    table = output.table("table")
    original_read = Journal._read
    calls = []
    for value, batch_id in enumerate([0, 1, 2, 2, 3, 4, 5, 5]):
        table.append(create_local_df(spark, [(value,)], "value int"), batch_id)
    assert_rows_equal(table.read(before_batch=5), [(0,), (1,), (3,), (4,), (5,)])
    monkeypatch.setattr(
        Journal, "_read", lambda *args: calls.append(1) or original_read(*args)
    )
    assert_rows_equal(table.read(), [(0,), (1,), (3,), (4,), (5,), (7,)])
    assert len(calls) == 3


def test_reading_missing_table_raises(output):
    with pytest.raises(FileNotFoundError):
        output.read("table")


def test_run_dirs_are_unique_and_under_configured_shared_dir(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(SHARED_DIR_CONFIG_KEY, "hdfs:///shared/")
    assert new_run_dir(session, "job").startswith("hdfs:///shared/job-")
    assert new_run_dir(session, "job") != new_run_dir(session, "job")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_master_without_shared_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_create_local_df_accepts_nulls_and_empty_input(spark):
    schema = "a int, b double"
    assert_rows_equal(
        create_local_df(spark, [(1, None), (2, None)], schema), [(1, None), (2, None)]
    )
    assert create_local_df(spark, [], schema).dtypes == [("a", "int"), ("b", "double")]
