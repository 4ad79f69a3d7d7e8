import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from platewatch.operators.upsert import prepare_upsert
from platewatch.schemas import LONG, STRING, columns
from platewatch.session import CHECKPOINT_DIR_CONF, scratch_folder, shared_folder
from platewatch.sources.bucketed_table import BucketedTable
from platewatch.sources.table import ConcurrentUpdateError, Table
from tests.helpers import (
    LARGE_DATA_CONF,
    frame,
    get_executed_plan,
    collect_rows,
    settings,
)

ID_TEXT_SCHEMA = columns(id=LONG, text=STRING)


def test_reads_are_snapshot_isolated(spark, tmp_path):
    table = Table(spark, str(tmp_path), ID_TEXT_SCHEMA)
    assert not table.exists() and table.read().count() == 0
    table.publish(frame(spark, [(1, "a")], ID_TEXT_SCHEMA))
    snapshot_df = table.read()
    table.publish(snapshot_df.withColumn("text", F.lit("b")), {"by": "test"})
    assert table.note() == {"by": "test"}
    table.append(snapshot_df)
    assert list(collect_rows(snapshot_df)) == [(1, "a")]
    assert collect_rows(table.read()) == Counter([(1, "a"), (1, "b")])
    assert len(table.unused_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), ID_TEXT_SCHEMA)
    table.publish(frame(spark, [(1, "a")], ID_TEXT_SCHEMA))
    failing_df = spark.range(100).selectExpr(
        "id", "if(id = 99, raise_error('boom'), 'x') AS text"
    )
    with pytest.raises(Exception, match="boom"):
        table.publish(failing_df)
    assert list(collect_rows(table.read())) == [(1, "a")]


def make_range_df(spark, start, end, text):
    return spark.range(start, end, numPartitions=1).withColumn("text", F.lit(text))


def test_small_merge_rewrites_only_affected_files(spark, tmp_path):
    table = Table(
        spark, str(tmp_path / "it's [here] 100%25 é+"), ID_TEXT_SCHEMA, ["id"]
    )
    table.publish(make_range_df(spark, 0, 500, "old"))
    unaffected_files = set(table.read().inputFiles())
    table.append(make_range_df(spark, 500, 1000, "old"))
    files_before_merge = set(table.read().inputFiles())
    appended_dir = table.paths()[-1]

    table.merge(make_range_df(spark, 900, 1100, "new"))
    assert files_before_merge & set(table.read().inputFiles()) == unaffected_files
    old_row_files = collect_rows(
        table.read().filter("text = 'old'"), "_metadata.file_path"
    )
    changed_dir = table.paths()[-1]
    table.merge(make_range_df(spark, 950, 1200, "newer"))

    assert (
        collect_rows(table.read().filter("text = 'old'"), "_metadata.file_path")
        == old_row_files
    )
    assert collect_rows(table.read(), "text") == {
        ("old",): 900,
        ("new",): 50,
        ("newer",): 250,
    }
    assert collect_rows(table.read(), "id") == Counter(
        (row_id,) for row_id in range(1200)
    )
    assert set(table.unused_folders()) == {appended_dir, changed_dir}


def test_large_merge_shuffles_table_once(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path), ID_TEXT_SCHEMA, ["id"])
    plans = []
    for start in range(0, 1000, 250):
        table.append(make_range_df(spark, start, start + 250, "old"))

    def spy_write(df):
        plans.append(get_executed_plan(df))
        return Table._write(table, df)

    monkeypatch.setattr(table, "_write", spy_write)
    monkeypatch.delattr(Table, "_split_files")
    with settings(spark, LARGE_DATA_CONF):
        table.merge(make_range_df(spark, 900, 1100, "new"))
    [plan] = plans
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("FullOuter"),
    ) == (1, 2, 1)
    assert collect_rows(table.read(), "text") == {("old",): 900, ("new",): 200}


@pytest.mark.parametrize(
    "overrides", [{}, LARGE_DATA_CONF], ids=["few changes", "many changes"]
)
def test_stale_draft_cannot_overwrite_concurrent_merge(spark, tmp_path, overrides):
    table = Table(spark, str(tmp_path), ID_TEXT_SCHEMA, ["id"])
    with settings(spark, overrides):
        draft = table.draft_merge(make_range_df(spark, 1, 2, "b"))
        table.merge(make_range_df(spark, 2, 3, "c"))
    with pytest.raises(ConcurrentUpdateError):
        draft.publish()
    assert table.read().collect() == [(2, "c")]


def test_small_merge_does_not_shuffle_unchanged_rows(spark):
    upsert = prepare_upsert(["id"], [make_range_df(spark, 0, 10, "new")])
    unchanged_df = upsert.unchanged(
        spark.range(10**12).withColumn("text", F.lit("old"))
    )
    assert re.search(r"BroadcastHashJoin .* LeftAnti", get_executed_plan(unchanged_df))


def test_merge_does_not_shuffle_bucketed_table(spark, tmp_path):
    table = BucketedTable(
        spark, str(tmp_path / "it's here"), ID_TEXT_SCHEMA, ["id"], buckets=4
    )
    table.publish(spark.range(1000).withColumn("text", F.lit("old")))
    changes_df = spark.range(900, 1100).withColumn("text", F.lit("new"))
    with settings(spark, LARGE_DATA_CONF):
        plan = get_executed_plan(
            prepare_upsert(["id"], [changes_df]).merged(table.read(), 4)
        )
        table.merge(changes_df)
        table.merge(changes_df)
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    assert collect_rows(table.read(), "text") == Counter({("old",): 900, ("new",): 200})
    assert table.read().filter("id = 1050").count() == 1
    assert len(table.read().inputFiles()) == 4
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]
    assert collect_rows(
        Table(spark, table.path, ID_TEXT_SCHEMA).read()
    ) == collect_rows(table.read())


def test_replace_where_keeps_rows_when_predicate_is_null(spark, tmp_path):
    table = Table(spark, str(tmp_path), ID_TEXT_SCHEMA)
    table.publish(frame(spark, [(1, "a"), (2, None)], ID_TEXT_SCHEMA).coalesce(1))
    for _ in range(2):
        table.replace_where(
            F.col("text") == "a", frame(spark, [(3, "a")], ID_TEXT_SCHEMA)
        )
        assert collect_rows(table.read()) == Counter([(2, None), (3, "a")])


def test_compaction_preserves_rows_and_commit_metadata(spark, tmp_path):
    table = Table(spark, str(tmp_path), ID_TEXT_SCHEMA)
    for batch_id in range(3):
        table.append(
            make_range_df(spark, batch_id, batch_id + 1, "a"), {"increment": batch_id}
        )
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        table.compact()
    assert len(table.read().inputFiles()) == 1 and table.note() == {"increment": 2}
    assert collect_rows(table.read(), "id") == Counter([(0,), (1,), (2,)])


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_CONF) in scratch_folder(spark, "test")


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
