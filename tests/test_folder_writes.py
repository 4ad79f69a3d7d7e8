"""Test that writes partitioned by batch avoid sorting each task's entire input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from platewatch.jobs.load import stage
from platewatch.plans.batches import from_history
from platewatch.schemas import VIOLATIONS
from platewatch.session import ROWS_PER_TASK_CONF
from platewatch.sources.csv_files import read_history, write_history
from platewatch.sources.warehouse import Warehouse
from platewatch.streaming.landing import Landing
from tests.helpers import frame, collect_rows

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

WRITERS = {
    "exports": lambda df, path: write_history(df, VIOLATIONS, path),
    "raw table": lambda df, path: stage(
        Warehouse(df.sparkSession, path), VIOLATIONS, from_history(VIOLATIONS, df)
    ),
    "deliveries": lambda df, path: Landing(df.sparkSession, path, df.schema).prepare(
        df, F.col("source_file")
    ),
}


@pytest.fixture
def plain_session(spark):
    session = spark.newSession()
    session.conf.unset(MAX_WRITERS_KEY)
    return session


def history(spark, files):
    rows = [
        {"inspection_id": str(n), "source_file": f"{n % files}.csv"} for n in range(200)
    ]
    return frame(spark, rows, VIOLATIONS.history).coalesce(1)


def get_last_plan(spark):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return executions.last().physicalPlanDescription()


@pytest.mark.parametrize("name", WRITERS)
def test_partitioned_write_avoids_sort(plain_session, tmp_path, name):
    WRITERS[name](history(plain_session, files=3), str(tmp_path / "written"))
    plan = get_last_plan(plain_session)
    assert "WriteFiles" in plan and "Sort" not in plan


def test_write_preserves_rows_when_batches_exceed_max_writers(plain_session, tmp_path):
    df = history(plain_session, files=40)
    path = str(tmp_path / "exports")
    write_history(df, VIOLATIONS, path)
    assert collect_rows(read_history(plain_session, VIOLATIONS, path)) == collect_rows(
        df
    )


def test_large_task_with_many_exports_stays_within_max_writers(plain_session, tmp_path):
    plain_session.conf.set(ROWS_PER_TASK_CONF, "50")
    records = [
        {"inspection_id": str(n), "source_file": f"{n % 210}.csv"} for n in range(420)
    ]
    df = frame(plain_session, records, VIOLATIONS.history)
    path = tmp_path / "exports"
    write_history(df.coalesce(1), VIOLATIONS, str(path))
    files_per_task = Counter(file.name.split("-")[1] for file in path.glob("*/part-*"))
    assert Counter(files_per_task.values()) == {1: 190, 2: 10}
    assert collect_rows(
        read_history(plain_session, VIOLATIONS, str(path))
    ) == collect_rows(df)


def test_skewed_export_is_split_without_losing_rows(plain_session, tmp_path):
    plain_session.conf.set(ROWS_PER_TASK_CONF, "100")
    names = [*(f"{n}.csv" for n in range(20)), "", None, *["large"] * 200]
    records = [
        {"inspection_id": str(n), "source_file": name} for n, name in enumerate(names)
    ]
    records = [*records, {"source_file": "0.csv"}] * 2
    df = frame(plain_session, records, VIOLATIONS.history)
    path = tmp_path / "exports"
    write_history(df.coalesce(1), VIOLATIONS, str(path))
    assert len(list(path.glob("source_file=large/part-*"))) == 4
    written_df = read_history(plain_session, VIOLATIONS, str(path))
    assert collect_rows(written_df) == collect_rows(df.fillna("", "source_file"))


def test_write_avoids_shuffle_when_each_task_has_few_exports(plain_session, tmp_path):
    plain_session.conf.set(ROWS_PER_TASK_CONF, "50")
    df = history(plain_session, files=15)
    df.write.parquet(str(tmp_path / "first"))
    df.withColumn("source_file", F.upper("source_file")).write.parquet(
        str(tmp_path / "second")
    )
    plain_session.conf.set("spark.sql.files.minPartitionNum", "2")
    combined_df = plain_session.read.parquet(
        str(tmp_path / "first"), str(tmp_path / "second")
    )
    write_history(combined_df, VIOLATIONS, str(tmp_path / "exports"))
    assert "Exchange" not in get_last_plan(plain_session)
    assert len(list(tmp_path.glob("exports/*/part-*"))) == 30


def test_write_preserves_session_max_writers_setting(plain_session, tmp_path):
    plain_session.conf.set(MAX_WRITERS_KEY, "2")
    write_history(
        history(plain_session, files=3), VIOLATIONS, str(tmp_path / "exports")
    )
    assert plain_session.conf.get(MAX_WRITERS_KEY) == "2"
