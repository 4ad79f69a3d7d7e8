"""Test that large loads minimize shuffles and bound partition sizes, using synthetic records."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from platewatch.functions.times import timestamp_ntz_literal
from platewatch.operators.joins import partition_by_key
from platewatch.plans import batches
from platewatch.schemas import VIOLATIONS
from platewatch.session import ROWS_PER_TASK_CONF
from platewatch.sources.table import Table
from tests.helpers import (
    LARGE_DATA_CONF,
    QUERIES,
    frame,
    get_executed_plan,
    collect_rows,
    settings,
    write_inputs,
)

RUN_TIME = datetime(2022, 1, 1)


def violation(inspection_id, source_file):
    key = {
        "inspection_id": str(inspection_id),
        "inspection_item": "1",
        "foodborne_illness_risk": "No",
    }
    return key | {"source_file": source_file}


def counted(spark, history):
    raw_df = batches.from_history(VIOLATIONS, frame(spark, history, VIOLATIONS.history))
    return batches.net_changes(
        VIOLATIONS,
        batches.check(VIOLATIONS, raw_df).sound,
        timestamp_ntz_literal(RUN_TIME),
    )


def get_max_partition_size(df):
    return max(collect_rows(df.select(F.spark_partition_id())).values())


def test_violation_counts_use_one_shuffle_with_bounded_partitions(spark):
    history = [violation(n, name) for n in range(3000) for name in ("a", "b", "b")]
    with settings(spark, {ROWS_PER_TASK_CONF: "300"}):
        changes_df = counted(spark, history)
        assert get_executed_plan(changes_df).count("Exchange") == 1
        assert get_max_partition_size(changes_df) <= 150
    expected = {(str(n), 2): 1 for n in range(3000)}
    assert collect_rows(changes_df, "inspection_id", "num_item_violations") == expected


def test_hot_violation_key_is_split_across_partitions_and_fully_counted(spark):
    keys_df = spark.range(0, 16_000, 1, 16).select(
        (F.col("id") % 2 * F.col("id")).alias("key")
    )
    history = [violation(n % 2 * n, "a") for n in range(16_000)]
    with settings(spark, {ROWS_PER_TASK_CONF: "500"}):
        assert (
            get_max_partition_size(
                partition_by_key(keys_df, ["key"], 16_000, common_keys=True)
            )
            <= 3000
        )
        counts = collect_rows(counted(spark, history), "num_item_violations")
    assert counts == {(8000,): 1, (1,): 8000}


def test_initial_load_shuffles_full_inspection_rows_once(
    spark, tmp_path, monkeypatch, capsys
):
    original_publish = Table.publish

    def explain_and_publish(table, df):
        if table.path.endswith("curated/inspections"):
            df.explain("formatted")
        original_publish(table, df)

    location = {"permit_number": "P", "city": "C", "state": "S", "zipcode": "1"}
    history = [
        location | {"inspection_id": str(n), "address": name, "source_file": name}
        for name, count in {"a": 30, "b": 20, "c": 5}.items()
        for n in range(count)
    ]
    geocodes = [
        location | {"address": name, "latitude": Decimal(n), "longitude": Decimal(n)}
        for n, name in enumerate("ab")
    ]
    data_dir = write_inputs(
        tmp_path, inspection_history=history, initial_geocodes=geocodes
    )
    monkeypatch.setattr(Table, "publish", explain_and_publish)
    with settings(spark, LARGE_DATA_CONF):
        loaded_df = QUERIES["initial_load_inspections"](spark, data_dir)
    assert collect_rows(loaded_df, "address", "latitude") == {
        ("a", 0): 10,
        ("b", 1): 15,
        ("c", None): 5,
    }
    plan_nodes = capsys.readouterr().out.split("\n\n")
    assert (
        len(
            [node for node in plan_nodes if ") Exchange" in node and "facility" in node]
        )
        == 1
    )
    assert not [
        node for node in plan_nodes if ") Exchange" in node and "created_ymd" in node
    ]
