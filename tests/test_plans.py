"""Tests for physical plan and scratch storage properties that matter on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from pitwall import parallel
from pitwall.catalog import JOBS
from pitwall.operators.joins import semi_join
from pitwall.operators.slices import SLICE_ROWS_CONF, fits_one_task
from pitwall.parallel import spread
from pitwall.schemas import MESSAGE_TABLE
from pitwall.sinks.store import open_store_table
from pitwall.sources import snapshots as polled
from pitwall.sources.tables import read_table
from pitwall.streaming.extractor import extract_new_elements
from pitwall.workspace import cached, materialise, new_folder, shared_folder
from tests.tables import make_dataframe, new_database


def explain_plan(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    return df._jdf.queryExecution().explainString(mode)


def count_nodes(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name", ["enriched_laps", "overtakes", "lap_time_trend", "car_mentions"]
)
def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, awkward_data, tiny_slices, name
):
    assert not re.search(
        "Python|CartesianProduct|NestedLoopJoin",
        explain_plan(JOBS[name](spark, awkward_data)),
    )


def test_asof_join_shuffles_once(spark, awkward_data):
    assert (
        count_nodes(
            explain_plan(JOBS["laps_asof_position"](spark, awkward_data)), "Exchange"
        )
        == 1
    )


def test_latest_positions_use_pushdown_and_partial_aggregation(spark, awkward_data):
    plan = explain_plan(JOBS["position_latest"](spark, awkward_data))
    assert "IsNotNull(date)" in plan
    assert "arrived_at" not in plan
    assert "partial_max_by" in plan


def test_payload_is_parsed_once(spark, awkward_data):
    assert (
        explain_plan(JOBS["decode_topics_coerced"](spark, awkward_data)).count(
            "from_json("
        )
        == 1
    )


def test_semi_join_pushes_key_filter_to_large_table_scan(
    spark, awkward_data, tiny_slices
):
    matched_df = semi_join(
        read_table(spark, awkward_data, "stored_laps"),
        make_dataframe(spark, "session_key bigint", [(12,)]),
    )
    assert (
        "GreaterThanOrEqual(session_key,12), LessThanOrEqual(session_key,12)"
        in explain_plan(matched_df)
    )


def test_jdbc_read_is_partitioned_and_pushes_down_session_and_cursor_filters(
    spark, awkward_data
):
    table = open_store_table(spark, new_database(), MESSAGE_TABLE)
    table.write(read_table(spark, awkward_data, "stored_control"))
    plan = explain_plan(table.read().filter("session_key = 7 AND id > 100"))
    assert all(
        part in plan
        for part in (
            "numPartitions=8",
            "*EqualTo(session_key,7)",
            "*GreaterThan(id,100)",
        )
    )


def test_incremental_jdbc_read_partitions_rows_above_cursor(spark):
    table = open_store_table(spark, new_database(), MESSAGE_TABLE)
    table.write(
        make_dataframe(
            spark,
            table.schema,
            [(row_id, 1, None, None, None, None) for row_id in range(400)],
        )
    )
    assert table.read_above(359).select(spark_partition_id()).distinct().count() == 8


def test_response_bodies_and_elements_are_not_shuffled(
    spark, awkward_data, monkeypatch
):
    # Only inputs too small to use all cores are repartitioned; ensure that no input qualifies here.
    monkeypatch.setattr(parallel, "_ROW_GROUP_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    raw_df = read_table(session, awkward_data, "api_snapshots")
    polls_df = materialise(
        polled.with_cursors(
            polled.summarise_polls(raw_df), polled.compute_feed_slices(raw_df)
        )
    )
    assert (
        count_nodes(explain_plan(extract_new_elements(raw_df, polls_df)), "Exchange")
        == 0
    )
    shuffles = re.findall(
        r"\) Exchange\nInput .*",
        explain_plan(JOBS["laps_missed_by_tail"](session, awkward_data)),
    )
    assert shuffles and not any(
        "body" in columns or "element_index" in columns for columns in shuffles
    )


def test_session_switches_are_numbered_without_rescanning_messages(
    spark, awkward_data, tiny_slices
):
    assert (
        count_nodes(
            explain_plan(JOBS["session_switch_history"](spark, awkward_data)),
            "Scan parquet",
        )
        == 0
    )


def test_aqe_splits_skewed_partition_in_semi_join(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_CONF, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = session.range(90_000).selectExpr("if(id % 3 = 0, -1, id div 30) AS key", "id")
    result_df = semi_join(df, df.select("key")).agg(count("id"), F.max("id"))
    assert result_df.collect() == [(90_000, 89_999)]
    assert "skew=true" in explain_plan(result_df)


def test_checkpointed_and_cached_dataframes_report_actual_size(spark):
    large_df = spark.range(10**6)
    small_df = large_df.join(large_df.filter("id < 10"), "id")
    assert not fits_one_task(small_df)
    assert fits_one_task(materialise(small_df))
    with cached(small_df.select("id")) as cached_df:
        assert fits_one_task(cached_df.filter("id > 0"))


def test_only_medium_sized_inputs_are_repartitioned(spark):
    shuffle_counts = [
        count_nodes(explain_plan(spread(spark.range(size))), "Exchange")
        for size in (10, 10**6, 10**12)
    ]
    assert shuffle_counts == [0, 1, 0]


def test_scratch_folders_are_unique_and_under_configured_checkpoint_dir(spark):
    conf = {"spark.checkpoint.dir": "hdfs://shared/work/"}
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs://shared/work/checkpoints"
    )
    assert new_folder(
        SimpleNamespace(conf=conf, sparkContext=context), "job"
    ).startswith("hdfs://shared/work/job-")
    assert new_folder(spark, "job") != new_folder(spark, "job")


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
