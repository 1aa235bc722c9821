"""Tests for physical plan properties that determine how the operators scale."""

from __future__ import annotations

import re

import pytest

from gaugeflow.jobs.reports import REPORTS, report
from gaugeflow.jobs.tables import select_sensor
from gaugeflow.operators.lateness import lateness_by_sensor
from gaugeflow.operators.partitioning import assign_slots_by_key
from gaugeflow.operators.quantiles import rank_distinct_values
from gaugeflow.operators.words import top_words, window_word_counts
from gaugeflow.queries import inputs
from gaugeflow.session import MIN_SLICE_ROWS
from tests.feeds import get_physical_plan

REQUIRES_NUMPY = {"rises", "baselines"}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_nested_loop_joins_and_unnecessary_python_udfs(
    spark, configure, data_dir, name
):
    configure(MIN_SLICE_ROWS, 300)
    plan = get_physical_plan(
        report(spark, inputs.get_table_path(data_dir, "readings"), name)
    )
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)
    assert ("MapInArrow" in plan) == (name in REQUIRES_NUMPY)


def test_lines_are_parsed_once_and_assigned_slots_without_shuffle(spark, data_dir):
    plan = get_physical_plan(
        assign_slots_by_key(inputs.read_parsed_lines(spark, data_dir), "sensor_id", 4)
    )
    assert plan.count("RLIKE") == 2
    assert "Exchange" not in plan


def test_sensor_filter_is_pushed_down_below_parsing(spark, data_dir):
    plan = get_physical_plan(
        select_sensor(spark, inputs.sensor_lines(spark, data_dir), "sensor_1")
    )
    parser_subplans = plan.split("Generate inline")[1:]
    assert len(parser_subplans) == 2
    assert all(
        "= sensor_1" in subplan.split("FileScan")[0] for subplan in parser_subplans
    )


def test_lateness_report_shuffles_only_partial_aggregates(spark, data_dir):
    plan = get_physical_plan(
        lateness_by_sensor(inputs.read_complete_readings(spark, data_dir))
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(
        r"Exchange hashpartitioning\(sensor_id.*\n.*HashAggregate.*partial_", plan
    )


def test_top_words_applies_window_group_limit_before_shuffle(spark, data_dir):
    counts = window_word_counts(inputs.table(spark, data_dir, "text_lines"))
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial", get_physical_plan(top_words(counts))
    )


def test_ranking_avoids_sort_merge_join_on_group_key(spark, configure, data_dir):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    ranked_df = rank_distinct_values(
        inputs.read_complete_readings(spark, data_dir), ["sensor_id"], "temperature"
    )
    assert "SortMergeJoin" not in get_physical_plan(ranked_df)
