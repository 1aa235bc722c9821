"""Test that multi-output jobs route each row correctly. Malformed lines are synthetic."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from gaugeflow.jobs import routing
from gaugeflow.jobs.ingest import ingest_lines, load_strictly
from gaugeflow.operators.partitioning import assign_slots_round_robin
from gaugeflow.schemas import SENSOR_LINE
from gaugeflow.sources.literal import from_rows
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import deliver, make_stream_paths

LINES = [
    (1, "good", "a,1,10"),
    (2, "good", "a,1,30"),
    (3, "mixed", "b,1,30.5"),
    (4, "mixed", "b,x,1"),
    (5, "mixed", ""),
]


def list_subdirs(path):
    return sorted(child.name for child in path.iterdir() if child.is_dir())


@pytest.fixture(scope="module")
def skewed_lines(spark):
    """Return lines in heavily skewed partitions, with half of the lines identical."""
    line_expr = "CASE WHEN id % 2 = 0 THEN 'busy,1,2' WHEN id = 1 THEN '' ELSE concat(id, ',1,2') END"
    skewed_df = spark.range(0, 3900, 1, 1).union(spark.range(3900, 4000, 1, 7))
    return skewed_df.selectExpr("id * 4 AS seq", f"{line_expr} AS line")


def test_partitioning_by_sensor_assigns_each_sensor_to_one_slot(
    spark, tmp_path, skewed_lines
):
    partitioned_df = routing.spread_lines(
        spark, skewed_lines, str(tmp_path / "out"), by="sensor"
    )
    sensor_slots = set(collect_rows(partitioned_df.select("sensor_id", "slot")))
    assert (partitioned_df.count(), len(sensor_slots)) == (3999, 2000)
    assert max(Counter(slot for _, slot in sensor_slots).values()) < 1000
    assert list_subdirs(tmp_path / "out") == [f"slot={slot}" for slot in range(4)]


def test_random_partitioning_is_balanced_and_deterministic_per_seed(
    spark, tmp_path, skewed_lines
):
    def partition_randomly(name, lines, seed):
        result = routing.spread_lines(
            spark, lines, str(tmp_path / name), by="chance", seed=seed
        )
        return sorted(collect_rows(result))

    baseline = partition_randomly("first", skewed_lines, 1)
    assert_same_rows([row[:2] for row in baseline], skewed_lines)
    sizes = Counter(slot for *_, slot in baseline)
    assert all(abs(sizes[slot] - 1000) <= 3 * math.sqrt(4000) for slot in range(4))
    assert baseline == partition_randomly("again", skewed_lines.repartition(3), 1)
    assert baseline != partition_randomly("new", skewed_lines, 2)


def test_round_robin_balances_skewed_partitions(spark, tmp_path, skewed_lines):
    partitioned_df = routing.spread_lines(
        spark, skewed_lines, str(tmp_path / "out"), by="turn"
    )
    assert_same_rows(partitioned_df.drop("slot"), skewed_lines)
    sizes = Counter(slot for *_, slot in collect_rows(partitioned_df))
    assert len(sizes) == 4 and max(sizes.values()) - min(sizes.values()) <= 8


def test_round_robin_balances_many_small_partitions(spark):
    df = spark.range(0, 800, 1, 200).filter("id % 4 >= id div 4 % 4").toDF("seq")
    assert_same_rows(
        assign_slots_round_robin(df, 4).groupBy("slot").count(), enumerate([125] * 4)
    )


def test_gather_counts_writes_single_file(spark, configure, tmp_path, skewed_lines):
    configure("spark.sql.files.maxRecordsPerFile", 10)
    assert (
        routing.gather_counts(spark, skewed_lines, str(tmp_path / "out")).count()
        == 2000
    )
    assert len(list(tmp_path.glob("out/*.parquet"))) == 1


def test_split_bands_writes_band_partitions_and_status_table(spark, tmp_path):
    routing.split_bands(spark, from_rows(spark, LINES, SENSOR_LINE), str(tmp_path))
    assert list_subdirs(tmp_path / "bands") == ["band=high", "band=low", "band=mid"]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "status")),
        [("a", None, "normal"), ("a", None, "normal"), ("b", 30.5, "high warning")],
    )


def test_strict_load_skips_all_rows_of_rejected_file(spark, tmp_path):
    table_path = str(tmp_path / "table")
    report_path = str(tmp_path / "report")
    load_strictly(spark, from_rows(spark, LINES, SENSOR_LINE), table_path, report_path)
    expected = [(1, "good", "a", 1, 10.0), (2, "good", "a", 1, 30.0)]
    assert_same_rows(spark.read.parquet(table_path), expected)


def test_ingest_is_idempotent(spark, tmp_path):
    input_dir, output, checkpoint = make_stream_paths(tmp_path)
    deliver(from_rows(spark, LINES, SENSOR_LINE), input_dir)
    for _ in range(2):
        ingest_lines(
            spark, input_dir, output, checkpoint, str(tmp_path / "quarantine")
        ).catch_up()
    assert spark.read.parquet(output).count() == 3
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).drop("batch")
    assert_same_rows(quarantined_df, [(4, "b,x,1", "bad_ts"), (5, "", "short")])
