"""Data skipping: lookups for a small batch scan only a fraction of a large state table."""

from __future__ import annotations

from functools import partial

from gaugeflow.operators.sessions import (
    SESSION,
    SESSION_KEY,
    build_partial_sessions,
    within_reach,
)
from gaugeflow.session import MIN_LOOKUP_BYTES
from gaugeflow.sinks.tables import UpsertTable
from gaugeflow.sources.literal import from_rows
from gaugeflow.streaming.batch import MicroBatch
from tests.feeds import readings


def count_scanned_rows(df) -> int:
    """Return the number of rows read by the Parquet scans of an already collected DataFrame."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        s.metrics().apply("numOutputRows").value()
        for s in scans
        if "parquet" in s.nodeName()
    )


def test_ten_key_lookup_scans_fraction_of_million_row_state(spark, configure, tmp_path):
    configure("spark.sql.adaptive.enabled", False)
    keys = from_rows(spark, [(f"s{n}",) for n in range(7, 10**6, 10**5)], "key string")
    state = MicroBatch(keys, 1, str(tmp_path)).state(
        "counts", "key string, n bigint", ["key"]
    )
    state.write(
        spark.range(0, 10**6, 1, 2).selectExpr("concat('s', id) AS key", "id AS n"), 0
    )
    result = state.read(before=1, matching=keys)
    assert sorted(row.n for row in result.collect()) == list(range(7, 10**6, 10**5))
    assert 0 < count_scanned_rows(result) <= 40_000


def test_lookup_skips_files_without_matching_keys(spark, configure, tmp_path):
    configure("spark.sql.adaptive.enabled", False)
    lookup_ids = [123_456, 567_890, 876_543]
    keys = from_rows(spark, [(f"s{n}",) for n in lookup_ids], "key string")
    state = MicroBatch(keys, 1, str(tmp_path)).state(
        "counts", "key string, n bigint", ["key"]
    )
    df = spark.range(10**6).selectExpr("concat('s', id) AS key", "id AS n")
    state.write(df.repartition(40, "key"), 0)
    result = state.read(before=1, matching=keys)
    assert sorted(row.n for row in result.collect()) == lookup_ids
    assert 0 < count_scanned_rows(result) <= 24_000


def test_data_skipping_preserves_edge_case_keys(spark, configure, tmp_path):
    configure(MIN_LOOKUP_BYTES, 0)
    edge_case_keys = [None, "", " a", "\u00e9", "e\u0301", "😀" * 100]
    schema = "n bigint, key string"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], sorted_by_key=True)
    filler = spark.range(100, 5000).selectExpr("id", "string(id)")
    table.write(
        from_rows(spark, list(enumerate(edge_case_keys)), schema)
        .union(filler)
        .repartition(3),
        0,
    )
    for n, key in enumerate(edge_case_keys):
        result = table.read(matching=from_rows(spark, [(key,)], "key string"))
        assert result.collect() == [(n, key)]


def test_lookup_reads_only_sessions_near_batch_timestamps(spark, configure, tmp_path):
    configure("spark.sql.adaptive.enabled", False)
    table = UpsertTable(spark, str(tmp_path), SESSION, SESSION_KEY, sorted_by_key=True)
    history = spark.range(0, 100_000, 1, 1).selectExpr(
        "'a'", "id * 200", "id * 200 + 60", "1L", "0D", "0D"
    )
    partial_sessions = build_partial_sessions(
        readings(spark, [("a", 1_000_060, 1.0), ("a", 1_000_140, 1.0)])
    )
    table.write(history.toDF(*partial_sessions.columns), 0)
    result = table.read(
        1,
        partial_sessions.select("sensor_id"),
        partial(within_reach, cells=partial_sessions),
    )
    assert sorted(row.session_start for row in result.collect()) == [
        1_000_000,
        1_000_200,
    ]
    assert 0 < count_scanned_rows(result) <= 4_000
