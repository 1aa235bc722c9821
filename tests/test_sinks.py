"""Test table, file and external store sinks, including how they handle replayed batches."""

from __future__ import annotations

import json
import sqlite3
import uuid
from contextlib import closing

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F
from gaugeflow.jobs.ingest import print_lines
from gaugeflow.jobs.tables import keep_csv_stats
from gaugeflow.operators.aggregates import compute_sensor_stats
from gaugeflow.sinks import stores, tables
from gaugeflow.sinks.files import csv_table_writer
from gaugeflow.sinks.tables import AppendTable, UpsertTable
from gaugeflow.sources.files import stream_csv
from gaugeflow.sources.literal import from_rows, from_values
from gaugeflow.streaming.job import StreamJob
from tests.compare import assert_same_rows
from tests.feeds import deliver, make_stream_paths

PAIR_SCHEMA = "key string, n bigint"


def test_batch_write_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "if(id = 3, raise_error('lost'), id) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        table.write(failing_df, 0)
    assert table.read().isEmpty()
    for _ in range(2):
        table.write(spark.range(2), 0)
    assert_same_rows(table.read(), [(0,), (1,)])


def test_upsert_table_can_be_read_as_of_any_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_MERGE_FANOUT", 2)
    table = UpsertTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"])
    table.seed(from_rows(spark, [("seeded", 1), ("0", 1)], PAIR_SCHEMA))
    versions = [{"seeded": 1, "0": 1}]
    for batch_id in range(6):
        changes = {str(batch_id % 3): batch_id or None, None: batch_id}
        table.write(from_rows(spark, changes.items(), PAIR_SCHEMA), batch_id)
        versions.append(versions[-1] | changes)
    table.seed(from_rows(spark, [("ignored", 1)], PAIR_SCHEMA))
    table.write(from_rows(spark, [("replayed", 1)], PAIR_SCHEMA), 5)

    for batch_id, version in enumerate(versions):
        assert_same_rows(table.read(before=batch_id), version.items())
    lookup_keys = from_rows(spark, [(None,), ("1",), ("1",), ("absent",)], "key string")
    assert_same_rows(table.read(matching=lookup_keys), [(None, 5), ("1", 4)])
    assert table.superseded() == [
        f"{tmp_path}/batch={batch_id}" for batch_id in (0, 1, 2)
    ]


def test_compacted_batches_are_counted_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_MERGE_FANOUT", 2)

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = UpsertTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"], sum_by_key)
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.write(from_rows(spark, [("a", 1)], PAIR_SCHEMA), batch_id)
    assert_same_rows(table.read(), [("a", 5)])


def test_csv_table_maps_columns_by_position_and_rejects_updates(spark, tmp_path):
    input_dir, output, checkpoint = make_stream_paths(tmp_path)
    (tmp_path / "inbox" / "a.csv").write_text('"a,b",1,2.5\n')
    records = stream_csv(spark, input_dir)

    def write_csv(stream, schema):
        StreamJob(
            spark, [csv_table_writer(stream, output, schema)], checkpoint, list
        ).catch_up()

    with pytest.raises(AnalysisException, match="(?i)append"):
        write_csv(compute_sensor_stats(records), "id string, cnt bigint, mean double")
    write_csv(
        records.select("temperature", "sensor_id"), "sensor_id double, name string"
    )
    assert (
        "".join(path.read_text() for path in tmp_path.glob("output/*.csv"))
        == '2.5,"a,b"\n'
    )


def test_csv_stats_in_sql_mode_also_append_watched_sensor_rows(spark, tmp_path):
    input_dir, output, checkpoint = make_stream_paths(tmp_path)
    (tmp_path / "inbox" / "a.csv").write_text("a,1,2\na,1,4\nit's,1,5\nid,ts,temp\n")
    job = keep_csv_stats(
        spark, input_dir, output, checkpoint, sensor_id="it's", by_sql=True
    )
    job.catch_up()
    assert_same_rows(job.result(), [("a", 2, 3.0), ("it's", 1, 5.0)])
    assert_same_rows(spark.read.parquet(f"{output}/watched"), [("it's", 5.0)])


def test_console_sink_prints_lines_with_label(spark, tmp_path, capsys):
    input_dir, _, checkpoint = make_stream_paths(tmp_path)
    (tmp_path / "inbox" / "a.txt").write_text("a,1,2\n")
    print_lines(spark, input_dir, checkpoint, label="probe").catch_up()
    assert "|probe|a,1,2|" in capsys.readouterr().out


def make_recording_client(log_dir, refuses=False):
    """Return a fake hash store / search index client class that logs requests to JSON on close."""

    class RecordingClient:
        def __init__(self):
            self.requests = []

        def hset(self, name, mapping):
            self.requests += [(name, *pair) for pair in mapping.items()]

        def bulk(self, index, operations):
            self.requests += [
                (index, *pair) for pair in zip(operations[::2], operations[1::2])
            ]
            return {
                "errors": refuses,
                "items": [{"index": {}}, {"index": {"error": "full"}}],
            }

        def close(self):
            (log_dir / f"{uuid.uuid4()}.json").write_text(json.dumps(self.requests))

    return RecordingClient


def run_delivery(spark, base_dir, job_factory, sink):
    input_dir, _, checkpoint = make_stream_paths(base_dir)
    lines = ["a,9,1", "a,+01,36", "A,1,5e-4", "unreadable"]
    deliver(from_values(spark, lines, "string").toDF("seq", "line"), input_dir)
    job_factory(spark, input_dir, sink, checkpoint).catch_up()
    request_logs = (json.loads(path.read_text()) for path in base_dir.glob("*.json"))
    return sorted(request for requests in request_logs for request in requests)


def test_rejected_document_fails_batch(spark, tmp_path):
    sink = stores.search_index_sink(
        make_recording_client(tmp_path, refuses=True), connections=1
    )
    with pytest.raises(PythonException, match="refused documents: full"):
        sink.write(
            spark.range(1).selectExpr("id AS document_id", "'{}' AS document"), 0
        )


def test_table_name_must_be_valid_identifier():
    with pytest.raises(ValueError, match="plain identifiers"):
        stores.database_sink(dict, "mysql", table="two words")
