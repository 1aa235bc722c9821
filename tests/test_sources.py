"""Test topic sources, line collection and custom readers."""

from __future__ import annotations

import json
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gaugeflow.jobs import topics
from gaugeflow.jobs.alerts import alert_on_jumps
from gaugeflow.jobs.ingest import collect_lines, copy_from_reader
from gaugeflow.schemas import GROUP_OFFSET, MESSAGE, SENSOR_TEMPERATURE
from gaugeflow.sources.custom import ParquetArchive
from gaugeflow.sources.files import stream_lines
from gaugeflow.sources.literal import from_rows, empty_dataframe
from gaugeflow.sources.sockets import stream_socket_lines
from gaugeflow.sources.topics import (
    decode_lines,
    from_kafka,
    read_topic,
    subscription_options,
)
from gaugeflow.streaming.clock import with_batch_timestamp
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import deliver, make_stream_paths, get_physical_plan


def make_messages(spark, *shard_offsets):
    rows = [
        (offset, "sensor", shard, 0, None, b"a,1,2") for shard, offset in shard_offsets
    ]
    return from_rows(spark, rows, MESSAGE)


def test_consumer_group_resumes_from_saved_offsets_and_commits_new_ones(
    spark, tmp_path
):
    input_dir, output, checkpoint = make_stream_paths(tmp_path)
    saved_offsets = [
        ("ours", "sensor", 0, 5),
        ("ours", "sensor", 1, None),
        ("theirs", "sensor", 2, 0),
    ]
    options = {
        "topic": "sensor",
        "group": "ours",
        "offsets": from_rows(spark, saved_offsets, GROUP_OFFSET),
    }
    for shard_offsets in (
        [(0, 4), (0, 5), (0, 5), (1, 0), (2, 0)],
        [(0, 5), (0, 9), (1, 1), (3, 0)],
    ):
        deliver(make_messages(spark, *shard_offsets), input_dir)
        job = topics.consume_topic(spark, input_dir, output, checkpoint, **options)
        job.catch_up()
    assert_same_rows(job.result().drop("line"), [(0, 5), (0, 9), (1, 1), (3, 0)])
    offsets_df = topics.join_consumer_group(spark, input_dir, output, **options).read()
    assert_same_rows(
        offsets_df.select("shard", "next_offset"), [(0, 10), (1, 2), (2, 1), (3, 1)]
    )


def test_redelivered_messages_are_deduplicated_across_batches(spark, tmp_path):
    input_dir, *job_paths = make_stream_paths(tmp_path)
    job = topics.keep_topic_stats(spark, input_dir, *job_paths, topic="sensor")
    for shard_offsets in ([(0, 1), (1, 1)], [(0, 1), (0, 2)], [(1, 1)]):
        deliver(make_messages(spark, *shard_offsets), input_dir)
        job.catch_up()
    assert_same_rows(job.result(), [("a", 3, 2.0)])


def test_upsert_orders_by_offset_within_shard_and_send_time_across_shards(
    spark, tmp_path
):
    input_dir, *job_paths = make_stream_paths(tmp_path)
    offsets_df = from_rows(
        spark, [("g", "t", shard, 0) for shard in (0, 1)], GROUP_OFFSET
    )
    stored_df = from_rows(spark, [("a", 0.0), ("idle", 1.0)], SENSOR_TEMPERATURE)
    job = topics.upsert_from_topic(
        spark, input_dir, *job_paths, "t", "g", offsets_df, stored_df
    )
    # Shard 0's highest offset has the earliest send time, so shard 1's message becomes the latest.
    for messages in ([(0, 1, 90), (1, 1, 50)], [(0, 3, 10)], [(0, 2, 99)]):
        rows = [
            (offset, "t", shard, ts, None, b"a,1,%d" % ts)
            for shard, offset, ts in messages
        ]
        deliver(from_rows(spark, rows, MESSAGE), input_dir)
        job.catch_up()
    assert_same_rows(job.result(), [("a", 50.0, 1, 1), ("idle", 1.0, None, None)])


def test_kafka_starts_from_consumer_group_offsets():
    def get_starting_offsets(*args):
        return subscription_options("kafka://broker.invalid:9092", "t", *args)[
            "startingOffsets"
        ]

    assert (get_starting_offsets(), get_starting_offsets({})) == ("earliest", "latest")
    assert json.loads(get_starting_offsets({1: 7}, 3)) == {
        "t": {"0": -1, "1": 7, "2": -1}
    }


def test_messages_are_filtered_before_deduplication_shuffle(spark, data_dir):
    broker = f"{data_dir}/sensor_messages.parquet"
    plan = get_physical_plan(
        topics.sensor_messages(
            decode_lines(read_topic(spark, broker, "sensor")), broker, "s6"
        )
    )
    assert plan.count("Exchange") == 1
    assert re.search(r"(?s)Exchange.*sensor_id = s6.*Generate.*Contains", plan)


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka(
        from_rows(spark, [(b"k", b"v", "t", 2, 7, 1)], kafka_schema)
    )
    assert messages_df.dtypes == empty_dataframe(spark, MESSAGE).dtypes
    assert collect_rows(messages_df) == [(7, "t", 2, 1, b"k", b"v")]


def test_collect_lines_preserves_order_and_feeds_downstream_job(spark, tmp_path):
    input_dir, output, checkpoint = make_stream_paths(tmp_path)
    # Use a file source in place of the socket. The socket stream is defined but never connected.
    stream = with_batch_timestamp(stream_lines(spark, input_dir))
    assert stream.dtypes == stream_socket_lines(spark, "gateway.invalid", 7777).dtypes

    collector_job = collect_lines(stream, output, checkpoint)
    alert_job = alert_on_jumps(
        spark, f"{output}/readings", *make_stream_paths(tmp_path / "alerts")[1:]
    )
    for i, text in enumerate(["a,3,1\nnoise\na,2,20\n", "a,1,5\n"]):
        (tmp_path / "inbox" / f"{i}.txt").write_text(text)
        collector_job.catch_up()
        alert_job.catch_up()
    collected_lines = [
        line for *_, line in sorted(collect_rows(collector_job.result()))
    ]
    assert collected_lines == ["a,3,1", "noise", "a,2,20", "a,1,5"]
    assert_same_rows(
        alert_job.result().drop("seq"), [("a", 1.0, 20.0), ("a", 20.0, 5.0)]
    )


def test_archive_splits_cover_each_row_exactly_once(tmp_path):
    table = pa.table({"n": range(103)})
    pq.write_table(table.slice(0, 101), tmp_path / "a.parquet", row_group_size=10)
    pq.write_table(table.slice(101), tmp_path / "b.parquet")
    (tmp_path / "_SUCCESS").touch()
    archive = ParquetArchive(str(tmp_path), share_bytes=150)
    batches = [
        batch
        for split in archive.shares()
        for batch in archive.read(split, table.schema)
    ]
    assert pa.Table.from_batches(batches) == table


def make_counting_job(spark, tmp_path, shares_per_batch):
    class RangeReader:
        def shares(self):
            return range(12)

        def read(self, split, schema):
            yield pa.record_batch([[2 * split, 2 * split + 1]], schema)

    _, output, checkpoint = make_stream_paths(tmp_path)
    return copy_from_reader(
        spark, RangeReader(), "n bigint", output, checkpoint, shares_per_batch
    )


def test_single_catch_up_reads_all_splits(spark, tmp_path):
    job = make_counting_job(spark, tmp_path, shares_per_batch=4)
    with pytest.raises(RuntimeError, match="not read all"):
        job.end_input()
    job.catch_up()
    job.end_input()
    assert_same_rows(job.result(), spark.range(24))


def test_custom_reader_resumes_after_stop(spark, tmp_path):
    job = make_counting_job(spark, tmp_path, shares_per_batch=2)
    (query,) = job.start(every="1 hour")
    while query.lastProgress is None:
        query.awaitTermination(0.2)
    query.stop()
    assert 0 < job.result().count() < 24

    (query,) = job.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), spark.range(24))
