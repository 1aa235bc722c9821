"""Queries for timers, inactivity alerts, sustained temperature rises and keyed processing."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.jobs import timers
from gaugeflow.operators.rises import sustained_rises
from gaugeflow.operators.rules import hot_episodes, watchdog_timers
from gaugeflow.operators.timers import event_timers
from gaugeflow.queries import inputs
from gaugeflow.queries.inputs import COMPLETE_SQL, floor_sql
from gaugeflow.session import CLOCK_TOLERANCE_MS, get_setting
from gaugeflow.sinks.tables import AppendTable
from gaugeflow.streaming.replay import TableReplay

PROCESSING_TIMER_SQL = f"""
SELECT sensor_id, make_timestamp({floor_sql("epoch_us(arrived_at)", 1000)} + 5000000) AS fired_at,
    count(*) AS n
FROM {COMPLETE_SQL} GROUP BY 1, 2
"""


def processing_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processing-time timers that fire five seconds after each streamed reading."""
    return inputs.replay_feed(spark, data_dir, "arrived_at").run(timers.time_readings)


SILENCE_ALERT_SQL = """
SELECT sensor_id, make_timestamp(epoch_us(arrived_at) + 10000000) AS fired_at, seq AS last_seq
FROM readings WHERE sensor_id IS NOT NULL
QUALIFY coalesce(lead(epoch_us(arrived_at)) OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq)
    > epoch_us(fired_at), true)
"""


def silence_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a sensor has been inactive for ten seconds."""
    return inputs.replay_feed(spark, data_dir, "arrived_at").run(
        timers.alert_on_silence
    )


EVENT_TIMER_SQL = f"""
WITH advances AS (
    SELECT watermark, min(seq) AS seq
    FROM (SELECT seq, max(ts) OVER (ORDER BY seq) - 3 AS watermark FROM {COMPLETE_SQL})
    GROUP BY watermark)
SELECT sensor_id, fire_ts, set_seq, CASE WHEN seq < set_seq THEN set_seq ELSE seq END AS fired_seq
FROM (SELECT sensor_id, ts + 10 AS fire_ts, min(seq) AS set_seq FROM {COMPLETE_SQL} GROUP BY 1, 2)
ASOF LEFT JOIN advances ON fire_ts <= watermark
"""


def event_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timers due ten seconds after each event time, with the reading that fires each."""
    return event_timers(inputs.read_complete_readings(spark, data_dir))


def _rises_sql(time_expr: str, interval: int) -> str:
    return f"""(
    WITH RECURSIVE moves AS (
        SELECT sensor_id, seq, temperature, {time_expr} AS moment,
            lag(temperature, 1, 0) OVER (PARTITION BY sensor_id ORDER BY {time_expr}, seq) AS earlier
        FROM {COMPLETE_SQL}),
    runs AS (
        SELECT *, count(*) FILTER (temperature < earlier)
            OVER (PARTITION BY sensor_id ORDER BY moment, seq) AS run
        FROM moves),
    rises AS (
        SELECT sensor_id, run, moment, min(seq) AS seq
        FROM runs WHERE temperature > earlier GROUP BY ALL),
    setters AS (
        SELECT sensor_id, run, min(moment) + {interval} AS deadline, arg_min(seq, moment) AS seq
        FROM rises GROUP BY sensor_id, run
        UNION ALL
        SELECT r.sensor_id, r.run, min(r.moment) + {interval}, arg_min(r.seq, r.moment)
        FROM setters s JOIN rises r
            ON r.sensor_id = s.sensor_id AND r.run = s.run AND r.moment > s.deadline
        GROUP BY r.sensor_id, r.run),
    closing AS (
        SELECT sensor_id, moment, max(run) AS run, arg_max(temperature, seq) AS temperature
        FROM runs GROUP BY sensor_id, moment)
    SELECT s.sensor_id, s.deadline, s.seq, c.temperature
    FROM setters s ASOF JOIN closing c ON s.sensor_id = c.sensor_id AND s.deadline >= c.moment
    WHERE c.run = s.run)"""


SUSTAINED_RISE_ALERT_SQL = f"""
SELECT sensor_id, make_timestamp(deadline) AS fired_at, temperature
FROM {_rises_sql("epoch_us(arrived_at)", 10_000_000)}
"""


def sustained_rise_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on streamed temperature rises with no drop within ten seconds of arrival time."""
    return inputs.replay_feed(spark, data_dir, "arrived_at").run(timers.alert_on_rises)


SUSTAINED_RISE_BACKFILL_SQL = f"""
SELECT sensor_id, deadline AS fire_ts, seq AS start_seq, temperature FROM {_rises_sql("ts", 10)}
"""


def sustained_rise_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical temperature rises with no drop within ten seconds of event time."""
    return sustained_rises(inputs.read_complete_readings(spark, data_dir))


def live_clock_rise_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on temperature rises with no drop within ten seconds of wall-clock time.

    The input is replayed in batches a few seconds apart, followed by an idle period.
    """
    interval_s = 10
    replay = TableReplay(inputs.table(spark, data_dir, "readings"), "seq", deliveries=3)
    job = timers.alert_on_rises_live(
        spark, replay.inbox, replay.output, replay.checkpoint, interval_s
    )
    for _ in replay.deliver():
        job.catch_up()
    time.sleep(interval_s + get_setting(spark, CLOCK_TOLERANCE_MS) / 1000)
    job.catch_up()
    return job.result()


KEYED_PROCESS_SQL = f"""
WITH neighbours AS (
    SELECT *, lag(temperature) OVER ordered > 30 AND moment - lag(moment) OVER ordered <= 60000000
        AS continues, lead(moment) OVER ordered AS next_moment
    FROM (SELECT *, epoch_us(arrived_at) AS moment FROM {COMPLETE_SQL})
    WINDOW ordered AS (PARTITION BY sensor_id ORDER BY moment, seq)),
episodes AS (
    SELECT sensor_id, first(seq ORDER BY moment, seq) AS start_seq, count(*) AS n,
        max(temperature) AS peak, max(moment) + 60000000 AS timer,
        last(next_moment ORDER BY moment, seq) AS next_moment
    FROM (SELECT *, count(*) FILTER (continues IS NOT TRUE)
              OVER (PARTITION BY sensor_id ORDER BY moment, seq) AS episode
          FROM neighbours WHERE temperature > 30)
    GROUP BY sensor_id, episode)
SELECT sensor_id, start_seq, make_timestamp(least(next_moment, timer)) AS ended_at,
    CASE WHEN next_moment <= timer THEN 'cooled' ELSE 'silent' END AS reason, n, peak
FROM episodes
"""


def keyed_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes above 30 degrees using custom logic with keyed state and timers."""
    replay = inputs.replay_feed(spark, data_dir, "arrived_at")
    return replay.run(timers.run_keyed_logic, logic=hot_episodes())


KEYED_TIMER_DOMAINS_SQL = f"""
WITH clocked AS (
    SELECT seq, sensor_id, ts, epoch_us(arrived_at) AS moment,
        max(ts) OVER earlier - 3 AS missed, max(ts) OVER (ORDER BY seq) - 3 AS watermark,
        max(epoch_us(arrived_at)) OVER (ORDER BY seq) AS now
    FROM {COMPLETE_SQL}
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
setters AS (
    SELECT *, lead(seq) OVER (PARTITION BY sensor_id ORDER BY seq) AS deleted_seq
    FROM clocked WHERE (ts < missed) IS NOT TRUE),
timers AS (
    SELECT *, 'event' AS kind, ts + 10 AS due FROM setters
    UNION ALL SELECT *, 'processing', moment + 5000000 FROM setters),
steps AS (
    SELECT 'event' AS kind, watermark AS reached, min(seq) AS seq FROM clocked GROUP BY ALL
    UNION ALL SELECT 'processing', now, min(seq) FROM clocked GROUP BY ALL),
firings AS (
    SELECT t.kind, t.seq, sensor_id, deleted_seq,
        CASE WHEN s.seq < t.seq THEN t.seq ELSE s.seq END AS fired_seq
    FROM timers t ASOF LEFT JOIN steps s ON t.kind = s.kind AND due <= reached)
SELECT kind, f.seq, f.sensor_id, fired_seq, watermark
FROM firings f LEFT JOIN clocked c ON c.seq = fired_seq
WHERE deleted_seq IS NULL OR fired_seq < deleted_seq
UNION ALL SELECT 'late', seq, sensor_id, NULL, missed FROM clocked WHERE ts < missed
"""


def keyed_timer_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fired event-time and processing-time watchdog timers, plus the late readings."""
    replay = inputs.replay_feed(spark, data_dir, "seq")
    late_table = AppendTable(spark, f"{replay.folder}/late", timers.TOO_LATE_SCHEMA)
    fired_df = replay.run(
        timers.run_timer_logic, side_output=late_table.path, logic=watchdog_timers()
    )
    late_df = late_table.read().selectExpr(
        "'late' AS kind", "seq", "sensor_id", "watermark"
    )
    return fired_df.unionByName(late_df, allowMissingColumns=True)
