"""Event-time sessionization: group a sensor's readings that are at most ``gap_s`` seconds apart.

``session_window`` sorts all of a sensor's rows in one task. Here readings are first pre-aggregated
into one partial session per time bucket (cell), and these are merged block by block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gaugeflow.functions.clocks import event_window_start

SESSION = (
    "sensor_id string, session_start bigint, session_end bigint, n bigint, "
    "min_temperature double, max_temperature double"
)
SESSION_KEY = ("sensor_id", "session_start")

_CELLS_PER_BLOCK = 65_536


def sessions(readings: DataFrame, gap_s: int = 60) -> DataFrame:
    """Return each session's bounds, row count and temperature range.

    A session ends ``gap_s`` seconds after its last reading.
    """
    return merge_sessions(build_partial_sessions(readings, gap_s), gap_s)


def build_partial_sessions(readings: DataFrame, gap_s: int = 60) -> DataFrame:
    """Pre-aggregate by sensor and ``gap_s``-wide cell, whose readings always share a session."""
    row_sessions = readings.selectExpr(
        "sensor_id",
        "ts AS session_start",
        f"coalesce(try_add(ts, {gap_s:d}), {2**63 - 1}) AS session_end",
        "1L AS n",
        "temperature AS min_temperature",
        "temperature AS max_temperature",
    )
    return _summarise(
        row_sessions.groupBy("sensor_id", event_window_start(gap_s, "session_start"))
    )


def merge_sessions(partials: DataFrame, gap_s: int = 60) -> DataFrame:
    """Merge adjacent or overlapping partial sessions.

    The first pass merges within time blocks; a partial session is replicated to every block it
    overlaps, and counted only in the first. Only sessions that cross a block boundary, at most two
    per block, are merged across the whole sensor in the second pass.
    """
    bits = (gap_s * _CELLS_PER_BLOCK).bit_length()
    first = f"shiftright(session_start, {bits})"
    last = f"shiftright(session_end, {bits})"
    exploded = partials.selectExpr(
        "*", f"posexplode(sequence({first}, {last})) AS (_copy, _scope)"
    )
    block_sessions = _merge_within_scope(
        exploded.withColumn("n", expr("if(_copy = 0, n, 0)"))
    )
    scope = expr(f"if({first} = {last}, {first}, NULL)")
    return _merge_within_scope(block_sessions.withColumn("_scope", scope))


def within_reach(stored: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the stored sessions that overlap the time range of their sensor's new cells."""
    start = F.min("session_start").alias("_start")
    end = F.max("session_end").alias("_end")
    # Collect the global bounds as literals so predicate pushdown can skip older files.
    min_ts, max_ts = cells.agg(start, end).first()
    candidates = stored.filter(
        (col("session_end") >= min_ts) & (col("session_start") <= max_ts)
    )
    joined = candidates.join(cells.groupBy("sensor_id").agg(start, end), "sensor_id")
    return joined.filter("session_end >= _start AND session_start <= _end").select(
        *stored.columns
    )


def _merge_within_scope(partials: DataFrame) -> DataFrame:
    window = "PARTITION BY sensor_id, _scope ORDER BY session_start"
    prev_end = f"max(session_end) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = partials.selectExpr(
        "*", f"if(session_start <= {prev_end}, 0, 1) AS _opens"
    )
    numbered = flagged.selectExpr("*", f"sum(_opens) OVER ({window}) AS _number")
    return _summarise(numbered.groupBy("sensor_id", "_scope", "_number"))


def _summarise(grouped: GroupedData) -> DataFrame:
    aggs = {
        "session_start": F.min,
        "session_end": F.max,
        "n": F.sum,
        "min_temperature": F.min,
        "max_temperature": F.max,
    }
    summary = grouped.agg(
        *(agg_func(name).alias(name) for name, agg_func in aggs.items())
    )
    return summary.select("sensor_id", *aggs)
