"""Edge-case rows for the test tables. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gaugeflow.queries.inputs import TABLES

_BASE_SEQ = 20_000_000_000
_BASE_TS = 1_764_560_010
_BASE_ARRIVAL_TIME = datetime(2025, 12, 1, 3, 0, tzinfo=timezone.utc)

# Sensor ID, event time, temperature, and arrival offset in seconds (collector clock).
_READINGS = [
    ("edge", _BASE_TS, 10.0, 0),
    ("edge", _BASE_TS, 20.0, 10),
    ("edge", _BASE_TS + 10, 30.0, 10),
    ("edge", _BASE_TS + 18, 30.0, 20.000001),
    ("edge", _BASE_TS + 14, 30.5, 19),
    ("edge", _BASE_TS + 78, 31.0, 79),
    ("edge", _BASE_TS + 1, 31.0, 139),
    ("edge", _BASE_TS + 139, 32.0, 199.000001),
    ("", _BASE_TS, -0.0, 200),
    ("", _BASE_TS, 0.0, 200.0004),
    ("Edge", -1, 1e100, 201),
    ("edge ", -16, -1e100, 202),
    ("caf\u00e9", -(2**62), 5e-324, 203),
    ("cafe\u0301", _BASE_TS, math.nan, 204),
    ("\U0001f321", _BASE_TS, math.inf, 205),
    ("\U0001f321", None, 1.0, 206),
    ("\U0001f321", _BASE_TS, None, 207),
    (None, _BASE_TS, -math.inf, 208),
    ("\U0001f321", 2**62, 1.0, 209),
    ("edge", _BASE_TS + 140, 1.0, 210),
    ("before 1970", _BASE_TS, 1.0, -2_000_000_000.5),
]

_LINES = [
    "",
    ",",
    ",,,",
    "a,1",
    "a,1,,,",
    "a,1,,x",
    ",+007,.5,extra,,",
    "a, 1,2",
    "a,1,\t2. ",
    "a,1,2d",
    "a,1,0x1p3",
    "a,1,NaN",
    "a,1,1e999",
    "a,1,2\u2028",
    "a,\u0661,2",
    "a,9223372036854775808,2",
    "b,9223372036854775807,1e23",
    "b,-9223372036854775808,2e23",
    "c,253402300799,-0.0",
    "c,253402300800,0.0005",
    "sensor_6,1,12500000",
    '"sensor_6","1"," 2.5"',
    '"sensor_6" ,1,2',
    'sensor_6,1,"2',
    '"say ""hi"", ok",1,2',
    'back\\slash"quote,1,2',
    '"",1,2',
    "sensor_1\U0001f321,1,30",
]

_PAYLOADS = [
    *(line.encode() for line in _LINES),
    None,
    b"sensor_6,1,2\r\n",
    b"\xff\xfe,1,2",
    b"\xed\xa0\x80\xe2\x82,1,2",
    b"\xf0\x9f\x8c,1,2",
]

_TEXTS = [
    "",
    " ",
    "   ",
    " a",
    "a  b ",
    "a\tb\u00a0c",
    "A a a",
    "\uff5e \U0001f321 e\u0301 \u00e9",
]

_EVENTS = [
    (1, "view", 1.0),
    (1, "view", 2.0),
    (1, "View", math.nan),
    (1, "", 0.5),
    (None, "", 1.0),
]


def _build_edge_case_rows() -> dict[str, list[tuple]]:
    messages = [
        (_BASE_SEQ + index, "sensor", index % 12, _BASE_ARRIVAL_TIME, None, payload)
        for index, payload in enumerate(_PAYLOADS)
    ]
    return {
        "readings": [
            (
                _BASE_SEQ + index,
                sensor_id,
                ts,
                temperature,
                _BASE_ARRIVAL_TIME + timedelta(seconds=offset_s),
            )
            for index, (sensor_id, ts, temperature, offset_s) in enumerate(_READINGS)
        ],
        "sensor_lines": [
            (_BASE_SEQ + index, "odd.txt", line) for index, line in enumerate(_LINES)
        ],
        "sensor_messages": messages + messages[::3],
        "text_lines": [
            (-index - 1, _BASE_ARRIVAL_TIME, line) for index, line in enumerate(_TEXTS)
        ],
        "events": [
            (1500, None, user_id, event_type, value, None)
            for user_id, event_type, value in _EVENTS
        ],
    }


def copy_with_edge_case_rows(source: Path, target: Path) -> None:
    """Copy the query input tables, prepending the edge-case rows."""
    edge_cases = _build_edge_case_rows()
    for name in TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        records = [
            dict(zip(table.column_names, row)) for row in edge_cases.get(name, [])
        ]
        edge_case_table = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([edge_case_table, table]), target / f"{name}.parquet"
        )
