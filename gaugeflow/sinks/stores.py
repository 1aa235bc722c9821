"""Sinks for a key-value hash, a search index and a relational table.

All three upsert by key, so retries are idempotent. Each takes a client factory that runs on the
executors; the library itself does not depend on any client package.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa

from gaugeflow.sinks.custom import ConnectionSink

_UPSERT_CLAUSES = {
    "mysql": ("%s", "ON DUPLICATE KEY UPDATE {value} = VALUES({value})"),
    "postgresql": (
        "%s",
        "ON CONFLICT ({key}) DO UPDATE SET {value} = excluded.{value}",
    ),
    "sqlite": ("?", "ON CONFLICT ({key}) DO UPDATE SET {value} = excluded.{value}"),
}


@dataclass
class _KeyValueConnection:
    """Sends two-column records as (key, value) pairs, one request per Arrow batch."""

    client: Any
    send: Callable[[Any, list[tuple]], None]

    def write(self, records: pa.RecordBatch) -> None:
        self.send(self.client, list(zip(*records.to_pydict().values())))

    def commit(self) -> None:
        """Do nothing, since each request is committed when it is sent."""

    def close(self) -> None:
        self.client.close()


def _key_value_sink(
    client_factory: Callable[[], Any],
    send: Callable[[Any, list[tuple]], None],
    columns: Sequence[str],
    connections: int,
) -> ConnectionSink:
    return ConnectionSink(
        connect=lambda _: _KeyValueConnection(client_factory(), send),
        to_records=lambda df: df.select(*columns),
        key=columns[0],
        connections=connections,
    )


def hash_sink(
    client_factory: Callable[[], Any], name: str = "sensor_temp", connections: int = 16
) -> ConnectionSink:
    """Create a sink that maps ``sensor_id`` to ``temperature_text`` in a Redis hash."""

    def send(client: Any, pairs: list[tuple]) -> None:
        client.hset(name, mapping=dict(pairs))

    return _key_value_sink(
        client_factory, send, ("sensor_id", "temperature_text"), connections
    )


def search_index_sink(
    client_factory: Callable[[], Any], index: str = "sensor", connections: int = 16
) -> ConnectionSink:
    """Create a sink that indexes each JSON ``document`` in Elasticsearch by ``document_id``."""

    def send(client: Any, pairs: list[tuple]) -> None:
        operations = []
        for document_id, document in pairs:
            operations += [json.dumps({"index": {"_id": str(document_id)}}), document]
        response = client.bulk(index=index, operations=operations)
        if response["errors"]:
            errors = (item["index"].get("error") for item in response["items"])
            raise OSError(
                f"index {index} refused documents: {next(filter(None, errors))}"
            )

    return _key_value_sink(
        client_factory, send, ("document_id", "document"), connections
    )


def database_sink(
    client_factory: Callable[[], Any],
    dialect: str,
    table: str = "sensor_temp",
    key_col: str = "sensor_id",
    value_col: str = "temperature",
    connections: int = 8,
) -> ConnectionSink:
    """Create a sink that upserts ``sensor_id`` and ``temperature`` into a database table.

    They are written to ``key_col`` and ``value_col`` respectively. The client is a DB-API
    connection. ``key_col`` needs a unique index with a binary collation.
    """
    if dialect not in _UPSERT_CLAUSES:
        raise ValueError(
            f"dialect must be one of {', '.join(_UPSERT_CLAUSES)}, not {dialect}"
        )
    if not all(name.isidentifier() for name in (*table.split("."), key_col, value_col)):
        raise ValueError("table and column names must be plain identifiers")
    placeholder, on_conflict = _UPSERT_CLAUSES[dialect]
    insert = f"INSERT INTO {table} ({key_col}, {value_col}) VALUES ({placeholder}, {placeholder}) "
    statement = insert + on_conflict.format(key=key_col, value=value_col)

    def send(client: Any, pairs: list[tuple]) -> None:
        client.cursor().executemany(statement, pairs)
        client.commit()

    return _key_value_sink(
        client_factory, send, ("sensor_id", "temperature"), connections
    )
