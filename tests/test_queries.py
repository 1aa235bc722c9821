"""Test each query against its reference SQL, where one is defined."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

from gaugeflow import queries
from tests.compare import assert_matches_sql


def discover_queries():
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql and query.__module__ == module.__name__:
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(discover_queries()))
def test_query_matches_reference_sql(spark, configure, data_dir, query, sql):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
