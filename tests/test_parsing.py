"""Tests for text functions and parsers. The malformed lines and bytes are synthetic."""

from __future__ import annotations

import random
import struct
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from gaugeflow.functions.numbers import decimal_text
from gaugeflow.functions.records import format_csv_record
from gaugeflow.functions.text import decode_utf8, split_tokens, utf16_length
from gaugeflow.operators.parsing import validate_lines, parse_csv, parse_lines
from gaugeflow.sources.literal import from_values
from tests.compare import collect_rows


def apply_to_values(spark, func, values, data_type="string"):
    df = from_values(spark, values, data_type).select("seq", func(col("value")))
    return [result for _, result in sorted(collect_rows(df))]


def lines(spark, *texts):
    return from_values(spark, texts, "string").toDF("seq", "line")


def test_split_drops_only_trailing_empty_tokens(spark):
    cases = {
        "": [""],
        "  ": [],
        " a": ["", "a"],
        "a  b  ": ["a", "", "b"],
        "a\tb": ["a\tb"],
    }
    assert apply_to_values(spark, lambda text: split_tokens(text, " "), cases) == list(
        cases.values()
    )


def test_length_counts_utf16_code_units(spark):
    assert apply_to_values(
        spark, utf16_length, ["", "e\u0301", "a\U0001f321", None]
    ) == [0, 2, 3, None]


def test_invalid_utf8_replacement_matches_python(spark):
    rng = random.Random(1)
    edge_case_bytes = b"A\x80\xbf\xc0\xc2\xe0\xe2\xed\xa0\x9f\xf0\xf4\x90\xff"
    payloads = [
        bytes(rng.choices(edge_case_bytes, k=rng.randint(0, 6))) for _ in range(2000)
    ]
    expected = [payload.decode("utf-8", "replace") for payload in payloads]
    assert apply_to_values(spark, decode_utf8, payloads, "binary") == expected


def test_decimal_text_uses_scientific_notation_for_small_and_large_values(spark):
    cases = {
        36.0: "36.0",
        0.001: "0.001",
        5e-4: "5.0E-4",
        1e7: "1.0E7",
        1e23: "1.0E23",
        None: None,
    }
    assert apply_to_values(spark, decimal_text, cases, "double") == list(cases.values())


def test_decimal_text_returns_shortest_round_trip_representation(spark):
    rng = random.Random(2)
    numbers = [
        struct.unpack("d", struct.pack("Q", rng.getrandbits(62)))[0]
        for _ in range(5000)
    ]
    numbers += [float(rng.getrandbits(64)) for _ in range(5000)]
    texts = apply_to_values(spark, decimal_text, numbers, "double")
    assert list(map(Decimal, texts)) == [Decimal(repr(number)) for number in numbers]


def test_validation_assigns_first_matching_status(spark):
    cases = {
        "a,x,,": ("short", None, None, None),
        "a,1.0,x": ("bad_ts", None, None, None),
        "a,1,Infinity": ("bad_temperature", None, None, None),
        ' "a",+01, -.5e1 ,more': ("ok", ' "a"', 1, -5.0),
        ",1,2": ("ok", "", 1, 2.0),
    }
    validated_df = validate_lines(lines(spark, *cases)).drop("seq")
    assert {
        line: tuple(fields) for line, *fields in collect_rows(validated_df)
    } == cases


def test_strict_parsing_raises_on_first_malformed_line(spark):
    with pytest.raises(PySparkException, match=r"unreadable line \(short\): a,1"):
        parse_lines(lines(spark, "a,1,2", "a,1"), strict=True).collect()


def test_parsers_drop_lines_with_very_long_malformed_fields(spark):
    malformed_df = lines(
        spark, "a,1," + "1" * 300_000 + "x", '"' + 'a""' * 100_000 + ",1,2x"
    )
    assert parse_lines(malformed_df).count() == parse_csv(malformed_df).count() == 0


def test_csv_records_round_trip(spark):
    names = ["plain", " padded ", 'say "hi"', "a,b", "back\\slash", '\\"']
    record = format_csv_record(col("value"), col("seq").cast("string")).alias("line")
    csv_df = from_values(spark, names, "string").select(record)
    parsed_df = parse_csv(csv_df, "name string, number bigint")
    assert [
        name for name, _ in sorted(collect_rows(parsed_df), key=lambda row: row[1])
    ] == names


def test_parse_csv_rejects_unsupported_data_type(spark):
    with pytest.raises(TypeError, match="day is date"):
        parse_csv(lines(spark, "x"), "day date")
