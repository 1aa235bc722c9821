"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from gaugeflow.cli import JOBS, main
from gaugeflow.schemas import TEXT_LINE
from gaugeflow.sources.literal import from_rows
from tests.compare import assert_same_rows
from tests.feeds import MICROS_PER_SECOND, deliver, make_stream_paths, readings


def test_every_job_has_help(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            main([job.__name__.replace("_", "-"), "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_streaming_job_accepts_parameters_and_end_input_flag(spark, tmp_path):
    source, output, checkpoint = make_stream_paths(tmp_path)
    deliver(readings(spark, [("a", 0, 1.0)]), source)
    path_args = ["--source", source, "--output", output, "--checkpoint", checkpoint]
    main(["alert-on-silence", *path_args, "--patience-s", "2.5", "--end-input"])
    assert_same_rows(
        spark.read.parquet(output).drop("batch"),
        [("a", int(2.5 * MICROS_PER_SECOND), 1)],
    )


def test_saves_report(spark, tmp_path):
    source, output, _ = make_stream_paths(tmp_path)
    deliver(readings(spark, [("a", 0, 1.0), ("a", 60, 2.0), ("a", 90, None)]), source)
    main(["report", "--source", source, "--name", "sessions", "--save", output])
    assert_same_rows(spark.read.parquet(output), [("a", 0, 120, 2, 1.0, 2.0)])


def test_saves_ranking_computed_in_size_limited_batches(spark, tmp_path):
    source, output, checkpoint = make_stream_paths(tmp_path)
    for seq, line in enumerate(["a a b c", "c b", "c"]):
        deliver(from_rows(spark, [(seq, 0, line)], TEXT_LINE), source)
    job_args = [
        "rank-words",
        "--source",
        source,
        "--output",
        output,
        "--checkpoint",
        checkpoint,
    ]
    main([*job_args, "--places", "2", "--max-batch-bytes", "1"])
    main([*job_args, "--read-only", "--save", f"{tmp_path}/saved"])
    assert len(list(tmp_path.glob("output/batch=*"))) == 3
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/saved"), [(0, 1, "c", 3), (0, 2, "a", 2)]
    )
