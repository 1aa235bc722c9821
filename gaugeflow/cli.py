"""Command-line interface: ``python -m gaugeflow <job> --option value ...``.

Each job's options are derived from its function signature.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from gaugeflow.jobs import (
    alerts,
    delivery,
    history,
    ingest,
    lateness,
    monitor,
    recovery,
    reports,
    rolling,
    routing,
    tables,
    timers,
    topics,
    windows,
    words,
)
from gaugeflow.session import MAX_BATCH_BYTES, build_session, defaults_applied
from gaugeflow.streaming.job import StreamJob

JOBS = (
    ingest.ingest_lines,
    ingest.load_strictly,
    ingest.label_lines,
    ingest.print_lines,
    ingest.collect_text_files,
    ingest.collect_socket,
    ingest.stamp_readings,
    ingest.drop_resent,
    history.archive_feed,
    history.merge_archive,
    routing.fan_out_lines,
    routing.split_bands,
    routing.route_readings,
    routing.spread_lines,
    routing.gather_counts,
    tables.select_sensor,
    tables.keep_csv_stats,
    tables.export_sensor_csv,
    words.count_words,
    words.count_words_live,
    words.keep_word_totals,
    words.rank_words,
    rolling.number_records,
    rolling.number_per_sensor,
    rolling.track_maximum,
    rolling.track_extremes,
    rolling.track_hottest,
    rolling.attach_history,
    rolling.average_recent,
    rolling.publish_changelog,
    rolling.log_map_accesses,
    windows.count_windows,
    windows.sum_windows,
    windows.close_windows,
    windows.watch_windows,
    windows.count_active_sensors,
    windows.keep_sessions,
    lateness.coldest_per_window,
    lateness.publish_firings,
    lateness.capture_too_late,
    lateness.store_window_sums,
    lateness.reconcile_window_sums,
    alerts.alert_on_jumps,
    alerts.alert_on_text_jumps,
    alerts.alert_on_jumps_warm,
    alerts.alert_on_window_jumps,
    alerts.merge_alerts,
    timers.time_readings,
    timers.alert_on_silence,
    timers.alert_on_rises,
    timers.alert_on_rises_live,
    topics.consume_topic,
    topics.upsert_from_topic,
    topics.publish_records,
    topics.publish_sensor_csv,
    topics.keep_topic_stats,
    delivery.cache_latest,
    delivery.upsert_latest,
    delivery.index_readings,
    delivery.keep_latest_entries,
    monitor.monitor_sensors,
    recovery.log_progress,
    recovery.restart_drill,
    reports.report,
)

_OPTION_TYPES = {"int": int, "float": float}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="gaugeflow", description="Run a job on a sensor feed."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("gaugeflow").setLevel(logging.INFO)
    spark = build_session()
    with defaults_applied(
        spark, {MAX_BATCH_BYTES: getattr(args, "max_batch_bytes", 0)}
    ):
        result = args.job(
            spark, *(getattr(args, p.name) for p in _get_job_parameters(args.job))
        )

    if isinstance(result, StreamJob):
        _run_stream(result, args)
    elif args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _run_stream(job: StreamJob, args: argparse.Namespace) -> None:
    if args.every:
        job.start(args.every)
        job.spark.streams.awaitAnyTermination()
    elif not args.read_only:
        job.catch_up()
        if args.end_input:
            job.end_input()
    if args.save:
        job.result().write.parquet(args.save)
    elif args.read_only:
        job.result().show(truncate=False)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in _get_job_parameters(job):
        flag = "--" + parameter.name.replace("_", "-")
        arg_type = _OPTION_TYPES.get(parameter.annotation, str)
        if parameter.default is parameter.empty:
            parser.add_argument(flag, type=arg_type, required=True)
        elif parameter.default is False:
            parser.add_argument(flag, action="store_true")
        else:
            default = parameter.default
            parser.add_argument(
                flag, type=arg_type, default=default, help=f"default: {default}"
            )

    parser.add_argument("--save", help="write the job's result here as plain Parquet")
    if inspect.signature(job).return_annotation != StreamJob.__name__:
        return
    parser.add_argument(
        "--max-batch-bytes", type=int, default=0, help="bound the size of a micro-batch"
    )
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument(
        "--read-only", action="store_true", help="only show or save the stored result"
    )
    mode.add_argument(
        "--every", help="keep running at this interval, such as '10 seconds'"
    )
    mode.add_argument(
        "--end-input",
        action="store_true",
        help="catch up, then fire all open windows and timers",
    )
