"""Command-line interface with one subcommand per batch job and streaming view. Options are derived from signatures."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from stackwatch.functions.rules import SafetyLimits
from stackwatch.models.classifier import ModelSpec
from stackwatch.models.portable import classifier_from
from stackwatch.plans import (
    broker,
    datasets,
    deliveries,
    exports,
    limits,
    publishing,
    study,
    training,
    validation,
)
from stackwatch.queries.catalog import all_queries
from stackwatch.plans.upkeep import archive_dates, compact_table, export_table
from stackwatch.session import build_session
from stackwatch.sources.store import save_table
from stackwatch.streaming import (
    displays,
    finals,
    ingest,
    periods,
    plant,
    replay,
    risk,
    safety,
)
from stackwatch.streaming.base import LiveView

JOBS = {
    "build-labelled-dataset": datasets.build_labelled_dataset,
    "build-run-to-failure-dataset": datasets.build_run_to_failure_dataset,
    "build-live-training-set": datasets.build_live_training_set,
    "build-augmented-dataset": datasets.build_augmented_dataset,
    "rebuild-with-safety-limits": limits.rebuild_with_safety_limits,
    "build-feature-table": datasets.build_feature_table,
    "standardize-measurements": datasets.standardize_measurements,
    "load-failure-csv": exports.load_failure_csv,
    "merge-failure-exports": exports.merge_failure_exports,
    "load-state-deliveries": deliveries.load_state_deliveries,
    "stream-state-deliveries": deliveries.stream_state_deliveries,
    "publish-training-table": publishing.publish_training_table,
    "train-supplied-classifier": training.train_supplied_classifier,
    "train-early-predictor": training.train_early_predictor,
    "train-and-evaluate": training.train_and_evaluate,
    "score-dataset": training.score_dataset,
    "score-states": training.score_states,
    "run-experiment-suite": training.run_experiment_suite,
    "early-detection-report": validation.early_detection_report,
    "predictor-lead-time-report": validation.predictor_lead_time_report,
    "run-validation-suite": validation.run_validation_suite,
    "compare-saved-models": validation.compare_saved_models,
    "run-study": study.run_study,
    "publish-state-messages": broker.publish_state_messages,
    "stream-replay-runs": replay.publish_runs,
    "audit-sender-conformance": broker.audit_sender_conformance,
    "validate-envelopes": broker.validate_envelopes,
    "validate-with-schema": broker.validate_with_schema,
    "verify-injected-faults": broker.verify_injected_faults,
    "merge-delivery": broker.merge_delivery,
    "merge-daily-deliveries": broker.merge_daily_deliveries,
    "run-plant-monitoring": plant.run_plant_monitoring,
    "plant-overview": plant.plant_overview,
    "compact-table": compact_table,
    "export-table": export_table,
    "archive-dates": archive_dates,
}
VIEWS = {
    "stream-sensor-store": ingest.SensorStore,
    "stream-status-log": ingest.StatusLog,
    "stream-quarantine": ingest.Quarantine,
    "stream-distinct-messages": ingest.DistinctMessages,
    "stream-last-payloads": displays.LastPayloads,
    "stream-topic-deliveries": displays.TopicDeliveries,
    "stream-unit-dashboard": displays.UnitDashboard,
    "stream-cell-health": displays.CellHealth,
    "stream-rolling-features": displays.RollingFeatures,
    "stream-period-statistics": periods.PeriodStatistics,
    "stream-period-signatures": periods.PeriodSignatures,
    "stream-dropouts": periods.Dropouts,
    "stream-trip-latch": safety.TripLatch,
    "stream-active-faults": safety.ActiveFaults,
    "stream-model-warnings": safety.ModelWarnings,
    "stream-failure-risk": risk.FailureRisk,
    "stream-outage-alarms": finals.OutageAlarms,
    "stream-final-fault-alerts": finals.FaultAlerts,
    "stream-timely-messages": finals.TimelyMessages,
}
# Parameters of these types are expanded into one CLI option per listed field.
_OPTION_GROUP_FIELDS = {
    ModelSpec: ("trees", "depth", "rate", "seed"),
    SafetyLimits: ("max_tank_pressure", "min_water_flow", "max_cell_voltage", "cells"),
}
_DEFAULT_VALUE_HELP = "default: %(default)r"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result and return the exit code."""
    options = build_parser().parse_args(argv)
    spark_conf = {
        name: value
        for name, _, value in (entry.partition("=") for entry in options.conf)
    }
    try:
        options.run(build_session(options.master, spark_conf), options).show(
            options.show
        )
    except (
        AnalysisException,
        FileNotFoundError,
        ValueError,
        study.StageFailed,
        plant.MonitorComponentError,
    ) as error:
        print(f"{options.command}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stackwatch", description="Monitoring and early fault warning on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    for name, job in JOBS.items():
        _add_command(subparsers, name, job).set_defaults(
            run=partial(_call_with_options, job)
        )
    for name, view in VIEWS.items():
        command = _add_command(subparsers, name, view)
        command.add_argument(
            "--source", required=True, help="the folder in which Parquet files land"
        )
        command.add_argument(
            "--checkpoint",
            required=True,
            help="the folder for the state that a restart needs",
        )
        command.add_argument("--files-per-batch", type=int)
        command.add_argument(
            "--interval",
            help="keep running, as in '10 seconds'; otherwise stop when drained",
        )
        if issubclass(view, finals.AppendOnlyLog):
            command.add_argument(
                "--ended",
                action="store_true",
                help="no more will land: issue what is still open",
            )
        command.set_defaults(run=partial(_run_streaming_view, view))
    query_parser = _add_command(subparsers, "query", run_query)
    query_parser.epilog = "\n".join(
        f"{name}: {inspect.getdoc(function)}"
        for name, function in all_queries().items()
    )
    query_parser.set_defaults(run=partial(_call_with_options, run_query))
    return parser


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str = "",
    file_format: str = "parquet",
) -> DataFrame:
    """Run a predefined query on a directory of the standard tables, saving the result if an output path is set."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(f"unknown query {name!r}; `query --help` lists them all")
    result = queries[name](spark, data_dir)
    return save_table(result, output, file_format) if output else result


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(target).parameters.values()
        if parameter.name != "spark"
    ]


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_command(
    subparsers: Any, name: str, target: Callable
) -> argparse.ArgumentParser:
    doc = inspect.getdoc(target)
    command = subparsers.add_parser(
        name,
        help=doc.splitlines()[0],
        description=doc,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    for parameter in _get_cli_parameters(target):
        flag = _to_flag(parameter.name)
        if parameter.annotation in _OPTION_GROUP_FIELDS:
            for field in _OPTION_GROUP_FIELDS[parameter.annotation]:
                default = getattr(parameter.default, field)
                command.add_argument(
                    _to_flag(field),
                    type=type(default),
                    default=default,
                    help=_DEFAULT_VALUE_HELP,
                )
        elif parameter.annotation is bool:
            command.add_argument(flag, action="store_true")
        elif parameter.annotation is Estimator:
            command.add_argument(
                flag,
                required=True,
                help="a class and settings: 'RandomForestClassifier numTrees=50'",
            )
        elif parameter.default is parameter.empty:
            command.add_argument(flag, required=True)
        else:
            command.add_argument(
                flag,
                type=parameter.annotation,
                default=parameter.default,
                help=_DEFAULT_VALUE_HELP,
            )
    return command


def _call_with_options(
    target: Callable, spark: SparkSession, options: argparse.Namespace
) -> Any:
    def resolve_arg(parameter: inspect.Parameter) -> Any:
        if fields := _OPTION_GROUP_FIELDS.get(parameter.annotation):
            return parameter.annotation(
                **{field: getattr(options, field) for field in fields}
            )
        value = getattr(options, parameter.name)
        return classifier_from(value) if parameter.annotation is Estimator else value

    return target(
        spark,
        **{
            parameter.name: resolve_arg(parameter)
            for parameter in _get_cli_parameters(target)
        },
    )


def _run_streaming_view(
    view: type[LiveView | finals.AppendOnlyLog],
    spark: SparkSession,
    options: argparse.Namespace,
) -> DataFrame:
    instance = _call_with_options(view, spark, options)
    run_kwargs = {"ended": options.ended} if "ended" in options else {}
    return instance.run(
        options.source,
        options.checkpoint,
        options.files_per_batch,
        options.interval,
        **run_kwargs,
    )
