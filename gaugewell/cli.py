"""Run the telemetry jobs and reports. A TOPIC is kafka:NAME or a folder of records."""

import inspect
import logging
import pkgutil
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime, timedelta
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gaugewell import queries
from gaugewell.ml.registry import Promotion
from gaugewell.operators.dashboard import VIEWS
from gaugewell.operators.routing import SENSOR_TOPICS
from gaugewell.plans import flows, gold_upkeep, releases
from gaugewell.plans.training import TrainingSettings
from gaugewell.plans.views import publish_views, run_report
from gaugewell.plans.warehouse import TableNames, Warehouse
from gaugewell.schemas import MQTT_MESSAGE
from gaugewell.session import get_job_session
from gaugewell.sources.folders import FolderTable
from gaugewell.sources.topics import STARTING_OFFSETS, FolderTopic, KafkaTopic
from gaugewell.streaming.ingest import run_enricher

_KAFKA_PREFIX = "kafka:"
_TRAINING_OPTIONS = {
    "env": "the environment, which also names the model",
    "label_threshold": "the risk above which a window counts as an anomaly",
    "train_window_days": "how many days to learn from, 0 for all",
    "score_window_days": "how many days to score, 0 for all",
    "max_training_rows": "how many windows a forest learns from at most",
    "promotion": f"which version becomes champion: {' or '.join(Promotion)}",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the process arguments."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaugewell").setLevel(logging.INFO)
    options.run(get_job_session(f"gaugewell {options.command}"), options)


def _enrich(spark: SparkSession, options: Namespace) -> None:
    """Validate raw payloads, publish them with a risk score and quarantine the rest."""
    stop_event = threading.Event()
    if options.every is not None:
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
    raw, enriched = (
        _build_topic(spark, name, options) for name in (options.raw, options.enriched)
    )
    warehouse = _build_warehouse(spark, options)
    checkpoint = warehouse.checkpoint("enrich")
    run_enricher(raw, warehouse.outbox, enriched, checkpoint, options.every, stop_event)


def _job(spark: SparkSession, options: Namespace) -> None:
    """Bring bronze, silver and gold up to date, then train, register and score."""
    enriched = _build_topic(spark, options.enriched, options)
    warehouse = _build_warehouse(spark, options)
    flows.run_scheduled_job(
        enriched,
        warehouse,
        _build_training_settings(options),
        options.now,
        options.tasks,
    )


def _flow(spark: SparkSession, options: Namespace) -> None:
    """Run every stage, from a folder of MQTT messages to the scores."""
    messages = FolderTable(spark, options.messages, MQTT_MESSAGE)
    warehouse = _build_warehouse(spark, options)
    settings = _build_training_settings(options)
    flows.messages_to_dashboard(
        messages, warehouse, settings, options.now, options.topic_filter
    )


def _challenge(spark: SparkSession, options: Namespace) -> None:
    """Train a new version, and make it champion only if it does better on the last day."""
    warehouse = _build_warehouse(spark, options)
    releases.challenge_champion(
        warehouse.read_gold(), warehouse, _build_training_settings(options), options.now
    )


def _release(spark: SparkSession, options: Namespace) -> None:
    """Promote the champion model from one environment to another without retraining."""
    source, target = (
        TrainingSettings(env) for env in (options.from_env, options.to_env)
    )
    releases.release(
        _build_warehouse(spark, options).registry, source, target, options.now
    )


def _rollback(spark: SparkSession, options: Namespace) -> None:
    """Roll back to the previous champion and recompute the scores written since a given time."""
    model_name = TrainingSettings(options.env).model_name
    releases.roll_back(
        _build_warehouse(spark, options), model_name, options.since, options.now
    )


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Recompute the gold windows that are missing late-arriving readings."""
    warehouse = _build_warehouse(spark, options)
    gold_upkeep.repair(
        warehouse.silver.read(), warehouse.gold_repairs, since=options.since
    )


def _views(spark: SparkSession, options: Namespace) -> None:
    """Publish the dashboard views to the catalog."""
    publish_views(_build_warehouse(spark, options).scores, options.now, options.schema)


def _report(spark: SparkSession, options: Namespace) -> None:
    """Show or save one of the dashboard's reports."""
    _write_or_show(
        run_report(_build_warehouse(spark, options).scores, options.name, options.now),
        options,
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Show or save the result of a predefined query over an extract."""
    _write_or_show(_discover_queries()[options.name](spark, options.extract), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gaugewell", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    enrich = add_command("enrich", _enrich, _warehouse_options, _topic_options)
    enrich.add_argument("raw", metavar="RAW_TOPIC")
    enrich.add_argument("enriched", metavar="ENRICHED_TOPIC")
    enrich.add_argument(
        "--every", type=_seconds, help="run on, with a batch every so many seconds"
    )

    job = add_command(
        "job", _job, _warehouse_options, _topic_options, _training_options
    )
    job.add_argument("enriched", metavar="ENRICHED_TOPIC")
    job.add_argument(
        "--tasks",
        nargs="+",
        choices=flows.TASKS,
        default=flows.DEFAULT_TASKS,
        help="by default all but scoring, which scores new windows without training",
    )

    flow = add_command("flow", _flow, _warehouse_options, _training_options)
    flow.add_argument("messages", help="a Parquet file or folder of MQTT messages")
    flow.add_argument(
        "--topic-filter", default=SENSOR_TOPICS, help="default: %(default)s"
    )

    add_command("challenge", _challenge, _warehouse_options, _training_options)

    release = add_command("release", _release, _warehouse_options)
    release.add_argument(
        "from_env", help="the environment that has the model, such as dev"
    )
    release.add_argument("to_env", help="the environment that gets it, such as prod")

    rollback = add_command("rollback", _rollback, _warehouse_options)
    rollback.add_argument("env", help="the environment whose champion is withdrawn")
    rollback.add_argument(
        "since", type=_instant, help="the ISO time from which scores are suspect"
    )

    repair = add_command("repair", _repair, _warehouse_options)
    repair.add_argument(
        "--since", type=_instant, help="only for readings loaded from then on"
    )

    views = add_command("views", _views, _warehouse_options)
    views.add_argument("schema", help="the catalog schema that gets the views")

    report = add_command("report", _report, _warehouse_options, _output_options)
    report.add_argument("name", choices=VIEWS)

    query = add_command("query", _query, _output_options)
    query.add_argument(
        "name", choices=_discover_queries(), metavar="name", help="one of %(choices)s"
    )
    query.add_argument(
        "extract", help="a folder with one Parquet file or folder per table"
    )
    return parser


def _warehouse_options(command: ArgumentParser) -> None:
    command.add_argument("--root", required=True, help="the warehouse's shared folder")
    command.add_argument(
        "--table-format", help="use catalog tables of this format, such as delta"
    )
    command.add_argument(
        "--now", type=_instant, help="an ISO time to take as the present"
    )
    for table, name in asdict(TableNames()).items():
        option = f"--{table.replace('_', '-')}-table"
        command.add_argument(
            option, default=name, metavar="NAME", help="default: %(default)s"
        )


def _topic_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--start-at", choices=STARTING_OFFSETS, help="without saved progress"
    )
    command.add_argument(
        "--kafka-options", type=Path, help="a file of lines option=value"
    )


def _training_options(command: ArgumentParser) -> None:
    for name, description in _TRAINING_OPTIONS.items():
        default = getattr(TrainingSettings, name)
        option = f"--{name.replace('_', '-')}"
        help_text = f"{description} (default: {default})"
        command.add_argument(
            option, type=type(default), default=default, help=help_text
        )


def _output_options(command: ArgumentParser) -> None:
    command.add_argument("--out", help="save all rows in this new Parquet folder")
    command.add_argument(
        "--rows", type=int, default=50, help="how many rows to show otherwise"
    )


def _build_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    table_names = {
        table: getattr(options, f"{table}_table") for table in asdict(TableNames())
    }
    return Warehouse(
        spark, options.root, TableNames(**table_names), options.table_format
    )


def _build_training_settings(options: Namespace) -> TrainingSettings:
    return TrainingSettings(
        **{name: getattr(options, name) for name in _TRAINING_OPTIONS}
    )


def _build_topic(
    spark: SparkSession, location: str, options: Namespace
) -> FolderTopic | KafkaTopic:
    start_kwargs = {"start_at": options.start_at} if options.start_at else {}
    if not location.startswith(_KAFKA_PREFIX):
        return FolderTopic(spark, location, **start_kwargs)
    # Read options from a file to keep passwords out of the process list and scheduler logs.
    lines = (
        options.kafka_options.read_text().splitlines() if options.kafka_options else []
    )
    pairs = (
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    kafka_options = {option.strip(): value.strip() for option, value in pairs}
    return KafkaTopic(
        spark, location.removeprefix(_KAFKA_PREFIX), kafka_options, **start_kwargs
    )


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    query_fns = {}
    for _, name, _ in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if not name.endswith(("_sql", ".common")):
            functions = inspect.getmembers(import_module(name), inspect.isfunction)
            query_fns |= {
                n: f
                for n, f in functions
                if f.__module__ == name and not n.startswith("_")
            }
    return query_fns


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.out:
        df.write.parquet(options.out)
    else:
        df.show(options.rows, truncate=False)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
