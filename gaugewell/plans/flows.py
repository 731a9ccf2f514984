"""End-to-end flows. Each runs its streams in order until caught up and is safe to rerun.

Each task reads the upstream task's output and tracks its own progress, so neither a scheduled run
nor a retry after a failure loses or duplicates rows.
"""

import logging
from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial

from gaugewell.operators.routing import SENSOR_TOPICS
from gaugewell.plans.training import (
    TrainingSettings,
    score_new_windows,
    train_and_score,
)
from gaugewell.plans.views import publish_views
from gaugewell.plans.warehouse import Warehouse
from gaugewell.sources.protocols import Source
from gaugewell.streaming.ingest import bridge_job, enricher_job
from gaugewell.streaming.job import StreamJob
from gaugewell.streaming.medallion import bronze_job, gold_job, silver_job

log = logging.getLogger(__name__)

# Tasks of the scheduled job, in execution order.
DEFAULT_TASKS = ("bronze", "silver", "gold", "training")
TASKS = (*DEFAULT_TASKS, "scoring")

Tasks = dict[str, Callable[[], object]]
# Task results, keyed by task name.
Reports = dict[str, object]


class TaskFailedError(RuntimeError):
    """Raised when a task fails and downstream tasks are skipped. See `__cause__` for the error."""

    def __init__(self, task: str, skipped: list[str]) -> None:
        super().__init__(f"task {task} failed; skipped: {', '.join(skipped) or 'none'}")
        self.task = task
        self.skipped = skipped


def enriched_to_gold(
    enriched: Source, warehouse: Warehouse, now: datetime | None = None
) -> Reports:
    """Incrementally update the bronze, silver and gold tables from the enriched topic."""
    return _run_tasks(_medallion_tasks(enriched, warehouse, now))


def run_scheduled_job(
    enriched: Source,
    warehouse: Warehouse,
    settings: TrainingSettings = TrainingSettings(),
    now: datetime | None = None,
    tasks: Collection[str] = DEFAULT_TASKS,
) -> Reports:
    """Run the job scheduled every ten minutes: `enriched_to_gold`, then train, register and score.

    `tasks` is a subset of `TASKS`. With "scoring" instead of "training", the current champion
    scores only new windows, so the cost of a run doesn't grow with the history.
    """
    if unknown := set(tasks) - set(TASKS):
        raise ValueError(f"unknown tasks: {', '.join(sorted(unknown))}")
    all_tasks = (
        _medallion_tasks(enriched, warehouse, now)
        | _training_tasks(warehouse, settings, now)
        | {"scoring": partial(score_new_windows, warehouse, settings, now)}
    )
    return _run_tasks({name: all_tasks[name] for name in TASKS if name in tasks})


def raw_to_gold(
    raw: Source, warehouse: Warehouse, now: datetime | None = None
) -> Reports:
    """Enrich the raw topic's records and process them into finalized gold windows."""
    return _run_tasks(_raw_to_gold_tasks(raw, warehouse, now))


def messages_to_dashboard(
    messages: Source,
    warehouse: Warehouse,
    settings: TrainingSettings = TrainingSettings(),
    now: datetime | None = None,
    topic_filter: str = SENSOR_TOPICS,
) -> Reports:
    """Run the full pipeline, from broker messages to dashboard views."""
    return _run_tasks(
        _streaming_tasks(warehouse, bridge_job(messages, warehouse.raw, topic_filter))
        | _raw_to_gold_tasks(warehouse.raw, warehouse, now)
        | _training_tasks(warehouse, settings, now)
        | {"views": partial(publish_views, warehouse.scores, now)}
    )


def _raw_to_gold_tasks(
    raw: Source, warehouse: Warehouse, now: datetime | None
) -> Tasks:
    enrichment_tasks = _streaming_tasks(warehouse, enricher_job(raw, warehouse.outbox))
    return enrichment_tasks | _medallion_tasks(
        warehouse.outbox.enriched, warehouse, now
    )


def _medallion_tasks(
    enriched: Source, warehouse: Warehouse, now: datetime | None
) -> Tasks:
    return _streaming_tasks(
        warehouse,
        bronze_job(enriched, warehouse.bronze, now),
        silver_job(warehouse.bronze, warehouse.silver),
        gold_job(warehouse.silver, warehouse.gold),
    )


def _training_tasks(
    warehouse: Warehouse, settings: TrainingSettings, now: datetime | None
) -> Tasks:
    return {
        "training": lambda: train_and_score(
            warehouse.read_gold(), warehouse, settings, now
        )
    }


def _streaming_tasks(warehouse: Warehouse, *jobs: StreamJob) -> Tasks:
    return {job.name: partial(warehouse.drain, job) for job in jobs}


def _run_tasks(tasks: Tasks) -> Reports:
    reports = {}
    for name, task in tasks.items():
        try:
            reports[name] = task()
        except Exception as error:
            failure = TaskFailedError(name, list(tasks)[len(reports) + 1 :])
            log.error("%s", failure)
            raise failure from error
    return reports
