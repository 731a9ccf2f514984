"""Utilities for starting, monitoring and stopping streaming queries."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugewell.functions.times import to_interval_string
from gaugewell.session import state_sized_to_machine
from gaugewell.sources import files
from gaugewell.sources.protocols import WriterFactory, Sink, Source
from gaugewell.sources.topics import FolderTopic

log = logging.getLogger(__name__)

_POLL_SECONDS = 1


@dataclass
class StreamReport:
    """Progress metrics for one run of a streaming query.

    `dropped_late` counts rows that stateful operators dropped due to the watermark. These operators
    run after partial aggregation, so several late readings in one window may count as one row.
    """

    batches: int = 0
    input_rows: int = 0
    dropped_late: int = 0
    last_batch_id: int = -1

    def catch_up(self, query: StreamingQuery) -> None:
        """Accumulate metrics for the batches that `query` has completed since the last call."""
        last_progress = query.lastProgress
        if last_progress is None:
            return
        has_missed_batches = last_progress.batchId > self.last_batch_id + 1
        for progress in query.recentProgress if has_missed_batches else [last_progress]:
            # An idle query also reports progress, but without an addBatch duration.
            if (
                progress.batchId > self.last_batch_id
                and "addBatch" in progress.durationMs
            ):
                self.last_batch_id = progress.batchId
                self.batches += 1
                self.input_rows += progress.numInputRows
                self.dropped_late += sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                )


@dataclass(frozen=True)
class EachBatch:
    """A `foreachBatch` sink. `apply` must be idempotent because a batch may be replayed."""

    apply: Callable[[DataFrame, int], None]
    output_mode: str = "append"

    def start(self, df: DataFrame, writer_factory: WriterFactory) -> StreamingQuery:
        """Start a streaming query that calls `apply` with each micro-batch of `df` and its ID."""
        return (
            writer_factory(df)
            .outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .start()
        )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job defined by a source, a transformation and a sink.

    The checkpoint directory stores the job's offsets and state. It is tied to the sink: keep both
    or reset both.
    """

    name: str
    source: Source
    sink: Sink
    transform: Callable[[DataFrame], DataFrame] = lambda df: df

    def start(
        self, checkpoint_dir: str, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query with the given trigger `interval`, or with `availableNow` by default."""
        if isinstance(self.source, FolderTopic):
            self._take_start_position(self.source, checkpoint_dir)
        return self._start(self.source.stream(), checkpoint_dir, interval)

    def drain(self, checkpoint_dir: str) -> StreamReport:
        """Process all available data, then stop."""
        return self.follow(self.start(checkpoint_dir))

    def follow(
        self, query: StreamingQuery, should_stop: Callable[[], bool] = lambda: False
    ) -> StreamReport:
        """Monitor `query` until it ends, or stop it after the current batch once `should_stop` is true.

        Query failures propagate to the caller.
        """
        report = StreamReport()
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                report.catch_up(query)
                if should_stop():
                    _await_current_batch(query, report)
                    break
        finally:
            query.stop()
        report.catch_up(query)
        log.info(
            "%s read %d rows in %d batches",
            self.name,
            report.input_rows,
            report.batches,
        )
        if report.dropped_late:
            log.warning(
                "%s dropped %d late rows of closed windows",
                self.name,
                report.dropped_late,
            )
        return report

    def _start(
        self, df: DataFrame, checkpoint_dir: str, interval: timedelta | None
    ) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if interval is None
            else {"processingTime": to_interval_string(interval)}
        )

        def create_writer(output_df: DataFrame) -> DataStreamWriter:
            return output_df.writeStream.option(
                "checkpointLocation", checkpoint_dir
            ).trigger(**trigger)

        with state_sized_to_machine(df.sparkSession):
            return self.sink.start(self.transform(df), create_writer)

    def _take_start_position(self, topic: FolderTopic, checkpoint_dir: str) -> None:
        """Apply `start_at` on the first run, mirroring the Kafka source's `startingOffsets`."""
        marker_path = f"{checkpoint_dir}/started_at"
        if files.exists(topic.spark, marker_path):
            return
        if topic.start_at == "latest":
            self._start(
                topic.stream_without_rows(), checkpoint_dir, None
            ).awaitTermination()
        files.publish_text(topic.spark, marker_path, topic.start_at)


def _await_current_batch(query: StreamingQuery, report: StreamReport) -> None:
    completed_batches = report.batches
    while query.status["isTriggerActive"] and report.batches == completed_batches:
        if query.awaitTermination(_POLL_SECONDS):
            return
        report.catch_up(query)
