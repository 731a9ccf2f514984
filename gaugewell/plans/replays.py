"""Reprocess quarantined records with corrected payloads.

A replay only logs the corrections it attempted, in a directory that is committed atomically. The
enricher reads accepted corrections from that log as if it were a second topic. They are therefore
published by the same commit as any other event, exactly once, even if a run is interrupted.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from gaugewell.operators.enrichment import validate_payloads
from gaugewell.plans.warehouse import Warehouse
from gaugewell.schemas import (
    CORRECTION,
    LONG,
    RECORD_KEY,
    REJECTED_RECORD,
    TIMESTAMP,
    TOPIC_RECORD,
    build_schema,
)
from gaugewell.sources import files
from gaugewell.sources.folders import FolderTable
from gaugewell.sources.protocols import Source
from gaugewell.sources.shared import truncate_lineage
from gaugewell.streaming.ingest import enricher_job
from gaugewell.streaming.job import StreamReport

_ATTEMPT_SCHEMA = build_schema(
    REJECTED_RECORD, correction_id=LONG, submitted_at=TIMESTAMP, run_no=LONG
)
_RECORD_KEY_COLUMNS = list(RECORD_KEY)


@dataclass(frozen=True)
class CorrectableEnricher:
    """An enricher that acts as a `Source` of both `raw` records and accepted corrections.

    A stream's sources are part of its checkpoint, so use this starting with a warehouse's first run.
    """

    raw: Source
    warehouse: Warehouse

    def stream(self) -> DataFrame:
        """Stream raw and corrected records. Corrections keep the original partition and offset."""
        corrected = (
            self._attempts.stream().filter(isnull("reason")).select(TOPIC_RECORD.names)
        )
        return self.raw.stream().unionByName(corrected)

    def drain(self) -> StreamReport:
        """Enrich all available raw records and accepted corrections."""
        return self.warehouse.drain(enricher_job(self, self.warehouse.outbox))

    def replay(self, corrections: DataFrame) -> StreamReport:
        """Try each quarantined record's pending corrections, oldest first, until one is accepted.

        Corrections for unknown, already accepted or already replayed records are ignored.
        """
        quarantined = self.quarantine().drop("msg_value", "reason")
        pending = corrections.select(CORRECTION.names).join(
            self._tried(), "correction_id", "anti"
        )
        run_no = self._runs() + 1
        sort_key = struct("submitted_at", "correction_id")
        validated = validate_payloads(
            pending.join(quarantined, _RECORD_KEY_COLUMNS)
        ).withColumn("run_no", lit(run_no))
        validated = truncate_lineage(
            validated.select(_ATTEMPT_SCHEMA.names).to(_ATTEMPT_SCHEMA)
        )

        accepted = validated.filter(isnull("reason"))
        first_accepted = accepted.groupBy(*_RECORD_KEY_COLUMNS).agg(
            F.min(sort_key).alias("winner")
        )
        is_attempted = isnull("winner") | (sort_key <= col("winner"))
        attempts = (
            validated.join(
                truncate_lineage(first_accepted), _RECORD_KEY_COLUMNS, "left"
            )
            .filter(is_attempted)
            .drop("winner")
        )
        staging_path = f"{self._log}-drafts/{uuid.uuid4().hex}"
        attempts.write.parquet(staging_path)
        files.rename_no_overwrite(
            self.warehouse.spark, staging_path, f"{self._log}/{run_no}"
        )
        return self.drain()

    def fates(self) -> DataFrame:
        """Return every record ever quarantined, with its `status` and number of `attempts`.

        `correction_id` and `reason` come from the latest attempt, if any.
        """
        last_attempt = F.max(
            struct("run_no", "submitted_at", "correction_id", "reason")
        ).alias("last")
        history = (
            self._tried()
            .groupBy(*_RECORD_KEY_COLUMNS)
            .agg(count("*").alias("attempts"), last_attempt)
        )
        records = self.warehouse.outbox.quarantine.read().join(
            history, _RECORD_KEY_COLUMNS, "left"
        )
        has_no_attempts = isnull("last")
        status = when(has_no_attempts, "uncorrected").when(
            isnull("last.reason"), "replayed"
        )
        status_cols = {
            "status": status.otherwise("still_rejected"),
            "attempts": coalesce("attempts", lit(0)),
            "correction_id": col("last.correction_id"),
            "reason": when(has_no_attempts, col("reason")).otherwise(
                col("last.reason")
            ),
        }
        return records.withColumns(status_cols).drop("last")

    def quarantine(self) -> DataFrame:
        """Return the unresolved records with their original payload and latest rejection reason."""
        return (
            self.fates()
            .filter(col("status") != "replayed")
            .select(REJECTED_RECORD.names)
        )

    @property
    def _log(self) -> str:
        return self.warehouse.folder("replays")

    @property
    def _attempts(self) -> FolderTable:
        return FolderTable(self.warehouse.spark, f"{self._log}/*", _ATTEMPT_SCHEMA)

    def _runs(self) -> int:
        spark = self.warehouse.spark
        return (
            len(files.list_names(spark, self._log))
            if files.exists(spark, self._log)
            else 0
        )

    def _tried(self) -> DataFrame:
        if self._runs():
            return self._attempts.read()
        return self.warehouse.spark.createDataFrame([], _ATTEMPT_SCHEMA).limit(0)
