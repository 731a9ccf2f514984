"""Five-minute device metrics: streaming aggregation, batch backfill and late-data analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugewell.operators import lateness
from gaugewell.plans import flows, gold_upkeep
from gaugewell.queries.common import create_warehouse, open_silver
from gaugewell.schemas import (
    COUNTED_WINDOW_METRICS,
    DAY_COLUMN,
    WINDOW_KEY,
    WINDOW_METRICS,
)
from gaugewell.sources.extract import open_table
from gaugewell.sources.shared import new_shared_path
from gaugewell.sources.versioned import VersionedTable
from gaugewell.streaming import medallion


def gold_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the silver stream into sliding windows, appending each window once it closes."""
    warehouse = create_warehouse(spark)
    warehouse.drain(medallion.gold_job(open_silver(spark, data_dir), warehouse.gold))
    return warehouse.gold.read().drop(DAY_COLUMN)


def raw_to_gold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process raw payloads through enrichment, bronze and silver into closed gold windows."""
    warehouse = create_warehouse(spark)
    flows.raw_to_gold(open_table(spark, data_dir, "raw_topic"), warehouse)
    return warehouse.gold.read().drop(DAY_COLUMN)


def gold_metrics_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the silver stream into tumbling windows, updating them as late readings arrive."""
    warehouse = create_warehouse(spark)
    table = medallion.tumbling_table(spark, warehouse.folder("tumbling_metrics"))
    warehouse.drain(medallion.tumbling_job(open_silver(spark, data_dir), table))
    return table.read().drop("batch_id")


def gold_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill sliding windows over the full history in one batch, including late readings."""
    gold = _new_gold_table(spark, COUNTED_WINDOW_METRICS)
    gold_upkeep.backfill(open_silver(spark, data_dir).read(), gold)
    return gold.read()


def gold_scheduled_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold table by replaying the ten-minute schedule, dropping late readings."""
    gold = _new_gold_table(spark, WINDOW_METRICS)
    gold_upkeep.replay(open_silver(spark, data_dir).read(), gold)
    return gold.read()


def gold_repair_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute scheduled gold windows that dropped late readings and return the corrections."""
    readings = open_silver(spark, data_dir).read()
    gold = _new_gold_table(spark, WINDOW_METRICS)
    gold_upkeep.replay(readings, gold)
    return gold_upkeep.repair(readings, gold)


def late_reading_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per device that are too late for their windows on the ten-minute schedule."""
    return lateness.count_late_readings(open_silver(spark, data_dir).read())


def lateness_allowance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings the scheduled job would drop for a range of watermark delays."""
    return lateness.sweep_allowed_lateness(open_silver(spark, data_dir).read())


def _new_gold_table(spark: SparkSession, schema: StructType) -> VersionedTable:
    return VersionedTable(
        spark, new_shared_path(spark, "gold"), schema, WINDOW_KEY, "window_end"
    )
