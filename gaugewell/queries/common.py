"""Input readers and scratch warehouses shared by the queries."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugewell.ml.training_set import build_labelled_windows
from gaugewell.operators.readings import clean_readings
from gaugewell.plans.training import TrainingSettings
from gaugewell.plans.warehouse import Warehouse
from gaugewell.sources.extract import open_table, read_table
from gaugewell.sources.folders import TableView
from gaugewell.sources.shared import new_shared_path

PROD_SETTINGS = TrainingSettings(env="prod")


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared directory."""
    return Warehouse(spark, new_shared_path(spark, "warehouse"))


def create_warehouse_with_scores(
    spark: SparkSession, data_dir: str, hourly: bool = False
) -> Warehouse:
    """Create a warehouse and seed its scores table from the extract."""
    warehouse = replace(create_warehouse(spark), hourly=hourly)
    warehouse.scores.append(read_table(spark, data_dir, "device_anomalies"))
    return warehouse


def create_warehouse_with_models(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and seed its model registry from the extract."""
    warehouse = create_warehouse(spark)
    versions_df = read_table(spark, data_dir, "model_versions")
    warehouse.registry.adopt(versions_df, read_table(spark, data_dir, "model_nodes"))
    return warehouse


def open_silver(spark: SparkSession, data_dir: str) -> TableView:
    """Return a view of the clean readings in bronze, since extracts have no silver table."""
    return TableView(open_table(spark, data_dir, "sensor_events"), clean_readings)


def read_gold_with_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read gold with the schema inferred from its files, so missing columns can be detected."""
    return spark.read.parquet(open_table(spark, data_dir, "device_metrics").path)


def training_rows(spark: SparkSession, data_dir: str, now: datetime) -> DataFrame:
    """Return the labelled gold windows for the week before `now`."""
    return build_labelled_windows(read_gold_with_file_schema(spark, data_dir), now)
