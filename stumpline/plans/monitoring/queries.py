"""Monitoring jobs over the run history in ``data_dir``. ``output`` is a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from stumpline.plans.loading.feeds import FEEDS
from stumpline.plans.monitoring import logs, reliability, runs, volumes
from stumpline.sources.datasets import read_table, read_tables
from stumpline.sources.warehouse import Warehouse


def with_log_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected log path for each task run."""
    tasks = runs.with_log_path(read_table(spark, data_dir, "task_runs"))
    return tasks.select("dag_id", "run_id", "task_id", "log_path")


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether any load succeeded and whether any failed in each run."""
    return runs.run_outcomes(*read_tables(spark, data_dir, "task_runs", "task_tables"))


def notification_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that were missed, sent unexpectedly or sent before the loads finished."""
    return runs.notification_audit(
        *read_tables(spark, data_dir, "task_runs", "task_tables")
    )


def latest_inserted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest inserted row count for each table."""
    return volumes.latest_inserted(read_table(spark, data_dir, "load_audit"))


def reconcile_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the task history and the load audit."""
    history_tables = read_tables(
        spark, data_dir, "task_runs", "task_tables", "load_audit"
    )
    return volumes.reconcile_load_audit(*history_tables)


def table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each serving table's row count after every load."""
    return volumes.table_growth(read_table(spark, data_dir, "load_audit"))


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads that were far smaller or larger than recent loads of the same table."""
    return volumes.load_volume_anomalies(read_table(spark, data_dir, "load_audit"))


def file_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from each file's arrival to the next load."""
    return volumes.file_load_latency(
        *read_tables(spark, data_dir, "landing_files", "load_audit")
    )


def load_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failures of a load into outages, with their time to recovery."""
    return reliability.load_outages(
        *read_tables(spark, data_dir, "task_runs", "task_tables")
    )


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's success rate, retries and durations by month."""
    return reliability.task_reliability(read_table(spark, data_dir, "task_runs"))


def load_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent loads of the same table by month."""
    return reliability.load_concurrency(
        *read_tables(spark, data_dir, "task_runs", "task_tables")
    )


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by task and by the cause in their logs."""
    return logs.failure_causes(*read_tables(spark, data_dir, "task_runs", "log_files"))


def failure_log_templates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine templates from failed tasks' logs, publish them per incident and return a catalogue."""
    incidents = logs.incident_templates(
        *read_tables(spark, data_dir, "task_runs", "log_files")
    )
    published = Warehouse(spark, output).publish("incident_templates", incidents)
    return logs.template_catalogue(published)
