"""Ingest task log files into the table used by the monitoring reports."""

from pyspark.sql import DataFrame

from stumpline.operators.ranking import top_n_per_group
from stumpline.plans.monitoring.runs import LOG_ROOT, with_log_path
from stumpline.sources.text_files import read_whole_files
from stumpline.sources.warehouse import Warehouse

LOG_TABLE = "log_files"


def collect_task_logs(
    log_dir: str, task_runs: DataFrame, warehouse: Warehouse, log_root: str = LOG_ROOT
) -> DataFrame:
    """Publish every file under ``log_dir`` to ``log_files``, joined to its task run by path.

    ``path`` excludes the ``log_dir`` prefix, and expected task log paths start with ``log_root``.
    If tasks share a path, the lowest ``run_id`` is used. Empty and unmatched files are included.
    """
    files = read_whole_files(warehouse.spark, log_dir).withColumnRenamed("name", "path")
    task_per_path = top_n_per_group(
        with_log_path(task_runs, log_root), ["log_path"], ["run_id", "dag_id"], 1
    )
    tasks = task_per_path.selectExpr(
        "log_path AS path", "dag_id", "run_id", "task_id", "state"
    )
    return warehouse.publish(LOG_TABLE, files.join(tasks, "path", "left"))
