"""Task states, log locations and the outcome of each run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)

from stumpline.functions.times import iso_instant
from stumpline.sources.schemas import RUN_KEY

# Task states and report task IDs, as recorded in the scheduler's history.
SUCCESS = "success"
FAILED = "failed"
ROW_COUNT_TASK = "generate_report_email"
SUCCESS_TASK = "send_success_email"
FAILURE_TASK = "send_failure_email"

LOG_ROOT = "/logs"

# A report is due as soon as any load in the run is in the mapped state.
REPORT_TRIGGERS = {ROW_COUNT_TASK: SUCCESS, SUCCESS_TASK: SUCCESS, FAILURE_TASK: FAILED}

SUBJECT_PREFIXES = {SUCCESS: "[Success] ", FAILED: "[Failure] "}


def in_state(state: str) -> Column:
    """Return whether a task's state equals ``state``; false if it is null."""
    return col("state").eqNullSafe(state)


def build_subject(state: str) -> Column:
    """Build the email subject for a run with a load in the given state."""
    return concat(lit(SUBJECT_PREFIXES[state]), "dag_id")


def get_load_tasks(
    task_runs: DataFrame, task_tables: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return the load tasks with their target ``table_name`` and ``report_order``.

    ``task_tables`` is safe to broadcast: it has one config row per load task and doesn't grow
    with the run history.
    """
    return task_runs.join(broadcast(task_tables), "task_id", how)


def with_log_path(task_runs: DataFrame, log_root: str = LOG_ROOT) -> DataFrame:
    """Add ``log_path``: ``<log_root>/<dag_id>_<task_id>_<execution date>.log``."""
    file_stem = concat_ws("_", "dag_id", "task_id", iso_instant("execution_date"))
    prefix = lit(log_root.rstrip("/") + "/")
    return task_runs.withColumn("log_path", concat(prefix, file_stem, lit(".log")))


def run_outcomes(task_runs: DataFrame, task_tables: DataFrame) -> DataFrame:
    """Report whether any load succeeded and whether any failed, for each run with a load."""
    return (
        get_load_tasks(task_runs, task_tables)
        .groupBy(*RUN_KEY)
        .agg(
            bool_or(in_state(SUCCESS)).alias("any_success"),
            bool_or(in_state(FAILED)).alias("any_failed"),
        )
    )


def notification_audit(task_runs: DataFrame, task_tables: DataFrame) -> DataFrame:
    """Find reports that were ``missed``, ``unexpected`` or ``early`` (sent before loads ended)."""
    is_load = col("table_name").isNotNull()
    agg_exprs = [
        bool_or(is_load & in_state(s)).alias(f"any_{s}") for s in (SUCCESS, FAILED)
    ]
    reports = []
    for task_id, trigger_state in REPORT_TRIGGERS.items():
        for col_name in ("state", "start_date"):
            task_value = when(col("task_id") == task_id, col(col_name))
            agg_exprs.append(F.max(task_value).alias(f"{task_id}_{col_name}"))
        reports.append(
            struct(
                lit(task_id).alias("task_id"),
                col(f"any_{trigger_state}").alias("due"),
                col(f"{task_id}_state").alias("state"),
                col(f"{task_id}_start_date").alias("start_date"),
            )
        )

    is_due, is_sent = col("due"), in_state(SUCCESS)
    finding = (
        when(is_due & ~is_sent, "missed")
        .when(is_sent & ~is_due, "unexpected")
        .when(is_sent & (col("start_date") < col("loads_ended")), "early")
    )
    return (
        get_load_tasks(task_runs, task_tables, "left")
        .groupBy(*RUN_KEY)
        .agg(
            bool_or(is_load).alias("has_load"),
            F.max(when(is_load, col("end_date"))).alias("loads_ended"),
            *agg_exprs,
        )
        .filter("has_load")
        .select(*RUN_KEY, "loads_ended", inline(array(*reports)))
        .select(*RUN_KEY, "task_id", finding.alias("finding"), "state")
        .filter(col("finding").isNotNull())
    )
