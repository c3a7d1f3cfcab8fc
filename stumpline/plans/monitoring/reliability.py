"""Task reliability and performance metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from stumpline.functions.numbers import safe_ratio, total
from stumpline.functions.times import seconds_between, utc_day
from stumpline.operators.ordered import min_after, running_sum, with_running_aggregates
from stumpline.operators.quantiles import exact_percentiles
from stumpline.plans.monitoring.runs import FAILED, SUCCESS, in_state, get_load_tasks


def load_outages(task_runs: DataFrame, task_tables: DataFrame) -> DataFrame:
    """Group consecutive failures of a load into outages, with the recovery time, if any.

    Failures belong to the same outage if and only if they share the same next successful run.
    """
    load_key = ["dag_id", "task_id"]
    order_cols = ["execution_date", "run_id"]
    finished_loads = get_load_tasks(task_runs, task_tables).filter(
        col("state").isin(SUCCESS, FAILED)
    )
    next_success = min_after(when(in_state(SUCCESS), struct(*order_cols)))
    return (
        with_running_aggregates(
            finished_loads.select(*load_key, *order_cols, "state"),
            load_key,
            order_cols,
            recovery=next_success,
        )
        .filter(in_state(FAILED))
        .groupBy(*load_key, "recovery")
        .agg(F.min(struct(*order_cols)).alias("first"), count("*").alias("failed_runs"))
        .select(
            *load_key,
            col("first.run_id").alias("first_run_id"),
            col("first.execution_date").alias("began_at"),
            "failed_runs",
            col("recovery.execution_date").alias("recovered_at"),
        )
        .withColumn("outage_seconds", seconds_between("began_at", "recovered_at"))
    )


def task_reliability(task_runs: DataFrame) -> DataFrame:
    """Compute outcomes, retries, and p50 and p95 durations per task and UTC month."""
    group_cols = ["task_id", "month"]
    tasks = task_runs.withColumns(
        {
            "month": trunc(utc_day("execution_date"), "month"),
            "seconds": seconds_between("start_date", "end_date"),
        }
    )
    counts = tasks.groupBy(*group_cols).agg(
        count("*").alias("tasks"),
        count_if(in_state(SUCCESS)).alias("succeeded"),
        count_if(in_state(FAILED)).alias("failed"),
        count_if(col("try_number") > 1).alias("retried"),
    )
    successful_tasks = tasks.filter(in_state(SUCCESS) & (col("seconds") >= 0))
    durations = exact_percentiles(
        successful_tasks, group_cols, "seconds", p50_seconds=50, p95_seconds=95
    )
    success_rate = safe_ratio("succeeded", col("succeeded") + col("failed"))
    return counts.withColumn("success_rate", success_rate).join(
        durations, group_cols, "left"
    )


def load_concurrency(task_runs: DataFrame, task_tables: DataFrame) -> DataFrame:
    """Count loads that started during another load of the same table, per table and UTC month.

    Uses a sweep line over each table's start and end events to avoid a self-join. Each load covers
    the half-open interval [start, end). Loads missing either timestamp are excluded.
    """
    start = col("start_date")
    end = col("end_date")
    events = (
        struct(timestamp.alias("moment"), lit(delta).alias("step"))
        for timestamp, delta in ((start, 1), (end, -1))
    )
    timeline = (
        get_load_tasks(task_runs.filter(start < end), task_tables)
        .select("table_name", inline(array(*events)))
        .groupBy("table_name", "moment")
        .agg(F.sum("step").alias("step"), count_if(col("step") == 1).alias("starts"))
    )
    return (
        with_running_aggregates(
            timeline, ["table_name"], ["moment"], running=running_sum("step")
        )
        .filter(col("starts") > 0)
        .groupBy("table_name", trunc(utc_day("moment"), "month").alias("month"))
        .agg(
            F.sum("starts").alias("loads"),
            total(when(col("running") > 1, col("starts"))).alias("overlapping_loads"),
            F.max("running").alias("peak_loads"),
        )
    )
