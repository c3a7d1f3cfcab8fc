"""Serving table metrics derived from the load audit.

``table_name`` has low cardinality, so per-table time series use the range-bucketed ordered
operators rather than a window partitioned by table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, size, sort_array, struct, when

from stumpline.functions.times import seconds_between
from stumpline.operators.ordered import (
    join_as_of,
    row_position,
    running_sum,
    with_previous_values,
    with_running_aggregates,
)
from stumpline.plans.monitoring.reports import loaded_tables

_LOAD_ORDER = ("loaded_at", "run_id")
_AUDIT_COLUMNS = ("table_name", *_LOAD_ORDER, "inserted_rows")


def latest_inserted(load_audit: DataFrame) -> DataFrame:
    """Return the latest audit entry for each table, even if its row count is null."""
    latest = F.max(struct(*_LOAD_ORDER, "inserted_rows")).alias("latest")
    return (
        load_audit.groupBy("table_name")
        .agg(latest)
        .select(
            "table_name", "latest.run_id", "latest.inserted_rows", "latest.loaded_at"
        )
    )


def reconcile_load_audit(
    task_runs: DataFrame, task_tables: DataFrame, load_audit: DataFrame
) -> DataFrame:
    """Find loads with the wrong number of audit entries: one is expected on success, else none."""
    successful_loads = loaded_tables(task_runs, task_tables).select(
        "run_id", "table_name", "task_id"
    )
    entry_count = col("audit_entries")
    finding = (
        when(~col("succeeded"), "audited_without_success")
        .when(entry_count == 0, "not_audited")
        .when(entry_count > 1, "audited_again")
    )
    return (
        _distinct_audit_entries(load_audit)
        .unionByName(successful_loads, allowMissingColumns=True)
        .groupBy("run_id", "table_name")
        .agg(
            (F.count("task_id") > 0).alias("succeeded"),
            F.count("loaded_at").alias("audit_entries"),
            F.sum("inserted_rows").alias("audited_rows"),
        )
        .select(
            "run_id",
            "table_name",
            finding.alias("finding"),
            "audit_entries",
            "audited_rows",
        )
        .filter(col("finding").isNotNull())
    )


def table_growth(load_audit: DataFrame) -> DataFrame:
    """Compute each table's size after every load as a running total of inserted rows."""
    return with_running_aggregates(
        _distinct_audit_entries(load_audit),
        ["table_name"],
        _LOAD_ORDER,
        load_no=row_position(),
        total_rows=running_sum("inserted_rows"),
    )


def load_volume_anomalies(
    load_audit: DataFrame,
    window_size: int = 20,
    min_history: int = 5,
    factor: float = 2.0,
) -> DataFrame:
    """Flag loads over ``factor`` times above or below the prior ``window_size`` loads' median."""
    valid_loads = _distinct_audit_entries(load_audit).filter(
        col("inserted_rows").isNotNull()
    )
    numbered_loads = with_running_aggregates(
        valid_loads, ["table_name"], _LOAD_ORDER, load_no=row_position()
    )
    row_count = col("inserted_rows")
    baseline = col("baseline")
    direction = when(row_count < baseline / factor, "low").when(
        row_count > baseline * factor, "high"
    )
    return (
        with_previous_values(
            numbered_loads,
            ["table_name"],
            "load_no",
            "inserted_rows",
            window_size,
            "past",
        )
        .filter(size("past") >= min_history)
        .select(*_AUDIT_COLUMNS, _median(sort_array("past")).alias("baseline"))
        .withColumn("direction", direction)
        .filter(col("direction").isNotNull())
    )


def file_load_latency(landing_files: DataFrame, load_audit: DataFrame) -> DataFrame:
    """Match each landed file to the next load of its table and compute the latency."""
    files = landing_files.select("file_id", "entity", "landed_at")
    loads = load_audit.withColumnRenamed("table_name", "entity")
    latency = floor(seconds_between("landed_at", "loaded_at"))
    file_loads = join_as_of(
        files, loads, ["entity"], "landed_at", _LOAD_ORDER, looks_ahead=True
    )
    return file_loads.select(
        "file_id", "entity", "run_id", "loaded_at", latency.alias("wait_seconds")
    )


def _distinct_audit_entries(load_audit: DataFrame) -> DataFrame:
    return load_audit.select(*_AUDIT_COLUMNS).distinct()


def _median(sorted_values: Column) -> Column:
    count = size(sorted_values)
    lower, upper = (
        get(sorted_values, floor(n / 2).cast("int")) for n in (count - 1, count)
    )
    return (lower.cast("double") + upper) / 2
