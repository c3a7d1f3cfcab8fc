"""Streaming monitors for the pipeline run history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, timestamp_add, when
from pyspark.sql.streaming import StreamingQuery

from stumpline.operators.compaction import compact_now_and_then
from stumpline.operators.joins import interval_join
from stumpline.operators.merge import IS_STORED, merge_into, range_buckets
from stumpline.plans.loading.history import Run
from stumpline.plans.monitoring.runs import (
    FAILED,
    SUCCESS,
    in_state,
    get_load_tasks,
    build_subject,
)
from stumpline.sources.schemas import RUN_KEY
from stumpline.sources.tables import Partitioning
from stumpline.sources.warehouse import Warehouse
from stumpline.streaming.runner import StreamRunner

ALERT_OUTBOX = "alert_outbox"
LOAD_EVENTS = "load_events"
LOAD_CONFIRMATIONS = "load_confirmations"
RUNS_PER_BUCKET = 262_144

_LOAD_KEY = ["run_id", "table_name"]
_ALERT_SCHEMA = (
    "dag_id string, run_id bigint, kind string, subject string, task_id string"
)


def run_alerts(
    task_runs: DataFrame, task_tables: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Append an alert to ``alert_outbox`` for a run's first successful and first failed load.

    A run's tasks can be arbitrarily far apart, so deduplication uses no watermark. The state store
    retains every alert key, which is at most two small keys per run.
    """
    succeeded = in_state(SUCCESS)
    alerts_df = (
        get_load_tasks(
            task_runs.filter(col("state").isin(SUCCESS, FAILED)), task_tables
        )
        .select(
            *RUN_KEY,
            when(succeeded, "success").otherwise("failure").alias("kind"),
            when(succeeded, build_subject(SUCCESS))
            .otherwise(build_subject(FAILED))
            .alias("subject"),
            "task_id",
        )
        .dropDuplicates([*RUN_KEY, "kind"])
    )
    return runner.to_folder(alerts_df, ALERT_OUTBOX)


def read_alerts(warehouse: Warehouse) -> DataFrame:
    """Read all alerts that :func:`run_alerts` has committed to the outbox."""
    return warehouse.spark.read.schema(_ALERT_SCHEMA).parquet(
        warehouse.path(ALERT_OUTBOX)
    )


def by_run(bucket_width: int = RUNS_PER_BUCKET) -> Partitioning:
    """Return a partition spec that buckets rows by ``run_id`` range."""
    return range_buckets(col("run_id"), bucket_width)


def confirm_loads(
    task_runs: DataFrame,
    load_audit: DataFrame,
    task_tables: DataFrame,
    runner: StreamRunner,
    grace_seconds: int = 300,
    bucket_width: int = RUNS_PER_BUCKET,
) -> StreamingQuery:
    """Reconcile successful loads with audit entries and upsert to ``load_confirmations``.

    Either side may arrive first, with unbounded delay. A stream-stream outer join could only emit
    an unconfirmed load by evicting it from state, so both sides are stored in one events table.
    Each batch writes its new events and the confirmation status of the affected loads.
    """
    events_table = runner.warehouse.table(LOAD_EVENTS, by_run(bucket_width))
    confirmations_table = runner.warehouse.table(LOAD_CONFIRMATIONS)

    def reconcile_batch(events_df: DataFrame, batch: Run) -> None:
        def get_new_events(df: DataFrame) -> DataFrame:
            deduped_df = df.groupBy(*events_df.columns).agg(
                bool_or(IS_STORED).alias(IS_STORED)
            )
            return deduped_df.filter(~col(IS_STORED))

        merged = merge_into(
            events_table,
            events_df,
            events_df.columns,
            get_new_events,
            batch.name,
            within=_LOAD_KEY,
        )
        confirmations_df = _build_confirmations(merged.after(_LOAD_KEY), grace_seconds)
        confirmations_table.upsert(
            confirmations_df, [*RUN_KEY, "table_name"], batch.name
        )
        compact_now_and_then(confirmations_table)

    loads_df = get_load_tasks(task_runs.filter(in_state(SUCCESS)), task_tables).select(
        *RUN_KEY, "task_id", "table_name", "start_date", "end_date"
    )
    combined_df = loads_df.unionByName(load_audit, allowMissingColumns=True)
    return runner.for_each_batch(combined_df, LOAD_CONFIRMATIONS, reconcile_batch)


def _build_confirmations(events_df: DataFrame, grace_seconds: int) -> DataFrame:
    task_key = [*RUN_KEY, "task_id"]
    deadline = timestamp_add("SECOND", lit(grace_seconds), "end_date").alias("deadline")
    tasks_df = events_df.dropna(subset="task_id").select(
        *task_key, "table_name", "start_date", deadline
    )
    audit_df = events_df.dropna(subset="loaded_at").select(
        *_LOAD_KEY, "loaded_at", "inserted_rows"
    )
    confirmed_df = interval_join(
        tasks_df, audit_df, _LOAD_KEY, "start_date", "deadline", "loaded_at"
    )
    unconfirmed_df = tasks_df.join(
        confirmed_df.select(task_key).distinct(), task_key, "left_anti"
    )
    return confirmed_df.unionByName(unconfirmed_df, allowMissingColumns=True).select(
        *RUN_KEY,
        "table_name",
        "loaded_at",
        "inserted_rows",
        col("loaded_at").isNotNull().alias("confirmed"),
    )
