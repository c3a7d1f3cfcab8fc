"""Load audit and task history: row counts per load, and the state and log of each attempt."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from stumpline.operators.latest import latest_per_key
from stumpline.plans.loading.feeds import FEEDS
from stumpline.plans.monitoring.runs import with_log_path
from stumpline.sources import schemas
from stumpline.sources.datasets import create_local_df
from stumpline.sources.warehouse import Warehouse

LOAD_AUDIT = "load_audit"
TASK_RUNS = "task_runs"
DEFAULT_WORKFLOW = "main_feed"

_AUDIT_ENTRY_SCHEMA = StructType(
    [
        *schemas.LOAD_AUDIT,
        StructField("job", StringType()),
        StructField("unreadable_cells", LongType()),
        StructField("broken_lines", LongType()),
        StructField("input_types", MapType(StringType(), StringType())),
    ]
)
_ATTEMPT_SCHEMA = StructType(
    [
        *schemas.TASK_RUNS,
        StructField("error", StringType()),
        StructField("log", StringType()),
    ]
)


class Run(NamedTuple):
    """A workflow run or streaming micro-batch. Run numbers are scoped to each ``job``."""

    job: str
    number: int

    @property
    def name(self) -> str:
        """The unique batch name under which this run writes its rows."""
        return f"{self.job}~{self.number}"


class TaskAttempt(NamedTuple):
    """A single load attempt: a ``task_runs`` row plus its error and log text."""

    dag_id: str
    run_id: int
    task_id: str
    state: str
    execution_date: datetime
    try_number: int
    start_date: datetime
    end_date: datetime
    error: str | None
    log: str


def record_load(
    warehouse: Warehouse,
    run: Run,
    table: str,
    inserted_rows: int,
    parse_error_counts: tuple[int | None, int | None] = (None, None),
    input_types: Mapping[str, str] | None = None,
) -> None:
    """Append an audit entry for a load, unless one already exists.

    For CSV input, ``parse_error_counts`` holds the counts of unparseable cells and malformed lines.
    """
    audit_values = (run.number, table, inserted_rows, datetime.now(timezone.utc))
    entry = create_local_df(
        warehouse.spark,
        [(*audit_values, run.job, *parse_error_counts, input_types)],
        _AUDIT_ENTRY_SCHEMA,
    )
    warehouse.journal(LOAD_AUDIT).append(entry, load_batch_name(run, table))


def read_audit_entries(
    warehouse: Warehouse, run: Run, tables: Iterable[str]
) -> DataFrame:
    """Read a run's audit entries for the given tables, without listing other batches."""
    batches = (load_batch_name(run, table) for table in tables)
    return warehouse.journal(LOAD_AUDIT).read(*batches, schema=_AUDIT_ENTRY_SCHEMA)


def load_batch_name(run: Run, table: str) -> str:
    """Return the journal batch name for a run's load of ``table``."""
    return f"{run.name}~{table}"


def attempt_batch_name(run: Run, try_number: int) -> str:
    """Return the batch name for a run's task attempts and reports at ``try_number``."""
    return f"{run.name}~try-{try_number}"


def record_attempts(
    warehouse: Warehouse, attempts: Iterable[TaskAttempt], batch: str
) -> None:
    """Atomically write the task attempts from one try of a run."""
    warehouse.journal(TASK_RUNS).append(
        attempts_to_task_runs(warehouse.spark, attempts).coalesce(1), batch
    )


def get_latest_attempts(warehouse: Warehouse, run: Run) -> dict[str, TaskAttempt]:
    """Return the latest recorded attempt for each of a run's three loads, keyed by task ID."""
    journal = warehouse.journal(TASK_RUNS)
    batches = list(
        takewhile(
            journal.has,
            (attempt_batch_name(run, try_number) for try_number in count(1)),
        )
    )
    rows = (
        journal.read(*batches, schema=_ATTEMPT_SCHEMA).toArrow().to_pylist()
        if batches
        else []
    )
    attempts = sorted(
        (TaskAttempt(**row) for row in rows), key=lambda attempt: attempt.try_number
    )
    return {attempt.task_id: attempt for attempt in attempts}


def attempts_to_task_runs(
    spark: SparkSession, attempts: Iterable[TaskAttempt]
) -> DataFrame:
    """Convert a run's task attempts to a DataFrame."""
    return create_local_df(spark, attempts, _ATTEMPT_SCHEMA)


def attempts_to_log_files(attempts: DataFrame) -> DataFrame:
    """Convert task attempts to ``log_files`` rows, using the log paths that reports expect."""
    logs = with_log_path(attempts).select("log_path", "end_date", "log")
    return logs.toDF(*schemas.LOG_FILES.names)


def build_task_tables(spark: SparkSession) -> DataFrame:
    """Map each task to its target table and that table's position in reports."""
    rows = [
        (feed.task_id, feed.table, position)
        for position, feed in enumerate(FEEDS.values(), start=1)
    ]
    return create_local_df(spark, rows, schemas.TASK_TABLES)


def read_history_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the four monitoring input tables for all runs in a warehouse, keyed by name."""
    attempts = warehouse.journal(TASK_RUNS).read(schema=_ATTEMPT_SCHEMA)
    latest_attempts = latest_per_key(
        attempts, [*schemas.RUN_KEY, "task_id"], "try_number"
    )
    return {
        "task_runs": latest_attempts.select(*schemas.TASK_RUNS.names),
        "task_tables": build_task_tables(warehouse.spark),
        "load_audit": warehouse.journal(LOAD_AUDIT).read(schema=schemas.LOAD_AUDIT),
        "log_files": attempts_to_log_files(latest_attempts),
    }
