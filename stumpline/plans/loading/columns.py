"""Column profiling for loads that use schema inference."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    inline,
    length,
    lit,
    struct,
    try_element_at,
)

from stumpline.functions.text import column_named
from stumpline.plans.loading.feeds import FEEDS
from stumpline.plans.loading.history import Run, read_audit_entries
from stumpline.plans.loading.workflow import Workflow


def column_report(workflow: Workflow, run_id: int) -> DataFrame:
    """Report each serving table column's input type for a run, its stored type and statistics.

    ``filled_rows`` is the non-null count. ``total`` is the sum of integer values or string lengths.
    """
    store = workflow.store or workflow.warehouse
    profiles = reduce(
        DataFrame.union, (_profile_columns(store.read(table), table) for table in FEEDS)
    )
    audit_entries = read_audit_entries(
        workflow.warehouse, Run(workflow.dag_id, run_id), FEEDS
    )
    return profiles.join(audit_entries, "table_name").select(
        "table_name",
        "column_name",
        try_element_at("input_types", "column_name").alias("inferred_type"),
        "stored_type",
        "filled_rows",
        "total",
    )


def _profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Compute statistics for all columns in a single pass."""

    def build_column_stats(name: str, dtype: str) -> Column:
        value = column_named(name)
        amount = {"int": value, "bigint": value, "string": length(value)}.get(
            dtype, lit(None)
        )
        return struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("stored_type"),
            count(value).alias("filled_rows"),
            F.sum(amount.cast("decimal(38,0)")).alias("total"),
        )

    stats = df.agg(
        array(*(build_column_stats(*column) for column in df.dtypes)).alias("entries")
    )
    return stats.select(lit(table).alias("table_name"), inline("entries"))
