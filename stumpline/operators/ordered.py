"""Running aggregates, sliding windows and as-of joins over groups too large for one task.

An ordered window processes each key in a single task. That fails for low-cardinality or skewed
keys, such as a history with three table names or a team that plays in every third match. Here a
key's rows are range-partitioned into spans of similar size, each span is processed independently,
and partial aggregates propagate values across span boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)

from stumpline.functions import ColumnOrName
from stumpline.operators.joins import lookup
from stumpline.sources.workspace import checkpoint_df

_SPAN = "_span"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the rows preceding or following the current row.

    ``merge`` combines two partial aggregates, either of which may be null.
    """

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]
    includes_row: bool = False
    looks_ahead: bool = False

    def within(self, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        """Return the aggregate as a window expression partitioned by ``keys``."""
        window = _running_window(keys, order_by, self.looks_ahead, self.includes_row)
        return self.aggregate(self.value).over(window)


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the cumulative sum, including the current row. Nulls count as 0."""
    return RunningAggregate(value, F.sum, _null_safe_add, includes_row=True)


def sum_after(value: ColumnOrName) -> RunningAggregate:
    """Return the sum over the following rows. Nulls count as 0."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def row_position() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def min_before(value: ColumnOrName) -> RunningAggregate:
    """Return the minimum over the preceding rows."""
    return RunningAggregate(value, F.min, least)


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum over the preceding rows.

    For a struct that starts with the ordering columns, this is the previous row.
    """
    return RunningAggregate(value, F.max, greatest)


def min_after(value: ColumnOrName) -> RunningAggregate:
    """Return the minimum over the following rows.

    For a struct that starts with the ordering columns, this is the next row.
    """
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    split_groups: bool = True,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, grouped by ``keys`` and ordered by ``order_by``.

    ``order_by`` must be unique within a group. Null keys form groups. Disable ``split_groups`` to
    use a plain window when the groups are known to be small.
    """
    if split_groups:
        return _running_in_spans(rows, keys, order_by, aggregates)
    return rows.withColumns(
        {
            name: agg.merge(lit(None), agg.within(keys, order_by))
            for name, agg in aggregates.items()
        }
    )


def with_previous_values(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: str,
    window_size: int,
    out: str,
    block_size: int = 4096,
) -> DataFrame:
    """Add ``out``, an array of each non-null ``value`` in the preceding ``window_size`` rows.

    ``position_col`` must number a group's rows without gaps, as :func:`row_position` does. Rows are
    processed in blocks, and each block's trailing rows are replicated to the next as lookback.
    """
    own_block = floor(col(position_col) / block_size)
    last_block = floor((col(position_col) + window_size) / block_size)
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_col)
        .rowsBetween(-window_size, -1)
    )
    return (
        rows.withColumn("_block", explode(sequence(own_block, last_block)))
        .withColumn(out, collect_list(value).over(window))
        .filter(col("_block") == own_block)
        .drop("_block")
    )


def join_as_of(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_order: Sequence[str],
    looks_ahead: bool = False,
) -> DataFrame:
    """Left-join each row to the latest event with the same key at or before its ``time_col``.

    With ``looks_ahead``, match the earliest event at or after that time. ``event_order`` lists the
    event's time column followed by any tie-breakers; these are the columns added. Rows and events
    are unioned into one timeline, which avoids a many-to-many join.
    """
    nearest_agg, running_agg = (
        (F.min, min_after) if looks_ahead else (F.max, max_before)
    )
    event = struct(*event_order).alias("_event")
    timeline = (
        events.select(*keys, col(event_order[0]).alias(time_col), event)
        .unionByName(rows.select(*keys, time_col), allowMissingColumns=True)
        .filter(col(time_col).isNotNull())
        .groupBy(*keys, time_col)
        .agg(nearest_agg("_event").alias("_event"))
    )
    matched = with_running_aggregates(
        timeline, keys, [time_col], _other=running_agg("_event")
    ).select(*keys, time_col, coalesce("_event", "_other").alias("_nearest"))
    return lookup(
        rows, matched.select(*keys, time_col, "_nearest.*"), [*keys, time_col]
    )


def _running_in_spans(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give both uses below the same partitions.
    spans = rows.repartitionByRange(*keys, *order_by).withColumn(
        _SPAN, spark_partition_id()
    )
    spans = checkpoint_df(spans)

    partial_aggs = spans.groupBy(*keys, _SPAN).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    local_cols, carry_cols, merged_cols = {}, {}, {}
    for name, agg in aggregates.items():
        cross_span_window = _running_window(
            keys, [_SPAN], agg.looks_ahead, includes_row=False
        )
        local_cols[name] = agg.within([*keys, _SPAN], order_by)
        carry_cols[f"_carried_{name}"] = agg.aggregate(name).over(cross_span_window)
        merged_cols[name] = agg.merge(col(f"_carried_{name}"), col(name))

    # At most two rows per partition, since only a span's first and last key can cross a boundary.
    carryover = (
        partial_aggs.withColumns(
            {**carry_cols, "_spans": count("*").over(Window.partitionBy(*keys))}
        )
        .filter(col("_spans") > 1)
        .select(*keys, _SPAN, *carry_cols)
    )
    joined = lookup(spans.withColumns(local_cols), broadcast(carryover), [*keys, _SPAN])
    return joined.withColumns(merged_cols).drop(_SPAN, *carry_cols)


def _null_safe_add(one: Column, other: Column) -> Column:
    return zeroifnull(one) + zeroifnull(other)


def _running_window(
    keys: Sequence[str], order_by: Sequence[str], looks_ahead: bool, includes_row: bool
) -> WindowSpec:
    # Reverse the sort to look ahead: Spark takes quadratic time over UNBOUNDED FOLLOWING frames.
    direction = desc if looks_ahead else asc
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, 0 if includes_row else -1)
    )
