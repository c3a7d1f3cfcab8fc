"""Repair serving tables affected by reruns, corrections and malformed dates."""

from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    lpad,
    row_number,
    year,
    zeroifnull,
)

from stumpline.functions.times import parse_day
from stumpline.operators.cleaning import flag_equals
from stumpline.operators.latest import latest_per_key
from stumpline.operators.skew import apply_per_key
from stumpline.plans.loading.feeds import MATCHES, empty_strings_to_null, clean_matches
from stumpline.plans.maintenance.overs import retotalled, per_over_window
from stumpline.sources.datasets import create_local_df
from stumpline.sources.schemas import OVER_KEY
from stumpline.sources.warehouse import Warehouse

REPAIR_LOG = "repair_log"

_REPAIR_LOG_SCHEMA = (
    "table_name string, rows_before bigint, rows_after bigint, repaired_at timestamp"
)
_DEDUP_KEY = (*OVER_KEY, "record_id")
_IS_FULL_ROW_COL = "_is_whole"


def repair_doubled_table(warehouse: Warehouse, table: str = "deliveries") -> DataFrame:
    """Deduplicate a ball table by record and recompute the over totals inflated by duplicates.

    The table is replaced atomically, and its row counts are appended to ``repair_log``. Each row
    includes ``copies_removed`` and ``old_runs_per_over``. Returns the repaired table.
    """
    if warehouse.derived_columns(table).latest().number:
        raise ValueError(
            f"A stream keeps the totals of {table}, and it would undo the repair"
        )
    target_table = warehouse.table(table)
    base_version = target_table.latest()
    original_df = target_table.read(version=base_version)
    rows_before, rows_with_id = original_df.agg(count("*"), count("record_id")).first()
    if rows_with_id < rows_before:
        raise ValueError(
            f"{table} has rows without a record_id, whose copies can't be recognised"
        )
    pruned_df = _prune_redundant_parts(target_table.in_parts(base_version))
    repaired_version = target_table.replace(
        retotalled(pruned_df, _deduplicate_records), based_on=base_version
    )

    entry = (
        table,
        rows_before,
        repaired_version.rows_written,
        datetime.now(timezone.utc),
    )
    log_df = create_local_df(warehouse.spark, [entry], _REPAIR_LOG_SCHEMA)
    warehouse.journal(REPAIR_LOG).append(log_df, f"{table}-{repaired_version.number}")
    return target_table.read(version=repaired_version)


def reload_season(matches: DataFrame, warehouse: Warehouse, season: str) -> DataFrame:
    """Overwrite one season of the serving table using the latest raw record for each match.

    Only that season's partition is rewritten. Returns the full table.
    """
    table = warehouse.table(MATCHES.table, MATCHES.layout())
    season_df = create_local_df(warehouse.spark, [(season,)], "season string")
    partitions = [season_df.select(table.partitioning.value).first()[0]]

    in_season = col("season").eqNullSafe(season)
    corrected = clean_matches(
        empty_strings_to_null(latest_per_key(matches, ["id"]))
    ).filter(in_season)
    base_version = table.latest()
    other_season_rows = table.read(partitions, base_version).filter(~in_season)
    partition_rows = other_season_rows.unionByName(corrected, allowMissingColumns=True)
    return table.read(
        version=table.replace(partition_rows, partitions, based_on=base_version)
    )


def repair_match_dates(matches: DataFrame) -> DataFrame:
    """Derive season and rain flag from trimmed, parsed values and flag mismatches with the load."""
    records = matches.select("record_id", "id", *MATCHES.required).distinct()
    loaded = clean_matches(empty_strings_to_null(records)).withColumnsRenamed(
        {"season": "sliced_season", "rained": "loaded_flag"}
    )
    padded_season = lpad(col("season").cast("string"), 4, "0")
    return (
        flag_equals(loaded)
        .withColumn("match_day", parse_day("date"))
        .withColumn("season", year("match_day"))
        .select(
            "record_id",
            "id",
            "match_day",
            "season",
            "rained",
            "sliced_season",
            coalesce(padded_season != col("sliced_season"), lit(False)).alias(
                "season_differs"
            ),
            (col("rained").isNotNull() & col("loaded_flag").isNull()).alias(
                "rain_differs"
            ),
        )
    )


def _prune_redundant_parts(parts: list[DataFrame]) -> DataFrame:
    """Union all parts, selecting only the key columns from parts that add no new records.

    Those rows are only counted as duplicates, so their other columns need not be read or shuffled.
    """
    required_indices = _find_parts_with_new_records(parts) if len(parts) > 1 else {0}
    flagged_parts = (
        (part if i in required_indices else part.select(*_DEDUP_KEY)).withColumn(
            _IS_FULL_ROW_COL, lit(i in required_indices)
        )
        for i, part in enumerate(parts)
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), flagged_parts
    )


def _find_parts_with_new_records(parts: list[DataFrame]) -> set[int]:
    """Return the indices of the first part and of any part with records not in an earlier one."""

    def find_first_part(df: DataFrame, _: bool) -> DataFrame:
        return df.groupBy("_match", *_DEDUP_KEY).agg(F.min("_part").alias("_part"))

    match_key = zeroifnull("match_id").alias("_match")
    indexed_parts = (
        part.select(*_DEDUP_KEY, match_key, lit(i).alias("_part"))
        for i, part in enumerate(parts)
    )
    first_occurrences = apply_per_key(
        reduce(DataFrame.union, indexed_parts), "_match", find_first_part
    )
    return {0, *(i for (i,) in first_occurrences.select("_part").distinct().collect())}


def _deduplicate_records(rows: DataFrame, hot: bool) -> DataFrame:
    if hot:
        duplicate_counts = rows.groupBy("record_id").agg(
            (count("*") - 1).alias("copies_removed")
        )
        deduplicated = latest_per_key(rows.filter(_IS_FULL_ROW_COL), ["record_id"])
        return deduplicated.drop("copies_removed", _IS_FULL_ROW_COL).join(
            duplicate_counts, "record_id"
        )
    record_window = per_over_window("record_id").orderBy(_IS_FULL_ROW_COL)
    window_columns = {
        "copies_removed": row_number().over(record_window).cast("bigint") - 1,
        "_is_last": lead("record_id").over(record_window).isNull(),
    }
    return (
        rows.withColumns(window_columns)
        .filter("_is_last")
        .drop("_is_last", _IS_FULL_ROW_COL)
    )
