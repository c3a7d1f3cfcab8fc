"""Tests for the reads and computation performed by run reports."""

from pathlib import Path
from unittest import mock

import pytest
from tests.support import values, write_text


def spy_on(target, name):
    return mock.patch.object(
        target, name, autospec=True, side_effect=getattr(target, name)
    )


def test_count_for_committed_batch_is_recomputed_after_table_changes(spark, warehouse):
    warehouse.append("numbers", spark.range(5), "first")
    warehouse.append("numbers", spark.range(3), "second")
    assert [warehouse.count("numbers", b) for b in ("first", "second", "unknown")] == [
        8,
        8,
        8,
    ]
    warehouse.table("numbers").replace(spark.range(2))
    assert warehouse.count("numbers", "second") == 2


def test_count_excludes_rows_superseded_by_upsert(spark, warehouse):
    warehouse.table("numbers").upsert(spark.range(5), ["id"], "first")
    warehouse.table("numbers").upsert(spark.range(3, 6), ["id"], "second")
    assert warehouse.count("numbers", "second") == 6


def test_count_fails_when_earlier_batch_is_corrupt(spark, warehouse):
    for batch_id in ("first", "second"):
        warehouse.append("numbers", spark.range(5), batch_id)
    # Deliberately corrupt the first batch's Parquet files.
    for file in Path(warehouse.path("numbers"), "version=1").rglob("*.parquet"):
        file.write_text("not a table")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.count("numbers", "second")
