"""Tests for repair costs: which duplicates must be processed with all of their columns."""

from unittest import mock

import pytest

from stumpline.plans.loading.feeds import DELIVERIES
from stumpline.plans.maintenance import overs, repairs
from stumpline.sources import schemas
from tests.support import row_multiset, make_feed_df, values


@pytest.mark.parametrize("hot_rows", [0, overs.HOT_KEY_ROWS])
def test_repair_counts_duplicate_only_batch_without_payload_columns(
    spark, warehouse, monkeypatch, hot_rows
):
    monkeypatch.setattr(overs, "HOT_KEY_ROWS", hot_rows)
    for batch_id, record_ids in {"a": [1, 2], "b": [2, 3], "c": [1, 3, 3]}.items():
        balls = [
            {"record_id": n, "batter": f"Bat {n}", "total_runs": n} for n in record_ids
        ]
        loaded_df = DELIVERIES.clean(make_feed_df(spark, schemas.DELIVERIES, balls))
        warehouse.append("deliveries", loaded_df, batch_id)
    with mock.patch.object(
        repairs, "retotalled", wraps=overs.retotalled
    ) as retotalled_spy:
        repaired_df = repairs.repair_doubled_table(warehouse)

    assert values(
        repaired_df, "batter", "copies_removed", "runs_per_over"
    ) == row_multiset(("Bat 1", 1, 6), ("Bat 2", 1, 6), ("Bat 3", 2, 6))
    assert repaired_df.columns == [
        *loaded_df.columns,
        "old_runs_per_over",
        "copies_removed",
    ]
    assert values(retotalled_spy.call_args.args[0], "batter")[(None,)] == 3


def test_in_parts_combines_batches_to_limit_part_count(spark, warehouse):
    table = warehouse.table("numbers")
    for number in range(3):
        table.append(spark.range(number, number + 1), str(number))
    parts = table.in_parts(table.latest(), most=2)
    assert [values(part) for part in parts] == [
        row_multiset((0,), (1,)),
        row_multiset((2,)),
    ]
