"""Tests for the shuffle cost of merging deliveries."""

from unittest import mock

from stumpline.operators import joins, merge
from stumpline.plans.maintenance import upserts
from stumpline.sources import schemas
from stumpline.sources.datasets import create_local_df
from tests.support import row_multiset, make_feed_df, values


def test_prefilter_keeps_all_matching_rows_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_BITS", 256)
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    keys_df = create_local_df(spark, [(None,), (7,), (7,), (-1,)], "key bigint")
    filtered_rows = values(joins.prefilter_by_keys(df, keys_df, ["key"]))
    assert (
        filtered_rows[(None,)] == filtered_rows[(7,)] == 1 and len(filtered_rows) < 50
    )
    int_keys_df = keys_df.selectExpr("int(key) AS key")
    assert values(joins.prefilter_by_keys(df, int_keys_df, ["key"])) >= row_multiset(
        (None,), (7,)
    )


def test_merge_prefilters_deliveries_and_skips_rebalance_for_many_buckets(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(merge, "SMALL_BATCH_ROWS", 0)
    match_ids = range(merge.MAX_FILES_PER_TASK + 1)
    ball = {"inning": 1, "ball": 1, "total_runs": 1}
    batches = {
        "prompt": [
            {**ball, "match_id": n, "over": over} for n in match_ids for over in (0, 1)
        ],
        "late": [{**ball, "match_id": n, "over": 0, "ball": 2} for n in match_ids],
    }
    with (
        mock.patch.object(
            merge, "rebalanced", wraps=merge.rebalanced
        ) as rebalanced_spy,
        mock.patch.object(merge, "lookup", wraps=merge.lookup) as lookup_spy,
    ):
        for batch_id, balls in batches.items():
            batch_df = make_feed_df(spark, schemas.DELIVERIES, balls)
            upserts.merge_deliveries(batch_df, warehouse, batch_id, bucket_width=1)

    assert not rebalanced_spy.called
    assert values(lookup_spy.call_args.args[0], "over") == {(0,): len(match_ids)}
    expected = [("retotalled", 2), ("inserted", 2), ("unchanged", 1)] * len(match_ids)
    assert values(
        upserts.read_ball_changes(warehouse), "change", "runs_per_over"
    ) == row_multiset(*expected)
