"""Tests for the shuffle and storage costs of loading deliveries."""

from stumpline.operators.totals import with_group_total
from stumpline.sources.datasets import create_local_df
from tests.support import LARGE_DATA_CONF, row_multiset, configured, values


def test_overs_of_same_innings_share_a_partition(spark):
    balls_df = spark.range(1200).selectExpr(
        "id DIV 120 AS inning", "id % 20 AS over", "1 AS runs"
    )
    with configured(spark, LARGE_DATA_CONF):
        totals_df = with_group_total(balls_df, ["inning", "over"], "runs", "total")
        rows = totals_df.selectExpr("inning", "total", "spark_partition_id()").collect()
    assert {row.total for row in rows} == {6}
    assert len(set(rows)) == 10


def test_adjacent_group_keys_are_aggregated_separately(spark):
    overs = [None, 0, 1, -1, 63, 64, -64, -65, 2**63 - 1, -(2**63)]
    balls = [(over, runs) for runs, over in enumerate(overs)] * 2
    balls_df = create_local_df(spark, balls, "`o.ver` bigint, runs int")
    totals_df = with_group_total(balls_df, ["o.ver"], "runs", "to.tal")
    assert totals_df.columns == ["o.ver", "runs", "to.tal"]
    assert values(totals_df) == row_multiset(
        *((over, runs, 2 * runs) for over, runs in balls)
    )


def test_serving_tables_use_zstd_compression(spark, warehouse):
    warehouse.append("numbers", spark.range(100), "first")
    files = warehouse.read("numbers").inputFiles()
    assert {file.split(".")[-2] for file in files} == {"zstd"}
