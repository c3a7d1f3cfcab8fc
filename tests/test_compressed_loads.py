"""Tests for loading compressed CSV files."""

from stumpline.plans.loading.feeds import DELIVERIES
from stumpline.sources.csv_files import read_csv, write_csv
from tests.support import get_executed_plan, values


def test_totals_from_compressed_files_are_not_broadcast(spark, tmp_path):
    columns = (
        "id DIV 120 AS match_id",
        "1 AS inning",
        "id % 20 AS over",
        "1 AS total_runs",
    )
    input_dir = str(tmp_path / "balls")
    write_csv(spark.range(1200).selectExpr(*columns), input_dir, compression="gzip")
    cleaned_df = DELIVERIES.clean(read_csv(spark, input_dir, schema=DELIVERIES.schema))
    assert "Broadcast" not in get_executed_plan(cleaned_df)
    assert values(cleaned_df, "runs_per_over") == {(6,): 1200}
