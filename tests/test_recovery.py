"""Test that the deliveries load produces the same rows after its shuffle output is lost."""

from stumpline.plans.loading.queries import clean_deliveries
from tests.outages import assert_deterministic_on_recompute
from tests.support import LARGE_DATA_CONF, configured


def test_over_totals_are_deterministic_on_recompute(spark, sample_dir):
    with configured(spark, LARGE_DATA_CONF):
        balls_df = clean_deliveries(spark, sample_dir)
        assert_deterministic_on_recompute(balls_df.select("record_id", "runs_per_over"))
