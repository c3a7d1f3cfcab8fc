"""Simulate executor loss by discarding a query's shuffle output."""

from collections import Counter


def assert_deterministic_on_recompute(df):
    """Assert that the same plan returns the same rows after all shuffle output is lost.

    Unregistering the output forces Spark to recompute the stages that wrote it.
    """
    spark_env = df.sparkSession.sparkContext._jsc.sc().env()
    expected = Counter(map(repr, df.collect()))
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(map(repr, df.collect())) == expected
