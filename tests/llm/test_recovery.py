"""Tests that operators return the same rows when recomputed after losing shuffle output."""

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from stumpline.llm import queries
from tests.outages import assert_deterministic_on_recompute


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, queries.shard_manifest, queries.nearest_vectors]
)
def test_intermediate_and_final_results_are_deterministic(
    spark, sample_dir, monkeypatch, job
):
    original_write = DataFrameWriter.parquet
    written_paths = []

    def write_after_shuffle_loss(writer, path):
        assert_deterministic_on_recompute(writer._df)
        written_paths.append(path)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_shuffle_loss)
    assert_deterministic_on_recompute(job(spark, sample_dir))
    assert written_paths
