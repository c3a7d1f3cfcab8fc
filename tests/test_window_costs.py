"""Tests for the per-record processing cost of the scoring windows stream."""

from stumpline.sources import schemas
from stumpline.streaming import windows
from stumpline.streaming.runner import StreamRunner, watch_folder
from tests.support import timestamp_at, with_record_metadata, values, write_rows


def test_aggregates_by_bucket_without_counting_state_rows(
    spark, warehouse, tmp_path, capsys
):
    balls = with_record_metadata([{"bowled_at": timestamp_at(0), "total_runs": 2}] * 50)
    write_rows(tmp_path / "balls" / "a.parquet", schemas.DELIVERIES, balls * 2)
    stream = watch_folder(spark, str(tmp_path / "balls"), schemas.DELIVERIES)
    query = windows.scoring_windows(stream, StreamRunner(warehouse))
    query.awaitTermination()
    query.explain()

    assert values(warehouse.read(windows.SCORING_WINDOWS), "balls", "runs") == {
        (50, 100): 3
    }
    assert "hashpartitioning(FLOOR(" in capsys.readouterr().out
    assert all(state.numRowsTotal <= 0 for state in query.lastProgress.stateOperators)
