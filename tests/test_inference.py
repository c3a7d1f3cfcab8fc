"""Tests for CSV schema inference."""

from unittest import mock

from stumpline.sources import csv_files
from tests.support import get_executed_plan, write_text


def test_full_scan_widens_types_and_skips_known_string_columns(spark, tmp_path):
    preview_lines = ["1,1,1,,x,999999999,2022-03-01"] * csv_files.PREVIEW_ROWS
    last_line = "2147483648,1.5,NA,7,1,-2147483648,2022-03-01T12:00:00Z"
    source = write_text(
        tmp_path / "a.csv", "\n".join(["a,b,c,d,e,f,g", *preview_lines, last_line])
    )
    with mock.patch.object(
        csv_files, "_column_types", wraps=csv_files._column_types
    ) as column_types_spy:
        dtypes = [dtype for _, dtype in csv_files.read_csv(spark, source).dtypes]
    assert dtypes == ["bigint", "double", "string", "int", "string", "int", "timestamp"]
    assert column_types_spy.call_args.args[1] == list("abcdfg")


def test_preview_avoids_shuffle(spark):
    raw_df = spark.range(0, 8 * csv_files.PREVIEW_ROWS, 1, 8).selectExpr(
        "string(id) AS id"
    )
    with mock.patch.object(
        csv_files, "_column_types", wraps=csv_files._column_types
    ) as column_types_spy:
        assert csv_files.infer_schema(raw_df).simpleString() == "struct<id:int>"
    preview_df = column_types_spy.call_args_list[0].args[0]
    assert "Exchange" not in get_executed_plan(preview_df.groupBy("id").count())


def test_inference_handles_empty_files_and_files_beyond_preview(spark, tmp_path):
    def infer_dtypes():
        return [dtype for _, dtype in csv_files.read_csv(spark, str(tmp_path)).dtypes]

    write_text(tmp_path / "empty.csv", "a,b,c,d\n")
    assert infer_dtypes() == ["string"] * 4
    write_text(
        tmp_path / "large.csv", "a,b,c,d\n" + "1,1,,\n" * 2 * csv_files.PREVIEW_ROWS
    )
    write_text(tmp_path / "small.csv", "a,b,c,d\n,,,\nNA,1.5,7,\n")
    assert infer_dtypes() == ["string", "double", "int", "string"]
