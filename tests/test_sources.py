"""Tests for CSV files, stored tables, the SQL database and the shared folder."""

from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from stumpline.operators.merge import IS_STORED, merge_into, range_buckets
from stumpline.plans.loading.feeds import FEEDS, empty_strings_to_null
from stumpline.sources import filesystem, schemas, tables, workspace
from stumpline.sources.csv_files import read_csv, write_csv
from stumpline.sources.datasets import read_table, create_local_df
from stumpline.sources.text_files import landing_files, read_whole_files
from stumpline.sources.warehouse import Warehouse
from tests.support import (
    timestamp_at,
    row_multiset,
    crashing,
    snapshot_files,
    values,
    write_text,
)


@pytest.fixture(params=["warehouse", "database"])
def store(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def people(spark):
    return create_local_df(
        spark, [(1, " Żo "), (2, ""), (None, None)], "id bigint, name string"
    )


@pytest.fixture
def by_tens(warehouse):
    return warehouse.table("numbers", range_buckets(col("id"), 10))


def make_failing_df(spark):
    name = when(col("id") == 99, raise_error(lit("simulated"))).otherwise("x")
    return spark.range(0, 100, numPartitions=4).withColumn("name", name)


@pytest.mark.parametrize("table", FEEDS)
def test_csv_round_trip(spark, odd_dir, tmp_path, table):
    source_df = read_table(spark, odd_dir, f"{table}_raw")
    folder = str(tmp_path / "csv")
    write_csv(source_df, folder)
    result_df = read_csv(spark, folder, schema=source_df.schema)
    assert values(result_df) == values(empty_strings_to_null(source_df))


def test_schema_types_are_applied_by_column_name(spark, tmp_path):
    file = write_text(tmp_path / "a.csv", "caps;average;player_id\n 7;1.5;3\n")
    df = read_csv(spark, file, sep=";", schema=schemas.PLAYERS)
    assert df.dtypes == [
        ("caps", "string"),
        ("average", "string"),
        ("player_id", "bigint"),
    ]
    assert values(df) == row_multiset((" 7", "1.5", 3))


def test_padded_numbers_are_parsed_with_explicit_schema(spark, tmp_path):
    file = write_text(tmp_path / "a.csv", "player_id,strike_rate\n 7 , 1.5 \nNA,NA\n")
    assert values(read_csv(spark, file, schema=schemas.PLAYERS)) == row_multiset(
        (7, 1.5), (None, None)
    )


def test_byte_order_mark_is_stripped_from_landing_files(spark, tmp_path):
    write_text(tmp_path / "players" / "a.csv", "\N{BYTE ORDER MARK}name\nBo")
    assert values(landing_files(spark, str(tmp_path)), "content") == row_multiset(
        ("name\nBo",)
    )


def test_read_whole_files_returns_every_file_unchanged(spark, tmp_path):
    files = {
        "/a 05:06+00%41.log": "\N{BYTE ORDER MARK}é\r\n",
        "/_in/.empty": "",
        "/b.gz": "text",
    }
    for name, content in files.items():
        write_text(tmp_path / "odd 1+1%" / name[1:], content)
    files_df = read_whole_files(spark, str(tmp_path / "odd 1+1%"))
    expected = (
        (name, len(content.encode()), content) for name, content in files.items()
    )
    assert values(files_df, "name", "size_bytes", "content") == row_multiset(*expected)


def test_schema_inference_picks_first_type_matching_all_values(spark, tmp_path):
    columns = [
        ("int", "+7", ""),
        ("bigint", "1", "2147483648"),
        ("double", " 1", "NaN"),
        ("double", "9223372036854775808", "-Infinity"),
        ("boolean", "true", "FALSE"),
        ("date", "2022-03-01", ""),
        ("timestamp", "2022-03-01", "2022-03-01T12:00:00.000001Z"),
        ("string", "2022", "2022-03-01"),
        ("string", "12d", "1"),
        ("string", "", ""),
    ]
    expected_types, *rows = zip(*columns, strict=True)
    file = write_text(
        tmp_path / "a.csv", "\n".join(map(",".join, ["abcdefghij", *rows]))
    )
    df = read_csv(spark, file)
    assert tuple(dtype for _, dtype in df.dtypes) == expected_types
    non_null_mask = [[value is not None for value in row] for row in df.collect()]
    assert non_null_mask == [[cell != "" for cell in row] for row in rows]


def test_read_csv_accepts_custom_timestamp_format(spark, tmp_path):
    file = write_text(tmp_path / "a.csv", "sent_at\n01/03/2022 at 12:00Z")
    df = read_csv(
        spark, file, schema=schemas.PLAYERS, timestampFormat="dd/MM/yyyy 'at' HH:mmX"
    )
    assert values(df) == row_multiset((timestamp_at(0),))


def test_read_csv_infers_types_and_pads_or_truncates_ragged_rows(spark, tmp_path):
    df = read_csv(
        spark, write_text(tmp_path / "a.csv", "a,b,c\n007,1.5,NA,extra\n\n2\n")
    )
    assert df.dtypes == [("a", "int"), ("b", "double"), ("c", "string")]
    assert values(df) == row_multiset((7, 1.5, "NA"), (2, None, None))


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    write_text(tmp_path / "a.csv", "name,team\nBo,Owls\n")
    write_text(tmp_path / "b.csv", "team,name\nOwls,Bo\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path), schema=schemas.PLAYERS).collect()


def test_publish_does_not_overwrite_journal_or_serving_table(warehouse, people):
    warehouse.journal("notices").append(people, "first")
    warehouse.append("people", people, "first")
    for name in ("notices", "people"):
        with pytest.raises(FileExistsError):
            warehouse.publish(name, people)


def test_partition_overwrite_preserves_other_partitions_and_previous_version(
    spark, by_tens
):
    first_version = by_tens.replace(spark.range(30))
    files_before = snapshot_files(by_tens.path)
    by_tens.replace(spark.range(10, 12), partitions=["1", "2"])
    assert values(by_tens.read()) == values(spark.range(12))
    assert values(by_tens.read(version=first_version)) == values(spark.range(30))
    assert files_before.items() <= snapshot_files(by_tens.path).items()

    assert by_tens.superseded_folders(keep=2) == []
    assert [folder[-2:] for folder in by_tens.superseded_folders(keep=1)] == [
        "=1",
        "=2",
    ]


def test_write_based_on_stale_version_is_rejected(spark, by_tens):
    stale_version = by_tens.replace(spark.range(3))
    by_tens.append(spark.range(3, 5), "in between")
    with pytest.raises(FileExistsError):
        by_tens.replace(spark.range(1), ["0"], based_on=stale_version)
    assert values(by_tens.read()) == values(spark.range(5))


def test_concurrent_appends_both_succeed(spark, warehouse):
    table = warehouse.table("numbers")
    original_inserted_count = tables.inserted_count
    table.append(spark.range(1), "first")

    def inject_concurrent_append(df, write):
        with mock.patch.object(tables, "inserted_count", original_inserted_count):
            table.append(spark.range(1, 3), "fast")
        return original_inserted_count(df, write)

    with mock.patch.object(tables, "inserted_count", inject_concurrent_append):
        table.append(spark.range(3, 6), "slow")
    assert values(table.read()) == values(spark.range(6))


def test_write_with_mismatched_partitioning_is_rejected(spark, warehouse, by_tens):
    by_tens.append(spark.range(3), "first")
    with pytest.raises(ValueError, match="partitioned by"):
        warehouse.append("numbers", spark.range(3), "second")


def test_crash_before_commit_leaves_no_table(spark, by_tens):
    with crashing(filesystem, "move"):
        by_tens.append(spark.range(3), "first")
    assert not Path(by_tens.path).exists()
    assert by_tens.append(spark.range(3), "first") == 3


def test_merge_writes_only_changed_rows(spark, by_tens):
    def select_new_rows(df):
        return (
            df.groupBy("id")
            .agg(F.max(IS_STORED).alias(IS_STORED))
            .filter(~col(IS_STORED))
        )

    merge_into(by_tens, spark.range(0, 300, 2), ["id"], select_new_rows, "first")
    for _ in range(2):
        merged = merge_into(by_tens, spark.range(4), ["id"], select_new_rows, "second")
    assert (merged.version.number, merged.version.rows_written, merged.is_repeat) == (
        2,
        2,
        True,
    )
    assert values(merged.changed()) == row_multiset((1,), (3,))
    assert by_tens.read().count() == 152


def test_journal_append_is_idempotent_per_batch(spark, warehouse):
    journal = warehouse.journal("entries")
    one_row_df = spark.range(1)
    assert journal.read(schema=one_row_df.schema).isEmpty()
    for df, batch_id in (
        (one_row_df, "a/b"),
        (spark.range(5), "a/b"),
        (one_row_df, "c"),
    ):
        journal.append(df, batch_id)
    assert (journal.read().count(), journal.read("a/b").count()) == (2, 1)


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert Warehouse(spark).root.startswith(shared_dir)
    assert all(
        shared_dir in file
        for file in workspace.materialised(spark.range(3)).inputFiles()
    )


def test_shared_folder_must_be_configured_on_cluster():
    mock_spark = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(mock_spark)
