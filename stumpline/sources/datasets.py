"""Read and write a data directory's Parquet tables, and build small DataFrames from Python rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stumpline.sources.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_table_all_columns(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Like :func:`read_table`, but keep undeclared columns. Schema inference runs a Spark job."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables from a data directory, in the given order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def write_table(df: DataFrame, data_dir: str, table_name: str) -> None:
    """Write a table to a data directory, failing if the table already exists."""
    df.write.parquet(f"{data_dir}/{table_name}.parquet")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation: its size is known, with no Python worker needed."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
