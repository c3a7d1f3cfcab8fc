"""Persist intermediate results to shared storage so that they survive executor loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    A cluster must name one. A local session that doesn't gets a folder in its Spark SQL warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage, for results that are read repeatedly."""
    spark = df.sparkSession
    checkpoint_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def materialised(df: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to Parquet and reading it back.

    Use this instead of :func:`checkpoint_df` in iterative algorithms. A checkpoint inherits its
    plan's size estimate, which multiplies with every join of every iteration. Parquet files report
    their actual size, so Spark can choose the right join strategy.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "step")
    df.write.parquet(scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)
