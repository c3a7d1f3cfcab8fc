"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. Its result is
materialised to shared storage, so losing an executor only recomputes tasks from one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from stumpline.llm.language import drop_unidentified, fit_language_model
from stumpline.llm.mixing import assign_cyclic_weights, mix_sources
from stumpline.llm.packing import pack_documents
from stumpline.llm.quality_classifier import drop_low_quality, fit_quality_model
from stumpline.llm.queries import SOURCE_WEIGHTS
from stumpline.llm.similarity_join import drop_near_duplicates
from stumpline.sources.datasets import read_table_all_columns
from stumpline.sources.workspace import materialised


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table_all_columns(spark, sf_dir, "labels"))
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that match none of the languages labelled in the corpus."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every document copy into chunks with token ids, checksum and position."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return one row per packed chunk.

    The first stage drops null and blank texts, and the third drops duplicate rows. Extra columns
    pass through until packing. If a stage filters out every row, the result is empty.
    """
    docs = read_table_all_columns(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialised(stage(spark, docs, sf_dir))
    return docs
