"""Run the corpus operators with their default settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic) for a subset of documents, and ``embeddings`` (vec_id, embedding), each stored as
``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    octet_length,
)

from stumpline.llm.columns import text_or_empty
from stumpline.llm.language import fit_language_model, with_language
from stumpline.llm.mixing import assign_cyclic_weights, with_mix_copies
from stumpline.llm.packing import pack_documents
from stumpline.llm.quality_classifier import fit_quality_model, with_quality
from stumpline.llm.quality_rules import BASE_RULES, with_rule_verdict
from stumpline.llm.sharding import with_shards
from stumpline.llm.similarity_join import jaccard_join
from stumpline.llm.token_counts import with_prefix_tokens
from stumpline.llm.toxicity import fit_toxicity_chain, with_toxicity
from stumpline.llm.vector_search import quantise, top_inner_products
from stumpline.sources.datasets import read_table_all_columns

SOURCE_WEIGHTS = (1, 2, 3)
TOKEN_LIMIT = 2048
SHARDS = 8


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. A quarter is held out of training to measure accuracy."""
    documents, labels = (
        read_table_all_columns(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    held_out = _in_fold(2, of=4)
    scored = with_quality(
        documents, fit_quality_model(documents, labels.filter(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A fifth is held out of training to measure accuracy."""
    documents = read_table_all_columns(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions = with_language(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of similar documents."""
    return jaccard_join(read_table_all_columns(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return each piece's location."""
    return piece_manifest(
        pack_documents(read_table_all_columns(spark, data_dir, "documents"))
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's bytes and tokens, and flag those above 2,048 tokens."""
    return with_prefix_tokens(
        read_table_all_columns(spark, data_dir, "documents")
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards of equal byte size and return their assignments.

    ``law`` names the metric used to balance the shards. ``grown_shard`` is null because adding a
    shard moves every boundary, so no stable assignment can be guaranteed.
    """
    documents = read_table_all_columns(spark, data_dir, "documents")
    return with_shards(documents, SHARDS).select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules and return each document's main counts and failed rules."""
    base_rule_names = lit([rule.name for rule in BASE_RULES])
    return with_rule_verdict(
        read_table_all_columns(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 and count the words each document contributes."""
    documents = read_table_all_columns(spark, data_dir, "documents")
    mixed = with_mix_copies(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))
    sampled_words = col("size") * col("copies")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words.alias("taken")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for threats, profanity, insults, contempt and overall toxicity."""
    documents, labels = (
        read_table_all_columns(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    chain = fit_toxicity_chain(documents, labels)
    return with_toxicity(documents.select("doc_id", "text"), chain).drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the five others with the highest inner product."""
    embeddings = read_table_all_columns(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding").alias("vector"))
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def piece_manifest(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with their token ids replaced by a checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
