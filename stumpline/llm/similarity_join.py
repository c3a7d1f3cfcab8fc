"""Self-join a corpus on the Jaccard similarity of word shingles, using MinHash LSH.

1. Group documents with identical shingle sets into one *node*, so duplicates are only counted.
2. Bucket nodes by LSH band. Text is loaded only for nodes that share a bucket.
3. In large buckets, group nodes close to one centre into a clique, where all pairs must match.
4. Generate the remaining candidate pairs in tiles of bounded size. Compare their signatures
   incrementally and prune pairs that are very unlikely to reach the threshold.
5. Join text only to nodes with a remaining candidate pair, and verify each pair exactly.
6. Aggregate the links (matching pairs) into per-node counts and connected components.

Buckets are never capped and pairs are never shuffled. A clique takes linear time. The rest of a
large bucket takes quadratic time, but that work is distributed across tasks.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from stumpline.llm.batches import apply_text_udf
from stumpline.llm.cliques import count_clique_links, find_cliques
from stumpline.llm.columns import temp_column_name, text_or_empty, with_struct_fields
from stumpline.llm.minhash import SKETCH_SCHEMA, VALUE_BYTES, MinHashScheme
from stumpline.llm.tiles import LINKS_SCHEMA, TILE_KEY, keep_promising, verified_links
from stumpline.operators.components import connected_components, distinct_edges
from stumpline.operators.joins import lookup
from stumpline.operators.ranking import top_n_per_group
from stumpline.sources.workspace import materialised

# Blocks of long texts get fewer rows, so each holds about block_rows times this many shingles.
_SHINGLES_PER_ROW = 1024
# Up to this bucket size, an all-pairs comparison costs no more than clique detection.
_SMALL_BUCKET_NODES = 32


def jaccard_join(
    documents: DataFrame, scheme: MinHashScheme | None = None, block_rows: int = 1024
) -> DataFrame:
    """Cluster similar documents and return ``doc_id``, ``class_id`` and ``n_links`` for each.

    Two documents are linked if their similarity reaches the ``scheme``'s threshold (by default 0.8
    on five-word shingles). There are no false positives, and the false negative rate exactly at
    the threshold is a few per million. ``n_links`` counts a document's links, including those to
    duplicate texts and rows. ``class_id`` is the smallest id in the connected component, and is
    null only if all its ids are null. A text without words has no links.
    """
    sketches, nodes = _cluster_documents(
        documents, scheme or MinHashScheme(), block_rows
    )
    return lookup(sketches.select("doc_id", "digest"), nodes, ["digest"]).select(
        "doc_id",
        coalesce("first.doc_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHashScheme | None = None, block_rows: int = 1024
) -> DataFrame:
    """Keep one unmodified row with the smallest id from each :func:`jaccard_join` cluster.

    Texts without words are kept, but rows with the same id and text are still deduplicated.

    Links are not counted here, so texts linked to the centre of a large bucket are never compared
    with each other. Even loosely matching variants of one text are processed in linear time.
    """
    sketches, nodes = _cluster_documents(
        documents, scheme or MinHashScheme(), block_rows, classes_only=True
    )
    empty_text_keys = sketches.filter(col("shingles") == 0).select("row_key")
    key_col = temp_column_name()
    rank_col = temp_column_name()
    keys_to_keep = (
        nodes.filter("is_first")
        .select("first.row_key")
        .union(empty_text_keys)
        .toDF(key_col)
    )
    deduplicated = top_n_per_group(
        documents.withColumn(key_col, _row_key()),
        [key_col],
        ["doc_id"],
        1,
        out=rank_col,
    )
    return deduplicated.join(keys_to_keep, key_col, "left_semi").drop(key_col, rank_col)


def _cluster_documents(
    documents: DataFrame,
    scheme: MinHashScheme,
    block_rows: int,
    classes_only: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row sketches and the cluster assignments, keyed by ``digest``.

    Each assignment has the cluster's ``first`` row and, unless ``classes_only``, ``n_links``.
    """
    keyed_docs = documents.select(
        "doc_id", text_or_empty().alias("text"), _row_key().alias("row_key")
    )
    sketch = apply_text_udf(lambda: scheme.sketches, SKETCH_SCHEMA)
    sketches = materialised(with_struct_fields(keyed_docs, sketch).drop("text"))
    sort_key = struct(isnull("doc_id").alias("is_unnamed"), "doc_id", "row_key")
    nodes = materialised(
        sketches.filter(col("shingles") > 0)
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.min(sort_key).alias("own"),
            *(any_value(name).alias(name) for name in ("shingles", "signature")),
        )
        .withColumn("node", monotonically_increasing_id())
    )

    memberships = materialised(_find_shared_buckets(nodes, scheme))
    texts = materialised(_get_candidate_texts(keyed_docs, nodes, memberships))
    large_buckets = memberships.filter(col("nodes") > _SMALL_BUCKET_NODES)
    cliques = materialised(find_cliques(large_buckets, texts, scheme, classes_only))
    tiles = _assign_tiles(nodes, memberships, cliques, block_rows)
    candidates = materialised(
        _by_tile(tiles).mapInArrow(partial(keep_promising, scheme=scheme), tiles.schema)
    )
    with_texts = _by_tile(candidates.join(texts, "node"))
    verified = with_texts.mapInArrow(
        partial(verified_links, scheme=scheme), LINKS_SCHEMA
    )
    clusters = _assign_classes(
        nodes, materialised(verified.unionByName(count_clique_links(cliques)))
    )
    return sketches, clusters.drop("n_links") if classes_only else clusters


def _row_key() -> Column:
    """Build a join key from the text hash and id that works even with null or duplicate ids."""
    return concat_ws(":", xxhash64(text_or_empty()), col("doc_id").cast("string"))


def _find_shared_buckets(nodes: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return one row per node and non-singleton LSH bucket, with the bucket size in ``nodes``."""
    band_bytes = scheme.band_width * VALUE_BYTES
    buckets = (
        xxhash64(substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(scheme.bands)
    )
    memberships = nodes.select(
        "node", "shingles", posexplode(array(*buckets)).alias("band", "bucket")
    )
    bucket_sizes = memberships.groupBy("bucket", "band").agg(count("*").alias("nodes"))
    return lookup(
        memberships, bucket_sizes.filter(col("nodes") > 1), ["bucket", "band"], "inner"
    )


def _assign_tiles(
    nodes: DataFrame, places: DataFrame, cliques: DataFrame, block_rows: int
) -> DataFrame:
    """Return one row per node and tile, never pairing two blocks of a bucket's ``core`` clique.

    A node that belongs to no clique gets a unique negative ``clique`` id.
    """
    memberships = places.join(
        cliques.select("node", "clique"), "node", "left"
    ).withColumn("clique", coalesce("clique", -1 - col("node")))
    bucket_layout = struct("band", "bucket", "core", "core_blocks", "outer_blocks")
    by_node = (
        lookup(
            memberships,
            _plan_bucket_layouts(memberships, block_rows),
            ["bucket", "band"],
            "inner",
        )
        .groupBy("node")
        .agg(
            F.min("clique").alias("clique"), collect_list(bucket_layout).alias("places")
        )
    )
    in_core = col("clique") == col("core")
    block_hash = F.hash("node", "bucket")
    outer_blocks = col("outer_blocks")
    core_blocks = col("core_blocks")
    block = when(in_core, outer_blocks + pmod(block_hash, core_blocks)).otherwise(
        pmod(block_hash, outer_blocks)
    )
    num_tiles = when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks)
    return (
        by_node.join(nodes, "node")
        .select("node", "clique", "signature", inline("places"))
        .withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .withColumn("low_block", least("block", "other"))
        .withColumn("high_block", greatest("block", "other"))
        .select(*TILE_KEY, "block", "node", "clique", "signature")
    )


def _plan_bucket_layouts(memberships: DataFrame, block_rows: int) -> DataFrame:
    """Pick each bucket's largest clique as its ``core``, and count its core and non-core blocks.

    Buckets that contain only their core have no pairs left to compare and are dropped.
    """

    def count_blocks(num_nodes: Column, num_shingles: Column) -> Column:
        effective_rows = greatest(num_nodes, num_shingles / _SHINGLES_PER_ROW)
        return least(ceil(effective_rows / block_rows), num_nodes).cast("int")

    clique = col("clique")
    total_shingles = F.sum("shingles").alias("shingles")
    core = F.max(when(clique >= 0, struct("nodes", "clique", "shingles")))
    core_nodes = zeroifnull("core.nodes")
    core_shingles = zeroifnull("core.shingles")
    outer_blocks = count_blocks(
        col("nodes") - core_nodes, col("shingles") - core_shingles
    )
    return (
        memberships.groupBy("bucket", "band", greatest(clique, lit(-1)).alias("clique"))
        .agg(count("*").alias("nodes"), total_shingles)
        .groupBy("bucket", "band")
        .agg(F.sum("nodes").alias("nodes"), total_shingles, core.alias("core"))
        .select(
            "bucket",
            "band",
            col("core.clique").alias("core"),
            count_blocks(core_nodes, core_shingles).alias("core_blocks"),
            outer_blocks.alias("outer_blocks"),
        )
        .filter(col("outer_blocks") > 0)
    )


def _by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, "block")


def _get_candidate_texts(
    keyed_docs: DataFrame, nodes: DataFrame, places: DataFrame
) -> DataFrame:
    """Return one ``text`` and the number of ``copies`` for each node that shares a bucket."""
    candidate_nodes = nodes.join(places.select("node").distinct(), "node")
    candidate_keys = candidate_nodes.select("node", "copies", "own.row_key")
    matched = lookup(
        keyed_docs.select("row_key", "text"), candidate_keys, ["row_key"], "inner"
    )
    deduplicated = top_n_per_group(matched, ["node"], ["copies"], 1)
    return deduplicated.select("node", "copies", make_valid_utf8("text").alias("text"))


def _assign_classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(distinct_edges(links, "node", "leader"))
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = (
        nodes.select("node", "own").join(components, "node").join(link_counts, "node")
    )
    representatives = linked_nodes.groupBy("component").agg(F.min("own").alias("first"))
    clustered = lookup(linked_nodes.drop("own"), representatives, ["component"])
    representative = coalesce("first", "own")
    return nodes.join(clustered, "node", "left").select(
        "digest",
        representative.alias("first"),
        (representative["row_key"] == col("own.row_key")).alias("is_first"),
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
    )
