"""Resolve the links within a group of near-duplicates using one comparison per text.

Jaccard distance obeys the triangle inequality, so texts within half the maximum distance of a
common centre are all linked to each other. They form a *clique*, whose pairs can be counted
without being enumerated.

When link counts aren't needed, all texts linked to the centre can be grouped the same way: they
are already in its connected component, so no link between them can merge two components.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct

from stumpline.llm.batches import iter_text_batches
from stumpline.llm.minhash import MinHashScheme
from stumpline.operators.joins import lookup


def find_cliques(
    hot_buckets: DataFrame,
    texts: DataFrame,
    scheme: MinHashScheme,
    components_only: bool = False,
) -> DataFrame:
    """Return each clique member's ``node`` and ``copies``, with its centre node as ``clique``.

    ``hot_buckets`` has one row per ``node`` and oversized LSH bucket (``band``, ``bucket``), with
    the node's number of ``shingles`` and the bucket's number of ``nodes``. A poor choice of centre
    only leaves more pairs to compare; it never changes the resulting links.

    With ``components_only``, a link to the centre is sufficient. Members then belong to the same
    connected component, but are not necessarily all linked to each other.
    """
    min_similarity = scheme.threshold if components_only else (1 + scheme.threshold) / 2
    size_cols = "shingles", "centre.shingles"
    candidates = (
        _assign_centres(hot_buckets)
        .filter(least(*size_cols) > min_similarity * greatest(*size_cols))
        .select("node", col("centre.node").alias("clique"))
    )
    centres = texts.select(col("node").alias("clique"), col("text").alias("centre"))
    return lookup(
        candidates.join(texts, "node"), centres, ["clique"], "inner"
    ).mapInArrow(
        partial(_filter_by_centre_similarity, scheme=scheme, reach=min_similarity),
        "node long, copies long, clique long",
    )


def count_clique_links(cliques: DataFrame) -> DataFrame:
    """Count the intra-clique ``links`` of each ``node``, and return its centre as ``leader``."""
    clique_sizes = cliques.groupBy("clique").agg(F.sum("copies").alias("documents"))
    link_count = col("documents") - col("copies")
    return lookup(cliques, clique_sizes, ["clique"]).select(
        "node", link_count.alias("links"), col("clique").alias("leader")
    )


def _assign_centres(hot_buckets: DataFrame) -> DataFrame:
    """Set each node's ``centre`` to the most representative node that shares one of its buckets.

    A representative text collides with its near-duplicates in most bands, so its buckets have the
    largest total size.
    """
    collision_counts = hot_buckets.groupBy("node").agg(F.sum("nodes").alias("company"))
    best_centre = F.max("centre").alias("centre")
    bucket_centres = (
        hot_buckets.join(collision_counts, "node")
        .withColumn("centre", struct("company", "node", "shingles"))
        .groupBy("bucket", "band")
        .agg(best_centre)
    )
    return (
        lookup(hot_buckets, bucket_centres, ["bucket", "band"])
        .groupBy("node", "shingles")
        .agg(best_centre)
    )


def _filter_by_centre_similarity(
    batches: Iterator[pa.RecordBatch], scheme: MinHashScheme, reach: float
) -> Iterator[pa.RecordBatch]:
    """Keep rows where the exact Jaccard similarity of ``text`` and ``centre`` exceeds ``reach``."""
    for rows in (
        batch[span] for batch in batches for span in iter_text_batches(batch["text"])
    ):
        centres = rows["centre"].dictionary_encode()
        centre_sets = scheme.shingle_sets(centres.dictionary)
        is_similar = []
        for text_set, centre_idx in zip(
            scheme.shingle_sets(rows["text"]), centres.indices, strict=True
        ):
            centre_set = centre_sets[centre_idx.as_py()]
            overlap = len(np.intersect1d(text_set, centre_set, assume_unique=True))
            is_similar.append(
                overlap / (len(text_set) + len(centre_set) - overlap) > reach
            )
        yield rows.select(["node", "copies", "clique"]).filter(pa.array(is_similar))
