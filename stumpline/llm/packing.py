"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Token ids are stored as little-endian unsigned 32-bit integers in the binary column ``ids``, which
a training job can read without conversion.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from stumpline.llm.batches import (
    BatchFunction,
    flatten_strings,
    limit_arrow_batch_size,
    sizes_to_offsets,
    concat_ranges,
    iter_text_batches,
)
from stumpline.llm.columns import text_or_empty
from stumpline.llm.tokenizer import load_encoder

ID_BYTES = 4
# Chunks are sorted and packed in pools of about this many tokens to bound memory use per task.
POOL_TOKENS = 8 << 20


class BestFitPacker:
    """A best-fit bin packer that indexes open sequences by free space in a segment tree.

    Each node stores the maximum free space of any bin in its subtree, so the best-fitting bin is
    found in a single root-to-leaf traversal.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.most_room = [0] * (2 * self.leaves)
        self.with_room = defaultdict(list)
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting bin, or a new one. Return the bin id and offset."""
        if self.most_room[1] >= length:
            free_space = self._tightest(length)
            bin_id = self.with_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space, bin_id = self.capacity, self.opened
            self.opened += 1
        if free_space > length:
            self.with_room[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self.capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most_room[2 * node] < length)
        return node - self.leaves

    def _refresh(self, free_space: int) -> None:
        node = self.leaves + free_space
        self.most_room[node] = free_space if self.with_room[free_space] else 0
        while node := node // 2:
            self.most_room[node] = (
                self.most_room[2 * node + 1] or self.most_room[2 * node]
            )


def pack_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    capacity: int = 4096,
    end_id: int = 2,
    partition_rows: int = 2000,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack it into sequences of ``capacity`` tokens.

    ``tokenizer`` is the path to a tokenizers ``.json`` or sentencepiece ``.model`` file.

    Only documents longer than a sequence are split, into full-length chunks and a remainder. The
    result has one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``ids``, ``sequence_id`` and ``offset``. Other columns are dropped. A null or
    empty text yields only ``end_id``, and duplicate rows are packed once per occurrence.

    Partitions are packed independently to avoid a shuffle. This wastes part of one sequence per
    pool, so partitions are first coalesced to an average of at least ``partition_rows`` documents.
    Ties are broken by id and text, so task retries are deterministic. Sequence ids have gaps.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for a token")
    make_encoder = load_encoder(tokenizer)
    limit_arrow_batch_size(documents.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_bins = 0
        for pool in _buffer_batches(
            _tokenize_and_chunk(batches, make_encoder(), capacity, end_id)
        ):
            pool = pool.sort_by([("length", "descending")])
            packer = BestFitPacker(capacity)
            bin_ids, offsets = np.array(
                list(map(packer.place, pool["length"].to_pylist()))
            ).T
            pool = pool.append_column("window", pa.array(num_bins + bin_ids))
            yield from pool.append_column("offset", pa.array(offsets)).to_batches(
                max_chunksize=512
            )
            num_bins += packer.opened

    texts = (
        documents.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
        .coalesce(max(1, documents.count() // partition_rows))
        .sortWithinPartitions("doc_id", "text")
    )
    chunk_schema = f"doc_id {texts.dtypes[0][1]}, start long, length long, doc_tokens long, ids binary"
    partition_base_id = shiftleft(spark_partition_id().cast("long"), 32)
    return (
        texts.mapInArrow(pack_partition, f"{chunk_schema}, window long, offset long")
        .withColumn("window", partition_base_id + col("window"))
        .withColumnRenamed("window", "sequence_id")
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate the chunks from :func:`pack_documents` into one row per ``sequence_id``.

    ``ids`` is padded to ``capacity`` unless its ``length`` is already a power of two. ``spans``
    records each chunk's document and position, for building attention masks.
    """
    chunk = struct("offset", "doc_id", "start", "length", "ids")
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sort_array(collect_list(chunk)).alias("pieces")
    )
    length = col("length")
    padded_bytes = (
        when(bit_count(length) == 1, length).otherwise(capacity).cast("int") * ID_BYTES
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        "length",
        rpad(ids, padded_bytes, lit(pad_id.to_bytes(ID_BYTES, "little"))).alias("ids"),
        transform("pieces", lambda span: span.dropFields("ids")).alias("spans"),
    )


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch], encode: BatchFunction, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize text in size-bounded batches and split the token ids into chunks."""
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        for span in iter_text_batches(batch["text"]):
            token_ids = pc.binary_join_element_wise(
                encode(batch["text"][span]), end_bytes, b""
            )
            yield _split_into_chunks(batch["doc_id"][span], token_ids, capacity)


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: pa.Array, capacity: int
) -> pa.RecordBatch:
    data, offsets = flatten_strings(token_ids)
    token_counts = np.diff(offsets) // ID_BYTES
    chunk_counts = (token_counts + capacity - 1) // capacity
    doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
    start = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
    length = np.minimum(token_counts[doc_indices] - start, capacity)
    # Chunks are contiguous in the documents' data buffer, so only the offsets need rebuilding.
    buffers = map(
        pa.py_buffer, ((sizes_to_offsets(length) * ID_BYTES).astype(np.int32), data)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": start,
            "length": length,
            "doc_tokens": token_counts[doc_indices],
            "ids": pa.Array.from_buffers(
                pa.binary(), len(doc_indices), [None, *buffers]
            ),
        }
    )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, token_count = [], 0
    for batch in batches:
        buffer.append(batch)
        token_count += pc.sum(batch["length"]).as_py()
        if token_count >= POOL_TOKENS:
            yield pa.Table.from_batches(buffer)
            buffer, token_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
