"""Apply vectorized functions to a DataFrame's text column in size-bounded batches."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from stumpline.llm.columns import text_or_empty

BATCH_BYTES = 2 << 20
_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Takes an array of non-null strings and returns one value per string.
BatchFunction = Callable[[pa.Array], pa.Array]


def apply_text_udf(
    make_batch_fn: Callable[[], BatchFunction], return_type: str
) -> Column:
    """Apply a batch function to ``text`` as an Arrow UDF, calling ``make_batch_fn`` once per task.

    The function receives about ``BATCH_BYTES`` at a time, so its memory usage is independent of
    partition size. A text above that limit is passed unsplit, in its own batch.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_batch_fn = cache(make_batch_fn)
        for texts in batches:
            for batch_slice in iter_text_batches(texts):
                yield get_batch_fn()(texts[batch_slice])

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so Spark doesn't inline it into a later filter and run it twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()(
        make_valid_utf8(text_or_empty())
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default Spark sends up to 64 MB per batch, and each task holds several off-heap copies.
    """
    if spark.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_CONF, "4m")


def iter_text_batches(texts: pa.Array) -> Iterator[slice]:
    """Yield a slice for each batch of texts, releasing unused Arrow memory after each one."""
    for batch_slice in iter_bounded_slices(
        pc.binary_length(texts).to_numpy(), BATCH_BYTES
    ):
        yield batch_slice
        pa.default_memory_pool().release_unused()


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as one contiguous byte array, along with their offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, so each distinct word is processed once.

    Text ``i`` consists of the ``vocabulary`` entries ``ids[offsets[i]:offsets[i + 1]]``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        offsets = sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def totals(self, values: pa.Array) -> np.ndarray:
        """Sum ``values`` (one integer per vocabulary entry) over the words of each text."""
        return np.diff(
            sizes_to_offsets(values.to_numpy(zero_copy_only=False)[self.ids])[
                self.offsets
            ]
        )

    def joined(self, values: pa.Array) -> pa.Array:
        """Concatenate ``values`` (one string per vocabulary entry) over the words of each text."""
        values_per_text = pa.ListArray.from_arrays(self.offsets, values.take(self.ids))
        return pc.binary_join(values_per_text, pa.scalar("", values.type))
