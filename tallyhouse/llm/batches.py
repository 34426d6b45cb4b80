"""Running array code over texts inside Spark tasks, a few megabytes at a time.

The code sees texts as an Arrow array of UTF-8 bytes without nulls. Its memory depends on the size of a lot
and on the longest text, but not on the size of a partition. To that end the session's limit on Arrow batches is
lowered, unless the session has a limit of its own.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import slice_by_weight, lengths_to_offsets, segment_sums

SUB_BATCH_BYTES = 4 << 20
# What a text costs besides its bytes, so that a lot of very short texts is bounded too.
_ROW_OVERHEAD_BYTES = 256
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# A little under two lots, so that a batch of ordinary texts leaves no sliver for a third.
MAX_BATCH_BYTES = 7 << 20


def make_text_udf(
    kernel: Callable[..., pa.Array], returns: str, lot_bytes: int = SUB_BATCH_BYTES
) -> Callable[..., Column]:
    """A column function from ``kernel(texts, *further_arrays)``, which gives one value for each text."""
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def in_lots(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            # Spark passes a lone argument without a tuple around it.
            arrays = batch if isinstance(batch, tuple) else (batch,)
            results = [
                kernel(*lot).cast(arrow_type)
                for lot in _iter_sub_batches(arrays, lot_bytes)
            ]
            yield pa.chunked_array(results, arrow_type).combine_chunks()
        release_memory()

    _set_arrow_batch_limit(SparkSession.active())
    in_lots.__name__ = getattr(kernel, "func", kernel).__name__
    function = F.arrow_udf(in_lots, returns)
    return lambda text, *further: function(text.cast("binary"), *further)


def map_texts(frame: DataFrame, kernel: Callable[..., dict], schema: str) -> DataFrame:
    """Like ``text_function`` for any number of rows per text: the kernel gives columns by name.

    It gets the columns of ``frame`` in their order, and the first one must be the text.
    """
    arrow_schema = spark_to_arrow_schema(schema)

    def in_lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lot in _iter_sub_batches(batch.columns, SUB_BATCH_BYTES):
                yield pa.record_batch(kernel(*lot), arrow_schema)
        release_memory()

    _set_arrow_batch_limit(frame.sparkSession)
    return frame.mapInArrow(in_lots, schema)


def _set_arrow_batch_limit(spark: SparkSession) -> None:
    """A batch and its result are each held several times outside the heap, in the JVM and in the worker.

    Spark reads the limit when a plan runs, which is after a lazy operator has returned, so it has to stay set.
    """
    if spark.conf.get(MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_CONF, MAX_BATCH_BYTES)


def _iter_sub_batches(
    arrays: Sequence[pa.Array], lot_bytes: int
) -> Iterator[list[pa.Array]]:
    texts = arrays[0].cast(pa.large_binary()).fill_null(b"")
    for lot in slice_by_weight(byte_lengths(texts) + _ROW_OVERHEAD_BYTES, lot_bytes):
        yield [array[lot] for array in (texts, *arrays[1:])]


def release_memory() -> None:
    """Hand freed memory back to the system.

    Spark reuses its Python workers, and both Arrow's and C's allocator keep what was freed. A worker would
    otherwise hold on to the peak of its most demanding task for the rest of the application.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def spark_to_arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a Spark schema."""
    return to_arrow_schema(DataType.fromDDL(schema))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The length of each text in bytes."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def flatten_bytes(texts: pa.Array) -> np.ndarray:
    """The bytes of all texts end to end, without copying them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [texts.offset, texts.offset + len(texts)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def to_python_bytes(texts: pa.Array) -> np.ndarray:
    """The texts as Python ``bytes``."""
    return texts.to_numpy(zero_copy_only=False)


def to_python_strings(texts: pa.Array) -> list[str]:
    """The texts as Python strings. Bytes that are not UTF-8 become replacement characters."""
    return [text.decode(errors="replace") for text in to_python_bytes(texts)]


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Cut flat bytes into values of the given lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Cut flat values into lists of the given lengths."""
    return pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), values)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The length of each list, which is 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def struct_array(**fields: np.ndarray | pa.Array | list) -> pa.Array:
    """Structs from one array per field."""
    return pa.record_batch(fields).to_struct_array()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts, and how many each text has. ASCII white space separates words."""
    pieces = pc.ascii_split_whitespace(texts.view(pa.large_string()))
    words = pieces.flatten().view(pa.large_binary())
    present = byte_lengths(words) > 0
    return words.filter(present), segment_sums(present, list_lengths(pieces))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``split_words``, with a 64-bit hash in place of each word."""
    words, counts = split_words(texts)
    coded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, to_python_bytes(coded.dictionary)), np.uint64
    )
    return hashes[coded.indices.to_numpy()], counts
