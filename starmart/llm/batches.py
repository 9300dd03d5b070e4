"""Helpers for running NumPy code on size-bounded Arrow batches of complete texts."""

import ctypes
import gc
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.functions.sql_text import identifier
from starmart.llm.documents import unique_column_name, text_or_empty

CHUNK_BYTES = 4 * 2**20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``CHUNK_BYTES``, unless the session already sets a limit.

    By default a batch holds up to 10,000 full texts, and each task keeps several copies of it
    off-heap. The setting is not restored, because Spark only reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, CHUNK_BYTES)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep: Sequence[str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return one row per document: the ``keep`` columns, then the columns in ``result_ddl``.

    ``func`` receives an array of non-null texts and returns one array per result column.
    """
    text = make_valid_utf8(text_or_empty()).alias(unique_column_name(docs, "text"))
    input_df = docs.select(*map(identifier, keep), text)
    result_schema = StructType.fromDDL(result_ddl)
    output_schema = StructType(input_df.schema.fields[:-1] + result_schema.fields)
    output_names = output_schema.names
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, chunk_bytes):
            *passthrough_columns, texts = chunk.columns
            results = pa.record_batch(list(func(texts)), arrow_schema.names).cast(
                arrow_schema
            )
            yield pa.record_batch(passthrough_columns + results.columns, output_names)

    return input_df.mapInArrow(process_batches, output_schema)


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``chunk_bytes`` of text in the last column. Texts are never split."""
    release_unused_memory()
    for batch in batches:
        for start, end in slice_by_size(byte_lengths(batch.columns[-1]), chunk_bytes):
            yield batch.slice(start, end - start)
    release_unused_memory()


def release_unused_memory() -> None:
    """Release freed memory to the operating system.

    Python workers are reused, and Arrow and NumPy each retain freed memory. Without this, a worker
    would accumulate the peak memory usage of every operator it has run.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) bounds of consecutive slices that each total about ``target_size``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    ).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def byte_lengths(strings: pa.Array) -> np.ndarray:
    """Return the length of each string in bytes."""
    return pc.binary_length(strings).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment ``values[offsets[i]:offsets[i + 1]]``. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the offsets of each string."""
    binary = strings.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the offsets of each string."""
    utf32 = str(flatten_bytes(strings)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, np.uint32), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given offsets into an Arrow binary array, without copying."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def factorize(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the strings, returning the distinct values and each string's index."""
    encoded = strings.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def lookup_indices(strings: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each string's index in ``vocabulary``, or -1 if it is not found."""
    return pc.index_in(strings, vocabulary.cast(strings.type)).fill_null(-1).to_numpy()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the vocabulary, word indices and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.flatten()
    is_word = byte_lengths(words) > 0
    offsets = lengths_to_offsets(segment_sums(is_word, tokens.offsets.to_numpy()))
    return *factorize(words.filter(is_word)), offsets
