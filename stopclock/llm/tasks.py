"""Arrow UDF and hashing helpers for operators that process each text in Python."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Python objects use several times the memory of their Arrow form, so batches are converted in slices of this size.
_SLICE_BYTES = 1 << 20
# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _release_unused_memory() -> None:
    """Return free memory to the OS. Spark reuses Python workers, whose allocators would retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def arrow_row_udf(
    row_func_factory: Callable[[], Callable], return_type: str, *inputs: Column
) -> Column:
    """Apply a row-level Python function over Arrow batches and return a column of type ``return_type``.

    Each task calls ``row_func_factory`` once and applies the resulting function to the ``inputs`` of every row. Arrays
    are passed as NumPy arrays, and structs are returned as tuples. Unused memory is released when the task finishes.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_rows(row_func: Callable, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            slice_rows = max(1, len(batch) * _SLICE_BYTES // max(batch.nbytes, 1))
            for start in range(0, len(batch), slice_rows):
                fields = [
                    field.to_numpy(zero_copy_only=False)
                    for field in batch.slice(start, slice_rows).flatten()
                ]
                yield pa.array(list(map(row_func, *fields)), arrow_type)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map_rows(row_func_factory(), batches)
        _release_unused_memory()

    input_struct = F.struct(
        *(column.alias(f"input{i}") for i, column in enumerate(inputs))
    )
    # Mark the UDF nondeterministic so that the optimizer does not copy it into a filter and evaluate it twice.
    return F.arrow_udf(compute, return_type).asNondeterministic()(input_struct)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each word n-gram, in order. Fewer than ``n`` words give one hash; no words give none."""
    n = max(1, min(n, len(hashes)))
    ngrams = np.zeros(len(hashes) - n + 1, np.uint64)
    for offset in range(n):
        ngrams ^= hashes[offset : offset + len(ngrams)]
        ngrams *= _HASH_MULTIPLIER
        ngrams ^= ngrams >> np.uint64(32)
    return ngrams
