"""Helpers for applying Python functions to Arrow batches of text in bounded memory."""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any, Tuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from recordflow.errors import RecordflowError
from recordflow.session import set_if_unset

T = TypeVar("T")

# Token ids are packed as little-endian uint32, the layout that training code memory-maps.
TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 4 << 20


def _iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of a few megabytes over a string or binary array, never splitting a value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // _SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(values)]):
        yield slice(start, end)
    # Python workers are reused across tasks and would otherwise retain their peak allocation.
    pa.default_memory_pool().release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset; default text batches use far more memory than needed."""
    set_if_unset(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_SLICE_BYTES)}
    )


def map_slices(
    func: Callable[..., pa.Array], return_type: str, *input_cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF, slicing batches by the byte size of the first input column."""

    def apply_to_slices(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in _iter_slices(arrays[0]):
                yield func(*(array[row_slice] for array in arrays))

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_to_slices, return_type)(*input_cols)


def flat_map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over the record batches of ``df``, sliced by the byte size of ``text``."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_slices(batch["text"]):
                yield from func(batch[row_slice])

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply_to_slices, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], T], model: Any
) -> Callable[[], T]:
    """Broadcast a fixed-size ``model`` and return a getter that lazily builds ``factory(model)``.

    The built object lives as long as the worker's copy of the broadcast variable, so later tasks on
    that worker reuse it along with anything it has cached.
    """
    broadcast = spark.sparkContext.broadcast({"model": cloudpickle.dumps(model)})

    def get_or_create() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(cloudpickle.loads(state["model"]))
        return state["built"]

    return get_or_create


class BoundedCache(dict):
    """Memoises ``compute``. A cache hit costs one dictionary lookup and no Python function call.

    The cache is cleared once it holds ``capacity`` entries. Keys longer than ``LONGEST_KEY`` are
    never cached.
    """

    LONGEST_KEY = 64

    def __init__(self, compute: Callable[[Any], Any], capacity: int = 690_000):
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Hashable) -> Any:
        value = self._compute(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RecordflowError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return str(Path(folder) / filename)
