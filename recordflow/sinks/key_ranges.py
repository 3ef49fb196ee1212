"""Range partitioning of stored tables by an integer key.

Each key whose hash is a multiple of the target range size is a range boundary. Ranges therefore
adapt to the actual key distribution, whether it is dense, sparse across 18 digits or still growing,
without counting or sampling the keys.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, pmod, when, xxhash64

MIN_KEY = -(1 << 63)

# Maximum number of ranges resolved with nested CASE WHEN, which supports codegen, unlike a loop.
_NESTED_RANGES = 64


def is_range_boundary(key: Column, keys_per_range: int) -> Column:
    return pmod(xxhash64(key.cast("long")), lit(keys_per_range)) == 0


def range_start(key: Column, starts: Iterable[int]) -> Column:
    """Binary search for the greatest start <= ``key``. ``starts`` must include ``MIN_KEY``."""
    starts = sorted(starts)
    if len(starts) == 1:
        return lit(starts[0])
    if 1 < len(starts) <= _NESTED_RANGES:
        lower = starts[: len(starts) // 2]
        upper = starts[len(starts) // 2 :]
        start = when(key >= upper[0], range_start(key, upper)).otherwise(
            range_start(key, lower)
        )
        return start.cast("long")
    # Spark constant-folds this into one array; a literal per range would be much slower.
    bounds = from_json(lit(json.dumps(starts)), "array<bigint>")
    step_sizes = lit(
        [1 << power for power in reversed(range(len(starts).bit_length()))]
    )

    def advance_index(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step) <= key, index + step).otherwise(index)

    return bounds[aggregate(step_sizes, lit(0), advance_index)]
