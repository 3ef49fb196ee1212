"""Near-duplicate detection using SimHash, Hamming distance and connected components."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode
from xxhash import xxh64_intdigest

from recordflow.functions.columns import ColumnOrName
from recordflow.llm.batches import map_slices
from recordflow.llm.hamming import find_hamming_edges
from recordflow.llm.pigeonhole import BITS, to_bit_matrix
from recordflow.llm.rows import (
    identity,
    materialize_with_row_ids,
    null_to_empty,
    dedup_sort_key,
)
from recordflow.llm.screen import select_kept_documents
from recordflow.operators.components import with_connected_components
from recordflow.operators.joins import lookup_join
from recordflow.workspace import materialize

# Number of shingles hashed per batch, small enough for the per-bit counts to fit in 16 bits.
_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """SimHash over shingles of ``shingle_words`` words, matching within ``max_distance`` bits.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in over half
    of the shingles' XXH64 hashes, counting duplicates. Text shorter than a shingle counts as one
    shingle. Null text or text with no words has fingerprint 0, which is matched like any other.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Compute the fingerprint of the full text as a signed 64-bit integer."""
        fingerprint_text = partial(
            _fingerprint, shingle_words=self.shingle_words, seed=self.seed
        )

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.frombuffer(b"".join(map(fingerprint_text, texts.to_pylist())), "<i8")
            )

        return map_slices(
            fingerprint_batch, "bigint", null_to_empty(text).cast("binary")
        )


def find_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    simhash: SimHash = SimHash(),
) -> DataFrame:
    """Return ``key``, ``fingerprint``, ``component_id`` and a ``kept`` flag for every row.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Exactly one row with that id is kept per component, even with duplicate rows.
    Fingerprints are deduplicated before the search. Empty input yields empty output, and other
    columns are ignored.
    """
    verdicts = _mark_duplicates(docs, key, text, simhash)
    return verdicts.select(
        col("identity.id").alias(key), "fingerprint", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    simhash: SimHash = SimHash(),
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns unchanged."""
    verdicts = _mark_duplicates(docs, key, text, simhash).select("identity", "kept")
    return select_kept_documents(
        docs, materialize(verdicts, "near-duplicates"), key, text
    )


def _fingerprint(data: bytes, shingle_words: int, seed: int) -> bytes:
    words = data.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(seed))
    bit_counts = np.zeros(BITS, np.int64)
    shingle_count = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += to_bit_matrix(batch).sum(axis=0, dtype=np.uint16)
        shingle_count += len(batch)
    return np.packbits(2 * bit_counts > shingle_count, bitorder="little").tobytes()


def _mark_duplicates(
    docs: DataFrame, key: str, text: str, simhash: SimHash
) -> DataFrame:
    fingerprints = docs.select(identity(key, text), simhash.fingerprint(text))
    fingerprints = materialize_with_row_ids(
        fingerprints.toDF("identity", "fingerprint"), "fingerprints"
    )
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.min(dedup_sort_key()).alias("first")
    )
    representatives = materialize(representatives, "distinct-fingerprints")
    if not representatives.isEmpty():
        representatives = _resolve_component_representatives(
            representatives, find_hamming_edges(representatives, simhash.max_distance)
        )
    return lookup_join(
        fingerprints, representatives, "fingerprint", spread_by="row_number"
    ).select(
        "identity",
        "fingerprint",
        col("first.id").alias("component_id"),
        (col("first.row_number") == col("row_number")).alias("kept"),
    )


def _resolve_component_representatives(
    representatives: DataFrame, edges: DataFrame
) -> DataFrame:
    """Replace each fingerprint's ``first`` row with its connected component's representative.

    Most fingerprints have no edges and are excluded from the connected components computation.
    """
    edges = materialize(edges, "fingerprint-links")
    endpoints = edges.select(explode(array("a", "b")).alias("fingerprint")).distinct()
    components = with_connected_components(
        representatives.join(endpoints, "fingerprint", "left_semi"),
        "fingerprint",
        edges,
    )
    components = materialize(components, "linked-fingerprints")
    component_representatives = components.groupBy("component").agg(
        F.min("first").alias("head")
    )
    resolved = lookup_join(
        components, component_representatives, "component", spread_by="fingerprint"
    )
    return representatives.join(
        resolved.select("fingerprint", "head"), "fingerprint", "left"
    ).select("fingerprint", coalesce("head", "first").alias("first"))
