"""Find the edges that group 64-bit fingerprints into connected components by Hamming distance."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    when,
)

from recordflow.llm.pigeonhole import BITS, SearchPlan, build_flip_masks, build_bit_mask
from recordflow.operators.joins import lookup_join
from recordflow.workspace import materialize, materialize_if_nonempty

BUCKET_LIMIT = 256

_BUCKET_KEYS = ["part", "bucket"]
_EDGES_PER_TASK = 2_000_000


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_bit_partitions: int | None = None,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be a materialized, non-empty table of distinct ``fingerprint`` values.
    Each is indexed by its value in every bit partition, probes the buckets required by its
    thresholds, and verifies the candidates in them. Buckets larger than ``bucket_limit`` are never
    collected into a list: their members and the fingerprints that probe them are linked through
    common neighbours, which is also exact and takes linear work. Neither ``bucket_limit`` nor
    ``num_bit_partitions`` affects the connected components.
    """
    plan = SearchPlan.fit(fingerprints, max_distance, num_bit_partitions)
    index_df, hot_members_df = _build_bucket_index(fingerprints, plan, bucket_limit)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from plan.probes(batch["fingerprint"].to_numpy())

    def is_match(candidate: Column) -> Column:
        # The smaller fingerprint of a pair always finds the larger, so emit only that direction.
        return (candidate > query) & (
            bit_count(candidate.bitwiseXOR(query)) <= max_distance
        )

    query = col("fingerprint")
    probes_df = fingerprints.select(query).mapInArrow(
        generate_probes, "part int, bucket long, fingerprint long"
    )
    # A null match marks a probe that hit a hot bucket (one larger than bucket_limit).
    matches = coalesce(F.filter("members", is_match), array(lit(None)))
    candidates_df = lookup_join(
        probes_df, index_df, _BUCKET_KEYS, "inner", spread_by="fingerprint"
    )
    pairs_df = candidates_df.select(query.alias("a"), explode(matches).alias("b"))
    edges = materialize(pairs_df, "near-fingerprints")
    if hot_members_df is not None:
        fallback_df = hot_members_df.union(
            edges.filter("b IS NULL").select("a")
        ).distinct()
        edges = edges.filter("b IS NOT NULL").union(
            _find_edges_by_midpoints(fallback_df, max_distance)
        )
        edges = materialize(edges, "near-fingerprints")
    return _reduce_to_spanning_forests(edges)


def _build_bucket_index(
    fingerprints: DataFrame, plan: SearchPlan, bucket_limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the index (``members`` is null for hot buckets) and the hot buckets' members, if any."""
    buckets = (
        col("fingerprint").bitwiseAND(build_bit_mask(bits)) for bits in plan.partitions
    )
    entries_df = fingerprints.select(
        posexplode(array(*buckets)).alias(*_BUCKET_KEYS), "fingerprint"
    )
    sizes_df = entries_df.groupBy(*_BUCKET_KEYS).count()
    hot_buckets_df = materialize_if_nonempty(
        sizes_df.filter(col("count") > bucket_limit), "crowded-buckets"
    )

    def collect_members(df: DataFrame) -> DataFrame:
        return df.groupBy(*_BUCKET_KEYS).agg(
            collect_list("fingerprint").alias("members")
        )

    if hot_buckets_df is None:
        return collect_members(entries_df), None
    flagged_df = lookup_join(
        entries_df, hot_buckets_df, _BUCKET_KEYS, spread_by="fingerprint"
    )
    index_df = collect_members(flagged_df.filter("count IS NULL")).union(
        hot_buckets_df.select(*_BUCKET_KEYS, lit(None))
    )
    return index_df, flagged_df.filter("count IS NOT NULL").select("fingerprint")


def _find_edges_by_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints through midpoints; a pair shares one iff it is within ``max_distance``.

    For each point, all fingerprints within ``ceil(max_distance / 2)`` bits are linked to the
    smallest one within ``floor(max_distance / 2)`` bits. A distance of 2 produces 65 rows per
    fingerprint and at most 65 per point.
    """
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in build_flip_masks(range(BITS), -(-max_distance // 2))
        )
    )
    fingerprint = col("fingerprint")
    flip_mask = col("step")
    hub_candidate = when(bit_count(flip_mask) <= max_distance // 2, fingerprint)
    hub = F.min(hub_candidate).over(
        Window.partitionBy(fingerprint.bitwiseXOR(flip_mask))
    )
    return (
        fingerprints.select(fingerprint, explode(masks).alias("step"))
        .select(hub.alias("a"), fingerprint.alias("b"))
        .filter("a != b")
    )


def _reduce_to_spanning_forests(edges: DataFrame) -> DataFrame:
    """Sparsify materialized ``edges`` in bounded chunks, as dense clusters have far too many."""

    def sparsify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
            num_edges += len(batch)
            if num_edges >= _EDGES_PER_TASK:
                yield _build_star_edges(np.hstack(buffer))
                buffer, num_edges = [], 0
        if num_edges:
            yield _build_star_edges(np.hstack(buffer))

    num_tasks = max(1, math.ceil(edges.count() / _EDGES_PER_TASK))
    return edges.coalesce(num_tasks).mapInArrow(sparsify, "a long, b long")


def _build_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    """Given 2 x N edge endpoints, link each component's smallest node to all its other nodes."""
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    a, b = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = nodes[root] != nodes
    return pa.record_batch({"a": nodes[root][is_leaf], "b": nodes[is_leaf]})
