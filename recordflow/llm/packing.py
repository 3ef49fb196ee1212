"""Pack tokenised documents into fixed-length training sequences.

:func:`tokenise_and_split` tokenises documents into pieces, :func:`pack_pieces` assigns each piece a
sequence and offset, and :func:`assemble_sequences` builds the padded sequences. A document is split
only if it exceeds the context window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    posexplode_outer,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from recordflow.functions.columns import column, unused_column_name
from recordflow.llm.batches import TOKEN_ID_DTYPE, map_slices, cache_per_worker
from recordflow.llm.packing_plan import PackingPattern, plan_packing
from recordflow.llm.rows import (
    merge_result_columns,
    materialize_with_row_ids,
    null_to_empty,
)
from recordflow.llm.word_encoder import WordEncoder
from recordflow.operators.ordering import with_row_index

WINDOW = 2048

_SLOT_COLUMNS = (
    "length",
    "first_position",
    "end_position",
    "copies",
    "first_sequence",
    "offset",
)


def tokenise_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = WINDOW,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split into pieces of up to ``window`` tokens.

    Each output row has the document's ``key`` and ``doc_tokens``, the piece's ``start`` and
    ``length``, and its ``ids`` as little-endian 32-bit integers. Null or empty text produces one
    piece containing only ``end_id``. Every input row is treated as a document, even if its id is
    null or duplicated; other columns are ignored. ``tokenizer_path`` must be a ``tokenizers``
    library file readable from the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(docs.sparkSession, WordEncoder, tokenizer_json)
    end_token_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    window_bytes = window * TOKEN_ID_DTYPE.itemsize

    def tokenise_batch(texts: pa.Array) -> pa.Array:
        encoded_docs = [
            ids + end_token_bytes for ids in get_encoder().encode(texts).to_pylist()
        ]
        pieces = [
            [ids[i : i + window_bytes] for i in range(0, len(ids), window_bytes)]
            for ids in encoded_docs
        ]
        token_counts = [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in encoded_docs]
        arrays = [
            pa.array(token_counts, pa.int64()),
            pa.array(pieces, pa.list_(pa.binary())),
        ]
        return pa.StructArray.from_arrays(arrays, ["size", "pieces"])

    tokenised = map_slices(
        tokenise_batch, "struct<size:bigint,pieces:array<binary>>", null_to_empty(text)
    )
    return (
        docs.select(column(key).alias("id"), tokenised.alias("cut"))
        .select("id", "cut.size", posexplode_outer("cut.pieces").alias("number", "ids"))
        .select(
            col("id").alias(key),
            (col("number").cast("long") * window).alias("start"),
            (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
            col("size").alias("doc_tokens"),
            "ids",
        )
    )


def pack_pieces(
    pieces: DataFrame, window: int = WINDOW, key: str = "doc_id"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both from 0 with no gaps.

    ``pieces`` must have ``key``, ``start`` and a ``length`` between 1 and ``window``. Other columns
    pass through, except that existing result columns are replaced. Only the length histogram is
    collected to the driver. Pieces of equal length are assigned to the plan's slots in an order
    determined by id and start, and each duplicate gets its own slot. Empty input returns no rows.
    """
    row_id_col = unused_column_name(pieces, "row")
    placement_col = unused_column_name(pieces, "place")
    materialized_df = materialize_with_row_ids(pieces, "pieces", row_id_col)
    keys_df = materialized_df.select("length", column(key), "start", row_id_col).toDF(
        "length", "id", "start", "row"
    )
    valid_length = when(col("length").between(1, window), col("length"))
    histogram = dict(keys_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces have no length from 1 to {window}")

    # Broadcast the plan: its size is bounded by the window, regardless of the number of pieces.
    slots_df = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_packing(histogram, window))
    )
    sort_cols = ["length", xxhash64("id", "start"), "id", "start", "row"]
    rank = col("position") - col("first_position")
    sequence_id = col("first_sequence") + call_function("div", rank, col("copies"))
    offset = col("offset") + rank % col("copies") * col("length")
    placements_df = (
        with_row_index(keys_df, sort_cols, "position")
        .join(broadcast(slots_df), "length")
        .filter((rank >= 0) & (col("position") < col("end_position")))
        .select("row", struct(sequence_id.alias("sequence_id"), offset.alias("offset")))
    )
    results = {name: col(placement_col)[name] for name in ("sequence_id", "offset")}
    return materialized_df.join(
        placements_df.toDF(row_id_col, placement_col), row_id_col
    ).select(*merge_result_columns(pieces, results))


def assemble_sequences(
    packed: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return ``ids`` padded to ``window`` and ordered ``piece_lengths`` per ``sequence_id``."""
    padding = lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
        )
        .select(
            "sequence_id",
            rpad(concatenated_ids, window * TOKEN_ID_DTYPE.itemsize, padding).alias(
                "ids"
            ),
            col("pieces.length").alias("piece_lengths"),
        )
    )


def _build_slot_table(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Map each (pattern, length) pair to a range of positions in the length-sorted pieces."""
    slots_by_length = defaultdict(list)
    first_sequence = 0
    for copies, repeats in patterns:
        offset = 0
        for length, count in sorted(copies.items(), reverse=True):
            slots_by_length[length].append((count, repeats, first_sequence, offset))
            offset += count * length
        first_sequence += repeats

    rows, position = [], 0
    for length in sorted(slots_by_length):
        for count, repeats, first_sequence, offset in slots_by_length[length]:
            end = position + count * repeats
            rows.append((length, position, end, count, first_sequence, offset))
            position = end
    values = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS))
    return pa.table(dict(zip(_SLOT_COLUMNS, values.T)))
