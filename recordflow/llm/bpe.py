"""Encode, decode and edit a corpus with a byte-level BPE vocabulary, without a shuffle.

Token ids are packed into binary columns as little-endian uint32. All methods treat null text and
null ids as empty, never truncate text, and accept duplicate rows and empty input. Output columns
overwrite input columns of the same name; all other columns pass through.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from recordflow.functions.columns import column, unused_column_name
from recordflow.llm.batches import (
    TOKEN_ID_DTYPE,
    BoundedCache,
    map_slices,
    cache_per_worker,
)
from recordflow.llm.prefix_bpe import PrefixBpe
from recordflow.llm.rows import merge_result_columns, null_to_empty


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    return {b64decode(entry[0]): int(entry[1]) for entry in entries if entry}


class BpeCodec:
    """Applies a BPE vocabulary to DataFrames. Special token strings are encoded as plain text."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary must have a token for each of the 256 bytes"
            )
        self._worker = cache_per_worker(spark, _BatchCodec, dict(ranks))

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add an ``ids`` column with the token ids of each text."""
        return self._add(
            docs, _BatchCodec.encode, {"ids": "binary"}, null_to_empty(text_col)
        )

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Add a binary ``decoded`` column, null if any id is truncated or out of vocabulary."""
        packed_ids = coalesce(column(ids_col), lit(b""))
        return self._add(df, _BatchCodec.decode, {"decoded": "binary"}, packed_ids)

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Apply :meth:`encode` and then :meth:`decode` in a single UDF pass."""
        output_types = {"ids": "binary", "decoded": "binary"}
        return self._add(
            docs, _BatchCodec.round_trip, output_types, null_to_empty(text_col)
        )

    def encode_editable(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``ids`` and the ``last_tokens`` table (one entry per byte) used by :meth:`edit`."""
        output_types = {"ids": "binary", "last_tokens": "binary"}
        return self._add(
            docs, _BatchCodec.tabulate, output_types, null_to_empty(text_col)
        )

    def edit(
        self,
        editable_df: DataFrame,
        start: Column,
        end: Column,
        replacement: Column,
        text_col: str = "text",
    ) -> DataFrame:
        """Replace code points ``[start, end)`` of each text, re-encoding only around the edit.

        The resulting text, ``ids`` and ``last_tokens`` match a full re-encode of the new text.
        Positions are zero-based and clamped to the text; a null position means the end of the text.
        A null ``last_tokens`` table is computed first.
        """
        length = F.length(null_to_empty(text_col))
        start_pos = greatest(least(start, length), lit(0))
        end_pos = greatest(least(end, length), start_pos)
        inputs = (
            null_to_empty(text_col),
            col("last_tokens"),
            start_pos,
            end_pos,
            null_to_empty(replacement),
        )
        output_types = {text_col: "string", "ids": "binary", "last_tokens": "binary"}
        return self._add(editable_df, _BatchCodec.edit, output_types, *inputs)

    def append(
        self, editable_df: DataFrame, suffix: Column, text_col: str = "text"
    ) -> DataFrame:
        """Append ``suffix`` to each text using :meth:`edit`."""
        end = lit(None).cast("int")
        return self.edit(editable_df, end, end, suffix, text_col)

    def _add(
        self,
        df: DataFrame,
        method: Callable[..., Sequence[pa.Array]],
        output_types: Mapping[str, str],
        *inputs: Column,
    ) -> DataFrame:
        get_codec = self._worker
        fields = [f"field_{i}" for i in range(len(output_types))]

        def apply_codec(*arrays: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(method(get_codec(), *arrays), fields)

        schema = ",".join(
            f"{field}:{dtype}" for field, dtype in zip(fields, output_types.values())
        )
        temp_col = unused_column_name(df, "coded")
        result_df = df.withColumn(
            temp_col, map_slices(apply_codec, f"struct<{schema}>", *inputs)
        )
        output_cols = {
            name: col(temp_col)[field] for name, field in zip(output_types, fields)
        }
        return result_df.select(*merge_result_columns(df, output_cols))


class _BatchCodec:
    """Worker-side implementation of :class:`BpeCodec`, mapping Arrow arrays to lists of arrays."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._bpe = PrefixBpe(ranks)
        self._pieces = BoundedCache(
            lambda piece: _pack_token_ids(self._bpe.encode_piece(piece))
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        # The final entry is a null sentinel that all out-of-range ids map to.
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        encode_piece = self._pieces.__getitem__
        split = self._bpe.split
        encoded = [
            b"".join(map(encode_piece, split(text))) for text in texts.to_pylist()
        ]
        return [pa.array(encoded, pa.binary())]

    def decode(self, packed_ids: pa.Array) -> list[pa.Array]:
        sizes = pc.binary_length(packed_ids).to_numpy()
        is_aligned = sizes % TOKEN_ID_DTYPE.itemsize == 0
        ids = np.frombuffer(
            b"".join(packed_ids.filter(is_aligned).to_pylist()), TOKEN_ID_DTYPE
        )
        offsets = np.cumsum(
            [0, *(sizes * is_aligned // TOKEN_ID_DTYPE.itemsize)], dtype=np.int32
        )
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        token_lists = pa.ListArray.from_arrays(
            offsets, tokens, mask=pa.array(~is_aligned)
        )
        return [pc.binary_join(token_lists, b"")]

    def round_trip(self, texts: pa.Array) -> list[pa.Array]:
        encoded = self.encode(texts)
        return encoded + self.decode(*encoded)

    def tabulate(self, texts: pa.Array) -> list[pa.Array]:
        return self._editable(
            (text, self._bpe.table(text)) for text in texts.to_pylist()
        )[1:]

    def edit(self, *arrays: pa.Array) -> list[pa.Array]:
        def apply_edit(
            text: str, packed: bytes | None, *edit_args
        ) -> tuple[str, list[int]]:
            table = (
                np.frombuffer(packed, TOKEN_ID_DTYPE).tolist()
                if packed
                else self._bpe.table(text)
            )
            return self._bpe.edit(text, table, *edit_args)

        return self._editable(map(apply_edit, *(array.to_pylist() for array in arrays)))

    def _editable(
        self, text_table_pairs: Iterable[tuple[str, list[int]]]
    ) -> list[pa.Array]:
        rows = [
            (
                text,
                _pack_token_ids(list(self._bpe.ids(text, table))),
                _pack_token_ids(table),
            )
            for text, table in text_table_pairs
        ]
        return [pa.array(values) for values in zip(*rows)]


def _pack_token_ids(ids: Sequence[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()
