"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each language has a Bloom filter of its common n-grams. The filters share hash functions and are
stored with one bit per language in every cell, so a few lookups return a bitmask of all languages
that contain an n-gram. Hits for a text are counted per language and corrected for expected false
positives, and the highest-scoring language is predicted.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    explode,
    expr,
    lit,
    shiftright,
)

from recordflow.functions.columns import column, unused_column_name
from recordflow.llm.batches import map_slices, cache_per_worker, flat_map_slices
from recordflow.llm.rows import merge_result_columns, null_to_empty
from recordflow.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_CELL_BITS = 20
_CELLS = 1 << _CELL_BITS
_CELL_SHIFTS = (0, _CELL_BITS, 2 * _CELL_BITS)
_LETTERS_PER_BATCH = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filter that stores ``languages[i]`` in bit ``i % 8`` of ``cells[i // 8]``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    cells: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        label_col: str = "lang",
        orders: Sequence[int] = (2, 4),
        min_freq: float = 1e-5,
        max_ratio: float = 4.0,
    ) -> LanguageFilter:
        """Fit the filter on the n-grams of all rows with a non-null text and language label.

        An n-gram is added for a language if its relative frequency there is at least ``min_freq``,
        which bounds the filter at any corpus size. It is excluded as quoted foreign text if it is
        over ``max_ratio`` times as frequent in another language. Languages whose training text
        contains no letters are skipped.
        """
        labelled_df = docs.select(
            column(label_col).cast("string"), column(text_col)
        ).toDF("lang", "text")
        counts_df = materialize(
            _count_n_grams(labelled_df.dropna(), orders), "language-n-grams"
        )
        totals = counts_df.groupBy("lang").agg(F.sum("count").alias("total"))
        totals = totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(
                f"{label_col} has more than {MAX_LANGUAGES} different values"
            )

        languages = [row["lang"] for row in totals]
        cells = np.zeros((-(-len(languages) // 8), _CELLS), np.uint8)
        if languages:
            lang_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
            freq = col("count") / lit([row["total"] for row in totals])[lang_index]
            freq_df = counts_df.select(
                "hash", lang_index.alias("number"), freq.alias("share")
            )
            plane, cell, mask = _compute_nonzero_cells(freq_df, min_freq, max_ratio)
            cells[plane, cell] = mask
        return cls(tuple(languages), tuple(orders), cells)

    def false_positive_rates(self) -> np.ndarray:
        """Return the Bloom filter's estimated false positive rate for each language."""
        set_bit_counts = [
            np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in self.cells
        ]
        return (np.ravel(set_bit_counts)[: len(self.languages)] / _CELLS) ** len(
            _CELL_SHIFTS
        )

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score``, its n-gram hit rate (0 to 1) net of false positives.

        All n-grams in the text are scored. Ties go to the language with the most training text.
        The result is ``und`` with score 0 if the text is null or has no letters, or if the model
        has no languages. Identical texts get identical results, empty input gives empty output, and
        existing ``lang_pred`` and ``score`` columns are overwritten.
        """
        get_hasher = cache_per_worker(docs.sparkSession, _NGramHasher, self.orders)
        get_cells = cache_per_worker(docs.sparkSession, np.asarray, self.cells)
        labels = pa.array([*self.languages, UNDETERMINED])
        fp_rates = self.false_positive_rates()

        def predict_batch(texts: pa.Array) -> pa.Array:
            hits, n_gram_counts = _count_hits(
                get_cells(), get_hasher().n_grams(texts), len(texts)
            )
            hit_rates = hits[:, : len(fp_rates)] / np.maximum(n_gram_counts, 1)[:, None]
            scores = np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1)
            label_indices = np.column_stack([scores, n_gram_counts == 0]).argmax(axis=1)
            results = [
                labels.take(label_indices),
                pa.array(scores.max(axis=1, initial=0)),
            ]
            return pa.StructArray.from_arrays(results, ["lang_pred", "score"])

        temp_col = unused_column_name(docs, "language")
        prediction = map_slices(
            predict_batch,
            "struct<lang_pred:string,score:double>",
            null_to_empty(text_col),
        )
        output_cols = {field: col(temp_col)[field] for field in ("lang_pred", "score")}
        return docs.withColumn(temp_col, prediction).select(
            *merge_result_columns(docs, output_cols)
        )


class _NGramHasher:
    """Hashes the n-grams of lowercased words, treating word boundaries as characters."""

    def __init__(self, orders: Sequence[int]):
        self._orders = orders
        characters = map(chr, range(sys.maxunicode + 1))
        folded = (ord(char.lower()[0]) if char.isalpha() else 0 for char in characters)
        self._folded = np.fromiter(folded, np.uint32)

    def n_grams(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield non-empty blocks of n-grams as (text indices, hashes), ordered by text index."""
        padded = [f" {text} " for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        text_indices = np.repeat(
            np.arange(len(padded), dtype=np.int32), list(map(len, padded))
        )
        max_order = max(self._orders)
        for start in range(0, len(code_points), _LETTERS_PER_BATCH):
            block = text_indices[start : start + _LETTERS_PER_BATCH]
            letters = self._folded[code_points[start : start + len(block) + max_order]]
            letters = np.pad(letters, (0, max_order))
            hashes = np.zeros(len(block), np.uint64)
            has_letter = np.zeros(len(block), bool)
            within_word = np.ones(len(block), bool)
            for order in range(1, max_order + 1):
                last_chars = letters[order - 1 : order - 1 + len(block)]
                hashes += last_chars + np.uint32(1)
                hashes *= _HASH_MULTIPLIER
                has_letter |= last_chars > 0
                if order in self._orders and (valid := has_letter & within_word).any():
                    yield block[valid], _mix_hashes(hashes[valid])
                if order > 1:
                    within_word &= last_chars > 0


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the hashes in place so that every bit depends on all input characters."""
    hashes ^= hashes >> np.uint64(32)
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)


def _count_n_grams(labelled_df: DataFrame, orders: Sequence[int]) -> DataFrame:
    get_hasher = cache_per_worker(labelled_df.sparkSession, _NGramHasher, tuple(orders))

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            if blocks := [hashes for _, hashes in get_hasher().n_grams(texts)]:
                hashes, counts = np.unique(np.concatenate(blocks), return_counts=True)
                labels = pa.repeat(language, len(hashes))
                yield pa.record_batch({"lang": labels, "hash": hashes, "count": counts})

    partial_counts_df = flat_map_slices(
        labelled_df, count_batch, "lang string, hash long, count long"
    )
    return partial_counts_df.groupBy("lang", "hash").agg(F.sum("count").alias("count"))


def _compute_nonzero_cells(
    freq_df: DataFrame, min_freq: float, max_ratio: float
) -> list[np.ndarray]:
    """Collect the plane, index and mask of each non-zero cell; bounded by the filter's size."""
    max_freq = F.max("share").over(Window.partitionBy("hash"))
    cell_indices = (
        shiftright("hash", shift).bitwiseAND(_CELLS - 1) for shift in _CELL_SHIFTS
    )
    masks_df = (
        freq_df.filter(col("share") >= min_freq)
        .withColumn("highest", max_freq)
        .filter(col("share") * max_ratio >= col("highest"))
        .select("number", explode(array(*cell_indices)).alias("cell"))
        .groupBy(expr("number div 8"), "cell")
        .agg(expr("bit_or(shiftleft(1, number % 8))"))
    )
    return [values.to_numpy() for values in masks_df.toArrow().columns]


def _count_hits(
    cells: np.ndarray, blocks: Iterator[tuple[np.ndarray, np.ndarray]], num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's Bloom filter hit count per language bit, and its total n-gram count."""
    hits = np.zeros((num_texts, len(cells), 8))
    n_gram_counts = np.zeros(num_texts, np.int64)
    for text_indices, hashes in blocks:
        rows = slice(text_indices[0], text_indices[-1] + 1)
        offsets = (text_indices - text_indices[0]).astype(np.int64)
        n_gram_counts[rows] += np.bincount(offsets)
        cell_indices = [(hashes >> shift) & (_CELLS - 1) for shift in _CELL_SHIFTS]
        for plane_index, plane in enumerate(cells):
            masks = np.bitwise_and.reduce([plane[indices] for indices in cell_indices])
            mask_counts = np.bincount(
                offsets * 256 + masks, minlength=(offsets[-1] + 1) * 256
            )
            hits[rows, plane_index] += (
                mask_counts.reshape(-1, 256).astype(float) @ _BITS_OF_BYTE
            )
    return hits.reshape(num_texts, 8 * len(cells)), n_gram_counts
