"""Vectorised batch encoding of texts to token ids for a ``tokenizers`` tokenizer."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from recordflow.llm.batches import TOKEN_ID_DTYPE, BoundedCache

# Latin-1 letters with one optional trailing punctuation mark cover nearly all Western words.
_TRAILING_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]{{1,30}}[{_TRAILING_PUNCTUATION}]?$"

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTING_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == 32
]
_BYTE_TO_UNICODE = [
    chr(256 + _NON_PRINTING_BYTES.index(byte) if byte in _NON_PRINTING_BYTES else byte)
    for byte in range(256)
]


class WordEncoder:
    """Encodes an array of texts as packed token ids, exactly matching ``tokenizers`` output.

    A BPE tokenizer that marks word ends, lower-cases and drops whitespace encodes words regardless
    of context. Each distinct word in a batch is then encoded once: plain words with vectorised BPE
    merges, and the rest by the library. A sample text is used to check compatibility; other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_library = BoundedCache(self._encode_one, capacity=100_000)
        self.encode = self._encode_each

        model = json.loads(tokenizer_json)["model"]
        if _MergeTable.describes(model):
            self._merges = _MergeTable(model)
            sample = pa.array(
                [" It's 12 O'Clock,  at the\tCAFÉ .\r\n\nUnmistakably so! Straße "]
            )
            if self._encode_by_words(sample) == self._encode_each(sample):
                self.encode = self._encode_by_words

    def _encode_one(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, TOKEN_ID_DTYPE).tobytes()

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._by_library[text] for text in texts.to_pylist()], pa.binary()
        )

    def _encode_by_words(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        is_plain = pc.match_substring_regex(encoded.dictionary, _PLAIN_WORD_PATTERN)
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        plain_idx = np.flatnonzero(is_plain)
        fallback_idx = np.flatnonzero(~is_plain)

        order, merged = self._merges.apply(
            pc.utf8_lower(encoded.dictionary.take(plain_idx))
        )
        ids = pa.concat_arrays(
            [*merged, self._encode_each(encoded.dictionary.take(fallback_idx))]
        )
        inverse_order = np.argsort(np.concatenate([plain_idx[order], fallback_idx]))
        in_text_order = ids.take(inverse_order[encoded.indices.to_numpy()])
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, in_text_order), b""
        )


class _MergeTable:
    """The merge table of a byte-level BPE model with an end-of-word suffix."""

    @staticmethod
    def describes(model: dict) -> bool:
        suffix = model.get("end_of_word_suffix")
        tokens = (byte + end for byte in _BYTE_TO_UNICODE for end in ("", suffix))
        return bool(suffix) and all(token in model["vocab"] for token in tokens)

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pa.array(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], pa.int64()
        )
        self._results = np.array([vocab[left + right] for left, right in pairs])
        self._inner = np.array([vocab[byte] for byte in _BYTE_TO_UNICODE])
        self._final = np.array([vocab[byte + suffix] for byte in _BYTE_TO_UNICODE])

    def apply(self, words: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
        """Encode plain, lower-case ``words``; return word indices and packed ids in the same order.

        Words with the same token count form the rows of one matrix. Each row applies its
        lowest-rank merge and moves to the next narrower matrix, or is emitted if no merge applies.
        """
        lengths = pc.binary_length(words).to_numpy()
        offsets = np.cumsum(lengths) - lengths
        tokens = self._byte_tokens(words, lengths)
        word_ids = np.empty(0, np.int64)
        rows = np.empty(0, np.int64)
        order, packed_ids = [word_ids], []
        for width in range(lengths.max(initial=0), 0, -1):
            new_word_ids = np.flatnonzero(lengths == width)
            word_ids = np.concatenate([word_ids, new_word_ids])
            new_rows = tokens[offsets[new_word_ids, None] + np.arange(width)]
            rows = np.vstack([rows.reshape(-1, width), new_rows])

            merge_idx, rank = self._earliest_merges(rows)
            can_merge = rank < len(self._pairs)
            order.append(word_ids[~can_merge])
            packed_ids.append(_to_binary_array(rows[~can_merge]))
            word_ids = word_ids[can_merge]
            rows = rows[can_merge]
            merge_idx = merge_idx[can_merge]
            rows[np.arange(len(rows)), merge_idx] = self._results[rank[can_merge]]
            rows = rows[np.arange(width) != merge_idx[:, None] + 1]
        return np.concatenate(order), packed_ids

    def _byte_tokens(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return one token id per byte. A letter before trailing punctuation also ends a word."""
        data = np.frombuffer(words.buffers()[2], np.uint8, lengths.sum())
        is_final = np.roll(np.isin(data, list(_TRAILING_PUNCTUATION.encode())), -1)
        is_final[np.cumsum(lengths) - 1] = True
        return np.where(is_final, self._final[data], self._inner[data])

    def _earliest_merges(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and rank of each row's next merge; the rank is out of range if none."""
        # A row's last token ends a word, so pairs that span two rows never merge.
        pairs = rows.ravel() << 32 | np.roll(rows.ravel(), -1)
        ranks = pc.index_in(pairs, self._pairs).fill_null(len(self._pairs))
        ranks = ranks.to_numpy().reshape(rows.shape)
        merge_idx = ranks.argmin(axis=1)
        return merge_idx, ranks[np.arange(len(rows)), merge_idx]


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    binary_type = pa.binary(rows.shape[1] * TOKEN_ID_DTYPE.itemsize)
    data = pa.py_buffer(rows.astype(TOKEN_ID_DTYPE).tobytes())
    return pa.Array.from_buffers(binary_type, len(rows), [None, data]).cast(pa.binary())
