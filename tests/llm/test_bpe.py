"""Tests comparing the prefix BPE encoder with tiktoken, and incremental edits with re-encoding."""

from __future__ import annotations

import hashlib
import random
import sys
import unicodedata

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import col, lit, when

from recordflow.llm import queries
from recordflow.llm.batches import BoundedCache, resolve_tokenizer_path
from recordflow.llm.bpe import BpeCodec, read_ranks
from recordflow.llm.prefix_bpe import SPLIT_PATTERN, PrefixBpe
from recordflow.sources.tables import read_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
)
from tests.support import to_multiset, make_df, to_tuples

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = [
    "the",
    "ing",
    "e",
    "r",
    "'",
    "l",
    " ",
    " ",
    "\n",
    "\u00a0",
    "42",
    "é",
    "猫",
    "🦉",
    ".",
]


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode(bpe: PrefixBpe, text: str) -> list[int]:
    return [token for piece in bpe.split(text) for token in bpe.encode_piece(piece)]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(queries.BPE_RANKS))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_reference_encoder(ranks)


@pytest.mark.parametrize("seed", range(30))
def test_matches_tiktoken_on_random_vocabularies_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(16)
    )
    ranks = SINGLE_BYTE_RANKS | {
        token: 256 + index for index, token in enumerate(tokens)
    }
    text = " ".join(
        "".join(rng.choices("ab", k=rng.randint(1, 20))) + "." for _ in range(80)
    )
    text += ".".join(token.decode() for token in tokens)
    assert encode(PrefixBpe(ranks), text) == make_reference_encoder(ranks)(text)


def test_matches_tiktoken_on_unicode_scripts_and_whitespace(ranks, expected_ids):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    sample = [*assigned[:600], *assigned[600::37], *filter(str.isspace, assigned)]
    text = "".join(f"a{char}1 {char}{char}." for char in sample)
    assert encode(PrefixBpe(ranks), text) == expected_ids(text)


def test_prefix_table_holds_last_token_of_each_prefix(ranks, expected_ids):
    word = "counterrevolutionaries"
    prefixes = [word[:end] for end in range(1, len(word) + 1)]
    assert PrefixBpe(ranks).table(word) == [
        expected_ids(prefix)[-1] for prefix in prefixes
    ]


def test_incremental_edits_match_full_reencoding(ranks, expected_ids):
    rng = random.Random(1)
    bpe = PrefixBpe(ranks)
    text = ""
    table = []
    for _ in range(1500):
        start = rng.randint(0, len(text))
        end = min(len(text), start + rng.randrange(2 + len(text) // 8))
        replacement = "".join(rng.choices(FRAGMENTS, k=rng.randrange(4)))
        expected_text = text[:start] + replacement + text[end:]
        text, table = bpe.edit(text, table, start, end, replacement)
        assert (text, table) == (expected_text, bpe.table(expected_text))
        assert list(bpe.ids(text, table)) == expected_ids(expected_text)


def test_edit_preserves_table_entries_of_other_words(ranks):
    bpe = PrefixBpe(ranks)
    text = "first second third fourth"
    sentinel_table = [-1] * 5 + bpe.table(text)[5:12] + [-1] * 13
    _, table = bpe.edit(text, sentinel_table, 8, 9, "kk")
    assert table == [-1] * 5 + bpe.table(" sekkond") + [-1] * 13


def test_round_trips_edge_case_and_long_texts(spark, ranks, expected_ids):
    texts = [*EDGE_CASE_TEXTS * 2, LONG_TEXT, "ab" * 30_000, " " * 20_000 + "x"]
    codec = BpeCodec(spark, ranks)
    docs = with_clashing_columns(documents(spark, texts))
    expected = to_multiset(
        (pack_token_ids(expected_ids(text)), (text or "").encode(), "extra")
        for text in texts
    )
    for actual in (codec.round_trip(docs), codec.decode(codec.encode(docs))):
        assert to_multiset(actual.select("ids", "decoded", "row")) == expected
    assert to_tuples(codec.round_trip(documents(spark, []))) == []


def test_invalid_token_ids_decode_to_null(spark):
    packed_ids = [
        pack_token_ids([104, 105]),
        pack_token_ids([104, 256]),
        pack_token_ids([2**32 - 1]),
        b"cut",
        None,
        b"",
    ]
    df = make_df(spark, "n int, ids binary", enumerate(packed_ids))
    decoded = sorted(to_tuples(BpeCodec(spark, SINGLE_BYTE_RANKS).decode(df)))
    assert [row[2] for row in decoded] == [b"hi", None, None, None, b"", b""]
    with pytest.raises(ValueError, match="each of the 256 bytes"):
        BpeCodec(spark, {b"a": 0})


def test_codec_edit_and_append_update_text_and_token_ids(spark, ranks, expected_ids):
    edits = {
        ("the cat sat", 4, 7, "🦉 owl"): "the 🦉 owl sating",
        ("walk", -3, 0, "side"): "sidewalking",
        ("read me", 4, 99, None): "reading",
        (None, None, None, "s"): "sing",
    }
    codec = BpeCodec(spark, ranks)
    editable = codec.encode_editable(
        make_df(spark, "text string, a int, b int, new string", edits)
    )
    editable = editable.withColumn(
        "last_tokens", when(col("b") != 7, col("last_tokens"))
    )
    edited = codec.append(
        codec.edit(editable, col("a"), col("b"), col("new")), lit("ing")
    )
    assert to_multiset(edited.select("text", "ids")) == to_multiset(
        (text, pack_token_ids(expected_ids(text))) for text in edits.values()
    )


def test_bounded_cache_respects_size_limits():
    cache = BoundedCache(len, capacity=3)
    assert [cache["x" * size] for size in (1, 2, 3, 4, 1000)] == [1, 2, 3, 4, 1000]
    assert list(cache) == ["xxxx"]


def test_query_hashes_token_ids_and_decoded_text(spark, medium_tables, expected_ids):
    expected = []
    for doc_id, text, *_ in to_tuples(read_table(spark, medium_tables, "documents")):
        ids = expected_ids(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert to_multiset(queries.bpe_round_trip(spark, medium_tables)) == to_multiset(
        expected
    )
