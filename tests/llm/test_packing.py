"""Tests that sequence packing preserves tokens, respects the window size and minimises padding."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from recordflow.llm import queries
from recordflow.llm.batches import resolve_tokenizer_path
from recordflow.llm.packing import assemble_sequences, tokenise_and_split, pack_pieces
from recordflow.llm.packing_plan import (
    find_exact_fit_combinations,
    plan_packing,
    solve_repeats,
)
from recordflow.llm.word_encoder import WordEncoder
from recordflow.sources.tables import read_table
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import NO_BROADCAST, to_multiset, make_df, settings, to_tuples

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"


def reference_token_ids(tokenizer_name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def sequence_lengths(placements: list[tuple]) -> list[int]:
    """Return each sequence's token count from contiguous ``(sequence_id, offset, length)`` rows."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return [sum(lengths) for lengths in sequences.values()]


def test_finds_all_exact_fit_combinations_of_up_to_three_lengths():
    present = np.random.default_rng(1).random(41) < 0.6
    lengths = sorted({0, *np.flatnonzero(present).tolist()})
    expected = [
        list(c) for c in combinations_with_replacement(lengths, 3) if sum(c) == 40
    ]
    assert find_exact_fit_combinations(present, 40).tolist() == expected


@pytest.mark.parametrize("seed", range(3))
def test_repeats_satisfy_least_squares_optimality_conditions(seed):
    histogram = np.random.default_rng(seed).integers(0, 100, 33) * (np.arange(33) > 0)
    combinations = find_exact_fit_combinations(histogram > 0, 32)
    matrix = np.stack(
        [np.bincount(row, minlength=33)[1:] for row in combinations], axis=1
    )
    repeats = solve_repeats(combinations, histogram)
    descent = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert (
        repeats.min() >= 0
        and descent.max() < 0.1
        and abs(descent[repeats > 0]).max() < 0.1
    )


@pytest.mark.parametrize("seed", range(20))
def test_plan_covers_histogram_exactly(seed):
    rng = random.Random(seed)
    window = rng.choice([1, 2, 7, 64, 200])
    histogram = {
        rng.randint(1, window): 10 ** rng.randrange(11) for _ in range(seed * 3)
    }
    packed_counts = Counter()
    for length_counts, repeats in plan_packing(histogram, window):
        assert 0 < sum(length_counts.elements()) <= window
        packed_counts.update(
            {length: count * repeats for length, count in length_counts.items()}
        )
    assert packed_counts == histogram


@pytest.mark.parametrize("typical_length", [30, 500])
def test_plan_has_negligible_padding(typical_length):
    lengths = np.random.default_rng(1).lognormal(np.log(typical_length), 0.9, 100_000)
    lengths = lengths.astype(int) % 2048 + 1
    num_sequences = sum(
        repeats for _, repeats in plan_packing(Counter(lengths.tolist()), 2048)
    )
    assert lengths.sum() / (2048 * num_sequences) > 0.998


def test_word_encoder_matches_reference_tokenizer_on_unicode_text():
    rng = random.Random(1)
    characters = [*map(chr, range(0x180)), *"aeinst .," * 60, "\u0301"]
    texts = [
        "".join(rng.choices(characters, k=rng.randrange(200))) for _ in range(2000)
    ]
    texts += [letter * count + "." for letter in "aßÉ" for count in range(40)]
    tokenizer_json = Path(resolve_tokenizer_path(queries.PACKING_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    encoded = WordEncoder(tokenizer_json).encode(pa.array(texts)).to_pylist()
    assert [[*np.frombuffer(ids, "<u4"), 1] for ids in encoded] == reference_token_ids(
        queries.PACKING_TOKENIZER, texts
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "a " * 63,
        "a " * 64,
        *(prose(n, n) for n in range(60)),
    ]
    rows = [*enumerate(texts), (4, "one"), (4, "one"), (None, prose(1))]
    docs = with_clashing_columns(make_df(spark, DOCS_SCHEMA, rows))
    packed_df = pack_pieces(
        tokenise_and_split(docs, resolve_tokenizer_path(name), end_id=1, window=64),
        window=64,
    )
    sequences = {}
    for sequence_id, ids, lengths in to_tuples(
        assemble_sequences(packed_df, window=64, pad_id=7)
    ):
        sequences[sequence_id] = np.frombuffer(ids, "<u4").tolist()
        assert sequences[sequence_id][sum(lengths) :] == [7] * (64 - sum(lengths))

    columns = ["doc_id", "doc_tokens", "start", "sequence_id", "offset", "length"]
    placements = to_tuples(packed_df.select(columns))
    assert max(sequence_lengths([placement[3:] for placement in placements])) == 64
    assert to_multiset(
        (*doc_fields, tuple(sequences[sequence_id][offset : offset + length]))
        for *doc_fields, sequence_id, offset, length in placements
    ) == to_multiset(
        (doc_id, len(ids), start, tuple(ids[start : start + 64]))
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(name, [text for _, text in rows])
        )
        for start in range(0, len(ids), 64)
    )


def test_packing_is_independent_of_partitioning_with_skewed_lengths(spark):
    rows = [(n, 0, 5 if n % 3 == 0 else n % 31 + 1) for n in range(3000)]
    baseline = to_tuples(pack_pieces(make_df(spark, PIECES_SCHEMA, rows), window=32))
    reordered_df = with_clashing_columns(
        make_df(spark, PIECES_SCHEMA, rows[::-1])
    ).repartition(7)
    with settings(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        repacked_df = pack_pieces(reordered_df, window=32)
        assert to_multiset(
            repacked_df.select("doc_id", "start", "length", "sequence_id", "offset")
        ) == to_multiset(baseline)
    token_counts = sequence_lengths([(row[3], row[4], row[2]) for row in baseline])
    assert (
        max(token_counts) == 32 and sum(token_counts) / (32 * len(token_counts)) > 0.98
    )


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert (
        to_tuples(pack_pieces(queries.build_checksummed_pieces(documents(spark, []))))
        == []
    )
    with pytest.raises(ValueError, match="2 pieces have no length from 1 to 8"):
        pack_pieces(
            make_df(spark, PIECES_SCHEMA, [(1, 0, 9), (2, 0, None), (3, 0, 8)]),
            window=8,
        )


def test_query_covers_every_token_exactly_once(spark, medium_tables):
    texts = dict(
        to_tuples(
            read_table(spark, medium_tables, "documents").select("doc_id", "text")
        )
    )
    ids = dict(
        zip(texts, reference_token_ids(queries.PACKING_TOKENIZER, texts.values()))
    )
    rows = to_tuples(queries.packed_sequences(spark, medium_tables))
    pieces = defaultdict(list)
    for doc_id, start, length, checksum, doc_tokens, _, _ in sorted(rows):
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4")
        )
        assert doc_tokens == len(ids[doc_id])
        pieces[doc_id].append((start, length))
    for doc_id, tokens in ids.items():
        starts, lengths = zip(*pieces[doc_id])
        assert [*starts, len(tokens)] == list(accumulate(lengths, initial=0))
    token_counts = sequence_lengths([(row[5], row[6], row[2]) for row in rows])
    assert (
        max(token_counts) == 2048
        and sum(token_counts) / (2048 * len(token_counts)) > 0.99
    )
