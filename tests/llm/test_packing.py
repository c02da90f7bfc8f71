import math
import random
from functools import cache
from itertools import accumulate, groupby
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    make_documents_df,
    sort_rows,
    generate_prose,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from vitalstrata.llm import queries
from vitalstrata.llm.batches import tokenizer_file
from vitalstrata.llm.bin_completion import best_fit_decreasing, lower_bound, pack
from vitalstrata.llm.packing import assemble_sequences, pack_pieces
from vitalstrata.llm.token_pieces import tokenize_and_chunk
from vitalstrata.operators.frames import literal_table

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "It 's it's ΟΔΟΣ. İ é ́x a b a\x1cb 日本語 😀 <|endoftext|>12"),
    (5, "a " * 63),
    (6, "a " * 64),
    (7, generate_prose(3, 30_000)),
    (8, "x" * 3000 + " \x01 a\x01"),
    (9, "twice"),
    (9, "twice"),
    (None, "nameless"),
]


def reference_pieces(rows, tokenizer_name: str, chunk_size: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for i, start in enumerate(range(0, len(ids), chunk_size)):
            pieces.append(
                (
                    doc_id,
                    i,
                    start,
                    len(ids[start : start + chunk_size]),
                    ids[start : start + chunk_size].tobytes(),
                )
            )
    return sort_rows(pieces)


def get_validated_sequence_lengths(packed_df) -> list[int]:
    """Assert that piece offsets are contiguous from zero and return the length of each sequence."""
    sequence_lengths = []
    for _, rows in groupby(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"),
        lambda row: row[0],
    ):
        _, offsets, lengths = zip(*rows)
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        sequence_lengths.append(sum(lengths))
    return sequence_lengths


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def find_min_bins(num_placed: int, loads: tuple) -> int:
        if num_placed == len(lengths):
            return len(loads)
        candidates = [
            (*loads[:i], load + lengths[num_placed], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            find_min_bins(num_placed + 1, tuple(sorted(candidate)))
            for candidate in candidates
            if max(candidate) <= capacity
        )

    return find_min_bins(0, ())


def test_sample_corpus_is_chunked_correctly_and_packed_optimally(
    spark, corpus_dir, corpus_texts
):
    packed_df = queries.sequence_packing(spark, corpus_dir)
    pieces = reference_pieces(corpus_texts.items(), "word_bpe_49k.json", 4096)
    expected = [(*piece[:4], crc32(piece[4])) for piece in pieces]
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    sequence_lengths = get_validated_sequence_lengths(packed_df)
    assert max(sequence_lengths) <= 4096 and len(sequence_lengths) == math.ceil(
        sum(sequence_lengths) / 4096
    )


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_token_ids_match_full_text_encoding(spark, file):
    pieces_df = tokenize_and_chunk(
        make_documents_df(spark, EDGE_CASE_ROWS), tokenizer_file(file), 64, 1
    )
    assert collect_sorted_rows(pieces_df) == reference_pieces(EDGE_CASE_ROWS, file, 64)


def test_pieces_round_trip_through_assembled_sequences(spark):
    pieces_df = tokenize_and_chunk(
        make_documents_df(spark, EDGE_CASE_ROWS),
        tokenizer_file("word_bpe_49k.json"),
        64,
        1,
    )
    sequences = assemble_sequences(pack_pieces(pieces_df, 64)).collect()
    assert all(len(row.ids) == 4 * row.length <= 4 * 64 for row in sequences)
    assert collect_sorted_rows(pieces_df, "doc_id", "piece", "ids") == sort_rows(
        (
            span.doc_id,
            span.piece,
            row.ids[4 * span.offset : 4 * (span.offset + span.length)],
        )
        for row in sequences
        for span in row.pieces
    )


def test_packing_uses_shuffled_hash_join_without_sort_or_broadcast(spark):
    packed_df = pack_pieces(
        spark.range(1, 8).selectExpr("id AS length", "repeat('x', 4 * id) AS ids"), 8
    )
    plan = get_physical_plan(packed_df)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "Broadcast" not in plan
    assert sorted(get_validated_sequence_lengths(packed_df)) == [4, 8, 8, 8]


def test_repacking_across_shards_reaches_lower_bound(spark):
    lengths = random.Random(1).choices(range(1, 120), k=3000)
    pieces_df = with_conflicting_columns(
        literal_table(spark, zip(sorted(lengths)), "length bigint")
    )
    packed_df = pack_pieces(pieces_df, 512, shard_pieces=150)
    sequence_lengths = get_validated_sequence_lengths(packed_df)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id"]
    assert (
        sum(sequence_lengths) == sum(lengths)
        and max(sequence_lengths) <= 512
        and len(sequence_lengths) == lower_bound(lengths, 512)
    )


def test_invalid_lengths_get_separate_sequences_and_empty_input_returns_no_rows(spark):
    packed_df = pack_pieces(
        literal_table(spark, zip([None, 0, -1, 9, 8, 4, 4]), "length int"), 8
    )
    assert (
        packed_df.count() == 7
        and packed_df.select("sequence_id").distinct().count() == 6
    )
    assert (
        pack_pieces(
            tokenize_and_chunk(
                make_documents_df(spark, []), tokenizer_file("word_bpe_49k.json"), 8, 1
            )
        ).count()
        == 0
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 40) | st.integers(8, 21), max_size=11))
def test_search_is_optimal_with_large_step_limit(lengths):
    bins = pack(lengths, 40, max_steps=10**7)
    assert sorted(sum(bins, [])) == sorted(lengths) and all(
        sum(items) <= 40 for items in bins
    )
    assert lower_bound(lengths, 40) <= len(bins) == optimal_bin_count(lengths, 40)


def test_search_outperforms_best_fit_and_falls_back_at_step_limit():
    lengths = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert (
        len(best_fit_decreasing(lengths, 100)) == 110
        and len(pack(lengths, 100, max_steps=100_000)) == 90
    )
    assert pack(lengths, 100, max_steps=5) == best_fit_decreasing(lengths, 100)
