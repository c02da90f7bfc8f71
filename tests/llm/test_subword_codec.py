import math
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    make_documents_df,
    get_physical_plan,
    generate_prose,
    collect_sorted_rows,
)
from vitalstrata.llm import queries
from vitalstrata.llm.batches import tokenizer_file
from vitalstrata.llm.piece_lattice import Lattice
from vitalstrata.llm.piece_vocabulary import PieceVocabulary
from vitalstrata.llm.subword_codec import SubwordCodec
from vitalstrata.operators.frames import literal_table

MODEL = "piece_bpe_32k.model"


@cache
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary.load(tokenizer_file(MODEL))


@cache
def sentencepiece() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_file(MODEL))


@cache
def piece_ids() -> dict[bytes, int]:
    return {text: piece_id for piece_id, text in enumerate(vocabulary().texts) if text}


def enumerate_segmentations(text: bytes) -> list[list[int]]:
    prefixes = [
        text[:end] for end in range(1, len(text) + 1) if text[:end] in piece_ids()
    ]
    return (
        [
            [piece_ids()[prefix], *rest]
            for prefix in prefixes
            for rest in enumerate_segmentations(text[len(prefix) :])
        ]
        if text
        else [[]]
    )


@pytest.fixture(scope="module")
def codec(spark) -> SubwordCodec:
    return SubwordCodec(spark, tokenizer_file(MODEL))


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.text("theinor é.\n😀", max_size=8), min_size=1, max_size=14))
def test_lattice_matches_brute_force_segmentation(texts):
    scores = vocabulary().scores
    lattice = Lattice(vocabulary(), pa.array(texts))
    weights = np.arange(1, len(texts) + 1)
    expected = np.zeros(len(scores))
    results = zip(
        texts,
        weights,
        lattice.best_paths(scores).to_pylist(),
        lattice.log_marginals(scores),
        strict=True,
    )
    for text, weight, path, log_marginal in results:
        segmentations = enumerate_segmentations((text and " " + text).encode())
        log_probs = [scores[segmentation].sum() for segmentation in segmentations]
        assert path in segmentations and scores[path].sum() == pytest.approx(
            max(log_probs)
        )
        assert log_marginal == pytest.approx(np.logaddexp.reduce(log_probs))
        for segmentation, log_prob in zip(segmentations, log_probs, strict=True):
            np.add.at(
                expected, segmentation, weight * math.exp(log_prob - log_marginal)
            )
    assert np.allclose(lattice.expected_counts(scores, weights), expected)


def test_scores_are_normalized_and_ties_prefer_longer_last_piece():
    assert np.exp(vocabulary().scores).sum() == pytest.approx(1)
    uniform_vocab = PieceVocabulary(
        [b" ", b"a", b"b", b"c", b"ab", b"bc"], np.full(6, -1.0), end_id=0
    )
    assert Lattice(uniform_vocab, pa.array(["abc"])).best_paths(
        uniform_vocab.scores
    ).to_pylist() == [[0, 1, 5]]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.integers(259, 31_999) | st.text(" a=é\n😀", max_size=40), max_size=6
        ),
        max_size=20,
    )
)
def test_best_paths_with_merge_order_match_sentencepiece(text_parts):
    def to_text(part: int | str) -> str:
        return part if isinstance(part, str) else vocabulary().texts[part].decode()

    texts = ["".join(map(to_text, parts)) for parts in text_parts]
    scores = np.where(np.isfinite(vocabulary().merge_ranks), 0.0, -1.0)
    paths = Lattice(vocabulary(), pa.array(texts, pa.string())).best_paths(
        scores, vocabulary().merge_order
    )
    assert paths.to_pylist() == [sentencepiece().encode(text) for text in texts]


def test_sample_corpus_ids_match_sentencepiece(spark, corpus_dir, corpus_texts):
    encoded_df = queries.subword_ids(spark, corpus_dir)
    assert get_physical_plan(encoded_df).count("encode_pieces") == 1
    rows = encoded_df.toArrow().to_pylist()
    expected = {
        doc_id: sentencepiece().encode(text) for doc_id, text in corpus_texts.items()
    }
    assert {row["doc_id"]: row["ids"] for row in rows} == expected
    assert all(row["restored"] and row["n_ids"] == len(row["ids"]) for row in rows)


def test_edge_case_texts_round_trip(spark, codec):
    edge_cases = [
        None,
        "",
        " ",
        "  a\t\r\n b  ",
        "\N{LOWER ONE EIGHTH BLOCK}<s></s><0x41>\0",
        "日本語 😀 ﬁ",
    ]
    documents_df = make_documents_df(
        spark,
        [
            (None, text)
            for text in [
                *edge_cases,
                "twice",
                "twice",
                generate_prose(1, 200_000),
                "x" * 50_000,
            ]
        ],
    )
    rows = documents_df.select(
        "text", codec.decode(codec.encode(col("text")))
    ).collect()
    assert len(rows) == 10 and all((text or "") == decoded for text, decoded in rows)
    assert (
        make_documents_df(spark, [])
        .select(codec.decode(codec.encode(col("text"))))
        .collect()
        == []
    )


def test_invalid_ids_decode_to_replacement_characters(spark, codec):
    world_id = piece_ids()[b" world"]
    invalid_byte_id = piece_ids()[b"\xff"]
    records = [
        (0, None),
        (1, []),
        (2, [1, world_id, 2]),
        (3, [world_id, None, -5, 10**6]),
        (4, [invalid_byte_id]),
    ]
    decoded_df = literal_table(spark, records, "n int, ids array<int>").select(
        "n", codec.decode(col("ids"))
    )
    assert [text for _, text in collect_sorted_rows(decoded_df)] == [
        "",
        "",
        "world",
        "world���",
        "�",
    ]
