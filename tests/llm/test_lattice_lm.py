import math
from collections import Counter
from functools import cache
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    make_documents_df,
    sort_rows,
    generate_prose,
    collect_sorted_rows,
)
from tests.llm.test_subword_codec import MODEL, piece_ids, vocabulary
from vitalstrata.llm import queries
from vitalstrata.llm.batches import tokenizer_file
from vitalstrata.llm.columns import in_fold
from vitalstrata.llm.corpus import Corpus
from vitalstrata.llm.lattice_lm import score_documents

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "  The\x0bthe THE É é a b </s> "),
    (5, generate_prose(1, 50_000)),
    (6, "x" * 2000 + " 😀"),
    (7, "twice"),
    (7, "twice"),
    (8, "the unseen"),
    (None, "the nameless"),
]


@cache
def plain_marginal(word: bytes) -> float:
    """Compute the log10 marginal with a brute-force forward algorithm, using the unadapted vocabulary scores."""
    text = b" " + word
    scores = vocabulary().scores
    forward = [0.0]
    for end in range(1, len(text) + 1):
        starts = [
            start
            for start in range(max(end - 48, 0), end)
            if text[start:end] in piece_ids()
        ]
        forward.append(
            np.logaddexp.reduce(
                [
                    forward[start] + scores[piece_ids()[text[start:end]]]
                    for start in starts
                ]
            )
        )
    return (forward[-1] if word else scores[vocabulary().end_id]) / math.log(10)


def reference_scores(rows, is_held_out) -> list[tuple]:
    tokenised = [
        (doc_id, is_held_out(doc_id), [*(text or "").encode().lower().split(), b""])
        for doc_id, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenised if not held_out for token in tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return sort_rows(
        (
            *(
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
            sum(map(plain_marginal, tokens)),
        )
        for doc_id, held_out, tokens in tokenised
    )


@pytest.mark.parametrize("common_words", [0, 20, 250_000])
def test_edge_case_scores_are_independent_of_broadcast_word_count(spark, common_words):
    scored_df = score_documents(
        make_documents_df(spark, EDGE_CASE_ROWS),
        col("doc_id") == 8,
        tokenizer_file(MODEL),
        0,
        common_words,
    )
    assert collect_sorted_rows(scored_df) == [
        pytest.approx(row)
        for row in reference_scores(EDGE_CASE_ROWS, lambda doc_id: doc_id == 8)
    ]


def test_sample_counts_match_reference_and_adaptation_improves_held_out_scores(
    spark, corpus_dir, corpus_texts
):
    expected = reference_scores(
        corpus_texts.items(), lambda doc_id: crc32(str(doc_id).encode()) % 5 == 1
    )
    adapted = collect_sorted_rows(queries.lattice_lm_scores(spark, corpus_dir))
    assert [row[:-1] for row in adapted] == [
        pytest.approx(row[:-1]) for row in expected
    ]
    assert all(row[-1] < 0 for row in adapted)

    one_iteration_df = score_documents(
        Corpus(spark, corpus_dir).read("documents"),
        in_fold(1),
        tokenizer_file(MODEL),
        1,
    )
    held_out_scores = [
        sum(row[-1] for row in rows if row[1])
        for rows in (expected, collect_sorted_rows(one_iteration_df), adapted)
    ]
    assert held_out_scores[0] < held_out_scores[1] < held_out_scores[2]


def test_handles_empty_training_set(spark):
    assert (
        score_documents(
            make_documents_df(spark, []), lit(False), tokenizer_file(MODEL)
        ).count()
        == 0
    )
    scored_df = score_documents(
        make_documents_df(spark, [(1, "the")]), lit(True), tokenizer_file(MODEL)
    )
    assert collect_sorted_rows(scored_df) == [
        pytest.approx(
            (1, True, 2, 0, 0, 0.0, plain_marginal(b"the") + plain_marginal(b""))
        )
    ]
