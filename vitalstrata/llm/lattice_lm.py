"""Score documents with a unigram language model over subword pieces (Kudo 2018).

A text's probability is the sum over all its segmentations, computed with the forward algorithm in log space. The
vocabulary is fixed, and its scores weight the segmentations. Expectation maximisation (EM) can first adapt the
scores to the training documents; it neither adds nor removes pieces.

Each document is tokenised into ASCII-lowercased words plus one end token. Pieces never cross word boundaries, so
the sum factors by word and each distinct word in the corpus is scored once. The most frequent words are broadcast.
Only the remaining words go through a shuffle join, which avoids skew from hot keys.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from vitalstrata.llm.batches import (
    lengths_to_offsets,
    ship_library,
    split_batches,
    slice_by_text_size,
)
from vitalstrata.llm.columns import text_or_empty
from vitalstrata.llm.piece_lattice import Lattice
from vitalstrata.llm.piece_vocabulary import PieceVocabulary
from vitalstrata.sources.scratch import materialized

ADAPTATION_STEPS = 2
MAX_COMMON_WORDS = 250_000

# The end token is the empty string, so it cannot collide with a real word.
_END_TOKEN = ""
_WORD_SMOOTHING = 0.5
_PRIOR_WEIGHT = 1000.0
_MAX_COMMON_WORD_LENGTH = 256
_SUM_COLUMN_TYPES = {"n_known": "bigint", "base_score": "double", "score": "double"}


def score_documents(
    documents: DataFrame,
    held_out: Column,
    model_path: str,
    adaptation_steps: int = ADAPTATION_STEPS,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Score each ``(doc_id, text)`` row, training on all rows where ``held_out`` is not true.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. ``score`` is the log10
    probability of the text and its end token under the lattice model. ``base_score`` is the same quantity under a
    word-count baseline with add-0.5 smoothing, and ``n_known`` counts the tokens seen in training.

    Null or empty text yields only the end token. Rows are scored and counted independently, even with null or
    duplicate ids. Other columns are ignored, and empty input returns an empty result. ``max_common_words`` limits
    the broadcast size and does not affect the result.
    """
    spark = documents.sparkSession
    ship_library(spark)
    vocabulary = spark.sparkContext.broadcast(PieceVocabulary.load(model_path))
    texts = documents.select(
        col("doc_id").cast("bigint"),
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty().alias("text"),
    )
    partial_counts = texts.mapInArrow(
        _count_words, "word string, uses bigint, trained bigint"
    )
    word_counts = materialized(
        partial_counts.groupBy("word")
        .sum("uses", "trained")
        .toDF("word", "uses", "trained")
    )
    train_count = col("trained")
    train_tokens, n_distinct = word_counts.agg(
        coalesce(F.sum(train_count), lit(0)), count_if(train_count > 0)
    ).first()

    scores = vocabulary.value.scores
    for _ in range(adaptation_steps):
        scores = _run_em_step(word_counts.filter(train_count > 0), vocabulary, scores)
    lexicon = word_counts.select(
        "word",
        "uses",
        (train_count > 0).cast("bigint").alias("n_known"),
        log10(
            (train_count + _WORD_SMOOTHING)
            / (train_tokens + _WORD_SMOOTHING * (n_distinct + 1))
        ).alias("base_score"),
        _log10_marginal(col("word"), vocabulary, scores).alias("score"),
    )
    scored = _sum_scores_by_document(texts, lexicon, max_common_words).withColumn(
        "train_tokens", lit(train_tokens).cast("bigint")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return each token's row index and the dictionary-encoded tokens. An appended space yields the end token."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), _END_TOKEN, " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return (
        pc.list_parent_indices(tokens).to_numpy(),
        tokens.flatten().dictionary_encode(),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows, tokens = _tokenize(batch["text"])
        codes = tokens.indices.to_numpy()
        held_out = batch["held_out"].to_numpy(zero_copy_only=False)
        train_counts = np.bincount(
            codes[~held_out[rows]], minlength=len(tokens.dictionary)
        )
        yield pa.record_batch(
            {
                "word": tokens.dictionary,
                "uses": np.bincount(codes),
                "trained": train_counts,
            }
        )


def _run_em_step(
    word_counts: DataFrame, vocabulary: Broadcast, scores: np.ndarray
) -> np.ndarray:
    """Run one EM step over all training words, using the vocabulary's original scores as a weak prior."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(scores))
        for batch in split_batches(batches):
            weights = batch["trained"].to_numpy()
            counts += Lattice(vocabulary.value, batch["text"]).expected_counts(
                scores, weights
            )
            counts[vocabulary.value.end_id] += weights[
                _is_end_token(batch["text"])
            ].sum()
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "expected": counts[counts != 0]}
        )

    partial_counts = word_counts.select(
        col("word").alias("text"), "trained"
    ).mapInArrow(run_e_step, "piece bigint, expected double")
    pieces, totals = partial_counts.groupBy("piece").sum("expected").toArrow().columns
    counts = _PRIOR_WEIGHT * np.exp(vocabulary.value.scores)
    counts[pieces.to_numpy()] += totals.to_numpy()
    return np.log(counts / counts.sum())


def _log10_marginal(word: Column, vocabulary: Broadcast, scores: np.ndarray) -> Column:
    @arrow_udf("double")
    def log10_marginal(words: pa.Array) -> pa.Array:
        lattices = (
            Lattice(vocabulary.value, words[rows]) for rows in slice_by_text_size(words)
        )
        log_probs = np.concatenate(
            [lattice.log_marginals(scores) for lattice in lattices]
        )
        return pa.array(
            np.where(_is_end_token(words), scores[vocabulary.value.end_id], log_probs)
            / math.log(10)
        )

    return log10_marginal(word)


def _is_end_token(words: pa.Array) -> np.ndarray:
    return pc.equal(words, _END_TOKEN).to_numpy(zero_copy_only=False)


def _most_frequent_words(lexicon: DataFrame, limit: int) -> pa.Table:
    """Return at most ``limit`` short words: all those above a count cutoff derived from the frequency histogram."""
    short_words = lexicon.filter(octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    frequencies, n_words = (
        short_words.groupBy("uses")
        .count()
        .orderBy(desc("uses"))
        .limit(limit + 1)
        .toArrow()
        .columns
    )
    cutoff = frequencies.to_numpy()[np.cumsum(n_words.to_numpy()) > limit].max(
        initial=0
    )
    return (
        short_words.filter(col("uses") > int(cutoff))
        .drop("uses")
        .toArrow()
        .combine_chunks()
    )


def _sum_scores_by_document(
    texts: DataFrame, lexicon: DataFrame, max_common_words: int
) -> DataFrame:
    common_words = texts.sparkSession.sparkContext.broadcast(
        _most_frequent_words(lexicon, max_common_words)
    )

    def sum_common_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, tokens = _tokenize(batch["text"])
            lookup_indices = (
                pc.index_in(tokens.dictionary, common_words.value["word"])
                .fill_null(-1)
                .take(tokens.indices)
                .to_numpy()
            )
            is_rare = lookup_indices < 0
            columns = {"doc_id": batch["doc_id"], "held_out": batch["held_out"]}
            columns["n_tokens"] = np.bincount(rows)
            rare_offsets = lengths_to_offsets(
                np.bincount(rows[is_rare], minlength=len(batch))
            )
            columns["rare"] = pa.ListArray.from_arrays(
                rare_offsets, tokens.filter(is_rare).dictionary_decode()
            )
            for name in _SUM_COLUMN_TYPES:
                values = np.append(common_words.value[name].to_numpy(), 0)
                columns[name] = np.bincount(rows, values[lookup_indices]).astype(
                    values.dtype
                )
            yield pa.record_batch(columns)

    sum_fields = ", ".join(
        f"{name} {data_type}" for name, data_type in _SUM_COLUMN_TYPES.items()
    )
    schema = f"doc_id bigint, held_out boolean, n_tokens bigint, rare array<string>, {sum_fields}"
    partial_sums = materialized(
        texts.mapInArrow(sum_common_words, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_words = partial_sums.select("row", explode("rare").alias("word")).join(
        lexicon, "word"
    )
    rare_sums = rare_words.groupBy("row").agg(
        struct(*(F.sum(name).alias(name) for name in _SUM_COLUMN_TYPES)).alias("rest")
    )
    totals = {
        name: col(name) + coalesce(col("rest")[name], lit(0))
        for name in _SUM_COLUMN_TYPES
    }
    return partial_sums.drop("rare").join(rare_sums, "row", "left").withColumns(totals)
