"""Encode text as SentencePiece ids with a single-pass Viterbi search, and decode ids back to text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, lit, make_valid_utf8

from vitalstrata.llm.batches import (
    lengths_to_offsets,
    ship_library,
    slice_by_size,
    slice_by_text_size,
)
from vitalstrata.llm.piece_lattice import Lattice
from vitalstrata.llm.piece_vocabulary import PieceVocabulary

_UNKNOWN_TEXT = "\N{REPLACEMENT CHARACTER}".encode()


class SubwordCodec:
    """Column functions for encoding and decoding with one vocabulary. They read only their input and need no shuffle.

    Unigram vocabularies use the most likely segmentation. For BPE vocabularies, the same search is restricted to
    adjacent pieces consistent with the merge order, so the ids match SentencePiece exactly. Text is not normalized,
    and a literal SentencePiece whitespace marker is encoded as bytes, so any text round-trips losslessly.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        ship_library(spark)
        self._vocabulary = spark.sparkContext.broadcast(
            PieceVocabulary.load(model_path)
        )

    def encode(self, text: Column) -> Column:
        """Encode text as token ids without truncation. Null or empty text returns an empty array.

        Out-of-vocabulary characters use byte fallback. Ties between segmentations go to the one with the longer
        final piece, so encoding is deterministic.
        """
        vocabulary = self._vocabulary

        @arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _encode_batch(texts[row_slice], vocabulary.value)
                    for row_slice in slice_by_text_size(texts)
                ]
            )

        # Mark as nondeterministic so Catalyst does not repeat the search in every Python UDF that reads the ids.
        return encode_pieces.asNondeterministic()(_null_to_empty(text))

    def encode_and_check(self, text: Column) -> Column:
        """Return a struct of the ``ids`` from :meth:`encode` and ``restored``, true if the text round-trips exactly."""
        vocabulary = self._vocabulary

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = _encode_batch(texts, vocabulary.value)
            is_lossless = pc.equal(
                _decode_batch(ids, vocabulary.value), texts.cast(pa.binary())
            )
            return pa.StructArray.from_arrays([ids, is_lossless], ["ids", "restored"])

        @arrow_udf("struct<ids: array<int>, restored: boolean>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    encode_and_verify(texts[row_slice])
                    for row_slice in slice_by_text_size(texts)
                ]
            )

        return encode_pieces.asNondeterministic()(_null_to_empty(text))

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text. A null array returns an empty string, and control tokens are skipped.

        Null ids, unknown ids and invalid UTF-8 bytes decode to the Unicode replacement character.
        """
        vocabulary = self._vocabulary

        @arrow_udf("binary")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            byte_sizes = (
                pc.list_value_length(id_lists).to_numpy() * np.dtype(np.int32).itemsize
            )
            return pa.concat_arrays(
                [
                    _decode_batch(id_lists[row_slice], vocabulary.value)
                    for row_slice in slice_by_size(byte_sizes)
                ]
            )

        return make_valid_utf8(decode_pieces(coalesce(ids, array())).cast("string"))


def _null_to_empty(text: Column) -> Column:
    return coalesce(text.cast("string"), lit(""))


def _encode_batch(texts: pa.Array, vocabulary: PieceVocabulary) -> pa.Array:
    """Encode a batch of texts. For BPE, merge order determines the segmentation, so scores only penalize byte fallback."""
    scores = (
        np.where(np.isfinite(vocabulary.merge_ranks), 0.0, -1.0)
        if vocabulary.merge_order
        else vocabulary.scores
    )
    return Lattice(vocabulary, texts).best_paths(scores, vocabulary.merge_order)


def _decode_batch(id_lists: pa.Array, vocabulary: PieceVocabulary) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(vocabulary.texts)
    pieces = pa.array([*vocabulary.texts, _UNKNOWN_TEXT]).take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(pc.list_value_length(id_lists).to_numpy()), pieces
        ),
        b"",
    )
    return pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, b""),
        decoded,
    )
