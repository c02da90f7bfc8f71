"""Document quality classifier using boosted trees on character, word and line features.

Scores depend only on the text, which is never truncated. Null text is treated as an empty string, duplicate rows
get the same score, and empty input produces empty output.
"""

import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from vitalstrata.llm.batches import ship_library, iter_utf8_bytes
from vitalstrata.llm.boosting import BoostedTrees, Boosting
from vitalstrata.llm.columns import bounded_sample, text_or_empty

MAX_TRAINING_ROWS = 50_000
ACCEPT_THRESHOLD = 0.3

_PROSE_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    _PROSE_PUNCTUATION,
    "!?",
    set(string.punctuation) - set(_PROSE_PUNCTUATION + "!?"),
    [chr(byte) for byte in range(128, 256)],
)
_CLASS_MEMBERS = np.array(
    [[chr(byte) in members for byte in range(256)] for members in _CHARACTER_CLASSES],
    float,
)


class TextStatistics(NamedTuple):
    """Input features for the classifier. Character ratios are computed over UTF-8 bytes."""

    upper_case_share: float
    digit_share: float
    space_share: float
    prose_mark_share: float
    exclamation_share: float
    symbol_share: float
    non_ascii_share: float
    byte_entropy: float
    size: int
    words: int
    mean_word_length: float
    longest_word: int
    short_word_share: float
    distinct_word_share: float
    top_word_share: float
    distinct_pair_share: float
    lines: int
    words_per_line: float
    distinct_line_share: float
    finished_line_share: float

    @classmethod
    def of(cls, text: bytes) -> "TextStatistics":
        """Compute the features of one text. All features are zero for empty text."""
        byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
            len(text), 1
        )
        words = text.lower().split()
        lines = [line for line in map(bytes.strip, text.splitlines()) if line]
        word_freqs = Counter(words)
        word_lengths = np.fromiter(map(len, words), np.int64, len(words))
        word_count = max(len(words), 1)
        line_count = max(len(lines), 1)
        return cls(
            *_CLASS_MEMBERS @ byte_freqs,
            byte_entropy=-byte_freqs[byte_freqs > 0]
            @ np.log2(byte_freqs[byte_freqs > 0]),
            size=len(text),
            words=len(words),
            mean_word_length=word_lengths.sum() / word_count,
            longest_word=word_lengths.max(initial=0),
            short_word_share=np.count_nonzero(word_lengths <= 3) / word_count,
            distinct_word_share=len(word_freqs) / word_count,
            top_word_share=max(word_freqs.values(), default=0) / word_count,
            distinct_pair_share=len(set(zip(words, words[1:])))
            / max(len(words) - 1, 1),
            lines=len(lines),
            words_per_line=len(words) / line_count,
            distinct_line_share=len(set(lines)) / line_count,
            finished_line_share=sum(line[-1] in b'.!?"' for line in lines) / line_count,
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Fitted model. It is only a few kilobytes and is serialized with each task, so scoring needs no join or shuffle."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        boosting: Boosting = Boosting(),
    ) -> "QualityClassifier":
        """Train on ``labels.quality`` using up to ``max_training_rows`` labelled documents, sampled by id hash.

        Labels that are not 0 or 1, conflict with each other or match no document are ignored, and examples are
        deduplicated by id. If there are no valid labels, every text scores 0.5.
        """
        ship_library(documents.sparkSession)
        mean_labels = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
        )
        valid_labels = mean_labels.filter(col("label").isin(0, 1)).join(
            documents.select("doc_id").distinct(), "doc_id", "semi"
        )
        sampled_labels = broadcast(
            bounded_sample(valid_labels, "doc_id", max_training_rows)
        )
        labelled_texts = documents.select("doc_id", text_or_empty().alias("text")).join(
            sampled_labels, "doc_id"
        )

        @arrow_udf("array<double>")
        def extract_features(batch: pa.Array) -> pa.Array:
            return pa.array(
                list(_compute_text_statistics(batch)), pa.list_(pa.float64())
            )

        features = labelled_texts.select(
            "doc_id", "label", extract_features("text").alias("inputs")
        )
        examples = (
            features.groupBy("doc_id", "label")
            .agg(F.min("inputs").alias("inputs"))
            .toArrow()
            .sort_by("doc_id")
        )
        feature_matrix = (
            examples["inputs"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(TextStatistics._fields))
        )
        return cls(boosting.fit(feature_matrix, examples["label"].to_numpy()))

    def scores(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` for each row, where ``score`` is the probability that its quality is 1."""
        ship_library(documents.sparkSession)
        return documents.select("doc_id", self._score().alias("score"))

    def accepted(
        self, documents: DataFrame, threshold: float = ACCEPT_THRESHOLD
    ) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, preserving all columns regardless of their names."""
        ship_library(documents.sparkSession)
        return documents.filter(self._score() >= threshold)

    def _score(self) -> Column:
        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.trees.probabilities(_compute_text_statistics(texts)))

        return predict_quality(text_or_empty())


def _compute_text_statistics(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(TextStatistics.of, iter_utf8_bytes(texts)),
        (float, len(TextStatistics._fields)),
        len(texts),
    )
