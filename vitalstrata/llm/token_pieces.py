"""Tokenize documents and split the token ids into chunks that fit in a training sequence."""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, make_valid_utf8, posexplode
from tokenizers import Tokenizer

from vitalstrata.llm.batches import ship_library, split_batches
from vitalstrata.llm.columns import text_or_empty

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 8 * 2**20
_MAX_CACHE_BYTES = 48 * 2**20
_WORDS_PER_CALL = 256
_SEPARATOR = "\x01"


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, chunk_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each ``(doc_id, text)`` row and return ``doc_id, piece, start, length, ids`` for each chunk.

    The full text is tokenized and ``eos_id`` is appended, so null or empty text produces one token. Only documents
    longer than ``chunk_length`` tokens are split, and only the last chunk can be shorter. ``ids`` holds packed
    little-endian uint32 values, and ``start`` is the chunk's token offset in the document. Each row is treated as a
    separate document, even with a null or duplicate id. Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_library(spark)
    encoder = spark.sparkContext.broadcast(
        _CachingEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    packed_eos = np.array([eos_id], ID_TYPE).tobytes()
    bytes_per_chunk = chunk_length * ID_TYPE.itemsize

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            ids_with_eos = (
                ids + packed_eos for ids in encoder.value.encode(batch["text"])
            )
            chunks = [
                [
                    ids[offset : offset + bytes_per_chunk]
                    for offset in range(0, len(ids), bytes_per_chunk)
                ]
                for ids in ids_with_eos
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "pieces": pa.array(chunks, pa.list_(pa.binary())),
                }
            )

    texts = documents.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    chunks = texts.mapInArrow(tokenize_partition, "doc_id bigint, pieces array<binary>")
    return chunks.select("doc_id", posexplode("pieces").alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * chunk_length).alias("start"),
        (length("ids") / ID_TYPE.itemsize).cast("bigint").alias("length"),
        "ids",
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word when the tokenizer discards whitespace."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids for each text."""
        if not self._drops_white_space:
            return [self._ids(text).tobytes() for text in texts.to_pylist()]
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for each distinct word.

        The cache is bounded and never evicts, since the first words seen include the most frequent ones.
        """
        word_positions = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_positions.drop_null().to_numpy()] = pc.indices_nonzero(
            word_positions.is_valid()
        ).to_numpy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        word_batches = batched(
            uncached_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        word_ids = pa.concat_arrays(
            [
                self._word_ids,
                *(pa.array(self._encode_together(batch)) for batch in word_batches),
            ]
        )
        if (
            self._words.nbytes + uncached_words.nbytes + word_ids.nbytes
            <= _MAX_CACHE_BYTES
        ):
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, uncached_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _encode_together(self, words: Sequence[str]) -> list[bytes]:
        """Encode separator-delimited words in one call, falling back to per-word calls if one contains the separator."""
        ids = self._ids(f" {_SEPARATOR} ".join([*words, ""]))
        separator_offsets = (
            np.nonzero(ids[:, None] == self._separator_ids)[0] * ID_TYPE.itemsize
        ).tolist()
        if len(separator_offsets) != len(words):
            return [self._ids(word).tobytes() for word in words]
        packed = ids.tobytes()
        bytes_per_id = ID_TYPE.itemsize
        return [
            packed[prev_offset + bytes_per_id : next_offset]
            for prev_offset, next_offset in pairwise(
                [-bytes_per_id, *separator_offsets]
            )
        ]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    @cached_property
    def _separator_ids(self) -> np.ndarray:
        return self._ids(_SEPARATOR)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        probe = " One of  the\t2,\r\n\x0b\x0c. it 's "
        return self._ids(probe).tolist() == [
            token for word in probe.split() for token in self._ids(word)
        ]
