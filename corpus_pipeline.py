"""Build packed training sequences from raw documents: quality filtering, exact and near deduplication, packing.

Every stage takes ``(spark, docs, sf_dir)``, treats null text as empty and never truncates long text. The first three
stages only filter rows and preserve all input columns, regardless of their names. Empty input produces an empty
result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from vitalstrata.llm.corpus import Corpus, training_pieces
from vitalstrata.llm.exact_dedup import drop_exact_duplicates
from vitalstrata.llm.packing import pack_pieces
from vitalstrata.llm.simhash import SimHash
from vitalstrata.session import get_session
from vitalstrata.sources.scratch import materialized


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a text-only quality classifier trained on the labelled documents in ``sf_dir``."""
    return Corpus(spark, sf_dir).quality_classifier().accepted(docs)


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the row with the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the smallest id (nulls last) in each cluster."""
    return SimHash(shingle_words=3, max_distance=3).drop_near_copies(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ids and position in a 4,096-token sequence. Null and duplicate doc ids are kept."""
    packed_df = pack_pieces(training_pieces(docs))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_of_equal_texts),
    ("simhash_dedup", keep_one_of_similar_texts),
    ("sequence_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output to shared storage."""
    docs = Corpus(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(get_session(), options.corpus).write.parquet(options.output)
