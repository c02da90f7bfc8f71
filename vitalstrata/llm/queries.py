"""Entry points that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``embeddings`` (vec_id,
embedding, label) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    size,
    sort_array,
)

from vitalstrata.llm.batches import tokenizer_file
from vitalstrata.llm.columns import in_fold
from vitalstrata.llm.corpus import (
    LM_HOLDOUT,
    PIECE_MODEL,
    QUALITY_HOLDOUT,
    Corpus,
    training_pieces,
)
from vitalstrata.llm.embedding_dedup import EmbeddingDedup
from vitalstrata.llm.exact_dedup import find_exact_duplicate_groups
from vitalstrata.llm.lattice_lm import score_documents
from vitalstrata.llm.license_scan import LICENSE_NAMES, scan_licenses
from vitalstrata.llm.packing import pack_pieces
from vitalstrata.llm.quality import ACCEPT_THRESHOLD
from vitalstrata.llm.simhash import SimHash
from vitalstrata.llm.subword_codec import SubwordCodec
from vitalstrata.llm.url_filter import apply_url_rules


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked using the longest matching rule, falling back to its aliases."""
    corpus = Corpus(spark, sf_dir)
    return apply_url_rules(corpus.read("pages"), corpus.url_rules())


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack tokenized document chunks into 4,096-token training sequences and return each chunk's position."""
    return pack_pieces(
        training_pieces(Corpus(spark, sf_dir).read("documents")).drop("ids")
    )


def lattice_lm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-document log10 probability over all subword segmentations, with a model adapted to 80% of the corpus."""
    return score_documents(
        Corpus(spark, sf_dir).read("documents"),
        in_fold(LM_HOLDOUT),
        tokenizer_file(PIECE_MODEL),
    )


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's links and duplicate group within its label (cosine threshold 0.98), with audited recall."""
    return EmbeddingDedup().groups(Corpus(spark, sf_dir).read("embeddings"))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels, top containment score and positions of MIT, Apache or GPL mentions."""
    license_names = [template.text for template in LICENSE_NAMES]
    scanned = scan_licenses(Corpus(spark, sf_dir).read("documents"))
    with_mentions = scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"].isin(license_names))
    )
    return with_mentions.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join(sort_array(array_distinct("matches.label")), ",").alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def subword_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to the original text."""
    codec = SubwordCodec(spark, tokenizer_file(PIECE_MODEL))
    round_trip = codec.encode_and_check(col("text")).alias("checked")
    encoded = (
        Corpus(spark, sf_dir)
        .read("documents")
        .select("doc_id", round_trip)
        .select("doc_id", "checked.*")
    )
    return encoded.select(
        "doc_id", "ids", size("ids").cast("bigint").alias("n_ids"), "restored"
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, after normalizing whitespace."""
    return find_exact_duplicate_groups(Corpus(spark, sf_dir).read("documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    corpus = Corpus(spark, sf_dir)
    predicted = (col("score") >= ACCEPT_THRESHOLD).cast("int")
    scores = corpus.quality_classifier().scores(corpus.read("documents"))
    return scores.select(
        "doc_id",
        in_fold(QUALITY_HOLDOUT).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    groups = SimHash().groups(Corpus(spark, sf_dir).read("documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
