"""Corpus folder access, and production settings shared by standalone queries and the pipeline."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from vitalstrata.llm.batches import tokenizer_file
from vitalstrata.llm.columns import in_fold
from vitalstrata.llm.packing import SEQUENCE_LENGTH
from vitalstrata.llm.quality import QualityClassifier
from vitalstrata.llm.token_pieces import tokenize_and_chunk
from vitalstrata.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA
from vitalstrata.operators.frames import literal_table

QUALITY_HOLDOUT = 0
LM_HOLDOUT = 1
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
DOCUMENT_END_ID = 1

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


@dataclass(frozen=True)
class Corpus:
    """A corpus stored as a folder of Parquet tables."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read a table from the corpus folder."""
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")

    def url_rules(self) -> DataFrame:
        """Return the explicit allow and block rules for hosts and paths."""
        return literal_table(self.spark, URL_RULES, RULES_SCHEMA)

    def quality_classifier(self) -> QualityClassifier:
        """Fit a quality classifier on the corpus's labelled documents, holding out one of five folds."""
        return QualityClassifier.fit(
            self.read("documents"),
            self.read("labels").filter(~in_fold(QUALITY_HOLDOUT)),
        )


def training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenise documents into checksummed chunks for packing: ``doc_id, piece, start, length, ids, ids_crc32``."""
    chunks = tokenize_and_chunk(
        documents, tokenizer_file(PACKING_TOKENIZER), SEQUENCE_LENGTH, DOCUMENT_END_ID
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))
