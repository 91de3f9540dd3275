"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what it keeps; every stage's
result is stored as Parquet and read again as the next one's documents.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import block_naming, overlap_join, packing, quality_rules, queries, secret_spans
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import read_table


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that look like the others of their language and source."""
    return quality_rules.drop_outliers(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return block_naming.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return overlap_join.keep_one_of_each(docs, size=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with passwords, keys and tokens replaced."""
    return secret_spans.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences: the token ids of each piece of a document, and their place in a sequence."""
    return packing.pack_documents(docs, "doc_id", "text", queries.tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("quality rules", drop_junk),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; their results go to a new folder beside the checkpoints."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4()}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
