"""The corpus operators over a ``documents`` table, with production parameters."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import block_naming, byte_pairs, classifier, overlap_join, packing, page_text, passages, phrases, pieces
from tillroll.llm import quality_rules as rules, secret_spans as secrets, shards, whitening
from tillroll.sources.tables import read_table

SHARDS = 24


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, or else the one that TOKENIZER_DIR names; the driver reads it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of another, and which copy stays."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents")
    return block_naming.group_copies(docs, F.col("doc_id"), text, [F.sha2(text, 256).alias("text_sha256")])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4096 tokens."""
    tokenizer = tokenizer_file("word_bpe_49k.json").decode()
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, "doc_id", "text", tokenizer, kept=F.crc32("ids").alias("ids_crc32"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a slot for each document, with shards of nearly equal bytes."""
    placed = shards.shard_documents(read_table(spark, data_dir, "documents"), "doc_id", "text", SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document, and whether it is ordinary enough to keep."""
    docs = read_table(spark, data_dir, "documents")
    judged = rules.judge(docs, F.col("text"), F.col("lang"), F.col("source"), [F.col("doc_id")])
    return judged.select("doc_id", *rules.COUNTS, "base_failed", "kept", "distance")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"), "doc_id", "text")
    count = lambda number: F.size(F.filter("_spans", lambda s: s["rule"] == number)).cast("bigint")
    base = F.filter("_spans", lambda s: s["rule"] < len(secrets.BASE_RULES))
    return found.select(
        F.col("_row.doc_id").alias("doc_id"),
        *[count(i).alias(f"n_{rule.kind}") for i, rule in enumerate(secrets.BASE_RULES)],
        F.sha2(secrets.span_text(base), 256).alias("base_sha256"),
        secrets.span_text(F.col("_spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled ones that are not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = classifier.fit(docs, labels.filter(~held_out), "quality")
    scored = classifier.score(docs, F.col("text"), [F.col("doc_id")], model)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document's piece ids and of the text that they decode to."""
    columns = {
        "n_tokens": ("bigint", lambda e: len(e.ids)),
        "ids_sha256": ("string", lambda e: _sha256(",".join(map(str, e.ids.tolist())))),
        "decoded_sha256": ("string", lambda e: _sha256(e.decoded)),
        "covered_bytes": ("bigint", lambda e: int((e.ends - e.begins).sum())),
    }
    docs = read_table(spark, data_dir, "documents")
    return pieces.encode_pieces(docs, F.col("text"), [F.col("doc_id")], tokenizer_file("piece_bpe_32k.model"), columns)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of each web page."""
    return page_text.render_pages(read_table(spark, data_dir, "pages"), F.col("html"), [F.col("page_id"), F.col("url")])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long passages that a document shares with others."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"), "doc_id", "text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    docs = read_table(spark, data_dir, "documents")
    return overlap_join.similar_groups(docs, size=3, percent=90).select("doc_id", "n_shingles", "component_id")


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document's byte-pair ids and of the text that they decode to."""
    docs = read_table(spark, data_dir, "documents")
    encoded = byte_pairs.encode_texts(docs, F.col("text"), [F.col("doc_id")], tokenizer_file("byte_bpe_50k.json").decode(), decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of each embedding."""
    rows = read_table(spark, data_dir, "embeddings")
    return whitening.whiten(rows, F.col("embedding"), [F.col("vec_id")], components=8, scale=1024, offset=100_000)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, data_dir, "documents"), F.col("text"), F.col("lang"), least=100, top=2000)
