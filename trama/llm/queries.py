"""Queries that apply the corpus operators to whole tables, with their usual settings."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trama.llm import (byte_pairs, credential_links, norm_buckets, packing, pseudonyms, quality_rules,
                       repeated_spans, shingle_join, suffix_tree, super_minhash)
from trama.sources.tables import read_table


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the bytes these decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = byte_pairs.decode(byte_pairs.encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("bytes", 256).alias("decoded_sha256"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of all documents and whether the quality rules keep them."""
    judged = quality_rules.judge(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", *quality_rules.METRICS, "base_failed", "kept", "removed_words")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands elsewhere too, in stretches of 200 bytes or more, and a digest of the rest."""
    cut = repeated_spans.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, and its number of links."""
    return shingle_join.near_duplicates(read_table(spark, data_dir, "documents")).drop("doc")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near duplicates that each document belongs to; its first document is kept."""
    found = super_minhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def documents_with_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = credential_links.find_credentials(read_table(spark, data_dir, "documents"))
    counts = [credential_links.number_of(kind).alias(f"n_{kind}") for kind, *_ in credential_links.STRONG]
    return found.select("doc_id", *counts,
                        F.sha2(credential_links.written("strong").cast("binary"), 256).alias("base_sha256"),
                        credential_links.written("spans").alias("spans"))


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under a word-frequency model and a suffix tree, both learned from six in seven."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return suffix_tree.score(docs, held_out)


def documents_with_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms of the same format.

    PSEUDONYM_KEY holds the secret key. Without it a run draws its own, and its
    pseudonyms can't be linked with those of other runs.
    """
    return pseudonyms.pseudonymise(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                   os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others, in 1/1024 steps."""
    vectors = read_table(spark, data_dir, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(usable).select("vec_id", whole.alias("vector"))
    return norm_buckets.top_products(rows.where("vec_id % 100 = 0"), rows, 10)
