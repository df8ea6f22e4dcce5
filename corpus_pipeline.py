"""Prepare a text corpus for training: filter, remove duplicates and secrets, and pack into sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. run() writes
a stage's result as Parquet into the session's shared work folder and gives it
to the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trama.llm import credential_links, packing, quality_rules, repeated_spans, shingle_join
from trama.llm.arrow_text import stored
from trama.sources.tables import read_table


def counted(docs: DataFrame) -> DataFrame:
    """Bring n_chars in line with a changed text, where docs has it."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return shingle_join.keep_one(docs)


def fresh_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of 200 bytes or more that occur more than once."""
    return counted(repeated_spans.without_repeats(docs))


def masked_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials."""
    return counted(credential_links.mask_credentials(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens into sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", fresh_text),
    ("secrets", masked_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
