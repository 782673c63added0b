"""Clean a document corpus for language-model training, from raw rows to token ids.

Each stage is written to the shared folder and read back before the next one starts, so a lost
executor never costs more than the stage in progress.  All stages but the last return documents with
their columns unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_pairs, decontamination, quality_rules, simhash, suffix_array
from starmart.llm.tables import read_table, stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that fail the quality rules or come from a junk host."""
    return quality_rules.keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or an earlier part of the same one, already has."""
    cut = suffix_array.unrepeated_documents(docs)
    return cut.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold benchmark items."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts as token ids."""
    ranks = byte_pairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    return byte_pairs.encode(docs, ranks)


STAGES = [
    ("quality rules", quality),
    ("SimHash near-duplicates", near_duplicates),
    ("suffix-array repeats", repeated_passages),
    ("benchmark decontamination", benchmark_leaks),
    ("byte-pair encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
