"""From raw documents to token ids, in five stages.

Each stage takes what the one before it kept. ``run`` writes every stage's result
to the session's checkpoint folder and reads it back, so a lost executor or a
rerun of a later stage doesn't repeat the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import exact_duplicates, mixing, near_duplicates, quality, tokens
from stratum.llm.queries import piece_model
from stratum.llm.storage import stored
from stratum.llm.text import words

# A small source is read at most twice, so the mixture stays near the corpus in size.
MAX_REPEATS = 2.0


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.keep_good(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_duplicates.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources; every document stays at least once."""
    return mixing.repeat(docs, F.size(words(F.col("text"))), max_repeats=MAX_REPEATS)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return tokens.encode_documents(docs, piece_model())


STAGES = [
    ("quality rules", good_quality),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mixture", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` in a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
