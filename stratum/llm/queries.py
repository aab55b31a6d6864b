"""Ready-made jobs over a folder of corpus tables.

Each function takes the session and a folder that holds ``documents.parquet``
(and ``labels.parquet`` where named), works on the whole table and returns one
row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import (
    collocations,
    exact_duplicates,
    licences,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    sharding,
    tokens,
    toxicity,
    vector_search,
    whitening,
)
from stratum.llm.text import whole, words
from stratum.llm.vectors import grid, is_whole, padded

PIECE_MODEL = "piece_bpe_32k.model"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def piece_model(tokenizers: str | None = None) -> str:
    """Path of the SentencePiece model in a folder of tokenizers (default: ``TOKENIZER_DIR``)."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every text to token ids and decode it again: counts and digests of both."""
    model = piece_model(tokenizers)
    encoded = tokens.encode_documents(_documents(spark, folder).select("doc_id", "text"), model)
    decoded = tokens.decode_documents(encoded.select("doc_id", "token_ids"), model)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training order of a mixture that repeats no source more than four times.

    One row per copy of a document that the mixture draws.
    """
    docs = _documents(spark, folder).select("doc_id", "source", F.size(words(F.col("text"))).alias("n_words"))
    return mixing.mix(docs, F.col("n_words"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each text and whether the quality rules keep it."""
    return quality.report(_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each text, learned from four fifths of the labelled documents.

    The fifth that ``held_out`` marks is never learned from, so it can measure the
    model.
    """
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")

    def held_out(key: str) -> Column:
        return F.crc32(F.col(key).cast("string")) % 5 == 0

    model = toxicity.fit(docs, labels.where(~held_out("doc_id")))
    return toxicity.score(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each text that repeat a passage of an earlier document, and a digest of the rest."""
    cut = repeated_passages.cut_repeated_passages(_documents(spark, folder))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of texts whose 5-word shingles agree to at least 85 %."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder), percent=85)


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of near-equal bytes, and each document's slot in its shard."""
    text = whole(F.col("text"))
    placed = sharding.balanced_shards(
        _documents(spark, folder), F.octet_length(text) + 8, columns=(F.crc32(text).alias("text_crc32"),)
    )
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that state a licence, one row each."""
    return licences.licence_passages(_documents(spark, folder))


def exact_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts, of which the newest (the one with the largest id) stays."""
    return exact_duplicates.duplicate_groups(_documents(spark, folder), keep="largest")


def _grid_vectors(spark: SparkSession, folder: str, origin: int = 0) -> tuple[DataFrame, int]:
    """``vec_id, vector`` of all whole embeddings in steps of 1/64, and the vectors' length."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(is_whole(F.col("embedding")))
    return padded(rows.select("vec_id", grid(F.col("embedding"), 64, origin).alias("vector")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 greatest inner products of every twentieth embedding with all others."""
    vectors, length = _grid_vectors(spark, folder)
    vectors = vectors.withColumnRenamed("vec_id", "id")
    found = vector_search.nearest(vectors, vectors.where(F.col("id") % 20 == 0), length, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 leading whitened components of each embedding, and how well they were whitened."""
    vectors, length = _grid_vectors(spark, folder, origin=1_000_000)
    model = whitening.fit(vectors, length, components=32)
    error = whitening.identity_error(vectors, length, model)
    rows = whitening.whiten(vectors, length, model).select("id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    explained = F.get(F.lit(model.explained).cast("array<double>"), F.col("k"))
    return rows.select(
        F.col("id").alias("vec_id"), (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_documents(spark, folder))
