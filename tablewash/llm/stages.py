"""Stages of the corpus pipeline: ``stage(spark, docs, data_dir) -> DataFrame``.

``docs`` has the columns of the documents table. All but the last stage return
the rows they keep, with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.core import BROADCAST_ROWS, checkpoint_dir, table_path
from tablewash.llm import contamination, language, pieces, quality, similar_sets
from tablewash.llm.jobs import tokenizer_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents whose ids ``rejected`` lists. Their number is known before
    the join is planned, so the texts only move when the ids are too many to send out."""
    checkpoint_dir(docs.sparkSession)
    ids = rejected.select("doc_id").distinct().checkpoint()
    small = ids.count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(ids) if small else ids, "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier scores below one half."""
    score = quality.scorer(quality.train(docs, spark.read.parquet(table_path(data_dir, "labels"))))
    return docs.where(score(F.col("text")) >= 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language is found, or only on weak evidence that
    their own label does not confirm; the others carry the language found. Without
    any labelled document there is nothing to compare with, and all are kept."""
    model = language.train(docs)
    if model is None:
        return docs
    found = docs.withColumn("_found", language.identifier(spark, model)(F.col("text")))
    sure = (F.col("_found.evidence") >= language.CLEAR) | F.col("_found.lang_pred").eqNullSafe(F.col("lang"))
    return found.where((F.col("_found.lang_pred") != language.UNKNOWN) & sure).withColumn("lang", F.col("_found.lang_pred")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by four fifths of their five-word shingles or more, keep the one with the smallest id."""
    groups = similar_sets.similar_documents(docs, words=5, percent=80)
    return _without(docs, groups.where("component_id <> doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages in a twentieth of their words or more."""
    found = contamination.find_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return _without(docs, found.where(contamination.is_contaminated()))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, with merge dropout, checked by decoding them."""
    return pieces.encode_and_verify(docs, tokenizer_path("piece_bpe_32k.model"))
