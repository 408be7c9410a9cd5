"""Corpus jobs over a folder of Parquet tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.core import table_path
from tablewash.llm import chat, contamination, fingerprints, language, licences, line_rules, page_text, pieces, quality, ranked_search, similar_sets, token_counts, whitening


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out from training."""
    labels = _table(spark, data_dir, "labels").where(~language.held_out(F.col("doc_id")))
    scored = quality.score_documents(_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the ids is held out from training."""
    docs = _table(spark, data_dir, "documents")
    model = language.train(docs.where(~language.held_out(F.col("doc_id"))))
    found = language.identify(docs, model)
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items; from a twentieth of its
    words on, a document counts as contaminated."""
    found = contamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
        "spans",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 2,048."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document with merge dropout, checked by decoding them."""
    return pieces.encode_and_verify(_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def document_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line and text rules on every document: its figures and whether it is kept."""
    return line_rules.clean_lines(_table(spark, data_dir, "documents")).drop("clean_text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(_table(spark, data_dir, "pages"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations (rows of ``conv_id``, ``turn``, ``role``, ``text``) and digest what can be read back."""
    events = conversations.select("conv_id", F.col("turn").alias("seq"), F.lit(chat.MESSAGE).alias("kind"), "role", "text", F.lit(None).alias("target"))
    return chat.digest(chat.format_conversations(events))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_sets.similar_documents(_table(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents name."""
    return licences.scan_licences(_table(spark, data_dir, "documents"), licences.train(spark))


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    return fingerprints.near_documents(_table(spark, data_dir, "documents"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return ranked_search.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four main components; a deviation beyond 64 bits is null."""
    found = whitening.whiten(_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
