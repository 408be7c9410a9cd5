"""From raw documents to token ids: the stages of a language-model training corpus.

Each stage takes the documents its predecessor kept, decides on all of them and
returns the documents it keeps (the last one returns their ids and pieces).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.core import new_output_dir, table_path
from tablewash.llm import stages

STAGES = [
    ("quality classifier", stages.keep_good_quality),
    ("language identification", stages.keep_known_languages),
    ("near-duplicate removal", stages.keep_one_of_similar),
    ("benchmark decontamination", stages.drop_contaminated),
    ("piece encoding", stages.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read by the next stage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
