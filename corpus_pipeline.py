"""From raw documents to piece ids for training: filter, remove near copies, mix, encode.

Each stage takes (spark, docs, tables_dir) and works on all documents that the stage before kept.
``run`` writes every stage to the shared folder and reads it back, so a stage can be repeated alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablecraft.llm.common import read_table
from tablecraft.llm.curriculum import in_training_order
from tablecraft.llm.jaccard_join import one_of_each_group
from tablecraft.llm.pieces import encode_texts
from tablecraft.llm.quality_rules import keep_good_documents
from tablecraft.runtime import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the base limits or the learned quality rules reject."""
    return keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id from each group of similar ones."""
    return one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents as often as the curriculum asks for; ``position`` holds their training order."""
    return in_training_order(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the piece ids of each text."""
    return encode_texts(docs, "text", "pieces", f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


STAGES = [("quality rules", keep_good), ("n-gram Jaccard join", drop_near_copies),
          ("mixing sources to target weights", mix_sources), ("SentencePiece encoding", encode_pieces)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
