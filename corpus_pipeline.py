"""Clean a document corpus and pack it for training.

``python corpus_pipeline.py DATA_DIR OUT_DIR`` runs the stages one after the
other.  Each stage is written as Parquet and read again by the next, so a lost
executor costs at most the stage that was running.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.contamination import drop_contaminated
from shoplens.llm.encoding import tokenizer_file
from shoplens.llm.lines import drop_repeated_lines
from shoplens.llm.packing import pack_documents
from shoplens.llm.quality import keep_good_documents
from shoplens.llm.similarity import keep_one_of_each
from shoplens.llm.tables import read_table
from shoplens.session import create_session, materialize


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short and repetitive documents and those of hosts that mostly have such."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that an earlier document has, and documents of which nothing is left."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the tokens of the remaining documents into training sequences, similar ones together."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of all documents that pass every stage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


if __name__ == "__main__":
    run(create_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
