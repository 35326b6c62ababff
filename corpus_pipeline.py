"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), works on all that the stage before kept,
and returns a DataFrame. `run` writes every result to the shared folder and
starts the next stage from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.llm.classifiers import keep_good_texts
from emporium.llm.decontaminate import without_leaks
from emporium.llm.packing import pack_documents
from emporium.llm.queries import table
from emporium.llm.repeats import without_repeats
from emporium.llm.simhash import one_of_each_group
from emporium.llm.tokens import default_vocabulary
from emporium.session import stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return keep_good_texts(docs, table(spark, folder, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long strings that occur more than once out of the texts, and drop texts of which nothing is left."""
    return without_repeats(docs).where("text != ''")


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_leaks(docs, table(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1024 token ids."""
    return pack_documents(docs, default_vocabulary(), keep_ids=True)


STAGES = [
    ("quality", quality),
    ("near_copies", near_copies),
    ("repeats", repeats),
    ("benchmark_leaks", benchmark_leaks),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
