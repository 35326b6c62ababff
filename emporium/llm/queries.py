"""Named jobs over a folder of tables: `documents`, `labels`, `pages`, `benchmark` and `embeddings`.

Each takes (spark, folder) and returns one row per document, page, vector or piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.classifiers import score_quality, score_toxicity
from emporium.llm.decontaminate import find_leaks
from emporium.llm.exact_dedup import equal_texts
from emporium.llm.html_text import extract_main_text
from emporium.llm.packing import pack_documents
from emporium.llm.repeats import remove_repeats
from emporium.llm.simhash import near_duplicates
from emporium.llm.token_files import read_token_files, write_token_files
from emporium.llm.tokens import default_vocabulary
from emporium.llm.url_trust import judge_urls
from emporium.llm.vector_dedup import near_duplicate_vectors
from emporium.session import job_dir

URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
END_OF_DOCUMENT = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, folder, "pages"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page's address."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files, read them back, and return their place, number and checksum."""
    path = job_dir(spark, "tokens")
    write_token_files(table(spark, folder, "documents"), path, default_vocabulary(), END_OF_DOCUMENT)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = pa.array([crc32(x.as_buffer()) for x in batch["ids"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], sums], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_files(spark, path).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated text, and a checksum of what remains."""
    cut = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of at most 1024 ids."""
    return pack_documents(table(spark, folder, "documents"), default_vocabulary())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near copies and group of every embedding."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))


def equal_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return equal_texts(table(spark, folder, "documents")).drop("n_points")
