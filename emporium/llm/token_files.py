"""Token ids of a corpus in compact files that give fast access to single short documents.

A token file set is a folder:

* `dictionary`: one row with a zstandard dictionary trained on id arrays of
  this corpus, its hash, and the width of an id in bytes.
* `blocks`: Parquet rows in ascending `doc_id` order. A block holds the ids of
  consecutive documents, each compressed on its own with the shared dictionary,
  joined into `frames`; `offsets` tells where each document's frame begins, so
  one document is read without unpacking its neighbours. Each block names the
  dictionary's hash. `first_id` and `last_id` let Parquet skip other blocks.

Spark's writer commits the files, so lost tasks are simply run again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emporium.llm.text import slices
from emporium.llm.tokens import TextEncoder, shared_encoder

# The dictionary is trained on about this many documents.
TRAINING_DOCUMENTS = 2_000
DICTIONARY_BYTES = 64 << 10
PIECES = 16
# Length of the segments and of the matches that the dictionary is made from; given, so that training takes one pass.
SEGMENT, MATCH = 200, 8
BLOCK_BYTES = 4 << 20
LEVEL = 3

BLOCK_SCHEMA = (
    "shard int, first_id {id}, last_id {id}, dictionary string, shard_start long, doc_ids array<{id}>, n_tokens array<long>, offsets array<long>, frames binary"
)


def encoded(batch: pa.RecordBatch, encoder: TextEncoder, end_id: int) -> Iterator[np.ndarray]:
    """Each text's ids with the end id behind them."""
    for part in slices(batch, "text", 3 << 20):
        ids, counts = encoder.encode(part["text"])
        at = 0
        for n in counts.tolist():
            yield np.append(ids[at : at + n], ids.dtype.type(end_id))
            at += n


def pieces(ids: np.ndarray) -> bytes:
    """The serialised ids, or evenly spaced pieces of a long document that are together as long as the dictionary."""
    most = DICTIONARY_BYTES // ids.itemsize
    if len(ids) <= most:
        return ids.tobytes()
    starts = np.linspace(0, len(ids) - most // PIECES, PIECES).astype(int)
    return b"".join(ids[a : a + most // PIECES].tobytes() for a in starts)


def train_dictionary(documents: DataFrame, vocabulary: str, end_id: int) -> tuple[bytes, int]:
    """A dictionary for serialised id arrays and the width of an id; sampled by a hash of the id."""
    count = documents.count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("dictionary")), F.lit(1 << 30))
    sample = documents.where(draw < int(min(1.0, TRAINING_DOCUMENTS / max(count, 1)) * (1 << 30)))

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([pieces(x) for x in encoded(batch, encoder, end_id)], pa.binary())], ["ids"])

    samples = sorted(row.ids for row in sample.select("text").mapInArrow(serialise, "ids binary").collect())
    width = shared_encoder(vocabulary).ids.itemsize
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=SEGMENT, d=MATCH).as_bytes(), width
    except zstandard.ZstdError:  # too few samples to train on: common content serves as well
        return b"".join(samples)[-DICTIONARY_BYTES:], width


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode every text (null as empty), add `end_id`, and write the folder `path`.

    Rows with the same `doc_id` all stay, in order of their text; null ids come first.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    dictionary, width = train_dictionary(documents, vocabulary, end_id)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, width, end_id, bytearray(dictionary))], "hash string, id_bytes int, end_id int, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = BLOCK_SCHEMA.format(id=kind)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        shard, start = TaskContext.get().partitionId(), 0
        doc_ids, sizes, frames, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])]).tolist()
            row = {"shard": shard, "first_id": doc_ids[0], "last_id": doc_ids[-1], "dictionary": name, "shard_start": start}
            row |= {"doc_ids": doc_ids, "n_tokens": sizes, "offsets": offsets, "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded(batch, encoder, end_id)):
                frames.append(compressor.compress(ids.tobytes()))
                doc_ids.append(doc_id)
                sizes.append(len(ids))
                held += len(frames[-1])
                if held >= BLOCK_BYTES:
                    yield block()
                    start += sum(sizes)
                    doc_ids, sizes, frames, held = [], [], [], 0
        if doc_ids:
            yield block()

    ordered = documents.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(pack, schema).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """`doc_id`, `start` (ids of all documents before it), `n_tokens` and `ids` (little-endian, 32 bits each).

    With `doc_id`, only blocks that may hold that document are read and only its frames are unpacked.
    """
    header = spark.read.parquet(f"{path}/dictionary").first()
    name, width, dictionary = header["hash"], header["id_bytes"], bytes(header["dictionary"])
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row for each task that wrote: bounded by the number of partitions.
    totals = blocks.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).orderBy("shard").collect()
    starts, before = {}, 0
    for row in totals:
        starts[row["shard"]] = before
        before += row["n"]
    kind = blocks.schema["first_id"].dataType.simpleString()
    if doc_id is not None:
        blocks = blocks.where((F.col("first_id").isNull() | (F.col("first_id") <= doc_id)) & (F.col("last_id") >= doc_id))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != name:
                    raise ValueError(f"block written with dictionary {row['dictionary']}, not {name}")
                at = starts[row["shard"]] + row["shard_start"]
                begins = at + np.cumsum([0, *row["n_tokens"][:-1]])
                wanted = [i for i, d in enumerate(row["doc_ids"]) if doc_id is None or d == doc_id]
                ids = []
                for i in wanted:
                    frame = row["frames"][row["offsets"][i] : row["offsets"][i + 1]]
                    ids.append(np.frombuffer(decompressor.decompress(frame), f"<u{width}").astype("<u4").tobytes())
                taken = [[row[c][i] for i in wanted] for c in ("doc_ids", "n_tokens")]
                yield pa.RecordBatch.from_arrays([pa.array(taken[0], batch.schema.field("first_id").type), pa.array(begins[wanted], pa.int64()), pa.array(taken[1], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return blocks.select("shard", "first_id", "dictionary", "shard_start", "doc_ids", "n_tokens", "offsets", "frames").mapInArrow(unpack, f"doc_id {kind}, start long, n_tokens long, ids binary")
