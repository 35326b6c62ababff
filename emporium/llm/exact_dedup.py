"""Documents whose texts are equal once white space is left out.

Every task counts the fingerprints of its texts in a counting quotient filter:
a fingerprint's leading bits name a slot, and each slot keeps the sorted
remainders that fell into it, with a counter for each. Filters of all tasks are
merged by their sorted remainders, so no count is lost. Texts whose fingerprint
occurs once are done; the others are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.joins import HOT_SHARE, skew_join
from emporium.llm.text import filled, free_name, raw_bytes, slices
from emporium.session import stored

WHITE_SPACE = " \t\n\v\f\r"
PRINT_BITS = 64
SLOT_BITS = 15
# A block of slots is merged in one piece; there are as many blocks as keep this many fingerprints in each.
BLOCK_SIZE = 1 << SLOT_BITS

KEPT_BYTES = np.ones(256, bool)
KEPT_BYTES[list(WHITE_SPACE.encode())] = False


def plain_texts(texts: pa.Array) -> list[memoryview]:
    """UTF-8 bytes of each text without white space."""
    data, offsets = raw_bytes(filled(texts))
    stays = KEPT_BYTES[data]
    ends = np.concatenate([[0], np.cumsum(stays)])[offsets].tolist()
    left = memoryview(np.ascontiguousarray(data[stays]))
    return [left[a:b] for a, b in zip(ends, ends[1:])]


def print_of(digest: bytes, bits: int) -> int:
    """The first bits of a text's SHA-256 as a signed number."""
    return int.from_bytes(digest[:8], "big", signed=True) >> (64 - bits)


def fingerprint_rows(documents: DataFrame, bits: int) -> DataFrame:
    """`doc_id`, `print`, `n_points` (code points of the text as given) and `text_sha256` of every row."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            digests = [sha256(text).digest() for text in plain_texts(part["text"])]
            columns = {
                "doc_id": part["doc_id"],
                "print": pa.array([print_of(d, bits) for d in digests], pa.int64()),
                "n_points": pc.utf8_length(filled(part["text"])).cast(pa.int64()),
                "text_sha256": pa.array([d.hex() for d in digests], pa.string()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(fingerprint, f"doc_id {kind}, print long, n_points long, text_sha256 string")


def build_filter(prints: np.ndarray, counts: np.ndarray, block_bits: int, bits: int) -> Iterator[dict]:
    """The quotient filter of sorted distinct fingerprints, one record for each block of slots in use.

    `slots` lists the block's used slots, `runs` how many remainders each
    holds, and `remainders` and `counts` follow slot by slot in rising order.
    """
    if not len(prints):
        return
    values = prints.view(np.uint64) & np.uint64((1 << bits) - 1)
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    rest = max(0, bits - block_bits - SLOT_BITS)
    slots = values >> np.uint64(rest)
    blocks = (slots >> np.uint64(min(SLOT_BITS, bits - block_bits))).astype(np.int64)
    remainders = (values & np.uint64((1 << rest) - 1)).astype(np.int64)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(blocks)) + 1, [len(blocks)]])
    for a, b in zip(edges.tolist(), edges[1:].tolist()):
        used, runs = np.unique(slots[a:b].astype(np.int64), return_counts=True)
        yield {"block": int(blocks[a]), "slots": used, "runs": runs, "remainders": remainders[a:b], "counts": counts[a:b]}


FILTER_SCHEMA = "block long, slots array<long>, runs array<long>, remainders array<long>, counts array<long>"


def repeated_prints(rows: DataFrame, n_rows: int, bits: int) -> DataFrame:
    """`print` and `copies` of all fingerprints that occur more than once in `rows`."""
    block_bits = min(bits, max(0, (max(n_rows, 1) // BLOCK_SIZE).bit_length()))
    rest = max(0, bits - block_bits - SLOT_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            new, times = np.unique(batch["print"].to_numpy(), return_counts=True)
            both = np.concatenate([prints, new])
            prints, place = np.unique(both, return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, times]), len(prints)).astype(np.int64)
        for record in build_filter(prints, counts, block_bits, bits):
            yield pa.RecordBatch.from_pydict({k: pa.array([v]) for k, v in record.items()})

    def merge(pieces: pa.Table) -> pa.Table:
        flat = {c: pieces[c].combine_chunks().flatten().to_numpy() for c in ("slots", "runs", "remainders", "counts")}
        values = np.repeat(flat["slots"], flat["runs"]).astype(np.uint64) << np.uint64(rest) | flat["remainders"].astype(np.uint64)
        # The pieces are sorted runs, which a stable sort merges.
        order = np.argsort(values, kind="stable")
        values = values[order]
        starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        copies = np.add.reduceat(flat["counts"][order], starts)
        often = copies > 1
        found = (values[starts][often] << np.uint64(64 - bits)).view(np.int64) >> (64 - bits)
        return pa.table({"print": found, "copies": copies[often]})

    return rows.select("print").mapInArrow(count, FILTER_SCHEMA).groupBy("block").applyInArrow(merge, "print long, copies long")


def texts_by_print(documents: DataFrame, bits: int) -> DataFrame:
    """`print` and `plain` (the bytes without white space) of the texts; a task sends equal neighbours once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            first: dict[int, memoryview] = {}
            prints, texts = [], []
            for text in plain_texts(part["text"]):
                key = print_of(sha256(text).digest(), bits)
                if first.setdefault(key, text) is text or first[key] != text:
                    prints.append(key)
                    texts.append(text)
            yield pa.RecordBatch.from_arrays([pa.array(prints, pa.int64()), pa.array([bytes(t) for t in texts], pa.binary())], ["print", "plain"])

    return documents.select("text").mapInArrow(read, "print long, plain binary")


def equal_texts(documents: DataFrame, bits: int = PRINT_BITS) -> DataFrame:
    """`doc_id`, `keep_id`, `group_size`, `kept`, `n_points` and `text_sha256` for every row of `documents`.

    Rows belong together when their texts are the same after all white space is
    deleted. The one with the most code points stays, then the one with the
    smallest id; null ids come last, and of rows equal in all this any one.
    Null text counts as empty, and empty texts are equal to each other. Texts
    may have any length, as long as a few of them fit in a task's memory. An
    empty table gives an empty result, and other columns are not looked at.
    """
    rows = stored(fingerprint_rows(documents, bits).withColumn("row", F.monotonically_increasing_id()), "text-fingerprints")
    n_rows = rows.count()
    repeated = stored(repeated_prints(rows, n_rows, bits), "repeated-fingerprints")
    # Fewer than 1 / HOT_SHARE fingerprints can be that frequent.
    hot = [r["print"] for r in repeated.where(F.col("copies") > HOT_SHARE * n_rows).select("print").collect()]

    suspects = skew_join(rows.select("print", F.col("doc_id").alias("id")), repeated, "print", hot=hot).select("id")
    to_compare = documents.join(suspects, documents["doc_id"].eqNullSafe(suspects["id"]), "left_semi")
    different = texts_by_print(to_compare, bits).distinct().groupBy("print").agg((F.count("*") > 1).alias("mixed"))

    # A fingerprint shared by different texts is split by their whole digests.
    named = skew_join(rows, stored(different, "compared-fingerprints"), "print", "left", hot=hot)
    named = named.withColumn("same", F.when(F.col("mixed"), F.col("text_sha256")).otherwise(F.hex("print")))
    best = F.min(F.struct((-F.col("n_points")).alias("fewest"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    groups = named.where("mixed is not null").groupBy("same").agg(F.count("*").alias("size"), best.alias("best"))
    groups = stored(groups.select("same", "size", F.col("best.doc_id").alias("best_id"), F.col("best.row").alias("best_row")), "equal-texts")
    hot_groups = [r["same"] for r in groups.where(F.col("size") > HOT_SHARE * n_rows).select("same").collect()]
    found = skew_join(named, groups, "same", "left", hot=hot_groups)
    alone = F.col("size").isNull()
    return found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("best_row") == F.col("row"))).alias("kept"),
        "n_points",
        "text_sha256",
    )


def plain_digest(text: Column) -> Column:
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def drop_equal_texts(documents: DataFrame) -> DataFrame:
    """The rows that stay, one for each different text, with all their columns."""
    kept = equal_texts(documents).where("kept").select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest"), F.col("n_points").alias("size"), "group_size")
    kept = stored(kept, "kept-texts")
    digest = free_name(documents.columns, "_digest")
    keyed = documents.withColumn(digest, plain_digest(documents["text"]))
    same = (
        keyed["doc_id"].eqNullSafe(kept["id"]) & (keyed[digest] == kept["digest"])
        & (F.char_length(F.coalesce(keyed["text"], F.lit(""))) == kept["size"])
    )
    alone = keyed.join(kept.where("group_size = 1"), same, "left_semi")
    # Only rows of a group can be there twice under one id.
    of_groups = keyed.join(kept.where("group_size > 1"), same, "left_semi").dropDuplicates(["doc_id", digest])
    return alone.unionByName(of_groups).select(*documents.columns)
