"""Packing token ids into training sequences of equal length with next to no padding.

Full windows are cut off long documents. What remains of the documents is
dealt to windows by Karmarkar-Karp differencing: partial partitions are merged
largest difference first, the fullest window of one with the emptiest of the
other, so the windows' sums come out nearly equal. A window above capacity
gives its surplus to windows with room, and where there is no room left the
number of windows rises.

Each task packs its own rows in groups of bounded size and fills every window
but its last one, so nothing is shuffled and padding does not grow with the
data.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.token_files import encoded
from emporium.llm.tokens import shared_encoder
from emporium.session import job_dir

CAPACITY = 1024
# Windows that one round of differencing fills; bounds its memory and time.
GROUP_WINDOWS = 48

Piece = tuple[int, int, int]  # item, first token within it, tokens


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items to windows with nearly equal sums: the items of each window."""
    heap = []
    for item, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[-1] = size
        heap.append((-size, item, sums, [[] for _ in range(windows - 1)] + [[item]]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, dealt = heapq.heappop(heap)
        _, _, others, more = heapq.heappop(heap)
        # Both are sorted by sum; opposing ends meet.
        total = sums + others[::-1]
        joined = [a + b for a, b in zip(dealt, reversed(more))]
        rank = np.argsort(total, kind="stable")
        total = total[rank] - total[rank[0]]
        heapq.heappush(heap, (-int(total[-1]), order, total, [joined[i] for i in rank]))
    return heap[0][3] if heap else [[] for _ in range(windows)]


def fill_windows(sizes: list[int], capacity: int) -> list[list[Piece]]:
    """Pieces of each window; every item is used once and whole but for what levels the windows."""
    windows = max(1, -(-sum(sizes) // capacity))
    packed: list[list[Piece]] = []
    surplus: list[Piece] = []
    for items in differencing(sizes, windows):
        window, room = [], capacity
        for item in items:
            taken = min(sizes[item], room)
            if taken:
                window.append((item, 0, taken))
            if taken < sizes[item]:
                surplus.append((item, taken, sizes[item] - taken))
            room -= taken
        packed.append(window)
    # Fullest first, so that room left over gathers in one window.
    packed.sort(key=lambda w: -sum(n for *_, n in w))
    for window in packed:
        room = capacity - sum(n for *_, n in window)
        while room and surplus:
            item, start, n = surplus.pop()
            window.append((item, start, min(n, room)))
            if n > room:
                surplus.append((item, start + room, n - room))
            room -= min(n, room)
    # With every window full but the last, move pieces of the last windows forward.
    first, last = 0, len(packed) - 1
    while first < last:
        room = capacity - sum(n for *_, n in packed[first])
        if not room:
            first += 1
        elif not packed[last]:
            last -= 1
        else:
            item, start, n = packed[last].pop()
            moved = min(n, room)
            packed[first].append((item, start, moved))
            if n > room:
                packed[last].append((item, start + moved, n - moved))
    return [w for w in packed if w]


def pack_documents(documents: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """One row for each piece of a document in a sequence.

    Returns `doc_id`, `start` (ids of the document before the piece), `length`,
    `ids_crc32` (of the ids as little-endian 32-bit integers), `doc_tokens`,
    `sequence_id` (0, 1, ... without gaps) and `offset` in the sequence; with
    `keep_ids` also `ids`. Null text counts as empty and yields the end id
    alone; rows with a repeated or null `doc_id` are packed like any other.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, shard int, sequence long, offset long"
    columns += ", ids binary" if keep_ids else ""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary)
        shard, sequence = TaskContext.get().partitionId(), 0
        waiting: list[tuple[object, int, int, np.ndarray]] = []  # doc_id, first token, tokens of the document, ids
        held, rows, most_rows = 0, [], 2_000 if keep_ids else 20_000

        def put(doc_id: object, start: int, total: int, ids: np.ndarray, offset: int) -> None:
            raw = ids.astype("<u4").tobytes()
            rows.append((doc_id, start, len(ids), crc32(raw), total, shard, sequence, offset) + ((raw,) if keep_ids else ()))

        def fill(items: list) -> None:
            nonlocal sequence
            for window in fill_windows([len(ids) for *_, ids in items], capacity):
                offset = 0
                for item, start, n in window:
                    doc_id, first, total, ids = items[item]
                    put(doc_id, first + start, total, ids[start : start + n], offset)
                    offset += n
                sequence += 1

        def taken() -> pa.RecordBatch:
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, names)

        names = [c.split()[0] for c in columns.split(", ")]
        types = None
        for batch in batches:
            types = types or [batch.schema.field("doc_id").type, *[pa.int64()] * 4, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded(batch, encoder, end_id)):
                full = len(ids) // capacity * capacity
                for start in range(0, full, capacity):
                    put(doc_id, start, len(ids), ids[start : start + capacity], 0)
                    sequence += 1
                if full == len(ids):
                    continue
                waiting.append((doc_id, full, len(ids), ids[full:]))
                held += len(ids) - full
                if held >= GROUP_WINDOWS * capacity:
                    # Cut the newest document so that the group fills its windows exactly.
                    over = held - GROUP_WINDOWS * capacity
                    doc_id, first, total, rest = waiting.pop()
                    keep = len(rest) - over
                    fill([*waiting, (doc_id, first, total, rest[:keep])])
                    waiting = [(doc_id, first + keep, total, rest[keep:])] if over else []
                    held = over
                if len(rows) >= most_rows:
                    yield taken()
        if waiting:
            fill(waiting)
        if rows:
            yield taken()

    # Written once: the tasks number their own sequences, and a second run must not renumber them.
    path = job_dir(documents.sparkSession, "packing")
    documents.select("doc_id", "text").mapInArrow(pack, columns).write.parquet(path)
    pieces = documents.sparkSession.read.parquet(path)
    # One row for each task that wrote: bounded by the number of partitions.
    before, starts = 0, {}
    for shard, most in pieces.groupBy("shard").agg(F.max("sequence")).orderBy("shard").collect():
        starts[shard] = before
        before += most + 1
    table = documents.sparkSession.createDataFrame(list(starts.items()) or [(0, 0)], "shard int, shard_start long")
    out = pieces.join(F.broadcast(table), "shard").withColumn("sequence_id", F.col("shard_start") + F.col("sequence"))
    return out.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *(["ids"] if keep_ids else []))
