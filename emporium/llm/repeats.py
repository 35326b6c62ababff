"""Removal of long byte strings that occur more than once anywhere in a corpus.

Every byte covered by a string of 200 bytes that also starts elsewhere goes.
Sorting the suffixes at every byte would move 200 times the corpus, so a
sparse suffix array does it. Each 200-byte window picks the smallest hashed
32-byte string inside it as its anchor. Equal windows pick equal anchors at
equal places, so only suffixes that start at anchors are needed: one for
about 70 bytes. Consecutive windows with one anchor form a run.

1. All runs are sorted by hashes of their anchor and of their whole stretch of
   text. A stretch that occurs twice is repeated from end to end. An anchor met
   in one stretch only holds nothing repeated.
2. Stretches that share an anchor but differ are compared in full. Each task
   sorts the suffixes at their anchors and sends front-coded runs; loser trees
   merge them without comparing known common prefixes again. The merge yields
   how far neighbours agree to the right of the anchor, and equal hashes of what
   stands to the left settle each window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.buckets import whole_groups
from emporium.llm.text import BASE, BASE_INVERSE, filled, mixed, powers, raw_bytes, slices
from emporium.llm.tokens import flat_take
from emporium.session import stored

REPEAT_BYTES = 200
ANCHOR_BYTES = 32
# Suffixes a task sorts at a time.
RUN_SUFFIXES = 50_000
# Text hashed at a time; needs about 100 times as much memory.
HASHED_BYTES = 1 << 20

REPEATED, COMPARED = 1, 2  # marks of a run: repeated as a whole; to be compared in full


def anchored_runs(data: np.ndarray, at: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """First window, last window and anchor of each run, with the hashes of the anchor and of the run's stretch."""
    n, width = len(data), length - anchor + 1
    windows = np.flatnonzero(np.arange(n) + length <= np.repeat(at[1:], np.diff(at)))
    if not len(windows):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=sums[1:])
    inverse = powers(BASE_INVERSE, n + 1)
    grams = mixed((sums[anchor:] - sums[:-anchor]) * inverse[: n - anchor + 1])
    # The position in the low bits makes the leftmost of equal hashes the smallest.
    place = np.uint64((1 << int(n).bit_length()) - 1)
    ranked = grams & ~place | np.arange(len(grams), dtype=np.uint64)
    blocks = np.concatenate([ranked, np.full(-len(ranked) % width, ~np.uint64(0))]).reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    chosen = (np.minimum(backward[windows], forward[windows + width - 1]) & place).astype(np.int64)
    starts = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(windows, prepend=-2) != 1))
    first, last, place_of = windows[starts], windows[np.append(starts[1:], len(windows)) - 1], chosen[starts]
    stretch = (sums[last + length] - sums[first]) * inverse[first] + (last - first).astype(np.uint64)
    return first, last, place_of, grams[place_of], mixed(stretch ^ mixed((place_of - first).astype(np.uint64)))


def front_code(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For sorted strings: the length shared with the one before, and the rest."""
    shared, rest, before = [], [], b""
    for s in suffixes:
        n = common_prefix(before, s, 0)
        shared.append(n)
        rest.append(s[n:])
        before = s
    return shared, rest


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree in the first `known` bytes."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge front-coded sorted runs: (run, position, length shared with the string before) in sorted order.

    Each node of a loser tree keeps the string that lost there and how much it
    shares with the one that beat it. Of two strings, the one that shares more
    with the last string given out comes first; only ties are compared, and only
    behind the shared part.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    heads: list[bytes | None] = [None] * size
    shared, position, loser = [0] * size, [0] * size, [0] * size

    def advance(run: int) -> None:
        lengths, rest = runs[run]
        i = position[run]
        if i == len(rest):
            heads[run] = None
        else:
            shared[run] = lengths[i]
            heads[run] = (heads[run] or b"")[: lengths[i]] + rest[i]

    def winner(a: int, b: int) -> tuple[int, int]:
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = common_prefix(x, y, shared[a])
        first, second = (a, b) if x[n:] <= y[n:] else (b, a)
        shared[second] = n
        return first, second

    for run in range(len(runs)):
        advance(run)
    level = list(range(size))
    node = size >> 1
    while len(level) > 1:
        matches = [winner(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        for i, (_, lost) in enumerate(matches):
            loser[node + i] = lost
        level, node = [w for w, _ in matches], node >> 1
    best = level[0]
    while heads[best] is not None:
        yield best, position[best], shared[best]
        position[best] += 1
        advance(best)
        node = (best + size) >> 1
        while node:
            best, loser[node] = winner(best, loser[node])
            node >>= 1


def repeated_windows(shared: np.ndarray, lefts: list[bytes], nearest: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of sorted suffixes occur twice: the suffix's position and how many bytes left of it the window starts.

    `shared` has the length each suffix shares with the one before, `lefts` the
    text left of it within the run, `nearest` the smallest distance of a window.
    """
    reach = np.array([len(x) for x in lefts], np.int64)
    most = int(reach.max(initial=0))
    hashes = np.zeros(len(lefts), np.uint64)
    padded = np.zeros((len(lefts), most), np.uint8)
    flat = np.frombuffer(b"".join(x[::-1] for x in lefts), np.uint8)
    padded[np.repeat(np.arange(len(lefts)), reach), flat_take(np.zeros(len(lefts), np.int64), reach)] = flat
    rows, distances = [], []
    for distance in range(most + 1):
        if distance:
            hashes = mixed(hashes * np.uint64(BASE) + padded[:, distance - 1] + np.uint64(1))
        part = np.cumsum(shared < length - distance)
        has = np.flatnonzero((reach >= distance) & (nearest <= distance))
        # Alone among those that agree to the right: nothing to compare.
        has = has[np.bincount(part[has], minlength=part[-1] + 1)[part[has]] > 1] if len(has) else has
        key = mixed(hashes[has] ^ mixed(part[has].astype(np.uint64)))
        _, group, count = np.unique(key, return_inverse=True, return_counts=True)
        twice = has[count[group] > 1]
        rows.append(twice)
        distances.append(np.full(len(twice), distance))
    return np.concatenate(rows), np.concatenate(distances)


def _packed(first: np.ndarray, last: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A run in one integer: its first window, number of windows, distance to the anchor; two bits stay free for marks."""
    return first << 22 | (last - first) << 12 | (place - first) << 2


def repeated_stretches(documents: DataFrame, length: int, anchor: int) -> DataFrame:
    """`text_key` and `stretches`: first window and number of windows repeated, packed as first << 12 | windows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text", HASHED_BYTES)):
            data, at = raw_bytes(filled(batch["text"]))
            first, last, place, gram, stretch = anchored_runs(data, at, length, anchor)
            row = np.searchsorted(at, first, side="right") - 1
            runs = _packed(first - at[row], last - at[row], place - at[row])
            keys = batch["text_key"].to_numpy()[row]
            yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(stretch.view(np.int64)), pa.array(keys), pa.array(runs)], ["anchor", "stretch", "text_key", "run"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Neighbours in sorted order tell all; the last row of a batch waits for its neighbour.
        before, held = None, None
        for batch in _with_end(batches):
            columns = [np.zeros(0, np.int64)] * 4 if batch is None else [batch[c].to_numpy() for c in ("anchor", "stretch", "text_key", "run")]
            if held is not None:
                columns = [np.append(h, c) for h, c in zip(held, columns)]
            ready = len(columns[0]) - (batch is not None)
            if ready < 1:
                held = [c[-1:] for c in columns] if len(columns[0]) else held
                continue
            grams, stretches = columns[:2]
            same_gram, same = (np.zeros(len(grams) + 1, bool) for _ in range(2))
            same_gram[1:-1] = grams[1:] == grams[:-1]
            same[1:-1] = same_gram[1:-1] & (stretches[1:] == stretches[:-1])
            if before is not None:
                same_gram[0] = before[0] == grams[0]
                same[0] = same_gram[0] and before[1] == stretches[0]
            other = same_gram & ~same
            marks = np.where(same[:-1] | same[1:], REPEATED, 0) | np.where(other[:-1] | other[1:], COMPARED, 0)
            used = np.flatnonzero(marks[:ready])
            yield pa.RecordBatch.from_arrays([pa.array(columns[2][used]), pa.array(columns[3][used] | marks[used])], ["text_key", "run"])
            before, held = (grams[ready - 1], stretches[ready - 1]), [c[ready:] for c in columns]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, "part"):
            runs = table.to_pylist()
            by_part: dict[int, list[dict]] = {}
            for run in runs:
                by_part.setdefault(run["part"], []).append(run)
            for group in by_part.values():
                order = np.array(list(merge_runs([(r["shared"], r["rest"]) for r in group])), np.int64).reshape(-1, 3)
                base = np.cumsum([0, *(len(r["rest"]) for r in group)])
                at = base[order[:, 0]] + order[:, 1]
                everything = {c: [x for r in group for x in r[c]] for c in ("lefts", "keys", "firsts", "counts")}
                lefts = [everything["lefts"][i] for i in at]
                keys, firsts, counts = (np.array(everything[c], np.int64)[at] for c in ("keys", "firsts", "counts"))
                reach = np.array([len(x) for x in lefts], np.int64)
                row, distance = repeated_windows(order[:, 2], lefts, reach - counts, length)
                starts = firsts[row] + reach[row] - distance
                yield pa.RecordBatch.from_arrays([pa.array(keys[row]), pa.array(starts << 12 | 1)], ["text_key", "stretch"])

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def sorted_runs() -> Iterator[pa.RecordBatch]:
            held.sort(key=lambda s: s[:2])
            begins = [i for i in range(len(held)) if not i or held[i][0] != held[i - 1][0]]
            for a, b in zip(begins, [*begins[1:], len(held)]):
                shared, rest = front_code([s[1] for s in held[a:b]])
                _, _, lefts, keys, firsts, counts = (list(c) for c in zip(*held[a:b]))
                row = {"part": held[a][0], "shared": shared, "rest": rest, "lefts": lefts, "keys": keys, "firsts": firsts, "counts": counts}
                yield pa.RecordBatch.from_pylist([row], schema=RUN_SCHEMA)
            held.clear()

        for batch in batches:
            for text, key, runs in zip(batch["text"], batch["text_key"].to_pylist(), batch["runs"]):
                raw, packed = text.as_buffer().to_pybytes(), runs.values.to_numpy()
                packed = packed[packed & COMPARED > 0]
                firsts, counts, reach = packed >> 22, packed >> 12 & 1023, packed >> 2 & 1023
                for first, count, left in zip(firsts.tolist(), counts.tolist(), reach.tolist()):
                    place = first + left
                    part = int.from_bytes(hashlib.blake2b(raw[place : place + anchor], digest_size=4).digest()) % parts
                    held.append((part, raw[place : first + count + length], raw[first:place], key, first, count))
            if len(held) >= RUN_SUFFIXES:
                yield from sorted_runs()
        yield from sorted_runs()

    found = documents.select("text_key", "text").mapInArrow(find, "anchor long, stretch long, text_key long, run long")
    marked = found.repartition("anchor").sortWithinPartitions("anchor", "stretch").mapInArrow(mark, "text_key long, run long")
    marked = stored(marked.groupBy("text_key").agg(F.collect_set("run").alias("runs")), "marked-runs")
    # One row of each distinct text compares for all its copies.
    owners = stored(documents.groupBy("text_key").agg(F.min("row_key").alias("row_key")).join(marked.where(F.exists("runs", lambda r: r.bitwiseAND(COMPARED) > 0)), "text_key"), "compared-runs")
    suffixes = documents.join(owners, ["text_key", "row_key"]).select("text", "text_key", "runs").mapInArrow(sort_suffixes, RUN_COLUMNS)
    windows = suffixes.repartition("part").sortWithinPartitions("part").mapInArrow(compare, "text_key long, stretch long")
    whole = F.transform(F.filter("runs", lambda r: r.bitwiseAND(REPEATED) > 0), lambda r: F.shiftleft(F.shiftright(r, 22), 12) + F.shiftright(r, 12).bitwiseAND(1023) + 1)
    both = marked.select("text_key", F.explode(whole).alias("stretch")).unionByName(windows)
    return both.groupBy("text_key").agg(F.collect_set("stretch").alias("stretches"))


RUN_COLUMNS = "part long, shared array<int>, rest array<binary>, lefts array<binary>, keys array<long>, firsts array<long>, counts array<int>"
RUN_SCHEMA = pa.schema(
    [("part", pa.int64()), ("shared", pa.list_(pa.int32())), ("rest", pa.list_(pa.binary())), ("lefts", pa.list_(pa.binary()))]
    + [("keys", pa.list_(pa.int64())), ("firsts", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32()))]
)


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches that have rows, then None."""
    yield from (b for b in batches if b.num_rows)
    yield None


def removed_spans(stretches: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal spans of bytes that the repeated windows cover."""
    spans: list[tuple[int, int]] = []
    for packed in np.sort(stretches).tolist():
        start = packed >> 12
        end = start + (packed & 4095) - 1 + length
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def remove_repeats(documents: DataFrame, length: int = REPEAT_BYTES, anchor: int = ANCHOR_BYTES, also: tuple[str, ...] = ()) -> DataFrame:
    """`doc_id`, `text`, the columns named in `also`, and `spans` (start and end in bytes of what was removed), `n_bytes`, `n_removed`, `kept` (the remaining bytes).

    Matches never cross texts; a text repeated as a whole goes in every copy if
    it has `length` bytes or more. Null text counts as empty and keeps nothing.
    """
    documents = documents.select("doc_id", "text", *also)
    key = F.xxhash64("text")
    texts = documents.select(F.col("text"), key.alias("text_key"), F.xxhash64("doc_id").alias("row_key")).where(F.octet_length("text") >= length)
    known = stored(repeated_stretches(texts, length, anchor), "repeated-stretches")
    joined = documents.withColumn("_key", key).join(known.withColumnRenamed("text_key", "_key").withColumnRenamed("stretches", "_stretches"), "_key", "left").drop("_key")
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    names = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text")):
            spans, sizes, removed, kept = [], [], [], []
            for text, stretches in zip(filled(batch["text"]), batch["_stretches"]):
                raw = text.as_buffer().to_pybytes()
                found = removed_spans(stretches.values.to_numpy(), length) if stretches.is_valid else []
                edges = [0, *(x for span in found for x in span), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])) if found else raw)
                spans.append([{"start": a, "end": b} for a, b in found])
                sizes.append(len(raw))
                removed.append(len(raw) - len(kept[-1]))
            kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            added = [pa.array(spans, kinds), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *added], [*names, "spans", "n_bytes", "n_removed", "kept"])

    return joined.mapInArrow(cut, f"{kind}, spans array<struct<start: long, end: long>>, n_bytes long, n_removed long, kept binary")


def without_repeats(documents: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """The documents with repeated strings cut out of `text`, and `n_chars` brought up to date where there is one.

    A character that a cut splits goes as a whole. Texts of which nothing
    remains stay as empty texts.
    """
    names = documents.columns
    # One column holds all others, so no name can clash.
    rest = F.struct(*(F.col(f"`{c}`") for c in names if c != "text")).alias("rest")

    def as_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [kept.decode("utf-8", "ignore") for kept in batch["kept"].to_pylist()]
            columns = dict(zip([c for c in names if c != "text"], batch["rest"].flatten()))
            columns["text"] = pa.array(texts, pa.string())
            if "n_chars" in names:
                columns["n_chars"] = pa.array([len(t) for t in texts]).cast(columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays([columns[c] for c in names], names)

    cut = remove_repeats(documents.select("doc_id", "text", rest), length, also=("rest",))
    return cut.select("kept", "rest").mapInArrow(as_text, documents.schema)
