"""Near-duplicate texts by SimHash fingerprints, joined through a Golay code.

A fingerprint is 64 bits, one majority vote over the hashes of all word
shingles for each bit. Texts are linked where fingerprints differ in at most
four bits, and groups are the connected components of the links.

To find the links, a fingerprint is cut into three segments of at most 23 bits.
The binary Golay code covers all 23-bit words with codewords at distance 3 at
most, each word having exactly one. The codewords nearest to a word and to its
one-bit neighbours number at most six, and two words at distance 2 or less
always share one of them. At most four differing bits over three segments leave
two cases:

* One segment is equal. The other two differ in at most four bits together, so
  one of them in at most two: key = the equal segment + a shared codeword.
* No segment is equal. Then two segments differ in exactly one bit each, and so
  in parity. The word of even parity gives the codewords of its neighbours, the
  other one its own: key = a codeword of either segment.

No link is lost, and the fingerprints of a key are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.components import connected_components
from emporium.llm.buckets import pairs_in_groups, whole_groups
from emporium.llm.text import filled, free_name, mixed, raw_bytes, slices
from emporium.session import stored

SHINGLE_WORDS = 4
SEED = 42
MOST_BITS = 4

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, number of bits
GENERATOR = 0b101011100011  # of the (23, 12) Golay code

# Groups up to this size are compared pair by pair, larger ones by search.
SMALL_GROUP = 24
# A key with more than this share of the fingerprints is split. At most keys-per-fingerprint / share keys can have it.
HOT_SHARE = 1 / 2000
HOT_SAMPLE = 40_000
# A hot key's fingerprints are dealt to blocks of about this many, and each pair of blocks is compared on its own.
BLOCK_PRINTS = 4_000
MOST_BLOCKS = 700  # as many as fit into a key beside its other bits


def fingerprints(texts: pa.Array, shingle: int = SHINGLE_WORDS, seed: int = SEED) -> np.ndarray:
    """One unsigned 64-bit fingerprint for each text; zero where there is no word."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    offsets = split.offsets.to_numpy().astype(np.int64)
    words = split.values.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    # An empty text has one empty word or none.
    sizes = pc.binary_length(words).to_numpy().astype(np.int64)
    nothing, space = pa.scalar("", words.type), pa.scalar(" ", words.type)
    data, _ = raw_bytes(filled(pc.binary_join_element_wise(words, nothing, space)))
    begin = np.cumsum(sizes + 1) - sizes - 1
    counts = np.diff(offsets)
    empty = (counts == 0) | ((counts == 1) & (np.append(sizes, 0)[np.minimum(offsets[:-1], len(sizes))] == 0))
    shingles = np.where(empty, 0, np.maximum(counts - shingle + 1, 1))
    ends = np.cumsum(shingles)
    first = np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[:-1] - (ends - shingles), shingles)
    last = np.minimum(first + shingle, np.repeat(offsets[1:], shingles)) - 1
    raw, digest = data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[a:b], seed) for a, b in zip(begin[first].tolist(), (begin[last] + sizes[last]).tolist())), np.uint64, len(first))
    out = np.zeros(len(texts), np.uint64)
    text = np.flatnonzero(shingles)
    step = 1 << 18
    votes = np.zeros((len(texts), 64), np.int64)
    owner = np.repeat(np.arange(len(texts)), shingles)
    for a in range(0, len(hashes), step):
        bits = np.unpackbits(hashes[a : a + step].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.flatnonzero(np.diff(owner[a : a + step], prepend=-1))
        votes[owner[a : a + step][starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
    majority = votes[text] * 2 > shingles[text, None]
    out[text] = np.packbits(majority, axis=1, bitorder="little").reshape(-1).view(np.uint64) if len(text) else 0
    return out


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit polynomial by the generator."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def _error_patterns() -> np.ndarray:
    """The one error of at most three bits for each of the 2,048 remainders."""
    bits = [0, *(1 << i for i in range(23))]
    errors = np.array(sorted({a | b | c for a in bits for b in bits for c in bits}), np.int64)
    table = np.zeros(1 << 11, np.int64)
    table[_syndromes(errors)] = errors
    return table


class GolayCode:
    """Index (12 bits) of the codeword nearest to 23-bit words."""

    def __init__(self) -> None:
        self.errors = _error_patterns()
        self.low, self.high = _syndromes(np.arange(1 << 12)), _syndromes(np.arange(1 << 11) << 12)

    def nearest(self, words: np.ndarray) -> np.ndarray:
        return (words ^ self.errors[self.low[words & 0xFFF] ^ self.high[words >> 12]]) >> 11

    def around(self, words: np.ndarray, bits: int) -> np.ndarray:
        """Codewords nearest to each word and its one-bit neighbours: a column for each, repeats as -1."""
        flips = np.array([0, *(1 << i for i in range(bits))], np.int64)
        found = np.sort(self.nearest(words[:, None] ^ flips), axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found = -np.sort(-found, axis=1)
        return found[:, : max(1, int((found >= 0).sum(1).max(initial=1)))]


def link_keys(prints: np.ndarray, code: GolayCode) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all fingerprints and the position each belongs to; linked fingerprints share a key."""
    parts = [(prints >> np.uint64(start) & np.uint64((1 << n) - 1)).astype(np.int64) for start, n in SEGMENTS]
    near = [code.around(p, n) for p, (_, n) in zip(parts, SEGMENTS)]
    odd = [np.bitwise_count(p) & 1 for p in parts]
    # Words of odd parity meet their neighbours by their own codeword alone.
    one_off = [np.where(o[:, None] == 1, -1, n) for o, n in zip(odd, near)]
    for seen, p, o in zip(one_off, parts, odd):
        seen[:, 0] = np.where(o == 1, code.nearest(p), seen[:, 0])
    keys, rows, kind = [], [], 0
    for i in range(3):
        for j in range(3):
            if i != j:
                keys.append(np.where(near[j] < 0, -1, parts[i][:, None] << 12 | near[j] | kind << 40))
                kind += 1
    for i, j in ((0, 1), (0, 2), (1, 2)):
        a, b = one_off[i][:, :, None], one_off[j][:, None, :]
        differ = (odd[i] ^ odd[j]).astype(np.int64)[:, None, None]
        both = np.where((a < 0) | (b < 0), -1, a << 12 | b | differ << 24 | kind << 40)
        keys.append(both.reshape(len(prints), both.shape[1] * both.shape[2]))
        kind += 1
    rows = [np.broadcast_to(np.arange(len(prints))[:, None], k.shape)[k >= 0] for k in keys]
    return np.concatenate([k[k >= 0] for k in keys]), np.concatenate(rows)


def search_links(prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect everything within reach: one fewer than each connected group has members."""
    left, linked, to = np.arange(len(prints)), [], []
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            at = waiting.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= most_bits
            if near.any():
                found = left[near]
                linked.append(found)
                to.append(np.full(len(found), at))
                waiting.extend(found.tolist())
                left = left[~near]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *linked]), np.concatenate([none, *to])


def fingerprint_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links `src`, `dst` that connect all distinct `print` values within `most_bits` (4 at most) of each other."""
    if most_bits > MOST_BITS:
        raise ValueError(f"the keys find differences of up to {MOST_BITS} bits")
    count = prints.count()
    draw = F.pmod(F.xxhash64("print", F.lit("hot")), F.lit(1 << 30))
    sample = prints.where(draw < int(min(1.0, HOT_SAMPLE / max(count, 1)) * (1 << 30))).toArrow()["print"].to_numpy().view(np.uint64)
    seen, often = np.unique(link_keys(sample, GolayCode())[0], return_counts=True)
    frequent = often > max(HOT_SHARE * len(sample), 50)
    hot = seen[frequent]
    # As many blocks as the key's estimated size asks for, so a task's groups don't grow with the corpus.
    wanted = np.ceil(often[frequent] * (count / max(len(sample), 1)) / BLOCK_PRINTS).astype(np.int64)
    hot, wanted = hot[wanted > 1], np.minimum(wanted[wanted > 1], MOST_BLOCKS)

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = GolayCode()
        for batch in batches:
            for part in (batch.slice(a, 20_000) for a in range(0, batch.num_rows, 20_000)):
                values = part["print"].to_numpy().view(np.uint64)
                keys, rows = link_keys(values, code)
                split = np.isin(keys, hot)
                if split.any():
                    # Each pair of blocks of a hot key is a group of its own.
                    n = wanted[np.searchsorted(hot, keys[split])]
                    block = np.repeat((mixed(values[rows[split]]) % n.astype(np.uint64)).astype(np.int64), n)
                    other = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    pair = np.minimum(block, other) * MOST_BLOCKS + np.maximum(block, other) + 1
                    parts = np.repeat(keys[split], n) | pair << 44
                    keys = np.concatenate([keys[~split], parts])
                    rows = np.concatenate([rows[~split], np.repeat(rows[split], n)])
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows].view(np.int64))], ["key", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_groups(batches, "key"):
            values = table["print"].to_numpy().view(np.uint64)
            found = []
            for a, b in pairs_in_groups(offsets, SMALL_GROUP):
                near = np.bitwise_count(values[a] ^ values[b]) <= most_bits
                found.append((values[a[near]], values[b[near]]))
            for group in np.flatnonzero(np.diff(offsets) > SMALL_GROUP):
                members = values[offsets[group] : offsets[group + 1]]
                a, b = search_links(members, most_bits)
                found.append((members[a], members[b]))
            if found:
                src, dst = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    keyed = prints.mapInArrow(with_keys, "key long, print long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "src long, dst long")


def grouped_fingerprints(documents: DataFrame, shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """`doc_id`, `text_key` (a hash of the text), `print`, `component` (a fingerprint that names the group) and the group's smallest `component_id`."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values = fingerprints(filled(part["text"]), shingle)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_key"], pa.array(values.view(np.int64))], ["doc_id", "text_key", "print"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    known = stored(texts.mapInArrow(fingerprint, f"doc_id {kind}, text_key long, print long"), "fingerprints")
    distinct = stored(known.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = stored(fingerprint_links(distinct.select("print"), most_bits), "fingerprint-links")
    groups = distinct.join(connected_components(links).withColumnRenamed("id", "print"), "print", "left")
    groups = groups.select("print", "first_id", F.coalesce("component", "print").alias("component"))
    lowest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(groups.join(lowest, "component").select("print", "component", "component_id"), "fingerprint-groups")
    return known.join(named, "print")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """`doc_id`, `fingerprint` (16 hexadecimal digits) and `component_id`, the smallest id reachable, for every row.

    Null text counts as empty. Texts without words have fingerprint zero and
    are linked like any other. A null id takes part and is never the smallest
    unless its whole component has none.
    """
    known = grouped_fingerprints(documents, shingle, most_bits)
    return known.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(documents: DataFrame, shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The document with the smallest id of each group of near copies, with all its columns."""
    known = grouped_fingerprints(documents, shingle, most_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    chosen = known.groupBy("component").agg(first.alias("first")).select("first.doc_id", "first.text_key")
    rows = known.groupBy("doc_id", "text_key").count()
    chosen = stored(chosen.join(rows, chosen["doc_id"].eqNullSafe(rows["doc_id"]) & (chosen["text_key"] == rows["text_key"])).select(chosen["*"], "count"), "chosen-documents")
    key = free_name(documents.columns, "_key")
    keyed = documents.withColumn(key, F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(chosen["doc_id"]) & (keyed[key] == chosen["text_key"])
    once = keyed.join(chosen.where("count = 1"), same, "left_semi")
    # Rows repeated exactly are the only ones that still need one of them picked.
    repeated = keyed.join(chosen.where("count > 1"), same, "left_semi").dropDuplicates(["doc_id", key])
    return once.unionByName(repeated).select(*documents.columns)
