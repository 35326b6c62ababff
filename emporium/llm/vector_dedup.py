"""Near-duplicate embeddings within a label, by randomly rotated binary codes.

A unit vector is rotated at random and stored as the signs of its coordinates,
with a correction factor: the inner product of the rotated vector and its
signs. The signs give an unbiased estimate of the inner product with any other
vector, with an error bound that the factor sets. Pairs whose upper bound stays
below the threshold are dropped; the others are recomputed in double precision.

Candidates are vectors of one label that agree in a band of 16 signs. At a
cosine of 0.98 a band agrees with probability 0.35, so 20 bands find more than
99.9 % of the pairs at the threshold and more of the closer ones. No pair below
the threshold is ever linked. Equal vectors are one vector with a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.components import connected_components
from emporium.llm.buckets import pairs_in_groups, whole_groups
from emporium.llm.text import mixed
from emporium.session import stored

THRESHOLD = 0.98
BANDS = 20
BAND_BITS = 16
# Width of the confidence interval in standard errors; beyond it lies less than one pair in a million.
WIDTH = 5.0

SMALL_GROUP = 24
# A band's groups beyond about this size are compared in pairs of blocks of this size.
BLOCK_VECTORS = 4_000
SAMPLE_VECTORS = 20_000


def rotations(size: int, count: int) -> np.ndarray:
    """Random orthogonal matrices of `size`, the same in every task."""
    rng = np.random.default_rng(size)
    return np.stack([np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(count)])


def band_codes(units: np.ndarray) -> np.ndarray:
    """The sign bits of each vector as BANDS numbers of 16 bits."""
    size = units.shape[1]
    turns = rotations(size, -(-BANDS * BAND_BITS // size))
    signs = np.concatenate([units @ turn.T for turn in turns], axis=1)[:, : BANDS * BAND_BITS] > 0
    return np.packbits(signs, axis=1, bitorder="little").view("<u2")


class Estimator:
    """Inner products of a group of unit vectors, estimated from signs and exact where that decides."""

    def __init__(self, units: np.ndarray, threshold: float):
        self.units, self.threshold = units, threshold
        size = units.shape[1]
        self.rotated = (units @ rotations(size, 1)[0].T).astype(np.float32)
        self.signs = np.where(self.rotated > 0, 1, -1).astype(np.float32) / np.float32(np.sqrt(size))
        self.factor = np.einsum("ij,ij->i", self.signs, self.rotated)
        self.bound = WIDTH * np.sqrt(np.maximum(1 - self.factor**2, 0) / max(size - 1, 1)) / self.factor

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which of the pairs (a[i], b[i]) reach the threshold."""
        estimate = np.einsum("ij,ij->i", self.signs[a], self.rotated[b]) / self.factor[a]
        open_pairs = np.flatnonzero(estimate + self.bound[a] >= self.threshold)
        exact = np.einsum("ij,ij->i", self.units[a[open_pairs]], self.units[b[open_pairs]])
        out = np.zeros(len(a), bool)
        out[open_pairs[exact >= self.threshold]] = True
        return out

    def near_rows(self, rows: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row and another that reach the threshold, as positions in `rows` and `others`."""
        estimate = self.signs[rows] @ self.rotated[others].T / self.factor[rows, None]
        a, b = np.nonzero(estimate + self.bound[rows, None] >= self.threshold)
        exact = np.einsum("ij,ij->i", self.units[rows[a]], self.units[others[b]])
        return a[exact >= self.threshold], b[exact >= self.threshold]


def unit_vectors(column: pa.Array, size: int) -> np.ndarray:
    values = np.array(column.flatten().to_numpy(zero_copy_only=False), float).reshape(-1, size)
    values /= np.abs(values).max(axis=1, keepdims=True)  # keeps tiny and huge components from under- and overflowing
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def band_keys(labels: np.ndarray, codes: np.ndarray, size: int) -> np.ndarray:
    """One key for each vector and band; vectors of different labels or lengths never meet."""
    start = mixed(labels.view(np.uint64) ^ mixed(np.array([size], np.uint64)))[:, None]
    return mixed(start ^ (codes.astype(np.uint64) << np.uint64(8) | np.arange(BANDS, dtype=np.uint64))).view(np.int64)


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links among distinct vectors (`key`, `label_key`, `copies`, `embedding`).

    Returns rows `src`, `dst`, `links`: with a null `dst` the number of vectors
    linked to `src` that a group found, else an edge that keeps `src` and `dst`
    in one component.
    """
    count = vectors.count()
    draw = F.pmod(F.xxhash64("key", F.lit("hot")), F.lit(1 << 30))
    share = min(1.0, SAMPLE_VECTORS / max(count, 1))

    def keys_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, size in by_size(batches):
            keys = band_keys(part["label_key"].to_numpy(), band_codes(unit_vectors(part["embedding"], size)), size)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel())], ["group"])

    sample = vectors.where(draw < int(share * (1 << 30))).mapInArrow(keys_only, "group long").groupBy("group").count()
    # The sample is bounded, so the list is.
    hot = {row["group"]: -(-int(row["count"] / share) // BLOCK_VECTORS) for row in sample.where(F.col("count") > max(BLOCK_VECTORS * share, 20)).collect()}

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["group", "band", "one", "other", "block", "key", "copies", "codes", "embedding"]
        for part, size in by_size(batches):
            codes = band_codes(unit_vectors(part["embedding"], size))
            keys = band_keys(part["label_key"].to_numpy(), codes, size)
            ids = part["key"].to_numpy()
            rows, groups, bands, pairs = [], [], [], []
            for row, band in np.ndindex(keys.shape) if hot else ():
                blocks = hot.get(int(keys[row, band]), 1)
                if blocks > 1:
                    mine = int(ids[row]) % blocks
                    for other in range(blocks):
                        pair = min(mine, other), max(mine, other)
                        rows.append(row)
                        bands.append(band)
                        pairs.append((*pair, mine))
                        groups.append(int(keys[row, band]) ^ (pair[0] << 32 | pair[1] + 1))
            plain = ~np.isin(keys, [k for k, blocks in hot.items() if blocks > 1])
            r, b = np.nonzero(plain)
            rows, bands = np.append(r, np.array(rows, np.int64)), np.append(b, np.array(bands, np.int64))
            groups = np.append(keys[plain], np.array(groups, np.int64))
            pairs = np.concatenate([np.zeros((len(r), 3), np.int64), np.array(pairs, np.int64).reshape(-1, 3)])
            taken = part.take(pa.array(rows))
            packed = pa.array([c.tobytes() for c in codes], pa.binary()).take(pa.array(rows))
            columns = [pa.array(groups), pa.array(bands), *(pa.array(p) for p in pairs.T), taken["key"], taken["copies"], packed, taken["embedding"]]
            yield pa.RecordBatch.from_arrays(columns, names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_groups(batches, "group"):
            sizes = np.diff(offsets)
            if (sizes > 1).any():
                # Vectors alone in their group have nothing to meet.
                keep = np.repeat(sizes > 1, sizes)
                offsets = np.concatenate([[0], np.cumsum(sizes[sizes > 1])])
                table = table.filter(pa.array(keep)).combine_chunks()
                lengths = np.array([len(x) for x in table["embedding"]])
                for size in np.unique(lengths):
                    mine = lengths == size
                    # All vectors of a group are equally long.
                    group_sizes = np.diff(offsets)[mine[offsets[:-1]]]
                    yield from _linked(table.filter(pa.array(mine)), np.concatenate([[0], np.cumsum(group_sizes)]), int(size), threshold)

    kind = vectors.schema["embedding"].dataType.simpleString()
    keyed = vectors.mapInArrow(with_keys, f"group long, band long, one long, other long, block long, key long, copies long, codes binary, embedding {kind}")
    return keyed.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "src long, dst long, links long")


def by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Parts of the batches whose vectors have one length."""
    for batch in batches:
        lengths = np.array([len(x) for x in batch["embedding"]])
        for size in np.unique(lengths):
            yield batch.filter(pa.array(lengths == size)), int(size)


def _linked(table: pa.Table, offsets: np.ndarray, size: int, threshold: float) -> Iterator[pa.RecordBatch]:
    ids, copies, band, one, other, block = (table[c].to_numpy() for c in ("key", "copies", "band", "one", "other", "block"))
    codes = np.frombuffer(b"".join(table["codes"].to_pylist()), "<u2").reshape(-1, BANDS)
    estimator = Estimator(unit_vectors(table["embedding"].combine_chunks(), size), threshold)
    links = np.zeros(len(ids), np.int64)
    src, dst = [], []

    def count(a: np.ndarray, b: np.ndarray) -> None:
        """Count each pair once: in the first band that both share, and there in the group of its own blocks."""
        first = (codes[a] == codes[b]).argmax(1) == band[a]
        own = (np.minimum(block[a], block[b]) == one[a]) & (np.maximum(block[a], block[b]) == other[a])
        a, b = a[first & own], b[first & own]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])

    for a, b in pairs_in_groups(offsets, SMALL_GROUP):
        near = estimator.near(a, b)
        count(a[near], b[near])
        src.append(a[near])
        dst.append(b[near])
    for group in np.flatnonzero(np.diff(offsets) > SMALL_GROUP):
        members = np.arange(offsets[group], offsets[group + 1])
        for at in range(0, len(members), 256):
            rows = members[at : at + 256]
            a, b = estimator.near_rows(rows, members[at:])
            later = b > a
            count(rows[a[later]], members[at:][b[later]])
        left = members
        while len(left):
            waiting, left = [left[:1]], left[1:]
            while waiting and len(left):
                rows = waiting.pop()
                a, b = estimator.near_rows(rows[:256], left)
                if len(rows) > 256:
                    waiting.append(rows[256:])
                if len(b):
                    found, position = np.unique(b, return_index=True)
                    src.append(rows[a[position]])
                    dst.append(left[found])
                    waiting.append(left[found])
                    left = np.delete(left, found)
    src, dst = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (src, dst))
    some = np.flatnonzero(links)
    yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.nulls(len(some), pa.int64()), pa.array(links[some])], ["src", "dst", "links"])
    yield pa.RecordBatch.from_arrays([pa.array(ids[src]), pa.array(ids[dst]), pa.nulls(len(src), pa.int64())], ["src", "dst", "links"])


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` for every row.

    Vectors that are null, empty or zero, hold null or non-finite components, or
    have no label link with nothing and stand for themselves. Rows with a
    repeated id are vectors of their own.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = embeddings.select("vec_id", "label", "embedding", F.when(usable, F.xxhash64("label", "embedding")).alias("key"))
    vectors = rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.xxhash64(F.first("label")).alias("label_key"), F.first("embedding").alias("embedding")
    )
    vectors = stored(vectors, "distinct-vectors")
    found = stored(link_vectors(vectors.select("key", "label_key", "copies", "embedding"), threshold), "vector-links")
    links = found.where("dst IS NULL").groupBy(F.col("src").alias("key")).agg(F.sum("links").alias("links"))
    components = connected_components(found.where("dst IS NOT NULL")).withColumnRenamed("id", "key")
    known = vectors.select("key", "first_id", "copies").join(links, "key", "left").join(components, "key", "left")
    known = known.withColumn("component", F.coalesce("component", "key"))
    lowest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = known.join(lowest, "component").select("key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    joined = rows.select("vec_id", "key").join(stored(known, "vector-groups"), "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
