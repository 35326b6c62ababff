"""A trie of conversations: which beginnings are shared, by how many, and what storing them once would save.

A conversation is the sequence of its turns. The different sequences are sorted
over the cluster, so that neighbours share beginnings, and every stretch of them
becomes a double-array trie: a node's BASE plus a turn's number is the place of
the child, and CHECK there names the node. Stretches meet only in the nodes
above both the last sequence of one and the first of the next. Those are merged
by their prefix; all other nodes are complete within their stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.joins import skew_join
from emporium.llm.turn_repair import as_batches, rows_of
from emporium.session import stored

# A turn is written as a digest of role and text and the text's length in bytes, both in hexadecimal digits.
DIGEST, LENGTH = 32, 8
TURN = DIGEST + LENGTH
# Turns in one trie, at most, unless a single conversation has more.
TRIE_TURNS = 200_000
FREE = -1
TRIES = 50


class DoubleArrayTrie:
    """The trie of sorted, different sequences of turn numbers; node 0 is the root."""

    def __init__(self, turns: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, FREE, np.int64)
        self.check[0] = 0
        self.first_free = 1
        at = np.zeros(len(starts), np.int64)
        for rows, depth in levels(sizes):
            node, turn = at[rows], turns[starts[rows] + depth]
            new = np.concatenate([[True], (node[1:] != node[:-1]) | (turn[1:] != turn[:-1])])
            self._add(node[new], turn[new])
            at[rows] = self.base[node] + turn

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, FREE)])

    def _add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Give each (parent, turn) a place; a parent's turns lie together and rise."""
        edges = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1], [True]]))
        sizes = np.diff(edges)
        for k in np.flatnonzero(sizes > 1):
            own, parent = turns[edges[k] : edges[k + 1]], parents[edges[k]]
            self.base[parent] = self._room(own - own[0]) - own[0]
            self.check[self.base[parent] + own] = parent
        # An only child fits anywhere, so these fill the holes.
        only = edges[:-1][sizes == 1]
        places = self._free(len(only))
        self.base[parents[only]] = places - turns[only]
        self.check[places] = parents[only]

    def _free(self, count: int) -> np.ndarray:
        """The first free places."""
        while True:
            places = np.flatnonzero(self.check[self.first_free :] == FREE)[:count] + self.first_free
            if len(places) == count:
                break
            self._grow(len(self.check) + count)
        if count:
            self.first_free = int(places[0])
        return places

    def _room(self, apart: np.ndarray) -> int:
        """A place from which all places `apart` are free."""
        near = np.flatnonzero(self.check[self.first_free : self.first_free + 20 * TRIES] == FREE)[:TRIES] + self.first_free
        for place in near.tolist():
            self._grow(place + int(apart[-1]) + 1)
            if (self.check[place + apart] == FREE).all():
                return place
        free = np.flatnonzero(self.check == FREE)
        for place in free[:: max(1, len(free) // TRIES)].tolist():
            self._grow(place + int(apart[-1]) + 1)
            if (self.check[place + apart] == FREE).all():
                return place
        end = int(np.flatnonzero(self.check != FREE)[-1]) + 1
        self._grow(end + int(apart[-1]) + 1)
        return end

    def child(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The node that each turn leads to, or FREE where there is none."""
        to = self.base[nodes] + turns
        inside = (to > 0) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == nodes), to, FREE)


def levels(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """For each depth, the sequences that have a turn there."""
    rows, depth = np.flatnonzero(sizes > 0), 0
    while len(rows):
        yield rows, depth
        depth += 1
        rows = rows[sizes[rows] > depth]


def turns_of(path: str) -> list[str]:
    return [path[i : i + TURN] for i in range(0, len(path), TURN)]


def prefix_keys(path: str) -> list[str]:
    """A digest of each prefix, the empty one first."""
    total, keys = sha256(), []
    for turn in ["", *turns_of(path)]:
        total.update(turn.encode())
        keys.append(total.hexdigest())
    return keys


NODES = pa.schema(
    [("key", pa.string()), ("parent_key", pa.string()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [(name, pa.string()) for name in ("ends_sha256", "first_path", "last_path")]
)
NODE_TYPES = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in NODES)


def trie_nodes(paths: list[str], copies: list[int], lowest: list[int], ends: list[str]) -> pa.Table:
    """All nodes over the sorted paths; those that other tries may have as well come with a `key`."""
    sizes = np.array([len(p) // TURN for p in paths])
    starts = np.cumsum(sizes) - sizes
    names, turns = np.unique(np.frombuffer("".join(paths).encode(), f"S{TURN}"), return_inverse=True)
    lengths = np.array([int(n[DIGEST:], 16) for n in names.tolist()], np.int64)
    trie = DoubleArrayTrie(turns, starts, sizes)

    places = len(trie.check)
    depths, members, saved, leaves, children = (np.zeros(places, np.int64) for _ in range(5))
    low = np.full(places, np.iinfo(np.int64).max)
    counts, lowest = np.array(copies, np.int64), np.array(lowest, np.int64)
    members[0], low[0] = counts.sum(), lowest.min()
    at = np.zeros(len(paths), np.int64)
    shared = np.full(places, None, object)
    outer = {row: prefix_keys(paths[row]) for row in (0, len(paths) - 1)}
    shared[0] = outer[0][0]
    by_depth = []
    for rows, depth in levels(sizes):
        turn = turns[starts[rows] + depth]
        at[rows] = trie.child(at[rows], turn)
        np.add.at(members, at[rows], counts[rows])
        np.minimum.at(low, at[rows], lowest[rows])
        nodes, first = np.unique(at[rows], return_index=True)
        depths[nodes] = depth + 1
        saved[nodes] = (members[nodes] - 1) * lengths[turn[first]]
        by_depth.append(nodes)
        for row, keys in outer.items():
            if sizes[row] > depth:
                shared[at[row]] = keys[depth + 1]
    for nodes in reversed(by_depth):
        leaves[nodes] += children[nodes] == 0
        above = trie.check[nodes]
        np.add.at(children, above, 1)
        np.add.at(leaves, above, leaves[nodes])
        np.add.at(saved, above, saved[nodes])
    leaves[0] += children[0] == 0
    closing = np.full(places, None, object)
    closing[at] = ends

    used = np.concatenate([[0], *by_depth]).astype(np.int64)
    above = trie.check[used]
    above_key = pa.array(np.where(depths[used] == 0, None, shared[above]), pa.string())
    # The smallest member of a shared parent isn't known here, and the root has no parent.
    unknown = above_key.is_valid().to_numpy(zero_copy_only=False) | (depths[used] == 0)
    columns = [
        pa.array(shared[used], pa.string()), above_key, depths[used], low[used], pa.array(low[above], pa.int64(), mask=unknown),
        members[used], children[used], leaves[used], saved[used], pa.array(closing[used], pa.string()), pa.nulls(len(used), pa.string()), pa.nulls(len(used), pa.string()),
    ]
    return pa.table(columns, schema=NODES)


def counted_twice(before: str, after: str) -> pa.Table:
    """What to add to the nodes above two neighbouring paths that lie in different tries."""
    shared = []
    for a, b in zip(turns_of(before), turns_of(after)):
        if a != b:
            break
        shared.append(a)
    keys = prefix_keys("".join(shared))
    lengths = [0, *(int(turn[DIGEST:], 16) for turn in shared)]
    # The earlier path's last turn had no children in its own trie, but has some in the next.
    leaf = -1 if len(before) == len(shared) * TURN else 0
    rows = [
        {"key": key, "n_convs": 0, "n_children": -(depth < len(shared)), "n_leaves": leaf, "saved_tokens": sum_below}
        for depth, (key, sum_below) in enumerate(zip(keys, np.cumsum(lengths[::-1])[::-1].tolist()))
    ]
    return pa.Table.from_pylist(rows, NODES)


def build_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the tries over a task's sorted paths, what their borders count twice, and the task's first and last path."""
    first = last = None
    held, turns = [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        yield from trie_nodes(*map(list, zip(*held))).to_batches()

    for row in rows_of(batches):
        if held and turns + len(row[0]) // TURN > TRIE_TURNS:
            yield from flush()
            yield from counted_twice(last, row[0]).to_batches()
            held, turns = [], 0
        held.append(row)
        turns += len(row[0]) // TURN
        first, last = row[0] if first is None else first, row[0]
    if held:
        yield from flush()
        yield from pa.Table.from_pylist([{"first_path": first, "last_path": last}], NODES).to_batches()


def merge_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for before, after in rows_of(batches):
        yield from counted_twice(before, after).to_batches()


def group_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, smallest id and digest of all ids of the conversations with the same path, which arrive in order."""

    def groups() -> Iterator[tuple]:
        for path_key, rows in groupby(rows_of(batches), itemgetter(0)):
            lowest = next(rows)[1]
            count, total = 1, sha256(str(lowest).encode())
            for count, (_, conv_id) in enumerate(rows, 2):
                total.update(f",{conv_id}".encode())
            yield path_key, count, lowest, total.hexdigest()

    yield from as_batches(groups(), pa.schema([("path_key", pa.string()), ("copies", pa.int64()), ("lowest", pa.int64()), ("ends", pa.string())]))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """`conv_id` and `path`, its turns one after another."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.char_length(role), F.lit(":"), role, text), 256), 1, DIGEST)
    turn = F.concat(digest, F.lower(F.lpad(F.hex(F.octet_length(text)), LENGTH, "0")))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", turn.alias("name")).alias("turn"))
    in_order = F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["name"])
    paths = rows.groupBy("conv_id").agg(F.array_join(in_order, "").alias("path"))
    if conversations is None:
        return paths
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    return ids.join(paths, "conv_id", "left").na.fill({"path": ""})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations, the empty one included.

    `turns` has `conv_id` (a whole number), `turn`, `role` and `text`; null
    roles and texts count as empty, turns without a number come first, and
    turns with the same number are put in a fixed order. Rows without an id are
    left out. `conversations` may list ids, so that those without turns count.

    A node is named by `depth` and `conv_id`, its smallest member. The columns:
    `parent_conv_id`, `n_convs` (members), `n_children`, `n_leaves` below or at
    it, `saved_tokens` (bytes saved if each turn at or below it was stored
    once) and `ends_sha256`, a digest of the members that end there. Texts may
    have any length; a conversation's turns take 40 bytes each in a task.
    """
    paths = conversation_paths(turns, conversations)
    paths = stored(paths.withColumn("path_key", F.sha2("path", 256)), "conversation-paths")
    members = paths.select("path_key", "conv_id").repartition("path_key").sortWithinPartitions("path_key", "conv_id")
    members = members.mapInArrow(group_ends, "path_key string, copies long, lowest long, ends string")
    different = paths.select("path_key", "path").distinct().join(members, "path_key").select("path", "copies", "lowest", "ends")
    parts = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stored(different.repartitionByRange(parts, "path").sortWithinPartitions("path").mapInArrow(build_tries, NODE_TYPES), "trie-nodes")

    # One row for each task that built tries.
    borders = found.where("first_path is not null").select(F.lag("last_path").over(Window.orderBy("first_path")).alias("before"), "first_path")
    twice = borders.where("before is not null").mapInArrow(merge_borders, NODE_TYPES)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    named = found.where("key is not null").unionByName(twice).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")
    )
    named = stored(named, "shared-nodes")
    inner = found.where("key is null and first_path is null")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    above = named.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = named.drop("key").unionByName(inner.drop("key", "parent_conv_id", "first_path", "last_path")).where("parent_key is not null")
    root = named.where("parent_key is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    nodes = root.select(columns).unionByName(skew_join(below, above, "parent_key").select(columns))
    nodes = nodes.unionByName(inner.where("parent_key is null").select(columns))
    return nodes.na.fill({"ends_sha256": sha256().hexdigest()})
