"""Rows grouped by a key inside a task, many small groups at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that end where a key ends, from batches sorted by the key, with the offsets of the groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        if keys[0] == keys[-1] and (not held or held[-1][key][-1].as_py() == keys[0]):
            held.append(batch)
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        yield from _with_offsets([*held, batch.slice(0, last)], key)
        held = [batch.slice(last)]
    yield from _with_offsets(held, key)


def _with_offsets(parts: list[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    if sum(p.num_rows for p in parts):
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = table[key].to_numpy()
        yield table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def pairs_in_groups(offsets: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within groups of at most `most` rows, one distance between positions at a time."""
    sizes = np.diff(offsets)
    starts, sizes = offsets[:-1][sizes <= most], sizes[sizes <= most]
    end = np.repeat(starts + sizes, sizes)
    row = np.arange(len(end)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    for apart in range(1, most):
        stays = row + apart < end
        row, end = row[stays], end[stays]
        if not len(row):
            return
        yield row, row + apart
