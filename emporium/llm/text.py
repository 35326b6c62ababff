"""Words, hashes and character counts of a column of texts, computed on Arrow buffers."""

from __future__ import annotations

import ctypes
import functools
import sys
from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier has an inverse modulo 2**64, so hashes of any substring follow from one running sum.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


# glibc's parameter for the size from which a buffer gets pages of its own.
M_MMAP_THRESHOLD = -3


@functools.cache
def return_freed_memory() -> None:
    """Make this process give freed buffers of 1 MB or more back at once: Python workers stay alive between tasks."""
    pa.set_memory_pool(pa.system_memory_pool())
    if sys.platform == "linux":
        with suppress(AttributeError):  # another C library than glibc
            ctypes.CDLL(None).mallopt(M_MMAP_THRESHOLD, 1 << 20)


def filled(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The texts as one array with 64-bit offsets that start at zero; null becomes empty.

    Some of Arrow's string functions misread slices whose text begins further on.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    data, offsets = raw_bytes(texts)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(data))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after another, and the len + 1 offsets between them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def hash_strings(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string; the same string has the same hash in every batch."""
    data, offsets = raw_bytes(texts)
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=sums[1:])
    span = (sums[offsets[1:]] - sums[offsets[:-1]]) * powers(BASE_INVERSE, n + 1)[offsets[:-1]]
    return mixed(span + np.diff(offsets).astype(np.uint64))


def words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """White-space separated words of all texts and the len + 1 offsets between texts."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    offsets = split.offsets.to_numpy().astype(np.int64)
    found = split.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    return found, offsets - offsets[0]


def term_hashes(found: pa.DictionaryArray, stems: tuple[int, ...] = ()) -> np.ndarray:
    """One row for each distinct word: the hash of the word in lower case without marks around it, and of its first letters.

    `stems` lists how many letters; a word that is no longer than a stem has the word's own hash there.
    """
    plain = filled(pc.utf8_trim(pc.utf8_lower(found.dictionary), characters="!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»„“”’…"))
    columns = [hash_strings(plain)]
    size = pc.utf8_length(plain).to_numpy()
    for n in stems:
        begins = hash_strings(filled(pc.utf8_slice_codeunits(plain, 0, n))) ^ np.uint64(n)
        columns.append(np.where(size > n, begins, columns[0]))
    return np.column_stack(columns)


def counts_between(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the flags of each text."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about `most_bytes` of text each; a longer text is a part of its own."""
    return_freed_memory()
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    start = held = 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > most_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def free_name(columns: list[str], name: str) -> str:
    """`name`, with underscores behind it until no column has that name."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
