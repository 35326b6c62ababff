"""Documents that hold passages of a benchmark, copied or paraphrased.

A leak is a stretch of a document whose longest common subsequence of words
with a benchmark item covers most of the item, and the item's answer as well.
Most of the words of a 48-word passage of a longer item are a leak by themselves.

Such stretches are searched for in a latent space: passages of 48 words are
TF-IDF vectors over hashed words, with document frequencies of the whole corpus,
and a randomised SVD, run over the benchmark's passages in Spark, gives each
word a place. Windows of the documents that lie in an item's direction are
compared with it word by word.

A cosine alone can miss short copies among other benchmark words. A leak lacks
few of the item's words, though, so it has some of the rarest of them close
together; these places are looked up and compared as well.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.text import filled, free_name, slices, term_hashes, words

BUCKETS = 1 << 16
RANK = 64
PASSAGE_WORDS, PASSAGE_STEP = 48, 24
OVERLAP = 0.7
ANSWER_OVERLAP = 0.5
# Words between an item's copy and its answer at most.
ANSWER_WITHIN = 64
# Of an item's rarest words, this share of its length must stand close together before words are compared in order.
TOGETHER = 0.2
# A window of this cosine with an item, which holds this share of the item's content, is compared word by word.
COSINE = 0.6
CONTENT = 0.5
WINDOWS_AT_ONCE = 4_000
# Items looked up at a time, to bound the memory for places found.
ITEMS_A_LOOKUP = 500
# Benchmark items searched for in one pass over the documents.
ITEMS_A_PASS = 5_000
TEXT_BYTES = 1 << 20


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words that have letters or digits, and the offsets between texts."""
    found, offsets = words(texts)
    if not len(found):
        return np.zeros(0, np.uint64), offsets
    hashes = term_hashes(found)[:, 0][found.indices.to_numpy()]
    real = hashes != NO_WORD
    return hashes[real], np.concatenate([[0], np.cumsum(real)])[offsets]


NO_WORD = term_hashes(pa.array(["-"], pa.large_string()).dictionary_encode())[0, 0]


def buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def inverse_frequencies(documents: DataFrame) -> np.ndarray:
    """For each bucket the squared logarithm of documents per document with a word in it, over all documents.

    The square leaves next to nothing to words that most texts share.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(BUCKETS, np.int64), 0
        for part in (part for batch in batches for part in slices(batch, "text")):
            hashes, offsets = word_hashes(filled(part["text"]))
            row = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            total += np.bincount(np.unique(row * BUCKETS + buckets(hashes)) % BUCKETS, minlength=BUCKETS)
            rows += part.num_rows
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(total[some], rows))], ["bucket", "n"])

    found = documents.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = dict(zip(found["bucket"].to_pylist(), found["n"].to_pylist()))
    frequency = np.zeros(BUCKETS)
    frequency[[b for b in counts if b >= 0]] = [n for b, n in counts.items() if b >= 0]
    return np.log((counts.get(-1, 0) + 1) / (frequency + 1)) ** 2 + 0.01


def passages(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Overlapping pieces of an item, the last at its end; a shorter item is one piece."""
    last = max(len(hashes) - PASSAGE_WORDS, 0)
    for start in [*range(0, last, PASSAGE_STEP), last]:
        yield hashes[start : start + PASSAGE_WORDS]


def latent_words(benchmark: DataFrame, weights: np.ndarray, rank: int = RANK, spare: int = 8, rounds: int = 2) -> np.ndarray:
    """A row of `rank` coordinates for each bucket: the leading right singular vectors, times the word weights.

    Each round multiplies a random basis by the passages' matrix and its
    transpose, task by task, and makes it orthogonal again.
    """
    basis = np.random.default_rng(5).normal(size=(BUCKETS, rank + spare)).astype(np.float32)
    product = basis

    for _ in range(rounds):
        basis = np.linalg.qr(product)[0].astype(np.float32)

        def multiply(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                hashes, offsets = word_hashes(filled(batch["text"]))
                for a, b in zip(offsets[:-1], offsets[1:]):
                    for passage in passages(buckets(hashes[a:b])):
                        found, n = np.unique(passage, return_counts=True)
                        row = n * weights[found]
                        row /= max(np.linalg.norm(row), 1e-9)
                        total[found] += np.outer(row, row @ basis[found])
            some = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([total[i].tobytes() for i in some], pa.binary())], ["bucket", "part"])

        product = np.zeros_like(basis)
        # At most one row for each bucket and task; eight tasks whatever the benchmark's size.
        for row in benchmark.select("text").repartition(8).mapInArrow(multiply, "bucket long, part binary").toLocalIterator():
            product[row["bucket"]] += np.frombuffer(row["part"], np.float32)
    values, vectors = np.linalg.eigh((basis.T @ product).astype(float))
    leading = np.argsort(-values)[:rank]
    used = product.any(axis=1)[:, None]
    return ((basis @ vectors[:, leading]) * used * weights[:, None]).astype(np.float32)


@dataclass(frozen=True)
class Item:
    """The words of a benchmark item or of a passage of it: where each occurs, as bits."""

    number: int
    places: dict[int, int]
    size: int
    answer: dict[int, int]
    answer_size: int
    latent: np.ndarray


def word_places(hashes: np.ndarray) -> dict[int, int]:
    places: dict[int, int] = defaultdict(int)
    for i, h in enumerate(hashes.tolist()):
        places[h] |= 1 << i
    return dict(places)


def common_subsequence(places: dict[int, int], size: int, hashes: list[int]) -> int:
    """Length of the longest common subsequence of words, one bit operation for each word."""
    every = state = (1 << size) - 1
    for h in hashes:
        if bits := places.get(h):
            kept = state & bits
            state = ((state + kept) | (state - kept)) & every
    return size - state.bit_count()


def last_sentence(text: str) -> str:
    """The answer of an item that has no answer of its own."""
    return [s for s in re.split(r"(?<=[.?!])\s+", text.strip()) if s][-1]


@dataclass(frozen=True)
class RareWords:
    """The rarest words of some items, and which items have them where.

    An item of n words may lack n - m of them. Of its n - m + k rarest words, a
    copy then has k or more, whatever stands around it.
    """

    hashes: np.ndarray  # sorted
    begins: np.ndarray  # where each hash's entries begin, and the end of the last
    item: np.ndarray
    first: np.ndarray  # the word's first and last place in the item
    last: np.ndarray
    together: np.ndarray  # k of each item
    sizes: np.ndarray  # n of each item

    @classmethod
    def of(cls, texts: list[np.ndarray], weights: np.ndarray) -> RareWords:
        entries, together = [], []
        for i, mine in enumerate(texts):
            may_lack = len(mine) - math.ceil(OVERLAP * len(mine) - 1e-9)
            together.append(max(1, int(TOGETHER * len(mine))))
            rarest = np.argsort(-weights[buckets(mine)], kind="stable")[: may_lack + together[-1]]
            for h in np.unique(mine[rarest]):
                places = np.flatnonzero(mine == h)
                entries.append((h, i, places[0], places[-1]))
        entries.sort()
        every = np.array([h for h, *_ in entries], np.uint64)
        hashes, begins = np.unique(every, return_index=True)
        item, first, last = np.array([e[1:] for e in entries], np.int64).reshape(-1, 3).T
        return cls(hashes, np.append(begins, len(every)), item, first, last, np.array(together), np.array([len(t) for t in texts]))

    def near(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Item, place of a rare word, begin and end of each stretch that may hold the item; begins and ends may lie outside the words given.

        A copy may have as many words put in as the item has.
        """
        if not len(self.hashes):
            return
        word = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        at = np.flatnonzero(self.hashes[word] == hashes)
        begins, n = self.begins[word[at]], np.diff(self.begins)[word[at]]
        entry = np.arange(n.sum()) + np.repeat(begins - np.cumsum(n) + n, n)
        apart = len(hashes) + 2 * int(self.sizes.max())
        place = self.item[entry] * apart + np.repeat(at, n)
        order = np.argsort(place)
        place, entry = place[order], entry[order]
        item = self.item[entry]
        other = np.arange(len(place)) + self.together[item] - 1
        close = np.flatnonzero(other < len(place))
        close = close[place[other[close]] - place[close] < 2 * self.sizes[item[close]]]
        entry, item, at = entry[close], item[close], place[close] % apart
        size = self.sizes[item]
        yield from zip(item.tolist(), at.tolist(), (at - self.last[entry] - size).tolist(), (at - self.first[entry] + 2 * size).tolist())


@dataclass(frozen=True)
class LatentItems:
    """Places of items in the latent space, searched with windows of the documents."""

    words: np.ndarray  # a place for each bucket
    reach: np.ndarray  # and how far it is from the origin
    directions: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, items: list[Item], words: np.ndarray) -> LatentItems:
        latent = np.array([item.latent for item in items])
        lengths = np.linalg.norm(latent, axis=1)
        return cls(words, np.linalg.norm(words, axis=1), latent / np.maximum(lengths, 1e-9)[:, None], lengths, np.array([item.size for item in items]))

    def near(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """As `RareWords.near`, for windows whose wording lies in an item's direction and holds much of its content.

        The distances of a window's words add up to a bound on the window's own,
        which settles most windows without a place being looked up.
        """
        far = np.concatenate([[0], np.cumsum(self.reach[buckets(hashes)])])
        n = np.maximum(-(-(np.diff(offsets) - PASSAGE_WORDS) // PASSAGE_STEP) + 1, 1) * (np.diff(offsets) > 0)
        begins = np.repeat(offsets[:-1] - PASSAGE_STEP * (np.cumsum(n) - n), n) + PASSAGE_STEP * np.arange(n.sum())
        ends = np.minimum(begins + PASSAGE_WORDS, np.repeat(offsets[1:], n))
        may = np.flatnonzero(far[ends] - far[begins] >= CONTENT * self.lengths.min())
        for some in np.array_split(may, len(may) // WINDOWS_AT_ONCE + 1):
            size = ends[some] - begins[some]
            if not size.sum():
                continue
            word = np.repeat(begins[some] - np.cumsum(size) + size, size) + np.arange(size.sum())
            places = np.add.reduceat(self.words[buckets(hashes[word])], np.cumsum(size) - size)
            along = places @ self.directions.T
            close = (along >= CONTENT * self.lengths) & (along >= COSINE * np.linalg.norm(places, axis=1)[:, None])
            for window, item in zip(*(x.tolist() for x in np.nonzero(close))):
                begin, end, more = int(begins[some[window]]), int(ends[some[window]]), int(self.sizes[item])
                yield item, begin, begin - more, end + more


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`doc_id`, `item_id`, `cosine` and `overlap` for each leak.

    `overlap` is the share of the item's words found in order, or that of one of
    its passages if more of it is found.

    `benchmark` has `item_id`, `text` and perhaps `answer`. Null or wordless
    texts on either side match nothing. A repeated `doc_id` gives a row for each
    of its texts.
    """
    kinds = documents.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    columns = ["item_id", "text", *(["answer"] if "answer" in benchmark.columns else [])]
    items = [row.asDict() for row in benchmark.select(*columns).where("trim(text) != ''").orderBy("item_id", "text").toLocalIterator()]
    if not items:
        return documents.sparkSession.createDataFrame([], f"doc_id {kinds[0]}, item_id {kinds[1]}, cosine double, overlap double")
    weights = inverse_frequencies(documents)
    places = latent_words(benchmark, weights)
    found = None
    for start in range(0, len(items), ITEMS_A_PASS):
        part = search(documents, items[start : start + ITEMS_A_PASS], weights, places, kinds)
        found = part if found is None else found.unionByName(part)
    return found


def search(documents: DataFrame, items: list[dict], weights: np.ndarray, places: np.ndarray, kinds: tuple[str, str]) -> DataFrame:
    """Leaks of these items among all documents."""
    hashes, offsets = word_hashes(filled(pa.array([i["text"] for i in items])))
    answers, ends = word_hashes(filled(pa.array([i.get("answer") or last_sentence(i["text"]) for i in items])))
    known, texts = [], []
    for i, item in enumerate(items):
        mine, answer = hashes[offsets[i] : offsets[i + 1]], answers[ends[i] : ends[i + 1]]
        whole = [(mine, answer)] if len(mine) else []
        # A passage is evidence enough without the answer, which may stand in another part of the item.
        parts = [(passage, answer[:0]) for passage in passages(mine)] if len(mine) > PASSAGE_WORDS else []
        for text, needed in whole + parts:
            known.append(Item(i, word_places(text), len(text), word_places(needed), len(needed), places[buckets(text)].sum(0)))
            texts.append(text)
    latent = LatentItems.of(known, places) if known else None
    lookups = [(start, RareWords.of(texts[start : start + ITEMS_A_LOOKUP], weights)) for start in range(0, len(texts), ITEMS_A_LOOKUP)]

    def candidates(hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Stretches alike in the latent space, then those that share an item's rarest words, which leaves no leak out."""
        if latent:
            yield from latent.near(hashes, offsets)
        for start, rare in lookups:
            for i, *stretch in rare.near(hashes):
                yield start + i, *stretch

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", TEXT_BYTES)):
            hashes, offsets = word_hashes(filled(part["text"]))
            text = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for i, at, begin, end in candidates(hashes, offsets):
                doc, item = int(text[at]), known[i]
                if best.get((doc, item.number), (0, 0))[1] == 1:
                    continue
                low, high = int(offsets[doc]), int(offsets[doc + 1])
                around = hashes[max(low, begin) : min(high, end)].tolist()
                there = set(around)
                if sum(bits.bit_count() for h, bits in item.places.items() if h in there) < OVERLAP * item.size:
                    continue
                overlap = common_subsequence(item.places, item.size, around) / item.size
                if overlap < OVERLAP or overlap <= best.get((doc, item.number), (0, 0))[1]:
                    continue
                further = ANSWER_WITHIN + item.answer_size
                beside = hashes[max(low, begin - further) : min(high, end + further)].tolist()
                if common_subsequence(item.answer, item.answer_size, beside) >= ANSWER_OVERLAP * item.answer_size:
                    copy = places[buckets(hashes[max(low, begin + item.size) : min(high, end - item.size)])].sum(0)
                    lengths = np.linalg.norm(copy) * np.linalg.norm(item.latent)
                    best[doc, item.number] = float(copy @ item.latent / max(lengths, 1e-9)), overlap
            if best:
                docs = part["doc_id"].take(pa.array([doc for doc, _ in best]))
                found = [pa.array([items[i]["item_id"] for _, i in best]), *(pa.array(c, pa.float64()) for c in zip(*best.values()))]
                yield pa.RecordBatch.from_arrays([docs, *found], ["doc_id", "item_id", "cosine", "overlap"])

    return documents.select("doc_id", "text").mapInArrow(compare, f"doc_id {kinds[0]}, item_id {kinds[1]}, cosine double, overlap double")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item. Rows that share the id of one that does go with it; without an id, rows of the same text."""
    key = free_name(documents.columns, "_key")
    keyed = documents.withColumn(key, F.when(F.col("doc_id").isNull(), F.xxhash64("text")))
    named = keyed.select(F.struct("doc_id", F.col(key).alias("text_key")).alias("doc_id"), "text")
    leaking = find_leaks(named, benchmark).select("doc_id.*").distinct()
    same = keyed["doc_id"].eqNullSafe(leaking["doc_id"]) & keyed[key].eqNullSafe(leaking["text_key"])
    return keyed.join(leaking, same, "left_anti").select(*documents.columns)
