"""Groups, repeats and leaks against plain comparisons of everything with everything."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from emporium.llm.decontaminate import find_leaks, without_leaks
from emporium.llm.repeats import merge_runs, front_code, remove_repeats, without_repeats
from emporium.llm.simhash import fingerprints, near_duplicates, one_of_each_group
from emporium.llm.text import filled
from emporium.llm.vector_dedup import near_duplicate_vectors
from tests.conftest import data_root


def components(n, linked):
    """Smallest position reachable from each of n positions."""
    root = list(range(n))

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(a) for a in range(n)]


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_slices_of_a_column_have_the_fingerprints_of_their_texts():
    texts = pa.array(["First TEXT of four words", None, "SECOND text has other words in it", "Third ÉTÉ one\tis here too"])
    for start in range(4):
        assert fingerprints(filled(texts.slice(start))).tolist() == [fingerprint(t) for t in texts.slice(start).to_pylist()]


def test_fingerprint_groups(spark, documents):
    stored = spark.read.parquet(os.path.join(data_root(), "sf0.001", "documents.parquet")).select("doc_id", "text").collect()
    rows = [(r.doc_id, r.text) for r in stored] + [(90001, None), (90002, ""), (90003, " \n"), (90004, "One two"), (90005, stored[3].text)]
    prints = np.array([fingerprint(t) for _, t in rows], np.uint64)
    pairs = [(a, b) for a in range(len(rows)) for b in np.flatnonzero(np.bitwise_count(prints[a + 1 :] ^ prints[a]) <= 4) + a + 1]
    order = sorted(range(len(rows)), key=lambda i: rows[i][0])
    assert order == list(range(len(rows)))
    expected = {rows[i][0]: (f"{int(prints[i]):016x}", rows[c][0]) for i, c in enumerate(components(len(rows), pairs))}
    table = documents(rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(table).collect()} == expected
    kept = one_of_each_group(table.union(table.where("doc_id = 90004")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in expected.values()})
    assert kept.columns == table.columns


@pytest.mark.parametrize("length,anchor", [(60, 16), (200, 32)])
def test_repeated_bytes(documents, length, anchor):
    rng = random.Random(3)
    pool = ["".join(rng.choices("ab", k=90)) for _ in range(12)]
    texts = ["".join(rng.choice(pool)[rng.randint(0, 20) :] for _ in range(rng.randint(0, 9))) for _ in range(120)]
    texts += ["a" * 500, "", None, "é" * 150, "once " * 3, texts[5]]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    got = {r.doc_id: r for r in remove_repeats(documents(list(enumerate(texts))), length, anchor).collect()}
    for i, t in enumerate(raw):
        gone = bytearray(len(t))
        for a in range(len(t) - length + 1):
            if seen[t[a : a + length]] > 1:
                gone[a : a + length] = b"\1" * length
        assert bytes(got[i].kept) == bytes(b for b, x in zip(t, gone) if not x)
        assert got[i].n_removed == sum(gone) and len(got[i].spans) == len(re.findall(b"\1+", bytes(gone)))


def test_merge_keeps_order_and_shared_lengths():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 30))) for _ in range(7)]
    merged = list(merge_runs([front_code(r) for r in runs]))
    strings = [runs[run][i] for run, i, _ in merged]
    assert strings == sorted(s for r in runs for s in r)
    assert [n for *_, n in merged] == [len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)]


def test_repeats_leave_readable_text(documents):
    same = "é" * 120
    got = {r.doc_id: r.text for r in without_repeats(documents([(1, "one " + same), (2, "two" + same), (3, None)])).collect()}
    assert got == {1: "one ", 2: "two", 3: ""}


def test_vector_groups(spark):
    rng = np.random.default_rng(2)
    center = rng.normal(size=(6, 16))
    vectors = np.concatenate([center[i % 6] + rng.normal(size=(1, 16)) * 0.15 for i in range(300)])
    vectors[7] = vectors[1]
    labels = [int(x) for x in rng.integers(0, 2, 300)]
    labels[7] = labels[1]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0].tolist(), None), (904, [None] * 16, 1), (905, [], 1)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(near, False)
    found = [got[i].n_links for i in range(300)]
    assert sum(found) >= 0.97 * near.sum() and all(a <= b for a, b in zip(found, near.sum(1)))
    assert got[7].n_links >= 1 and not got[7].kept
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, *_ in odd)


def test_leaks(spark, documents):
    # Made-up questions and texts around them.
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(900)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, text(30) + ". " + text(6)) for i in range(12)] + [(98, ""), (99, None)]
    changed = items[2][1].split()
    changed[4], changed[15] = "other", "words"
    rows = [(i, text(200)) for i in range(60)] + [(100, text(90) + " " + items[1][1] + " " + text(40)), (101, text(20) + " " + " ".join(changed)), (102, None), (103, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents(rows), benchmark).collect()} == {(100, 1), (101, 2)}
    assert without_leaks(documents(rows), benchmark).count() == len(rows) - 2
    assert find_leaks(documents(rows), benchmark.limit(0)).count() == 0


def texts_around(rng, copied, beside):
    """The copied text in made-up prose, begun at each of 16 word offsets, with the words of `beside` on both sides."""
    prose = lambda n: [f"common{rng.randrange(40)}" for _ in range(n)]
    return [" ".join([*prose(60 + k), *beside, *copied.split(), *beside, *prose(60)]) for k in range(16)]


def test_copies_of_short_items_among_rarer_words(spark, documents):
    # Made-up items; the words of the first eight are in many documents, those of the ninth in few.
    rng = random.Random(8)
    items = [(i, " ".join(f"item{i}word{j}" for j in range(8))) for i in range(8)] + [(8, " ".join(f"rare{j}" for j in range(40)))]
    copies = texts_around(rng, items[0][1], ["rare3", "rare30", "rare17"])
    scattered = [" ".join(f"item{rng.randrange(8)}word{rng.randrange(8)} common{rng.randrange(40)} common1 common2" for _ in range(9)) for _ in range(400)]
    rows = list(enumerate(copies + scattered))
    leaks = find_leaks(documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(i, 0) for i in range(16)}
    assert {r.overlap for r in leaks} == {1.0}


def test_copies_of_items_that_repeat_a_rare_word(spark, documents):
    # Made-up items; the first names its term again and again.
    rng = random.Random(9)
    items = [(0, "the term of term and term is what common1 common2 common3 common4 term")] + [(i, " ".join(f"common{rng.randrange(40)}" for _ in range(20))) for i in range(1, 4)]
    rows = list(enumerate(texts_around(rng, items[0][1], []) + ["term " * 90]))
    leaks = find_leaks(documents(rows), spark.createDataFrame(items, "item_id long, text string")).where("item_id = 0").collect()
    assert {(r.doc_id, r.overlap) for r in leaks} == {(i, 1.0) for i in range(16)}


def test_passages_of_long_items(spark, documents):
    # A made-up item of 500 words, of which a document has 200 in a row, another 20.
    rng = random.Random(10)
    words = [f"word{rng.randrange(300)}" for _ in range(500)]
    prose = lambda: " ".join(f"common{rng.randrange(40)}" for _ in range(70))
    rows = [(1, " ".join([prose(), *words[130:330], prose()])), (2, " ".join([prose(), *words[130:150], prose()])), (3, " ".join(words)), (4, prose())]
    leaks = find_leaks(documents(rows), spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.overlap) for r in leaks) == [(1, 7, 1.0), (3, 7, 1.0)]


def test_leaks_without_an_id_are_dropped(spark, documents):
    # A made-up item.
    item = " ".join(f"word{i}" for i in range(20))
    rows = [(None, "before it " + item), (None, "clean text"), (None, None), (1, item), (1, "shares an id"), (2, "clean too")]
    kept = without_leaks(documents(rows), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, "clean text"), (None, None), (2, "clean too")}
