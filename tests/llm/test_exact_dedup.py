"""Groups of equal texts against a plain grouping; all texts are made up for the test."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from emporium.llm.exact_dedup import drop_equal_texts, equal_texts, repeated_prints


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[plain(text)].append((-len(text or ""), doc_id is None, doc_id))
    out = []
    for doc_id, text in rows:
        group = groups[plain(text)]
        best = min(group)[2]
        out.append((doc_id, best, len(group), doc_id == best, sha256(plain(text).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    texts = ["", None, " \n", "a b", "ab", "a\tb ", "a b", "é", "é", "🙂 🙂", "🙂🙂", "x" * 200_000, "x" * 199_999 + " x"]
    texts += ["one very common text"] * 150 + ["one very common  text"]
    texts += ["".join(draw.choice("ab \n") for _ in range(draw.randrange(9))) for _ in range(300)]
    ids = list(range(len(texts)))
    draw.shuffle(ids)
    return list(zip(ids, texts))


@pytest.mark.parametrize("bits", [64, 5, 1])
def test_equal_texts(spark, rows, bits):
    """Narrow fingerprints are shared by different texts, which the byte comparison tells apart."""
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = equal_texts(table, bits).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_filter_counts_are_exact(spark):
    draw = np.random.default_rng(3)
    values = np.concatenate([draw.integers(-(1 << 63), (1 << 63) - 1, 90_000), np.repeat([5, -5, (1 << 63) - 1, -(1 << 63), 0], [2, 3, 40, 7, 20_000])])
    prints, counts = np.unique(values, return_counts=True)
    table = spark.createDataFrame([(int(v),) for v in values], "print long").repartition(6)
    got = {r["print"]: r["copies"] for r in repeated_prints(table, len(values), 64).collect()}
    assert got == {int(p): int(c) for p, c in zip(prints, counts) if c > 1}


def test_rows_that_stay(spark):
    rows = [(1, "a b", 1), (2, "a  b", 2), (2, "a  b", 2), (None, "c", 3), (None, "c", 3), (4, "d", None), (5, None, 5), (6, "", 6)]
    table = spark.createDataFrame(rows, "doc_id long, text string, PRINT int")
    assert sorted(map(tuple, drop_equal_texts(table).collect()), key=str) == sorted([(2, "a  b", 2), (None, "c", 3), (4, "d", None), (5, None, 5)], key=str)
    assert equal_texts(table.limit(0)).count() == 0
    assert drop_equal_texts(table.limit(0)).columns == table.columns
