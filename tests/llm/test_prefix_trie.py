"""The conversation trie against a plain dictionary of prefixes; all turns are made up for the test."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from emporium.llm import prefix_trie as module
from emporium.llm.prefix_trie import FREE, DoubleArrayTrie, build_tries, prefix_trie


def plain_nodes(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    for prefix, ids in members.items():
        under = [p for p in members if p[: len(prefix)] == prefix]
        leaves = [p for p in under if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in under if p)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(prefix))
        children = sum(q[:-1] == prefix for q in members if q)
        parent = min(members[prefix[:-1]]) if prefix else None
        yield min(ids), len(prefix), parent, len(ids), children, len(leaves), saved, sha256(ends.encode()).hexdigest()


def test_double_array_holds_exactly_its_sequences():
    draw = random.Random(2)
    paths = sorted({tuple(draw.choice([0, 1, 2, 500, draw.randrange(900)]) for _ in range(draw.randrange(6))) for _ in range(3000)})
    sizes = np.array([len(p) for p in paths])
    trie = DoubleArrayTrie(np.array([t for p in paths for t in p]), np.cumsum(sizes) - sizes, sizes)
    nodes = {(): 0}
    for path in paths:
        for d, turn in enumerate(path):
            nodes[path[: d + 1]] = int(trie.child(np.array([nodes[path[:d]]]), np.array([turn]))[0])
    assert FREE not in nodes.values()
    assert len(set(nodes.values())) == len(nodes) == (trie.check != FREE).sum()
    for path in paths[::50]:
        for turn in range(0, 900, 7):
            missing = path + (turn,) not in nodes
            assert (trie.child(np.array([nodes[path]]), np.array([turn]))[0] == FREE) == missing


@pytest.mark.parametrize("turns_in_a_trie", [200_000, 5, 1])
def test_nodes(spark, monkeypatch, turns_in_a_trie):
    """Small tries share nearly all their nodes with others."""
    draw = random.Random(4)
    said = [("user", "a"), ("user", "bé"), ("assistant", "a"), ("assistant", ""), ("", "long " * 50)]
    conversations = {c: [draw.choice(said) for _ in range(draw.choice([0, 1, 2, 3, 4, 9]))] for c in range(90)}
    conversations |= {1000 + c: said[:3] for c in range(60)}
    rows = [(c, n, r or None, t or None, 1) for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, PATH int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id int")
    built = build_tries

    def small_tries(batches):
        module.TRIE_TURNS = turns_in_a_trie
        return built(batches)

    monkeypatch.setattr(module, "build_tries", small_tries)
    assert sorted(map(tuple, prefix_trie(table, ids).collect()), key=str) == sorted(plain_nodes(conversations), key=str)


def test_without_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(empty).count() == 0
    lone = spark.createDataFrame([(7,)], "conv_id long")
    assert [tuple(r) for r in prefix_trie(empty, lone).collect()] == [(7, 0, None, 1, 0, 1, 0, sha256(b"7").hexdigest())]
