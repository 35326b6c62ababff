"""Token ids against the tokenizer itself, files by a round trip, packing by putting documents together again."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from emporium.llm.packing import differencing, pack_documents
from emporium.llm.token_files import read_token_files, write_token_files
from emporium.llm.tokens import TextEncoder, default_vocabulary
from emporium.session import job_dir

# Made-up texts with odd white space, marks and letters.
PARTS = ["a", "the", "It's", "é", "ß1", "12", " ", " ", "\n", "\t", "\r\n", " ", "　", "!!", "<|endoftext|>", "漢字", "🙂", "\x85"]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(default_vocabulary())


def odd_texts(n):
    rng = random.Random(4)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(n)] + [None, "", "x\n", "x ", "\n", " ", "word " * 3000]


def test_ids_are_the_tokenizers(encoder):
    texts = odd_texts(3000)
    for _ in range(2):  # the second time from known words
        ids, counts = encoder.encode(pa.array(texts))
        at = 0
        for text, n in zip(texts, counts):
            assert ids[at : at + n].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)
            at += n


def test_token_files_give_back_every_document(spark, documents, encoder):
    rows = list(enumerate(odd_texts(60))) + [(5, "again"), (None, "no id")]
    path = job_dir(spark, "token-test")
    write_token_files(documents(rows), path, default_vocabulary(), 2)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    expected = sorted((-1 if i is None else i, [*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == expected
    assert read_token_files(spark, path, doc_id=5).count() == 2


def test_differencing_deals_evenly():
    sizes = [random.Random(i).randint(1, 900) for i in range(200)]
    windows = differencing(sizes, 20)
    assert sorted(i for w in windows for i in w) == list(range(200))
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert max(sums) - min(sums) <= 0.01 * np.mean(sums)


def test_packing_uses_each_id_once(documents, encoder):
    rows = list(enumerate(odd_texts(900)))
    pieces = pack_documents(documents(rows).coalesce(1), default_vocabulary(), capacity=64, keep_ids=True).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in rows:
        parts = sorted(by_document[i], key=lambda p: p.start)
        assert [x for p in parts for x in np.frombuffer(p.ids, "<u4")] == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    lengths = []
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        lengths.append(sum(p.length for p in parts))
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert max(lengths) == 64 and sum(n < 64 for n in lengths) <= 1


def test_empty_table(spark, documents):
    path = job_dir(spark, "token-test")
    write_token_files(documents([]), path, default_vocabulary(), 2)
    assert read_token_files(spark, path).count() == 0
    assert pack_documents(documents([]), default_vocabulary()).count() == 0
