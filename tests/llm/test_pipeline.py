"""The whole way from documents to packed sequences, also when nothing is left on it; all texts are made up for the test."""

import random
import tempfile

import pytest

import corpus_pipeline
from emporium.llm.packing import pack_documents
from emporium.llm.tokens import default_vocabulary

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def folder_of(spark, documents, labels, benchmark):
    folder = tempfile.mkdtemp(prefix="emporium-pipeline-")
    for name, rows, schema in (
        ("documents", [(i, t, "en", "web", len(t or "")) for i, t in documents], DOCUMENTS),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", benchmark, "item_id long, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def prose(draw, words):
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randrange(3, 9))) for _ in range(words)) + "."


def test_documents_reach_their_sequences(spark):
    draw = random.Random(8)
    texts = {i: prose(draw, 60) for i in range(12)}
    question = prose(draw, 20)
    texts[12] = texts[0]  # a copy
    texts[13] = prose(draw, 10) + " " + question + " " + prose(draw, 10)  # a leak
    passage = prose(draw, 70)
    texts[14], texts[15] = (prose(draw, 40) + " " + passage + " " + prose(draw, 40) for _ in range(2))  # a shared passage
    folder = folder_of(spark, texts.items(), [], [(1, question)])
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(range(16)) - {12, 13}
    whole = {r.doc_id: r.doc_tokens for r in pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), default_vocabulary()).collect()}
    shorter = {r.doc_id for r in packed if r.doc_tokens < whole[r.doc_id]}
    assert shorter == {14, 15}


@pytest.mark.parametrize("labels", [[], [(i, 0, 0) for i in range(40)]])
@pytest.mark.parametrize("documents", [[], [(i, f"bad text {i}") for i in range(40)]])
def test_nothing_to_pack(spark, documents, labels):
    """No documents at all, or a quality model that has only seen bad ones."""
    packed = corpus_pipeline.run(spark, folder_of(spark, documents, labels, [(1, "What is it?")])).count()
    assert packed == 0 or (documents and not labels)
