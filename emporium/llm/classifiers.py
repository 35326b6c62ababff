"""Text classifiers fitted on labelled documents: toxicity and quality.

Both are factorization machines. The toxicity model sees which words a text
holds and learns pairs that are harmful only together; the quality model also
sees how the text is built: its length, its share of letters, capitals, digits
and marks, how often words and lines repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm import factorization
from emporium.llm.factorization import FeatureRows
from emporium.llm.text import counts_between, filled, raw_bytes, slices, term_hashes, words

# At most about this many labelled texts are fitted on; all texts are scored.
FIT_ROWS = 8_000
CUTOFF = 0.3

# Insults are often compounds or inflected, so the first letters of a word count as well as the word.
STEMS = (4, 5, 6, 7)

Features = Callable[[pa.Array], FeatureRows]


def word_features(texts: pa.Array) -> FeatureRows:
    """Each word with its stems."""
    found, offsets = words(texts)
    return FeatureRows(term_hashes(found, STEMS), found.indices.to_numpy(), offsets)


def _byte_table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


CAPITALS = _byte_table(bytes(range(65, 91)))
DIGITS = _byte_table(bytes(range(48, 58)))
MARKS = _byte_table(b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~")
STOPS = _byte_table(b".,")
LINE_ENDS = _byte_table(b"\n")
# Levels that split a share or count into steps; each step is a feature.
SHARES = np.array([0, 0.002, 0.01, 0.03, 0.06, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9])
SIZES = np.array([0, 1, 3, 6, 12, 25, 50, 100, 200, 400, 1000, 3000, 10000])


def structure(texts: pa.Array) -> np.ndarray:
    """One row of step numbers for each text: how it is built, whatever its words are."""
    data, at = raw_bytes(texts)
    size = np.maximum(np.diff(at), 1)
    found, offsets = words(texts)
    n = np.diff(offsets)
    index = found.indices.to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(n)), n)
    distinct = np.bincount(np.unique(row * max(len(found.dictionary), 1) + index) // max(len(found.dictionary), 1), minlength=len(n))
    same = np.zeros(len(index), bool)
    same[1:] = (index[1:] == index[:-1]) & (row[1:] == row[:-1])
    some = np.maximum(n, 1)
    shares = [counts_between(t[data], at) / size for t in (CAPITALS, DIGITS, MARKS, STOPS, LINE_ENDS)]
    shares += [distinct / some, counts_between(same, offsets) / some]
    steps = [np.searchsorted(SHARES, x, side="right") for x in shares]
    steps += [np.searchsorted(SIZES, n, side="right"), np.searchsorted(SIZES, size / some, side="right")]
    return np.column_stack(steps)


def _structure_hashes(steps: np.ndarray) -> np.ndarray:
    kinds = np.arange(steps.shape[1], dtype=np.uint64) << np.uint64(8)
    return steps.astype(np.uint64) + kinds + np.uint64(1)


def quality_features(texts: pa.Array) -> FeatureRows:
    """Each word, and the steps of the text's structure."""
    found, offsets = words(texts)
    known = term_hashes(found)
    extra = _structure_hashes(structure(texts))
    rows, each = extra.shape
    added = (len(known) + np.arange(extra.size)).astype(np.int64)
    entries = np.insert(found.indices.to_numpy().astype(np.int64), np.repeat(offsets[1:], each), added)
    return FeatureRows(np.concatenate([known, extra.reshape(-1, 1)]), entries, offsets + each * np.arange(rows + 1))


def fit_classifier(documents: DataFrame, labels: DataFrame, label: str, usable: Column, features: Features, rows: int = FIT_ROWS) -> factorization.FactorizationMachine:
    """Fit on an evenly drawn sample of about `rows` labelled texts for which `usable` holds.

    `usable` is a condition on `doc_id`. Ids labelled both ways, null ids and null labels are left out.
    """
    known = (
        labels.select("doc_id", F.col(label).cast("double").alias("label")).where(usable & F.col("doc_id").isNotNull() & F.col("label").isin(0.0, 1.0))
        .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("_most")).where("label = _most").drop("_most")
    )
    count = known.count()
    share = min(1.0, rows / max(count, 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 30))
    sample = known.where(draw < int(share * (1 << 30)))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch, "text")):
            row, lines = features(filled(batch["text"])).cells()
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=batch.num_rows))])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(lines, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["key"], batch["label"], lists], ["key", "label", "lines"])

    # The sample is bounded by `rows`, so its ids can go to every task.
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.xxhash64("doc_id", "text").alias("key"), "label", "text")
    got = texts.mapInArrow(featurise, "key long, label double, lines array<int>").toArrow().sort_by("key")
    lists = got["lines"].combine_chunks()
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]).astype(np.int64)
    return factorization.fit(lists.flatten().to_numpy(), offsets, got["label"].to_numpy())


def score_texts(documents: DataFrame, model: factorization.FactorizationMachine, features: Features) -> DataFrame:
    """`doc_id` and `score` for every row, repeated and null ids included; null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            scores = model.scores(features(filled(part["text"])))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double")


def held_out_fold(folds: int, fold: int) -> Column:
    """True for ids kept out of fitting, by the checksum of the id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame, held_out: Column) -> factorization.FactorizationMachine:
    return fit_classifier(documents, labels, "toxic", ~held_out, word_features)


def quality_model(documents: DataFrame, labels: DataFrame, held_out: Column) -> factorization.FactorizationMachine:
    return fit_classifier(documents, labels, "quality", ~held_out, quality_features)


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted"))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every text between 0 and 1; ids of fold 2 of 4 are never fitted on."""
    held_out = held_out_fold(4, 2)
    return _judged(score_texts(documents, toxicity_model(documents, labels, held_out), word_features), held_out)


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every text between 0 and 1; ids of fold 0 of 5 are never fitted on."""
    held_out = held_out_fold(5, 0)
    return _judged(score_texts(documents, quality_model(documents, labels, held_out), quality_features), held_out)


def keep_good_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows whose text the quality model accepts, with all their columns."""
    model = quality_model(documents, labels, held_out_fold(5, 0))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            yield part.filter(pa.array(model.scores(quality_features(filled(part["text"]))) >= CUTOFF))

    return documents.mapInArrow(keep, documents.schema)
