"""Byte-pair token ids of whole texts, a column at a time.

A byte-level BPE splits a text into words before it merges bytes, and a word
starts at every single white-space character. A text is therefore cut at its
spaces and line ends, each distinct word of a batch is encoded once by the
tokenizer, and the ids are put back in text order with array operations.
Texts with runs of white space or with white space at their end, whose split
depends on what follows, go through the tokenizer whole. Both ways give the tokenizer's own ids.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emporium.llm.text import filled, raw_bytes

VOCABULARY = "byte_bpe_50k.json"
# Words kept between batches by one Python worker: about 50 MB at most.
CACHED_WORDS = 500_000
# The tokenizer keeps about 100 bytes a token while it encodes.
LEARNED_AT_ONCE = 1_000
# White space in runs or at the end of a text; other single characters are safe cuts.
SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
SPACE_RUN = rf"{SPACE}{{2}}|{SPACE}\z"


def default_vocabulary() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def flat_take(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of each run, one run after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def _on_new_line(texts: pa.Array) -> pa.Array:
    nothing, line_end = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    return pc.binary_join_element_wise(nothing, texts, line_end)


class TextEncoder:
    """Encodes columns of texts; keeps the ids of words it has met.

    A word is kept without the space before it. One at the start of a line is
    kept with its line end, as its ids differ from those behind a space.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        (self.newline,) = self.tokenizer.encode("\n", add_special_tokens=False).ids
        # The empty word has no ids.
        self.words = pa.array([""], pa.large_string())
        self.ids = np.zeros(0, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.lengths, self.uses = np.zeros(1, np.int64), np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> None:
        """Encode new words, one a line."""
        empty, space, line_end = (pa.scalar(x, pa.large_string()) for x in ("", " ", "\n"))
        at_line = pc.starts_with(words, "\n")
        lines = pc.if_else(at_line, pc.utf8_slice_codeunits(words, 1), pc.binary_join_element_wise(empty, words, space))
        data, offsets = raw_bytes(filled(pc.binary_join_element_wise(lines, empty, line_end)))
        cuts = [*offsets[:-1:LEARNED_AT_ONCE].tolist(), len(data)]
        ids = [self.ids]
        for a, b in zip(cuts, cuts[1:]):
            (lot,) = self.tokenizer.encode_batch_fast([data[a:b].tobytes().decode()], add_special_tokens=False)
            ids.append(np.array(lot.ids, self.ids.dtype))
        new = np.concatenate(ids[1:])
        ends = np.flatnonzero(new == self.newline)
        self.ids = np.concatenate([self.ids, new[new != self.newline]])
        self.lengths = np.concatenate([self.lengths, np.diff(ends, prepend=-1) - 1])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])
        self.words = pa.concat_arrays([self.words, words])

    def _forget(self) -> None:
        """Keep the words met in most batches, at most half of what may be kept, and the empty word."""
        kept = self.uses > max(1, np.partition(self.uses, -CACHED_WORDS // 2)[-CACHED_WORDS // 2])
        kept[0] = True
        self.ids = self.ids[np.repeat(kept, self.lengths)]
        self.words, self.lengths, self.uses = self.words.filter(pa.array(kept)), self.lengths[kept], self.uses[kept]

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        marked = pc.replace_substring(_on_new_line(texts), "\n", " \n")
        split = pc.split_pattern(marked, " ")
        # The marked text starts with a space, so the first piece of each list is the empty word.
        offsets = split.offsets.to_numpy().astype(np.int64)
        coded = split.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
        offsets -= offsets[0]
        if len(self.words) > CACHED_WORDS:
            self._forget()
        distinct = coded.dictionary
        place = pc.index_in(distinct, value_set=self.words)
        new = place.is_null()
        known = place.fill_null(0).to_numpy().astype(np.int64)
        if place.null_count:
            known[new.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(place.null_count)
            self._learn(distinct.filter(new))
        self.uses[known] += 1
        word = coded.indices.to_numpy()
        ends = np.cumsum(self.lengths)
        lengths = self.lengths[known][word]
        # A line end inside the text is a token of its own; the one put before the text is not.
        at_line = pc.starts_with(distinct, "\n").to_numpy(zero_copy_only=False)[word]
        at_line[offsets[:-1] + 1] = False
        sizes = lengths + at_line
        out = np.empty(int(sizes.sum()), self.ids.dtype)
        at = np.cumsum(sizes) - sizes
        out[at[at_line]] = self.newline
        out[flat_take(at + at_line, lengths)] = self.ids[flat_take((ends - self.lengths)[known][word], lengths)]
        return out, np.add.reduceat(sizes, offsets[:-1])

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and the number of ids of each text; null counts as empty."""
        texts = filled(texts)
        if not len(texts):
            return self.ids[:0], np.zeros(0, np.int64)
        runs = pc.match_substring_regex(_on_new_line(texts), SPACE_RUN).to_numpy(zero_copy_only=False)
        if not runs.any():
            return self._by_word(texts)
        counts = np.zeros(len(texts), np.int64)
        whole = [np.array(e.ids, self.ids.dtype) for e in self.tokenizer.encode_batch_fast(texts.filter(pa.array(runs)).to_pylist(), add_special_tokens=False)]
        counts[runs] = [len(x) for x in whole]
        if runs.all():
            return np.concatenate(whole), counts
        rest, counts[~runs] = self._by_word(texts.filter(pa.array(~runs)))
        ids = np.empty(int(counts.sum()), self.ids.dtype)
        at = np.cumsum(counts) - counts
        ids[flat_take(at[runs], counts[runs])] = np.concatenate(whole)
        ids[flat_take(at[~runs], counts[~runs])] = rest
        return ids, counts


@functools.cache
def shared_encoder(path: str) -> TextEncoder:
    """The process's encoder for a tokenizer file; tasks that follow each other in it share the known words."""
    return TextEncoder(path)
