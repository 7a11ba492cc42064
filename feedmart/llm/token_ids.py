"""Token ids of many texts at once, encoding each distinct word only once.

Byte-pair encoders of the ``tokenizers`` library first split a text and then
merge inside each part, so a text's ids are those of its parts in order. Texts
are cut at spaces, and a full stop or comma is cut off the word before it; the
library encodes the distinct parts of a slice, and array indexing puts their ids
together. A process remembers the ids of the parts it met first, up to a fixed
number.

Where white space counts, a cut before a space or line break is safe unless
another white space stands next to it; texts with spaces in such runs are encoded
whole, and other texts with such runs are not cut at line breaks.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmart.llm.arrow_text import words

REMEMBERED = 1_000_000
SPACE_RUN = r"[\s\x0b\x{1c}-\x{1f}\x{85}\pZ] | \n"
BREAK_RUN = r"\n[\s\x0b\x{1c}-\x{1f}\x{85}\pZ]|[\s\x0b\x{1c}-\x{1f}\x{85}\pZ]\n|\n$"
WORD_AND_STOP = r"\pL[.,]$"


class PartEncoder:
    """Encodes texts with one tokenizer file. ``spaces``: whether the tokenizer keeps white space."""

    def __init__(self, path: str, spaces: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.spaces = spaces
        self.caseless = self._whole("A") == self._whole("a")
        self.known = pa.array([], pa.string())
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _numbers(self, parts: pa.Array) -> np.ndarray:
        """Each part's number in the table of known parts, after encoding the unknown ones."""
        found = pc.index_in(parts, value_set=self.known)
        missing = pc.is_null(found)
        numbers = pc.fill_null(found, 0).to_numpy().astype(np.int64)
        new = parts.filter(missing).dictionary_encode()
        if len(new):
            numbers[missing.to_numpy(zero_copy_only=False)] = new.indices.to_numpy() + len(self.known)
            encoded = self.tokenizer.encode_batch_fast(new.dictionary.to_pylist(), add_special_tokens=False)
            runs = [e.ids for e in encoded]
            sizes = np.fromiter(map(len, runs), np.int64, len(runs))
            flat = np.fromiter(chain.from_iterable(runs), np.uint32, int(sizes.sum()))
            self.known = pa.concat_arrays([self.known, new.dictionary])
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))
            self.ids = np.concatenate((self.ids, flat))
        return numbers

    def _encode_words(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words one after another, and where each word's ids end."""
        stopped = pc.match_substring_regex(distinct, WORD_AND_STOP)
        at = np.flatnonzero(stopped.to_numpy(zero_copy_only=False))
        stems = pc.if_else(stopped, pc.utf8_slice_codeunits(distinct, 0, -1), distinct)
        stops = pc.utf8_slice_codeunits(distinct.take(pa.array(at)), -1, None)
        numbers = self._numbers(pa.concat_arrays([stems, stops]))
        parts = np.insert(numbers[: len(stems)], at + 1, numbers[len(stems) :])
        rows = np.insert(np.arange(len(stems)), at + 1, at)
        ids, sizes = _gather(self.ids, self.ends, rows, parts, len(stems))
        if len(self.known) > REMEMBERED:
            self.known = pa.concat_arrays([self.known[:REMEMBERED]])
            self.ends = self.ends[: REMEMBERED + 1].copy()
            self.ids = self.ids[: self.ends[-1]].copy()
        return ids, np.concatenate(([0], np.cumsum(sizes)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and the number of ids of each text."""
        if self.caseless:
            texts = pc.ascii_lower(texts)
        if not self.spaces:
            rows, codes, distinct = words(texts)
            return _gather(*self._encode_words(distinct), rows, codes, len(texts))
        runs = pc.match_substring_regex(texts, SPACE_RUN)
        if pc.any(runs).as_py():
            return self._encode_mixed(texts, runs.to_numpy(zero_copy_only=False))
        broken = pc.match_substring_regex(texts, BREAK_RUN)
        lists = pc.split_pattern(pc.if_else(broken, texts, pc.replace_substring(texts, "\n", " \n")), " ")
        rows = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
        parts = pc.list_flatten(lists)
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        encoded = parts.dictionary_encode()
        at_break = pc.starts_with(encoded.dictionary, "\n")
        later = pc.binary_join_element_wise(pc.if_else(at_break, "", " "), encoded.dictionary, "")
        codes = encoded.indices.to_numpy(zero_copy_only=False).copy()
        codes[first] = len(later) + np.arange(len(first))
        distinct = pa.concat_arrays([later, parts.take(pa.array(first))])
        return _gather(*self._encode_words(distinct), rows, codes, len(texts))

    def _encode_mixed(self, texts: pa.Array, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = self.encode(texts.filter(pa.array(~whole)))
        rest = iter(np.split(ids, np.cumsum(sizes)[:-1]))
        out = [np.array(self._whole(t.as_py()), np.uint32) if w else next(rest) for t, w in zip(texts, whole)]
        return np.concatenate(out), np.fromiter(map(len, out), np.int64, len(out))


def _gather(
    ids: np.ndarray, ends: np.ndarray, rows: np.ndarray, parts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ids of ``parts`` one after another, and how many each of ``n`` rows gets."""
    start, size = ends[parts], ends[parts + 1] - ends[parts]
    before = np.cumsum(size) - size
    at = np.repeat(start - before, size) + np.arange(int(size.sum()))
    return ids[at], np.bincount(rows, size, minlength=n).astype(np.int64)


_encoders: dict[tuple[str, bool], PartEncoder] = {}


def encoder(path: str, spaces: bool) -> PartEncoder:
    """The process's encoder for a tokenizer file."""
    if (path, spaces) not in _encoders:
        _encoders[path, spaces] = PartEncoder(path, spaces)
    return _encoders[path, spaces]


def with_end(ids: np.ndarray, sizes: np.ndarray, end_id: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with an end id after each text."""
    return np.insert(ids, np.cumsum(sizes), end_id).astype(np.uint32), sizes + 1
