"""Token ids of whole texts, by a word tokenizer of the ``tokenizers`` library.

The tokenizer must ignore case and white space and split letters from punctuation,
so that a run of letters has the same ids wherever it stands.  Each distinct run is
encoded once and looked up after that; the result equals encoding the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from netweave.llm.words import WHITE_SPACE, find_words, slices, text_parts

#: Runs whose ids a task remembers before it starts afresh.
REMEMBERED = 600_000

#: ASCII letters are of kind 1, ASCII punctuation is of kind 2; an apostrophe may belong to either.
_KINDS = np.array(
    [1 if chr(b).isalpha() else 2 if 0x21 <= b < 0x7F and not chr(b).isdigit() and b != 0x27 else 0 for b in range(128)]
    + [0] * 128,
    np.int8,
)


class WordTokenizer:
    """Encodes columns of texts into one flat array of ids and the place where each text begins."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a Spark task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self._place: dict[int, int] = {}
        self._ids = np.zeros(1 << 16, np.uint32)
        self._ends = np.zeros(1 << 16, np.int64)

    def _encode_word(self, word: str) -> list[int]:
        if word.isascii() and word.isalpha():
            return [token.id for token in self._model.tokenize(word.lower())]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, hashes: list[int], words: Iterator[str]) -> None:
        for h, word in zip(hashes, words, strict=True):
            ids, place = self._encode_word(word), len(self._place)
            end = self._ends[place]
            if place + 2 > len(self._ends):
                self._ends = np.concatenate((self._ends, np.zeros_like(self._ends)))
            if end + len(ids) > len(self._ids):
                self._ids = np.concatenate((self._ids, np.zeros(len(self._ids) + len(ids), np.uint32)))
            self._ids[end : end + len(ids)] = ids
            self._ends[place + 1] = end + len(ids)
            self._place[h] = place

    def _encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = find_words(data, offsets, WHITE_SPACE, _KINDS)
        distinct, at, codes = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self._place) > REMEMBERED:
            self._forget()
        hashes = distinct.tolist()
        new = [i for i, h in enumerate(hashes) if h not in self._place]
        where = at[new]
        pieces = zip(words.starts[where].tolist(), words.ends[where].tolist(), strict=True)
        raw = words.data.tobytes()
        self._learn([hashes[i] for i in new], (raw[a:b].decode() for a, b in pieces))
        place = np.fromiter((self._place[h] for h in hashes), np.int64, len(hashes))[codes]
        begin = self._ends[place]
        sizes = self._ends[place + 1] - begin
        stop = np.concatenate(([0], np.cumsum(sizes)))
        ids = self._ids[np.arange(stop[-1]) + np.repeat(begin - stop[:-1], sizes)]
        return ids, stop[words.first]

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``first row, ids, begin`` for runs of texts; text ``i`` has ``ids[begin[i]:begin[i+1]]``.

        Null is an empty text.  Special tokens are recognised where a text spells them out.
        """
        data, offsets = text_parts(texts)
        for lo, hi in slices(offsets, 2):
            part = texts.slice(lo, hi - lo)
            if any(pc.any(pc.match_substring(part, s)).as_py() for s in self._special):
                found = self._tokenizer.encode_batch([t or "" for t in part.to_pylist()], add_special_tokens=False)
                lists = [np.array(e.ids, np.uint32) for e in found]
                yield lo, np.concatenate(lists), np.concatenate(([0], np.cumsum([len(x) for x in lists])))
            else:
                yield lo, *self._encode_slice(data, offsets[lo : hi + 1])
