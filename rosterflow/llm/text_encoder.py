"""Token ids of whole Arrow text columns, with a byte-level BPE tokenizer.

Such a tokenizer never joins bytes across the border before a word's leading white space, nor
that between a letter and a punctuation mark. Texts are therefore cut there, each distinct piece
is encoded once, and its ids are copied to all its places. Pieces are told apart by their bytes,
so the ids equal those of whole texts.
"""

from __future__ import annotations

import string
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterflow.llm import words as W
from rosterflow.llm.batches import kept

# Distinct pieces encoded at a time.
_ROW = 4096
# Distinct pieces, and bytes of them, that a task remembers from earlier blocks.
_REMEMBERED = 1_000_000
_REMEMBERED_BYTES = 1 << 25

_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# The apostrophe is left out, for it may start a token together with the letters after it.
_MARK = np.isin(np.arange(256), list(string.punctuation.replace("'", "").encode()))
# White space outside ASCII may join with spaces next to it, and special tokens split a text before
# anything else: texts with either are encoded in one piece.
_UNUSUAL = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|<\|"


def _piece_starts(raw: np.ndarray, bounds: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts between ``bounds`` start; texts marked ``whole`` have one each.

    Of a run of white space the last character starts the next word, and all before it stay
    together; a run that ends a text is one piece.
    """
    white = _WHITE[raw]
    first, last = bounds[:-1][np.diff(bounds) > 0], bounds[1:][np.diff(bounds) > 0] - 1
    before, after = np.zeros(len(raw), bool), np.zeros(len(raw), bool)
    before[1:], after[:-1] = white[:-1], white[1:]
    before[first], after[last] = False, True
    starts = white & ~(before & after)
    starts[1:] |= _LETTER[raw[:-1]] & _MARK[raw[1:]]
    for k in np.flatnonzero(whole):
        starts[bounds[k] : bounds[k + 1]] = False
    starts[first] = True
    return np.flatnonzero(starts)


def _strings(column: pa.Array) -> np.ndarray:
    """A column as Python strings; many times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False)


class TextEncoder:
    """Encodes text columns with the byte-level BPE definition at ``path``."""

    def __init__(self, path: str) -> None:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level vocabulary writes each byte as one character.
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_bytes = 0
        # Ids of all remembered pieces, and the start and number of ids of each.
        self.ids, self.places = np.zeros(0, "<u4"), np.zeros((2, 0), np.int64)

    def _learn(self, pieces: pa.StringArray, apart: np.ndarray) -> None:
        """Remember the ids of ``pieces``, which are distinct and new.

        Pieces of one leading white space and a word can be encoded side by side, which saves
        most of the calls; the others, and those marked ``apart``, are encoded alone.
        """
        raw, bounds = W.text_bytes(pieces)
        white = np.concatenate([[0], np.cumsum(_WHITE[raw])])
        begins = bounds[:-1]
        apart = apart | (white[begins + 1] == white[begins]) | (white[bounds[1:]] - white[begins] > 1) | (np.diff(bounds) == 1)
        alone, joined = np.flatnonzero(apart), np.flatnonzero(~apart)
        parts = [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(pieces.take(alone).to_pylist(), add_special_tokens=False)]
        counts = np.zeros(len(pieces), np.int64)
        counts[alone] = [len(x) for x in parts]
        for first in range(0, len(joined), _ROW):
            some = joined[first : first + _ROW]
            row = "".join(_strings(pieces.take(some)))
            ids = np.array(self.tokenizer.encode_batch_fast([row], add_special_tokens=False)[0].ids, "<u4")
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(np.diff(bounds)[some])) + 1
            counts[some] = np.diff(ends, prepend=0)
            parts.append(ids)
        # The ids lie in the order of ``alone``, then ``joined``.
        order = np.concatenate([alone, joined])
        starts = np.zeros(len(pieces), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        self.places = np.concatenate([self.places, np.stack([starts + len(self.ids), counts])], axis=1)
        self.ids = np.concatenate([self.ids, *parts])
        self.known.update(zip(_strings(pieces), range(len(self.known), len(self.known) + len(pieces))))
        self.known_bytes += len(raw)

    def _find(self, pieces: pa.StringArray, apart: np.ndarray) -> np.ndarray:
        """The places in ``self.places`` of the distinct ``pieces``."""
        if len(self.known) > _REMEMBERED or self.known_bytes > _REMEMBERED_BYTES:
            self._forget()
        found = np.fromiter(map(self.known.get, _strings(pieces), repeat(-1)), np.int64, len(pieces))
        new = np.flatnonzero(found < 0)
        found[new] = np.arange(len(new)) + len(self.known)
        if len(new):
            self._learn(pieces.take(new), apart[new])
        return found

    def _block(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Start and number of the ids in ``self.ids`` for each piece of the texts, and each text's first piece."""
        raw, bounds = W.text_bytes(column)
        whole = pc.fill_null(pc.match_substring_regex(column, _UNUSUAL), False).to_numpy(zero_copy_only=False)
        starts = _piece_starts(raw, bounds, whole)
        offsets = np.append(starts, len(raw)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(raw)))
        coded = pieces.dictionary_encode()
        piece, text = coded.indices.to_numpy(), np.searchsorted(starts, bounds)
        apart = np.zeros(len(coded.dictionary), bool)
        apart[piece[text[:-1][whole]]] = True
        place = self._find(coded.dictionary, apart)[piece]
        return self.places[:, place], text

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the n + 1 bounds of the texts (null: empty)."""
        ids, sizes = [np.zeros(0, "<u4")], [np.zeros(1, np.int64)]
        for first, last in W.blocks(W.text_bytes(column)[1]):
            (start, size), text = self._block(column.slice(first, last - first))
            total = np.concatenate([[0], np.cumsum(size)])
            ids.append(self.ids[np.repeat(start - total[:-1], size) + np.arange(total[-1])])
            sizes.append(np.diff(total[text]))
        return np.concatenate(ids), np.cumsum(np.concatenate(sizes))

    def count(self, column: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        counts = [np.zeros(0, np.int64)]
        for first, last in W.blocks(W.text_bytes(column)[1]):
            (_, size), text = self._block(column.slice(first, last - first))
            counts.append(np.diff(np.concatenate([[0], np.cumsum(size)])[text]))
        return np.concatenate(counts)


def encoder(path: str) -> TextEncoder:
    """The task's encoder for ``path``, kept for later batches."""
    return kept(TextEncoder, path)
