"""Token ids of whole texts from a byte-level BPE vocabulary, with repeated words encoded once.

A byte-level BPE tokenizer splits a text into words before it merges bytes, and a word's ids
do not depend on its neighbours. The encoder therefore cuts texts where such a split is
certain, sends only pieces it has not met yet to the tokenizers library, and puts the
results together with NumPy. Texts where a cut is not certain go to the library whole.
"""

from __future__ import annotations

import os
from codecs import charmap_decode
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoplens.llm.text_units import IS_SPACE, span_hashes, text_bytes

# White space beyond ASCII joins with ASCII white space in the tokenizer's split pattern, and
# control characters 1C-1F may; the marker is read as one special token.
UNCERTAIN = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]|<\|endoftext\|>"

# Pieces remembered per worker process, about 50 bytes each.
MAX_PIECES = 1_000_000

_LETTER_OR_DIGIT = np.zeros(256, bool)
for _first, _last in ((48, 57), (65, 90), (97, 122)):
    _LETTER_OR_DIGIT[_first : _last + 1] = True
# Punctuation after a letter or digit starts a new piece. Bytes C3 80 to C3 BF are letters, but for
# the signs C3 97 and C3 B7.
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".,;:!?"]] = True

# Byte-level BPE writes every byte as one visible character: printable Latin-1 bytes stay,
# the others follow from code point 256 in ascending order.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
BYTE_CHARACTERS = "".join(chr(b if b in _VISIBLE else 256 + _HIDDEN.index(b)) for b in range(256))


class TextEncoder:
    """Encodes Arrow text columns with one vocabulary file."""

    def __init__(self, vocabulary: str, max_pieces: int = MAX_PIECES) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.model = self.tokenizer.model
        self.max_pieces = max_pieces
        self._forget()

    def _forget(self) -> None:
        # Hashes of all known pieces in ascending order, and each one's place in the arrays below.
        self.known = np.zeros(0, np.uint64)
        self.places = np.zeros(0, np.int64)
        self.firsts = np.zeros(1 << 16, np.int64)
        self.counts = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 18, np.uint32)
        self.used = 0

    def _piece_ids(self, piece: bytes) -> list[int]:
        """A single word goes straight to the merge rules, anything else through the whole tokenizer."""
        text = piece.decode("utf-8", "replace")
        if text.isalpha() or (text[0] == " " and text[1:].isalpha()):
            return [t.id for t in self.model.tokenize(charmap_decode(piece, "strict", BYTE_CHARACTERS)[0])]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, pieces: list[bytes]) -> None:
        """Keep the ids of new pieces behind those of all known ones."""
        encoded = list(map(self._piece_ids, pieces))
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32, int(counts.sum()))
        n = len(self.known)
        while n + len(counts) > len(self.counts):
            self.firsts, self.counts = np.resize(self.firsts, 2 * len(self.firsts)), np.resize(self.counts, 2 * len(self.counts))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.counts[n : n + len(counts)] = counts
        self.firsts[n : n + len(counts)] = self.used + np.cumsum(counts) - counts
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and where each text's ids start (one more than texts).

        Null and empty texts have no ids.
        """
        data, offsets = text_bytes(column)
        if len(data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        space = IS_SPACE[data]
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        stop = np.flatnonzero(_STOP[data[2:]]) + 2
        accented = (data[stop - 2] == 0xC3) & (data[stop - 1] >= 0x80) & ((data[stop - 1] & 0xDF) != 0x97)
        cut[stop[_LETTER_OR_DIGIT[data[stop - 1]] | accented]] = True
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes, where, inverse = np.unique(span_hashes(data, starts, ends, fold=False), return_index=True, return_inverse=True)
        if len(self.known) > self.max_pieces:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        met = at < len(self.known)
        new[met] = self.known[at[met]] != hashes[met]
        if new.any():
            text = memoryview(data)
            self._learn([bytes(text[a:b]) for a, b in zip(starts[where[new]].tolist(), ends[where[new]].tolist())])
            first = len(self.places)
            self.known = np.insert(self.known, at[new], hashes[new])
            self.places = np.insert(self.places, at[new], first + np.arange(int(new.sum())))
            at = np.searchsorted(self.known, hashes)
        entry = self.places[at][inverse]
        counts = self.counts[entry]
        total = np.concatenate(([0], np.cumsum(counts)))
        source = np.repeat(self.firsts[entry] - total[:-1], counts) + np.arange(total[-1])
        return self._whole_texts(column, self.ids[source], total[np.searchsorted(starts, offsets)])

    def _whole_texts(self, column: pa.Array, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace the ids of texts whose cuts are uncertain by the library's ids of the whole text."""
        odd = np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, UNCERTAIN), False).to_numpy(zero_copy_only=False))
        if not len(odd):
            return ids, first
        parts = np.split(ids, first[1:-1])
        for i in odd.tolist():
            parts[i] = np.array(self.tokenizer.encode(column[i].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))


def with_end_ids(ids: np.ndarray, first: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text's."""
    return np.insert(ids, first[1:], end_id), first + np.arange(len(first))


_encoders: dict[str, TextEncoder] = {}


def encoder(vocabulary: str) -> TextEncoder:
    """The worker process's encoder for a vocabulary file; it keeps its pieces between tasks."""
    if vocabulary not in _encoders:
        _encoders[vocabulary] = TextEncoder(vocabulary)
    return _encoders[vocabulary]
