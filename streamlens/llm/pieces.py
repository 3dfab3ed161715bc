"""Finding the pieces of a public SentencePiece vocabulary in many words at once."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

SPACE = "▁"
# Odd multipliers of the rolling substring hash and of a character in it.
BASE, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
# Hash bits below the leading ones that index the sorted keys.
SHIFT = np.uint64(42)
# Matrix cells (words x characters) that one step works on.
CELLS = 60_000


class PieceTable:
    """Piece keys sorted by substring hash, with each piece's id and stored score."""

    def __init__(self, model: bytes) -> None:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self.text = [sp.id_to_piece(i) for i in ids]
        self.byte_id = {int(self.text[i][3:5], 16): i for i in ids if sp.is_byte(i)}
        normal = [i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
        # BPE files store merge ranks; by Zipf's law a piece's probability falls as its rank.
        self.score = -np.log1p([max(0.0, -sp.get_score(i)) for i in ids])
        self.lowest = min(self.score[i] for i in normal)
        self.longest = max(len(self.text[i]) for i in normal)
        keys = np.array([self._hash(self.text[i]) for i in normal], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(normal, np.int32)[order]
        # Where the keys with each leading bit pattern begin; a probe looks at those only.
        slots = (self.keys >> SHIFT).astype(np.int64)
        self.first = np.searchsorted(slots, np.arange(2 ** int(64 - SHIFT))).astype(np.int32)
        self.crowd = int(np.bincount(slots).max())
        self.keys, self.ids = np.append(self.keys, [np.uint64(0)] * self.crowd), np.append(self.ids, [-1] * self.crowd)

    @staticmethod
    def _hash(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * int(BASE) + (ord(c) + 1) * int(SPREAD)) % 2**64
        return h

    def find(self, words: np.ndarray, lo: int, hi: int) -> np.ndarray:
        """Piece ids ending in columns [lo, hi) of a word-by-character matrix, by length; -1 is none."""
        n = min(self.longest, hi)
        out = np.full((len(words), hi - lo, n), -1, np.int32)
        begin = max(0, lo - n + 1)
        block = (words[:, begin:hi].astype(np.uint64) + np.uint64(1)) * SPREAD
        rolling = block
        for size in range(1, n + 1):
            if size > 1:
                rolling = rolling[:, :-1] * BASE + block[:, size - 1 :]
            first = max(0, lo - begin - size + 1)
            probe = rolling[:, first:]
            at = self.first[probe >> SHIFT]
            ids = np.where(self.keys[at] == probe, self.ids[at], -1)
            for k in range(1, self.crowd):
                ids = np.where(self.keys[at + k] == probe, self.ids[at + k], ids)
            out[:, hi - lo - probe.shape[1] :, size - 1] = ids
        return out


def read_model(folder: str | None = None) -> bytes:
    """The public SentencePiece model in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def equal_lengths(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time: their positions and their characters as a matrix."""
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    order = np.argsort(sizes, kind="stable")
    bounds = np.flatnonzero(np.diff(sizes[order])) + 1
    for group in np.split(order, bounds):
        if len(group) and (size := int(sizes[group[0]])):
            step = max(1, CELLS // size)
            for k in range(0, len(group), step):
                some = group[k : k + step]
                text = "".join(words.take(pa.array(some)).to_pylist())
                yield some, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(some), size)
