"""Byte-level BPE ids of texts, from the vocabulary file of a public tokenizer."""

from __future__ import annotations

import json
import os
from functools import cached_property

import tiktoken
import tokenizers

# How byte-level BPE splits text before merging; part of the public vocabulary's definition.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder's pattern search overflows its stack on much longer runs of white space.
LONG_TEXT = 100_000


def read_tokenizer(folder: str | None = None) -> str:
    """Text of the byte-level BPE tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class ByteBpe:
    """The tokenizer stored in the text of a ``tokenizers`` JSON file.

    Ids equal those of that library, which encodes very long texts here too; others go through
    an encoder that is about four times faster. With ``plain``, the strings of special tokens
    are ordinary text.
    """

    def __init__(self, tokenizer_json: str, plain: bool = False) -> None:
        spec = json.loads(tokenizer_json)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.plain, self.source = plain, tokenizer_json
        self.pieces = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for piece, i in [*ranks.items(), *((text.encode(), i) for text, i in special.items())]:
            self.pieces[i] = piece

    @cached_property
    def slow(self) -> tokenizers.Tokenizer:
        """The library's own encoder, which takes much more memory and is rarely needed."""
        tokenizer = tokenizers.Tokenizer.from_str(self.source)
        tokenizer.encode_special_tokens = self.plain
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if len(text) > LONG_TEXT:
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text) if self.plain else self.fast.encode(text, allowed_special="all")
